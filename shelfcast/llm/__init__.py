"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface and, at its end, a thin
job ``(spark, data_dir) -> DataFrame`` over the corpus tables.
"""
