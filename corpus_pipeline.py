"""From raw documents to packed training sequences.

`STAGES` runs in order; each stage takes ``(spark, docs, data_dir)`` and works on all that
the one before kept. All but the last return the columns of ``documents``. `run` writes
every intermediate result to the shared output folder, so a lost executor never
costs more than the stage it works on.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.minhash_dedup import near_duplicate_components
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality_rules import keep_good_documents
from shelfcast.llm.source_mix import mix_sources
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.sources.storage import warehouse_root
from shelfcast.sources.tables import table_path

#: Shorter repeats are left: common turns of phrase are no copies.
PASSAGE_WORDS = 50


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good_documents(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_components(docs, size=5, threshold=0.8)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    cut = remove_repeated_passages(docs, window=PASSAGE_WORDS)
    return _counted(cut).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return _counted(mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize, and fill sequences of 1,024 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", reject_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = f"{warehouse_root(spark)}/corpus/{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
