"""Named jobs: each composes the operators into one question or one pipeline step.

Every job takes a ``SparkSession`` and the folder holding the input tables and
returns a DataFrame; jobs that persist a table write it under the warehouse
root of the session and return the written table.
"""
