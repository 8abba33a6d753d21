"""Readers for the input tables.

Parquet is the primary format; CSV exports are read as text and cast by name.
Each reader only declares the plan, so Catalyst prunes unused columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _cast_to(df: DataFrame, schema: T.StructType, nan_to_null: bool = True) -> DataFrame:
    """Select the declared columns by name, cast to the declared types.

    A missing column is an error; extra columns are dropped. Unless
    ``nan_to_null`` is off, a NaN in a floating column becomes null, because
    NaN compares greater than any number in Spark and would pass threshold
    filters.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        if nan_to_null and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, nan_to_null: bool = True) -> DataFrame:
    """Read one input table with its declared schema (values kept as stored when ``nan_to_null`` is off)."""
    raw = spark.read.parquet(table_path(data_dir, name))
    return _cast_to(raw, TABLE_SCHEMAS[name], nan_to_null)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table exactly as stored, for profiling."""
    return spark.read.parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_reports")


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stores")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a header row and cast its columns by name.

    Every column is read as text first: applying a schema directly would bind
    columns by position and silently swap reordered ones.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return _cast_to(raw, schema)
