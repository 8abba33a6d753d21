"""Inputs shared by the jobs: the settled history and its store-joined forms.

Every job reads the raw tables of one input folder and derives what it needs
lazily, so Catalyst prunes columns and pushes filters for each job on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CLEANING, CleaningConfig
from shelfcast.operators.cleaning import clean_history
from shelfcast.operators.features import join_stores, training_features
from shelfcast.operators.settle import settled_history
from shelfcast.sources.tables import read_reports, read_requests, read_stores


def settled(
    spark: SparkSession, data_dir: str, normalize_holiday: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """H: valid reports, one per (Store, Date), the latest report winning.

    ``columns`` narrows the shuffle to what a job reads (keys always kept).
    """
    return settled_history(read_reports(spark, data_dir), normalize_holiday=normalize_holiday, columns=columns)


def store_joined(
    spark: SparkSession, data_dir: str, normalize_holiday: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """P: the settled history inner-joined to the store table, not cleaned.

    ``columns`` names the feed columns a job reads, to narrow the settling shuffle.
    """
    h = settled(spark, data_dir, normalize_holiday, columns)
    return join_stores(h, read_stores(spark, data_dir), "inner")


def feature_rows(
    spark: SparkSession, data_dir: str, cleaning: CleaningConfig = DEFAULT_CLEANING
) -> DataFrame:
    """Training feature rows: settled history, left-joined to stores, cleaned, windowed."""
    enriched = join_stores(settled(spark, data_dir), read_stores(spark, data_dir), "left")
    return training_features(clean_history(enriched, cleaning))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_dir)


# The settled history H in SQL, for checking the jobs against an independent engine.
SETTLED_SQL = """
valid AS (
    SELECT * REPLACE (CAST(Date AS DATE) AS Date)
    FROM daily_reports
    WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
),
h AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Store, Date ORDER BY ReportedAt DESC, ReportId DESC) AS rn
        FROM valid)
    WHERE rn = 1
),
p AS (
    SELECT h.*, s.* EXCLUDE (Store) FROM h JOIN stores s USING (Store)
)
"""


def with_settled(sql: str) -> str:
    """Prefix a query over ``h`` (settled) and ``p`` (store-joined) with their definitions."""
    body = sql.strip()
    sep = "\n" if body[:6].upper() == "SELECT" else ",\n"
    return "WITH " + SETTLED_SQL.strip() + sep + body
