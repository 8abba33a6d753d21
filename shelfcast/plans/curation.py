"""Curated tables: the validated inputs every other job can build on.

The report feed is validated (dates), de-duplicated (redelivered copies) and
settled (one report per store-day) into the curated sales history; rejected
rows go to a quarantine table with a reason. The curated history is stored
partitioned by trading month, so a later batch of late reports and
corrections is merged by rewriting only the months it touches (dynamic
partition overwrite); a rerun of a full load replaces the table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import is_valid_date_text, normalize_state_holiday, parse_date_text
from shelfcast.operators.settle import REPORT_COLUMNS, curated_history, invalid_reports, latest_per_key
from shelfcast.sources.schemas import FORECAST_REQUESTS, STORES
from shelfcast.sources.storage import COMPLETE_MARKER, FileSystem, materialize, table_location
from shelfcast.sources.tables import read_reports, read_requests, read_table

MONTH = "_month"
UPSERT_CUTOFF = _dt.datetime(2023, 7, 1)


def wall_clock(t: _dt.datetime) -> F.Column:
    """A time-zone-free timestamp literal, comparable with the feed's local report times."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format("Date", "yyyy-MM"))


def _by_month(df: DataFrame) -> DataFrame:
    """Rows of a month brought together, so that it gets few files; large months are split again."""
    return _with_month(df).hint("rebalance", F.col(MONTH))


def write_history(df: DataFrame, path: str) -> None:
    """Write a curated history, replacing the whole table."""
    _by_month(df).write.mode("overwrite").partitionBy(MONTH).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def quarantine_rows(reports: DataFrame) -> DataFrame:
    """One row per rejected report with the reason: missing or malformed date."""
    bad = latest_per_key(invalid_reports(reports), keys=["ReportId"], order=["ReportedAt"])
    reason = F.when(F.col("Date").isNull(), F.lit("missing_date")).otherwise(F.lit("bad_date"))
    return bad.select("ReportId", "Store", "Date", "ReportedAt", reason.alias("reason"))


def ingest_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, quarantine bad dates, settle store-days and write the curated history.

    Rerunning on the same input replaces both tables with the same content.
    """
    reports = read_reports(spark, data_dir)
    quarantine_rows(reports).write.mode("overwrite").parquet(
        table_location(spark, data_dir, "quarantine_daily_reports")
    )
    path = table_location(spark, data_dir, "curated_history")
    write_history(curated_history(reports), path)
    return read_history(spark, path)


def quarantine_invalid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports rejected by date validation, written to the quarantine table."""
    path = table_location(spark, data_dir, "quarantine_daily_reports")
    quarantine_rows(read_reports(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_reports(spark: SparkSession, batch: DataFrame, path: str, staging_root: str) -> None:
    """Merge a batch of raw reports into the curated history at ``path``, in place.

    Batch reports are validated and settled, then compete with the stored row
    of their store-day: the later report (by ReportedAt, then ReportId) wins,
    and a store-day without a stored row is added. Only the trading months the
    batch touches are rewritten. The merged months are first written to a
    staging folder so no partition is overwritten while it is being read.
    Merging the same batch again changes nothing.

    The staging folder is kept until its months have replaced those of the
    table. If that replacement failed part-way (an overwrite clears a month
    before writing it), the next merge first re-applies the staged months,
    so a retried batch never merges against a half-written table.
    """
    fs = FileSystem(spark)
    staging = f"{staging_root}/merge"
    if fs.exists(f"{staging}/{COMPLETE_MARKER}"):
        # Left by an interrupted merge: re-applying it is idempotent. It is
        # overwritten below rather than removed, as this run did not make it.
        _apply_months(spark, staging, path)
    if stage_merge(spark, batch, path, staging):
        _apply_months(spark, staging, path)
        fs.delete(staging)


def stage_merge(spark: SparkSession, batch: DataFrame, path: str, staging: str) -> bool:
    """Write the merged state of the months ``batch`` touches to ``staging``; False if none."""
    # Settled once: it yields the touched months and then takes part in the merge.
    settled_batch = materialize(curated_history(batch))
    months = [r[0] for r in _with_month(settled_batch).select(MONTH).distinct().collect()]
    if not months:
        return False
    current = spark.read.parquet(path).filter(F.col(MONTH).isin(months)).select(*REPORT_COLUMNS)
    merged = latest_per_key(current.unionByName(settled_batch)).select(*REPORT_COLUMNS)
    _by_month(merged).write.mode("overwrite").partitionBy(MONTH).parquet(staging)
    FileSystem(spark).write_text(f"{staging}/{COMPLETE_MARKER}", "")
    return True


def _apply_months(spark: SparkSession, staging: str, path: str) -> None:
    """Replace the months present in ``staging`` in the table at ``path``."""
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )


def upsert_late_reports(
    spark: SparkSession, data_dir: str, cutoff: _dt.datetime = UPSERT_CUTOFF
) -> DataFrame:
    """Load the reports made before ``cutoff``, then merge the later ones into that table."""
    reports = read_reports(spark, data_dir)
    at = wall_clock(cutoff)
    initial = reports.filter(F.col("ReportedAt") < at)
    batch = reports.filter(F.col("ReportedAt") >= at)
    path = table_location(spark, data_dir, "curated_history_merged")
    write_history(curated_history(initial), path)
    merge_reports(spark, batch, path, table_location(spark, data_dir, "_staging"))
    return read_history(spark, path)


def ingest_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store table with its declared schema, check its key and write it.

    Identical repeated rows count once. A null store number or a store with two
    different rows fails the job before anything is written.
    """
    stores = read_table(spark, data_dir, "stores", nan_to_null=False).distinct()
    bad = stores.groupBy("Store").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("Store").isNull() | (F.col("n") > 1)
    )
    problems = bad.limit(5).collect()
    if problems:
        raise ValueError(f"store key check failed for {[r['Store'] for r in problems]}")
    path = table_location(spark, data_dir, "curated_stores")
    stores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*[f.name for f in STORES.fields])


def ingest_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests with their declared schema, quarantine bad dates, write the rest."""
    req = read_requests(spark, data_dir)
    ok = is_valid_date_text("Date")
    req.filter(~ok).write.mode("overwrite").parquet(table_location(spark, data_dir, "quarantine_requests"))
    good = req.filter(ok).withColumns(
        {"Date": parse_date_text("Date"), "StateHoliday": normalize_state_holiday("StateHoliday")}
    )
    path = table_location(spark, data_dir, "curated_requests")
    good.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*[f.name for f in FORECAST_REQUESTS.fields])


CURATED_HISTORY_SQL = """
WITH valid AS (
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
)
SELECT Store, Date, DayOfWeek, Sales, Customers, Open, Promo,
       CASE WHEN lower(trim(StateHoliday)) = '0.0' THEN '0' ELSE lower(trim(StateHoliday)) END AS StateHoliday,
       SchoolHoliday, ReportId, ReportedAt
FROM h
"""

QUARANTINE_SQL = """
SELECT DISTINCT ON (ReportId) ReportId, Store, Date, ReportedAt,
       CASE WHEN Date IS NULL THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM daily_reports
WHERE NOT coalesce(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL, false)
"""

CURATED_STORES_SQL = "SELECT DISTINCT * FROM stores"

CURATED_REQUESTS_SQL = """
SELECT Id, Store, DayOfWeek, CAST(Date AS DATE) AS Date, Open, Promo,
       CASE WHEN lower(trim(StateHoliday)) = '0.0' THEN '0' ELSE lower(trim(StateHoliday)) END AS StateHoliday,
       SchoolHoliday
FROM forecast_requests
WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
"""
