"""The report feed as a Structured Streaming source, and the streaming jobs over it.

Progress lives in each query's checkpoint folder, so a stopped job restarts
where it left off. Sinks are written from ``foreachBatch`` with idempotent
steps (merge by key, overwrite by key), so a micro-batch replayed after a
failure leaves the same tables: no report is lost or doubled. No watermark
drops late rows: reports of any lateness revise earlier days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.columns import is_valid_date_text, parse_date_text
from shelfcast.operators.settle import REPORT_COLUMNS
from shelfcast.plans.curation import MONTH, merge_reports, quarantine_rows, read_history
from shelfcast.sources.schemas import DAILY_REPORTS
from shelfcast.sources.storage import COMPLETE_MARKER, FileSystem, dataset_root
from shelfcast.sources.tables import table_path


def stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/streams/{name}"


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The report feed at ``source`` (a Parquet file or folder) as a stream with the declared schema.

    New files are picked up in order; ``files_per_batch`` cuts the backlog
    into several micro-batches.
    """
    return stream_reader(spark, DAILY_REPORTS, source, files_per_batch)


def stream_reader(spark: SparkSession, schema, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet stream over a folder, or over one file given by path (its folder, filtered by name)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = source.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and not FileSystem(spark).is_dir(source):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_curated_history_stream(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of the feed into the curated history at ``table``.

    Invalid rows go to ``quarantine``, one folder per micro-batch overwritten
    on replay; valid rows are merged by store-day (the later report wins).
    Runs until the available input is consumed.
    """
    fs = FileSystem(spark)
    staging = f"{checkpoint.rstrip('/')}_staging"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        quarantine_rows(batch).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        if not fs.has_data(table):
            from shelfcast.plans.curation import curated_history, write_history

            write_history(curated_history(batch), table)
        else:
            merge_reports(spark, batch, table, staging)
        batch.unpersist()

    return (
        read_feed_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the report feed as a stream into the curated history and return the table."""
    root = stream_root(spark, data_dir, "daily_reports")
    _run(start_curated_history_stream(
        spark, table_path(data_dir, "daily_reports"), f"{root}/curated", f"{root}/quarantine", f"{root}/checkpoint"
    ))
    return read_history(spark, f"{root}/curated")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined reports of all micro-batches, one row per report."""
    q = spark.read.parquet(path)
    return q.dropDuplicates(["ReportId"]).select("ReportId", "Store", "Date", "ReportedAt", "reason")


# ---------------------------------------------------------------- daily totals


def daily_totals(history: DataFrame) -> DataFrame:
    return history.groupBy("Date").agg(
        F.count(F.lit(1)).cast("bigint").alias("store_days"),
        F.coalesce(F.sum("Sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.sum("Customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.count_if(F.col("Open") == 1).cast("bigint").alias("open_stores"),
    )


def start_daily_totals_stream(
    spark: SparkSession, source: str, history: str, totals: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep daily chain totals current: merge each batch into the history, then
    recompute the totals of the months the batch touched and overwrite those
    partitions of the totals table in place."""
    fs = FileSystem(spark)
    staging = f"{checkpoint.rstrip('/')}_staging"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = batch.filter(is_valid_date_text("Date")).withColumn("Date", parse_date_text("Date"))
        months = [r[0] for r in valid.select(F.date_format("Date", "yyyy-MM")).distinct().collect()]
        if not fs.has_data(history):
            from shelfcast.plans.curation import curated_history, write_history

            write_history(curated_history(batch), history)
        else:
            merge_reports(spark, batch, history, staging)
        if months:
            h = spark.read.parquet(history).filter(F.col(MONTH).isin(months)).select(*REPORT_COLUMNS)
            t = daily_totals(h).withColumn(MONTH, F.date_format("Date", "yyyy-MM"))
            (t.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(MONTH).parquet(totals))
        batch.unpersist()

    return (
        read_feed_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


TOTALS_COLUMNS = ["Date", "store_days", "total_sales", "total_customers", "open_stores"]


def stream_daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide daily totals kept current from the report stream."""
    root = stream_root(spark, data_dir, "daily_totals")
    _run(start_daily_totals_stream(
        spark, table_path(data_dir, "daily_reports"), f"{root}/history", f"{root}/totals", f"{root}/checkpoint"
    ))
    return spark.read.parquet(f"{root}/totals").select(*TOTALS_COLUMNS)


# ---------------------------------------------------------------- store state


STATE_COLUMNS = ["Store", "reports", "last_date", "last_sales", "last_open", "last_reported_at"]


def new_reports(rows: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """One row for each ``ReportId`` of a micro-batch that no earlier one had; kept in a folder of ``seen``.

    The ids of all batches stay in plain files, so neither memory nor a state store has to hold
    them. A replayed micro-batch overwrites its own folder.
    """
    spark = rows.sparkSession
    fresh = rows.dropDuplicates(["ReportId"])
    if batch_id > 0:
        known = spark.read.parquet(seen).where(F.col("batch") < batch_id).select(F.col("ReportId").alias("_known"))
        fresh = fresh.join(known, F.col("ReportId").eqNullSafe(F.col("_known")), "left_anti")
    path = f"{seen}/batch={batch_id}"
    fresh.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_state(parts: DataFrame) -> DataFrame:
    """Figures of each store from those of several sets of reports.

    The latest settled day of a store is the greatest (Date, ReportedAt, ReportId).
    """
    return parts.groupBy("Store").agg(
        F.sum("reports").alias("reports"), F.max("last").alias("last"), F.max("last_reported_at").alias("last_reported_at")
    )


def _upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, key: list[str], staging: str) -> None:
    """Replace the rows of ``path`` whose key appears in ``updates`` (updates are final values).

    The micro-batch is first written to a staging folder, so the merge reads
    plain files; the merged rows are staged too before they replace those of ``path``.
    Staged rows left by a replacement that failed part-way are applied
    again first, so a replayed micro-batch never merges against a
    half-written table.
    """
    fs = FileSystem(spark)
    upd_path, merged_path = f"{staging}/updates", f"{staging}/merged"
    if fs.exists(f"{merged_path}/{COMPLETE_MARKER}"):
        spark.read.parquet(merged_path).write.mode("overwrite").parquet(path)
    updates.write.mode("overwrite").parquet(upd_path)
    merged = upd = spark.read.parquet(upd_path)
    if fs.has_data(path):
        keys = upd.select(*(F.col(c).alias(f"_{c}") for c in key))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
        merged = spark.read.parquet(path).join(keys, same, "left_anti").unionByName(upd)
    merged.write.mode("overwrite").parquet(merged_path)
    fs.write_text(f"{merged_path}/{COMPLETE_MARKER}", "")
    spark.read.parquet(merged_path).write.mode("overwrite").parquet(path)
    fs.delete(staging)


def start_store_state_stream(
    spark: SparkSession, source: str, state_table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the figures of each store current from its valid reports, redelivered copies counted once.

    Each micro-batch leaves its own figures by store; those of the stores in it are then put together anew.
    """
    root = checkpoint.rstrip("/")
    parts = f"{root}_parts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(is_valid_date_text("Date")).withColumn("Date", parse_date_text("Date"))
        reports = new_reports(valid.select("ReportId", "Store", "Date", "ReportedAt", "Sales", "Open"), f"{root}_seen", batch_id)
        last = F.struct("Date", "ReportedAt", "ReportId", "Sales", "Open")
        own = store_state(reports.select("Store", F.lit(1).alias("reports"), last.alias("last"), F.col("ReportedAt").alias("last_reported_at")))
        own.write.mode("overwrite").parquet(f"{parts}/batch={batch_id}")
        touched = spark.read.parquet(f"{parts}/batch={batch_id}").select(F.col("Store").alias("_store"))
        upto = spark.read.parquet(parts).where(F.col("batch") <= batch_id)
        state = store_state(upto.join(touched, F.col("Store").eqNullSafe(F.col("_store")), "left_semi"))
        state = state.select("Store", "reports", *(F.col(f"last.{c}").alias(f"last_{c.lower()}") for c in ("Date", "Sales", "Open")), "last_reported_at")
        _upsert_by_key(spark, state, state_table, ["Store"], f"{root}_staging")

    return (
        read_feed_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_store_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store its most recent settled day and figures, maintained from the report stream."""
    root = stream_root(spark, data_dir, "store_state_by_batch")
    _run(start_store_state_stream(spark, table_path(data_dir, "daily_reports"), f"{root}/state", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/state").select(*STATE_COLUMNS)


# ---------------------------------------------------------------- arrival counts


def arrivals(feed: DataFrame) -> DataFrame:
    """Of each report its id, the hour it was made, its store, and whether its date is invalid."""
    t = F.col("ReportedAt")
    # Built from the wall-clock fields, so the session time zone plays no part.
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return feed.select("ReportId", hour.alias("hour_start"), "Store", (~is_valid_date_text("Date")).alias("invalid"))


def read_arrival_counts(spark: SparkSession, table: str) -> DataFrame:
    """Hourly reports, reporting stores and invalid reports, from the counts of all micro-batches by store."""
    sums = [F.sum(c).alias(c) for c in ("reports", "invalid_reports")]
    by_store = spark.read.parquet(table).groupBy("hour_start", "Store").agg(*sums)
    return by_store.groupBy("hour_start").agg(sums[0], F.count("Store").alias("stores"), sums[1])


def start_arrival_count_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Count reports and invalid reports of each store by the hour a report was made.

    Each micro-batch writes the counts of its new reports to a folder of its own in ``table``. A
    report arriving long after its hour still adds to that hour.
    """
    seen = f"{checkpoint.rstrip('/')}_seen"

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = new_reports(arrivals(batch), seen, batch_id).groupBy("hour_start", "Store").agg(
            F.count(F.lit(1)).alias("reports"), F.count_if("invalid").alias("invalid_reports")
        )
        counts.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return (
        read_feed_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_feed_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly arrival counts of the feed, revised when late rows arrive."""
    root = stream_root(spark, data_dir, "arrivals_by_batch")
    _run(start_arrival_count_stream(spark, table_path(data_dir, "daily_reports"), f"{root}/hourly", f"{root}/checkpoint"))
    return read_arrival_counts(spark, f"{root}/hourly")


# ---------------------------------------------------------------- reference SQL

_VALID_SQL = (
    "coalesce(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL, false)"
)

STREAM_DAILY_SALES_TOTALS_SQL = f"""
WITH v AS (SELECT * REPLACE (CAST(Date AS DATE) AS Date) FROM daily_reports WHERE {_VALID_SQL}),
h AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY Store, Date ORDER BY ReportedAt DESC, ReportId DESC) = 1)
SELECT Date, count(*) AS store_days, CAST(coalesce(sum(Sales), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(Customers), 0) AS BIGINT) AS total_customers,
       count(*) FILTER (WHERE Open = 1) AS open_stores
FROM h GROUP BY Date
"""

STREAM_STORE_LATEST_STATE_SQL = f"""
WITH v AS (SELECT * REPLACE (CAST(Date AS DATE) AS Date) FROM daily_reports WHERE {_VALID_SQL}),
d AS (SELECT DISTINCT ON (ReportId) * FROM v),
l AS (SELECT Store, Date, Sales, Open FROM d
      QUALIFY row_number() OVER (PARTITION BY Store ORDER BY Date DESC, ReportedAt DESC, ReportId DESC) = 1)
SELECT d.Store, count(*) AS reports, max(d.Date) AS last_date, any_value(l.Sales) AS last_sales,
       any_value(l.Open) AS last_open, max(d.ReportedAt) AS last_reported_at
FROM d JOIN l USING (Store) GROUP BY d.Store
"""

STREAM_FEED_ARRIVAL_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (ReportId) * FROM daily_reports)
SELECT date_trunc('hour', ReportedAt) AS hour_start, count(*) AS reports, count(DISTINCT Store) AS stores,
       count(*) FILTER (WHERE NOT {_VALID_SQL}) AS invalid_reports
FROM d GROUP BY 1
"""
