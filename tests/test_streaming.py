"""Streaming jobs: cut the feed into files, stop and restart, and compare with batch results."""

from __future__ import annotations

import glob
import os
import shutil

from compare import assert_same_rows, run_reference_sql
from pyspark.sql import functions as F

from shelfcast.plans.curation import CURATED_HISTORY_SQL, read_history
from shelfcast.plans.common import with_settled
from shelfcast.streaming import feed


def _cut_feed(spark, data_dir, folder, parts=4):
    """Write the feed as ``parts`` files in file order, plus a redelivered copy of the first part."""
    reports = spark.read.parquet(f"{data_dir}/daily_reports.parquet")
    indexed = reports.withColumn("_i", F.monotonically_increasing_id())
    n = indexed.count()
    paths = []
    for k in range(parts):
        part = indexed.filter((F.col("_i") >= k * n // parts) & (F.col("_i") < (k + 1) * n // parts))
        path = f"{folder}/staging/part{k}"
        part.drop("_i").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _publish(spark, src, dst, name):
    """Copy the single data file of ``src`` into the watched folder under a new name."""
    os.makedirs(dst, exist_ok=True)
    (part,) = glob.glob(f"{src}/part-*.parquet")
    shutil.copy(part, f"{dst}/{name}.parquet")


def _sources(spark, odd_dir, tmp_path):
    folder = str(tmp_path)
    parts = _cut_feed(spark, odd_dir, folder)
    return folder, parts


def test_curated_stream_survives_restart(spark, odd_dir, tmp_path):
    folder, parts = _sources(spark, odd_dir, tmp_path)
    src = f"{folder}/feed"
    table, quarantine, ckpt = f"{folder}/curated", f"{folder}/quarantine", f"{folder}/ckpt"
    _publish(spark, parts[0], src, "a")
    _publish(spark, parts[1], src, "b")
    feed._run(feed.start_curated_history_stream(spark, src, table, quarantine, ckpt, files_per_batch=1))
    # Restart after more files arrive, one of them a redelivery of the first.
    _publish(spark, parts[2], src, "c")
    _publish(spark, parts[0], src, "d")
    _publish(spark, parts[3], src, "e")
    feed._run(feed.start_curated_history_stream(spark, src, table, quarantine, ckpt, files_per_batch=2))
    got = read_history(spark, table).toPandas()
    assert_same_rows(got, run_reference_sql(odd_dir, CURATED_HISTORY_SQL))
    q = feed.read_quarantine(spark, quarantine).count()
    exp = run_reference_sql(odd_dir, """
        SELECT count(DISTINCT ReportId) AS n FROM daily_reports
        WHERE NOT coalesce(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL, false)""")
    assert q == exp["n"][0]


def test_daily_totals_stream_matches_batch(spark, odd_dir, tmp_path):
    folder, parts = _sources(spark, odd_dir, tmp_path)
    src = f"{folder}/feed"
    hist, totals, ckpt = f"{folder}/hist", f"{folder}/totals", f"{folder}/ckpt"
    _publish(spark, parts[1], src, "a")
    _publish(spark, parts[3], src, "b")
    feed._run(feed.start_daily_totals_stream(spark, src, hist, totals, ckpt, files_per_batch=1))
    _publish(spark, parts[0], src, "c")
    _publish(spark, parts[2], src, "d")
    feed._run(feed.start_daily_totals_stream(spark, src, hist, totals, ckpt, files_per_batch=1))
    got = spark.read.parquet(totals).select(*feed.TOTALS_COLUMNS).toPandas()
    exp = run_reference_sql(odd_dir, with_settled("""
        SELECT Date, count(*) AS store_days, CAST(coalesce(sum(Sales), 0) AS BIGINT) AS total_sales,
               CAST(coalesce(sum(Customers), 0) AS BIGINT) AS total_customers,
               count(*) FILTER (WHERE Open = 1) AS open_stores
        FROM h GROUP BY Date"""))
    assert_same_rows(got, exp)


def test_store_state_stream_matches_batch(spark, odd_dir, tmp_path):
    folder, parts = _sources(spark, odd_dir, tmp_path)
    src = f"{folder}/feed"
    state, ckpt = f"{folder}/state", f"{folder}/ckpt"
    for i, p in enumerate(parts[:2]):
        _publish(spark, p, src, f"p{i}")
    feed._run(feed.start_store_state_stream(spark, src, state, ckpt, files_per_batch=1))
    for i, p in enumerate(parts[2:] + parts[:1]):
        _publish(spark, p, src, f"q{i}")
    feed._run(feed.start_store_state_stream(spark, src, state, ckpt, files_per_batch=1))
    got = spark.read.parquet(state).select(*feed.STATE_COLUMNS).toPandas()
    exp = run_reference_sql(odd_dir, with_settled("""
        d AS (SELECT DISTINCT ON (ReportId) * FROM valid),
        l AS (SELECT Store, Date, Sales, Open FROM d
              QUALIFY row_number() OVER (PARTITION BY Store ORDER BY Date DESC, ReportedAt DESC, ReportId DESC) = 1)
        SELECT d.Store, count(*) AS reports, max(d.Date) AS last_date, any_value(l.Sales) AS last_sales,
               any_value(l.Open) AS last_open, max(d.ReportedAt) AS last_reported_at
        FROM d JOIN l USING (Store) GROUP BY d.Store"""))
    assert_same_rows(got, exp)


def test_arrival_counts_stream_matches_batch(spark, odd_dir, tmp_path):
    folder, parts = _sources(spark, odd_dir, tmp_path)
    src = f"{folder}/feed"
    table, ckpt = f"{folder}/hourly", f"{folder}/ckpt"
    _publish(spark, parts[2], src, "a")
    feed._run(feed.start_arrival_count_stream(spark, src, table, ckpt, files_per_batch=1))
    for i, p in enumerate([parts[0], parts[3], parts[1], parts[2]]):
        _publish(spark, p, src, f"b{i}")
    feed._run(feed.start_arrival_count_stream(spark, src, table, ckpt, files_per_batch=2))
    got = feed.read_arrival_counts(spark, table).toPandas()
    exp = run_reference_sql(odd_dir, """
        WITH d AS (SELECT DISTINCT ON (ReportId) * FROM daily_reports)
        SELECT date_trunc('hour', ReportedAt) AS hour_start, count(*) AS reports, count(DISTINCT Store) AS stores,
               count(*) FILTER (WHERE NOT coalesce(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL, false)) AS invalid_reports
        FROM d GROUP BY 1""")
    assert_same_rows(got, exp)


def test_history_stream_without_markers_or_valid_first_rows(spark, small_dir, tmp_path):
    """The first file has only invalid dates (made up for the test), and no success markers are written."""
    from pyspark.sql import functions as F

    from shelfcast.streaming import feed

    source = str(tmp_path / "feed")
    rows = spark.read.parquet(f"{small_dir}/daily_reports.parquet").limit(3).withColumn("Date", F.lit("2022-03-01"))
    rows = rows.withColumn("Store", F.monotonically_increasing_id() + 1)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for k, date in enumerate(["2022-03-01\n", "2022-03-01", "2022-04-01"]):
            rows.withColumn("Date", F.lit(date)).coalesce(1).write.mode("append").parquet(source)
            feed.start_curated_history_stream(spark, source, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "c")).awaitTermination()
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 6
    assert spark.read.parquet(str(tmp_path / "q")).count() == 3


def test_streams_keep_ids_in_files_and_count_a_replayed_batch_once(spark, small_dir, tmp_path):
    source, table, ckpt = f"{tmp_path}/feed", f"{tmp_path}/hourly", f"{tmp_path}/ckpt"
    rows = spark.read.parquet(f"{small_dir}/daily_reports.parquet").dropDuplicates(["ReportId"]).orderBy("ReportId").limit(30)
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(source)
        feed._run(feed.start_arrival_count_stream(spark, source, table, ckpt))
        feed._run(feed.start_store_state_stream(spark, source, f"{tmp_path}/state", f"{tmp_path}/state_ckpt"))
    for folder in (ckpt, f"{tmp_path}/state_ckpt"):
        assert not os.path.exists(f"{folder}/state")
        # without the record of its end, the second micro-batch runs again
        os.rename(f"{folder}/commits/1", f"{tmp_path}/{os.path.basename(folder)}_commit")
        (crc,) = glob.glob(f"{folder}/commits/.1.crc")
        os.rename(crc, f"{tmp_path}/{os.path.basename(folder)}_crc")
    feed._run(feed.start_arrival_count_stream(spark, source, table, ckpt))
    feed._run(feed.start_store_state_stream(spark, source, f"{tmp_path}/state", f"{tmp_path}/state_ckpt"))
    assert feed.read_arrival_counts(spark, table).agg(F.sum("reports")).first()[0] == 30
    valid = rows.where(feed.is_valid_date_text("Date")).count()
    assert spark.read.parquet(f"{tmp_path}/state").agg(F.sum("reports")).first()[0] == valid
