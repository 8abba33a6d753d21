"""Plan shape and data properties of the feature pipeline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import clean_history
from shelfcast.operators.features import join_stores, training_features
from shelfcast.operators.settle import settled_history
from shelfcast.plans import baselines, curation, history, profiles, quality
from shelfcast.sources.tables import read_reports, read_stores

PLAN_JOBS = [
    curation.ingest_daily_reports,
    history.prepare_training_features,
    history.build_forecast_features,
    history.clean_sales_history,
    baselines.naive_store_errors,
    quality.data_quality_report,
    quality.correction_audit,
    quality.store_series_gaps,
    quality.daily_reporting_coverage,
    quality.store_profile,
    profiles.missing_data_matrix,
    profiles.measure_histograms,
    profiles.sales_per_customer_outliers,
    profiles.weekly_sales_by_segment,
]

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_feature_plan_has_two_shuffles_and_a_broadcast_store_join(spark, small_dir):
    from shelfcast.plans.common import feature_rows

    plan = feature_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Window [") == 1


def test_store_filter_and_column_pruning_reach_the_feed_scan(spark, small_dir):
    from shelfcast.plans.common import store_joined

    df = store_joined(spark, small_dir, columns=["Customers"]).filter(F.col("Store") == 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    feed_scan = next(line for line in plan.splitlines() if "FileScan" in line and "ReportedAt" in line)
    assert "EqualTo(Store,1)" in feed_scan
    schema = feed_scan[feed_scan.index("ReadSchema"):]
    assert "Customers" in schema and "Sales" not in schema and "StateHoliday" not in schema


def test_narrow_settling_equals_projected_full_settling(spark, odd_dir):
    reports = read_reports(spark, odd_dir)
    cols = ["Store", "Date", "Sales", "Open", "ReportId", "ReportedAt"]
    narrow = settled_history(reports, columns=["Sales", "Open"])
    assert narrow.columns == cols
    assert _rows(narrow) == _rows(settled_history(reports).select(*cols))


def _features(df_reports, stores):
    enriched = join_stores(settled_history(df_reports), stores, "left")
    return training_features(clean_history(enriched))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stores_do_not_affect_each_other(spark, odd_dir):
    reports, stores = read_reports(spark, odd_dir), read_stores(spark, odd_dir)
    store = reports.select("Store").first()[0]
    alone = _features(reports.filter(F.col("Store") == store), stores)
    together = _features(reports, stores).filter(F.col("Store") == store)
    assert _rows(alone) == _rows(together)


def test_own_sales_do_not_feed_own_lags(spark, odd_dir):
    reports, stores = read_reports(spark, odd_dir), read_stores(spark, odd_dir)
    base = _features(reports, stores)
    target = base.filter(F.col("lag1").isNotNull()).orderBy("Store", "Date").first()
    changed = reports.withColumn(
        "Sales",
        F.when((F.col("Store") == target["Store"]) & (F.col("Date") == str(target["Date"])), F.col("Sales") + 1)
        .otherwise(F.col("Sales")),
    )
    after = _features(changed, stores).filter(
        (F.col("Store") == target["Store"]) & (F.col("Date") == F.lit(target["Date"]))
    ).first()
    for c in ["lag1", "lag7", "rolling_3", "rolling_7"]:
        assert after[c] == target[c]


def test_repartitioning_changes_nothing(spark, odd_dir):
    reports, stores = read_reports(spark, odd_dir), read_stores(spark, odd_dir)
    a = _features(reports, stores)
    b = _features(reports.repartition(7, "ReportId"), stores.repartition(3))
    assert _rows(a) == _rows(b)


def test_training_dates_precede_test_dates(spark, mid_dir):
    split, cut = history.split_features(spark, mid_dir)
    got = split.groupBy("split").agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    b = {r["split"]: (r["lo"], r["hi"]) for r in got.collect()}
    assert b["train"][1] < b["test"][0]
    assert b["train"][1] == cut.train_end


def test_result_does_not_depend_on_redeliveries(spark, odd_dir):
    reports = read_reports(spark, odd_dir)
    doubled = reports.unionByName(reports.filter(F.col("Store") % 3 == 0))
    assert _rows(settled_history(reports)) == _rows(settled_history(doubled))
