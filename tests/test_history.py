"""Curation, cleaning, features, split and naive baselines against reference SQL and hand cases."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import check_against_sql, run_reference_sql, sf_dir

from shelfcast.plans import baselines as B
from shelfcast.plans import curation as C
from shelfcast.plans import history as H

SQL_CASES = [
    (C.ingest_daily_reports, C.CURATED_HISTORY_SQL),
    (C.quarantine_invalid_reports, C.QUARANTINE_SQL),
    (C.upsert_late_reports, C.CURATED_HISTORY_SQL),
    (C.ingest_stores, C.CURATED_STORES_SQL),
    (C.ingest_forecast_requests, C.CURATED_REQUESTS_SQL),
    (H.prepare_training_features, H.PREPARE_TRAINING_FEATURES_SQL),
    (H.save_chronological_split, H.SAVE_CHRONOLOGICAL_SPLIT_SQL),
    (H.feature_null_profile, H.FEATURE_NULL_PROFILE_SQL),
    (H.time_series_fold_bounds, H.TIME_SERIES_FOLD_BOUNDS_SQL),
    (B.naive_baseline_metrics, B.NAIVE_BASELINE_METRICS_SQL),
    (B.naive_holdout_residuals, B.NAIVE_HOLDOUT_RESIDUALS_SQL),
    (B.naive_store_errors, B.NAIVE_STORE_ERRORS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    d = sf_dir(folder)
    check_against_sql(job(spark, d), d, sql, rel=1e-9, abs_tol=1e-6)


def test_rerun_of_ingest_replaces(spark, odd_dir):
    first = C.ingest_daily_reports(spark, odd_dir).count()
    second = C.ingest_daily_reports(spark, odd_dir).count()
    assert first == second


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from shelfcast.sources.tables import read_reports

    merged = C.upsert_late_reports(spark, odd_dir)
    rows = sorted(merged.collect())
    path = str(tmp_path / "curated")
    reports = read_reports(spark, odd_dir)
    C.write_history(
        C.curated_history(reports.filter(F.col("ReportedAt") < C.wall_clock(C.UPSERT_CUTOFF))), path
    )
    batch = reports.filter(F.col("ReportedAt") >= C.wall_clock(C.UPSERT_CUTOFF))
    C.merge_reports(spark, batch, path, str(tmp_path / "staging"))
    C.merge_reports(spark, batch, path, str(tmp_path / "staging"))
    assert sorted(C.read_history(spark, path).collect()) == rows


def test_merge_recovers_from_an_interrupted_apply(spark, odd_dir, tmp_path):
    import glob
    import shutil

    from pyspark.sql import functions as F

    from shelfcast.sources.tables import read_reports

    expected = sorted(C.upsert_late_reports(spark, odd_dir).collect())
    reports = read_reports(spark, odd_dir)
    initial = reports.filter(F.col("ReportedAt") < C.wall_clock(C.UPSERT_CUTOFF))
    batch = reports.filter(F.col("ReportedAt") >= C.wall_clock(C.UPSERT_CUTOFF))
    path, root = str(tmp_path / "curated"), str(tmp_path / "staging")
    C.write_history(C.curated_history(initial), path)
    assert C.stage_merge(spark, batch, path, f"{root}/merge")
    # An apply that failed part-way: the touched months were cleared, none rewritten.
    for month_dir in glob.glob(f"{root}/merge/{C.MONTH}=*"):
        shutil.rmtree(f"{path}/{month_dir.rsplit('/', 1)[-1]}", ignore_errors=True)
    C.merge_reports(spark, batch, path, root)
    assert sorted(C.read_history(spark, path).collect()) == expected


def test_store_key_check_rejects_conflicting_rows(spark, tmp_path):
    from shelfcast.sources.schemas import STORES

    d = tmp_path / "data"
    d.mkdir()
    # Made-up store rows: one store number with two different rows.
    rows = [(1, "a", "a", 10.0, None, None, 0, None, None, None),
            (1, "b", "a", 10.0, None, None, 0, None, None, None)]
    spark.createDataFrame(rows, STORES).write.parquet(str(d / "stores.parquet"))
    with pytest.raises(ValueError):
        C.ingest_stores(spark, str(d))


def test_cleaning_boundaries(spark):
    from shelfcast.operators.cleaning import clean_history

    # Made-up (Sales, Customers) pairs on both sides of each rule's threshold.
    rows = [(0, 0), (6, 1), (7, 1), (402, 50), (403, 50), (5000, 6999), (5000, 7000),
            (40000, 3000), (40001, 3000), (None, 10), (5000, None), (-1, 5), (-2, 5)]
    df = spark.createDataFrame(rows, "Sales bigint, Customers bigint")
    out = sorted((r.Sales, r.Customers) for r in clean_history(df).collect())
    assert out == sorted([(0, 0), (6, 1), (403, 50), (5000, 6999), (40000, 3000), (0, 3000), (-1, 5)])


def test_window_features_hand_case(spark):
    from shelfcast.operators.features import window_feature_columns

    # Made-up sales of two stores, worked out by hand.
    rows = [(1, 1, 1000), (1, 2, 2000), (1, 3, 3000), (1, 4, 4000), (2, 1, 500), (2, 2, 700), (2, 3, 900)]
    df = spark.createDataFrame(rows, "Store int, d int, Sales bigint")
    from pyspark.sql import Window

    w = Window.partitionBy("Store").orderBy("d")
    got = {(r.Store, r.d): r for r in df.withColumns(window_feature_columns("Sales", w)).collect()}
    assert got[(1, 1)].lag1 is None and got[(1, 1)].rolling_3 is None
    assert got[(1, 3)].rolling_3 == 1500 and got[(1, 4)].rolling_3 == 2000
    assert got[(2, 1)].rolling_3 is None and got[(2, 2)].rolling_3 == 500
    assert got[(2, 3)].diff1 == 200 and got[(2, 3)].rolling_3 == 600


def test_request_features_take_lags_from_history(spark):
    from shelfcast.operators.features import request_features

    # Made-up history of one store and four requests after it.
    hist = spark.createDataFrame(
        [(1, dt.date(2020, 1, d), s) for d, s in [(1, 1000), (2, 2000), (3, 3000), (4, 4000)]],
        "Store bigint, Date date, Sales bigint",
    )
    req = spark.createDataFrame(
        [(100 + d, 1, 5, dt.date(2020, 1, d), 1, 0, "0", 0) for d in (5, 6, 7, 8)],
        "Id bigint, Store bigint, DayOfWeek int, Date date, Open int, Promo int, StateHoliday string, SchoolHoliday int",
    )
    stores = spark.createDataFrame([], "Store bigint, StoreType string, Assortment string, CompetitionDistance double, "
                                       "CompetitionOpenSinceMonth int, CompetitionOpenSinceYear int, Promo2 int, "
                                       "Promo2SinceWeek int, Promo2SinceYear int, PromoInterval string")
    got = {r.Id: r for r in request_features(req, hist, stores).collect()}
    assert got[105].lag1 == 4000 and got[105].rolling_3 == 3000 and got[105].diff1 is None
    assert got[106].lag1 is None and got[106].rolling_3 == 3500
    assert got[107].rolling_3 == 4000
    assert got[108].rolling_3 is None and got[108].lag7 == 1000


def test_calendar_and_durations_hand_case(spark):
    from pyspark.sql import functions as F

    from shelfcast.operators.features import with_calendar_and_durations

    df = spark.createDataFrame(
        [(dt.date(2016, 1, 1), 2008, 9, 2010, 13)],
        "Date date, CompetitionOpenSinceYear int, CompetitionOpenSinceMonth int, Promo2SinceYear int, Promo2SinceWeek int",
    )
    r = with_calendar_and_durations(df).select("Year", "WeekOfYear", "competition_open", F.col("PromoOpen")).first()
    assert (r.Year, r.WeekOfYear, r.competition_open, r.PromoOpen) == (2016, 53, 88.0, 82.0)


def test_holdout_and_folds_hand_case(spark):
    from shelfcast.operators.splits import expanding_folds, holdout_cutoff

    ten = spark.createDataFrame([(dt.date(2020, 1, d),) for d in range(1, 11)], "Date date")
    cut = holdout_cutoff(ten, 0.2)
    assert cut.train_end == dt.date(2020, 1, 8) and cut.test_start == dt.date(2020, 1, 9)
    ninety = spark.createDataFrame([(dt.date(2020, 1, 1) + dt.timedelta(days=i),) for i in range(90)], "Date date")
    assert holdout_cutoff(ninety, 0.3).n_train_dates == 62
    folds = expanding_folds(ten, 3)
    assert [(f.train_end.day, f.valid_start.day, f.valid_end.day) for f in folds] == [(2, 3, 4), (4, 5, 6), (6, 7, 8)]


def test_every_report_is_quarantined_or_valid_never_both(spark, odd_dir):
    from shelfcast.operators.settle import valid_reports
    from shelfcast.sources.tables import read_reports

    reports = read_reports(spark, odd_dir)
    bad = {r[0] for r in C.quarantine_invalid_reports(spark, odd_dir).select("ReportId").collect()}
    good = {r[0] for r in valid_reports(reports).select("ReportId").distinct().collect()}
    every = {r[0] for r in reports.select("ReportId").distinct().collect()}
    assert not (bad & good) and (bad | good) == every


def test_cleaning_audit_steps_chain(spark, odd_dir):
    rows = sorted(H.cleaning_rule_audit(spark, odd_dir).collect(), key=lambda r: r["step"])
    assert [r["rule"] for r in rows] == ["sales_log_range", "customers_limit", "sales_replacement"]
    for before, after in zip(rows, rows[1:]):
        assert after["rows_in"] == before["rows_out"]
    assert rows[-1]["rows_out"] == H.clean_sales_history(spark, odd_dir).count()


def test_residuals_and_store_errors_agree(spark, odd_dir):
    res = B.naive_holdout_residuals(spark, odd_dir).toPandas()
    assert ((res.actual - res.predicted - res.residual).abs() < 1e-9).all()
    assert (res.actual_min == res.actual.min()).all() and (res.actual_max == res.actual.max()).all()
    per_store = B.naive_store_errors(spark, odd_dir).toPandas()
    assert per_store["rows"].sum() == len(res)


def test_splits_refuse_empty_sides(spark):
    from shelfcast.operators.splits import expanding_folds, holdout_cutoff

    one = spark.createDataFrame([(dt.date(2020, 1, 1),)] * 3, "Date date")
    with pytest.raises(ValueError):
        holdout_cutoff(one, 0.2)
    three = spark.createDataFrame([(dt.date(2020, 1, d),) for d in (1, 2, 3)], "Date date")
    with pytest.raises(ValueError):
        expanding_folds(three, 3)


def test_naive_fold_scores_use_training_rows_only(spark, mid_dir):
    out = B.naive_fold_scores(spark, mid_dir).toPandas()
    assert sorted(out.fold.unique()) == [1, 2, 3]
    assert set(out.model) == {"train_mean", "lag1"}
    bounds = H.time_series_fold_bounds(spark, mid_dir).toPandas().set_index("fold")
    for r in out.itertuples():
        assert r.valid_rows == bounds.loc[r.fold, "valid_rows"]
    exp = run_reference_sql(mid_dir, H.FEATURES_SQL + "SELECT count(*) AS n FROM s WHERE split = 'train'")
    assert exp["n"][0] >= bounds["train_rows"].max()
