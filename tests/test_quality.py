"""Feed audits against reference SQL, and approximate profiles against exact ranks."""

from __future__ import annotations

import bisect

import pytest
from compare import check_against_sql, run_reference_sql, sf_dir
from pyspark.sql import functions as F

from shelfcast.operators import profiling
from shelfcast.plans import quality as Q
from shelfcast.plans.common import with_settled
from shelfcast.sources import storage

CASES = [
    (Q.table_overview, Q.TABLE_OVERVIEW_SQL),
    (Q.duplicate_row_counts, Q.DUPLICATE_ROW_COUNTS_SQL),
    (Q.data_quality_report, Q.DATA_QUALITY_REPORT_SQL),
    (Q.correction_audit, Q.CORRECTION_AUDIT_SQL),
    (Q.report_lateness_profile, Q.REPORT_LATENESS_PROFILE_SQL),
    (Q.store_series_gaps, Q.STORE_SERIES_GAPS_SQL),
    (Q.daily_reporting_coverage, Q.DAILY_REPORTING_COVERAGE_SQL),
    (Q.store_attribute_checks, Q.STORE_ATTRIBUTE_CHECKS_SQL),
    (Q.store_key_audit, Q.STORE_KEY_AUDIT_SQL),
    (Q.forecast_request_coverage, Q.FORECAST_REQUEST_COVERAGE_SQL),
    (Q.store_profile, Q.STORE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_reference_sql(spark, job, sql, folder):
    d = sf_dir(folder)
    check_against_sql(job(spark, d), d, sql, rel=1e-9, abs_tol=1e-9)


def test_quality_report_lists_every_check_on_a_clean_feed(spark, tmp_path):
    import datetime as dt

    from shelfcast.sources.schemas import DAILY_REPORTS, FORECAST_REQUESTS, STORES

    # Made-up clean feed: two stores, two days each, one report per store-day.
    d = tmp_path / "clean"
    d.mkdir()
    reports = [
        (i, s, day.isoweekday(), day.isoformat(), 100 * s, 10, 1, 0, "0", 0, dt.datetime.combine(day, dt.time(20)))
        for i, (s, day) in enumerate(
            [(1, dt.date(2023, 1, 2)), (1, dt.date(2023, 1, 3)), (2, dt.date(2023, 1, 2)), (2, dt.date(2023, 1, 3))]
        )
    ]
    spark.createDataFrame(reports, DAILY_REPORTS).write.parquet(str(d / "daily_reports.parquet"))
    stores = [(s, "a", "a", 100.0, 1, 2000, 0, None, None, None) for s in (1, 2)]
    spark.createDataFrame(stores, STORES).write.parquet(str(d / "stores.parquet"))
    spark.createDataFrame([], FORECAST_REQUESTS).write.parquet(str(d / "forecast_requests.parquet"))
    got = {r["check_name"]: r["count"] for r in Q.data_quality_report(spark, str(d)).collect()}
    assert len(got) == 11
    assert got.pop("rows") == 4
    assert all(v == 0 for v in got.values()), got


def test_store_attribute_checks_name_failures_in_order(spark, tmp_path):
    from shelfcast.sources.schemas import STORES

    # Made-up store rows: one failing five checks, one failing two, one clean.
    d = tmp_path / "stores_only"
    d.mkdir()
    rows = [
        (1, "a", "a", None, 13, None, 1, None, 2010, None),
        (2, "b", "a", 10.0, 5, 2000, 0, 60, None, None),
        (3, "c", "b", 10.0, 5, 2000, 0, None, None, None),
    ]
    spark.createDataFrame(rows, STORES).write.parquet(str(d / "stores.parquet"))
    got = {r["Store"]: r["checks"] for r in Q.store_attribute_checks(spark, str(d)).collect()}
    assert got == {
        1: "promo2_missing_since,promo2_missing_interval,competition_partial_since,"
           "competition_unknown_distance,bad_month",
        2: "promo2_extra_fields,bad_week",
    }


def test_lateness_reports_add_up_to_valid_report_ids(spark, odd_dir):
    from pyspark.sql import functions as F

    total = Q.report_lateness_profile(spark, odd_dir).agg(F.sum("reports")).first()[0]
    exp = run_reference_sql(odd_dir, with_settled("SELECT count(DISTINCT ReportId) AS n FROM valid"))
    assert total == exp["n"][0]


def test_coverage_has_every_day_and_never_more_reporting_than_active(spark, odd_dir):
    import datetime as dt

    rows = sorted(Q.daily_reporting_coverage(spark, odd_dir).collect(), key=lambda r: r["Date"])
    days = [r["Date"] for r in rows]
    assert all(b - a == dt.timedelta(days=1) for a, b in zip(days, days[1:]))
    assert all(r["reporting_stores"] <= r["active_stores"] for r in rows)


def test_gaps_hold_no_reported_day(spark, odd_dir):
    from shelfcast.plans.common import settled

    gaps = Q.store_series_gaps(spark, odd_dir).collect()
    assert gaps and all(g["gap_days"] == (g["gap_end"] - g["gap_start"]).days + 1 > 0 for g in gaps)
    reported = {(r["Store"], r["Date"]) for r in settled(spark, odd_dir, columns=[]).select("Store", "Date").collect()}
    for g in gaps:
        assert (g["Store"], g["gap_start"]) not in reported and (g["Store"], g["gap_end"]) not in reported


def test_corrections_run_forward_in_time(spark, odd_dir):
    rows = Q.correction_audit(spark, odd_dir).collect()
    assert rows and all(r["reports"] >= 2 for r in rows)
    assert all(r["first_reported_at"] <= r["final_reported_at"] for r in rows)
    assert all(r["changed"] == (r["first_sales"] != r["final_sales"]) for r in rows)


def test_request_coverage_gaps_match_their_dates(spark, odd_dir):
    rows = Q.forecast_request_coverage(spark, odd_dir).collect()
    assert rows
    for r in rows:
        if r["last_history_date"] is None:
            assert r["gap_days"] is None and r["history_rows"] == 0
        else:
            assert r["gap_days"] == (r["first_request_date"] - r["last_history_date"]).days
        assert r["first_request_date"] <= r["last_request_date"]


def test_deciles_cover_every_store_type(spark, odd_dir):
    from shelfcast.plans.common import store_joined

    out = Q.approx_sales_quantiles_by_store_type(spark, odd_dir).toPandas()
    types = store_joined(spark, odd_dir, columns=["Sales"]).filter("Sales IS NOT NULL").select("StoreType").distinct()
    assert len(out) == 9 * types.count()
    assert sorted(out.q.unique().round(1)) == [round(0.1 * i, 1) for i in range(1, 10)]


def test_store_profiles_are_internally_consistent(spark, odd_dir):
    rows = Q.store_profile(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert r["first_date"] <= r["last_date"]
        assert 0 <= r["open_days"] <= r["days"] and 0 <= r["zero_sales_days"] <= r["days"]
        assert 0.0 <= r["promo_share"] <= 1.0


def test_store_key_audit_laws(spark, odd_dir):
    r = Q.store_key_audit(spark, odd_dir).first()
    assert r["history_rows"] == r["joined_rows"] + r["unmatched_rows"]
    assert r["history_stores"] == r["matched_stores"] + r["history_only_stores"]
    assert r["dimension_stores"] == r["matched_stores"] + r["dimension_only_stores"]


def test_table_overview_counts(spark, odd_dir):
    out = Q.table_overview(spark, odd_dir).toPandas()
    assert (out["non_null"] + out["nulls"] == out["rows"]).all()
    exp = run_reference_sql(odd_dir, "SELECT count(*) - count(Date) AS n FROM daily_reports")
    row = out[(out.table_name == "daily_reports") & (out.column_name == "Date")].iloc[0]
    assert row["nulls"] == exp["n"][0]
    assert row["type"] == "string"
    assert set(out[out.table_name == "daily_reports"]["type"]) >= {"bigint", "int", "string", "timestamp_ntz"}


def _within_rank(sorted_vals: list, value, q: float, slack: float) -> bool:
    """True when ``value`` sits at some 1-based position r with |r - q n| <= slack."""
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    if lo > hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= slack


def test_approx_sales_quantiles_within_rank_error(spark, mid_dir):
    out = Q.approx_sales_quantiles_by_store_type(spark, mid_dir).toPandas()
    exact = run_reference_sql(mid_dir, with_settled("SELECT StoreType, Sales FROM p WHERE Sales IS NOT NULL"))
    for st, grp in out.groupby("StoreType"):
        vals = sorted(exact[exact.StoreType == st]["Sales"].tolist())
        n = len(vals)
        assert (grp["n"] == n).all()
        grp = grp.sort_values("q")
        assert grp["approx_sales"].is_monotonic_increasing
        for q, v in zip(grp["q"], grp["approx_sales"]):
            assert _within_rank(vals, v, q, 0.01 * n + 1)


def test_approx_store_quartiles_within_rank_error(spark, odd_dir):
    out = Q.approx_store_sales_quartiles(spark, odd_dir).toPandas()
    exact = run_reference_sql(
        odd_dir, with_settled("SELECT Store, Sales FROM h WHERE Open = 1 AND Sales IS NOT NULL")
    )
    groups = {s: sorted(g["Sales"].tolist()) for s, g in exact.groupby("Store")}
    assert set(out["Store"]) == set(groups)
    for r in out.itertuples():
        vals = groups[r.Store]
        assert r.n == len(vals)
        assert r.approx_q25 <= r.approx_q50 <= r.approx_q75
        for q, v in ((0.25, r.approx_q25), (0.5, r.approx_q50), (0.75, r.approx_q75)):
            assert _within_rank(vals, v, q, 0.01 * len(vals) + 1)


def test_approx_distinct_stores_within_error(spark, odd_dir):
    out = Q.approx_distinct_stores_per_day(spark, odd_dir).toPandas()
    exact = run_reference_sql(
        odd_dir,
        with_settled("SELECT Date, count(DISTINCT Store) AS e FROM valid GROUP BY Date"),
    )
    m = out.merge(exact.assign(Date=exact.Date.dt.date), on="Date", how="outer")
    assert len(m) == len(exact) == len(out)
    assert ((m.approx_stores - m.e).abs() <= (0.05 * m.e).clip(lower=2)).all()


def test_large_tables_are_grouped_in_even_parts(spark, small_dir, monkeypatch):
    whole = spark.read.parquet(f"{small_dir}/daily_reports.parquet").coalesce(1)
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 1000)
    parts = storage.in_smaller_parts(whole)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == whole.count() > 1000 and len(sizes) % spark.sparkContext.defaultParallelism == 0 and max(sizes) < 1000
    assert parts.exceptAll(whole).count() == 0
    counts = profiling.duplicate_counts(whole, "daily_reports")
    assert "_nth" in counts._jdf.queryExecution().toString()
    assert counts.first().distinct_rows == whole.distinct().count()
