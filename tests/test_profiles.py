"""Profiling jobs against their reference SQL, on regular and deliberately messy tables."""

from __future__ import annotations

import pytest
from compare import check_against_sql

from shelfcast.plans import profiles as P

CASES = [
    (P.closed_day_sales_total, P.CLOSED_DAY_SALES_TOTAL_SQL),
    (P.sunday_open_stores, P.SUNDAY_OPEN_STORES_SQL),
    (P.always_open_stores, P.ALWAYS_OPEN_STORES_SQL),
    (P.holiday_frequencies, P.HOLIDAY_FREQUENCIES_SQL),
    (P.top_customer_days, P.TOP_CUSTOMER_DAYS_SQL),
    (P.first_rows_preview, P.FIRST_ROWS_PREVIEW_SQL),
    (P.stores_missing_competition, P.STORES_MISSING_COMPETITION_SQL),
    (P.daily_sales_totals, P.DAILY_SALES_TOTALS_SQL),
    (P.promotion_intensity_by_period, P.PROMOTION_INTENSITY_BY_PERIOD_SQL),
    (P.weekly_sales_by_segment, P.WEEKLY_SALES_BY_SEGMENT_SQL),
    (P.promo2_effect_by_store_type, P.PROMO2_EFFECT_BY_STORE_TYPE_SQL),
    (P.describe_numeric_columns, P.DESCRIBE_NUMERIC_COLUMNS_SQL),
    (P.describe_store, P.DESCRIBE_STORE_SQL),
    (P.sales_distribution_by_store_type, P.SALES_DISTRIBUTION_BY_STORE_TYPE_SQL),
    (P.measure_histograms, P.MEASURE_HISTOGRAMS_SQL),
    (P.numeric_correlations, P.NUMERIC_CORRELATIONS_SQL),
    (P.sales_per_customer_outliers, P.SALES_PER_CUSTOMER_OUTLIERS_SQL),
    (P.missing_data_matrix, P.MISSING_DATA_MATRIX_SQL),
    (P.high_sales_per_customer_stores, P.HIGH_SALES_PER_CUSTOMER_STORES_SQL),
    (P.store_customer_histogram, P.STORE_CUSTOMER_HISTOGRAM_SQL),
    (P.declining_period_daily_log_sales, P.DECLINING_PERIOD_DAILY_LOG_SALES_SQL),
    (P.high_sales_per_customer_histogram, P.HIGH_SALES_PER_CUSTOMER_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_reference_sql(spark, job, sql, folder):
    from compare import sf_dir

    d = sf_dir(folder)
    check_against_sql(job(spark, d), d, sql, rel=1e-7, abs_tol=1e-6)


def test_absent_store_gives_no_summary_and_no_histogram(spark, small_dir):
    assert P.describe_store(spark, small_dir, store=999999).count() == 0
    assert P.store_customer_histogram(spark, small_dir, store=999999).count() == 0


def test_empty_slump_period_still_reports_both_periods(spark, small_dir):
    import datetime as dt

    out = {
        r["period"]: r
        for r in P.promotion_intensity_by_period(spark, small_dir, dt.date(1990, 1, 1), dt.date(1990, 1, 2)).collect()
    }
    assert out["declining"]["rows"] == 0 and out["declining"]["intensity"] is None
    assert out["stable"]["rows"] == P.store_joined(spark, small_dir).count()


def test_always_open_stores_agree_with_store_profiles(spark, odd_dir):
    from shelfcast.plans import quality

    always = {r["Store"]: r["days"] for r in P.always_open_stores(spark, odd_dir).collect()}
    profile = {r["Store"]: r for r in quality.store_profile(spark, odd_dir).collect()}
    expected = {s: r["days"] for s, r in profile.items() if r["open_days"] == r["days"]}
    assert always == expected


def test_sunday_stores_agree_with_store_profiles(spark, odd_dir):
    from shelfcast.plans import quality

    sunday = {r["Store"] for r in P.sunday_open_stores(spark, odd_dir).collect()}
    flagged = {r["Store"] for r in quality.store_profile(spark, odd_dir).collect() if r["sunday_open"]}
    assert sunday == flagged


def test_missing_matrix_is_stores_times_dates(spark, odd_dir):
    p = P.store_joined(spark, odd_dir, columns=["Sales"])
    stores, dates = p.select("Store").distinct().count(), p.select("Date").distinct().count()
    assert P.missing_data_matrix(spark, odd_dir).count() == stores * dates


def test_grouped_profiles_cover_every_row_once(spark, odd_dir):
    from pyspark.sql import functions as F

    n = P.store_joined(spark, odd_dir).count()
    for job in (P.weekly_sales_by_segment, P.daily_sales_totals):
        assert job(spark, odd_dir).agg(F.sum("rows")).first()[0] == n
    freq = P.holiday_frequencies(spark, odd_dir).toPandas()
    for _, part in freq.groupby("column_name"):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))


def test_histogram_counts_add_up(spark, mid_dir):
    from pyspark.sql import functions as F

    h = P.measure_histograms(spark, mid_dir)
    per = {r["measure"]: (r["n"], r["bins"]) for r in h.groupBy("measure").agg(
        F.sum("count").alias("n"), F.count("*").alias("bins")).collect()}
    assert set(per) == {"Sales", "log_sales", "Customers", "sales_per_customer"}
    assert all(b == 40 for _, b in per.values())
    p = P.store_joined(spark, mid_dir)
    assert per["Sales"][0] == p.filter(F.col("Sales").isNotNull()).count()
