"""Holiday effects and the sales known on each morning."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import check_against_sql

from shelfcast.operators.known_sales import known_sales_features, report_versions
from shelfcast.plans import conditions


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (conditions.holiday_sales_effect, conditions.HOLIDAY_SALES_EFFECT_SQL),
    (conditions.point_in_time_features, conditions.POINT_IN_TIME_FEATURES_SQL),
])
def test_job_matches_reference_sql(spark, job, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql, rel=1e-9, abs_tol=1e-6)


def test_ordinary_days_have_usual_sales(spark, mid_dir):
    rows = conditions.holiday_sales_effect(spark, mid_dir).where("StateHoliday = '0' AND SchoolHoliday = 0").collect()
    assert rows and all(r.sales_ratio is None or r.sales_ratio == pytest.approx(1) for r in rows)


def test_late_and_corrected_reports_are_unknown_until_made(spark):
    # made-up reports of one store: the 2nd comes two days late, the 1st is corrected on the 3rd at midnight
    at = lambda day, hour=20: dt.datetime(2023, 5, day, hour)
    made = [("01", 500, at(1), 1), ("01", 900, at(3, 0), 2), ("02", 600, at(4), 3), ("03", 700, at(3), 4), ("04", 800, at(4), 5), ("05", 1000, None, 6), ("06", 1100, at(6), 7)]
    rows = [(1, f"2023-05-{day}", sales, 50, time, i) for day, sales, time, i in made]
    reports = spark.createDataFrame(rows, "Store long, Date string, Sales long, Customers long, ReportedAt timestamp_ntz, ReportId long")
    out = {r.Date.day: r for r in known_sales_features(report_versions(reports)).collect()}
    assert {d: (r.Sales, r.last_known_date and r.last_known_date.day, r.lag1, r.rolling_3) for d, r in out.items()} == {
        1: (900, None, None, None), 2: (600, 1, 500, 500), 3: (700, 1, 500, 500),
        4: (800, 3, 700, 800), 5: (1000, 4, 800, 700), 6: (1100, 4, 800, 700),
    }
    assert known_sales_features(report_versions(reports.limit(0))).count() == 0
