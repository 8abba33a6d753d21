"""Weekly sales plans."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfcast.plans.planning import plan_weekly_sales, weekly_plan


def test_weeks_of_made_up_forecasts(spark):
    day = lambda k: dt.date(2023, 11, 5) + dt.timedelta(days=k)  # a Sunday
    asked = [(1, 1, day(0), 100.0), (2, 1, day(1), 200.0), (4, 1, day(1), 999.0), (3, 2, day(1), 50.0), (5, 9, day(2), 10.0)]
    forecasts = spark.createDataFrame(asked, "Id long, Store long, Date date, prediction double")
    year = dt.timedelta(days=364)
    history = spark.createDataFrame([(1, day(1) - year, 160), (2, day(1) - year, None), (9, day(2) - year, 0)], "Store long, Date date, Sales long")
    stores = spark.createDataFrame([(1, "a"), (2, "a")], "Store long, StoreType string")
    rows = {(r.level, r.week_start.day, r.StoreType, r.Store): tuple(r)[4:] for r in weekly_plan(forecasts, history, stores).collect()}
    assert rows == {
        ("chain", 30, None, None): (1, 100, 0, 0, None), ("store_type", 30, "a", None): (1, 100, 0, 0, None), ("store", 30, "a", 1): (1, 100, 0, 0, None),
        ("chain", 6, None, None): (3, 260, 2, 160, pytest.approx(210 / 160 - 1)),
        ("store_type", 6, "a", None): (2, 250, 1, 160, 0.25), ("store_type", 6, None, None): (1, 10, 1, 0, None),
        ("store", 6, "a", 1): (1, 200, 1, 160, 0.25), ("store", 6, "a", 2): (1, 50, 0, 0, None), ("store", 6, None, 9): (1, 10, 1, 0, None),
    }
    assert weekly_plan(forecasts.limit(0), history, stores).count() == 0


def test_levels_add_up(spark, small_dir):
    plan = plan_weekly_sales(spark, small_dir).toPandas()
    sums = plan.groupby(["week_start", "level"])[["store_days", "forecast_sales", "compared_days", "last_year_sales"]].sum().unstack("level")
    assert len(sums) == 6 or len(sums) == 7
    for measure in ("store_days", "forecast_sales", "compared_days", "last_year_sales"):
        for level in ("store", "store_type"):
            assert sums[measure][level].tolist() == pytest.approx(sums[measure]["chain"].tolist())
