"""Forecasts under other conditions, drift of the inputs and the slump's parts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from compare import check_against_sql

from shelfcast.operators.ranking import with_running_sums
from shelfcast.plans import drift, history


def test_running_sums_over_many_ranges(spark):
    rows = [(g, float(i), i % 5) for g, n in (("a", 300), ("b", 1), ("c", 40)) for i in range(n)]
    summed = with_running_sums(spark.createDataFrame(rows, "g string, x double, n long").repartition(4), "g", "x", "n")
    assert {(r.g, r.x): r.n_upto for r in summed.collect()} == {(g, x): sum(m for h, y, m in rows if h == g and y <= x) for g, x, _ in rows}


def test_drift_matches_plain_distributions(spark):
    draw = np.random.default_rng(5)
    schema = "n double, word string, same int, gone double"
    old = [(float(draw.integers(30)), "abc"[draw.integers(3)], i % 4, 1.0) for i in range(400)] + [(None, None, 0, None), (float("nan"), "a", 0, None)]
    new = [(float(draw.integers(5, 40)), "bcd"[draw.integers(3)], i % 4, None) for i in range(400)] + [(None, "A", 0, None), (None, None, 0, None)]
    out = {r.feature: r for r in drift.feature_drift(*(spark.createDataFrame(x, schema) for x in (old, new)), ["n", "word", "same", "gone"]).collect()}
    a, b = ([r[0] for r in x if r[0] is not None and r[0] == r[0]] for x in (old, new))
    up = lambda values, x: sum(v <= x for v in values) / len(values)
    assert out["n"].distance == pytest.approx(max(abs(up(a, x) - up(b, x)) for x in a + b))
    assert out["n"].outside_share == pytest.approx(sum(not min(a) <= v <= max(a) for v in b) / len(b))
    assert out["n"].train_null_share == out["n"].request_null_share == 2 / 402
    a, b = ([r[1] for r in x if r[1]] for x in (old, new))
    assert out["word"].distance == pytest.approx(sum(abs(a.count(w) / len(a) - b.count(w) / len(b)) for w in set(a + b)) / 2)
    assert out["word"].outside_share == pytest.approx(sum(w not in a for w in b) / len(b))
    assert out["same"].distance == out["same"].outside_share == 0
    assert (out["gone"].request_null_share, out["gone"].distance, out["gone"].outside_share) == (1, None, None)
    empty = drift.feature_drift(spark.createDataFrame(old, schema), spark.createDataFrame([], schema), ["n", "word"]).collect()
    assert {(r.request_null_share, r.distance, r.outside_share) for r in empty} == {(None, None, None)}


def test_drift_of_requests_covers_every_feature(spark, small_dir):
    out = drift.request_feature_drift(spark, small_dir).toPandas()
    assert sorted(out.feature) == sorted(history.FEATURE_PROFILE_COLUMNS)
    assert out.drop(columns="feature").stack().between(0, 1).all()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_slump_parts(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    parts = drift.explain_sales_slump(spark, data_dir)
    check_against_sql(parts, data_dir, drift.EXPLAIN_SALES_SLUMP_SQL, rel=1e-9, abs_tol=1e-9)
    for r in parts.collect():
        if None not in r[3:]:
            assert r.sales_ratio == pytest.approx(r.days_ratio * r.customers_ratio * r.spend_ratio)
