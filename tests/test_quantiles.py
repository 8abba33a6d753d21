"""Exact distributed quantiles against NumPy, with the narrowing rounds forced."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import quantiles as Q


@pytest.fixture
def tight(monkeypatch):
    """Force several narrowing rounds even on small data."""
    monkeypatch.setattr(Q, "MAX_BRACKET_VALUES", 50)
    monkeypatch.setattr(Q, "GRID", 20)
    monkeypatch.setattr(Q, "ACCURACY", 400)


def _frame(spark, n=20000):
    # Made-up values: many distinct doubles, a heavy tie at 0, nulls, and one group with a single value.
    rng = np.random.default_rng(7)
    x = rng.lognormal(3, 1.5, n)
    x[: n // 5] = 0.0
    rows = [("a" if i % 3 else "b", float(v) if i % 97 else None) for i, v in enumerate(x)]
    rows.append(("c", 5.0))
    return spark.createDataFrame(rows, "g string, x double")


@pytest.mark.parametrize("probs", [[0.25, 0.5, 0.75], [0.0, 0.1, 0.999, 1.0]])
def test_matches_numpy_with_forced_rounds(spark, tight, probs):
    df = _frame(spark)
    pdf = df.toPandas()
    got = Q.summarize(df, ["x"], probs, "g")
    for g, part in pdf.groupby("g"):
        vals = part["x"].dropna().to_numpy()
        s = got[(g, "x")]
        assert s.count == len(vals)
        expected = np.quantile(vals, probs, method="linear")
        assert np.allclose(s.quantiles, expected, rtol=1e-12, atol=1e-12)
        assert s.min == vals.min() and s.max == vals.max()


def test_ungrouped_and_empty_columns(spark, tight):
    df = _frame(spark).withColumn("empty", F.lit(None).cast("double"))
    got = Q.summarize(df, ["x", "empty"], [0.5])
    vals = df.toPandas()["x"].dropna().to_numpy()
    assert np.isclose(got[(Q.NO_GROUP, "x")].quantiles[0], np.median(vals))
    assert (Q.NO_GROUP, "empty") not in got
