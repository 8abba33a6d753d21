"""Column summaries with exact interpolated quantiles, without holding a column in one task.

Quartile q of n values is the value at 0-based position ``t = q (n - 1)`` of
the sorted values, interpolated between positions ``floor(t)`` and
``ceil(t)``. Sorting a column in one place, or keeping one count per
distinct value in one aggregation buffer, does not scale to a column with
billions of distinct values. Instead:

1. One aggregation over the (group, column, value) rows gives n, mean,
   sample deviation, min, max and an approximate distinct count.
2. Each quantile target keeps a bracket ``[lo, hi]`` known to contain both
   positions. For columns with many distinct values, a round computes an
   approximate quantile grid of the values inside each bracket (a mergeable
   sketch whose rank error is a twentieth of the grid spacing) and narrows
   the bracket to the grid cells around the positions: about 60 times fewer
   values per round.
3. Once a bracket holds few distinct values, one aggregation collects its
   (value, count) pairs and the count below it, and the positions are read
   off exactly.

Every step is a distributed aggregation over the caller's (checkpointed)
rows; the driver only sees per-target grid points and the final small
brackets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 200
ACCURACY = 20 * GRID
MAX_BRACKET_VALUES = 5000
MAX_ROUNDS = 12
NO_GROUP = ""


@dataclass
class Summary:
    count: int
    mean: float | None
    std: float | None
    min: float | None
    max: float | None
    quantiles: list[float | None] = field(default_factory=list)


@dataclass
class _Target:
    key: tuple
    q: float
    n: int
    lo: float
    hi: float
    done: bool = False

    @property
    def positions(self) -> tuple[int, int]:
        t = self.q * (self.n - 1)
        return math.floor(t), math.ceil(t)


def _long(df: DataFrame, columns: list[str], group_col: str | None) -> DataFrame:
    g = F.col(group_col) if group_col else F.lit(NO_GROUP).cast("string")
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("x")) for c in columns])
    out = df.select(g.alias("g"), F.inline(pairs))
    return out.filter(F.col("x").isNotNull() & ~F.isnan("x"))


def _targets_frame(spark, targets: list[_Target], group_type: str) -> DataFrame:
    rows = [(i, t.key[0], t.key[1], float(t.lo), float(t.hi)) for i, t in enumerate(targets)]
    return spark.createDataFrame(rows, f"tid int, g {group_type}, k string, lo double, hi double")


def _join(long: DataFrame, tf: DataFrame) -> DataFrame:
    """Values joined to their targets; the targets table is a few rows per column."""
    cond = long["g"].eqNullSafe(tf["g"]) & (long["k"] == tf["k"])
    return long.join(F.broadcast(tf), cond).select(long["x"], tf["tid"], tf["lo"], tf["hi"])


def _narrow(spark, long: DataFrame, targets: list[_Target], group_type: str) -> None:
    grid = [j / GRID for j in range(GRID + 1)]
    for _ in range(MAX_ROUNDS):
        open_targets = [t for t in targets if not t.done]
        if not open_targets:
            return
        j = _join(long, _targets_frame(spark, open_targets, group_type))
        inside = (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi"))
        xin = F.when(inside, F.col("x"))
        got = j.groupBy("tid").agg(
            F.count_if(F.col("x") < F.col("lo")).alias("below"),
            F.count_if(inside).alias("rows_in"),
            F.approx_count_distinct(xin).alias("distinct_in"),
            F.percentile_approx(xin, grid, ACCURACY).alias("grid"),
        ).collect()
        for r in got:
            t = open_targets[r["tid"]]
            if r["distinct_in"] <= MAX_BRACKET_VALUES:
                t.done = True
                continue
            below, rows_in = int(r["below"]), int(r["rows_in"])
            p0, p1 = t.positions
            cuts = [float(v) for v in r["grid"]]
            j0 = min(GRID - 1, max(0, math.floor((p0 - below) * GRID / rows_in)))
            j1 = min(GRID - 1, max(0, math.floor((p1 - below) * GRID / rows_in)))
            t.lo, t.hi = cuts[max(j0 - 1, 0)], cuts[min(j1 + 2, GRID)]
    if any(not t.done for t in targets):
        raise RuntimeError(f"quantiles are not narrowed down after {MAX_ROUNDS} rounds")


def _read_off(spark, long: DataFrame, targets: list[_Target], group_type: str) -> list[float]:
    """Exact interpolated value of every target from its bracket's (value, count) pairs.

    Each value row meets one row holding all brackets of its column, so rows
    are not multiplied per target: one aggregation counts the values below
    each bracket, another counts the values inside any bracket.
    """
    keys = sorted({t.key for t in targets}, key=str)
    slot_of = {}
    per_key: dict[tuple, list[_Target]] = {k: [] for k in keys}
    for t in targets:
        slot_of[id(t)] = len(per_key[t.key])
        per_key[t.key].append(t)
    width = max(len(v) for v in per_key.values())
    rows = []
    for k in keys:
        ts = per_key[k] + [per_key[k][-1]] * (width - len(per_key[k]))
        rows.append((k[0], k[1], *[float(x) for t in ts for x in (t.lo, t.hi)]))
    bounds = ", ".join(f"lo{i} double, hi{i} double" for i in range(width))
    tf = spark.createDataFrame(rows, f"g {group_type}, k string, {bounds}")
    cond = long["g"].eqNullSafe(tf["g"]) & (long["k"] == tf["k"])
    j = long.join(F.broadcast(tf), cond).select(long["g"], long["k"], long["x"], *[tf[c] for c in tf.columns[2:]])
    x = F.col("x")
    below_rows = j.groupBy("g", "k").agg(
        *[F.count_if(x < F.col(f"lo{i}")).alias(f"b{i}") for i in range(width)]
    ).collect()
    inside = None
    for i in range(width):
        term = (x >= F.col(f"lo{i}")) & (x <= F.col(f"hi{i}"))
        inside = term if inside is None else inside | term
    pairs = j.filter(inside).groupBy("g", "k", "x").agg(F.count(F.lit(1)).alias("c")).collect()
    below = {(r["g"], r["k"]): [int(r[f"b{i}"]) for i in range(width)] for r in below_rows}
    values: dict[tuple, list[tuple[float, int]]] = {}
    for r in pairs:
        values.setdefault((r["g"], r["k"]), []).append((float(r["x"]), int(r["c"])))
    out = []
    for t in targets:
        vals = sorted((v, c) for v, c in values.get(t.key, []) if t.lo <= v <= t.hi)
        start = below.get(t.key, [0] * width)[slot_of[id(t)]]

        def at(pos: int, vals=vals, start=start, t=t) -> float:
            seen = start
            for v, c in vals:
                seen += c
                if pos < seen:
                    return v
            raise ArithmeticError(f"position {pos} outside the bracket of {t.key}")

        p0, p1 = t.positions
        v0, v1 = at(p0), at(p1)
        out.append(v0 + (v1 - v0) * (t.q * (t.n - 1) - p0))
    return out


def summarize(
    df: DataFrame, columns: list[str], probs: list[float], group_col: str | None = None
) -> dict[tuple, Summary]:
    """Count, mean, sample deviation, min, max and exact quantiles per (group, column).

    Keys are ``(group value, column name)``; with no group column the group
    value is ``NO_GROUP``. A (group, column) without values is absent.
    ``df`` is scanned several times, so pass checkpointed or cheap rows.
    """
    spark = df.sparkSession
    group_type = df.schema[group_col].dataType.simpleString() if group_col else "string"
    long = _long(df, columns, group_col)
    stats = long.groupBy("g", "k").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.approx_count_distinct("x").alias("distinct"),
    ).collect()
    summaries = {
        (r["g"], r["k"]): Summary(int(r["n"]), r["mean"], r["std"], r["lo"], r["hi"]) for r in stats
    }
    targets = []
    for r in stats:
        for q in probs:
            t = _Target((r["g"], r["k"]), q, int(r["n"]), float(r["lo"]), float(r["hi"]))
            t.done = t.lo == t.hi or r["distinct"] <= MAX_BRACKET_VALUES
            targets.append(t)
    _narrow(spark, long, targets, group_type)
    values = _read_off(spark, long, targets, group_type) if targets else []
    for t, v in zip(targets, values):
        summaries[t.key].quantiles.append(v)
    return summaries
