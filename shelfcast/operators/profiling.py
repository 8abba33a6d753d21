"""Data profiling: summaries, frequencies, histograms, correlations and null counts.

Each profile is a single aggregation over the table (several columns at once)
followed by an unpivot of the small result, so a profile of many columns still
costs one scan. Summaries with exact quartiles come from
``operators.quantiles.summarize``, which narrows brackets with mergeable
sketches instead of holding a column in one task; the ``approx_*`` jobs use
the sketches directly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.quantiles import NO_GROUP, Summary, summarize
from shelfcast.operators.ranking import with_number_in_group
from shelfcast.sources.storage import in_smaller_parts, materialize


def _null_if_nan(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c

QUARTILES = [0.25, 0.5, 0.75]


def describe(
    df: DataFrame, columns: list[str], name_col: str = "column_name", drop_if_empty: bool = False
) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Statistics run over each column's non-null values; a column without values
    has count 0 and nulls elsewhere. The sample deviation is null below two
    values. Quartile q sits at 0-based position ``q * (count - 1)`` of the
    sorted values, interpolated linearly; it is computed exactly by
    ``summarize`` without gathering a column in one task. With
    ``drop_if_empty`` an input without rows gives no rows at all.
    """
    spark = df.sparkSession
    df = materialize(df.select(*columns))
    if drop_if_empty and not df.take(1):
        return spark.createDataFrame([], _summary_schema(f"{name_col} string"))
    got = summarize(df, columns, QUARTILES)
    rows = [(c, *_summary_values(got.get((NO_GROUP, c)))) for c in columns]
    return spark.createDataFrame(rows, _summary_schema(f"{name_col} string"))


def describe_by(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """The ``describe`` statistics of one value column per group of a low-cardinality column."""
    spark = df.sparkSession
    df = materialize(df.select(group_col, value_col))
    gtype = df.schema[group_col].dataType.simpleString()
    got = summarize(df, [value_col], QUARTILES, group_col)
    groups = [r[0] for r in df.select(group_col).distinct().collect()]
    rows = [(g, *_summary_values(got.get((g, value_col)))) for g in groups]
    return spark.createDataFrame(rows, _summary_schema(f"{group_col} {gtype}"))


def _summary_schema(key: str) -> str:
    return f"{key}, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double"


def _summary_values(s: Summary | None) -> tuple:
    if s is None:
        return (0, None, None, None, None, None, None, None)
    q = s.quantiles + [None] * (len(QUARTILES) - len(s.quantiles))
    return (s.count, s.mean, s.std, s.min, q[0], q[1], q[2], s.max)


def column_overview(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type as read, row count, non-null and null counts (NaN counts as null)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(_null_if_nan(F.col(f.name), f.dataType)).alias(f"nn{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col("_rows").alias("rows"),
                F.col(f"nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    out = one.select(F.inline(rows))
    return out.withColumn("nulls", F.col("rows") - F.col("non_null"))


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows over all columns (nulls equal) and the copies beyond the first.

    The distinct count is a hash aggregation on every column with partial
    aggregation, so a group of identical copies is collapsed before the shuffle.
    A large table is dealt over more tasks first, since each keeps its distinct rows in memory.
    """
    counted = in_smaller_parts(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(
        F.lit(table_name).alias("table_name"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        "table_name",
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def frequencies(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Value counts of several columns, most frequent first, nulls left out.

    ``columns`` maps an output name to a text column. ``rank`` orders values
    within a column by count descending, then value in code-point order.
    """
    pairs = F.array(
        *[F.struct(F.lit(name).alias("column_name"), c.cast("string").alias("value")) for name, c in columns.items()]
    )
    long = df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = with_number_in_group(counts, "column_name", F.desc("count"), F.asc("value"), name="rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def histograms(spark, df: DataFrame, measures: dict[str, Column], bins: int = 40) -> DataFrame:
    """Equal-width histograms of several measures, empty bins included.

    Per measure, nulls are dropped; with lo and hi its extremes (widened by 0.5
    each way when equal) and ``w = (hi - lo) / bins``, bin b covers
    ``[lo + (b-1)w, lo + bw)`` and the last bin also holds hi. The extremes
    are one small aggregation whose result (two numbers per measure) is read
    back to set the bin edges; the counts are a second aggregation. The
    measures are checkpointed first so the two passes do not recompute the
    input plan.
    """
    names = list(measures)
    df = materialize(df.select(*[measures[n].cast("double").alias(f"_m{i}") for i, n in enumerate(names)]))
    measures = {n: F.col(f"_m{i}") for i, n in enumerate(names)}
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), measures[n].cast("double").alias("x")) for n in names]))
    ).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = {r["measure"]: (r["lo"], r["hi"]) for r in long.groupBy("measure").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    edges, bin_of = [], []
    for n in names:
        if n not in stats:
            continue
        lo, hi = stats[n]
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges.append((n, float(lo), float(hi)))
        place = F.floor((measures[n] - F.lit(float(lo))) / F.lit((float(hi) - float(lo)) / bins)) + 1
        counted = measures[n].isNotNull() & ~F.isnan(measures[n])
        bin_of.append(F.struct(F.lit(n).alias("measure"), F.when(counted, F.least(place, F.lit(bins))).cast("int").alias("bin")))
    schema = "measure string, lo double, hi double"
    edge_df = spark.createDataFrame(edges, schema)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    all_bins = edge_df.select(
        "measure", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    binned = df.select(F.inline(F.array(*bin_of))).filter("bin is not null") if bin_of else all_bins.select("measure", "bin").limit(0)
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    return all_bins.join(counts, on=["measure", "bin"], how="left").select(
        "measure",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every pair (a later than b in ``columns``), long form.

    Each pair uses the rows where both values are non-null; the result is null
    when fewer than two such rows exist or either column is constant over them.

    Rows are grouped by their pattern of null columns (a handful of groups),
    and each group sums the values and cross-products of the columns, shifted
    by the column means so the sums stay well conditioned. A pair then adds up
    the groups where both of its columns are present. The projected input is
    checkpointed first, so its plan runs once for both passes. The cost is one pass for
    the means and one aggregation with about k^2 / 2 plain sums, instead of a
    separate co-moment aggregate per pair; only the per-pattern sums (a few
    rows of numbers) are read back to combine the pairs.
    """
    k = len(columns)
    df = materialize(df.select(*columns))
    xs = [F.col(c).cast("double") for c in columns]
    xs = [F.nanvl(x, F.lit(None).cast("double")) for x in xs]
    means = df.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]).first()
    zs = [x - F.lit(float(means[f"m{i}"] or 0.0)) for i, x in enumerate(xs)]
    pattern = sum((F.when(x.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, x in enumerate(xs)), F.lit(0))
    base = df.select(pattern.cast("bigint").alias("_p"), *[z.alias(f"z{i}") for i, z in enumerate(zs)])
    z = [F.coalesce(F.col(f"z{i}"), F.lit(0.0)) for i in range(k)]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        aggs += [F.sum(z[i]).alias(f"s{i}"), F.min(f"z{i}").alias(f"lo{i}"), F.max(f"z{i}").alias(f"hi{i}")]
        for j in range(i + 1):
            aggs.append(F.sum(z[i] * z[j]).alias(f"q{i}_{j}"))
    groups = base.groupBy("_p").agg(*aggs).collect()
    rows = []
    for i in range(k):
        for j in range(i):
            mask = (1 << i) | (1 << j)
            sel = [g for g in groups if (g["_p"] & mask) == 0]
            n = sum(g["n"] for g in sel)
            corr = None
            if n >= 2:
                sa = sum(g[f"s{i}"] for g in sel)
                sb = sum(g[f"s{j}"] for g in sel)
                sxx = sum(g[f"q{i}_{i}"] for g in sel) - sa * sa / n
                syy = sum(g[f"q{j}_{j}"] for g in sel) - sb * sb / n
                sxy = sum(g[f"q{i}_{j}"] for g in sel) - sa * sb / n
                varies_a = min(g[f"lo{i}"] for g in sel) < max(g[f"hi{i}"] for g in sel)
                varies_b = min(g[f"lo{j}"] for g in sel) < max(g[f"hi{j}"] for g in sel)
                if varies_a and varies_b and sxx > 0 and syy > 0:
                    corr = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
            rows.append((columns[i], columns[j], int(n), corr))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n bigint, corr double")
