"""Differences between what the model was trained on, or sold before, and what comes now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.features import join_stores
from shelfcast.operators.ranking import with_running_sums
from shelfcast.plans.common import settled
from shelfcast.plans.history import FEATURE_PROFILE_COLUMNS, build_forecast_features, split_features
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import read_stores


def _value_counts(rows: DataFrame, columns: list[str], side: str) -> DataFrame:
    """How often each value of each column occurs: as ``number``, or ``word`` for texts."""
    kinds = dict(rows.dtypes)
    value = lambda c, text: F.col(c).cast("string" if text else "double") if (kinds[c] == "string") == text else F.lit(None)
    pairs = [F.struct(F.lit(c).alias("feature"), value(c, False).cast("double").alias("number"), value(c, True).cast("string").alias("word")) for c in columns]
    long = rows.select(F.inline(F.array(*pairs))).withColumn("number", F.nanvl("number", F.lit(None)) + F.lit(0.0))
    return long.groupBy("feature", "number", "word").agg(F.count("*").alias(side))


def feature_drift(before: DataFrame, now: DataFrame, columns: list[str]) -> DataFrame:
    """For each column, how far the distribution of its values has moved from ``before`` to ``now``.

    ``distance`` of numbers is the greatest difference between the shares of values up to any
    number; of texts it is half the sum of the differences between their shares. ``outside_share`` is
    the share of new values out of the old range, or of new texts that are not among the old ones.
    Figures that need a side without values are null. Values are counted once and their
    running sums carried over ranges of sorted values, so no task sees a whole column.
    """
    sides = _value_counts(before, columns, "old").unionByName(_value_counts(now, columns, "new"), allowMissingColumns=True)
    counts = sides.groupBy("feature", "number", "word").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("old", "new")))
    counts = materialize(counts)
    filled = F.col("number").isNotNull() | F.col("word").isNotNull()
    totals = counts.groupBy("feature").agg(
        *(F.sum(c).alias(f"{c}_rows") for c in ("old", "new")),
        *(F.sum(F.when(filled, F.col(c)).otherwise(0)).alias(f"{c}_values") for c in ("old", "new")),
        *(f(F.when(F.col("old") > 0, F.col("number"))).alias(name) for f, name in ((F.min, "least"), (F.max, "greatest"))),
    )
    totals = F.broadcast(materialize(totals))  # one row for each column
    share = lambda c, suffix="": F.try_divide(F.col(f"{c}{suffix}").cast("double"), F.col(f"{c}_values"))

    numbers = with_running_sums(counts.where("number IS NOT NULL"), "feature", "number", "old", "new").join(totals, "feature")
    beyond = (F.col("number") < F.col("least")) | (F.col("number") > F.col("greatest"))
    of_numbers = numbers.groupBy("feature").agg(
        F.max(F.abs(share("old", "_upto") - share("new", "_upto"))).alias("distance"), F.sum(F.when(beyond, F.col("new")).otherwise(0)).alias("outside")
    )
    words = counts.where("word IS NOT NULL").join(totals, "feature")
    of_words = words.groupBy("feature").agg(
        (F.sum(F.abs(share("old") - share("new"))) / 2).alias("distance"), F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("outside")
    )
    null_share = lambda c: F.try_divide((F.col(f"{c}_rows") - F.col(f"{c}_values")).cast("double"), F.col(f"{c}_rows"))
    outside = F.when(F.col("old_values") > 0, F.try_divide(F.col("outside").cast("double"), F.col("new_values")))
    return totals.join(of_numbers.unionByName(of_words), "feature", "left").select(
        "feature", null_share("old").alias("train_null_share"), null_share("new").alias("request_null_share"), "distance", outside.alias("outside_share")
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model feature of the forecast requests compared with the training rows."""
    split, _ = split_features(spark, data_dir)
    return feature_drift(split.where("split = 'train'"), build_forecast_features(spark, data_dir), FEATURE_PROFILE_COLUMNS)


SLUMP = ("2022-06-15", "2022-11-30")
YEAR_BEFORE = ("2021-06-15", "2021-11-30")


def explain_sales_slump(spark: SparkSession, data_dir: str, slump: tuple = SLUMP, base: tuple = YEAR_BEFORE) -> DataFrame:
    """Change of sales against the year before, as trading days x customers a day x sales per customer.

    One row for each store type and one, with a null type, for all stores; both come from one aggregation.
    """
    rows = join_stores(settled(spark, data_dir, columns=["Sales", "Customers", "Open"]), read_stores(spark, data_dir), "inner")
    period = F.when(F.col("Date").between(*map(F.lit, slump)), "slump").when(F.col("Date").between(*map(F.lit, base)), "base")
    traded = rows.where("Open = 1 AND Sales IS NOT NULL AND Customers IS NOT NULL").withColumn("period", period).where("period IS NOT NULL")
    total = lambda value, p: F.coalesce(F.sum(F.when(F.col("period") == p, value)), F.lit(0))
    measures = {"sales": F.col("Sales"), "customers": F.col("Customers"), "days": F.lit(1)}
    sums = traded.select("StoreType", "Sales", "Customers", "period").cube("StoreType").agg(
        F.grouping("StoreType").alias("all_stores"), *(total(v, p).cast("long").alias(f"{p}_{m}") for m, v in measures.items() for p in ("base", "slump"))
    )
    per = lambda p, a, b: F.try_divide(F.col(f"{p}_{a}").cast("double"), F.col(f"{p}_{b}").cast("double"))
    change = lambda a, b: F.try_divide(per("slump", a, b), per("base", a, b))
    whole = lambda a: F.try_divide(F.col(f"slump_{a}").cast("double"), F.col(f"base_{a}").cast("double"))
    # a store without a type counts in the total only
    return sums.where("all_stores = 1 AND base_days + slump_days > 0 OR StoreType IS NOT NULL").select(
        "StoreType", "base_sales", "slump_sales", whole("sales").alias("sales_ratio"), whole("days").alias("days_ratio"),
        change("customers", "days").alias("customers_ratio"), change("sales", "customers").alias("spend_ratio"),
    )


EXPLAIN_SALES_SLUMP_SQL = """
WITH valid AS (
    SELECT * REPLACE (CAST(Date AS DATE) AS Date) FROM daily_reports
    WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
),
h AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY Store, Date ORDER BY ReportedAt DESC, ReportId DESC) = 1),
p AS (
    SELECT StoreType, Sales, Customers, Date BETWEEN DATE '2022-06-15' AND DATE '2022-11-30' AS slump
    FROM h JOIN stores USING (Store)
    WHERE Open = 1 AND Sales IS NOT NULL AND Customers IS NOT NULL
      AND (Date BETWEEN DATE '2022-06-15' AND DATE '2022-11-30' OR Date BETWEEN DATE '2021-06-15' AND DATE '2021-11-30')
),
g AS (
    SELECT StoreType, coalesce(sum(Sales) FILTER (WHERE NOT slump), 0) AS bs, coalesce(sum(Sales) FILTER (WHERE slump), 0) AS ss,
           coalesce(sum(Customers) FILTER (WHERE NOT slump), 0) AS bc, coalesce(sum(Customers) FILTER (WHERE slump), 0) AS sc,
           count(*) FILTER (WHERE NOT slump) AS bd, count(*) FILTER (WHERE slump) AS sd
    FROM p WHERE StoreType IS NOT NULL GROUP BY StoreType
    UNION ALL
    SELECT NULL, coalesce(sum(Sales) FILTER (WHERE NOT slump), 0), coalesce(sum(Sales) FILTER (WHERE slump), 0),
           coalesce(sum(Customers) FILTER (WHERE NOT slump), 0), coalesce(sum(Customers) FILTER (WHERE slump), 0),
           count(*) FILTER (WHERE NOT slump), count(*) FILTER (WHERE slump)
    FROM p HAVING count(*) > 0
)
SELECT StoreType, CAST(bs AS BIGINT) AS base_sales, CAST(ss AS BIGINT) AS slump_sales, ss / nullif(bs, 0) AS sales_ratio,
       sd / nullif(bd, 0) AS days_ratio, (sc / nullif(sd, 0)) / nullif(bc / nullif(bd, 0), 0) AS customers_ratio,
       (ss / nullif(sc, 0)) / nullif(bs / nullif(bc, 0), 0) AS spend_ratio
FROM g
"""
