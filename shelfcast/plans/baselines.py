"""Naive forecasts on the chronological holdout and the cross-validation folds.

These are the yardsticks any trained model must beat: the training mean and
the previous-row (``lag1``), previous-week-row (``lag7``) and rolling-mean
features of each row, a missing feature counting as 0. Metrics are single
aggregations over the test rows; the only values read back to the driver are
the training mean and the holdout's actual range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.metrics import forecast_errors, r2_from
from shelfcast.operators.splits import expanding_folds
from shelfcast.plans.history import FEATURES_SQL, split_features

NAIVE_FEATURES = ["lag1", "lag7", "rolling_7"]


def naive_forecasts(split: DataFrame) -> tuple[DataFrame, dict[str, F.Column]]:
    """Test rows and the naive forecast columns of Sales, including the training mean."""
    train_mean = split.filter(F.col("split") == "train").agg(F.avg(F.col("Sales").cast("double"))).first()[0]
    test = split.filter(F.col("split") == "test")
    forecasts = {"train_mean": F.lit(train_mean).cast("double")}
    for c in NAIVE_FEATURES:
        forecasts[c] = F.coalesce(F.col(c), F.lit(0.0))
    return test, forecasts


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and R2 of the naive forecasts of holdout sales."""
    split, _ = split_features(spark, data_dir)
    test, forecasts = naive_forecasts(split)
    out = forecast_errors(test, "Sales", forecasts, name_col="model")
    return out.select("model", "MSE", "RMSE", "R2")


def naive_holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, previous-row forecast and residual per holdout store-day, with the actual range."""
    split, _ = split_features(spark, data_dir)
    test = split.filter(F.col("split") == "test")
    lo, hi = test.agg(F.min("Sales"), F.max("Sales")).first()
    pred = F.coalesce(F.col("lag1"), F.lit(0.0))
    return test.select(
        "Store",
        "Date",
        F.col("Sales").alias("actual"),
        pred.alias("predicted"),
        (F.col("Sales") - pred).alias("residual"),
        F.lit(lo).cast("bigint").alias("actual_min"),
        F.lit(hi).cast("bigint").alias("actual_max"),
    )


def naive_store_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store holdout error of the previous-row forecast."""
    split, _ = split_features(spark, data_dir)
    test = split.filter(F.col("split") == "test")
    err = F.col("Sales").cast("double") - F.coalesce(F.col("lag1"), F.lit(0.0))
    return test.groupBy("Store").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.col("Sales").cast("double")).alias("mean_actual"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
    )


def naive_fold_scores(spark: SparkSession, data_dir: str, n_splits: int = 3) -> DataFrame:
    """R2 of the square-root label for the training-mean and previous-row forecasts per fold.

    The training mean of each fold is taken from that fold's training rows only.
    Validation rows of all folds are scored in one aggregation grouped by fold.
    """
    split, _ = split_features(spark, data_dir)
    train = split.filter(F.col("split") == "train")
    folds = expanding_folds(train, n_splits)
    d = F.col("Date")
    means = train.agg(
        *[
            F.avg(F.when((d >= F.lit(f.train_start)) & (d <= F.lit(f.train_end)), F.col("label"))).alias(f"m{f.fold}")
            for f in folds
        ]
    ).first()
    fold_of = F.lit(None).cast("int")
    mean_of = F.lit(None).cast("double")
    for f in reversed(folds):
        inside = (d >= F.lit(f.valid_start)) & (d <= F.lit(f.valid_end))
        fold_of = F.when(inside, F.lit(f.fold)).otherwise(fold_of)
        mean_of = F.when(inside, F.lit(means[f"m{f.fold}"])).otherwise(mean_of)
    valid = train.select(
        fold_of.alias("fold"),
        F.col("label"),
        mean_of.alias("p_mean"),
        F.sqrt(F.coalesce(F.col("lag1"), F.lit(0.0))).alias("p_lag1"),
    ).filter(F.col("fold").isNotNull())
    y = F.col("label")
    g = valid.groupBy("fold").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
        F.sum((y - F.col("p_mean")) ** 2).alias("sse_mean"),
        F.sum((y - F.col("p_lag1")) ** 2).alias("sse_lag1"),
    )
    rows = F.array(
        F.struct(F.lit("train_mean").alias("model"), F.col("sse_mean").alias("sse")),
        F.struct(F.lit("lag1").alias("model"), F.col("sse_lag1").alias("sse")),
    )
    out = g.select("fold", "valid_rows", "sst", F.inline(rows))
    return out.select(
        F.col("fold").cast("int"),
        "model",
        F.col("valid_rows").cast("bigint"),
        r2_from(F.col("sse"), F.col("sst")).alias("r2"),
    )


_METRIC_SQL = """
SELECT '{name}' AS model,
       round_even(avg(power(Sales - {p}, 2)), 2) AS MSE,
       round_even(sqrt(avg(power(Sales - {p}, 2))), 2) AS RMSE,
       CASE WHEN var_pop(Sales) = 0 THEN (CASE WHEN sum(power(Sales - {p}, 2)) = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - sum(power(Sales - {p}, 2)) / (var_pop(Sales) * count(*)) END AS R2
FROM t
"""

NAIVE_BASELINE_METRICS_SQL = FEATURES_SQL + """,
t AS (SELECT *, (SELECT avg(Sales) FROM s WHERE split = 'train') AS m FROM s WHERE split = 'test')
""" + "UNION ALL".join(
    _METRIC_SQL.format(name=n, p=p)
    for n, p in [
        ("train_mean", "m"),
        ("lag1", "coalesce(lag1, 0)"),
        ("lag7", "coalesce(lag7, 0)"),
        ("rolling_7", "coalesce(rolling_7, 0)"),
    ]
)

NAIVE_HOLDOUT_RESIDUALS_SQL = FEATURES_SQL + """
SELECT Store, Date, Sales AS actual, coalesce(lag1, 0.0) AS predicted, Sales - coalesce(lag1, 0.0) AS residual,
       min(Sales) OVER () AS actual_min, max(Sales) OVER () AS actual_max
FROM s WHERE split = 'test'
"""

NAIVE_STORE_ERRORS_SQL = FEATURES_SQL + """
SELECT Store, count(*) AS rows, avg(CAST(Sales AS DOUBLE)) AS mean_actual,
       sqrt(avg(power(Sales - coalesce(lag1, 0.0), 2))) AS rmse, avg(abs(Sales - coalesce(lag1, 0.0))) AS mean_abs_error
FROM s WHERE split = 'test' GROUP BY Store
"""

_R2_SQL = (
    "CASE WHEN var_pop(label) = 0 THEN (CASE WHEN sum(power(label - {p}, 2)) = 0 THEN 1.0 ELSE 0.0 END) "
    "ELSE 1 - sum(power(label - {p}, 2)) / (var_pop(label) * count(*)) END"
)

NAIVE_FOLD_SCORES_SQL = FEATURES_SQL + f""",
t AS (SELECT * FROM s WHERE split = 'train'),
td AS (SELECT Date, row_number() OVER (ORDER BY Date) AS r FROM (SELECT DISTINCT Date FROM t)),
tt AS (SELECT t.*, td.r FROM t JOIN td USING (Date)),
k AS (SELECT max(r) // 4 AS f FROM td),
folds AS (SELECT CAST(i AS INTEGER) AS fold FROM range(1, 4) x(i)),
means AS (SELECT fold, avg(label) AS mu FROM folds, k, tt WHERE tt.r <= k.f * fold GROUP BY fold),
v AS (SELECT fold, label, mu, sqrt(coalesce(lag1, 0)) AS pl
      FROM folds JOIN means USING (fold), k, tt WHERE tt.r > k.f * fold AND tt.r <= k.f * (fold + 1))
SELECT fold, 'train_mean' AS model, count(*) AS valid_rows, {_R2_SQL.format(p="mu")} AS r2 FROM v GROUP BY fold
UNION ALL
SELECT fold, 'lag1', count(*), {_R2_SQL.format(p="pl")} FROM v GROUP BY fold
"""
