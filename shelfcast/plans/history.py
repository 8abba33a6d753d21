"""Model-preparation jobs: cleaning, enrichment, features, chronological split and folds.

The training feature table is one lazy plan: settle the feed (aggregation by
store-day), join the store dimension, clean, then compute calendar, duration
and window features with one shuffle by store. Splits are applied after the
windows, so lags of the first test days still see the last training days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_CLEANING, DEFAULT_SPLIT, CleaningConfig, SplitConfig
from shelfcast.functions.columns import is_valid_date_text, parse_date_text
from shelfcast.operators.cleaning import clean_history, cleaning_audit
from shelfcast.operators.features import TRAINING_FEATURE_COLUMNS, join_stores, request_features
from shelfcast.operators.splits import Holdout, expanding_folds, fold_bounds_table, holdout_cutoff, label_split
from shelfcast.plans.common import feature_rows, settled
from shelfcast.sources.storage import COMPLETE_MARKER, RunStore, materialize, new_version, runs_location, table_location
from shelfcast.sources.tables import read_requests, read_stores

SPLIT_COLUMNS = TRAINING_FEATURE_COLUMNS + ["label", "split"]


def clean_sales_history(
    spark: SparkSession, data_dir: str, cleaning: CleaningConfig = DEFAULT_CLEANING
) -> DataFrame:
    """The settled history after the configured cleaning rules, holiday codes normalized."""
    h = settled(spark, data_dir, normalize_holiday=True)
    return clean_history(h, cleaning).select(
        "Store", "Date", "DayOfWeek", "Sales", "Customers", "Open", "Promo", "StateHoliday", "SchoolHoliday"
    )


def cleaning_rule_audit(
    spark: SparkSession, data_dir: str, cleaning: CleaningConfig = DEFAULT_CLEANING
) -> DataFrame:
    """Rows reaching, dropped and changed by each cleaning rule, in rule order."""
    return cleaning_audit(settled(spark, data_dir, columns=["Sales", "Customers"]), cleaning)


def enrich_history_with_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every settled store-day with its store attributes (null for unknown stores); written."""
    h = settled(spark, data_dir, normalize_holiday=True).drop("ReportId", "ReportedAt")
    enriched = join_stores(h, read_stores(spark, data_dir), "left")
    path = table_location(spark, data_dir, "enriched_history")
    enriched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare_training_features(
    spark: SparkSession, data_dir: str, cleaning: CleaningConfig = DEFAULT_CLEANING
) -> DataFrame:
    """Training feature rows per surviving store-day; written as the feature table."""
    path = table_location(spark, data_dir, "training_features")
    feature_rows(spark, data_dir, cleaning).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*TRAINING_FEATURE_COLUMNS)


def build_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows for the valid forecast requests, lags from the settled history; written."""
    req = read_requests(spark, data_dir)
    req = req.filter(is_valid_date_text("Date")).withColumn("Date", parse_date_text("Date"))
    history = settled(spark, data_dir, columns=["Sales"])
    feats = request_features(req, history, read_stores(spark, data_dir))
    path = table_location(spark, data_dir, "request_features")
    feats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- split


def split_features(
    spark: SparkSession, data_dir: str, split: SplitConfig = DEFAULT_SPLIT
) -> tuple[DataFrame, Holdout]:
    """Feature rows labelled train or test by the chronological cutoff, with the square-root label."""
    feats = materialize(feature_rows(spark, data_dir))
    cut = holdout_cutoff(feats, split.test_size)
    labelled = label_split(feats, cut).withColumn("label", F.sqrt(F.col("Sales").cast("double")))
    return labelled.select(*SPLIT_COLUMNS), cut


def save_split(spark: SparkSession, data_dir: str, version: str | None = None,
               split: SplitConfig = DEFAULT_SPLIT) -> tuple[str, Holdout]:
    """Write the labelled feature rows under a new run version, partitioned by side."""
    store = RunStore(spark, runs_location(spark, data_dir))
    version = version or new_version()
    df, cut = split_features(spark, data_dir, split)
    df.write.mode("overwrite").partitionBy("split").parquet(store.path(version, "split"))
    return version, cut


def written_split(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    """The split of a run that may still be in the making."""
    store = RunStore(spark, runs_location(spark, data_dir))
    return spark.read.parquet(store.path(version, "split")).select(*SPLIT_COLUMNS)


def read_split(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    """The split of a complete run; raises if the run is missing or was never finished."""
    store = RunStore(spark, runs_location(spark, data_dir))
    if not store.fs.exists(store.path(version, COMPLETE_MARKER)):
        raise FileNotFoundError(f"no complete saved run {version!r} under {store.root}")
    return written_split(spark, data_dir, version)


def save_chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the labelled split as a new complete version and return its keys and labels."""
    store = RunStore(spark, runs_location(spark, data_dir))
    version, cut = save_split(spark, data_dir)
    store.write_meta(version, {"kind": "split", "train_end": str(cut.train_end), "n_dates": cut.n_dates})
    store.mark_complete(version)
    return read_split(spark, data_dir, version).select("Store", "Date", "Sales", "label", "split")


def time_series_fold_bounds(
    spark: SparkSession, data_dir: str, split: SplitConfig = DEFAULT_SPLIT
) -> DataFrame:
    """Date bounds and row counts of the expanding-window folds over the training dates."""
    df, _ = split_features(spark, data_dir, split)
    train = df.filter(F.col("split") == "train")
    folds = expanding_folds(train, split.folds)
    return fold_bounds_table(spark, train, folds)


FEATURE_PROFILE_COLUMNS = [c for c in TRAINING_FEATURE_COLUMNS if c not in ("Store", "Date", "Sales")]


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts (NaN counted as null) of every model feature on each side of the split."""
    df, _ = split_features(spark, data_dir)
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(FEATURE_PROFILE_COLUMNS):
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        aggs.append(F.count_if(cond).alias(f"n{i}"))
    g = df.groupBy("split").agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("nulls"))
            for i, c in enumerate(FEATURE_PROFILE_COLUMNS)
        ]
    )
    return g.select("split", F.col("_rows").cast("bigint").alias("rows"), F.inline(rows)).select(
        "split", "column_name", "rows", "nulls"
    )


# Training feature rows and their chronological split, in SQL, for checking the jobs.
FEATURES_SQL = """
WITH valid AS (
    SELECT * REPLACE (CAST(Date AS DATE) AS Date)
    FROM daily_reports
    WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
),
h AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Store, Date ORDER BY ReportedAt DESC, ReportId DESC) AS rn
        FROM valid)
    WHERE rn = 1
),
c AS (
    SELECT h.* REPLACE (
               CASE WHEN Sales > 40000 THEN 0 ELSE Sales END AS Sales,
               CASE WHEN lower(trim(StateHoliday)) = '0.0' THEN '0' ELSE lower(trim(StateHoliday)) END
                   AS StateHoliday),
           s.* EXCLUDE (Store)
    FROM h LEFT JOIN stores s USING (Store)
    WHERE coalesce(CASE WHEN Sales = -1 THEN true
                        WHEN Sales > -1 THEN ln(1 + Sales) <= 2 OR ln(1 + Sales) >= 6 END, false)
      AND Customers IS NOT NULL AND Customers < 7000
),
f AS (
    SELECT Store, Date, Sales, DayOfWeek, Open, Promo, StateHoliday, SchoolHoliday, StoreType, Assortment,
           CompetitionDistance, Promo2, Promo2SinceWeek, Promo2SinceYear, PromoInterval,
           CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
           CAST(weekofyear(Date) AS INTEGER) AS WeekOfYear,
           CAST(12 * (year(Date) - CompetitionOpenSinceYear) + (month(Date) - CompetitionOpenSinceMonth) AS DOUBLE)
               AS competition_open,
           12.0 * (year(Date) - Promo2SinceYear) + (weekofyear(Date) - Promo2SinceWeek) / 4.0 AS PromoOpen,
           CAST(lag(Sales, 1) OVER w AS DOUBLE) AS lag1,
           CAST(lag(Sales, 7) OVER w AS DOUBLE) AS lag7,
           avg(Sales) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3,
           avg(Sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7,
           CAST(Sales - lag(Sales, 1) OVER w AS DOUBLE) AS diff1,
           CAST(Sales - lag(Sales, 7) OVER w AS DOUBLE) AS diff7
    FROM c WINDOW w AS (PARTITION BY Store ORDER BY Date)
),
d AS (SELECT Date, row_number() OVER (ORDER BY Date) AS r, count(*) OVER () AS n FROM (SELECT DISTINCT Date FROM f)),
s AS (
    SELECT f.*, sqrt(CAST(Sales AS DOUBLE)) AS label,
           CASE WHEN d.r <= CAST(floor(d.n * (1.0 - CAST(0.2 AS DOUBLE))) AS BIGINT) THEN 'train' ELSE 'test' END AS split
    FROM f JOIN d USING (Date)
)
"""

PREPARE_TRAINING_FEATURES_SQL = FEATURES_SQL + "SELECT * EXCLUDE (label, split) FROM s"

SAVE_CHRONOLOGICAL_SPLIT_SQL = FEATURES_SQL + "SELECT Store, Date, Sales, label, split FROM s"

FEATURE_NULL_PROFILE_SQL = FEATURES_SQL + "\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('CompetitionDistance', 'competition_open', 'PromoOpen', 'lag1', 'lag7', 'rolling_3', 'rolling_7', 'diff1', 'diff7') else ''}) AS nulls "
    f"FROM s GROUP BY split"
    for c in FEATURE_PROFILE_COLUMNS
)

TIME_SERIES_FOLD_BOUNDS_SQL = FEATURES_SQL + """,
t AS (SELECT * FROM s WHERE split = 'train'),
td AS (SELECT Date, row_number() OVER (ORDER BY Date) AS r, count(*) OVER () AS m FROM (SELECT DISTINCT Date FROM t)),
fo AS (SELECT i AS fold, (SELECT max(m) FROM td) // 4 AS f FROM range(1, 4) r(i)),
b AS (
    SELECT CAST(fold AS INTEGER) AS fold,
           (SELECT Date FROM td WHERE r = 1) AS train_start,
           (SELECT Date FROM td WHERE r = f * fold) AS train_end,
           (SELECT Date FROM td WHERE r = f * fold + 1) AS valid_start,
           (SELECT Date FROM td WHERE r = f * (fold + 1)) AS valid_end
    FROM fo
)
SELECT b.*, (SELECT count(*) FROM t WHERE Date BETWEEN b.train_start AND b.train_end) AS train_rows,
       (SELECT count(*) FROM t WHERE Date BETWEEN b.valid_start AND b.valid_end) AS valid_rows
FROM b
"""

_NORMALIZED_HOLIDAY_SQL = (
    "CASE WHEN lower(trim(StateHoliday)) = '0.0' THEN '0' ELSE lower(trim(StateHoliday)) END"
)
_LOG_KEEP_SQL = (
    "coalesce(CASE WHEN Sales = -1 THEN true "
    "WHEN Sales > -1 THEN ln(1 + Sales) <= 2 OR ln(1 + Sales) >= 6 END, false)"
)
_SETTLED_ONLY_SQL = FEATURES_SQL[: FEATURES_SQL.index("c AS (")].rstrip().rstrip(",")

CLEAN_SALES_HISTORY_SQL = _SETTLED_ONLY_SQL + f"""
SELECT Store, Date, DayOfWeek, CASE WHEN Sales > 40000 THEN 0 ELSE Sales END AS Sales, Customers, Open, Promo,
       {_NORMALIZED_HOLIDAY_SQL} AS StateHoliday, SchoolHoliday
FROM h WHERE {_LOG_KEEP_SQL} AND coalesce(Customers < 7000, false)
"""

CLEANING_RULE_AUDIT_SQL = _SETTLED_ONLY_SQL + f""",
f AS (SELECT {_LOG_KEEP_SQL} AS k1, coalesce(Customers < 7000, false) AS k2,
             coalesce(Sales > 40000, false) AS c3 FROM h)
SELECT 'sales_log_range' AS rule, CAST(1 AS INTEGER) AS step, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT k1) AS rows_dropped, CAST(0 AS BIGINT) AS rows_changed,
       count(*) FILTER (WHERE k1) AS rows_out FROM f
UNION ALL
SELECT 'customers_limit', 2, count(*) FILTER (WHERE k1), count(*) FILTER (WHERE k1 AND NOT k2), 0,
       count(*) FILTER (WHERE k1 AND k2) FROM f
UNION ALL
SELECT 'sales_replacement', 3, count(*) FILTER (WHERE k1 AND k2), 0, count(*) FILTER (WHERE k1 AND k2 AND c3),
       count(*) FILTER (WHERE k1 AND k2) FROM f
"""

ENRICH_HISTORY_WITH_STORES_SQL = _SETTLED_ONLY_SQL + f"""
SELECT h.Store, Date, DayOfWeek, Sales, Customers, Open, Promo, {_NORMALIZED_HOLIDAY_SQL} AS StateHoliday,
       SchoolHoliday, s.* EXCLUDE (Store)
FROM h LEFT JOIN stores s USING (Store)
"""

BUILD_FORECAST_FEATURES_SQL = _SETTLED_ONLY_SQL + f""",
r AS (SELECT * REPLACE (CAST(Date AS DATE) AS Date) FROM forecast_requests
      WHERE regexp_full_match(Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL),
seq AS (SELECT Store, Date, CAST(Sales AS DOUBLE) AS Sales, 0 AS isreq, CAST(NULL AS BIGINT) AS Id FROM h
        UNION ALL SELECT Store, Date, NULL, 1, Id FROM r),
w AS (SELECT Id, isreq, lag(Sales, 1) OVER o AS lag1, lag(Sales, 7) OVER o AS lag7,
             avg(Sales) OVER (o ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3,
             avg(Sales) OVER (o ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7
      FROM seq WINDOW o AS (PARTITION BY Store ORDER BY Date, isreq, Id))
SELECT r.Id, r.Store, r.Date, r.DayOfWeek, r.Open, r.Promo, {_NORMALIZED_HOLIDAY_SQL} AS StateHoliday,
       r.SchoolHoliday, s.StoreType, s.Assortment, s.CompetitionDistance, s.Promo2, s.Promo2SinceWeek,
       s.Promo2SinceYear, s.PromoInterval,
       CAST(year(r.Date) AS INTEGER) AS Year, CAST(month(r.Date) AS INTEGER) AS Month,
       CAST(weekofyear(r.Date) AS INTEGER) AS WeekOfYear,
       CAST(12 * (year(r.Date) - CompetitionOpenSinceYear) + (month(r.Date) - CompetitionOpenSinceMonth) AS DOUBLE)
           AS competition_open,
       12.0 * (year(r.Date) - Promo2SinceYear) + (weekofyear(r.Date) - Promo2SinceWeek) / 4.0 AS PromoOpen,
       w.lag1, w.lag7, w.rolling_3, w.rolling_7, CAST(NULL AS DOUBLE) AS diff1, CAST(NULL AS DOUBLE) AS diff7
FROM r LEFT JOIN stores s USING (Store) JOIN w ON w.Id = r.Id AND w.isreq = 1
"""
