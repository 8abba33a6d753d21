"""Training, evaluation and scoring jobs over the saved chronological split.

A training run saves its split and its fitted pipeline under one sortable
version; evaluation and scoring always use the greatest complete version, so
a half-written run is never read. Fill values and vocabularies are learnt on
training rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.config import BASELINE_FOREST, FOREST_SEARCH_GRID, SEED, SearchConfig
from shelfcast.models import recipe as R
from shelfcast.models.training import (
    FoldSearch,
    StoreDayModel,
    boosted_regressor,
    draw_settings,
    fit_model,
    forest_regressor,
    full_grid,
    search_key,
    setting_text,
)
from shelfcast.operators.metrics import forecast_errors
from shelfcast.operators.splits import Holdout, expanding_folds
from shelfcast.plans.baselines import naive_forecasts
from shelfcast.plans.history import FEATURES_SQL, build_forecast_features, read_split, save_split, split_features, written_split
from shelfcast.sources.storage import RunStore, dataset_root, new_version, runs_location, table_location


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _ = split_features(spark, data_dir)
    return split.filter(F.col("split") == "train")


# ---------------------------------------------------------------- learnt values


def fit_imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values of the main recipe, learnt from training rows."""
    return R.fills_table(spark, R.fit_fills(_train_rows(spark, data_dir), "main"))


def fit_alternative_imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values of the alternative recipe (medians, most frequent values)."""
    return R.fills_table(spark, R.fit_fills(_train_rows(spark, data_dir), "alternative"))


def fit_category_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category vocabularies of the one-hot and ordinal columns with their positions."""
    train = _train_rows(spark, data_dir)
    return R.category_positions(train, [R.Fill(c, "constant", fill_text=R.MISSING_TEXT) for c in R.ONE_HOT_COLUMNS])


def approx_median_fill_values(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate medians of the amount columns, rank error at most n / accuracy."""
    train = _train_rows(spark, data_dir)
    aggs = []
    for i, c in enumerate(R.AMOUNT_COLUMNS):
        x = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        aggs += [F.percentile_approx(x, 0.5, accuracy).alias(f"m{i}"), F.count(x).alias(f"n{i}")]
    one = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"m{i}").cast("double").alias("approx_median"),
                F.col(f"n{i}").cast("bigint").alias("n"),
            )
            for i, c in enumerate(R.AMOUNT_COLUMNS)
        ]
    )
    return one.select(F.inline(rows))


def encode_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row of the split as the model's numeric vector (main recipe, train fits)."""
    split, _ = split_features(spark, data_dir)
    encoder = R.fit_encoder(split.filter(F.col("split") == "train"), "main")
    return encoder.vectors(split).select("Store", "Date", "split", "label", "features")


def encode_with_alternative_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row filled and encoded with the alternative recipe; written with its numeric vector.

    Fills and category positions come from training rows. ``<column>_slot`` is the one-hot slot
    that a category sets, null if training rows don't have it; ``<column>_code`` is then -1.
    """
    split, _ = split_features(spark, data_dir)
    encoder = R.fit_encoder(split.filter(F.col("split") == "train"), "alternative")
    numbers = {c: encoder.filled(c) for c in R.AMOUNT_COLUMNS + R.LAG_COLUMNS}
    slots = {f"{c}_slot": F.col(f"{c}_position") for c in R.ONE_HOT_COLUMNS}
    codes = {f"{c}_code": F.coalesce(F.col(f"{c}_position"), F.lit(-1)) for c in R.ORDINAL_COLUMNS}
    path = table_location(spark, data_dir, "alternative_encoding")
    encoder.with_positions(encoder.vectors(split)).withColumns({**numbers, **slots, **codes}).select(
        "Store", "Date", *R.AMOUNT_COLUMNS, *slots, *codes, *R.LAG_COLUMNS, "features"
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("features")


# ---------------------------------------------------------------- tuning


def _boosted_search(spark, data_dir, train: DataFrame, cut: Holdout, config: SearchConfig):
    folds = expanding_folds(train, config.folds)
    settings = draw_settings(config.space, config.n_iter, config.seed)
    key = search_key("boosted", str(cut.train_end), cut.n_dates, config.folds, config.seed,
                     [setting_text(s) for s in settings])
    root = f"{dataset_root(spark, data_dir)}/searches/{key}"
    search = FoldSearch(spark, root, train, folds, boosted_regressor, parallelism=config.parallelism)
    return search.run(settings), settings, folds


def random_search_cv_scores(spark: SparkSession, data_dir: str, config: SearchConfig = SearchConfig()) -> DataFrame:
    """Per (setting, fold) R2 of the seeded random search of boosted trees, ranked by mean."""
    split, cut = split_features(spark, data_dir)
    train = split.filter(F.col("split") == "train")
    result, _, _ = _boosted_search(spark, data_dir, train, cut, config)
    return _ranked_scores(spark, result.scores)


def _ranked_scores(spark, scores: list[dict]) -> DataFrame:
    df = spark.createDataFrame(
        [(r["candidate"], r["fold"], r["params"], float(r["r2"])) for r in scores],
        "candidate int, fold int, params string, r2 double",
    )
    means = df.groupBy("candidate").agg(F.avg("r2").alias("mean_r2"))
    w = Window.orderBy(F.desc_nulls_last("mean_r2"), F.asc("candidate"))
    ranked = means.withColumn("rank", F.row_number().over(w).cast("int"))
    return df.join(ranked, on="candidate").select("candidate", "fold", "params", "r2", "mean_r2", "rank")


def train_tuned_boosted_model(spark: SparkSession, data_dir: str, config: SearchConfig = SearchConfig()) -> DataFrame:
    """Tune boosted trees on time-series folds, refit the best and save model and split together."""
    store = RunStore(spark, runs_location(spark, data_dir))
    version = new_version()
    version, cut = save_split(spark, data_dir, version)
    split = written_split(spark, data_dir, version)
    train = split.filter(F.col("split") == "train")
    result, settings, folds = _boosted_search(spark, data_dir, train, cut, config)
    model = fit_model(train, boosted_regressor(result.best, config.seed))
    model.save(store.path(version, "model"))
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    meta = {
        "kind": "boosted",
        "best_params": setting_text(result.best),
        "best_cv_r2": result.best_mean,
        "candidates": len(settings),
        "folds": len(folds),
        "train_rows": counts.get("train", 0),
        "test_rows": counts.get("test", 0),
        "train_end": str(cut.train_end),
    }
    store.write_meta(version, meta)
    store.mark_complete(version)
    return spark.createDataFrame(
        [(version, meta["best_params"], float(meta["best_cv_r2"]), meta["candidates"], meta["folds"],
          int(meta["train_rows"]), int(meta["test_rows"]))],
        "version string, best_params string, best_cv_r2 double, candidates int, folds int, "
        "train_rows bigint, test_rows bigint",
    )


def grid_search_random_forest(spark: SparkSession, data_dir: str, grid: dict = FOREST_SEARCH_GRID,
                              parallelism: int = 4) -> DataFrame:
    """Exhaustive search of the forest grid on the time-series folds; saves the refit best."""
    store = RunStore(spark, runs_location(spark, data_dir))
    version = new_version()
    version, cut = save_split(spark, data_dir, version)
    split = written_split(spark, data_dir, version)
    train = split.filter(F.col("split") == "train")
    folds = expanding_folds(train, 3)
    settings = full_grid(grid)
    key = search_key("forest", str(cut.train_end), cut.n_dates, [setting_text(s) for s in settings])
    root = f"{dataset_root(spark, data_dir)}/searches/{key}"
    result = FoldSearch(spark, root, train, folds, forest_regressor, parallelism=parallelism).run(settings)
    model = fit_model(train, forest_regressor(result.best))
    model.save(store.path(version, "model"))
    store.write_meta(version, {"kind": "forest", "best_params": setting_text(result.best),
                               "best_cv_r2": result.best_mean})
    store.mark_complete(version)
    means: dict[int, list[float]] = {}
    for r in result.scores:
        means.setdefault(r["candidate"], []).append(r["r2"])
    rows = []
    for i, s in enumerate(settings, start=1):
        m = sum(means[i]) / len(means[i])
        rows.append((s["num_trees"], s["max_depth"], s["min_rows_split"], s["min_rows_leaf"],
                     str(s["features_per_split"]), bool(s["bootstrap"]), m))
    df = spark.createDataFrame(rows, "num_trees int, max_depth int, min_rows_split int, min_rows_leaf int, "
                                     "features_per_split string, bootstrap boolean, mean_r2 double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("mean_r2"))).cast("int"))


def train_random_forest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed 50-tree forest on the training split; holdout MSE and RMSE on the label scale."""
    split, _ = split_features(spark, data_dir)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = fit_model(train, forest_regressor(BASELINE_FOREST, SEED))
    pred = model.transform(test)
    out = forecast_errors(pred, "label", {"random_forest": F.col("prediction")}, name_col="model")
    return out.select("model", "MSE", "RMSE", F.col("rows").cast("bigint").alias("test_rows"))


# ---------------------------------------------------------------- saved model


def latest_model(spark: SparkSession, data_dir: str) -> tuple[str, StoreDayModel]:
    """The greatest complete run that holds a tuned boosted model; raises when none exists."""
    return load_model(spark, data_dir)


def load_model(spark: SparkSession, data_dir: str, version: str | None = None, kind: str = "boosted") -> tuple[str, StoreDayModel]:
    """A named saved model, or the latest complete one of a kind; raises when it does not exist."""
    store = RunStore(spark, runs_location(spark, data_dir))
    if version is None:
        version = store.latest(require="model/encoder", kind=kind)
    elif version not in store.versions() or not store.fs.exists(store.path(version, "model/encoder")):
        raise FileNotFoundError(f"no complete saved model {version!r} under {store.root}")
    return version, StoreDayModel.load(spark, store.path(version, "model"))


def model_family(model: StoreDayModel) -> str:
    return type(model.stages[-1]).__name__


def _holdout_predictions(spark: SparkSession, data_dir: str) -> tuple[str, StoreDayModel, DataFrame, DataFrame]:
    version, model = latest_model(spark, data_dir)
    split = read_split(spark, data_dir, version)
    test = split.filter(F.col("split") == "test")
    return version, model, split, model.transform(test)


def predict_holdout_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest model's square-root-scale prediction of every holdout store-day."""
    _, _, _, pred = _holdout_predictions(spark, data_dir)
    return pred.select("Store", "Date", "label", F.col("prediction").alias("raw_prediction"))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and R2 in sales units of the latest model on its holdout; residuals written."""
    version, model, _, pred = _holdout_predictions(spark, data_dir)
    p = F.col("prediction") * F.col("prediction")
    scored = pred.select("Store", "Date", F.col("Sales").alias("actual"), p.alias("predicted"))
    residuals = scored.withColumn("residual", F.col("actual") - F.col("predicted"))
    residuals.write.mode("overwrite").parquet(table_location(spark, data_dir, f"residuals_{version}"))
    out = forecast_errors(scored, "actual", {model_family(model): F.col("predicted")}, name_col="model")
    return out.select("model", "MSE", "RMSE", "R2")


def compare_model_to_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the latest model against the naive forecasts, ranked."""
    _, model, split, _ = _holdout_predictions(spark, data_dir)
    test, forecasts = naive_forecasts(split)
    scored = model.transform(test)
    all_fc = {"model": F.col("prediction") * F.col("prediction"), **forecasts}
    out = forecast_errors(scored, "Sales", all_fc, name_col="forecast")
    w = Window.orderBy(F.asc("_rmse_raw"), F.asc("forecast"))
    return out.select(
        "forecast",
        F.col("rows").cast("bigint").alias("test_rows"),
        "RMSE",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def score_requests(model: StoreDayModel, features: DataFrame) -> DataFrame:
    """Raw (square-root scale) and whole-number sales forecasts of request feature rows."""
    pred = model.transform(features)
    raw = F.col("prediction")
    return pred.select(
        "Id", "Store", "Date", raw.alias("raw_prediction"), F.bround(raw * raw, 0).alias("prediction")
    )


def score_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every valid request with the latest model; predictions exported as CSV."""
    _, model = latest_model(spark, data_dir)
    scored = score_requests(model, build_forecast_features(spark, data_dir))
    path = table_location(spark, data_dir, "forecast_scores")
    scored.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    out.write.mode("overwrite").option("header", True).csv(table_location(spark, data_dir, "forecast_scores_csv"))
    return out


def preview_forecast_scores(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The first k forecasts by request Id as plain text, with the total number scored."""
    scored = score_forecast_requests(spark, data_dir)
    total = scored.count()
    first = scored.orderBy("Id").limit(k)
    return first.select(
        "Id",
        F.format_string("%.1f", F.col("prediction")).alias("prediction_text"),
        F.lit(total).cast("bigint").alias("total_rows"),
    )


# ---------------------------------------------------------------- reference SQL

_TRAIN_SQL = FEATURES_SQL + ",\nt AS (SELECT * FROM s WHERE split = 'train')"
_LAG_MODE_SQL = """,
l AS ({lags}),
mf AS (SELECT c, v FROM (SELECT c, v, count(*) AS n FROM l WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY c, v)
       QUALIFY row_number() OVER (PARTITION BY c ORDER BY n DESC, v) = 1),
names AS (SELECT * FROM (VALUES {names}) x(c, o))
""".format(
    lags=" UNION ALL ".join(f"SELECT '{c}' AS c, {c} AS v FROM t" for c in R.LAG_COLUMNS),
    names=", ".join(f"('{c}', {i})" for i, c in enumerate(R.LAG_COLUMNS)),
)

FIT_IMPUTATION_VALUES_SQL = _TRAIN_SQL + _LAG_MODE_SQL + "\n" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, 'constant' AS strategy, CAST(0 AS DOUBLE) AS fill_number, "
     f"CAST(NULL AS VARCHAR) AS fill_text" for c in R.AMOUNT_COLUMNS]
    + [f"SELECT '{c}', 'constant', NULL, 'None'" for c in R.ONE_HOT_COLUMNS]
    + ["SELECT names.c, 'most_frequent', mf.v, NULL FROM names LEFT JOIN mf USING (c)"]
)

FIT_ALTERNATIVE_IMPUTATION_VALUES_SQL = _TRAIN_SQL + _LAG_MODE_SQL + """,
tx AS ({texts}),
tf AS (SELECT c, v FROM (SELECT c, v, count(*) AS n FROM tx WHERE v IS NOT NULL GROUP BY c, v)
       QUALIFY row_number() OVER (PARTITION BY c ORDER BY n DESC, v) = 1),
tnames AS (SELECT * FROM (VALUES {tnames}) x(c))
""".format(
    texts=" UNION ALL ".join(f"SELECT '{c}' AS c, {c} AS v FROM t" for c in R.ONE_HOT_COLUMNS + R.ORDINAL_COLUMNS),
    tnames=", ".join(f"('{c}')" for c in R.ONE_HOT_COLUMNS + R.ORDINAL_COLUMNS),
) + "\n" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, 'median' AS strategy, "
     f"CAST(median(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS DOUBLE) AS fill_number, "
     f"CAST(NULL AS VARCHAR) AS fill_text FROM t" for c in R.AMOUNT_COLUMNS]
    + ["SELECT tnames.c, 'most_frequent', NULL, tf.v FROM tnames LEFT JOIN tf USING (c)"]
    + ["SELECT names.c, 'most_frequent', mf.v, NULL FROM names LEFT JOIN mf USING (c)"]
)

FIT_CATEGORY_ENCODINGS_SQL = _TRAIN_SQL + """,
cats AS (
    SELECT 'PromoInterval' AS column_name, 'one_hot' AS encoding, coalesce(PromoInterval, 'None') AS category FROM t
    UNION ALL SELECT 'StateHoliday', 'one_hot', coalesce(StateHoliday, 'None') FROM t
    UNION ALL SELECT 'StoreType', 'ordinal', StoreType FROM t WHERE StoreType IS NOT NULL
    UNION ALL SELECT 'Assortment', 'ordinal', Assortment FROM t WHERE Assortment IS NOT NULL
),
dc AS (SELECT DISTINCT * FROM cats)
SELECT column_name, encoding, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS position
FROM dc
"""
