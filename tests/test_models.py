"""Recipes, regressors and the time-ordered search."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from shelfcast.config import  SearchConfig
from shelfcast.models import recipe as R
from shelfcast.plans import history


def _recipe_frame(spark, values):
    """A made-up frame with every recipe column; amounts and lags carry ``values``."""
    rows = []
    for i, v in enumerate(values):
        rows.append({
            **{c: v for c in R.AMOUNT_COLUMNS + R.LAG_COLUMNS},
            "PromoInterval": None, "StateHoliday": ["b", "a", "b", None, "a"][i % 5],
            "StoreType": "a", "Assortment": None,
            **{c: 1.0 for c in R.PASSTHROUGH_COLUMNS},
        })
    cols = R.AMOUNT_COLUMNS + R.LAG_COLUMNS + R.ONE_HOT_COLUMNS + R.ORDINAL_COLUMNS + R.PASSTHROUGH_COLUMNS
    schema = ", ".join(
        f"{c} {'string' if c in R.ONE_HOT_COLUMNS + R.ORDINAL_COLUMNS else 'double'}" for c in cols
    )
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_fill_values_hand_case(spark):
    df = _recipe_frame(spark, [2.0, 2.0, 9.0, 9.0, None])
    main = {f.column_name: f for f in R.fit_fills(df, "main")}
    assert main["CompetitionDistance"].strategy == "constant" and main["CompetitionDistance"].fill_number == 0.0
    assert main["PromoInterval"].fill_text == "None"
    assert main["lag1"].fill_number == 2.0
    alt = {f.column_name: f for f in R.fit_fills(df, "alternative")}
    assert alt["CompetitionDistance"].fill_number == 5.5
    assert alt["StateHoliday"].fill_text == "a"
    assert alt["PromoInterval"].fill_text is None


def test_fill_of_column_without_values_is_null(spark):
    df = _recipe_frame(spark, [None, None])
    main = {f.column_name: f for f in R.fit_fills(df, "main")}
    assert main["lag7"].fill_number is None


def _category_rows(spark, values):
    """Made-up rows whose category columns hold ``values``; numbers are 1."""
    frame = spark.createDataFrame([(v,) for v in values], "v string")
    return frame.select(
        "v", *[F.lit(1.0).alias(c) for c in R.AMOUNT_COLUMNS + R.LAG_COLUMNS + R.PASSTHROUGH_COLUMNS],
        *[F.col("v").alias(c) for c in R.ONE_HOT_COLUMNS + R.ORDINAL_COLUMNS],
    )


ODD = "it's \\ odd"


def test_categories_take_their_place_in_the_vector(spark):
    encoder = R.fit_encoder(_category_rows(spark, ["b", "a", "b", None, ODD]))
    # a null is the category None in one-hot columns; capitals come first
    assert encoder.slots == {"PromoInterval": 4, "StateHoliday": 4}
    slots = {"None": 0, "a": 1, "b": 2, ODD: 3}
    out = {r.v: r.features.toArray().tolist() for r in encoder.vectors(_category_rows(spark, ["a", "b", ODD, "unseen", None])).collect()}
    for value, vector in out.items():
        one_hot = [float(k == slots.get(value or "None")) for k in range(4)]
        assert vector[4:8] == vector[8:12] == one_hot
        assert vector[12] == vector[13] == {"a": 0.0, "b": 1.0, ODD: 2.0}.get(value, -1.0)
    assert encoder.first_sales_input() == 14


def test_saved_encoder_gives_the_same_vectors(spark, tmp_path):
    rows = _category_rows(spark, ["b", "a", None, ODD])
    encoder = R.fit_encoder(rows, "alternative")
    encoder.save(str(tmp_path / "encoder"))
    loaded = R.Encoder.load(spark, str(tmp_path / "encoder"))
    assert loaded.fills == encoder.fills
    assert sorted(loaded.vectors(rows).select("v", "features").collect(), key=str) == sorted(encoder.vectors(rows).select("v", "features").collect(), key=str)


def test_encoder_of_columns_without_values(spark):
    encoder = R.fit_encoder(_category_rows(spark, [None, None]), "alternative")
    assert [r.features.toArray()[4:8].tolist() for r in encoder.vectors(_category_rows(spark, ["a"])).collect()] == [[0.0, 0.0, -1.0, -1.0]]


def test_model_inputs_leave_out_differences_unless_asked(spark):
    encoder = R.fit_encoder(_category_rows(spark, ["a"]))
    default, leaky = (encoder.vector_stages(asked)[1].getInputCols() for asked in (False, True))
    assert "f_diff1" not in default and "f_diff7" not in default and "f_lag1" in default
    assert "f_diff1" in leaky and "f_diff7" in leaky


def test_vectors_of_the_feature_rows(spark, small_dir):
    from shelfcast.plans import modeling

    rows = modeling.encode_feature_vectors(spark, small_dir)
    sizes = {len(r.features) for r in rows.collect()}
    categories = modeling.fit_category_encodings(spark, small_dir).where("encoding = 'one_hot'").count()
    assert sizes == {4 + categories + 2 + 4 + len(R.PASSTHROUGH_COLUMNS) + 1}


def test_alternative_encoding_matches_its_fills_and_categories(spark, odd_dir):
    from shelfcast.plans import history, modeling

    features = history.split_features(spark, odd_dir)[0].toPandas()
    fills = modeling.fit_alternative_imputation_values(spark, odd_dir).toPandas().set_index("column_name")
    out = modeling.encode_with_alternative_recipe(spark, odd_dir).toPandas().set_index(["Store", "Date"])
    assert len(out) == len(features) and out.index.is_unique
    features = features.set_index(["Store", "Date"]).loc[out.index]
    train = features[features.split == "train"]
    for c in R.AMOUNT_COLUMNS + R.LAG_COLUMNS:
        fill = fills.fill_number[c]
        assert (out[c] == features[c].astype(float).fillna(0.0 if fill != fill else fill)).all()
    for c in R.ONE_HOT_COLUMNS + R.ORDINAL_COLUMNS:
        places = {v: i for i, v in enumerate(sorted(train[c].dropna().unique()))}
        want = features[c].fillna(fills.fill_text[c]).map(places)
        name, unknown = (f"{c}_slot", -2) if c in R.ONE_HOT_COLUMNS else (f"{c}_code", -1)
        assert (out[name].fillna(-2) == want.fillna(unknown)).all()


def test_fixed_forest_is_better_than_the_mean(spark, small_dir):
    from shelfcast.plans import history, modeling

    (row,) = modeling.train_random_forest_baseline(spark, small_dir).collect()
    split = history.split_features(spark, small_dir)[0].toPandas()
    test = split[split.split == "test"].label
    assert row.model == "random_forest" and row.test_rows == len(test)
    assert abs(row.RMSE**2 - row.MSE) < 0.02 * row.RMSE + 0.01
    assert row.RMSE < ((test - split[split.split == "train"].label.mean()) ** 2).mean() ** 0.5


def _seasonal(spark):
    """Made-up seeded seasonal panel: 20 stores x 200 days, weekly pattern and promotions."""
    from pyspark.sql import Window

    base = spark.range(1, 21).select(
        F.col("id").alias("e"), F.explode(F.sequence(F.lit(0), F.lit(199))).alias("d")
    ).withColumn("d", F.col("d").cast("bigint"))
    df = base.withColumns({
        "dow": F.col("d") % 7,
        "promo": (F.pmod(F.hash("e", "d"), F.lit(3)) == 0).cast("int"),
    })
    df = df.withColumn(
        "sales",
        (F.lit(3000) + 200 * F.col("e")) * (0.7 + 0.1 * F.col("dow")) * (1 + 0.3 * F.col("promo"))
        + F.pmod(F.hash("d", "e", F.lit(42)), F.lit(101)) - 50,
    )
    w = Window.partitionBy("e").orderBy("d")
    df = df.withColumns({
        "lag1": F.coalesce(F.lag("sales", 1).over(w), F.lit(0.0)),
        "lag7": F.coalesce(F.lag("sales", 7).over(w), F.lit(0.0)),
        "rolling_7": F.coalesce(F.avg("sales").over(w.rowsBetween(-7, -1)), F.lit(0.0)),
        "label": F.sqrt("sales"),
    })
    vec = VectorAssembler(inputCols=["e", "dow", "promo", "lag1", "lag7", "rolling_7"], outputCol="features")
    return vec.transform(df).cache()


def _rmse(df, pred_col):
    return math.sqrt(df.agg(F.avg((F.col("sales") - F.col(pred_col)) ** 2)).first()[0])


def test_named_model_must_exist(spark, small_dir):
    from shelfcast.plans import modeling

    with pytest.raises(FileNotFoundError):
        modeling.load_model(spark, small_dir, "19990101T000000_000000")


def test_random_search_scores_are_ranked(spark, small_dir):
    from shelfcast.plans import modeling

    space = {"n_estimators": [2], "learning_rate": [0.1, 0.5], "max_depth": [2], "min_child_weight": [1],
             "subsample": [1.0], "gamma": [0], "reg_alpha": [0], "reg_lambda": [1]}
    cfg = SearchConfig(space=space, n_iter=2, folds=3, seed=42, parallelism=2)
    out = modeling.random_search_cv_scores(spark, small_dir, cfg).toPandas()
    assert len(out) == 6 and sorted(out.candidate.unique()) == [1, 2]
    means = out.groupby("candidate").r2.mean()
    best = sorted(means.index, key=lambda c: (-means[c], c))[0]
    assert (out[out.candidate == best]["rank"] == 1).all()
    assert (out.groupby("candidate").mean_r2.first() - means).abs().max() < 1e-12


def test_forest_grid_search_ranks_every_setting(spark, small_dir):
    from shelfcast.plans import modeling

    grid = {"num_trees": [3], "max_depth": [None, 3], "min_rows_split": [2], "min_rows_leaf": [1],
            "features_per_split": ["all", "0.8"], "bootstrap": [True]}
    out = modeling.grid_search_random_forest(spark, small_dir, grid, parallelism=2).toPandas()
    assert len(out) == 4 and sorted(out["rank"]) == [1, 2, 3, 4]
    assert out.max_depth.isna().sum() == 2
    version, model = modeling.load_model(spark, small_dir, kind="forest")
    assert type(model.stages[-1]).__name__ == "RandomForestRegressionModel"


def test_missing_saved_model_fails(spark, tmp_path):
    from shelfcast.plans import modeling

    with pytest.raises(FileNotFoundError):
        modeling.latest_model(spark, str(tmp_path / "no-such-data"))
