"""Preprocessing recipes: fill values and category positions learnt from training rows.

Fitting runs as Spark aggregations over the training rows. One fill value for each column
reaches the driver; the categories stay a table, since broken codes can make it grow with
the feed. Rows are encoded by looking their categories up in that table, so no category
stands in a query plan. Built-in MLlib stages then turn positions into one-hot slots and
assemble the feature vector.

Two recipes exist. The main one fills amounts with 0, fills missing
categories with the text ``None`` before one-hot encoding, ordinal-encodes
store type and assortment, and fills lag features with their most frequent
value. The alternative fills amounts with medians and categories with their
most frequent value.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.quantiles import NO_GROUP, summarize
from shelfcast.operators.ranking import with_number_in_group
from shelfcast.sources.storage import FileSystem, broadcast_if_small

AMOUNT_COLUMNS = ["CompetitionDistance", "Promo2SinceWeek", "Promo2SinceYear", "PromoOpen"]
ONE_HOT_COLUMNS = ["PromoInterval", "StateHoliday"]
ORDINAL_COLUMNS = ["StoreType", "Assortment"]
LAG_COLUMNS = ["lag1", "lag7", "rolling_3", "rolling_7", "diff1", "diff7"]
# The differences contain the row's own sales (sales minus an earlier sale), so
# a model must not see them; they keep their fill values for completeness.
LEAKING_COLUMNS = ["diff1", "diff7"]
PASSTHROUGH_COLUMNS = [
    "Store",
    "DayOfWeek",
    "Open",
    "Promo",
    "SchoolHoliday",
    "Promo2",
    "Year",
    "Month",
    "WeekOfYear",
    "competition_open",
]
INPUT_COLUMNS = AMOUNT_COLUMNS + ONE_HOT_COLUMNS + ORDINAL_COLUMNS + LAG_COLUMNS + PASSTHROUGH_COLUMNS
MISSING_TEXT = "None"


@dataclass(frozen=True)
class Fill:
    column_name: str
    strategy: str
    fill_number: float | None = None
    fill_text: str | None = None


def _most_frequent(train: DataFrame, columns: list[str], as_text: bool) -> dict[str, object]:
    """Most frequent non-null value per column, ties to the smallest value.

    Value counts are a distributed aggregation by (column, value); each
    column's winner is then picked from its value counts, so no single task
    holds a column's full distribution.
    """
    if not columns:
        return {}
    cast = "string" if as_text else "double"
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast(cast).alias("v")) for c in columns])
    long = train.select(F.inline(pairs))
    if not as_text:
        long = long.filter(~F.isnan("v"))
    counts = long.filter(F.col("v").isNotNull()).groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("k").agg(F.min_by("v", F.struct((-F.col("n")).alias("n"), F.col("v"))).alias("v"))
    got = {r["k"]: r["v"] for r in best.collect()}
    return {c: got.get(c) for c in columns}


def _medians(train: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact interpolated median per column (mean of the two middle values for even counts).

    Computed by distributed bracket narrowing, so no task holds a column's values.
    """
    got = summarize(train.select(*columns), columns, [0.5])
    return {c: (got[(NO_GROUP, c)].quantiles[0] if (NO_GROUP, c) in got else None) for c in columns}


def fit_fills(train: DataFrame, recipe: str = "main") -> list[Fill]:
    """Fill values of a recipe, learnt from ``train`` only."""
    lag_modes = _most_frequent(train, LAG_COLUMNS, as_text=False)
    fills: list[Fill] = []
    if recipe == "main":
        fills += [Fill(c, "constant", fill_number=0.0) for c in AMOUNT_COLUMNS]
        fills += [Fill(c, "constant", fill_text=MISSING_TEXT) for c in ONE_HOT_COLUMNS]
    elif recipe == "alternative":
        med = _medians(train, AMOUNT_COLUMNS)
        fills += [Fill(c, "median", fill_number=med[c]) for c in AMOUNT_COLUMNS]
        modes = _most_frequent(train, ONE_HOT_COLUMNS + ORDINAL_COLUMNS, as_text=True)
        fills += [Fill(c, "most_frequent", fill_text=modes[c]) for c in ONE_HOT_COLUMNS + ORDINAL_COLUMNS]
    else:
        raise ValueError(f"unknown recipe {recipe!r}")
    fills += [
        Fill(c, "most_frequent", fill_number=None if lag_modes[c] is None else float(lag_modes[c]))
        for c in LAG_COLUMNS
    ]
    return fills


def fills_table(spark, fills: list[Fill]) -> DataFrame:
    return spark.createDataFrame(
        [(f.column_name, f.strategy, f.fill_number, f.fill_text) for f in fills],
        "column_name string, strategy string, fill_number double, fill_text string",
    )


def _filled_text(column: str, fills: dict[str, Fill]) -> Column:
    """A category column as text, nulls filled if the recipe has a text for them."""
    fill = fills.get(column)
    value = F.col(column).cast("string")
    return value if fill is None or fill.fill_text is None else F.coalesce(value, F.lit(fill.fill_text))


def category_positions(train: DataFrame, fills: list[Fill], least_rows: int = 1) -> DataFrame:
    """The categories of each column, after text fills, with their ranks in code-point order from 0.

    One-hot categories of fewer than ``least_rows`` rows are left out.
    """
    by_name = {f.column_name: f for f in fills}
    pairs = []
    for c in ONE_HOT_COLUMNS + ORDINAL_COLUMNS:
        enc = "one_hot" if c in ONE_HOT_COLUMNS else "ordinal"
        pairs.append(F.struct(F.lit(c).alias("column_name"), F.lit(enc).alias("encoding"), _filled_text(c, by_name).alias("category")))
    counts = train.select(F.inline(F.array(*pairs))).filter(F.col("category").isNotNull()).groupBy("column_name", "encoding", "category").count()
    cats = counts.where((F.col("encoding") == "ordinal") | (F.col("count") >= least_rows)).drop("count")
    placed = with_number_in_group(cats, "column_name", "category", name="position")
    return placed.withColumn("position", F.col("position").cast("int"))


@dataclass(frozen=True)
class Encoder:
    """A recipe fitted on training rows.

    ``positions`` is the table of `category_positions`, and ``slots`` the number of categories
    of each one-hot column.
    """

    fills: list[Fill]
    positions: DataFrame
    slots: dict[str, int]

    def with_positions(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the int ``<column>_position`` of each category column; null for an unknown category."""
        by_name = {f.column_name: f for f in self.fills}
        for c in ONE_HOT_COLUMNS + ORDINAL_COLUMNS:
            known = self.positions.where(F.col("column_name") == c).select(
                F.col("category").alias(f"_{c}"), F.col("position").alias(f"{c}_position")
            )
            rows = rows.join(known, _filled_text(c, by_name) == F.col(f"_{c}"), "left").drop(f"_{c}")
        return rows

    def filled(self, column: str) -> Column:
        """A number column with its fill for null and NaN, or 0 where no fill could be learnt."""
        fill = next((f.fill_number for f in self.fills if f.column_name == column), None)
        return F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(None)), F.lit(fill).cast("double"), F.lit(0.0))

    def encode(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the numbers that `vector_stages` assemble.

        Pass-through numbers get 0 when missing, plus a missing indicator for the one that can
        be missing (``competition_open``). An unknown ordinal category is -1.
        """
        numbers = {f"f_{c}": self.filled(c) for c in AMOUNT_COLUMNS + LAG_COLUMNS}
        numbers |= {f"ord_{c}": F.coalesce(F.col(f"{c}_position"), F.lit(-1)).cast("double") for c in ORDINAL_COLUMNS}
        # the number after the last slot sets none
        numbers |= {f"slot_{c}": F.coalesce(F.col(f"{c}_position"), F.lit(max(self.slots[c], 1))).cast("double") for c in ONE_HOT_COLUMNS}
        numbers |= {f"p_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in PASSTHROUGH_COLUMNS}
        numbers["competition_open_missing"] = F.col("competition_open").isNull().cast("double")
        return self.with_positions(rows).withColumns(numbers).drop(*(f"{c}_position" for c in ONE_HOT_COLUMNS + ORDINAL_COLUMNS))

    def vector_stages(self, include_differences: bool = False) -> list:
        """Fitted MLlib stages from `encode` to the vector ``features``.

        ``include_differences`` also feeds the difference features to the model;
        they contain the row's own sales, so holdout scores made with them
        overstate accuracy. Off by default.
        """
        last = self.positions.sparkSession.range(1).select(*(F.lit(max(n, 1) - 1.0).alias(f"slot_{c}") for c, n in self.slots.items()))
        one_hot = OneHotEncoder(inputCols=last.columns, outputCols=[f"oh_{c}" for c in self.slots], handleInvalid="keep", dropLast=True)
        inputs = [f"f_{c}" for c in AMOUNT_COLUMNS] + [f"oh_{c}" for c in ONE_HOT_COLUMNS] + [f"ord_{c}" for c in ORDINAL_COLUMNS]
        inputs += [f"f_{c}" for c in LAG_COLUMNS if include_differences or c not in LEAKING_COLUMNS]
        inputs += [f"p_{c}" for c in PASSTHROUGH_COLUMNS] + ["competition_open_missing"]
        return [one_hot.fit(last), VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")]

    def first_sales_input(self) -> int:
        """Where the vector has the first of the lags and rolling means, from 0."""
        return len(AMOUNT_COLUMNS) + sum(max(n, 1) for n in self.slots.values()) + len(ORDINAL_COLUMNS)

    def vectors(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the vector ``features``."""
        return PipelineModel(self.vector_stages()).transform(self.encode(rows))

    def save(self, path: str) -> None:
        self.positions.write.mode("overwrite").parquet(f"{path}/positions")
        text = json.dumps({"fills": [asdict(f) for f in self.fills], "slots": self.slots})
        FileSystem(self.positions.sparkSession).write_text(f"{path}/recipe.json", text)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoder:
        saved = json.loads(FileSystem(spark).read_text(f"{path}/recipe.json"))
        positions = broadcast_if_small(spark.read.parquet(f"{path}/positions"))
        return cls([Fill(**f) for f in saved["fills"]], positions, saved["slots"])


def fit_encoder(train: DataFrame, recipe: str = "main", least_rows: int = 1) -> Encoder:
    """Learn a recipe's fills and categories from ``train`` only.

    One-hot categories of fewer than ``least_rows`` rows get no slot and set none.
    """
    fills = fit_fills(train, recipe)
    positions = broadcast_if_small(category_positions(train, fills, least_rows))
    counts = dict(positions.groupBy("column_name").count().collect())
    return Encoder(fills, positions, {c: counts.get(c, 0) for c in ONE_HOT_COLUMNS})
