"""Chronological holdout and expanding-window folds over distinct dates.

Both splits count distinct dates, not rows or elapsed days, so every row of
one date falls on one side. Dates are ranked on the distinct-date table only
(at most one row per calendar day), never on the fact table; only the few
bound dates reach the driver, and the fact table is then labelled or filtered
with literal date bounds, which prune the ``split`` partitions of a saved
split.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Holdout:
    n_dates: int
    n_train_dates: int
    train_end: _dt.date
    test_start: _dt.date


@dataclass(frozen=True)
class Fold:
    fold: int
    train_start: _dt.date
    train_end: _dt.date
    valid_start: _dt.date
    valid_end: _dt.date


def _ranked_dates(df: DataFrame, date_col: str) -> DataFrame:
    dates = df.select(F.col(date_col).alias("d")).distinct()
    return dates.withColumn("r", F.row_number().over(Window.orderBy("d")))


def _dates_at(df: DataFrame, date_col: str, ranks: list[int]) -> dict[int, _dt.date]:
    rows = _ranked_dates(df, date_col).filter(F.col("r").isin(ranks)).collect()
    return {int(r["r"]): r["d"] for r in rows}


def holdout_cutoff(df: DataFrame, test_size: float = 0.2, date_col: str = "Date") -> Holdout:
    """The first ``int(n * (1 - test_size))`` of n distinct dates train, the rest test.

    The product is taken in double arithmetic and truncated (90 dates at 0.3
    give 62). Raises when either side would be empty.
    """
    n = df.select(date_col).distinct().count()
    k = int(n * (1 - test_size))
    if k <= 0 or k >= n:
        raise ValueError(f"holdout of {n} dates at test size {test_size} leaves a side empty")
    got = _dates_at(df, date_col, [k, k + 1])
    return Holdout(n_dates=n, n_train_dates=k, train_end=got[k], test_start=got[k + 1])


def label_split(df: DataFrame, cut: Holdout, date_col: str = "Date") -> DataFrame:
    """Add ``split``: 'train' on or before the last training date, else 'test'."""
    return df.withColumn(
        "split",
        F.when(F.col(date_col) <= F.lit(cut.train_end), F.lit("train")).otherwise(F.lit("test")),
    )


def expanding_folds(train: DataFrame, n_splits: int = 3, date_col: str = "Date") -> list[Fold]:
    """Expanding-window folds over the m distinct training dates.

    With ``f = m // (n_splits + 1)``, fold i trains on date ranks 1..f*i and
    validates on ranks f*i+1..f*(i+1); dates ranked above ``f*(n_splits+1)``
    are in no fold. Raises when f is 0.
    """
    m = train.select(date_col).distinct().count()
    f = m // (n_splits + 1)
    if f == 0:
        raise ValueError(f"{m} training dates are too few for {n_splits} folds")
    wanted = sorted({1} | {f * i for i in range(1, n_splits + 2)} | {f * i + 1 for i in range(1, n_splits + 1)})
    at = _dates_at(train, date_col, wanted)
    return [
        Fold(
            fold=i,
            train_start=at[1],
            train_end=at[f * i],
            valid_start=at[f * i + 1],
            valid_end=at[f * (i + 1)],
        )
        for i in range(1, n_splits + 1)
    ]


def fold_rows(df: DataFrame, fold: Fold, side: str, date_col: str = "Date") -> DataFrame:
    """Rows of one side ('train' or 'valid') of a fold, as a date-range filter."""
    d = F.col(date_col)
    if side == "train":
        return df.filter((d >= F.lit(fold.train_start)) & (d <= F.lit(fold.train_end)))
    if side == "valid":
        return df.filter((d >= F.lit(fold.valid_start)) & (d <= F.lit(fold.valid_end)))
    raise ValueError(f"unknown fold side {side!r}")


def fold_bounds_table(spark, train: DataFrame, folds: list[Fold], date_col: str = "Date") -> DataFrame:
    """One row per fold with its date bounds and row counts, counted in a single scan."""
    d = F.col(date_col)
    aggs = []
    for fo in folds:
        aggs.append(F.count_if((d >= F.lit(fo.train_start)) & (d <= F.lit(fo.train_end))).alias(f"t{fo.fold}"))
        aggs.append(F.count_if((d >= F.lit(fo.valid_start)) & (d <= F.lit(fo.valid_end))).alias(f"v{fo.fold}"))
    counts = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(fo.fold).cast("int").alias("fold"),
                F.lit(fo.train_start).alias("train_start"),
                F.lit(fo.train_end).alias("train_end"),
                F.lit(fo.valid_start).alias("valid_start"),
                F.lit(fo.valid_end).alias("valid_end"),
                F.col(f"t{fo.fold}").cast("bigint").alias("train_rows"),
                F.col(f"v{fo.fold}").cast("bigint").alias("valid_rows"),
            )
            for fo in folds
        ]
    )
    return counts.select(F.inline(rows))
