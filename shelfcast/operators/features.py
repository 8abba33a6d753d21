"""Store enrichment, calendar and duration features, and per-store lag windows.

Lags count rows, not days, within one store ordered by date; rolling means
cover the previous k rows of the same store (the current row excluded, one
non-null value suffices). All window columns share one window specification,
so the plan has one shuffle by store, one sort and one ``Window`` node. A
store's partition holds at most one row per calendar day, so window groups
stay bounded however large the chain grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import (
    calendar_columns,
    competition_open_months,
    normalize_state_holiday,
    promo_open_months,
)
from shelfcast.sources.schemas import STORE_COLUMNS

LAGS = (1, 7)
ROLLING = (3, 7)
WINDOW_FEATURES = ["lag1", "lag7", "rolling_3", "rolling_7", "diff1", "diff7"]

TRAINING_FEATURE_COLUMNS = [
    "Store",
    "Date",
    "Sales",
    "DayOfWeek",
    "Open",
    "Promo",
    "StateHoliday",
    "SchoolHoliday",
    "StoreType",
    "Assortment",
    "CompetitionDistance",
    "Promo2",
    "Promo2SinceWeek",
    "Promo2SinceYear",
    "PromoInterval",
    "Year",
    "Month",
    "WeekOfYear",
    "competition_open",
    "PromoOpen",
    *WINDOW_FEATURES,
]

REQUEST_FEATURE_COLUMNS = ["Id"] + [c for c in TRAINING_FEATURE_COLUMNS if c != "Sales"]


def join_stores(facts: DataFrame, stores: DataFrame, how: str = "left") -> DataFrame:
    """Attach the store attributes to each fact row on ``Store``.

    No broadcast hint: the planner broadcasts the dimension only when its
    measured size is under the broadcast threshold (checked again at run time
    by adaptive execution) and falls back to a sort-merge join beyond it.
    """
    dim = stores.select("Store", *STORE_COLUMNS)
    return facts.join(dim, on="Store", how=how)


def with_calendar_and_durations(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """Add ``Year``, ``Month``, ISO ``WeekOfYear`` (unless present) and the two durations."""
    cal = {k: v for k, v in calendar_columns(date_col).items() if k not in df.columns}
    df = df.withColumns(cal) if cal else df
    return df.withColumns(
        {
            "competition_open": competition_open_months(),
            "PromoOpen": promo_open_months(),
        }
    )


def store_window(entity: str = "Store", date_col: str = "Date", tie: list[str] | None = None):
    order = [F.col(date_col)] + [F.col(c) for c in (tie or [])]
    return Window.partitionBy(entity).orderBy(*order)


def window_feature_columns(target: str = "Sales", w=None) -> dict[str, Column]:
    """Lag, rolling-mean and difference columns of ``target`` over one window spec."""
    w = w if w is not None else store_window()
    y = F.col(target).cast("double")
    cols: dict[str, Column] = {}
    for k in LAGS:
        cols[f"lag{k}"] = F.lag(y, k).over(w)
    for k in ROLLING:
        cols[f"rolling_{k}"] = F.avg(y).over(w.rowsBetween(-k, -1))
    for k in LAGS:
        cols[f"diff{k}"] = y - F.lag(y, k).over(w)
    return cols


def training_features(clean_enriched: DataFrame, target: str = "Sales") -> DataFrame:
    """Feature rows for training from cleaned, store-joined history (one row per store-day).

    Differences are taken from the lag columns after the window, so each lag
    is evaluated once.
    """
    df = clean_enriched.withColumn("StateHoliday", normalize_state_holiday("StateHoliday"))
    df = with_calendar_and_durations(df)
    windows = {k: v for k, v in window_feature_columns(target).items() if not k.startswith("diff")}
    df = df.withColumns(windows)
    y = F.col(target).cast("double")
    df = df.withColumns({f"diff{k}": y - F.col(f"lag{k}") for k in LAGS})
    return df.select(*TRAINING_FEATURE_COLUMNS)


def request_features(requests: DataFrame, history: DataFrame, stores: DataFrame) -> DataFrame:
    """Feature rows for forecast requests, lags taken from the end of each store's history.

    History rows and requests of a store form one sequence ordered by date,
    history first on equal dates, requests by ``Id``. Requests carry no sales,
    so only a store's first k requests can get ``lag k``; rolling means average
    the non-null sales among the previous k rows; differences are always null.
    """
    req_cols = [c for c in requests.columns if c not in ("Store", "Date", "Id")]
    # Only stores with requests need their history windowed.
    history = history.join(requests.select("Store").distinct(), on="Store", how="left_semi")
    hist = history.select(
        "Store",
        "Date",
        F.col("Sales").cast("double").alias("Sales"),
        F.lit(0).alias("_is_request"),
        F.lit(None).cast("bigint").alias("Id"),
        *[F.lit(None).cast(requests.schema[c].dataType).alias(c) for c in req_cols],
    )
    req = requests.select(
        "Store",
        "Date",
        F.lit(None).cast("double").alias("Sales"),
        F.lit(1).alias("_is_request"),
        "Id",
        *req_cols,
    )
    w = store_window(tie=["_is_request", "Id"])
    seq = hist.unionByName(req).withColumns(window_feature_columns("Sales", w))
    rows = seq.filter(F.col("_is_request") == 1).withColumns(
        {
            "StateHoliday": normalize_state_holiday("StateHoliday"),
            "diff1": F.lit(None).cast("double"),
            "diff7": F.lit(None).cast("double"),
        }
    )
    out = with_calendar_and_durations(join_stores(rows, stores))
    return out.select(*REQUEST_FEATURE_COLUMNS)
