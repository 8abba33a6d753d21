"""Forecasts turned into plans: weekly sales beside those of the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.common import settled
from shelfcast.plans.scenarios import forecast_day_by_day
from shelfcast.sources.tables import read_stores

#: The same weekday a year before.
YEAR_DAYS = 364


def weekly_plan(forecasts: DataFrame, history: DataFrame, stores: DataFrame) -> DataFrame:
    """Sums of ``forecasts`` by week for each store, each store type and the chain, from one aggregation.

    ``growth`` compares only the store-days that also have sales in ``history`` a year before.
    Of several forecasts for a store-day, the one with the smallest ``Id`` counts. Stores that
    ``stores`` doesn't know form one store type of their own, which is null.
    """
    days = forecasts.groupBy("Store", "Date").agg(F.min_by("prediction", "Id").alias("prediction"))
    before = history.select("Store", F.date_add("Date", YEAR_DAYS).alias("Date"), F.col("Sales").alias("before"))
    rows = days.join(before, ["Store", "Date"], "left").join(stores.select("Store", "StoreType"), "Store", "left")
    week, kind, store = F.date_trunc("week", "Date").cast("date").alias("week_start"), F.col("StoreType"), F.col("Store")
    rows = rows.select(week, kind, store, "prediction", "before")
    compared = F.sum(F.when(F.col("before").isNotNull(), F.col("prediction")))
    sums = rows.groupingSets([["week_start"], ["week_start", "StoreType"], ["week_start", "StoreType", "Store"]], "week_start", "StoreType", "Store").agg(
        F.when(F.grouping("Store") == 0, "store").when(F.grouping("StoreType") == 0, "store_type").otherwise("chain").alias("level"),
        F.count(F.lit(1)).alias("store_days"),
        F.sum("prediction").alias("forecast_sales"),
        F.count("before").alias("compared_days"),
        F.coalesce(F.sum("before"), F.lit(0)).alias("last_year_sales"),
        compared.alias("compared"),
    )
    return sums.select(
        "level", "week_start", "StoreType", "Store", "store_days", "forecast_sales", "compared_days", "last_year_sales",
        (F.try_divide("compared", "last_year_sales") - 1).alias("growth"),
    )


def plan_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales plan of the requested weeks per store, store type and chain, beside last year's sales."""
    return weekly_plan(forecast_day_by_day(spark, data_dir), settled(spark, data_dir, columns=["Sales"]), read_stores(spark, data_dir))
