"""What holidays do to sales, and what was known of sales on the morning of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_CLEANING, CleaningConfig
from shelfcast.operators.cleaning import clean_history
from shelfcast.operators.known_sales import known_sales_features, report_versions
from shelfcast.plans.common import store_joined
from shelfcast.sources.tables import read_reports


def point_in_time_features(spark: SparkSession, data_dir: str, cleaning: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """Sales features of each store-day from only the reports made before that day.

    Training on them shows a model what a forecast would have seen: late days are
    missing and corrected days have their first figures.
    """
    return known_sales_features(clean_history(report_versions(read_reports(spark, data_dir)), cleaning))


def holiday_sales_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening and sales on each kind of holiday, beside the same stores' usual sales.

    Usual sales are a store's mean on open days without any holiday, for the same weekday and
    promotion. Only days that have both figures are compared.
    """
    columns = ["DayOfWeek", "Sales", "Open", "Promo", "StateHoliday", "SchoolHoliday"]
    days = store_joined(spark, data_dir, normalize_holiday=True, columns=columns)
    ordinary = (F.col("Open") == 1) & (F.col("StateHoliday") == "0") & (F.col("SchoolHoliday") == 0)
    usual = F.avg(F.when(ordinary, F.col("Sales"))).over(Window.partitionBy("Store", "DayOfWeek", "Promo"))
    compared = (F.col("Open") == 1) & F.col("Sales").isNotNull() & F.col("usual").isNotNull()
    return (
        days.withColumn("usual", usual)
        .groupBy("StoreType", "StateHoliday", "SchoolHoliday")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("Open") == 1).alias("open_days"),
            F.count_if(compared).alias("compared_days"),
            F.avg(F.when(compared, F.col("Sales"))).alias("mean_sales"),
            F.avg(F.when(compared, F.col("usual"))).alias("mean_usual_sales"),
        )
        .withColumn("sales_ratio", F.try_divide("mean_sales", "mean_usual_sales"))
    )


_VALID_SQL = """
WITH valid AS (
    SELECT * REPLACE (CAST(Date AS DATE) AS Date) FROM daily_reports
    WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
),
h AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY Store, Date ORDER BY ReportedAt DESC NULLS LAST, ReportId DESC NULLS LAST) = 1),
"""

HOLIDAY_SALES_EFFECT_SQL = _VALID_SQL + """
p AS (
    SELECT StoreType, Store, DayOfWeek, Promo, Open, Sales, SchoolHoliday,
           CASE WHEN lower(trim(StateHoliday)) = '0.0' THEN '0' ELSE lower(trim(StateHoliday)) END AS StateHoliday
    FROM h JOIN stores USING (Store)
),
u AS (
    SELECT Store, DayOfWeek, Promo, avg(Sales) AS usual FROM p
    WHERE Open = 1 AND StateHoliday = '0' AND SchoolHoliday = 0 GROUP BY ALL
),
c AS (
    SELECT p.*, usual, coalesce(Open = 1 AND Sales IS NOT NULL AND usual IS NOT NULL, false) AS compared
    FROM p LEFT JOIN u ON p.Store = u.Store AND p.DayOfWeek IS NOT DISTINCT FROM u.DayOfWeek AND p.Promo IS NOT DISTINCT FROM u.Promo
)
SELECT StoreType, StateHoliday, SchoolHoliday, count(*) AS days, count(*) FILTER (WHERE Open = 1) AS open_days,
       count(*) FILTER (WHERE compared) AS compared_days, avg(Sales) FILTER (WHERE compared) AS mean_sales,
       avg(usual) FILTER (WHERE compared) AS mean_usual_sales,
       avg(Sales) FILTER (WHERE compared) / nullif(avg(usual) FILTER (WHERE compared), 0) AS sales_ratio
FROM c GROUP BY StoreType, StateHoliday, SchoolHoliday
"""

POINT_IN_TIME_FEATURES_SQL = _VALID_SQL + """
t AS (SELECT Store, Date, CASE WHEN Sales > 40000 THEN 0 ELSE Sales END AS Sales FROM h
      WHERE (ln(1 + Sales) <= 2 OR ln(1 + Sales) >= 6) AND Customers < 7000),
known AS (
    SELECT t.Store, t.Date, v.Date AS day, v.Sales, v.Customers
    FROM t JOIN valid v ON v.Store = t.Store AND v.Date < t.Date AND v.ReportedAt < t.Date
    QUALIFY row_number() OVER (PARTITION BY t.Store, t.Date, v.Date ORDER BY v.ReportedAt DESC, v.ReportId DESC) = 1
),
ranked AS (
    SELECT Store, Date, day, CASE WHEN Sales > 40000 THEN 0 ELSE Sales END AS sold,
           row_number() OVER (PARTITION BY Store, Date ORDER BY day DESC) AS r
    FROM known WHERE (ln(1 + Sales) <= 2 OR ln(1 + Sales) >= 6) AND Customers < 7000
),
f AS (
    SELECT Store, Date, max(day) AS last_known_date, CAST(max(sold) FILTER (WHERE r = 1) AS DOUBLE) AS lag1,
           CAST(max(sold) FILTER (WHERE r = 7) AS DOUBLE) AS lag7, avg(sold) FILTER (WHERE r <= 3) AS rolling_3,
           avg(sold) FILTER (WHERE r <= 7) AS rolling_7
    FROM ranked GROUP BY Store, Date
)
SELECT t.Store, t.Date, t.Sales, last_known_date, lag1, lag7, rolling_3, rolling_7 FROM t LEFT JOIN f USING (Store, Date)
"""
