"""Exploratory profiles of the settled, store-joined sales history.

Each job answers one question a data team asks before modelling: how sales
are distributed, which days or stores look implausible, how promotions and
holidays relate to sales. All of them read P, the settled history
inner-joined to the store table (not cleaned), unless stated otherwise.

Each job has a reference query in SQL beside it (``*_SQL``), written against
tables named ``daily_reports``, ``stores`` and ``forecast_requests``; the tests
compare the Spark job with it on an independent engine.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import iso_week, log_sales, safe_ratio
from shelfcast.operators import profiling
from shelfcast.operators.ranking import with_row_number
from shelfcast.plans.common import settled, store_joined, with_settled
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import read_table

# The numeric feed columns the summaries and correlations read.
FEED_MEASURES = ["DayOfWeek", "Sales", "Customers", "Open", "Promo", "SchoolHoliday"]

SLUMP_START = _dt.date(2022, 6, 14)
SLUMP_END = _dt.date(2022, 12, 1)


def _spc() -> F.Column:
    return safe_ratio("Sales", "Customers")


# ---------------------------------------------------------------- closed days


def closed_day_sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales booked on store-days marked closed; should be zero."""
    p = store_joined(spark, data_dir, columns=["Open", "Sales"])
    closed = F.col("Open") == 0
    return p.agg(
        F.count_if(closed).cast("bigint").alias("closed_rows"),
        F.coalesce(F.sum(F.when(closed, F.col("Sales"))), F.lit(0)).cast("bigint").alias("closed_sales"),
        F.count_if(closed & (F.col("Sales") > 0)).cast("bigint").alias("closed_rows_with_sales"),
    )


CLOSED_DAY_SALES_TOTAL_SQL = with_settled("""
SELECT count(*) FILTER (WHERE Open = 0) AS closed_rows,
       CAST(coalesce(sum(Sales) FILTER (WHERE Open = 0), 0) AS BIGINT) AS closed_sales,
       count(*) FILTER (WHERE Open = 0 AND Sales > 0) AS closed_rows_with_sales
FROM p
""")


# ---------------------------------------------------------------- sunday trading


def sunday_open_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores that traded on Sundays (as the store reported the weekday), with the count."""
    h = settled(spark, data_dir, columns=["DayOfWeek", "Open"])
    return (
        h.filter((F.col("DayOfWeek") == 7) & (F.col("Open") == 1))
        .groupBy("Store")
        .agg(F.count(F.lit(1)).cast("bigint").alias("sunday_open_days"))
    )


SUNDAY_OPEN_STORES_SQL = with_settled("""
SELECT Store, count(*) AS sunday_open_days FROM h
WHERE DayOfWeek = 7 AND Open = 1 GROUP BY Store
""")


def always_open_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores never reported closed, whose sales carry no closed-day zeros."""
    h = settled(spark, data_dir, columns=["Open"])
    return (
        h.groupBy("Store")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("days"),
            F.bool_and(F.col("Open") == 1).alias("_all_open"),
        )
        .filter("_all_open")
        .select("Store", "days")
    )


ALWAYS_OPEN_STORES_SQL = with_settled("""
SELECT Store, count(*) AS days FROM h GROUP BY Store HAVING bool_and(Open = 1)
""")


# ---------------------------------------------------------------- holidays


def holiday_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of the raw holiday codes and school-holiday flags."""
    p = store_joined(spark, data_dir, columns=["StateHoliday", "SchoolHoliday"])
    out = profiling.frequencies(
        p,
        {
            "StateHoliday": F.col("StateHoliday"),
            "SchoolHoliday": F.col("SchoolHoliday").cast("string"),
        },
    )
    return out.select("column_name", "value", F.col("count").cast("bigint"), "rank")


HOLIDAY_FREQUENCIES_SQL = with_settled("""
l AS (
    SELECT 'StateHoliday' AS column_name, StateHoliday AS value FROM p
    UNION ALL
    SELECT 'SchoolHoliday', CAST(SchoolHoliday AS VARCHAR) FROM p
),
c AS (SELECT column_name, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank
FROM c
""")


# ---------------------------------------------------------------- top days


def top_customer_days(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k store-days with the most customers (ties by store then date)."""
    p = store_joined(spark, data_dir, columns=["Customers", "Sales"]).filter(F.col("Customers").isNotNull())
    top = p.orderBy(F.desc("Customers"), F.asc("Store"), F.asc("Date")).limit(k)
    w = Window.orderBy(F.desc("Customers"), F.asc("Store"), F.asc("Date"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "Store",
        "Date",
        "Customers",
        "Sales",
        _spc().alias("sales_per_customer"),
    )


TOP_CUSTOMER_DAYS_SQL = with_settled("""
SELECT CAST(row_number() OVER (ORDER BY Customers DESC, Store, Date) AS INTEGER) AS rank,
       Store, Date, Customers, Sales,
       CASE WHEN Customers = 0 OR Sales IS NULL THEN 0.0
            ELSE CAST(Sales AS DOUBLE) / Customers END AS sales_per_customer
FROM p WHERE Customers IS NOT NULL
ORDER BY Customers DESC, Store, Date LIMIT 20
""")


def first_rows_preview(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The first k store-days in store and date order, as a quick look at the data."""
    p = store_joined(spark, data_dir)
    top = p.orderBy("Store", "Date").limit(k)
    w = Window.orderBy("Store", "Date")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "Store",
        "Date",
        "DayOfWeek",
        "Sales",
        "Customers",
        "Open",
        "Promo",
        "StateHoliday",
        "SchoolHoliday",
        "StoreType",
        "Assortment",
    )


FIRST_ROWS_PREVIEW_SQL = with_settled("""
SELECT CAST(row_number() OVER (ORDER BY Store, Date) AS INTEGER) AS position,
       Store, Date, DayOfWeek, Sales, Customers, Open, Promo, StateHoliday, SchoolHoliday,
       StoreType, Assortment
FROM p ORDER BY Store, Date LIMIT 5
""")


# ---------------------------------------------------------------- stores table


def stores_missing_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows whose distance to the nearest competitor is unknown."""
    s = read_table(spark, data_dir, "stores", nan_to_null=False)
    d = F.col("CompetitionDistance")
    return s.filter(d.isNull() | F.isnan(d)).distinct()


STORES_MISSING_COMPETITION_SQL = """
SELECT DISTINCT * FROM stores WHERE CompetitionDistance IS NULL OR isnan(CompetitionDistance)
"""


# ---------------------------------------------------------------- daily totals


def daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain totals per day of sales, log sales and sales per customer."""
    p = store_joined(spark, data_dir, columns=["Sales", "Customers"])
    return p.groupBy("Date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("Sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.sum(log_sales("Sales")), F.lit(0.0)).alias("total_log_sales"),
        F.coalesce(F.sum(_spc()), F.lit(0.0)).alias("total_sales_per_customer"),
    )


DAILY_SALES_TOTALS_SQL = with_settled("""
SELECT Date, count(*) AS rows,
       CAST(coalesce(sum(Sales), 0) AS BIGINT) AS total_sales,
       coalesce(sum(CASE WHEN Sales > -1 THEN ln(1 + Sales) END), 0.0) AS total_log_sales,
       coalesce(sum(CASE WHEN Customers = 0 OR Sales IS NULL OR Customers IS NULL THEN 0.0
                         ELSE CAST(Sales AS DOUBLE) / Customers END), 0.0) AS total_sales_per_customer
FROM p GROUP BY Date
""")


# ---------------------------------------------------------------- promotions


def promotion_intensity_by_period(
    spark: SparkSession, data_dir: str, lo: _dt.date = SLUMP_START, hi: _dt.date = SLUMP_END
) -> DataFrame:
    """Promotion intensity of a slump period (dates strictly between lo and hi) against the rest.

    Intensity is ``100 * (Promo rows + Promo2 rows) / rows`` and can exceed 100.
    The stable period is every row whose date is not a date of the slump rows.
    """
    p = materialize(store_joined(spark, data_dir, columns=["Promo"]).select("Date", "Promo", "Promo2"))
    inside = (F.col("Date") > F.lit(lo)) & (F.col("Date") < F.lit(hi))
    slump_dates = p.filter(inside).select("Date").distinct()
    marked = p.join(slump_dates.withColumn("_slump", F.lit(True)), on="Date", how="left")
    period = F.when(F.col("_slump"), F.lit("declining")).otherwise(F.lit("stable"))
    counts = marked.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Promo") == 1).alias("promo_rows"),
        F.count_if(F.col("Promo2") == 1).alias("promo2_rows"),
    )
    periods = p.sparkSession.createDataFrame([("declining",), ("stable",)], "period string")
    out = periods.join(counts, on="period", how="left")
    z = F.lit(0).cast("bigint")
    rows = F.coalesce(F.col("rows"), z)
    return out.select(
        "period",
        rows.cast("bigint").alias("rows"),
        F.coalesce("promo_rows", z).cast("bigint").alias("promo_rows"),
        F.coalesce("promo2_rows", z).cast("bigint").alias("promo2_rows"),
        F.when(
            rows > 0,
            F.lit(100.0) * (F.coalesce("promo_rows", z) + F.coalesce("promo2_rows", z)) / rows,
        ).alias("intensity"),
    )


PROMOTION_INTENSITY_BY_PERIOD_SQL = with_settled("""
d AS (SELECT DISTINCT Date FROM p WHERE Date > DATE '2022-06-14' AND Date < DATE '2022-12-01'),
m AS (SELECT p.*, CASE WHEN d.Date IS NOT NULL THEN 'declining' ELSE 'stable' END AS period
      FROM p LEFT JOIN d USING (Date)),
periods AS (SELECT * FROM (VALUES ('declining'), ('stable')) v(period)),
c AS (SELECT period, count(*) AS rows, count(*) FILTER (WHERE Promo = 1) AS promo_rows,
             count(*) FILTER (WHERE Promo2 = 1) AS promo2_rows FROM m GROUP BY period)
SELECT period, coalesce(rows, 0) AS rows, coalesce(promo_rows, 0) AS promo_rows,
       coalesce(promo2_rows, 0) AS promo2_rows,
       CASE WHEN coalesce(rows, 0) > 0 THEN 100.0 * (promo_rows + promo2_rows) / rows END AS intensity
FROM periods LEFT JOIN c USING (period)
""")


def weekly_sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales and sales per customer by store type, promotion flags and ISO week."""
    p = store_joined(spark, data_dir, columns=["Promo", "Sales", "Customers"]).withColumn("WeekOfYear", iso_week("Date"))
    return p.groupBy("StoreType", "Promo", "Promo2", "WeekOfYear").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.col("Sales").cast("double")).alias("mean_sales"),
        F.avg(_spc()).alias("mean_sales_per_customer"),
    )


WEEKLY_SALES_BY_SEGMENT_SQL = with_settled("""
SELECT StoreType, Promo, Promo2, CAST(weekofyear(Date) AS INTEGER) AS WeekOfYear, count(*) AS rows,
       avg(CAST(Sales AS DOUBLE)) AS mean_sales,
       avg(CASE WHEN Customers = 0 OR Sales IS NULL OR Customers IS NULL THEN 0.0
                ELSE CAST(Sales AS DOUBLE) / Customers END) AS mean_sales_per_customer
FROM p GROUP BY ALL
""")


def promo2_effect_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales and sales per customer on open days by store type and recurring promotion."""
    p = store_joined(spark, data_dir, columns=["Open", "Sales", "Customers"]).filter(F.col("Open") == 1)
    return p.groupBy("StoreType", "Promo2").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("Store").cast("bigint").alias("stores"),
        F.avg(F.col("Sales").cast("double")).alias("mean_sales"),
        F.avg(_spc()).alias("mean_sales_per_customer"),
    )


PROMO2_EFFECT_BY_STORE_TYPE_SQL = with_settled("""
SELECT StoreType, Promo2, count(*) AS rows, count(DISTINCT Store) AS stores,
       avg(CAST(Sales AS DOUBLE)) AS mean_sales,
       avg(CASE WHEN Customers = 0 OR Sales IS NULL OR Customers IS NULL THEN 0.0
                ELSE CAST(Sales AS DOUBLE) / Customers END) AS mean_sales_per_customer
FROM p WHERE Open = 1 GROUP BY ALL
""")


# ---------------------------------------------------------------- summaries

DESCRIBED_COLUMNS = [
    "Store",
    "DayOfWeek",
    "Sales",
    "Customers",
    "Open",
    "Promo",
    "SchoolHoliday",
    "CompetitionDistance",
    "CompetitionOpenSinceMonth",
    "CompetitionOpenSinceYear",
    "Promo2",
    "Promo2SinceWeek",
    "Promo2SinceYear",
    "sales_per_customer",
]

STORE_DESCRIBED_COLUMNS = ["Sales", "Customers", "sales_per_customer", "Open", "Promo", "SchoolHoliday"]


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every numeric column of P."""
    p = store_joined(spark, data_dir, columns=FEED_MEASURES).withColumn("sales_per_customer", _spc())
    return profiling.describe(p, DESCRIBED_COLUMNS)


def describe_store(spark: SparkSession, data_dir: str, store: int = 1) -> DataFrame:
    """The same summary for one store's daily figures."""
    p = store_joined(spark, data_dir, columns=FEED_MEASURES).filter(F.col("Store") == store)
    p = p.withColumn("sales_per_customer", _spc())
    return profiling.describe(p, STORE_DESCRIBED_COLUMNS, drop_if_empty=True)


def _describe_sql(columns: list[str], source: str) -> str:
    parts = []
    for c in columns:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({x}) AS count, avg({x}) AS mean, "
            f"stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS q25, "
            f"quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75, max({x}) AS max FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


_SPC_SQL = (
    "CASE WHEN Customers = 0 OR Sales IS NULL OR Customers IS NULL THEN 0.0 "
    "ELSE CAST(Sales AS DOUBLE) / Customers END"
)

DESCRIBE_NUMERIC_COLUMNS_SQL = with_settled(
    f"q AS (SELECT *, {_SPC_SQL} AS sales_per_customer FROM p)\n" + _describe_sql(DESCRIBED_COLUMNS, "q")
)

DESCRIBE_STORE_SQL = with_settled(
    f"q AS (SELECT *, {_SPC_SQL} AS sales_per_customer FROM p WHERE Store = 1)\n"
    + "SELECT * FROM (" + _describe_sql(STORE_DESCRIBED_COLUMNS, "q") + ") WHERE (SELECT count(*) FROM q) > 0"
)


def sales_distribution_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of daily sales per store type: count, mean, deviation, extremes, quartiles."""
    p = store_joined(spark, data_dir, columns=["Sales"])
    return profiling.describe_by(p, "StoreType", "Sales")


SALES_DISTRIBUTION_BY_STORE_TYPE_SQL = with_settled("""
SELECT StoreType, count(Sales) AS count, avg(CAST(Sales AS DOUBLE)) AS mean,
       stddev_samp(CAST(Sales AS DOUBLE)) AS std, CAST(min(Sales) AS DOUBLE) AS min,
       quantile_cont(CAST(Sales AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(Sales AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(Sales AS DOUBLE), 0.75) AS q75, CAST(max(Sales) AS DOUBLE) AS max
FROM p GROUP BY StoreType
""")


# ---------------------------------------------------------------- histograms


def measure_histograms(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histograms of sales, log sales, customers and sales per customer."""
    p = store_joined(spark, data_dir, columns=["Sales", "Customers"])
    return profiling.histograms(
        spark,
        p,
        {
            "Sales": F.col("Sales"),
            "log_sales": log_sales("Sales"),
            "Customers": F.col("Customers"),
            "sales_per_customer": _spc(),
        },
        bins,
    )


MEASURE_HISTOGRAMS_SQL = with_settled(f"""
l AS (
    SELECT 'Sales' AS measure, CAST(Sales AS DOUBLE) AS x FROM p
    UNION ALL SELECT 'log_sales', CASE WHEN Sales > -1 THEN ln(1 + Sales) END FROM p
    UNION ALL SELECT 'Customers', CAST(Customers AS DOUBLE) FROM p
    UNION ALL SELECT 'sales_per_customer', {_SPC_SQL} FROM p
),
v AS (SELECT * FROM l WHERE x IS NOT NULL),
e AS (SELECT measure, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY measure),
b AS (SELECT measure, lo, hi, CAST(generate_series AS INTEGER) AS bin FROM e, generate_series(1, 40)),
c AS (SELECT v.measure, CAST(least(floor((x - lo) / ((hi - lo) / 40.0)) + 1, 40) AS INTEGER) AS bin,
             count(*) AS cnt FROM v JOIN e USING (measure) GROUP BY ALL)
SELECT b.measure, b.bin, lo + (b.bin - 1) * ((hi - lo) / 40.0) AS lower, lo + b.bin * ((hi - lo) / 40.0) AS upper,
       coalesce(cnt, 0) AS count
FROM b LEFT JOIN c ON b.measure = c.measure AND b.bin = c.bin
""")


# ---------------------------------------------------------------- correlations

CORRELATED_COLUMNS = [
    "Store",
    "DayOfWeek",
    "Sales",
    "Customers",
    "Open",
    "Promo",
    "SchoolHoliday",
    "CompetitionDistance",
    "CompetitionOpenSinceMonth",
    "CompetitionOpenSinceYear",
    "Promo2",
    "Promo2SinceWeek",
    "Promo2SinceYear",
    "Year",
    "Month",
    "WeekOfYear",
    "sales_per_customer",
    "log_sales",
]


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the numeric columns of P, strict lower triangle, long form."""
    p = store_joined(spark, data_dir, columns=FEED_MEASURES).withColumns(
        {
            "Year": F.year("Date"),
            "Month": F.month("Date"),
            "WeekOfYear": iso_week("Date"),
            "sales_per_customer": _spc(),
            "log_sales": log_sales("Sales"),
        }
    )
    return profiling.pairwise_correlations(p, CORRELATED_COLUMNS)


def _correlation_sql() -> str:
    parts = []
    for i, a in enumerate(CORRELATED_COLUMNS):
        for j in range(i):
            b = CORRELATED_COLUMNS[j]
            y, x = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(regr_count({y}, {x}) AS BIGINT) AS n, "
                f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS corr FROM q"
            )
    return "\nUNION ALL\n".join(parts)


NUMERIC_CORRELATIONS_SQL = with_settled(
    f"q AS (SELECT *, year(Date) AS Year, month(Date) AS Month, weekofyear(Date) AS WeekOfYear, "
    f"{_SPC_SQL} AS sales_per_customer, CASE WHEN Sales > -1 THEN ln(1 + Sales) END AS log_sales FROM p)\n"
    + _correlation_sql()
)


# ---------------------------------------------------------------- outliers


def sales_per_customer_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Store-days whose sales per customer lie more than k deviations from the store's mean.

    Per-store mean and deviation are an aggregation by store joined back on
    the store key, so no window holds a whole store's rows.
    """
    p = store_joined(spark, data_dir, columns=["Open", "Sales", "Customers"]).filter(
        (F.col("Open") == 1) & F.col("Sales").isNotNull() & (F.col("Customers") > 0)
    )
    p = p.select("Store", "Date", "Sales", "Customers")
    p = materialize(p.withColumn("spc", F.col("Sales").cast("double") / F.col("Customers").cast("double")))
    stats = p.groupBy("Store").agg(
        F.avg("spc").alias("store_mean"),
        F.stddev_samp("spc").alias("store_std"),
        F.count(F.lit(1)).alias("_n"),
    ).filter((F.col("_n") >= 2) & (F.col("store_std") > 0))
    j = p.join(stats, on="Store")
    j = j.filter(F.abs(F.col("spc") - F.col("store_mean")) > F.lit(k) * F.col("store_std"))
    return j.select(
        "Store",
        "Date",
        "Sales",
        "Customers",
        F.col("spc").alias("sales_per_customer"),
        "store_mean",
        "store_std",
        ((F.col("spc") - F.col("store_mean")) / F.col("store_std")).alias("z"),
    )


SALES_PER_CUSTOMER_OUTLIERS_SQL = with_settled("""
q AS (SELECT Store, Date, Sales, Customers, CAST(Sales AS DOUBLE) / Customers AS spc FROM p
      WHERE Open = 1 AND Sales IS NOT NULL AND Customers > 0),
s AS (SELECT Store, avg(spc) AS store_mean, stddev_samp(spc) AS store_std, count(*) AS n FROM q GROUP BY Store)
SELECT Store, Date, Sales, Customers, spc AS sales_per_customer, store_mean, store_std,
       (spc - store_mean) / store_std AS z
FROM q JOIN s USING (Store)
WHERE n >= 2 AND store_std > 0 AND abs(spc - store_mean) > 3 * store_std
""")


# ---------------------------------------------------------------- missing data


def missing_data_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every store and observed date: 0 sales present, 1 sales null, null no row.

    Every store gets the list of observed dates (at most one per calendar day), so a
    mistyped early date adds one column and not the days up to it. The facts are then
    left-joined on (Store, Date). The output size is stores times dates by definition.
    """
    # P feeds the store list, the date list and the facts: compute it once.
    p = materialize(store_joined(spark, data_dir, columns=["Sales"]).select("Store", "Date", "Sales"))
    dates = F.broadcast(p.agg(F.collect_set("Date").alias("dates")))
    grid = p.select("Store").distinct().join(dates).select("Store", F.explode("dates").alias("Date"))
    facts = p.select("Store", "Date", F.when(F.col("Sales").isNull(), 1).otherwise(0).alias("missing"))
    return grid.join(facts, on=["Store", "Date"], how="left").select(
        "Store", "Date", F.col("missing").cast("int")
    )


MISSING_DATA_MATRIX_SQL = with_settled("""
s AS (SELECT DISTINCT Store FROM p),
d AS (SELECT DISTINCT Date FROM p)
SELECT s.Store, d.Date, CAST(CASE WHEN p.Store IS NULL THEN NULL WHEN p.Sales IS NULL THEN 1 ELSE 0 END AS INTEGER) AS missing
FROM s CROSS JOIN d LEFT JOIN p ON p.Store = s.Store AND p.Date = d.Date
""")


def high_sales_per_customer_stores(spark: SparkSession, data_dir: str, threshold: float = 20.0) -> DataFrame:
    """Stores ranked by how many store-days have sales per customer above ``threshold``.

    Extreme ratios concentrated in a few stores point at reporting errors in
    those stores rather than at real shopping behaviour. Ratio as elsewhere:
    0 when customers are 0 or either value is null. Rank 1 is the store with
    the most such days, ties by store number.
    """
    p = store_joined(spark, data_dir, columns=["Sales", "Customers"]).filter(_spc() > F.lit(threshold))
    counts = p.groupBy("Store").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.max(_spc()).alias("max_sales_per_customer"),
    )
    ranked = with_row_number(counts, F.desc("days"), F.asc("Store"), name="rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def declining_period_daily_log_sales(
    spark: SparkSession, data_dir: str, lo: _dt.date = SLUMP_START, hi: _dt.date = SLUMP_END
) -> DataFrame:
    """Daily total log sales on the dates strictly inside a slump period, the series behind the slump analysis."""
    p = store_joined(spark, data_dir, columns=["Sales"]).filter((F.col("Date") > F.lit(lo)) & (F.col("Date") < F.lit(hi)))
    return p.groupBy("Date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(log_sales("Sales")), F.lit(0.0)).alias("total_log_sales"),
    )


DECLINING_PERIOD_DAILY_LOG_SALES_SQL = with_settled("""
SELECT Date, count(*) AS rows, coalesce(sum(CASE WHEN Sales > -1 THEN ln(1 + Sales) END), 0.0) AS total_log_sales
FROM p WHERE Date > DATE '2022-06-14' AND Date < DATE '2022-12-01' GROUP BY Date
""")


def store_customer_histogram(spark: SparkSession, data_dir: str, store: int = 1, bins: int = 40) -> DataFrame:
    """Equal-width histogram of one store's daily customers, to judge whether its busiest days are plausible."""
    p = store_joined(spark, data_dir, columns=["Customers"]).filter(F.col("Store") == store)
    return profiling.histograms(spark, p, {"Customers": F.col("Customers")}, bins)


def high_sales_per_customer_histogram(
    spark: SparkSession, data_dir: str, threshold: float = 20.0, bins: int = 10
) -> DataFrame:
    """Equal-width histogram of the sales-per-customer values above ``threshold``."""
    p = store_joined(spark, data_dir, columns=["Sales", "Customers"]).withColumn("_spc", _spc()).filter(F.col("_spc") > F.lit(threshold))
    return profiling.histograms(spark, p, {"sales_per_customer": F.col("_spc")}, bins)


def _one_histogram_sql(name: str, value: str, where: str, bins: int) -> str:
    return with_settled(f"""
v AS (SELECT '{name}' AS measure, CAST({value} AS DOUBLE) AS x FROM p WHERE {where}),
w AS (SELECT * FROM v WHERE x IS NOT NULL),
e AS (SELECT measure, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM w GROUP BY measure),
b AS (SELECT measure, lo, hi, CAST(generate_series AS INTEGER) AS bin FROM e, generate_series(1, {bins})),
c AS (SELECT w.measure, CAST(least(floor((x - lo) / ((hi - lo) / {bins}.0)) + 1, {bins}) AS INTEGER) AS bin,
             count(*) AS cnt FROM w JOIN e USING (measure) GROUP BY ALL)
SELECT b.measure, b.bin, lo + (b.bin - 1) * ((hi - lo) / {bins}.0) AS lower, lo + b.bin * ((hi - lo) / {bins}.0) AS upper,
       coalesce(cnt, 0) AS count
FROM b LEFT JOIN c ON b.measure = c.measure AND b.bin = c.bin
""")


STORE_CUSTOMER_HISTOGRAM_SQL = _one_histogram_sql("Customers", "Customers", "Store = 1", 40)
HIGH_SALES_PER_CUSTOMER_HISTOGRAM_SQL = _one_histogram_sql(
    "sales_per_customer", _SPC_SQL, f"({_SPC_SQL}) > 20", 10
)


HIGH_SALES_PER_CUSTOMER_STORES_SQL = with_settled(f"""
q AS (SELECT Store, {_SPC_SQL} AS spc FROM p),
c AS (SELECT Store, count(*) AS days, max(spc) AS max_sales_per_customer FROM q WHERE spc > 20 GROUP BY Store)
SELECT Store, days, max_sales_per_customer,
       CAST(row_number() OVER (ORDER BY days DESC, Store) AS INTEGER) AS rank
FROM c
""")
