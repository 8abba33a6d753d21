"""Feed and store-table audits: the checks run on every delivery of the report feed.

They answer: how many reports were redelivered, corrected, late or invalid;
which stores have reporting gaps; whether the store table is consistent and
covers the history and the forecast requests. Reference SQL for each job sits
beside it (``*_SQL``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import is_valid_date_text, parse_date_text
from shelfcast.operators import profiling
from shelfcast.operators.settle import distinct_reports, latest_per_key, valid_reports
from shelfcast.plans.common import SETTLED_SQL, settled, with_settled
from shelfcast.sources.storage import in_smaller_parts, materialize
from shelfcast.sources.tables import read_raw, read_reports, read_requests, read_stores

RAW_TABLES = ("daily_reports", "stores", "forecast_requests")
KNOWN_HOLIDAY_CODES = ["0", "a", "b", "c"]


def _iso_weekday(d: str = "Date") -> F.Column:
    return F.weekday(F.col(d)) + 1


# ---------------------------------------------------------------- raw tables


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and column: type read, rows, non-null and null counts."""
    parts = [profiling.column_overview(read_raw(spark, data_dir, t), t) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "type",
        F.col("rows").cast("bigint"), F.col("non_null").cast("bigint"), F.col("nulls").cast("bigint"),
    )


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows (nulls equal) and copies beyond the first."""
    parts = [profiling.duplicate_counts(read_raw(spark, data_dir, t), t) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in RAW_TABLES
)


# ---------------------------------------------------------------- feed checks


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count per data-quality check of the feed and its settled history.

    Report-level checks run over the feed aggregated by ReportId (copies
    collapsed map-side); history checks run over the settled history.
    """
    reports = read_reports(spark, data_dir)
    # Feed counts and the settled history both start from the reports by id.
    columns = ["Store", "DayOfWeek", "Date", "Sales", "Customers", "Open", "StateHoliday", "ReportedAt"]
    d = materialize(distinct_reports(in_smaller_parts(reports), columns)).withColumn("_valid", is_valid_date_text("Date"))
    due = F.to_timestamp_ntz(F.date_add(parse_date_text("Date"), 2))
    feed = d.agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("ids"),
        F.count_if(~F.col("_valid")).alias("invalid_date"),
        F.count_if(F.col("_valid")).alias("valid_ids"),
        F.count_if(F.col("_valid") & (F.col("ReportedAt") >= due)).alias("late_reports"),
    )
    h = latest_per_key(valid_reports(d.drop("copies", "_valid")))
    keys = read_stores(spark, data_dir).select("Store").distinct().withColumn("_known", F.lit(True))
    hj = h.join(keys, on="Store", how="left")
    hist = hj.agg(
        F.count(F.lit(1)).alias("h_rows"),
        F.count_if(F.col("Sales").isNull()).alias("null_sales"),
        F.count_if(F.col("Customers").isNull()).alias("null_customers"),
        F.count_if(
            F.col("StateHoliday").isNotNull() & ~F.col("StateHoliday").isin(KNOWN_HOLIDAY_CODES)
        ).alias("odd_state_holiday"),
        F.count_if(F.col("DayOfWeek") != _iso_weekday()).alias("weekday_mismatch"),
        F.count_if((F.col("Open") == 0) & (F.col("Sales") > 0)).alias("closed_with_sales"),
        F.count_if(F.col("_known").isNull()).alias("unknown_store"),
    )
    # Two one-row aggregates merged into one row by a union and a max per column.
    cols = feed.columns + hist.columns
    one = feed.unionByName(hist, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in cols])
    z = F.lit(0)
    checks = [
        ("rows", F.coalesce(F.col("rows"), z)),
        ("redelivered_copies", F.coalesce(F.col("rows"), z) - F.col("ids")),
        ("invalid_date", F.col("invalid_date")),
        ("superseded_reports", F.col("valid_ids") - F.col("h_rows")),
        ("late_reports", F.col("late_reports")),
        ("null_sales", F.col("null_sales")),
        ("null_customers", F.col("null_customers")),
        ("odd_state_holiday", F.col("odd_state_holiday")),
        ("weekday_mismatch", F.col("weekday_mismatch")),
        ("closed_with_sales", F.col("closed_with_sales")),
        ("unknown_store", F.col("unknown_store")),
    ]
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"), c.cast("bigint").alias("count")) for n, c in checks])
    return one.select(F.inline(rows))


DATA_QUALITY_REPORT_SQL = "WITH " + SETTLED_SQL.strip() + """,
d AS (SELECT DISTINCT ON (ReportId) * FROM daily_reports),
dv AS (SELECT *, (regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL) IS TRUE AS ok FROM d),
c AS (
    SELECT 'rows' AS check_name, (SELECT count(*) FROM daily_reports) AS count
    UNION ALL SELECT 'redelivered_copies', (SELECT count(*) FROM daily_reports) - (SELECT count(*) FROM d)
    UNION ALL SELECT 'invalid_date', (SELECT count(*) FROM dv WHERE NOT ok)
    UNION ALL SELECT 'superseded_reports', (SELECT count(*) FROM dv WHERE ok) - (SELECT count(*) FROM h)
    UNION ALL SELECT 'late_reports', (SELECT count(*) FROM dv WHERE ok
        AND ReportedAt >= CAST(CAST(Date AS DATE) + INTERVAL 2 DAY AS TIMESTAMP))
    UNION ALL SELECT 'null_sales', (SELECT count(*) FROM h WHERE Sales IS NULL)
    UNION ALL SELECT 'null_customers', (SELECT count(*) FROM h WHERE Customers IS NULL)
    UNION ALL SELECT 'odd_state_holiday', (SELECT count(*) FROM h
        WHERE StateHoliday IS NOT NULL AND StateHoliday NOT IN ('0', 'a', 'b', 'c'))
    UNION ALL SELECT 'weekday_mismatch', (SELECT count(*) FROM h WHERE DayOfWeek <> isodow(Date))
    UNION ALL SELECT 'closed_with_sales', (SELECT count(*) FROM h WHERE Open = 0 AND Sales > 0)
    UNION ALL SELECT 'unknown_store', (SELECT count(*) FROM h WHERE Store NOT IN (SELECT Store FROM stores))
)
SELECT check_name, CAST(count AS BIGINT) AS count FROM c
"""


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-days reported more than once, with the first and final report's figures."""
    d = distinct_reports(read_reports(spark, data_dir), ["Store", "Date", "Sales", "ReportedAt"]).drop("copies")
    v = valid_reports(d)
    key = ["ReportedAt", "ReportId"]
    packed = F.struct(*[F.col(c) for c in key], F.col("Sales"))
    g = v.groupBy("Store", "Date").agg(
        F.count(F.lit(1)).alias("reports"), F.min(packed).alias("f"), F.max(packed).alias("l")
    )
    return g.filter(F.col("reports") >= 2).select(
        "Store",
        "Date",
        F.col("reports").cast("bigint"),
        F.col("f.ReportedAt").alias("first_reported_at"),
        F.col("l.ReportedAt").alias("final_reported_at"),
        F.col("f.Sales").alias("first_sales"),
        F.col("l.Sales").alias("final_sales"),
        (~F.col("f.Sales").eqNullSafe(F.col("l.Sales"))).alias("changed"),
    )


CORRECTION_AUDIT_SQL = "WITH " + SETTLED_SQL.strip() + """,
d AS (SELECT DISTINCT ON (ReportId) * FROM valid),
r AS (SELECT *, row_number() OVER (PARTITION BY Store, Date ORDER BY ReportedAt, ReportId) AS a,
             row_number() OVER (PARTITION BY Store, Date ORDER BY ReportedAt DESC, ReportId DESC) AS z,
             count(*) OVER (PARTITION BY Store, Date) AS n FROM d)
SELECT f.Store, f.Date, f.n AS reports, f.ReportedAt AS first_reported_at, l.ReportedAt AS final_reported_at,
       f.Sales AS first_sales, l.Sales AS final_sales, f.Sales IS DISTINCT FROM l.Sales AS changed
FROM r f JOIN r l ON f.Store = l.Store AND f.Date = l.Date AND f.a = 1 AND l.z = 1
WHERE f.n >= 2
"""


def report_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the trading day reports are made, with reports and stores per delay."""
    d = valid_reports(distinct_reports(read_reports(spark, data_dir), ["Store", "Date", "ReportedAt"]).drop("copies"))
    delay = F.datediff(F.to_date(F.col("ReportedAt")), F.col("Date")).cast("int")
    return d.groupBy(delay.alias("delay_days")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reports"),
        F.countDistinct("Store").cast("bigint").alias("stores"),
    )


REPORT_LATENESS_PROFILE_SQL = "WITH " + SETTLED_SQL.strip() + """,
d AS (SELECT DISTINCT ON (ReportId) * FROM valid)
SELECT CAST(CAST(ReportedAt AS DATE) - Date AS INTEGER) AS delay_days, count(*) AS reports,
       count(DISTINCT Store) AS stores
FROM d GROUP BY 1
"""


# ---------------------------------------------------------------- gaps and coverage


def store_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing days inside each store's reported span.

    The previous reported day comes from a per-store window over the settled
    history (at most one row per store-day).
    """
    h = settled(spark, data_dir).select("Store", "Date")
    w = Window.partitionBy("Store").orderBy("Date")
    prev = F.lag("Date").over(w)
    g = h.withColumn("_prev", prev).filter(F.datediff("Date", "_prev") > 1)
    return g.select(
        "Store",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("Date", 1).alias("gap_end"),
        (F.datediff("Date", "_prev") - 1).cast("int").alias("gap_days"),
    )


STORE_SERIES_GAPS_SQL = with_settled("""
g AS (SELECT Store, Date, lag(Date) OVER (PARTITION BY Store ORDER BY Date) AS prev FROM h)
SELECT Store, CAST(prev + 1 AS DATE) AS gap_start, CAST(Date - 1 AS DATE) AS gap_end,
       CAST(Date - prev - 1 AS INTEGER) AS gap_days
FROM g WHERE Date - prev > 1
""")


def daily_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active stores that reported, for every calendar day of the history.

    A store is active from its first to its last reported day. Active counts
    come from +1/-1 events per store and a running sum over the calendar spine
    (one row per day), so no store-by-day grid is built.
    """
    # The settled store-day keys feed three aggregations; compute them once.
    h = materialize(settled(spark, data_dir).select("Store", "Date"))
    spans = h.groupBy("Store").agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    events = spans.select(
        F.inline(
            F.array(
                F.struct(F.col("first").alias("Date"), F.lit(1).alias("delta")),
                F.struct(F.date_add("last", 1).alias("Date"), F.lit(-1).alias("delta")),
            )
        )
    )
    per_day_delta = events.groupBy("Date").agg(F.sum("delta").alias("delta"))
    reporting = h.groupBy("Date").agg(F.count(F.lit(1)).alias("reporting_stores"))
    bounds = reporting.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("Date"))
    days = spine.join(per_day_delta, on="Date", how="left").join(reporting, on="Date", how="left")
    w = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = F.sum(F.coalesce("delta", F.lit(0))).over(w)
    out = days.select(
        "Date",
        active.cast("bigint").alias("active_stores"),
        F.coalesce("reporting_stores", F.lit(0)).cast("bigint").alias("reporting_stores"),
    )
    return out.withColumn(
        "share",
        F.when(F.col("active_stores") > 0, F.col("reporting_stores") / F.col("active_stores")),
    )


DAILY_REPORTING_COVERAGE_SQL = with_settled("""
s AS (SELECT Store, min(Date) AS first, max(Date) AS last FROM h GROUP BY Store),
days AS (SELECT CAST(unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY)) AS DATE) AS Date FROM h),
a AS (SELECT days.Date, count(s.Store) AS active_stores FROM days LEFT JOIN s
      ON s.first <= days.Date AND s.last >= days.Date GROUP BY days.Date),
r AS (SELECT Date, count(*) AS reporting_stores FROM h GROUP BY Date)
SELECT a.Date, a.active_stores, coalesce(r.reporting_stores, 0) AS reporting_stores,
       CASE WHEN a.active_stores > 0 THEN coalesce(r.reporting_stores, 0) / a.active_stores END AS share
FROM a LEFT JOIN r USING (Date)
""")


# ---------------------------------------------------------------- store table


def store_attribute_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows whose promotion or competition attributes are incomplete or contradictory."""
    s = read_stores(spark, data_dir).distinct()
    c = F.col
    checks = [
        ("promo2_missing_since", (c("Promo2") == 1) & (c("Promo2SinceWeek").isNull() | c("Promo2SinceYear").isNull())),
        ("promo2_missing_interval", (c("Promo2") == 1) & c("PromoInterval").isNull()),
        (
            "promo2_extra_fields",
            (c("Promo2") == 0)
            & (c("Promo2SinceWeek").isNotNull() | c("Promo2SinceYear").isNotNull() | c("PromoInterval").isNotNull()),
        ),
        (
            "competition_partial_since",
            c("CompetitionOpenSinceMonth").isNull() != c("CompetitionOpenSinceYear").isNull(),
        ),
        ("competition_unknown_distance", c("CompetitionDistance").isNull()),
        ("bad_week", (c("Promo2SinceWeek") < 1) | (c("Promo2SinceWeek") > 53)),
        ("bad_month", (c("CompetitionOpenSinceMonth") < 1) | (c("CompetitionOpenSinceMonth") > 12)),
    ]
    names = F.concat_ws(",", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(n)) for n, cond in checks])
    return s.select("Store", names.alias("checks")).filter(F.col("checks") != "")


STORE_ATTRIBUTE_CHECKS_SQL = """
s AS (SELECT DISTINCT * FROM stores),
c AS (SELECT Store, concat_ws(',',
    CASE WHEN Promo2 = 1 AND (Promo2SinceWeek IS NULL OR Promo2SinceYear IS NULL) THEN 'promo2_missing_since' END,
    CASE WHEN Promo2 = 1 AND PromoInterval IS NULL THEN 'promo2_missing_interval' END,
    CASE WHEN Promo2 = 0 AND (Promo2SinceWeek IS NOT NULL OR Promo2SinceYear IS NOT NULL
         OR PromoInterval IS NOT NULL) THEN 'promo2_extra_fields' END,
    CASE WHEN (CompetitionOpenSinceMonth IS NULL) <> (CompetitionOpenSinceYear IS NULL)
         THEN 'competition_partial_since' END,
    CASE WHEN CompetitionDistance IS NULL OR isnan(CompetitionDistance) THEN 'competition_unknown_distance' END,
    CASE WHEN Promo2SinceWeek < 1 OR Promo2SinceWeek > 53 THEN 'bad_week' END,
    CASE WHEN CompetitionOpenSinceMonth < 1 OR CompetitionOpenSinceMonth > 12 THEN 'bad_month' END
) AS checks FROM s)
SELECT Store, checks FROM c WHERE checks <> ''
"""
STORE_ATTRIBUTE_CHECKS_SQL = "WITH " + STORE_ATTRIBUTE_CHECKS_SQL.strip()


def store_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store keys of the settled history against the store table, as one row of counts."""
    per_store = settled(spark, data_dir).groupBy("Store").agg(F.count(F.lit(1)).alias("n"))
    dim = read_stores(spark, data_dir).select("Store").distinct().withColumn("_dim", F.lit(True))
    both = per_store.join(dim, on="Store", how="full")
    in_h, in_d = F.col("n").isNotNull(), F.col("_dim").isNotNull()
    out = both.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("history_rows"),
        F.count_if(in_h).alias("history_stores"),
        F.count_if(in_d).alias("dimension_stores"),
        F.count_if(in_h & in_d).alias("matched_stores"),
        F.count_if(in_h & ~in_d).alias("history_only_stores"),
        F.count_if(~in_h & in_d).alias("dimension_only_stores"),
        F.coalesce(F.sum(F.when(in_d, F.col("n"))), F.lit(0)).alias("joined_rows"),
        F.coalesce(F.sum(F.when(~in_d, F.col("n"))), F.lit(0)).alias("unmatched_rows"),
    )
    return out.select(*[F.col(c).cast("bigint") for c in out.columns])


STORE_KEY_AUDIT_SQL = with_settled("""
hs AS (SELECT Store, count(*) AS n FROM h GROUP BY Store),
ds AS (SELECT DISTINCT Store FROM stores)
SELECT (SELECT count(*) FROM h) AS history_rows,
       (SELECT count(*) FROM hs) AS history_stores,
       (SELECT count(*) FROM ds) AS dimension_stores,
       (SELECT count(*) FROM hs WHERE Store IN (SELECT Store FROM ds)) AS matched_stores,
       (SELECT count(*) FROM hs WHERE Store NOT IN (SELECT Store FROM ds)) AS history_only_stores,
       (SELECT count(*) FROM ds WHERE Store NOT IN (SELECT Store FROM hs)) AS dimension_only_stores,
       CAST((SELECT coalesce(sum(n), 0) FROM hs WHERE Store IN (SELECT Store FROM ds)) AS BIGINT) AS joined_rows,
       CAST((SELECT coalesce(sum(n), 0) FROM hs WHERE Store NOT IN (SELECT Store FROM ds)) AS BIGINT) AS unmatched_rows
""")


def forecast_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested store: requests, store row, history rows and the gap to the forecasts."""
    req = read_requests(spark, data_dir)
    req = req.filter(is_valid_date_text("Date")).withColumn("Date", parse_date_text("Date"))
    per_req = req.groupBy("Store").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.min("Date").alias("first_request_date"),
        F.max("Date").alias("last_request_date"),
    )
    hist = settled(spark, data_dir).groupBy("Store").agg(
        F.count(F.lit(1)).alias("history_rows"), F.max("Date").alias("last_history_date")
    )
    dim = read_stores(spark, data_dir).select("Store").distinct().withColumn("_dim", F.lit(True))
    out = per_req.join(dim, on="Store", how="left").join(hist, on="Store", how="left")
    return out.select(
        "Store",
        "requests",
        "first_request_date",
        "last_request_date",
        F.col("_dim").isNotNull().alias("has_store_row"),
        F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
        "last_history_date",
        F.datediff("first_request_date", "last_history_date").cast("int").alias("gap_days"),
    )


FORECAST_REQUEST_COVERAGE_SQL = with_settled("""
r AS (SELECT Store, CAST(Date AS DATE) AS Date FROM forecast_requests
      WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL),
pr AS (SELECT Store, count(*) AS requests, min(Date) AS first_request_date, max(Date) AS last_request_date
       FROM r GROUP BY Store),
hs AS (SELECT Store, count(*) AS history_rows, max(Date) AS last_history_date FROM h GROUP BY Store)
SELECT pr.Store, requests, first_request_date, last_request_date,
       pr.Store IN (SELECT Store FROM stores) AS has_store_row,
       coalesce(history_rows, 0) AS history_rows, last_history_date,
       CAST(first_request_date - last_history_date AS INTEGER) AS gap_days
FROM pr LEFT JOIN hs USING (Store)
""")


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per store of the settled history (not cleaned)."""
    h = settled(spark, data_dir)
    is_open = F.col("Open") == 1
    spc_ok = is_open & (F.col("Customers") > 0) & F.col("Sales").isNotNull()
    g = h.groupBy("Store").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.count_if(is_open).cast("bigint").alias("open_days"),
        F.count_if(F.col("Sales") == 0).cast("bigint").alias("zero_sales_days"),
        F.coalesce(F.sum("Sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.avg(F.when(is_open, F.col("Sales").cast("double"))).alias("mean_open_sales"),
        F.avg(F.when(spc_ok, F.col("Sales").cast("double") / F.col("Customers").cast("double"))).alias(
            "mean_sales_per_customer"
        ),
        (F.count_if(F.col("Promo") == 1) / F.count(F.lit(1))).alias("promo_share"),
        F.coalesce(F.bool_or((F.col("DayOfWeek") == 7) & is_open), F.lit(False)).alias("sunday_open"),
    )
    dim = read_stores(spark, data_dir).select("Store").distinct().withColumn("_dim", F.lit(True))
    out = g.join(dim, on="Store", how="left")
    return out.withColumn("has_store_row", F.col("_dim").isNotNull()).drop("_dim")


STORE_PROFILE_SQL = with_settled("""
SELECT Store, min(Date) AS first_date, max(Date) AS last_date, count(*) AS days,
       count(*) FILTER (WHERE Open = 1) AS open_days, count(*) FILTER (WHERE Sales = 0) AS zero_sales_days,
       CAST(coalesce(sum(Sales), 0) AS BIGINT) AS total_sales,
       avg(CAST(Sales AS DOUBLE)) FILTER (WHERE Open = 1) AS mean_open_sales,
       avg(CAST(Sales AS DOUBLE) / Customers) FILTER (WHERE Open = 1 AND Customers > 0 AND Sales IS NOT NULL)
           AS mean_sales_per_customer,
       count(*) FILTER (WHERE Promo = 1) / count(*) AS promo_share,
       coalesce(bool_or(DayOfWeek = 7 AND Open = 1), false) AS sunday_open,
       Store IN (SELECT Store FROM stores) AS has_store_row
FROM h GROUP BY Store
""")


# ---------------------------------------------------------------- approximate profiles


def approx_distinct_stores_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stores per trading day (HyperLogLog++ sketches).

    Sketches merge across tasks, so the per-day state stays a few kilobytes
    however many reports a day holds; copies and corrections cannot change it.
    """
    v = valid_reports(read_reports(spark, data_dir).select("Store", "Date"))
    return v.groupBy("Date").agg(F.approx_count_distinct("Store", rsd).cast("bigint").alias("approx_stores"))


QUANTILE_ACCURACY = 10000


def approx_sales_quantiles_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of daily sales per store type, rank error at most n / 10000."""
    from shelfcast.plans.common import store_joined

    p = store_joined(spark, data_dir, columns=["Sales"]).filter(F.col("Sales").isNotNull())
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    g = p.groupBy("StoreType").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("Sales", qs, QUANTILE_ACCURACY).alias("_v"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return g.select("StoreType", "n", F.inline(pairs)).select(
        "StoreType", F.col("q").cast("double"), "n", F.col("v").cast("bigint").alias("approx_sales")
    )


def approx_store_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of open-day sales for every store at once."""
    h = settled(spark, data_dir, columns=["Open", "Sales"])
    h = h.filter((F.col("Open") == 1) & F.col("Sales").isNotNull())
    g = h.groupBy("Store").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("Sales", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
    )
    return g.select(
        "Store",
        "n",
        F.col("_q")[0].cast("bigint").alias("approx_q25"),
        F.col("_q")[1].cast("bigint").alias("approx_q50"),
        F.col("_q")[2].cast("bigint").alias("approx_q75"),
    )


def _overview_sql() -> str:
    from shelfcast.sources.schemas import TABLE_SCHEMAS

    type_name = (
        "CASE any_value(typeof({c})) WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
        "WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
        "ELSE lower(any_value(typeof({c}))) END"
    )
    parts = []
    for t in RAW_TABLES:
        for f in TABLE_SCHEMAS[t].fields:
            c = f.name
            nn = f"count(CASE WHEN NOT isnan({c}) THEN {c} END)" if f.dataType.simpleString() == "double" else f"count({c})"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, {type_name.format(c=c)} AS type, "
                f"count(*) AS rows, {nn} AS non_null, count(*) - {nn} AS nulls FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_OVERVIEW_SQL = _overview_sql()
