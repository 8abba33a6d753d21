"""Rule-based cleaning of the settled history.

Three rules run in order, each only when enabled and when its column exists:
the log-sales range filter, the customer-count limit and the replacement of
extreme sales. All are narrow row expressions: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_CLEANING, CleaningConfig, LogSalesFilter
from shelfcast.functions.columns import log_sales


def log_sales_keep(rule: LogSalesFilter, sales: str = "Sales") -> Column:
    """Predicate of the log-sales filter: any bound of any entry keeps the row.

    Null sales, and sales below -1 (whose log is undefined), are never kept.
    Sales of exactly -1 have a log of minus infinity, which meets any upper
    bound.
    """
    if not rule.keep_ranges:
        raise ValueError("log_sales_filter.keep_ranges must hold at least one bound")
    x = F.col(sales).cast("double")
    ls = F.when(x == -1.0, F.lit(float("-inf"))).otherwise(log_sales(sales))
    keep: Column | None = None
    for entry in rule.keep_ranges:
        for bound, test in (("max", lambda v: ls <= v), ("min", lambda v: ls >= v)):
            if bound in entry:
                term = test(F.lit(float(entry[bound])))
                keep = term if keep is None else (keep | term)
    if keep is None:
        raise ValueError("log_sales_filter.keep_ranges entries need a 'min' or 'max'")
    return F.coalesce(keep, F.lit(False))


def customers_keep(limit: int, customers: str = "Customers") -> Column:
    return F.coalesce(F.col(customers) < F.lit(limit), F.lit(False))


def clean_history(df: DataFrame, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """Apply the enabled rules in order; absent columns skip their rule."""
    cfg = config
    if cfg.log_sales_filter.enabled and "Sales" in df.columns:
        df = df.filter(log_sales_keep(cfg.log_sales_filter))
    if cfg.customers_filter.enabled and "Customers" in df.columns:
        df = df.filter(customers_keep(cfg.customers_filter.max_customers))
    if cfg.sales_replacement.enabled and "Sales" in df.columns:
        rep = cfg.sales_replacement
        df = df.withColumn(
            "Sales",
            F.when(F.col("Sales") > F.lit(rep.threshold), F.lit(rep.replace_with))
            .otherwise(F.col("Sales"))
            .cast("bigint"),
        )
    return df


def cleaning_audit(df: DataFrame, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """Rows reaching, dropped by and changed by each rule, in one pass over ``df``.

    Each rule's outcome is a flag per row; the counts are conditional sums of
    one global aggregation, so the audit costs a single scan.
    """
    cfg = config
    keep1 = log_sales_keep(cfg.log_sales_filter) if cfg.log_sales_filter.enabled else F.lit(True)
    keep2 = (
        customers_keep(cfg.customers_filter.max_customers)
        if cfg.customers_filter.enabled
        else F.lit(True)
    )
    rep = cfg.sales_replacement
    change3 = (
        F.coalesce(F.col("Sales") > F.lit(rep.threshold), F.lit(False))
        if rep.enabled
        else F.lit(False)
    )
    flagged = df.select(keep1.alias("k1"), keep2.alias("k2"), change3.alias("c3"))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("in1"),
        F.count_if(~F.col("k1")).alias("drop1"),
        F.count_if(F.col("k1") & ~F.col("k2")).alias("drop2"),
        F.count_if(F.col("k1") & F.col("k2") & F.col("c3")).alias("chg3"),
    )
    c = counts.select(
        F.col("in1"),
        F.col("drop1"),
        (F.col("in1") - F.col("drop1")).alias("in2"),
        F.col("drop2"),
        (F.col("in1") - F.col("drop1") - F.col("drop2")).alias("in3"),
        F.col("chg3"),
    )
    z = F.lit(0).cast("bigint")
    rows = F.array(
        F.struct(F.lit("sales_log_range").alias("rule"), F.lit(1).alias("step"),
                 F.col("in1").alias("rows_in"), F.col("drop1").alias("rows_dropped"),
                 z.alias("rows_changed")),
        F.struct(F.lit("customers_limit").alias("rule"), F.lit(2).alias("step"),
                 F.col("in2").alias("rows_in"), F.col("drop2").alias("rows_dropped"),
                 z.alias("rows_changed")),
        F.struct(F.lit("sales_replacement").alias("rule"), F.lit(3).alias("step"),
                 F.col("in3").alias("rows_in"), z.alias("rows_dropped"),
                 F.col("chg3").alias("rows_changed")),
    )
    out = c.select(F.inline(rows))
    return out.select(
        "rule",
        F.col("step").cast("int"),
        F.col("rows_in").cast("bigint"),
        F.col("rows_dropped").cast("bigint"),
        F.col("rows_changed").cast("bigint"),
        (F.col("rows_in") - F.col("rows_dropped")).cast("bigint").alias("rows_out"),
    )
