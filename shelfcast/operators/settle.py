"""Settling the report feed into one row per store-day.

A store may send several reports about one trading day: redelivered copies
(same ``ReportId``), later corrections and intraday snapshots. The settled
history keeps, per (Store, Date), the report with the latest ``ReportedAt``,
ties to the greatest ``ReportId``.

The choice is one hash aggregation of ``max(struct(ReportedAt, ReportId, ...))``
keyed by (Store, Date). It aggregates partially before the shuffle, so a
flagship store that sends many snapshots a day is collapsed map-side and its
rows spread over many keys, one per day; no window sorts whole stores here.
Redelivered copies are identical rows, so they cannot change the winner and
need no separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import is_valid_date_text, normalize_state_holiday, parse_date_text

REPORT_COLUMNS = [
    "Store",
    "Date",
    "DayOfWeek",
    "Sales",
    "Customers",
    "Open",
    "Promo",
    "StateHoliday",
    "SchoolHoliday",
    "ReportId",
    "ReportedAt",
]


def valid_reports(reports: DataFrame) -> DataFrame:
    """Rows whose ``Date`` is a real ``yyyy-MM-dd`` date, with ``Date`` parsed."""
    return reports.filter(is_valid_date_text("Date")).withColumn("Date", parse_date_text("Date"))


def invalid_reports(reports: DataFrame) -> DataFrame:
    """Rows rejected by date validation, ``Date`` kept as raw text."""
    return reports.filter(~is_valid_date_text("Date"))


def latest_per_key(
    df: DataFrame,
    keys: list[str] | tuple[str, ...] = ("Store", "Date"),
    order: list[str] | tuple[str, ...] = ("ReportedAt", "ReportId"),
) -> DataFrame:
    """One row per key: the row greatest in ``order`` (lexicographic, nulls lowest)."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_w")
    out = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def settled_history(
    reports: DataFrame, normalize_holiday: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """Valid reports settled to one row per (Store, Date), in the feed's column order.

    ``StateHoliday`` stays as sent unless ``normalize_holiday`` is set. With
    ``columns``, only those columns (besides the keys) travel through the
    shuffle; the winning report does not depend on them, so their values are
    the same as in the full history.
    """
    keep = REPORT_COLUMNS
    if columns is not None:
        wanted = {"Store", "Date", "ReportId", "ReportedAt", *columns}
        keep = [c for c in REPORT_COLUMNS if c in wanted]
        reports = reports.select(*[c for c in reports.columns if c in wanted])
    settled = latest_per_key(valid_reports(reports))
    if normalize_holiday and "StateHoliday" in keep:
        settled = settled.withColumn("StateHoliday", normalize_state_holiday("StateHoliday"))
    return settled.select(*keep)


def curated_history(reports: DataFrame) -> DataFrame:
    """The curated sales history: settled, with the holiday code normalized."""
    return settled_history(reports, normalize_holiday=True)


def distinct_reports(reports: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of one row per ``ReportId``, with the number of ``copies`` received.

    Copies of a report are identical, so any one serves; the aggregation
    combines copies map-side, so a heavily redelivered report is no hot key.
    """
    packed = F.struct(*columns)
    out = reports.groupBy("ReportId").agg(F.count(F.lit(1)).alias("copies"), F.max(packed).alias("_r"))
    return out.select("ReportId", "copies", "_r.*")
