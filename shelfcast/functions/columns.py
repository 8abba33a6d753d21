"""Scalar column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; none of it is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date must be written exactly as four, two and two digits joined by dashes.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; anything else becomes null.

    The cast alone accepts surrounding spaces and short forms, so the text must
    also match the exact pattern; impossible days such as February 30 fail
    the cast. The built-in cast is cheaper per row than a format parser.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("date"))


def is_valid_date_text(c: str | Column) -> Column:
    """True when the text is a real calendar date written exactly ``yyyy-MM-dd``.

    Null input gives false, never null, so the result can split a table in two.
    """
    return F.coalesce(parse_date_text(c).isNotNull(), F.lit(False))


def normalize_state_holiday(c: str | Column = "StateHoliday") -> Column:
    """Trim and lower-case a holiday code and read the export spelling ``0.0`` as ``0``.

    Null stays null so that a later imputer can fill it.
    """
    t = F.lower(F.trim(_col(c)))
    return F.when(t == F.lit("0.0"), F.lit("0")).otherwise(t)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or either side is null."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.coalesce(F.try_divide(n, d), F.lit(0.0))


def log_sales(c: str | Column = "Sales") -> Column:
    """Natural log of ``1 + c``; null for null input or values at or below -1."""
    x = _col(c).cast("double")
    return F.when(x > -1.0, F.log1p(x))


def iso_week(c: str | Column) -> Column:
    """ISO-8601 week number of a date (weeks start on Monday, week 1 holds a Thursday)."""
    return F.weekofyear(_col(c))


def calendar_columns(date_col: str = "Date") -> dict[str, Column]:
    """Calendar ``Year``, ``Month`` and ISO ``WeekOfYear`` of a date column."""
    d = F.col(date_col)
    return {"Year": F.year(d), "Month": F.month(d), "WeekOfYear": iso_week(d)}


def competition_open_months(
    year: str | Column = "Year",
    month: str | Column = "Month",
    since_year: str | Column = "CompetitionOpenSinceYear",
    since_month: str | Column = "CompetitionOpenSinceMonth",
) -> Column:
    """Months since the competitor opened: ``12 * year gap + month gap``.

    Negative when the competitor opens later; null when any input is null.
    """
    return (
        F.lit(12.0) * (_col(year) - _col(since_year)) + (_col(month) - _col(since_month))
    ).cast("double")


def promo_open_months(
    year: str | Column = "Year",
    week: str | Column = "WeekOfYear",
    since_year: str | Column = "Promo2SinceYear",
    since_week: str | Column = "Promo2SinceWeek",
) -> Column:
    """Age of the recurring promotion: ``12 * year gap + week gap / 4`` (true division).

    Calendar year is paired with the ISO week, as the feature was defined.
    """
    return F.lit(12.0) * (_col(year) - _col(since_year)).cast("double") + (
        _col(week) - _col(since_week)
    ).cast("double") / F.lit(4.0)
