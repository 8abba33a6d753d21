"""Column expressions shared by the jobs; all are built-in Spark functions."""

from shelfcast.functions.columns import (
    calendar_columns,
    competition_open_months,
    is_valid_date_text,
    iso_week,
    log_sales,
    normalize_state_holiday,
    parse_date_text,
    promo_open_months,
    safe_ratio,
)

__all__ = [
    "calendar_columns",
    "competition_open_months",
    "is_valid_date_text",
    "iso_week",
    "log_sales",
    "normalize_state_holiday",
    "parse_date_text",
    "promo_open_months",
    "safe_ratio",
]
