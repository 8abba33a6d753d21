"""Input readers, declared schemas and output storage."""

from shelfcast.sources.schemas import DAILY_REPORTS, FORECAST_REQUESTS, STORES
from shelfcast.sources.storage import RunStore, dataset_root, table_location, warehouse_root
from shelfcast.sources.tables import read_raw, read_reports, read_requests, read_stores, read_table

__all__ = [
    "DAILY_REPORTS",
    "FORECAST_REQUESTS",
    "STORES",
    "RunStore",
    "dataset_root",
    "read_raw",
    "read_reports",
    "read_requests",
    "read_stores",
    "read_table",
    "table_location",
    "warehouse_root",
]
