"""Reading the raw delivery feed, staging it, and storing result tables."""

from crease.sources.feed import RAW_SCHEMA, read_feed, read_table, stage_deliveries
from crease.sources.store import TableStore, storage_root

__all__ = ["RAW_SCHEMA", "read_feed", "read_table", "stage_deliveries", "TableStore", "storage_root"]
