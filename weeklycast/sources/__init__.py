"""Readers and writers: parquet source tables, raw CSV drop files and panel CSV folders."""

from weeklycast.sources.tables import (
    INVOICE_LINES_SCHEMA,
    PRODUCT_CATALOG_SCHEMA,
    STORE_DIRECTORY_SCHEMA,
    UNIT_DEMAND_SCHEMA,
    read_table,
    publish_table,
)

__all__ = [
    "INVOICE_LINES_SCHEMA",
    "PRODUCT_CATALOG_SCHEMA",
    "STORE_DIRECTORY_SCHEMA",
    "UNIT_DEMAND_SCHEMA",
    "read_table",
    "publish_table",
]
