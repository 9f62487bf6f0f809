"""Parquet source tables, read with explicit schemas so no job depends on inference.

Each table lives at ``<folder>/<name>.parquet``. Callers select the columns they need
right after reading; Spark then reads only those columns (``ReadSchema``) and pushes
filters into the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES_SCHEMA = (
    "invoice_line_no string, date string, store_number bigint, store_name string, address string, "
    "city string, zip_code string, county string, category_number bigint, category_name string, "
    "vendor_number bigint, vendor_name string, item_number bigint, item_description string, pack int, "
    "bottle_volume_ml int, state_bottle_cost double, state_bottle_retail double, bottles_sold int, "
    "sale_dollars double, volume_sold_liters double, received_at timestamp_ntz"
)

INVOICE_CSV_LINES_SCHEMA = "file_name string, line_no bigint, line string"

UNIT_DEMAND_SCHEMA = (
    "unique_id string, date string, base_units double, day int, month int, year int, random_number double"
)

STORE_DIRECTORY_SCHEMA = (
    "store_number bigint, store_name string, address string, city string, zip_code string, "
    "county_number int, county string, store_type string, latitude double, longitude double, opened_on date"
)

PRODUCT_CATALOG_SCHEMA = (
    "item_number bigint, item_description string, category_number bigint, category_name string, "
    "vendor_number bigint, vendor_name string, pack int, bottle_volume_ml int, state_bottle_cost double, "
    "state_bottle_retail double, listed_on date"
)

SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "invoice_csv_lines": INVOICE_CSV_LINES_SCHEMA,
    "unit_demand": UNIT_DEMAND_SCHEMA,
    "store_directory": STORE_DIRECTORY_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read one source table with its declared schema, keeping only ``columns`` if given."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` in a new folder under ``path`` and give it a catalog name, replacing what has that name.

    Later queries, also those of other sessions on the same catalog, find the rows by ``name`` alone. The name switches
    over in one step, and queries already running keep the rows they began with. A table of that name which
    was not published like this is kept under another name.
    """
    spark, stored = df.sparkSession, f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(stored)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType not in ("VIEW", "TEMPORARY"):
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_until_{uuid.uuid4().hex}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{stored}`")
    return spark.table(name)
