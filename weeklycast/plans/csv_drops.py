"""Jobs over raw CSV drop files: real ones in a folder, or held as the invoice_csv_lines table of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weeklycast.operators.aggregate import weekly_sales, with_sale_date
from weeklycast.operators.panel import complete_panel
from weeklycast.plans import panels
from weeklycast.session import job_path
from weeklycast.sources import csv_lines
from weeklycast.sources.panel_csv import write_headed_csv
from weeklycast.sources.tables import read_table
from weeklycast.streaming.csv_files import ingest_csv_folder

SEED = 42


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_csv_lines")


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw header names with their normalized column names; fails on colliding or empty names."""
    return csv_lines.header_names(_lines(spark, tables_dir))


def read_sales_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every well-formed data line of the drop files."""
    return csv_lines.read_sales_lines(_lines(spark, tables_dir))


def quarantine_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the sales reader sets aside, with the reason."""
    return csv_lines.quarantined_lines(_lines(spark, tables_dir))


def _panel_of_rows(rows: DataFrame, seed: int) -> DataFrame:
    """The weekly store panel of typed sales rows. Only their weekly totals are stored, so rows are read once."""
    weekly = weekly_sales(with_sale_date(rows.select("store_number", "date", "sale_dollars")))
    return complete_panel(weekly, "store_number", "total_sales", seed=seed)


def weekly_panel_from_csv(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The whole preparation job from a table of text lines: read, normalize, build the weekly store panel and
    write it as a headed CSV folder, returned as read back."""
    panel = _panel_of_rows(read_sales_csv(spark, tables_dir), seed)
    return write_headed_csv(panel, job_path(spark, "weekly_panel_from_csv", tables_dir, seed))


def panel_from_csv_folder(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """The whole preparation job from a folder of CSV drop files: load the files that are new, build the weekly store
    panel of all files loaded so far and write it as a headed CSV folder, returned as read back.

    ``folder`` is a path or URI. Lines that can't be read don't count and are set aside with their file's name.
    """
    return write_headed_csv(_panel_of_rows(ingest_csv_folder(spark, folder), seed), job_path(spark, "panel_from_csv_folder", folder, seed))


def write_panel_csv(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Write the weekly store panel as a headed CSV folder, replacing earlier output; returns it read back."""
    return write_headed_csv(panels.store_panel(spark, tables_dir, seed), job_path(spark, "write_panel_csv", tables_dir, seed))


# Read back, the written panel equals the weekly store panel.
WRITE_PANEL_CSV_SQL = panels.WEEKLY_PANEL_SQL
