"""Data-quality jobs over raw invoice lines: date parsing, invalid dates, counts and unlisted stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklycast.functions import day_of_week, parse_us_date, week_start
from weeklycast.operators import aggregate
from weeklycast.plans.sql_common import US_DATE_SQL, week_start_sql
from weeklycast.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines", *cols)


def parse_us_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw sale date text with the date it names, or null when it is not a real M/D/YYYY date."""
    raw = _lines(spark, tables_dir, "date").distinct()
    return raw.select(F.col("date").alias("raw_date"), parse_us_date("date").alias("sale_date"))


PARSE_US_DATE_SQL = f"SELECT DISTINCT date AS raw_date, {US_DATE_SQL} AS sale_date FROM invoice_lines"


def week_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct valid sale date with its Sunday week start and day of week (1 = Sunday)."""
    dates = _lines(spark, tables_dir, "date").select(parse_us_date("date").alias("sale_date"))
    dates = dates.where(F.col("sale_date").isNotNull()).distinct()
    return dates.select("sale_date", week_start("sale_date").alias("week_start"),
                        day_of_week("sale_date").alias("day_of_week"))


WEEK_START_SQL = f"""
SELECT sale_date, {week_start_sql('sale_date')} AS week_start, CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT {US_DATE_SQL} AS sale_date FROM invoice_lines) WHERE sale_date IS NOT NULL
"""


def drop_invalid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines whose sale date parses, with the parsed date; repeats kept."""
    lines = _lines(spark, tables_dir, "invoice_line_no", "store_number", "date", "sale_dollars", "received_at")
    return aggregate.with_sale_date(lines).select(
        "invoice_line_no", "store_number", "sale_date", "sale_dollars", "received_at"
    )


DROP_INVALID_DATES_SQL = f"""
SELECT invoice_line_no, store_number, sale_date, sale_dollars, received_at
FROM (SELECT *, {US_DATE_SQL} AS sale_date FROM invoice_lines) WHERE sale_date IS NOT NULL
"""


def invalid_date_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: all lines, lines with a missing or unparseable date, and the valid date range."""
    lines = _lines(spark, tables_dir, "store_number", "date").withColumn("sale_date", parse_us_date("date"))
    return lines.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("sale_date").isNull()).alias("invalid_date_count"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )


INVALID_DATE_REPORT_SQL = f"""
SELECT store_number, count(*) AS line_count, count(*) FILTER (WHERE sale_date IS NULL) AS invalid_date_count,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM (SELECT store_number, {US_DATE_SQL} AS sale_date FROM invoice_lines) GROUP BY store_number
"""


def distinct_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct store numbers of the raw lines, a null store as one row."""
    return _lines(spark, tables_dir, "store_number").distinct()


DISTINCT_SERIES_SQL = "SELECT DISTINCT store_number FROM invoice_lines"


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per store and, of those, lines with a valid sale date."""
    return aggregate.row_counts(_lines(spark, tables_dir, "store_number", "date"))


ROW_COUNTS_SQL = f"""
SELECT store_number, count(*) AS line_count, count({US_DATE_SQL}) AS valid_date_count
FROM invoice_lines GROUP BY store_number
"""


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last valid sale date and week, and the number of weeks they span."""
    return aggregate.date_bounds(aggregate.with_sale_date(_lines(spark, tables_dir, "date")))


DATE_BOUNDS_SQL = f"""
SELECT first_date, last_date, {week_start_sql('first_date')} AS first_week, {week_start_sql('last_date')} AS last_week,
       CAST(coalesce(({week_start_sql('last_date')} - {week_start_sql('first_date')}) // 7 + 1, 0) AS BIGINT) AS week_count
FROM (SELECT min(d) AS first_date, max(d) AS last_date FROM (SELECT {US_DATE_SQL} AS d FROM invoice_lines))
"""


def unlisted_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores that sell in the invoice lines but are missing from the store directory.

    Lines are aggregated per store first, so the anti join sees one row per store.
    """
    lines = _lines(spark, tables_dir, "store_number", "date").where(F.col("store_number").isNotNull())
    per_store = lines.withColumn("sale_date", parse_us_date("date")).groupBy("store_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    listed = read_table(spark, tables_dir, "store_directory", "store_number")
    return per_store.join(listed, "store_number", "left_anti")


UNLISTED_STORES_SQL = f"""
SELECT store_number, count(*) AS line_count, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM (SELECT store_number, {US_DATE_SQL} AS sale_date FROM invoice_lines) l
WHERE store_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_directory s WHERE s.store_number = l.store_number)
GROUP BY store_number
"""


def late_rows_report(spark: SparkSession, tables_dir: str, open_days: int = 14) -> DataFrame:
    """Per sale week: lines, lines received ``open_days`` or more after the week start, and the largest lag."""
    dated = aggregate.with_sale_date(_lines(spark, tables_dir, "date", "received_at"))
    wk = week_start("sale_date")
    cutoff = F.date_add(wk, open_days).cast("timestamp_ntz")
    return dated.groupBy(wk.alias("week_start")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("received_at") >= cutoff).alias("late_count"),
        F.max(F.datediff(F.to_date("received_at"), F.col("sale_date"))).alias("max_lag_days"),
    )


LATE_ROWS_REPORT_SQL = f"""
SELECT week_start, count(*) AS line_count,
       count(*) FILTER (WHERE received_at >= CAST(week_start + 14 AS TIMESTAMP)) AS late_count,
       CAST(max(CAST(received_at AS DATE) - sale_date) AS INTEGER) AS max_lag_days
FROM (SELECT received_at, sale_date, {week_start_sql('sale_date')} AS week_start
      FROM (SELECT received_at, {US_DATE_SQL} AS sale_date FROM invoice_lines) WHERE sale_date IS NOT NULL)
GROUP BY week_start
"""
