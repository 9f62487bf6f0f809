"""Aggregations over dated sales rows.

All of them group on a key plus a week or date and are computed with partial (map-side)
aggregation, so the shuffle carries at most one row per key and week from each task,
however many raw lines a hot store has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklycast.functions import exact_sum, parse_us_date, week_start


def with_sale_date(lines: DataFrame, date_col: str = "date", out: str = "sale_date") -> DataFrame:
    """Attach the parsed ``M/D/YYYY`` date and keep only rows where it is valid."""
    return lines.withColumn(out, parse_us_date(date_col)).where(F.col(out).isNotNull())


def daily_sales(lines: DataFrame, key: str = "store_number", date_col: str = "date",
                value: str = "sale_dollars") -> DataFrame:
    """Sum per key and raw date text; null when every value in the group is null."""
    return lines.groupBy(key, date_col).agg(
        exact_sum(value).alias("total_sales"), F.count(F.lit(1)).alias("line_count")
    )


def weekly_sales(dated: DataFrame, key: str | Column = "store_number", date_col: str = "sale_date",
                 value: str = "sale_dollars", value_name: str = "total_sales",
                 week_name: str = "week_start", money: bool = True) -> DataFrame:
    """Sum per key and Sunday-start week of rows with a valid date; 0 when all values are null.

    ``money`` values are summed exactly, with fractions of a cent; others are integers, summed as they are.
    """
    total = (
        exact_sum(value, zero_if_empty=True)
        if money
        else F.coalesce(F.sum(value), F.lit(0)).cast("double")
    )
    key_col = F.col(key) if isinstance(key, str) else key
    return dated.groupBy(key_col, week_start(date_col).alias(week_name)).agg(
        F.count(F.lit(1)).alias("line_count"), total.alias(value_name)
    )


def date_bounds(dated: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """One row: first and last date, their week starts and the number of weeks between them."""
    b = dated.agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
    fw, lw = week_start("first_date"), week_start("last_date")
    return b.select(
        "first_date", "last_date", fw.alias("first_week"), lw.alias("last_week"),
        F.coalesce(F.datediff(lw, fw) / 7 + 1, F.lit(0)).cast("bigint").alias("week_count"),
    )


def row_counts(lines: DataFrame, key: str = "store_number", date_col: str = "date") -> DataFrame:
    """Lines per key and, of those, lines whose date is a valid ``M/D/YYYY`` date."""
    return lines.groupBy(key).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(parse_us_date(date_col)).alias("valid_date_count"),
    )
