"""Checks of prices and sales before forecasting: price moves per item and weeks far from their surroundings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklycast.functions import week_start
from weeklycast.operators.aggregate import with_sale_date
from weeklycast.plans import panels
from weeklycast.plans.sql_common import US_DATE_SQL, week_start_sql
from weeklycast.sources.tables import read_table

PRICE_THRESHOLD = 0.02
#: Weeks before and after a week that it is compared with.
NEAR_WEEKS = 6
#: For normal values, this many median absolute deviations make a standard deviation.
DEVIATIONS = 1.4826


def weekly_prices(lines: DataFrame) -> DataFrame:
    """Each item's average shelf price by week: ``item_number``, ``date`` and ``price``.

    Lines without an item, a valid date or a finite price above 0 don't count.
    """
    priced = with_sale_date(lines).where("item_number is not null and state_bottle_retail > 0").where(
        F.col("state_bottle_retail") < F.lit(float("inf")))
    return priced.groupBy("item_number", week_start("sale_date").alias("date")).agg(F.avg("state_bottle_retail").alias("price"))


def price_changes(lines: DataFrame, threshold: float = PRICE_THRESHOLD) -> DataFrame:
    """Weeks in which an item's average price moved by more than ``threshold`` since its last priced week."""
    order = Window.partitionBy("item_number").orderBy("date")
    compared = weekly_prices(lines).select("*", F.lag("date").over(order).alias("previous_date"), F.lag("price").over(order).alias("previous_price"))
    change = F.col("price") / F.col("previous_price") - 1
    return compared.withColumn("change", change).where(F.abs(F.round("change", 6)) > threshold)


def price_change_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price moves of more than 2% per item, a candidate regressor for the unit forecasts."""
    return price_changes(read_table(spark, tables_dir, "invoice_lines", "item_number", "date", "state_bottle_retail"))


PRICE_CHANGE_WEEKS_SQL = f"""
WITH w AS (SELECT item_number, {week_start_sql('sale_date')} AS date, avg(state_bottle_retail) AS price
           FROM (SELECT item_number, state_bottle_retail, {US_DATE_SQL} AS sale_date FROM invoice_lines)
           WHERE item_number IS NOT NULL AND sale_date IS NOT NULL AND isfinite(state_bottle_retail) AND state_bottle_retail > 0
           GROUP BY ALL),
c AS (SELECT *, lag(date) OVER k AS previous_date, lag(price) OVER k AS previous_price
      FROM w WINDOW k AS (PARTITION BY item_number ORDER BY date))
SELECT *, price / previous_price - 1 AS change FROM c WHERE abs(round(price / previous_price - 1, 6)) > {PRICE_THRESHOLD}
"""


def with_price_in_force(panel: DataFrame, prices: DataFrame) -> DataFrame:
    """Panel rows with the ``price`` of the item's latest priced week up to their date, and that week as ``priced_on``.

    Panel rows and prices are put in one order per item, where each row takes the last price before it, so no row
    meets more than one price. Both are null before the item's first price and for a null item.
    """
    rows = panel.withColumn("here", F.lit(True)).unionByName(
        prices.select("item_number", "date", F.struct("price", F.col("date").alias("priced_on")).alias("known")), allowMissingColumns=True)
    so_far = Window.partitionBy("item_number").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("known", F.last("known", ignorenulls=True).over(so_far)).where("here")
    return found.select(*panel.columns, "known.price", "known.priced_on")


def item_price_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product unit panel with the price in force each week, a regressor for the unit forecasts."""
    lines = read_table(spark, tables_dir, "invoice_lines", "item_number", "date", "state_bottle_retail")
    return with_price_in_force(panels.item_units_panel(spark, tables_dir).select("item_number", "date", "total_units"), weekly_prices(lines))


ITEM_PRICE_PANEL_SQL = f"""
WITH p AS (SELECT item_number, {week_start_sql('sale_date')} AS priced_on, avg(state_bottle_retail) AS price
           FROM (SELECT item_number, state_bottle_retail, {US_DATE_SQL} AS sale_date FROM invoice_lines)
           WHERE item_number IS NOT NULL AND sale_date IS NOT NULL AND isfinite(state_bottle_retail) AND state_bottle_retail > 0
           GROUP BY ALL)
SELECT u.item_number, u.date, u.total_units, p.price, p.priced_on
FROM ({panels.WEEKLY_ITEM_UNITS_SQL}) u ASOF LEFT JOIN p ON u.item_number = p.item_number AND u.date >= p.priced_on
"""


def _median(values: Column) -> Column:
    """The middle value of an array, or the mean of the two middle ones."""
    middle = lambda a: (F.get(a, F.floor((F.size(a) - 1) / 2).cast("int")) + F.get(a, F.floor(F.size(a) / 2).cast("int"))) / 2
    return middle(F.array_sort(values))


def unusual_weeks(panel: DataFrame, limit: float = 3.0) -> DataFrame:
    """Store weeks whose sales are more than ``limit`` robust standard deviations from the weeks around them."""
    near = Window.partitionBy("store_number").orderBy("date").rowsBetween(-NEAR_WEEKS, NEAR_WEEKS)
    weeks = panel.select("store_number", "date", F.round("total_sales", 2).alias("total_sales"))
    weeks = weeks.withColumn("near", F.collect_list("total_sales").over(near)).withColumn("typical_sales", _median(F.col("near")))
    weeks = weeks.withColumn("spread", _median(F.transform("near", lambda v: F.abs(v - F.col("typical_sales")))))
    score = (F.col("total_sales") - F.col("typical_sales")) / (DEVIATIONS * F.col("spread"))
    return weeks.where("spread > 0").drop("near").withColumn("score", score).where(F.abs("score") > limit)


def unusual_store_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store weeks to look at before forecasting: data errors and one-off events."""
    return unusual_weeks(panels.store_panel(spark, tables_dir))


UNUSUAL_STORE_WEEKS_SQL = f"""
WITH p AS (SELECT store_number, date, round(total_sales, 2) AS total_sales FROM ({panels.WEEKLY_PANEL_SQL})),
n AS (SELECT *, list(total_sales) OVER (PARTITION BY store_number ORDER BY date
             ROWS BETWEEN {NEAR_WEEKS} PRECEDING AND {NEAR_WEEKS} FOLLOWING) AS near FROM p),
t AS (SELECT *, list_aggregate(near, 'median') AS typical_sales FROM n),
s AS (SELECT *, list_aggregate([abs(v - typical_sales) FOR v IN near], 'median') AS spread FROM t)
SELECT store_number, date, total_sales, typical_sales, spread, (total_sales - typical_sales) / ({DEVIATIONS} * spread) AS score
FROM s WHERE spread > 0 AND abs((total_sales - typical_sales) / ({DEVIATIONS} * spread)) > 3
"""
