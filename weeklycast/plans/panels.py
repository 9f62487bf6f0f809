"""Weekly panel jobs: invoice lines to gap-free weekly series per store, category, item or store-item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklycast.operators.aggregate import weekly_sales, with_sale_date
from weeklycast.operators.panel import complete_panel, materialize
from weeklycast.plans.sql_common import US_DATE_SQL, money_sum_sql, noise_sql, week_start_sql
from weeklycast.session import job_path
from weeklycast.sources.store import replace_table
from weeklycast.sources.tables import publish_table, read_table

SEED = 42


def store_panel(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The weekly store sales panel of invoice_lines, as a lazy plan (nothing written)."""
    lines = read_table(spark, tables_dir, "invoice_lines", "store_number", "date", "sale_dollars")
    weekly = weekly_sales(with_sale_date(lines))
    return complete_panel(weekly, "store_number", "total_sales", seed=seed)


def weekly_panel(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Preparation job: build the weekly store panel and store it, replacing the previous one.

    Every invoice line with a valid date counts, repeats and corrected versions included;
    see :func:`weeklycast.plans.ingest.weekly_panel_current_versions` for the panel over
    the de-duplicated clean table.
    """
    return replace_table(store_panel(spark, tables_dir, seed), job_path(spark, "weekly_panel", tables_dir, seed))


def publish_weekly_panel(spark: SparkSession, tables_dir: str, name: str = "weekly_panel") -> DataFrame:
    """Publish the weekly store panel under ``name`` for later steps and analysts; returns what the name now holds."""
    return publish_table(store_panel(spark, tables_dir), name, job_path(spark, "published", name))


def _panel_sql(key_expr: str, value_expr: str, where: str = "TRUE", seed: int = SEED,
               key: str = "store_number", value: str = "total_sales", integer_sum: bool = False) -> str:
    """DuckDB statement of the panel rules over invoice_lines for one key and value."""
    total = "CAST(sum(v) AS DOUBLE)" if integer_sum else money_sum_sql("v")
    return f"""
WITH dated AS (
  SELECT {key_expr} AS k, {value_expr} AS v, {US_DATE_SQL} AS sale_date FROM invoice_lines WHERE {where}
), weekly AS (
  SELECT k, {week_start_sql('sale_date')} AS wk, coalesce({total}, 0) AS v
  FROM dated WHERE sale_date IS NOT NULL GROUP BY ALL
), w AS (SELECT max(wk) AS last FROM weekly),
active AS (SELECT DISTINCT k FROM weekly, w WHERE wk = last),
first AS (SELECT min(wk) AS first FROM weekly o WHERE EXISTS (SELECT 1 FROM active a WHERE a.k IS NOT DISTINCT FROM o.k)),
cal AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 7 DAY)) AS DATE) AS d FROM first, w)
SELECT a.k AS {key}, cal.d AS date, CAST(coalesce(o.v, 0) AS DOUBLE) AS {value},
       CAST(day(cal.d) AS INTEGER) AS day, CAST(month(cal.d) AS INTEGER) AS month,
       CAST(year(cal.d) AS INTEGER) AS year,
       CASE WHEN o.wk IS NULL THEN {noise_sql(seed, "'gap'")} ELSE {noise_sql(seed, 'a.k', 'cal.d')} END
         AS random_number
FROM active a CROSS JOIN cal
LEFT JOIN weekly o ON o.k IS NOT DISTINCT FROM a.k AND o.wk = cal.d
"""


# Reference statement of the weekly store panel.
WEEKLY_PANEL_SQL = _panel_sql("store_number", "sale_dollars")


def _dated_lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return with_sale_date(read_table(spark, tables_dir, "invoice_lines", "date", *cols))


# Category key: the category name without surrounding white space (ASCII or Unicode
# separators such as no-break spaces), upper-cased.
CATEGORY_TRIM = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def category_key(name: str = "category_name"):
    return F.upper(F.regexp_replace(F.col(name), CATEGORY_TRIM, ""))


def category_panel(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Weekly sales panel per product category (case and surrounding spaces ignored)."""
    dated = _dated_lines(spark, tables_dir, "category_name", "sale_dollars")
    weekly = weekly_sales(dated.withColumn("category", category_key()), key="category")
    return complete_panel(weekly, "category", "total_sales", seed=seed)


WEEKLY_CATEGORY_PANEL_SQL = _panel_sql(
    f"upper(regexp_replace(category_name, '{CATEGORY_TRIM}', '', 'g'))", "sale_dollars", key="category"
)


def item_units_panel(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Weekly bottles sold per product, gap-free over the products still selling."""
    weekly = weekly_sales(_dated_lines(spark, tables_dir, "item_number", "bottles_sold"), key="item_number",
                          value="bottles_sold", value_name="total_units", money=False)
    return complete_panel(weekly, "item_number", "total_units", seed=seed)


WEEKLY_ITEM_UNITS_SQL = _panel_sql("item_number", "bottles_sold", key="item_number", value="total_units",
                                   integer_sum=True)


def store_item_units_panel(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Weekly bottles sold per store and item, keyed ``S<store>-I<item>`` like the prepared unit panel."""
    dated = _dated_lines(spark, tables_dir, "store_number", "item_number", "bottles_sold").where(
        F.col("store_number").isNotNull() & F.col("item_number").isNotNull()
    )
    keyed = dated.withColumn(
        "unique_id", F.concat(F.lit("S"), F.col("store_number").cast("string"), F.lit("-I"),
                              F.col("item_number").cast("string"))
    )
    weekly = weekly_sales(keyed, key="unique_id", value="bottles_sold", value_name="base_units", money=False)
    return complete_panel(weekly, "unique_id", "base_units", seed=seed)


WEEKLY_STORE_ITEM_UNITS_SQL = _panel_sql(
    "'S' || CAST(store_number AS VARCHAR) || '-I' || CAST(item_number AS VARCHAR)", "bottles_sold",
    where="store_number IS NOT NULL AND item_number IS NOT NULL", key="unique_id", value="base_units",
    integer_sum=True,
)


def weekly_category_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_panel(spark, tables_dir)


def weekly_item_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_units_panel(spark, tables_dir)


def weekly_store_item_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_item_units_panel(spark, tables_dir)


def first_n_keys(frame: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct keys (null last). ``n`` bounds the result, so it may be broadcast."""
    return frame.select(key).distinct().orderBy(F.col(key).asc_nulls_last()).limit(n)


def first_n_series(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Whole panel history of the ``n`` smallest store numbers, the trial selection before forecasting."""
    p = store_panel(spark, tables_dir)
    keys = F.broadcast(first_n_keys(p, "store_number", n).withColumnRenamed("store_number", "__k"))
    return p.join(keys, F.col("store_number").eqNullSafe(F.col("__k")), "left_semi")


FIRST_N_SERIES_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL}),
k AS (SELECT DISTINCT store_number FROM p ORDER BY store_number ASC NULLS LAST LIMIT 10)
SELECT * FROM p WHERE EXISTS (SELECT 1 FROM k WHERE k.store_number IS NOT DISTINCT FROM p.store_number)
"""


def filter_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows of stores listed in the store directory; a null store matches nothing."""
    listed = read_table(spark, tables_dir, "store_directory", "store_number")
    return store_panel(spark, tables_dir).join(listed, "store_number", "left_semi")


FILTER_SERIES_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL})
SELECT * FROM p WHERE store_number IN (SELECT store_number FROM store_directory)
"""


def store_week_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per panel store: calendar weeks, observed weeks, zero-filled weeks and leading filled weeks."""
    lines = read_table(spark, tables_dir, "invoice_lines", "store_number", "date", "sale_dollars")
    weekly = materialize(weekly_sales(with_sale_date(lines)))
    p = complete_panel(weekly, "store_number", "total_sales")
    cal = p.groupBy("store_number").agg(F.count(F.lit(1)).cast("int").alias("calendar_weeks"),
                                        F.min("date").alias("__first"))
    obs = weekly.groupBy(F.col("store_number").alias("__k")).agg(
        F.count(F.lit(1)).cast("int").alias("observed_weeks"), F.min("week_start").alias("first_observed")
    )
    j = cal.join(obs, F.col("store_number").eqNullSafe(F.col("__k")), "left")
    return j.select(
        "store_number", "calendar_weeks", "observed_weeks",
        (F.col("calendar_weeks") - F.col("observed_weeks")).alias("filled_weeks"),
        (F.datediff("first_observed", "__first") / 7).cast("int").alias("leading_weeks"),
        "first_observed",
    )


STORE_WEEK_COVERAGE_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL}),
w AS (SELECT store_number, count(*) AS n, min(d) AS first_observed
      FROM (SELECT DISTINCT store_number, {week_start_sql('d0')} AS d
            FROM (SELECT store_number, {US_DATE_SQL} AS d0 FROM invoice_lines) WHERE d0 IS NOT NULL) GROUP BY ALL),
c AS (SELECT store_number, count(*) AS n, min(date) AS f FROM p GROUP BY ALL)
SELECT c.store_number, CAST(c.n AS INTEGER) AS calendar_weeks, CAST(w.n AS INTEGER) AS observed_weeks,
       CAST(c.n - w.n AS INTEGER) AS filled_weeks, CAST((w.first_observed - c.f) // 7 AS INTEGER) AS leading_weeks,
       w.first_observed
FROM c LEFT JOIN w ON w.store_number IS NOT DISTINCT FROM c.store_number
"""


def assemble_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per store with its weekly sales as an array in date order.

    A series holds one value per calendar week, so its length is bounded by the time span,
    not by the number of invoice lines.
    """
    p = store_panel(spark, tables_dir)
    return p.groupBy("store_number").agg(
        F.count(F.lit(1)).cast("int").alias("n_weeks"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.transform(F.sort_array(F.collect_list(F.struct("date", "total_sales"))),
                    lambda s: s["total_sales"]).alias("sales"),
    )


ASSEMBLE_SERIES_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL})
SELECT store_number, CAST(count(*) AS INTEGER) AS n_weeks, min(date) AS first_date, max(date) AS last_date,
       list(total_sales ORDER BY date) AS sales
FROM p GROUP BY store_number
"""


def regressor_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each panel row with its position in the store's series and its four regressors in model order.

    The panel shares one gap-free calendar, so a row's position follows from its date and
    the calendar start; no sort or window is needed.
    """
    p = store_panel(spark, tables_dir)
    first = p.agg(F.min("date")).scalar()
    return p.select(
        "store_number", (F.datediff("date", first) / 7 + 1).cast("int").alias("position"), "date",
        "day", "month", "year", "random_number",
    )


REGRESSOR_MATRIX_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL})
SELECT store_number, CAST(row_number() OVER (PARTITION BY store_number ORDER BY date) AS INTEGER) AS position,
       date, day, month, year, random_number FROM p
"""


def future_dates_inclusive(spark: SparkSession, tables_dir: str, horizon: int = 18) -> DataFrame:
    """Store forecast dates labelled as the dollar forecast labels them: step 1 is the last panel week."""
    from weeklycast.operators.series import future_dates

    return future_dates(store_panel(spark, tables_dir), "store_number", horizon=horizon, start_offset=0)


FUTURE_DATES_INCLUSIVE_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL}), l AS (SELECT store_number, max(date) AS last FROM p GROUP BY ALL)
SELECT store_number, CAST(h AS INTEGER) AS step, CAST(last + CAST(7 * (h - 1) AS INTEGER) AS DATE) AS date
FROM l, range(1, 19) t(h)
"""


def approx_weekly_sales_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of each store's weekly sales, zero weeks included.

    ``percentile_approx`` keeps a bounded sketch per store, so the rank error is at most
    ``n / accuracy`` whatever the series length.
    """
    p = store_panel(spark, tables_dir)
    return p.groupBy("store_number").agg(
        F.count(F.lit(1)).cast("int").alias("n_weeks"),
        F.percentile_approx("total_sales", 0.5, accuracy).alias("approx_median"),
        F.percentile_approx("total_sales", 0.9, accuracy).alias("approx_p90"),
    )
