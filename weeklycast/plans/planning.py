"""Jobs on top of the forecasts: stored panels, prediction intervals, forecasts that add up, purchases and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklycast.functions import calendar_parts, uniform_noise
from weeklycast.operators.forecast import REGRESSORS, ModelSettings, forecast_series
from weeklycast.operators.series import future_dates, future_regressors
from weeklycast.plans import forecasts, panels
from weeklycast.session import job_path
from weeklycast.sources.panel_csv import write_headed_csv
from weeklycast.sources.store import replace_table
from weeklycast.sources.tables import read_table

HORIZON = forecasts.HORIZON
#: Standard errors on each side of the mean that hold the given percentage of normal values.
INTERVALS = {80: 1.281552, 95: 1.959964}


def forecast_panel_csv(spark: SparkSession, path: str, horizon: int = HORIZON) -> DataFrame:
    """Forecast every series of a stored panel: a folder or file of headed CSV, with empty text or NA as missing.

    A panel with a ``unique_id`` holds ``base_units`` and is forecast from the week after its last one. Any other
    holds ``total_sales`` per ``store_number``, and step 1 is dated like its last week, as in the store forecast.
    """
    rows = spark.read.options(header=True, nullValue="NA", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    units = "unique_id" in rows.columns
    key, kind, value = ("unique_id", "string", "base_units") if units else ("store_number", "bigint", "total_sales")
    types = {key: kind, "date": "date", value: "double", "day": "int", "month": "int", "year": "int", "random_number": "double"}
    panel = replace_table(rows.select(*(F.col(c).cast(t).alias(c) for c, t in types.items())), job_path(spark, "stored_panel", path))
    return forecasts.forecast_panel(spark, "forecast_panel_csv", f"{path}|{horizon}", panel, key, value, horizon, int(units))


def forecast_intervals(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """The store forecasts with their 80% and 95% prediction intervals, for planning safety stock.

    Errors are taken as normal, with the standard error that follows from each store's fitted model.
    """
    panel = panels.weekly_panel(spark, tables_dir)
    dates = future_dates(panel, "store_number", horizon=horizon, start_offset=0)
    settings = ModelSettings(key="store_number", date="date", value="total_sales")
    found = forecast_series(panel, future_regressors(dates, "store_number"), settings, errors=True)
    step = F.row_number().over(Window.partitionBy("store_number").orderBy("date"))
    side = lambda sign, share: F.col("forecast") + sign * INTERVALS[share] * F.col("forecast_error")
    bounds = [side(sign, share).alias(f"{name}_{share}") for share in INTERVALS for sign, name in ((-1, "lower"), (1, "upper"))]
    path = job_path(spark, 'forecast_intervals', tables_dir, horizon)
    return write_headed_csv(found.select("store_number", step.alias("step"), "date", "forecast", *bounds), path)


def whole_cases(demand: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the vendor, the bottles per case and the ``cases`` to order to forecasts per ``item_number`` and ``date``.

    Up to any week, an item's cases are the fewest that hold its demand so far, so bottles left over serve later
    weeks. Negative forecasts count as no demand. Without a usable case size, ``cases`` is null.
    """
    listed = catalog.where("item_number is not null").groupBy("item_number").agg(F.min(F.struct("vendor_number", "pack")).alias("__row"))
    so_far = Window.partitionBy("item_number").orderBy("date")
    rows = demand.join(listed, "item_number", "left").select("item_number", "date", "forecast", "__row.vendor_number", "__row.pack")
    # Thousandths of a bottle, which add up exactly.
    needed = F.sum(F.round(F.greatest(F.col("forecast"), F.lit(0.0)) * 1000).cast("bigint")).over(so_far)
    rows = rows.withColumn("__needed", needed).withColumn("__held", F.when(F.col("pack") > 0, F.expr("(__needed + 1000L * pack - 1) div (1000L * pack)")))
    cases = F.col("__held") - F.coalesce(F.lag("__held").over(so_far), F.lit(0))
    return rows.withColumn("cases", cases).drop("__needed", "__held")


def purchase_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole cases to order per product and week from the product forecasts, with the vendor to order from."""
    catalog = read_table(spark, tables_dir, "product_catalog", "item_number", "vendor_number", "pack")
    return whole_cases(forecasts.forecast_item_units(spark, tables_dir), catalog)


def accuracy_by_group(per_store: DataFrame, directory: DataFrame, weeks: int = HORIZON) -> DataFrame:
    """Errors of ``weeks`` test weeks per store, put together by store type, by county and by both.

    Stores that aren't listed are in the groups without a type or county.
    """
    listed = directory.groupBy("store_number").agg(F.min(F.struct("store_type", "county")).alias("__row"))
    kind, county, nothing = F.col("__row.store_type"), F.col("__row.county"), F.lit(None).cast("string")
    breakdown = lambda name, a, b: F.struct(F.lit(name).alias("breakdown"), a.alias("store_type"), b.alias("county"))
    groups = F.array(breakdown("store_type", kind, nothing), breakdown("county", nothing, county), breakdown("both", kind, county))
    errors = F.sum("mae") * weeks
    return (
        per_store.join(listed, "store_number", "left")
        .select("actual_total", "forecast_total", "mae", "rmse", F.inline(groups))
        .groupBy("breakdown", "store_type", "county")
        .agg(
            F.count("*").alias("store_count"), F.sum("actual_total").alias("actual_total"), F.sum("forecast_total").alias("forecast_total"),
            F.avg("mae").alias("mae"), F.sqrt(F.avg(F.col("rmse") ** 2)).alias("rmse"),
            F.when(F.sum("actual_total") > 0, errors / F.sum("actual_total")).alias("error_share"),
        )
    )


def store_type_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the store model is weakest: its hold-out errors by store type and county."""
    directory = read_table(spark, tables_dir, "store_directory", "store_number", "store_type", "county")
    return accuracy_by_group(forecasts.backtest_store_forecasts(spark, tables_dir), directory)


def reconcile(series: DataFrame, categories: DataFrame, total: DataFrame) -> DataFrame:
    """Forecasts that add up from series to categories to the total, as close as possible to the given ones.

    ``series`` has ``category``, ``unique_id``, ``step`` and ``base``; ``categories`` and ``total`` have the same
    columns less those that don't apply. No column but those may be null. The least squares have a closed form:
    every series of a category moves by what the category and the total are off, so sums per category are enough.
    Returns ``level``, ``category``, ``unique_id``, ``step``, ``base_forecast`` and ``forecast``.
    """
    n = F.col("n")
    sums = series.groupBy("category", "step").agg(F.sum("base").alias("own"), F.count("*").alias("n")).join(categories, ["category", "step"])
    sums = sums.withColumn("alone", (F.col("own") + n * F.col("base")) / (1 + n)).withColumn("pull", n / (1 + n))
    top = sums.groupBy("step").agg(F.sum("alone").alias("alone"), F.sum("pull").alias("pull")).join(total, "step")
    top = top.withColumn("forecast", (F.col("alone") + F.col("pull") * F.col("base")) / (1 + F.col("pull")))
    off = top.select("step", (F.col("base") - F.col("forecast")).alias("off"))
    middle = sums.join(off, "step").withColumn("forecast", F.col("alone") + F.col("pull") * F.col("off"))
    move = middle.select("category", "step", (F.col("base") - F.col("forecast") + F.col("off")).alias("move"))
    bottom = series.join(move, ["category", "step"]).withColumn("forecast", F.col("base") + F.col("move"))
    none = F.lit(None).cast("string")
    row = lambda rows, level, category, unique_id: rows.select(
        F.lit(level).alias("level"), category.alias("category"), unique_id.alias("unique_id"), "step", F.col("base").alias("base_forecast"), "forecast")
    return (
        row(bottom, "series", F.col("category"), F.col("unique_id"))
        .unionAll(row(middle, "category", F.col("category"), none))
        .unionAll(row(top, "total", none, none))
    )


def forecast_reconciliation(spark: SparkSession, tables_dir: str, horizon: int = HORIZON, seed: int = forecasts.SEED) -> DataFrame:
    """Unit forecasts of stores' products, of categories and of everything that add up.

    All three levels are forecast on their own first. Items that the catalog doesn't list form one category.
    """
    catalog = read_table(spark, tables_dir, "product_catalog", "item_number", "category_number").where("item_number is not null")
    catalog = catalog.groupBy("item_number").agg(F.min("category_number").alias("category_number"))
    item = F.regexp_extract("unique_id", "-I(.*)$", 1).cast("bigint")
    # Keys of nodes: the series' own, C and the category number, and T for the total.
    units = panels.store_item_units_panel(spark, tables_dir, seed).withColumn("item_number", item).join(catalog, "item_number", "left")
    units = replace_table(units.withColumn("category", F.concat_ws("", F.lit("C"), "category_number")), job_path(spark, "reconciled_units", tables_dir))

    def added(node) -> DataFrame:
        sums = units.groupBy(node.alias("node"), "date").agg(F.sum("base_units").alias("base_units"))
        return sums.select("*", *(c.alias(n) for n, c in calendar_parts("date").items()), uniform_noise(seed, "node", "date").alias("random_number"))

    nodes = units.select(F.col("unique_id").alias("node"), "date", "base_units", *REGRESSORS)
    nodes = replace_table(nodes.unionByName(added(F.col("category"))).unionByName(added(F.lit("T"))), job_path(spark, "reconciled_nodes", tables_dir))
    found = forecasts.forecast_panel(spark, "forecast_reconciliation", f"{tables_dir}|{horizon}", nodes, "node", "base_units", horizon, 1)
    step = F.row_number().over(Window.partitionBy("node").orderBy("date"))
    found = found.select("node", "date", step.alias("step"), F.col("forecast").alias("base"))
    series = found.join(units.select(F.col("unique_id").alias("node"), "category").distinct(), "node")
    result = reconcile(
        series.select("category", F.col("node").alias("unique_id"), "step", "base"),
        found.where("node like 'C%'").select(F.col("node").alias("category"), "step", "base"),
        found.where("node = 'T'").select("step", "base"),
    ).join(found.where("node = 'T'").select("step", "date"), "step")
    number = F.expr("substring(category, 2)").try_cast("bigint")
    path = job_path(spark, 'reconciled_forecasts', tables_dir, horizon)
    return write_headed_csv(
        result.select("level", number.alias("category_number"), "unique_id", "step", "date", "base_forecast", "forecast"), path)
