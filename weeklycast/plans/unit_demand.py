"""Jobs over the prepared unit-demand panel: date checks, series validation, the clean gap-free
panel with its quarantine, forecast dates and closed-form baseline models."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklycast.functions import calendar_parts, gap_noise, parse_iso_date
from weeklycast.functions.dates import weekly_dates
from weeklycast.operators.grouped import apply_per_series
from weeklycast.operators.panel import materialize
from weeklycast.operators.series import future_dates as _future_dates
from weeklycast.operators.series import future_regressors as _future_regressors
from weeklycast.plans.sql_common import ISO_DATE_SQL, noise_sql
from weeklycast.session import job_path
from weeklycast.sources.store import replace_table
from weeklycast.sources.tables import read_table

SEED = 42
ROW_COLUMNS = ["unique_id", "date", "base_units", "day", "month", "year", "random_number"]


def _unit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "unit_demand", *ROW_COLUMNS)


def parse_iso_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct panel date text with the date it names (or null) and whether it is a Sunday."""
    raw = read_table(spark, tables_dir, "unit_demand", "date").distinct()
    parsed = parse_iso_date("date")
    return raw.select(F.col("date").alias("raw_date"), parsed.alias("parsed_date"),
                      (F.dayofweek(parsed) == 1).alias("is_sunday"))


PARSE_ISO_DATE_SQL = f"""
SELECT raw_date, parsed_date, dayofweek(parsed_date) = 0 AS is_sunday
FROM (SELECT DISTINCT date AS raw_date, {ISO_DATE_SQL} AS parsed_date FROM unit_demand)
"""


def series_last_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last valid date of each series, with its row counts."""
    rows = read_table(spark, tables_dir, "unit_demand", "unique_id", "date").withColumn("d", parse_iso_date("date"))
    return rows.groupBy("unique_id").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.count(F.lit(1)).alias("row_count"), F.count("d").alias("valid_rows"),
    )


SERIES_LAST_DATE_SQL = f"""
SELECT unique_id, min(d) AS first_date, max(d) AS last_date, count(*) AS row_count, count(d) AS valid_rows
FROM (SELECT unique_id, {ISO_DATE_SQL} AS d FROM unit_demand) GROUP BY unique_id
"""


def _distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows identical in every column collapsed to one, with how many copies there were."""
    return rows.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).withColumn("d", parse_iso_date("date"))


def validate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each series can or cannot be modelled as a regular weekly series.

    status is the first of: no_valid_date, conflicting_dates, off_grid, gaps, ok.
    """
    distinct = materialize(_distinct_rows(_unit_rows(spark, tables_dir)))
    per_date = distinct.where(F.col("d").isNotNull()).groupBy("unique_id", "d").agg(
        F.count(F.lit(1)).alias("versions")
    )
    span = per_date.groupBy("unique_id").agg(F.min("d").alias("first"), F.max("d").alias("last"))
    dates = per_date.join(span, "unique_id").groupBy("unique_id").agg(
        F.count_if(F.col("versions") > 1).alias("conflicting_dates"),
        F.count_if(F.datediff("d", "first") % 7 != 0).alias("off_grid"),
        (F.max(F.datediff("last", "first")) / 7 + 1 - F.count_if(F.datediff("d", "first") % 7 == 0))
        .cast("bigint").alias("missing_weeks"),
    )
    counts = distinct.groupBy("unique_id").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(F.col("d").isNull(), F.col("copies")).otherwise(0)).alias("bad_dates"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    j = counts.join(dates, "unique_id", "left")
    status = (
        F.when(F.col("conflicting_dates").isNull(), "no_valid_date")
        .when(F.col("conflicting_dates") > 0, "conflicting_dates")
        .when(F.col("off_grid") > 0, "off_grid")
        .when(F.col("missing_weeks") > 0, "gaps")
        .otherwise("ok")
    )
    return j.select(
        "unique_id", F.col("row_count").cast("bigint"), F.col("bad_dates").cast("bigint"),
        F.col("repeated_rows").cast("bigint"),
        F.coalesce("conflicting_dates", F.lit(0)).cast("bigint").alias("conflicting_dates"),
        F.coalesce("missing_weeks", F.lit(0)).cast("bigint").alias("missing_weeks"),
        F.coalesce("off_grid", F.lit(0)).cast("bigint").alias("off_grid"),
        status.alias("status"),
    )


_DISTINCT_SQL = f"""
dr AS (SELECT unique_id, date, base_units, day, month, year, random_number, count(*) AS copies,
              {ISO_DATE_SQL} AS d FROM unit_demand GROUP BY ALL)
"""

VALIDATE_SERIES_SQL = f"""
WITH {_DISTINCT_SQL},
pd AS (SELECT unique_id, d, count(*) AS versions FROM dr WHERE d IS NOT NULL GROUP BY ALL),
sp AS (SELECT unique_id, min(d) AS f, max(d) AS l FROM pd GROUP BY ALL),
dt AS (SELECT pd.unique_id, count(*) FILTER (WHERE versions > 1) AS conflicting_dates,
              count(*) FILTER (WHERE (d - f) % 7 <> 0) AS off_grid,
              max((l - f) // 7 + 1) - count(*) FILTER (WHERE (d - f) % 7 = 0) AS missing_weeks
       FROM pd JOIN sp USING (unique_id) GROUP BY ALL),
ct AS (SELECT unique_id, sum(copies) AS row_count, sum(CASE WHEN d IS NULL THEN copies ELSE 0 END) AS bad_dates,
              sum(copies) - count(*) AS repeated_rows FROM dr GROUP BY ALL)
SELECT ct.unique_id, CAST(row_count AS BIGINT) AS row_count, CAST(bad_dates AS BIGINT) AS bad_dates,
       CAST(repeated_rows AS BIGINT) AS repeated_rows, CAST(coalesce(conflicting_dates, 0) AS BIGINT) AS conflicting_dates,
       CAST(coalesce(missing_weeks, 0) AS BIGINT) AS missing_weeks, CAST(coalesce(off_grid, 0) AS BIGINT) AS off_grid,
       CASE WHEN dt.unique_id IS NULL THEN 'no_valid_date' WHEN conflicting_dates > 0 THEN 'conflicting_dates'
            WHEN off_grid > 0 THEN 'off_grid' WHEN missing_weeks > 0 THEN 'gaps' ELSE 'ok' END AS status
FROM ct LEFT JOIN dt USING (unique_id)
"""


def _classified(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows with a reason when unusable, and the latest kept date W as a scalar column."""
    distinct = materialize(_distinct_rows(rows))
    kept = distinct.where(F.col("d").isNotNull())
    last = kept.agg(F.max("d")).scalar()
    per_series = kept.groupBy("unique_id").agg(
        (F.count(F.lit(1)) > F.count_distinct("d")).alias("conflict"),
        F.max((F.datediff(last, "d") % 7 != 0).cast("int")).alias("off_grid"),
        F.max((F.col("d") == last).cast("int")).alias("at_last"),
    )
    reason = (
        F.when(F.col("d").isNull(), "bad_date")
        .when(F.col("conflict"), "conflicting_dates")
        .when(F.col("off_grid") == 1, "off_grid")
        .when(F.col("at_last") == 0, "inactive")
    )
    return distinct.join(per_series, "unique_id", "left").withColumn("reason", reason), last


def clean_unit_panel(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """The gap-free weekly unit panel of the usable, still-active series of ``rows``."""
    classified, _ = _classified(rows)
    # The classified rows feed the latest date, the calendar start, the keys and the values:
    # store them once instead of re-reading and re-grouping the input for each.
    classified = materialize(classified)
    last = classified.agg(F.max("d")).scalar()
    usable = classified.where(F.col("reason").isNull())
    first = usable.agg(F.min("d")).scalar()
    keys = usable.where(F.col("d") == last).select("unique_id")
    grid = keys.select("unique_id", F.explode(weekly_dates(first, last)).alias("date"))
    obs = usable.select(F.col("unique_id").alias("__k"), F.col("d").alias("__d"),
                        F.col("base_units").alias("__v"), F.col("random_number").alias("__r"))
    j = grid.join(obs, (F.col("unique_id") == F.col("__k")) & (F.col("date") == F.col("__d")), "left")
    seen = F.col("__d").isNotNull()
    return j.select(
        "unique_id", "date",
        F.when(seen, F.coalesce(F.col("__v"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("base_units"),
        *[c.alias(n) for n, c in calendar_parts(F.col("date")).items()],
        F.when(seen, F.col("__r")).otherwise(gap_noise(seed)).alias("random_number"),
    )


def unit_panel(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The clean gap-free unit panel of unit_demand, as a lazy plan."""
    return clean_unit_panel(_unit_rows(spark, tables_dir), seed)


def complete_unit_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the prepared unit panel and fill it to a gap-free weekly grid of the series still selling."""
    return unit_panel(spark, tables_dir)


_CLASSIFIED_SQL = f"""
{_DISTINCT_SQL},
last AS (SELECT max(d) AS w FROM dr),
ps AS (SELECT unique_id, count(*) > count(DISTINCT d) AS conflict, max(CASE WHEN (w - d) % 7 <> 0 THEN 1 ELSE 0 END) AS off_grid,
              max(CASE WHEN d = w THEN 1 ELSE 0 END) AS at_last FROM dr, last WHERE d IS NOT NULL GROUP BY ALL),
cl AS (SELECT dr.*, CASE WHEN d IS NULL THEN 'bad_date' WHEN conflict THEN 'conflicting_dates'
                         WHEN off_grid = 1 THEN 'off_grid' WHEN at_last = 0 THEN 'inactive' END AS reason
       FROM dr LEFT JOIN ps USING (unique_id))
"""

COMPLETE_UNIT_PANEL_SQL = f"""
WITH {_CLASSIFIED_SQL},
ok AS (SELECT * FROM cl WHERE reason IS NULL),
keys AS (SELECT DISTINCT unique_id FROM ok, last WHERE d = w),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 7 DAY)) AS DATE) AS date FROM ok)
SELECT k.unique_id, c.date, CASE WHEN o.d IS NULL THEN 0.0 ELSE coalesce(o.base_units, 0.0) END AS base_units,
       CAST(day(c.date) AS INTEGER) AS day, CAST(month(c.date) AS INTEGER) AS month, CAST(year(c.date) AS INTEGER) AS year,
       CASE WHEN o.d IS NULL THEN {noise_sql(SEED, "'gap'")} ELSE o.random_number END AS random_number
FROM keys k CROSS JOIN cal c LEFT JOIN ok o ON o.unique_id = k.unique_id AND o.d = c.date
"""


def unit_demand_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unit-panel rows the clean panel does not use, with copies and the first reason that applies.

    The quarantine is also written as a table next to the clean panel.
    """
    classified, _ = _classified(_unit_rows(spark, tables_dir))
    out = classified.where(F.col("reason").isNotNull()).select(
        "unique_id", "date", "base_units", F.col("copies").cast("bigint"), "reason"
    )
    return replace_table(out, job_path(spark, "unit_demand_quarantine", tables_dir))


UNIT_DEMAND_QUARANTINE_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT unique_id, date, base_units, CAST(copies AS BIGINT) AS copies, reason FROM cl WHERE reason IS NOT NULL
"""


def future_dates(spark: SparkSession, tables_dir: str, horizon: int = 18) -> DataFrame:
    """Forecast dates of each clean series: ``horizon`` weeks starting one week after its last week."""
    return _future_dates(unit_panel(spark, tables_dir), "unique_id", horizon=horizon, start_offset=1)


def _last_sql() -> str:
    return f"WITH p AS ({COMPLETE_UNIT_PANEL_SQL}), l AS (SELECT unique_id, max(date) AS last FROM p GROUP BY ALL)"


FUTURE_DATES_SQL = f"""
{_last_sql()}
SELECT unique_id, CAST(h AS INTEGER) AS step, CAST(last + CAST(7 * h AS INTEGER) AS DATE) AS date FROM l, range(1, 19) t(h)
"""


def future_regressors(spark: SparkSession, tables_dir: str, horizon: int = 18, seed: int = SEED) -> DataFrame:
    """Future regressor rows: calendar parts of each forecast date and fresh repeatable noise."""
    dates = _future_dates(unit_panel(spark, tables_dir), "unique_id", horizon=horizon, start_offset=1)
    return _future_regressors(dates, "unique_id", seed=seed)


FUTURE_REGRESSORS_SQL = f"""
{_last_sql()}, f AS (SELECT unique_id, CAST(h AS INTEGER) AS step, CAST(last + CAST(7 * h AS INTEGER) AS DATE) AS date
                    FROM l, range(1, 19) t(h))
SELECT unique_id, step, date, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, {noise_sql(SEED, "'future'", 'unique_id', 'date')} AS random_number FROM f
"""


def _profile(pdf: pd.DataFrame) -> pd.DataFrame:
    """Length, level, spread and zero weeks of one series (rows sorted by date)."""
    y = pdf["base_units"].to_numpy(dtype=float)
    n = len(y)
    return pd.DataFrame({
        "unique_id": [pdf["unique_id"].iloc[0]],
        "n_weeks": [n],
        "total": [float(y.sum())],
        "mean": [float(y.mean())],
        "stddev": [float(np.std(y, ddof=1)) if n > 1 else None],
        "min_units": [float(y.min())],
        "max_units": [float(y.max())],
        "zero_weeks": [int((y == 0).sum())],
        "first_date": [pdf["date"].iloc[0]],
        "last_date": [pdf["date"].iloc[-1]],
    })


SERIES_PROFILE_SCHEMA = (
    "unique_id string, n_weeks int, total double, mean double, stddev double, min_units double, "
    "max_units double, zero_weeks int, first_date date, last_date date"
)


def series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series summary computed by a function applied to every series across the cluster."""
    p = unit_panel(spark, tables_dir).select("unique_id", "date", "base_units")
    return apply_per_series(p, "unique_id", _profile, SERIES_PROFILE_SCHEMA, order_by="date")


SERIES_PROFILE_SQL = f"""
WITH p AS ({COMPLETE_UNIT_PANEL_SQL})
SELECT unique_id, CAST(count(*) AS INTEGER) AS n_weeks, sum(base_units) AS total, avg(base_units) AS mean,
       stddev_samp(base_units) AS stddev, min(base_units) AS min_units, max(base_units) AS max_units,
       CAST(count(*) FILTER (WHERE base_units = 0) AS INTEGER) AS zero_weeks, min(date) AS first_date, max(date) AS last_date
FROM p GROUP BY unique_id
"""


def _step_dates(panel: DataFrame, horizon: int) -> DataFrame:
    return _future_dates(panel, "unique_id", horizon=horizon, start_offset=1)


def forecast_mean(spark: SparkSession, tables_dir: str, horizon: int = 18) -> DataFrame:
    """ARIMA(0,0,0) with mean: every step forecasts the series' historical average."""
    p = unit_panel(spark, tables_dir)
    means = p.groupBy("unique_id").agg(F.avg("base_units").alias("forecast"))
    return _step_dates(p, horizon).join(means, "unique_id").select("unique_id", "step", "date", "forecast")


FORECAST_MEAN_SQL = f"""
WITH p AS ({COMPLETE_UNIT_PANEL_SQL}), l AS (SELECT unique_id, max(date) AS last, avg(base_units) AS m FROM p GROUP BY ALL)
SELECT unique_id, CAST(h AS INTEGER) AS step, CAST(last + CAST(7 * h AS INTEGER) AS DATE) AS date, m AS forecast
FROM l, range(1, 19) t(h)
"""


def forecast_month_regression(spark: SparkSession, tables_dir: str, horizon: int = 18) -> DataFrame:
    """ARIMA(0,0,0) with mean and the month regressor: least squares ``a + b * month``."""
    p = unit_panel(spark, tables_dir)
    fit = p.groupBy("unique_id").agg(
        F.avg("base_units").alias("__mean"), F.avg("month").alias("__mx"),
        F.regr_slope("base_units", "month").alias("__b"),
    ).select("unique_id", F.coalesce("__b", F.lit(0.0)).alias("__b"),
             (F.col("__mean") - F.coalesce("__b", F.lit(0.0)) * F.col("__mx")).alias("__a"))
    steps = _step_dates(p, horizon).join(fit, "unique_id")
    return steps.select("unique_id", "step", "date",
                        (F.col("__a") + F.col("__b") * F.month("date")).alias("forecast"))


FORECAST_MONTH_REGRESSION_SQL = f"""
WITH p AS ({COMPLETE_UNIT_PANEL_SQL}),
l AS (SELECT unique_id, max(date) AS last, coalesce(regr_slope(base_units, month), 0) AS b,
             avg(base_units) - coalesce(regr_slope(base_units, month), 0) * avg(month) AS a FROM p GROUP BY ALL),
f AS (SELECT unique_id, CAST(h AS INTEGER) AS step, CAST(last + CAST(7 * h AS INTEGER) AS DATE) AS date, a, b
      FROM l, range(1, 19) t(h))
SELECT unique_id, step, date, a + b * month(date) AS forecast FROM f
"""


def fit_ar1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-order autoregression with intercept per series by conditional least squares.

    The previous week's value comes from a lag over each series ordered by date; a series
    is one row per calendar week, so each window partition is bounded by the time span.
    """
    p = unit_panel(spark, tables_dir)
    w = Window.partitionBy("unique_id").orderBy("date")
    lagged = p.select("unique_id", "base_units", F.lag("base_units").over(w).alias("__prev"))
    fit = lagged.groupBy("unique_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_obs"),
        F.regr_slope("base_units", "__prev").alias("phi"),
        F.regr_intercept("base_units", "__prev").alias("intercept"),
    )
    ok = F.col("n_obs") >= 3
    return fit.select("unique_id", "n_obs", F.when(ok, F.col("phi")).alias("phi"),
                      F.when(ok & F.col("phi").isNotNull(), F.col("intercept")).alias("intercept"))


FIT_AR1_SQL = f"""
WITH p AS ({COMPLETE_UNIT_PANEL_SQL}),
g AS (SELECT unique_id, base_units AS y, lag(base_units) OVER (PARTITION BY unique_id ORDER BY date) AS x FROM p)
SELECT unique_id, CAST(count(*) AS INTEGER) AS n_obs,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS phi,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM g GROUP BY unique_id
"""
