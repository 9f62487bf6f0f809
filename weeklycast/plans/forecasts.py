"""Forecast jobs: automatic seasonal ARIMA per store, series, category or product, plus the
closed-form baselines and hold-out backtests.

Every automatic forecast job stores its panel first (cutting lineage back to the raw lines),
fits all series across the cluster, commits the forecasts in groups of series and finally
writes one headed CSV folder. A run belongs to its settings and to the content of its panel: the next
call with both the same keeps the committed groups and fits only the rest, and one over other rows
starts afresh.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklycast import __version__
from weeklycast.operators.forecast import ModelSettings, differences, fit_differences, fit_models, forecast_series, forecasts_of
from weeklycast.operators.grouped import partition_by_series
from weeklycast.operators.series import future_dates, future_regressors
from weeklycast.operators.smoothing import smoothed_forecasts
from weeklycast.plans import panels, unit_demand
from weeklycast.session import job_path, read_if_exists, work_path
from weeklycast.sources.panel_csv import write_headed_csv
from weeklycast.sources.store import replace_table

HORIZON = 18
SEED = 42
COMMIT_GROUPS = 8


def _fingerprint(*parts: object) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def panel_content(panel: DataFrame) -> str:
    """A fingerprint of a panel's rows that doesn't depend on their order."""
    row = F.xxhash64(*panel.columns)
    return str(tuple(panel.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first()))


def _committed(spark: SparkSession, path: str) -> bool:
    return read_if_exists(spark, f"{path}/_SUCCESS", "text") is not None


def resumable_forecast(spark: SparkSession, name: str, run_id: str, history: DataFrame, future: DataFrame,
                       settings: ModelSettings, groups: int = COMMIT_GROUPS) -> DataFrame:
    """Fit and forecast every series, committing results per group of series, then write the CSV.

    Series are split into ``groups`` commit groups by a hash of the key; together the
    groups cover every series exactly once. Two groups run at a time, so the cluster stays busy
    at the end of each, and what is committed before a stop is kept.
    """
    base = work_path(spark, name, run_id)
    group_of = F.pmod(F.xxhash64(settings.key), F.lit(groups))
    paths = [f"{base}/fitted/group={g}" for g in range(groups)]

    # The differences are worked out once, for all groups.
    prepared = f"{base}/differences"
    if not _committed(spark, prepared):
        differences(history, settings).write.mode("overwrite").parquet(prepared)
    found = spark.read.parquet(prepared)
    # Two groups at a time together use the session's shuffle partitions.
    per_group = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // 2))

    def run_group(g: int) -> None:
        if _committed(spark, paths[g]):
            return
        own = partition_by_series(found.where(group_of == g), settings.key, per_group)
        forecasts_of(fit_differences(own, settings, future.where(group_of == g)), settings).write.mode("overwrite").parquet(paths[g])

    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(run_group, range(groups)))
    key_type = history.schema[settings.key].dataType.simpleString()
    schema = f"{settings.key} {key_type}, {settings.date} date, forecast double"
    result = spark.read.schema(schema).parquet(*paths)
    return write_headed_csv(result, base)


def _future(panel: DataFrame, key: str, horizon: int, start_offset: int, seed: int) -> DataFrame:
    return future_regressors(future_dates(panel, key, horizon=horizon, start_offset=start_offset), key, seed=seed)


def forecast_panel(spark: SparkSession, name: str, run_id: str, panel: DataFrame, key: str, value: str,
                   horizon: int, start_offset: int, seed: int = SEED) -> DataFrame:
    """Forecast every series of a stored panel from ``start_offset`` weeks after its last one, resuming a stopped run."""
    settings = ModelSettings(key=key, date="date", value=value)
    future = _future(panel, key, horizon, start_offset, seed)
    run_id = _fingerprint(run_id, __version__, panel_content(panel))
    return resumable_forecast(spark, name, run_id, panel, future, settings)


def forecast_store_sales(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """18 weekly dollar forecasts for every active store.

    As the store job has always labelled them, step 1 carries the latest panel week's date
    (``start_offset=0``), and its calendar regressors are those of that date.
    """
    panel = panels.weekly_panel(spark, tables_dir)
    run_id = _fingerprint(tables_dir, "stores", horizon, SEED)
    return forecast_panel(spark, "forecast_store_sales", run_id, panel, "store_number", "total_sales",
                           horizon, start_offset=0)


def forecast_first_stores(spark: SparkSession, tables_dir: str, n: int = 10, horizon: int = HORIZON) -> DataFrame:
    """Trial run of the store forecast on the ``n`` smallest store numbers of the panel."""
    panel = panels.weekly_panel(spark, tables_dir)
    keys = F.broadcast(panels.first_n_keys(panel, "store_number", n).withColumnRenamed("store_number", "__k"))
    chosen = panel.join(keys, F.col("store_number").eqNullSafe(F.col("__k")), "left_semi")
    run_id = _fingerprint(tables_dir, "first_stores", n, horizon, SEED)
    return forecast_panel(spark, "forecast_first_stores", run_id, chosen, "store_number", "total_sales",
                           horizon, start_offset=0)


def _stored_unit_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replace_table(unit_demand.unit_panel(spark, tables_dir), job_path(spark, "complete_unit_panel", tables_dir))


def forecast_unit_demand(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """``horizon`` weekly unit forecasts for every clean, active series of the prepared unit panel.

    The horizon and model settings travel to every series fit in one frozen settings value.
    """
    if int(horizon) < 1:
        raise ValueError("horizon must be at least 1")
    panel = _stored_unit_panel(spark, tables_dir)
    run_id = _fingerprint(tables_dir, "units", horizon, SEED)
    return forecast_panel(spark, "forecast_unit_demand", run_id, panel, "unique_id", "base_units", horizon, 1)


def forecast_first_units(spark: SparkSession, tables_dir: str, n: int = 4, horizon: int = HORIZON) -> DataFrame:
    """Trial run of the unit forecast on the ``n`` smallest series keys (code-point order)."""
    panel = _stored_unit_panel(spark, tables_dir)
    keys = F.broadcast(panels.first_n_keys(panel, "unique_id", n))
    chosen = panel.join(keys, "unique_id", "left_semi")
    run_id = _fingerprint(tables_dir, "first_units", n, horizon, SEED)
    return forecast_panel(spark, "forecast_first_units", run_id, chosen, "unique_id", "base_units", horizon, 1)


def forecast_store_item_units(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """End-to-end unit forecast from raw invoice lines: store the store-item panel, then forecast it."""
    panel = replace_table(panels.store_item_units_panel(spark, tables_dir),
                          job_path(spark, "weekly_store_item_units", tables_dir))
    run_id = _fingerprint(tables_dir, "store_items", horizon, SEED)
    return forecast_panel(spark, "forecast_store_item_units", run_id, panel, "unique_id", "base_units",
                           horizon, 1)


def forecast_category_sales(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """18 weekly dollar forecasts per product category."""
    panel = replace_table(panels.category_panel(spark, tables_dir), job_path(spark, "weekly_category_panel", tables_dir))
    run_id = _fingerprint(tables_dir, "categories", horizon, SEED)
    return forecast_panel(spark, "forecast_category_sales", run_id, panel, "category", "total_sales", horizon, 1)


def forecast_item_units(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """18 weekly forecasts of bottles sold per active product."""
    panel = replace_table(panels.item_units_panel(spark, tables_dir), job_path(spark, "weekly_item_units", tables_dir))
    run_id = _fingerprint(tables_dir, "items", horizon, SEED)
    return forecast_panel(spark, "forecast_item_units", run_id, panel, "item_number", "total_units", horizon, 1)


def fit_auto_arima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected orders, coefficients and fit statistics per unit-demand series.

    ``regression`` has the coefficients of ``regressors`` in order, followed by the constant. ``sigma2`` is the variance of the
    one-week errors, and ``aicc`` is null where no candidate could be fitted and the errors are taken as noise.
    """
    settings = ModelSettings(key="unique_id", date="date", value="base_units")
    fits = fit_models(_stored_unit_panel(spark, tables_dir), settings).select(
        "unique_id", "model.p", "d", "model.q", "model.seasonal_p", "seasonal_d", "model.seasonal_q", F.lit(settings.period).alias("period"),
        "model.constant", "model.ar", "model.ma", "model.seasonal_ar", "model.seasonal_ma", "model.level", F.col("beta").alias("regression"),
        F.lit(list(settings.regressors)).alias("regressors"), "model.sigma2", "model.aicc", F.col("n").alias("n_obs"), "seasonal_strength")
    return replace_table(fits, job_path(spark, "fit_auto_arima", tables_dir))


# ---------------------------------------------------------------------------------------
# Closed-form baselines
# ---------------------------------------------------------------------------------------

def forecast_drift(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Random walk with drift per store."""
    return drift(panels.store_panel(spark, tables_dir), horizon)


def drift(p: DataFrame, horizon: int) -> DataFrame:
    """Per store of a panel ``y_n + h (y_n - y_1) / (n - 1)``; ``y_1`` when n = 1."""
    ends = p.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("__n"), F.min_by("total_sales", "date").alias("__y1"),
        F.max_by("total_sales", "date").alias("__yn"), F.max("date").alias("__last"),
    )
    steps = ends.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("step"))
    slope = F.when(F.col("__n") > 1, (F.col("__yn") - F.col("__y1")) / (F.col("__n") - 1)).otherwise(F.lit(0.0))
    return steps.select(
        "store_number", F.col("step").cast("int").alias("step"),
        F.date_add("__last", F.col("step") * 7).alias("date"),
        (F.col("__yn") + F.col("step") * slope).alias("forecast"),
    )


FORECAST_DRIFT_SQL = f"""
WITH p AS ({panels.WEEKLY_PANEL_SQL}),
e AS (SELECT store_number, count(*) AS n, arg_min(total_sales, date) AS y1, arg_max(total_sales, date) AS yn,
             max(date) AS last FROM p GROUP BY ALL)
SELECT store_number, CAST(h AS INTEGER) AS step, CAST(last + CAST(7 * h AS INTEGER) AS DATE) AS date,
       yn + h * CASE WHEN n > 1 THEN (yn - y1) / (n - 1) ELSE 0 END AS forecast
FROM e, range(1, 19) t(h)
"""


def forecast_seasonal_naive(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Seasonal naive per store: each week repeats the one a year before."""
    return seasonal_naive(panels.store_panel(spark, tables_dir), horizon)


def seasonal_naive(p: DataFrame, horizon: int, period: int = 52) -> DataFrame:
    """Per store of a panel, step h repeats the value one period earlier, ``y_(n+h-52)``.

    The value is found by an equi-join of each forecast date, shifted back one period, to
    the panel; stores with fewer than ``period`` weeks get no rows.
    """
    ends = p.groupBy("store_number").agg(F.count(F.lit(1)).alias("__n"), F.max("date").alias("__last"))
    steps = ends.where(F.col("__n") >= period).select(
        "store_number", "__last", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("step")
    ).withColumn("date", F.date_add("__last", F.col("step") * 7))
    past = p.select(F.col("store_number").alias("__k"), F.col("date").alias("__d"), "total_sales")
    j = steps.join(past, F.col("store_number").eqNullSafe(F.col("__k"))
                   & (F.col("__d") == F.date_sub(F.col("date"), 7 * period)), "inner")
    return j.select("store_number", F.col("step").cast("int").alias("step"), "date",
                    F.col("total_sales").alias("forecast"))


FORECAST_SEASONAL_NAIVE_SQL = f"""
WITH p AS ({panels.WEEKLY_PANEL_SQL}),
e AS (SELECT store_number, count(*) AS n, max(date) AS last FROM p GROUP BY ALL HAVING count(*) >= 52),
s AS (SELECT store_number, CAST(h AS INTEGER) AS step, CAST(last + CAST(7 * h AS INTEGER) AS DATE) AS date FROM e, range(1, 19) t(h))
SELECT s.store_number, s.step, s.date, p.total_sales AS forecast
FROM s JOIN p ON p.store_number IS NOT DISTINCT FROM s.store_number AND p.date = CAST(s.date - 364 AS DATE)
"""


def forecast_smoothed(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Level and yearly pattern per store, both adapting week by week; stores with less than a year get no rows."""
    return smoothed_forecasts(panels.store_panel(spark, tables_dir), "store_number", "total_sales", horizon)


# ---------------------------------------------------------------------------------------
# Hold-out evaluation
# ---------------------------------------------------------------------------------------

def backtest_store_forecasts(spark: SparkSession, tables_dir: str, test_weeks: int = HORIZON) -> DataFrame:
    """Hold out the last ``test_weeks`` calendar weeks per store, forecast them from the earlier
    weeks with the store model and the panel's own regressors, and report the errors."""
    panel = panels.weekly_panel(spark, tables_dir)
    last = panel.agg(F.max("date")).scalar()
    cutoff = F.date_sub(last, 7 * (test_weeks - 1))
    train = panel.where(F.col("date") < cutoff)
    test = panel.where(F.col("date") >= cutoff)
    train_keys = train.select(F.col("store_number").alias("__k")).distinct()
    test = test.join(train_keys, F.col("store_number").eqNullSafe(F.col("__k")), "left_semi")
    settings = ModelSettings(key="store_number", date="date", value="total_sales")
    fc = forecast_series(train, test, settings)
    actual = test.select(F.col("store_number").alias("__k"), F.col("date").alias("__d"), "total_sales")
    j = fc.join(actual, F.col("store_number").eqNullSafe(F.col("__k")) & (F.col("date") == F.col("__d")))
    err = F.col("forecast") - F.col("total_sales")
    metrics = j.groupBy("store_number").agg(
        F.sum("total_sales").alias("actual_total"), F.sum("forecast").alias("forecast_total"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
    )
    n_train = train.groupBy(F.col("store_number").alias("__k")).agg(F.count(F.lit(1)).cast("int").alias("n_train"))
    out = metrics.join(n_train, F.col("store_number").eqNullSafe(F.col("__k")))
    return out.select("store_number", "n_train", "actual_total", "forecast_total", "mae", "rmse")


def backtest_model_comparison(spark: SparkSession, tables_dir: str, test_weeks: int = HORIZON,
                              period: int = 52) -> DataFrame:
    """Per store, hold-out errors of the automatic model next to the seasonal naive and drift
    baselines on the same last ``test_weeks`` calendar weeks, and which of them did best.

    The baselines come from per-store aggregates of the training weeks and one equi-join
    back one period, so only the automatic model runs per-series Python. The seasonal naive
    error is null for stores with fewer than ``period`` training weeks.
    """
    if test_weeks > period:
        raise ValueError("test_weeks must not exceed the period")
    panel = panels.weekly_panel(spark, tables_dir)
    last = panel.agg(F.max("date")).scalar()
    cutoff = F.date_sub(last, 7 * (test_weeks - 1))
    train = panel.where(F.col("date") < cutoff)
    test = panel.where(F.col("date") >= cutoff)
    ends = train.groupBy(F.col("store_number").alias("__k")).agg(
        F.count(F.lit(1)).alias("n_train"), F.min_by("total_sales", "date").alias("__y1"),
        F.max_by("total_sales", "date").alias("__yn"), F.max("date").alias("__tlast"),
    )
    test = test.join(ends, F.col("store_number").eqNullSafe(F.col("__k")), "inner").drop("__k")
    settings = ModelSettings(key="store_number", date="date", value="total_sales")
    auto = forecast_series(train, test.select("store_number", "date", "day", "month", "year", "random_number"),
                           settings).select(F.col("store_number").alias("__ka"), F.col("date").alias("__da"),
                                            F.col("forecast").alias("auto"))
    past = train.select(F.col("store_number").alias("__kp"), F.col("date").alias("__dp"),
                        F.col("total_sales").alias("seasonal_naive"))
    h = F.datediff("date", "__tlast") / 7
    slope = F.when(F.col("n_train") > 1, (F.col("__yn") - F.col("__y1")) / (F.col("n_train") - 1)).otherwise(0.0)
    rows = (test.withColumn("drift", F.col("__yn") + h * slope)
            .join(auto, F.col("store_number").eqNullSafe(F.col("__ka")) & (F.col("date") == F.col("__da")))
            .join(past, F.col("store_number").eqNullSafe(F.col("__kp"))
                  & (F.col("__dp") == F.date_sub(F.col("date"), 7 * period)), "left"))
    per_store = rows.groupBy("store_number").agg(
        F.first("n_train").cast("int").alias("n_train"),
        F.avg(F.abs(F.col("auto") - F.col("total_sales"))).alias("mae_auto"),
        F.avg(F.abs(F.col("seasonal_naive") - F.col("total_sales"))).alias("__mae_snaive"),
        F.count("seasonal_naive").alias("__snaive_rows"),
        F.count(F.lit(1)).alias("__rows"),
        F.avg(F.abs(F.col("drift") - F.col("total_sales"))).alias("mae_drift"),
    )
    snaive = F.when(F.col("__snaive_rows") == F.col("__rows"), F.col("__mae_snaive"))
    scored = per_store.withColumn("mae_seasonal_naive", snaive)
    best = (F.when((F.col("mae_auto") <= F.col("mae_drift"))
                   & (F.col("mae_seasonal_naive").isNull() | (F.col("mae_auto") <= F.col("mae_seasonal_naive"))),
                   "auto_arima")
            .when(F.col("mae_seasonal_naive").isNotNull() & (F.col("mae_seasonal_naive") <= F.col("mae_drift")),
                  "seasonal_naive")
            .otherwise("drift"))
    return scored.select("store_number", "n_train", "mae_auto", "mae_seasonal_naive", "mae_drift",
                         best.alias("best_model"))


#: Models that compete, in the order in which ties go.
MODELS = ("seasonal_naive", "drift", "smoothed", "automatic")


def _all_models(history: DataFrame, future: DataFrame, horizon: int) -> DataFrame:
    """``store``, ``date``, ``forecast`` and the number of the ``model`` for every model that can forecast a store."""
    found = [seasonal_naive(history, horizon), drift(history, horizon), smoothed_forecasts(history, "store_number", "total_sales", horizon),
             forecast_series(history, future, ModelSettings("store_number", "date", "total_sales"))]
    parts = [f.select(F.col("store_number").alias("store"), "date", F.col("forecast").cast("double"), F.lit(i).alias("model")) for i, f in enumerate(found)]
    return reduce(DataFrame.unionByName, parts)


def forecast_best_model(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Every store's forecasts by the model that had the smallest mean absolute error on its last ``horizon`` weeks.

    All models forecast those weeks from the weeks before; the winner then forecasts from the whole series.
    """
    panel = panels.weekly_panel(spark, tables_dir)
    last = panel.agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "store_number bigint, step int, date date, model string, mae double, forecast double")
    tested = F.col("date") > F.date_sub(F.lit(last), 7 * horizon)
    actual = panel.where(tested).select("store_number", F.col("date").alias("day"), "total_sales")
    trial = _all_models(panel.where(~tested), panel.where(tested), horizon)
    errors = trial.join(actual, F.col("store").eqNullSafe(F.col("store_number")) & (F.col("date") == F.col("day")))
    errors = errors.groupBy("store_number", "model").agg(F.avg(F.abs(F.col("forecast") - F.col("total_sales"))).alias("mae"))
    best = errors.groupBy("store_number").agg(F.min(F.struct("mae", "model")).alias("best")).checkpoint()
    found = _all_models(panel, _future(panel, "store_number", horizon, 1, SEED), horizon)
    chosen = best.join(found, F.col("store").eqNullSafe(F.col("store_number")) & (F.col("model") == F.col("best.model")))
    step = (F.datediff("date", F.lit(last)) / 7).cast("int")
    result = chosen.select("store_number", step.alias("step"), "date", F.get(F.lit(list(MODELS)), F.col("model")).alias("model"), "best.mae", "forecast")
    return write_headed_csv(result, job_path(spark, "forecast_best_model", tables_dir, horizon))
