"""Model-search jobs: the tests that choose the differencing, AICc scores of candidate orders
and evaluations of the automatic model over many forecast origins.

A series and an origin together are the key of a series of their own, so all of them are fitted in one pass, spread
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklycast.operators import seasonal_model
from weeklycast.operators.forecast import REGRESSORS, ModelSettings, differences, forecast_series
from weeklycast.plans import panels, unit_demand

PERIOD = 52
HORIZON = 18
STORES = ModelSettings("store_number", "date", "total_sales")


def seasonal_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit-demand series: strength of the 52-week pattern in the regression residuals, from 0 to 1, and
    whether it calls for a seasonal difference."""
    found = differences(unit_demand.unit_panel(spark, tables_dir), ModelSettings("unique_id", "date", "base_units"))
    return found.select("unique_id", F.col("n").alias("n_weeks"), "seasonal_strength", F.col("seasonal_d").alias("seasonal_diff"))


def differencing_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: the seasonal and ordinary differencing the automatic model takes, with the KPSS
    statistics of the regression residuals before and after the ordinary differences."""
    found = differences(panels.store_panel(spark, tables_dir), STORES)
    after = F.when(F.col("d") == 0, F.col("kpss_w0")).when(F.col("d") == 1, F.col("kpss_w1")).otherwise(F.col("kpss_w2"))
    return found.select("store_number", F.col("n").alias("n_weeks"), "seasonal_strength", F.col("seasonal_d").alias("seasonal_diff"),
                        F.col("kpss_w0").alias("kpss_stat"), F.col("d").alias("diff_order"), after.alias("kpss_stat_differenced"))


def arima_order_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AICc of every candidate order per store, ranked within the store.

    Candidates are fitted by maximum likelihood given the errors of a long autoregression, which is a least-squares
    problem. The automatic model takes the first one that is stable.
    """
    found = differences(panels.store_panel(spark, tables_dir), STORES)
    scores = seasonal_model.candidate_scores(found, "store_number", len(REGRESSORS), PERIOD)
    best = Window.partitionBy("store_number").orderBy("aicc", "p", "q", "seasonal_p", "seasonal_q", "constant")
    return scores.select("store_number", "p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "constant", "sigma2", "aicc", F.row_number().over(best).alias("rank"))


def origin_forecasts(panel: DataFrame, back: Column, horizon: int, min_train: int) -> DataFrame:
    """Forecasts of every store from several origins with the actual values: ``store_number``, ``origin``, ``n_train``, ``step``,
    ``total_sales`` and ``forecast``.

    ``back`` is an array of how many weeks before the panel's last one the origins are; it may use ``weeks``, the panel's
    length. Only origins with ``min_train`` weeks up to and including them count. The panel's own regressors are
    used for the weeks ahead.
    """
    calendar = panel.agg(F.min("date").alias("first"), F.max("date").alias("last")).withColumn("weeks", F.datediff("last", "first") / 7 + 1)
    origins = [r.origin for r in calendar.select(F.explode(back).alias("back"), "last", "weeks").where(F.col("weeks") - F.col("back") >= min_train)
               .select(F.date_sub("last", (F.col("back") * 7).cast("int")).alias("origin")).collect()]
    # Each row goes to the origins that it is history or future of; there is at most one origin per calendar week.
    rows = panel.withColumn("origin", F.explode(F.lit(origins).cast("array<date>"))).where(F.col("date") <= F.date_add("origin", 7 * horizon))
    rows = rows.withColumn("key", F.struct("store_number", "origin")).withColumn("step", (F.datediff("date", "origin") / 7).cast("int"))
    future = rows.where("step > 0")
    found = forecast_series(rows.where("step <= 0"), future, ModelSettings("key", "date", "total_sales"))
    actual = future.select(F.col("key").alias("of"), F.col("date").alias("day"), "step", "total_sales")
    joined = found.join(actual, (F.col("date") == F.col("day")) & F.col("key.store_number").eqNullSafe(F.col("of.store_number")) & (F.col("key.origin") == F.col("of.origin")))
    first = panel.agg(F.min("date")).scalar()
    return joined.select("key.store_number", "key.origin", (F.datediff("key.origin", first) / 7 + 1).cast("int").alias("n_train"), "step", "total_sales", "forecast")


def rolling_origin_backtest(spark: SparkSession, tables_dir: str, horizon: int = HORIZON, spacing: int = 13, min_train: int = 2 * PERIOD) -> DataFrame:
    """Forecast accuracy per store at several forecast origins, refitting the automatic model at each.

    The last origin is ``horizon`` weeks before the last panel week, and the others lie ``spacing`` weeks apart, as far back
    as ``min_train`` training weeks remain.
    """
    back = F.filter(F.sequence(F.lit(horizon), F.greatest(F.col("weeks").cast("int"), F.lit(horizon)), F.lit(spacing)), lambda b: b < F.col("weeks"))
    found = origin_forecasts(panels.weekly_panel(spark, tables_dir), back, horizon, min_train)
    error, size = F.col("forecast") - F.col("total_sales"), F.sum(F.abs("total_sales"))
    return found.groupBy("store_number", "origin", "n_train").agg(
        F.count(F.lit(1)).cast("int").alias("n_test"), F.sum("total_sales").alias("actual_total"), F.sum("forecast").alias("forecast_total"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.when(size > 0, F.sum(F.abs(error)) / size).alias("wape"))


def forecast_bias_by_horizon(spark: SparkSession, tables_dir: str, horizon: int = HORIZON, min_train: int = 2 * PERIOD) -> DataFrame:
    """Whether store forecasts run too high or too low at each step ahead, over origins ``horizon`` weeks apart.

    ``bias`` is the mean of forecast minus actual sales, and ``too_high_share`` the part of forecasts above them.
    """
    back = F.filter(F.sequence(F.lit(horizon), F.greatest(F.col("weeks").cast("int"), F.lit(horizon)), F.lit(horizon)), lambda b: b < F.col("weeks"))
    found = origin_forecasts(panels.weekly_panel(spark, tables_dir), back, horizon, min_train)
    n = F.count(F.lit(1))
    return found.groupBy("step").agg(
        n.alias("forecast_count"), F.sum("total_sales").alias("actual_total"), F.sum("forecast").alias("forecast_total"),
        (F.sum(F.col("forecast") - F.col("total_sales")) / n).alias("bias"), (F.count_if(F.col("forecast") > F.col("total_sales")) / n).alias("too_high_share"))
