"""Fitting and forecasting many series on Spark with :mod:`weeklycast.operators.seasonal_model`.

Rows are dealt out by series and sorted by date once, so results don't depend on their order before. Future
regressors are built by Spark column expressions (:mod:`weeklycast.operators.series`), so the same noise
rule serves every job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklycast.operators import seasonal_model as model
from weeklycast.operators.grouped import partition_by_series, ship_package

REGRESSORS = ("day", "month", "year", "random_number")


@dataclass(frozen=True)
class ModelSettings:
    """Which columns hold the key, the week and the value of a series, and what explains it."""

    key: str
    date: str
    value: str
    regressors: tuple[str, ...] = REGRESSORS
    period: int = 52


def differences(history: DataFrame, settings: ModelSettings, partitions: int | None = None) -> DataFrame:
    """One row per series with the differences that its model takes and the statistics behind them."""
    ship_package()
    # Fresh column identities, as history and future usually derive from one panel.
    rows = history.select(F.col(settings.key).alias(settings.key), F.col(settings.date).alias("date"), *(F.col(c).alias(c) for c in (settings.value, *settings.regressors)))
    rows = partition_by_series(rows, settings.key, partitions).sortWithinPartitions(settings.key, "date")
    return model.differenced(model.residuals(rows, settings.key, settings.value, settings.regressors), settings.key, settings.period)


def fit_models(history: DataFrame, settings: ModelSettings, future: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """One row per series with its differences, its ``beta`` and its ``model``.

    With ``future`` rows, their dates and regressors are in ``ahead``, and the model has an error forecast for each.
    """
    return fit_differences(differences(history, settings, partitions), settings, future)


def fit_differences(found: DataFrame, settings: ModelSettings, future: DataFrame | None = None) -> DataFrame:
    """:func:`fit_models` for series whose :func:`differences` are known."""
    steps = F.lit(0)
    if future is not None:
        rows = F.sort_array(F.collect_list(F.struct(F.col(settings.date).alias("date"), *settings.regressors)))
        ahead = future.groupBy(F.col(settings.key).alias("of")).agg(rows.alias("ahead"))
        found, steps = found.join(ahead, F.col(settings.key).eqNullSafe(F.col("of"))).drop("of"), F.size("ahead")
    return model.fitted(found, steps, len(settings.regressors), settings.period)


def forecast_series(history: DataFrame, future: DataFrame, settings: ModelSettings,
                    partitions: int | None = None, errors: bool = False) -> DataFrame:
    """Per key: fit on ``history`` rows, forecast the ``future`` rows; returns key, date, forecast.

    With ``errors``, ``forecast_error`` has each step's standard error. A constant series forecasts its constant.
    """
    return forecasts_of(fit_models(history, settings, future, partitions), settings, errors)


def forecasts_of(found: DataFrame, settings: ModelSettings, errors: bool = False) -> DataFrame:
    """:func:`forecast_series` from the fitted models."""
    steps = F.arrays_zip("ahead", F.col("model.errors").alias("error"), F.col("model.spread").alias("spread"))
    rows = found.select(settings.key, "beta", F.inline(steps)).select(settings.key, "beta", "ahead.*", "error", "spread")
    return rows.select(settings.key, F.col("date").alias(settings.date), (model.explained(settings.regressors) + F.col("error")).alias("forecast"),
                       *([F.col("spread").alias("forecast_error")] if errors else []))
