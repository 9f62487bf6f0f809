"""Forecasts from a level and a yearly pattern that adapt week by week.

Spark brings each series together as one array. Tasks then go through the weeks once for many series and all pairs of
weights at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklycast.operators.grouped import ship_package

PERIOD = 52
#: Weights that are tried for the level and for the pattern.
WEIGHTS = [i / 10 for i in range(10)]
#: Sums of squares this close, relative to the smallest, count as equal.
TIE = 1e-9
#: Series that go through the weeks together.
TOGETHER = 64


def smoothed(y: np.ndarray, horizon: int, period: int) -> np.ndarray:
    """Forecasts of series of one length, which are the rows of ``y``."""
    level_weight, season_weight = (w.ravel() for w in np.meshgrid(WEIGHTS, WEIGHTS, indexing="ij"))
    start = np.cumsum(y[:, :period], axis=1)[:, -1:] / period
    level = np.repeat(start, len(level_weight), axis=1)
    # The pattern's weeks, each with a value per series and pair of weights.
    season = np.repeat((y[:, :period] - start).T[:, :, None], len(level_weight), axis=2)
    squares = np.zeros_like(level)
    for t in range(period, y.shape[1]):
        week = season[t % period]
        error = y[:, t, None] - level - week
        level += level_weight * error
        week += season_weight * error
        squares += error * error
    best = np.argmax(squares <= squares.min(axis=1, keepdims=True) * (1 + TIE), axis=1)
    ahead = (y.shape[1] + np.arange(horizon)) % period
    one = np.arange(len(y))
    return level[one, best][:, None] + season[ahead[None, :], one[:, None], best[:, None]]


def smoothed_forecasts(panel: DataFrame, key: str, value: str, horizon: int, period: int = PERIOD) -> DataFrame:
    """``key``, ``step``, ``date`` and ``forecast`` of every series in a gap-free weekly panel.

    The level starts as the first period's mean and the pattern as the distances from it. Each later week's error
    moves both by their weights. The weights with the smallest sum of squared errors win, the smaller ones if
    sums are equal. Series shorter than a period get no forecasts.
    """
    if not 1 <= horizon <= period:
        raise ValueError("the horizon must be between 1 and the period")
    ordered = F.sort_array(F.collect_list(F.struct("date", F.col(value).cast("double").alias("v"))))
    series = panel.groupBy(key).agg(F.max("date").alias("last"), F.transform(ordered, lambda x: x["v"]).alias("y")).where(F.size("y") >= period)
    ship_package()

    @F.pandas_udf("array<double>")
    def ahead(y: pd.Series) -> pd.Series:
        found, lengths = np.empty(len(y), object), y.map(len).to_numpy()
        for n in np.unique(lengths):
            same = np.flatnonzero(lengths == n)
            for some in np.split(same, range(TOGETHER, len(same), TOGETHER)):
                for i, values in zip(some, smoothed(np.stack(y.iloc[some].to_list()), horizon, period)):
                    found[i] = values
        return pd.Series(found)

    steps = series.select(key, "last", F.posexplode(ahead("y")).alias("at", "forecast"))
    return steps.select(key, (F.col("at") + 1).alias("step"), F.date_add("last", (F.col("at") + 1) * 7).alias("date"), "forecast")
