"""Reports and smoothed forecasts against plain loops over the same tables."""

import itertools
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from weeklycast.operators.item_sets import frequent_sets
from weeklycast.operators.smoothing import TOGETHER, WEIGHTS, smoothed, smoothed_forecasts
from weeklycast.plans import forecasts, panels


def plain_smoothed(y, horizon=18, period=52):
    best = None
    for a, g in itertools.product(WEIGHTS, WEIGHTS):
        level = sum(y[:period]) / period
        season, squares = [v - level for v in y[:period]], 0.0
        for t in range(period, len(y)):
            error = y[t] - level - season[t - period]
            season.append(season[t - period] + g * error)
            level, squares = level + a * error, squares + error * error
        if best is None or squares < best[0] * (1 - 1e-9):
            best = squares, [level + season[len(y) + h - period] for h in range(horizon)]
    return best[1]


def test_smoothed_forecasts_equal_a_plain_loop(spark, small):
    series = defaultdict(list)
    for r in panels.store_panel(spark, small).orderBy("date").collect():
        series[r.store_number].append(r.total_sales)
    found = defaultdict(list)
    for r in forecasts.forecast_smoothed(spark, small).orderBy("step").collect():
        found[r.store_number].append(r.forecast)
    assert len(found) == len(series) > 3
    for store, y in series.items():
        assert found[store] == pytest.approx(plain_smoothed(y), rel=1e-9, abs=1e-6)


def test_smoothed_constant_short_and_yearly_series(spark):
    # Made-up series: a constant, one below a year, and a yearly pattern that repeats exactly.
    values = {"constant": [7.0] * 60, "short": [1.0] * 51, "yearly": [float(t % 52) for t in range(130)], "one year": [float(t) for t in range(52)]}
    rows = [(k, t, v) for k, y in values.items() for t, v in enumerate(y)]
    panel = spark.createDataFrame(rows, "k string, t int, v double").withColumn("date", F.expr("date_add(date'2020-01-05', 7 * t)"))
    found = defaultdict(list)
    for r in smoothed_forecasts(panel, "k", "v", 18).orderBy("step").collect():
        found[r.k].append(r.forecast)
    expected = {"constant": [7.0] * 18, "yearly": [float((130 + h) % 52) for h in range(18)], "one year": [float(h) for h in range(18)]}
    assert found == {k: pytest.approx(v) for k, v in expected.items()}


def test_smoothing_many_series_costs_little_per_week():
    # Made-up series, as many as a thousand stores have in six years.
    y = np.random.default_rng(2).random((1000, 313)) * 100
    began = time.process_time()
    found = np.vstack([smoothed(y[i : i + TOGETHER], 18, 52) for i in range(0, len(y), TOGETHER)])
    assert time.process_time() - began < 60  # 31 million single steps take minutes
    assert found[[0, 999]].tolist() == [pytest.approx(plain_smoothed(y[i].tolist()), rel=1e-9) for i in (0, 999)]


def test_product_sets_of_very_long_baskets(spark):
    # Made-up baskets: each with about half of 1,200 items, and one pair of items that is always together.
    rnd = np.random.default_rng(1)
    held = rnd.random((100, 1200)) < 0.5
    held[:, 7] = held[:, 5]
    held[:60, [5, 7]] = True
    baskets = [(np.flatnonzero(row).tolist(),) for row in held] + [([],)]
    found = {tuple(r["items"]): r.freq for r in frequent_sets(spark.createDataFrame(baskets, "items array<bigint>").repartition(2), 44).collect()}
    together = held.T.astype(int) @ held
    assert {s: n for s, n in found.items() if len(s) < 3} == {tuple(sorted({i, j})): together[i, j] for i, j in np.argwhere(together >= 44).tolist()}
    assert found[5, 7] == together[5, 5] >= 60


def closest_by_all_pairs(series, n=5):
    """Sorted correlations with the n closest others, for every series that changes."""
    moving = {k: y for k, y in series.items() if min(y) < max(y)}
    alike = np.corrcoef(np.array(list(moving.values())))
    np.fill_diagonal(alike, -np.inf)
    return {k: sorted(row, reverse=True)[: min(n, len(moving) - 1)] for k, row in zip(moving, alike)}, dict(zip(itertools.product(moving, moving), alike.ravel()))
