"""Whole forecasting and planning jobs over the smallest tables, held against what their results must satisfy."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from weeklycast.plans import forecasts, model_search, panels, planning


@pytest.mark.parametrize("job, panel, key", [
    (forecasts.forecast_category_sales, panels.category_panel, "category"),
    (forecasts.forecast_item_units, panels.item_units_panel, "item_number"),
    (forecasts.forecast_store_item_units, panels.store_item_units_panel, "unique_id"),
])
def test_every_series_has_18_weeks_ahead(spark, small, job, panel, key):
    history = panel(spark, small)
    last = history.agg(F.max("date")).first()[0]
    found = defaultdict(list)
    for r in job(spark, small).collect():
        assert math.isfinite(r.forecast)
        found[r[key]].append(r.date)
    weeks = [last + dt.timedelta(weeks=h) for h in range(1, 19)]
    assert found.keys() == {r[0] for r in history.select(key).distinct().collect()}
    assert all(sorted(dates) == weeks for dates in found.values())


@pytest.mark.parametrize("trial, whole, n", [
    (forecasts.forecast_first_units, forecasts.forecast_unit_demand, 4), (forecasts.forecast_first_stores, forecasts.forecast_store_sales, 10),
])
def test_trial_runs_forecast_as_the_whole_job(spark, small, trial, whole, n):
    rows = {(r[0], r.date): r.forecast for r in whole(spark, small).collect()}
    first = sorted({k for k, _ in rows if k is not None})[:n]
    assert {(r[0], r.date): r.forecast for r in trial(spark, small).collect()} == {k: pytest.approx(v) for k, v in rows.items() if k[0] in first}


def test_reconciled_levels_add_up(spark, small):
    rows = planning.forecast_reconciliation(spark, small).collect()
    sums = {level: defaultdict(float) for level in ("series", "category", "total")}
    for r in rows:
        sums[r.level][r.step] += r.forecast
    scale = sum(abs(r.forecast) for r in rows)
    assert sorted(sums["total"]) == list(range(1, 19))
    for step, total in sums["total"].items():
        assert sums["series"][step] == pytest.approx(total, abs=1e-6 * scale) and sums["category"][step] == pytest.approx(total, abs=1e-6 * scale)


def test_orders_cover_demand_with_less_than_a_case_left(spark, small):
    items = defaultdict(list)
    for r in planning.purchase_plan(spark, small).collect():
        items[r.item_number].append(r)
    assert items and all(len(rows) == 18 for rows in items.values())
    for rows in items.values():
        if rows[0].cases is not None:
            left = sum(r.cases * r.pack for r in rows) - sum(max(round(r.forecast, 3), 0) for r in rows)
            assert all(r.cases >= 0 for r in rows) and -1e-6 <= left < rows[0].pack


def test_accuracy_breakdowns_hold_the_same_stores(spark, small):
    totals = defaultdict(lambda: [0, 0.0, 0.0])
    for r in planning.store_type_accuracy(spark, small).collect():
        assert r.rmse >= r.mae - 1e-9 >= -1e-9
        totals[r.breakdown] = [a + b for a, b in zip(totals[r.breakdown], (r.store_count, r.actual_total, r.forecast_total))]
    stores = forecasts.backtest_store_forecasts(spark, small).agg(F.count("*"), F.sum("actual_total"), F.sum("forecast_total")).first()
    assert totals == {name: pytest.approx(list(stores)) for name in ("store_type", "county", "both")}


def test_origins_are_a_quarter_apart_and_end_before_the_test_weeks(spark, small):
    panel = panels.store_panel(spark, small)
    stores, weeks = panel.select("store_number").distinct().count(), panel.select("date").distinct().count()
    found = defaultdict(list)
    for r in model_search.rolling_origin_backtest(spark, small).collect():
        found[r.store_number].append(r.n_train)
        assert r.n_test == 18 and r.rmse >= r.mae - 1e-9 >= -1e-9
    assert len(found) == stores and all(sorted(n, reverse=True) == list(range(weeks - 18, 103, -13)) for n in found.values())


def test_differences_follow_the_measured_series(spark, small):
    for r in model_search.seasonal_strength(spark, small).collect():
        assert r.seasonal_strength is None or 0 <= r.seasonal_strength <= 1
        assert not r.seasonal_diff or r.n_weeks > 52
    rows = model_search.differencing_order(spark, small).collect()
    assert len(rows) == panels.store_panel(spark, small).select("store_number").distinct().count()
    for r in rows:
        assert r.diff_order in (0, 1, 2) and (r.diff_order > 0 or r.kpss_stat_differenced == r.kpss_stat)
