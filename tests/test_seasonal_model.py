"""The seasonal model on made-up series with known answers."""

import datetime as dt

import numpy as np
import pytest

from weeklycast.operators import seasonal_model as model
from weeklycast.operators.forecast import ModelSettings, differences, fit_models, forecast_series

WEEKS, AHEAD = 260, 12
RANDOM = np.random.default_rng(3)


def autoregression(share, n=WEEKS):
    x = [0.0]
    for shock in RANDOM.normal(size=n - 1):
        x.append(share * x[-1] + shock)
    return np.array(x)


SERIES = {
    "noise": RANDOM.normal(size=WEEKS), "ar": 5 + autoregression(0.7), "walk": np.cumsum(RANDOM.normal(size=WEEKS)), "twice": np.cumsum(np.cumsum(RANDOM.normal(size=WEEKS))),
    "yearly": 20 * np.sin(np.arange(WEEKS) * 2 * np.pi / 52) + RANDOM.normal(size=WEEKS), "regressed": None, "constant": np.full(WEEKS, 3.25), "short": np.array([4.0, 6.0, 5.0]), "one": np.array([9.0]),
}


@pytest.fixture(scope="module")
def panel(spark):
    rows = []
    for key, y in SERIES.items():
        for t in range(WEEKS + AHEAD):
            day, x = dt.date(2018, 7, 1) + dt.timedelta(7 * t), float((t * 37) % 101)
            value = 2 + 0.5 * x if y is None else float(y[t]) if t < len(y) else None
            rows.append((key, day, value, day.day, day.month, day.year, x, t < (WEEKS if y is None else len(y))))
    return spark.createDataFrame(rows, "k string, date date, y double, day int, month int, year int, random_number double, past boolean").repartition(5).cache()


SETTINGS = ModelSettings("k", "date", "y")


def test_differences(panel):
    found = {r.k: (r.seasonal_d, r.d) for r in differences(panel.where("past"), SETTINGS).collect()}
    del found["regressed"]  # explained exactly, so only rounding is left
    assert found == {"noise": (0, 0), "ar": (0, 0), "walk": (0, 1), "twice": (0, 2), "yearly": (1, 0), "constant": (0, 0), "short": (0, 0), "one": (0, 0)}


def test_forecasts(panel):
    ahead = panel.where("not past").where(f"date >= date_add(date'2018-07-01', {7 * WEEKS})")
    found = {}
    for r in forecast_series(panel.where("past"), ahead, SETTINGS, errors=True).orderBy("date").collect():
        found.setdefault(r.k, []).append((r.forecast, r.forecast_error))
    assert all(len(x) == AHEAD and np.isfinite(x).all() and (np.diff([e for _, e in x]) >= -1e-12).all() for x in found.values())
    mean = {k: np.array(x)[:, 0] for k, x in found.items()}
    assert (mean["constant"] == 3.25).all() and mean["one"] == pytest.approx([9.0] * AHEAD)
    assert mean["regressed"] == pytest.approx([2 + 0.5 * ((t * 37) % 101) for t in range(WEEKS, WEEKS + AHEAD)], abs=1e-4)
    assert np.abs(mean["yearly"] - 20 * np.sin(np.arange(WEEKS, WEEKS + AHEAD) * 2 * np.pi / 52)).mean() < 3
    walk = np.array(found["walk"])[:, 1]
    assert 2 < walk[-1] / walk[0] < 6


def test_coefficients(panel):
    fits = {r.k: r for r in fit_models(panel.where("past"), SETTINGS).collect()}
    ar = fits["ar"].model
    assert np.corrcoef(SERIES["ar"][1:], SERIES["ar"][:-1])[0, 1] == pytest.approx(0.7, abs=0.15)
    assert ar.p + ar.q >= 1 and ar.sigma2 == pytest.approx(1, abs=0.25)


@pytest.mark.parametrize("coefficients, expected", [({}, True), ({1: 0.9}, True), ({1: 1.0}, False), ({1: -1.1}, False), ({1: 1.5, 2: -0.7}, True), ({52: 0.8}, True), ({52: 1.02}, False), ({1: 0.6, 52: 0.6}, False)])
def test_which_effects_die_out(coefficients, expected):
    assert model.dies_out(coefficients) == expected


def test_spreads_of_known_models():
    assert model.spreads({}, {}, {1: 1.0}, 4.0, 4) == pytest.approx(2 * np.sqrt([1, 2, 3, 4]))
    assert model.spreads({1: 0.5}, {}, {}, 4.0, 3) == pytest.approx(2 * np.sqrt([1, 1.25, 1.3125]))
    assert model.spreads({}, {1: 0.5}, {}, 4.0, 3) == pytest.approx(2 * np.sqrt([1, 1.25, 1.25]))


def test_errors_of_known_models():
    # A walk's errors add up; without any order the error stays the same.
    steps = np.arange(1, 5)
    w = np.array([1.0, -1.0] * 2)
    assert model.chosen(np.cumsum(w), w, 1, 0, 4, 4, 52)["spread"] == pytest.approx(np.sqrt(steps))
    assert model.chosen(w, w, 0, 0, 4, 4, 52)["spread"] == pytest.approx(np.ones(4))
    assert model.chosen(np.cumsum(w) + 7, w, 1, 0, 4, 4, 52)["errors"] == pytest.approx([7.0] * 4)
