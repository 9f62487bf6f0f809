"""Regression with seasonal ARIMA errors for many series at once.

Spark works out each series' regression, seasonal strength, stationarity and differences from sums, windows and lags.
Rows of a series stay in their partition from the first shuffle on. What is left for Python is one small step per series:
choosing the orders and solving for the coefficients.

A value depends on the ``LAGS`` values and errors before it and on those one and two periods back. Errors are first
taken from a long autoregression, which makes every candidate a least-squares problem over one small matrix of
products. Seasonal and ordinary terms add up instead of multiplying.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS, SEASONS = 5, 2
LONG_LAGS = 10
#: Series whose seasonal strength is above this take a seasonal difference.
STRONG_SEASON = 0.1
#: Critical value of the stationarity test (KPSS, around a level) at 5%, and the most lags that it looks at.
KPSS_LIMIT, KPSS_LAGS = 0.463, 12
#: Roots of accepted models lie at least this far out; a yearly effect then loses 2% a year or more.
LEAST_ROOT = 1.0005
ORDERS = [(p, q, sp, sq) for p, q, sp, sq in product(range(LAGS + 1), range(LAGS + 1), range(SEASONS + 1), range(SEASONS + 1)) if p + q + sp + sq <= 5]

ORDER_SCHEMA = "p int, q int, seasonal_p int, seasonal_q int, constant boolean"
MODEL_SCHEMA = (f"{ORDER_SCHEMA}, ar array<double>, ma array<double>, seasonal_ar array<double>, seasonal_ma array<double>, level double, "
                "sigma2 double, aicc double, errors array<double>, spread array<double>")


def product_sums(values: list[Column]) -> Column:
    """Sums of products of each two values, in the order in which :func:`matrix_of` reads them."""
    return F.array(*(F.sum(a * b) for a, b in combinations_with_replacement(values, 2)))


def matrix_of(sums: np.ndarray) -> np.ndarray:
    size = int((np.sqrt(8 * len(sums) + 1) - 1) / 2)
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = sums
    return matrix + np.triu(matrix, 1).T


def solve(squares: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Least-squares coefficients of one problem or a stack of them; a trace of ridge makes values that repeat others share theirs."""
    own = np.diagonal(squares, axis1=-2, axis2=-1)
    scale = np.sqrt(np.where(own > 0, own, 1.0))
    even = squares / (scale[..., :, None] * scale[..., None, :]) + 1e-9 * np.eye(scale.shape[-1])
    return np.linalg.solve(even, (target / scale)[..., None])[..., 0] / scale


def regression(sums: str) -> Column:
    """Coefficients of all values but the last one, which they explain."""

    @F.pandas_udf("array<double>")
    def coefficients(sums: pd.Series) -> pd.Series:
        return sums.map(lambda s: solve((m := matrix_of(s))[:-1, :-1], m[:-1, -1]))

    return coefficients(sums)


def dies_out(coefficients: dict[int, float]) -> bool:
    """Whether the effects of a recursion with these coefficients by lag die out.

    They do if its polynomial has no root within the circle of ``LEAST_ROOT``, so if its values don't turn around zero on it.
    """
    line = np.zeros(4096)
    line[0] = 1
    for lag, value in coefficients.items():
        line[lag] = -value * LEAST_ROOT**lag
    around = np.fft.fft(line)
    return np.abs(around).min() > 0 and abs(np.angle(np.roll(around, -1) / around).sum()) < 1


def lagged(x: np.ndarray, lags: list[int]) -> np.ndarray:
    """A column for each lag, with zeros before the start."""
    return np.stack([np.concatenate([np.zeros(min(k, len(x))), x[: max(0, len(x) - k)]]) for k in lags], 1)


def products_and_errors(w: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Products of all columns that a model can use, and the errors of a long autoregression.

    Columns are the value, the near values and errors before it, those whole periods back, and a constant.
    """
    one = np.ones((len(w), 1))
    long = [*range(1, 1 + min(LONG_LAGS, len(w) // 5)), *[period] * (len(w) > 2 * period)]
    before = np.hstack([lagged(w, long), one]) if long else one
    errors = w - before @ solve(before.T @ before, before.T @ w)
    near, far = [*range(1, LAGS + 1)], [period * i for i in range(1, SEASONS + 1)]
    columns = np.hstack([w[:, None], lagged(w, near), lagged(errors, near), lagged(w, far), lagged(errors, far), one])
    return columns.T @ columns, errors


def scored(m: np.ndarray, n: int, differences: int, used: int, period: int) -> list[tuple]:
    """AICc, order, constant, coefficients and error variance of every candidate, best first.

    ``used`` counts the coefficients estimated before, by the regression.
    """
    found, by_size = [], {}
    for order, constant in product(ORDERS, (False, True)[: 2 if differences < 2 else 1]):
        p, q, sp, sq = order
        k = sum(order) + constant + used + 1
        if n - k < 2 or max(sp, sq) * period >= n:
            continue
        starts = (1, 1 + LAGS, 1 + 2 * LAGS, 1 + 2 * LAGS + SEASONS)
        columns = [s + i for s, size in zip(starts, order) for i in range(size)] + [len(m) - 1] * constant
        by_size.setdefault(len(columns), []).append((order, constant, k, columns))
    # Candidates with equally many coefficients are solved in one call.
    for size, alike in by_size.items():
        columns = np.array([c for *_, c in alike], int).reshape(len(alike), size)
        targets = m[columns, 0]
        solved = solve(m[columns[:, :, None], columns[:, None, :]], targets) if size else targets
        for (order, constant, k, _), values, target in zip(alike, solved, targets):
            variance = max((m[0, 0] - values @ target) / n, 1e-12 * m[0, 0] / n, 1e-300)
            found.append((float(n * np.log(variance) + 2 * k + 2 * k * (k + 1) / (n - k - 1)), order, constant, values, float(variance)))
    return sorted(found, key=lambda x: x[:3])


def by_lag(order: tuple, values: np.ndarray, period: int) -> tuple[dict[int, float], dict[int, float]]:
    """Coefficients of earlier values and of earlier errors by lag."""
    p, q, sp, sq = order
    ar, ma, sar, sma = np.split(values[: p + q + sp + sq], np.cumsum([p, q, sp]))
    lags = lambda near, far: {**{i + 1: v for i, v in enumerate(near)}, **{period * (i + 1): v for i, v in enumerate(far)}}
    return lags(ar, sar), lags(ma, sma)


def spreads(ar: dict[int, float], ma: dict[int, float], back: dict[int, float], variance: float, steps: int) -> np.ndarray:
    """Standard errors of forecasts, by how far each shock still reaches; ``back`` has the recursion that undoes differences."""
    effect, total = [], []
    for h in range(steps):
        effect.append((1.0 if h == 0 else ma.get(h, 0.0)) + sum(v * effect[h - lag] for lag, v in ar.items() if lag <= h))
        total.append(effect[h] + sum(v * total[h - lag] for lag, v in back.items() if lag <= h))
    return np.sqrt(variance * np.cumsum(np.square(total)))


def chosen(r: np.ndarray, w: np.ndarray, d: int, seasonal_d: int, steps: int, used: int, period: int) -> dict:
    """The best stable model of one series, its forecasts of the regression's errors and their standard errors.

    ``r`` has the errors so far, and ``w`` their differences.
    """
    products, errors = products_and_errors(w, period)
    none = (None, (0, 0, 0, 0), False, np.zeros(0), float(products[0, 0] / max(len(w), 1)))
    for score, order, constant, found, variance in [*scored(products, len(w), d + seasonal_d, used, period), none]:
        ar, ma = by_lag(order, found, period)
        if dies_out(ar) and dies_out({lag: -v for lag, v in ma.items()}):
            break
    level = found[-1] if constant else 0.0
    before = [0.0] * (SEASONS * period + LAGS)
    w, e, r = [*before, *w], [*before, *errors], list(r)
    # Taking differences is a recursion too: of the levels before, with these coefficients.
    undo = {0: 1.0}
    for lag in [1] * d + [period] * seasonal_d:
        undo = {k: undo.get(k, 0.0) - undo.get(k - lag, 0.0) for k in {*undo, *(k + lag for k in undo)}}
    back = {k: -v for k, v in undo.items() if k}
    for _ in range(steps):
        w.append(level + sum(v * w[-lag] for lag, v in ar.items()) + sum(v * e[-lag] for lag, v in ma.items()))
        e.append(0.0)
        r.append(w[-1] + sum(v * r[-lag] for lag, v in back.items()))
    spread = spreads(ar, ma, back, variance, steps)
    p, q, sp, sq = order
    ar, ma, sar, sma = np.split(found[: p + q + sp + sq], np.cumsum([p, q, sp]))
    return {"p": p, "q": q, "seasonal_p": sp, "seasonal_q": sq, "constant": constant, "ar": ar, "ma": ma, "seasonal_ar": sar, "seasonal_ma": sma,
            "level": level, "sigma2": variance, "aicc": score, "errors": r[len(r) - steps:], "spread": spread}


def _again(rows: DataFrame, key: str, columns: list[str], **found: Column) -> DataFrame:
    """One row per series with aggregates of it, and its own rows as ``rows``, to be unpacked again."""
    return rows.groupBy(key).agg(F.collect_list(F.struct("date", *columns)).alias("rows"), *(c.alias(name) for name, c in found.items()))


def residuals(history: DataFrame, key: str, value: str, regressors: tuple[str, ...]) -> DataFrame:
    """``key``, ``date``, ``r``, what a regression on the regressors leaves of the value, and its ``beta``, the last of which is the constant.

    A constant series leaves exact zeros.
    """
    rows = history.select(key, F.col("date"), F.col(value).cast("double").alias("y"), *(F.col(x).cast("double").alias(f"x{i}") for i, x in enumerate(regressors)))
    names = [f"x{i}" for i in range(len(regressors))]
    # Distances from the means make the sums of products accurate.
    own = Window.partitionBy(key)
    rows = rows.select(key, "date", *names, "y", *(F.avg(c).over(own).alias(f"mean_{c}") for c in [*names, "y"]))
    centred = [F.col(c) - F.col(f"mean_{c}") for c in [*names, "y"]]
    found = _again(rows, key, [*names, "y"], sums=product_sums(centred), means=F.array(*(F.first(f"mean_{c}") for c in names)),
                   mean=F.first("mean_y"), low=F.min("y"), high=F.max("y"))
    slopes = F.when(F.col("low") == F.col("high"), F.array_repeat(F.lit(0.0), len(names))).otherwise(regression("sums"))
    found = found.withColumn("slopes", slopes)
    at_means = F.aggregate(F.zip_with("slopes", "means", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    constant = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("mean") - at_means)
    rows = found.select(key, F.concat("slopes", F.array(constant)).alias("beta"), F.inline("rows"))
    return rows.select(key, "date", "beta", (F.col("y") - explained(names)).alias("r"))


def explained(regressors: list[str] | tuple[str, ...]) -> Column:
    """What ``beta`` makes of the regressors."""
    terms = [F.get("beta", F.lit(i)) * F.col(x) for i, x in enumerate(regressors)]
    return sum(terms, F.get("beta", F.lit(len(regressors))))


def stationarity(rows: DataFrame, key: str, columns: list[str], kept: list[str]) -> DataFrame:
    """One row per series with its ``rows`` and the KPSS statistic of each column as ``kpss_<column>``; null values don't count."""
    own, order = Window.partitionBy(key), Window.partitionBy(key).orderBy("date")
    rows = rows.select("*", *(( F.col(x) - F.avg(x).over(own)).alias(f"c_{x}") for x in columns))
    more = []
    for x in columns:
        more += [F.sum(f"c_{x}").over(order).alias(f"s_{x}"), *(F.lag(f"c_{x}", k).over(order).alias(f"l{k}_{x}") for k in range(1, KPSS_LAGS + 1))]
    rows, found = rows.select("*", *more), {}
    for x in columns:
        n = F.count(x)
        looked = F.floor(4 * F.pow(n / 100, F.lit(0.25)))
        own_squares = F.sum(F.col(f"c_{x}") * F.col(f"c_{x}"))
        near = sum(2 * F.greatest(F.lit(0.0), 1 - k / (looked + 1)) * F.coalesce(F.sum(F.col(f"c_{x}") * F.col(f"l{k}_{x}")), F.lit(0.0)) for k in range(1, KPSS_LAGS + 1))
        sums = F.sum(F.when(F.col(x).isNotNull(), F.col(f"s_{x}") * F.col(f"s_{x}")))
        found[f"kpss_{x}"] = F.when((n > 3) & (own_squares > 0), sums / n / F.greatest(own_squares + near, own_squares * 1e-9))
    return _again(rows, key, kept, **found)


def differenced(rows: DataFrame, key: str, period: int) -> DataFrame:
    """One row per series with ``n``, ``seasonal_strength``, ``seasonal_d``, ``d``, the statistics behind them, and its ``rows``.

    Rows keep ``r`` and get ``w``, the differenced values, null where a difference has no earlier value. The seasonal pattern
    is strong if it explains most of what remains after a centred yearly mean. Ordinary differences are taken
    until the rest passes as stationary, twice at most.
    """
    own, order = Window.partitionBy(key), Window.partitionBy(key).orderBy("date")
    half = period // 2
    mean = lambda a, b: F.avg("r").over(order.rowsBetween(a, b))
    nth = F.row_number().over(order)
    rows = rows.select("*", nth.alias("nth"), F.count(F.lit(1)).over(own).alias("n"), ((mean(-half, half - 1) + mean(1 - half, half)) / 2).alias("trend"))
    rest = F.when((F.col("nth") > half) & (F.col("nth") <= F.col("n") - half), F.col("r") - F.col("trend"))
    rows = rows.withColumn("rest", rest)
    rows = rows.withColumn("season", F.avg("rest").over(Window.partitionBy(key, F.col("nth") % period)))
    found = _again(rows, key, ["r"], n=F.count(F.lit(1)).cast("int"), beta=F.first("beta"),
                   all=F.var_pop("rest"), left=F.var_pop(F.col("rest") - F.col("season")))
    # A mean of few years follows chance as well, so what is left counts for more, as in a sample variance.
    years = F.col("n") / period - 1
    strength = F.when((years > 1) & (F.col("all") > 0), F.greatest(F.lit(0.0), 1 - F.col("left") / F.col("all") * years / (years - 1))).otherwise(0.0)
    found = found.withColumn("seasonal_strength", strength).withColumn("seasonal_d", (F.col("seasonal_strength") > STRONG_SEASON).cast("int"))
    rows = found.select(key, "n", "beta", "seasonal_strength", "seasonal_d", F.inline("rows"))

    rows = rows.withColumn("w0", F.when(F.col("seasonal_d") == 1, F.col("r") - F.lag("r", period).over(order)).otherwise(F.col("r")))
    rows = rows.withColumn("w1", F.col("w0") - F.lag("w0").over(order))
    rows = rows.withColumn("w2", F.col("w1") - F.lag("w1").over(order))
    same = ["n", "beta", "seasonal_strength", "seasonal_d"]
    found = stationarity(rows, key, ["w0", "w1", "w2"], [*same, "r", "w0", "w1", "w2"])
    passes = lambda x: F.coalesce(F.col(f"kpss_{x}") <= KPSS_LIMIT, F.lit(True))
    d = F.when(passes("w0"), 0).when(passes("w1"), 1).otherwise(2)
    found = found.withColumn("d", d).select("*", *(F.get("rows", F.lit(0))[c].alias(c) for c in same))
    w = lambda x: F.when(F.col("d") == 0, x["w0"]).when(F.col("d") == 1, x["w1"]).otherwise(x["w2"])
    return found.withColumn("rows", F.transform("rows", lambda x: F.struct(x["date"].alias("date"), x["r"].alias("r"), w(x).alias("w"))))


def _series(name: str) -> Column:
    """A column of the series' rows in order, without nulls."""
    return F.filter(F.transform(F.array_sort("rows"), lambda x: x[name]), lambda v: v.isNotNull())


def candidate_scores(found: DataFrame, key: str, regressors: int, period: int) -> DataFrame:
    """Order, ``sigma2`` and ``aicc`` of every candidate per series, from :func:`differenced`."""

    @F.pandas_udf(f"array<struct<{', '.join(c.replace(' ', ':') for c in ORDER_SCHEMA.split(', '))}, sigma2:double, aicc:double>>")
    def scores(w: pd.Series, d: pd.Series) -> pd.Series:
        row = lambda score, order, constant, _, variance: (*order, constant, variance, score)
        return pd.Series([[row(*x) for x in scored(products_and_errors(one, period)[0], len(one), differences, regressors, period)] for one, differences in zip(w, d)])

    return found.select(key, "d", "seasonal_d", F.inline(scores(_series("w"), F.col("d") + F.col("seasonal_d"))))


def fitted(found: DataFrame, steps: Column, regressors: int, period: int) -> DataFrame:
    """Adds each series' ``model``, the stable candidate with the smallest AICc, with its forecasts for ``steps`` weeks."""

    @F.pandas_udf(MODEL_SCHEMA)
    def fit(r: pd.Series, w: pd.Series, d: pd.Series, seasonal_d: pd.Series, h: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([chosen(*one, regressors, period) for one in zip(r, w, d, seasonal_d, h)], columns=[c.split()[0] for c in MODEL_SCHEMA.split(", ")])

    return found.withColumn("model", fit(_series("r"), _series("w"), "d", "seasonal_d", steps.cast("int")))
