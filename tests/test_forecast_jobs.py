import datetime as dt
import math

from conftest import tables
from pyspark.sql import functions as F

from weeklycast.operators.forecast import ModelSettings, forecast_series
from weeklycast.operators.series import future_dates, future_regressors
from weeklycast.plans import forecasts, model_search, panels, unit_demand


def test_store_forecast_laws(spark):
    folder = tables("sf0.001")
    fc = forecasts.forecast_store_sales(spark, folder).collect()
    panel = panels.store_panel(spark, folder)
    stores = {r[0] for r in panel.select("store_number").distinct().collect()}
    last = panel.agg(F.max("date")).collect()[0][0]
    per_store = {}
    for r in fc:
        per_store.setdefault(r["store_number"], []).append(r)
        assert math.isfinite(r["forecast"])
    assert set(per_store) == stores
    for rows in per_store.values():
        dates = sorted(r["date"] for r in rows)
        assert len(rows) == 18 and dates[0] == last and dates[-1] == last + dt.timedelta(weeks=17)


def _toy_panel(spark):
    # Two made-up weekly series: one constant, one with a repeating pattern.
    rows = []
    start = dt.date(2021, 1, 3)
    for w in range(120):
        d = start + dt.timedelta(weeks=w)
        rows.append(("flat", d, 7.0, d.day, d.month, d.year, 0.5))
        rows.append(("wavy", d, 50 + 10 * math.sin(w / 3) + (w % 5), d.day, d.month, d.year, (w * 37 % 100) / 100))
    return spark.createDataFrame(rows, "k string, date date, y double, day int, month int, year int, "
                                       "random_number double")


def test_constant_series_and_row_order(spark):
    panel = _toy_panel(spark)
    settings = ModelSettings(key="k", date="date", value="y")
    future = future_regressors(future_dates(panel, "k", horizon=6), "k")
    a = {(r["k"], r["date"]): r["forecast"] for r in forecast_series(panel, future, settings).collect()}
    shuffled = panel.orderBy(F.rand(3)).repartition(3)
    b = {(r["k"], r["date"]): r["forecast"] for r in forecast_series(shuffled, future, settings).collect()}
    assert a == b and len(a) == 12
    assert all(v == 7.0 for (k, _), v in a.items() if k == "flat")


def test_unit_forecast_and_models(spark):
    folder = tables("sf0.001")
    fc = forecasts.forecast_unit_demand(spark, folder, horizon=5).collect()
    n_series = unit_demand.unit_panel(spark, folder).select("unique_id").distinct().count()
    assert len(fc) == 5 * n_series and all(math.isfinite(r["forecast"]) for r in fc)
    models = forecasts.fit_auto_arima(spark, folder).collect()
    assert len(models) == n_series and all(r["sigma2"] >= 0 and len(r["regression"]) == 5 for r in models)


def test_backtest_errors_are_consistent(spark):
    for r in forecasts.backtest_store_forecasts(spark, tables("sf0.001")).collect():
        assert r["rmse"] >= r["mae"] - 1e-9 >= -1e-9 and r["n_train"] > 0


def test_order_scores_rank_one_per_store(spark):
    scores = model_search.arima_order_scores(spark, tables("sf0.001")).where("rank = 1").collect()
    stores = panels.store_panel(spark, tables("sf0.001")).select("store_number").distinct().count()
    assert len(scores) == stores


def test_best_model_forecasts_as_its_own_job(spark):
    folder = tables("sf0.001")
    rows = forecasts.forecast_best_model(spark, folder).collect()
    compared = {r.store_number: r for r in forecasts.backtest_model_comparison(spark, folder).collect()}
    assert len(rows) == 18 * len(compared)
    own = {"drift": forecasts.forecast_drift, "seasonal_naive": forecasts.forecast_seasonal_naive, "smoothed": forecasts.forecast_smoothed}
    own = {(name, r.store_number, r.date): r.forecast for name, job in own.items() for r in job(spark, folder).collect()}
    for r in rows:
        assert math.isfinite(r.forecast) and (r.model == "automatic" or math.isclose(r.forecast, own[r.model, r.store_number, r.date], rel_tol=1e-9, abs_tol=1e-6))
        errors = compared[r.store_number]
        assert r.mae <= min(x for x in (errors.mae_auto, errors.mae_drift, errors.mae_seasonal_naive) if x is not None) + 1e-6


def test_bias_covers_every_store_and_origin(spark):
    folder = tables("sf0.001")
    panel = panels.store_panel(spark, folder)
    stores, weeks = panel.select("store_number").distinct().count(), panel.select("date").distinct().count()
    found = model_search.forecast_bias_by_horizon(spark, folder).collect()
    assert sorted(r.step for r in found) == list(range(1, 19))
    assert {r.forecast_count for r in found} == {stores * len([b for b in range(18, weeks, 18) if weeks - b >= 104])}
    assert all(math.isclose(r.bias, (r.forecast_total - r.actual_total) / r.forecast_count, rel_tol=1e-9, abs_tol=1e-6) for r in found)


def test_approximate_quantiles_are_within_rank_error(spark):
    folder = tables("sf0.01")
    q = {r["store_number"]: r for r in panels.approx_weekly_sales_quantiles(spark, folder).collect()}
    series = {r["store_number"]: sorted(r["v"]) for r in panels.store_panel(spark, folder).groupBy("store_number")
              .agg(F.collect_list("total_sales").alias("v")).collect()}
    for s, values in series.items():
        n = len(values)
        for key, p in (("approx_median", 0.5), ("approx_p90", 0.9)):
            positions = [i + 1 for i, v in enumerate(values) if v == q[s][key]]
            assert positions and min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1


def test_model_comparison_against_brute_force(spark):
    folder = tables("sf0.001")
    got = {r["store_number"]: r for r in forecasts.backtest_model_comparison(spark, folder).collect()}
    backtest = {r["store_number"]: r for r in forecasts.backtest_store_forecasts(spark, folder).collect()}
    series = {r["store_number"]: [v for _, v in sorted(zip(r["d"], r["v"]))] for r in
              panels.store_panel(spark, folder).groupBy("store_number")
              .agg(F.collect_list("date").alias("d"), F.collect_list("total_sales").alias("v")).collect()}
    assert set(got) == set(backtest)
    for s, r in got.items():
        y = series[s]
        train, test = y[:-18], y[-18:]
        n = len(train)
        drift = [train[-1] + h * (train[-1] - train[0]) / (n - 1) for h in range(1, 19)]
        assert abs(r["mae_drift"] - sum(abs(a - b) for a, b in zip(drift, test)) / 18) < 1e-6
        if n >= 52:
            snaive = [train[n + h - 1 - 52] for h in range(1, 19)]
            assert abs(r["mae_seasonal_naive"] - sum(abs(a - b) for a, b in zip(snaive, test)) / 18) < 1e-6
        assert abs(r["mae_auto"] - backtest[s]["mae"]) < 1e-6
        assert r["best_model"] in ("auto_arima", "seasonal_naive", "drift")


def test_published_table_answers_sql(spark, tmp_path):
    from weeklycast.sources import publish_table

    publish_table(_toy_panel(spark), "toy_panel", str(tmp_path))
    assert spark.sql("SELECT count(DISTINCT k) FROM toy_panel").collect()[0][0] == 2


def test_forecast_resumes_without_refitting_committed_groups(spark):
    import tempfile

    from weeklycast.plans.forecasts import resumable_forecast

    panel = _toy_panel(spark)
    settings = ModelSettings(key="k", date="date", value="y")
    future = future_regressors(future_dates(panel, "k", horizon=3), "k")
    run_id = tempfile.mkdtemp(prefix="run-").rsplit("/", 1)[-1]
    full = {(r["k"], r["date"]): r["forecast"] for r in
            resumable_forecast(spark, "resume_test", run_id + "-a", panel, future, settings, groups=2).collect()}
    # A stopped run: one group committed with marker values, the CSV never written.
    from weeklycast.session import work_path

    base = work_path(spark, "resume_test", run_id + "-b")
    group_of = F.pmod(F.xxhash64("k"), F.lit(2))
    marker = (future.where(group_of == 0).select("k", "date", F.lit(-1.0).alias("forecast")))
    marker.write.mode("overwrite").parquet(f"{base}/fitted/group=0")
    resumed = {(r["k"], r["date"]): r["forecast"] for r in
               resumable_forecast(spark, "resume_test", run_id + "-b", panel, future, settings, groups=2).collect()}
    kept = {key for key, v in resumed.items() if v == -1.0}
    assert kept and set(resumed) == set(full)
    assert all(resumed[key] == full[key] for key in set(full) - kept)


def test_apply_per_series_passes_context_and_sorts(spark):
    import pandas as pd

    from weeklycast.operators.grouped import apply_per_series

    def summary(pdf, ctx):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "first": [float(pdf["y"].iloc[0])],
                             "scaled": [float(pdf["y"].sum()) * ctx["factor"]]})

    panel = _toy_panel(spark).orderBy(F.desc("date"))
    out = {r["k"]: r for r in apply_per_series(panel, "k", summary, "k string, first double, scaled double",
                                               order_by="date", context={"factor": 2.0}).collect()}
    assert out["flat"]["first"] == 7.0 and out["flat"]["scaled"] == 2.0 * 7.0 * 120
    assert out["wavy"]["first"] == 50.0


def test_very_short_series_forecast_their_mean(spark):
    # A made-up five-week series, too short for any model with regressors.
    rows = [("short", dt.date(2024, 1, 7) + dt.timedelta(weeks=w), float(v), 1, 1, 2024, 0.5)
            for w, v in enumerate([3, 5, 4, 6, 2])]
    panel = spark.createDataFrame(rows, "k string, date date, y double, day int, month int, year int, "
                                        "random_number double")
    settings = ModelSettings(key="k", date="date", value="y")
    future = future_regressors(future_dates(panel, "k", horizon=4), "k")
    got = [r["forecast"] for r in forecast_series(panel, future, settings).collect()]
    assert len(got) == 4 and all(abs(v - 4.0) < 1e-9 for v in got)
