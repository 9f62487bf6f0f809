"""Planning jobs on small hand-worked rows. All stores, items and figures are made up for the tests."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F


from weeklycast.plans import planning, sales_checks
from weeklycast.sources.csv_lines import SALES_COLUMNS
from weeklycast.streaming.csv_files import ingest_csv_folder, set_aside_lines

WEEKS = [dt.date(2024, 1, 7) + dt.timedelta(weeks=i) for i in range(20)]


def test_price_moves(spark):
    rows = [(1, "1/8/2024", 10.0), (1, "1/9/2024", 12.0), (1, "1/30/2024", 11.1), (1, "2/5/2024", 22.2), (1, "2/6/2024", float("nan")), (1, "2/30/2024", 1.0), (None, "2/5/2024", 5.0)]
    found = sales_checks.price_changes(spark.createDataFrame(rows, "item_number long, date string, state_bottle_retail double")).collect()
    assert [(r.date, r.price, r.previous_date, r.previous_price, r.change) for r in found] == [(dt.date(2024, 2, 4), 22.2, dt.date(2024, 1, 28), 11.1, 1.0)]


def test_unusual_weeks(spark):
    rows = [(None, d, 10.0 + i % 2) for i, d in enumerate(WEEKS)] + [(2, d, 7.0 if i else 900.0) for i, d in enumerate(WEEKS)]
    rows[9] = (None, WEEKS[9], -50.0)
    found = sales_checks.unusual_weeks(spark.createDataFrame(rows, "store_number long, date date, total_sales double")).collect()
    assert [(r.store_number, r.date, r.typical_sales, r.spread) for r in found] == [(None, WEEKS[9], 10.0, 1.0)]
    assert found[0].score == pytest.approx(-60 / 1.4826)


def test_left_over_bottles_serve_later_weeks(spark):
    demand = [(1, WEEKS[i], f) for i, f in enumerate([5.0, 6.5, -3.0, 0.6, 12.0])] + [(2, WEEKS[0], 1.0), (None, WEEKS[0], 1.0), (3, WEEKS[0], 1.0)]
    catalog = spark.createDataFrame([(1, 77, 6), (2, 78, 0), (None, 79, 6)], "item_number long, vendor_number long, pack int")
    found = planning.whole_cases(spark.createDataFrame(demand, "item_number long, date date, forecast double"), catalog)
    rows = {(r.item_number, r.date): (r.vendor_number, r.pack, r.cases) for r in found.collect()}
    assert [rows[1, WEEKS[i]][2] for i in range(5)] == [1, 1, 0, 1, 2]
    assert (rows[2, WEEKS[0]], rows[None, WEEKS[0]], rows[3, WEEKS[0]]) == ((78, 0, None), (None, None, None), (None, None, None))


def test_accuracy_groups_cover_all_stores(spark):
    stores = spark.createDataFrame([(1, 100.0, 90.0, 1.0, 2.0), (2, 50.0, 70.0, 3.0, 4.0), (None, -10.0, 0.0, 5.0, 5.0)], "store_number long, actual_total double, forecast_total double, mae double, rmse double")
    listed = spark.createDataFrame([(1, "bar", "North"), (2, "bar", None), (9, "shop", "South")], "store_number long, store_type string, county string")
    rows = {(r.breakdown, r.store_type, r.county): r for r in planning.accuracy_by_group(stores, listed, weeks=10).collect()}
    assert set(rows) == {("store_type", "bar", None), ("store_type", None, None), ("county", None, "North"), ("county", None, None), ("both", "bar", "North"), ("both", "bar", None), ("both", None, None)}
    bar = rows["store_type", "bar", None]
    assert (bar.store_count, bar.actual_total, bar.forecast_total, bar.mae) == (2, 150.0, 160.0, 2.0)
    assert bar.rmse == pytest.approx(math.sqrt(10)) and bar.error_share == pytest.approx(40 / 150)
    assert rows["store_type", None, None].error_share is None


def test_reconciled_forecasts_are_the_least_squares_ones(spark):
    base = {"a": 3.0, "b": 4.0, "c": -2.0, "C1": 10.0, "C": -1.0, "T": 6.0}
    series = spark.createDataFrame([("C1", "a", 1, 3.0), ("C1", "b", 1, 4.0), ("C", "c", 1, -2.0)], "category string, unique_id string, step int, base double")
    middle = spark.createDataFrame([("C1", 1, 10.0), ("C", 1, -1.0)], "category string, step int, base double")
    total = spark.createDataFrame([(1, 6.0)], "step int, base double")
    found = {r.unique_id or r.category or "T": r.forecast for r in planning.reconcile(series, middle, total).collect()}
    sums = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 1], [1, 1, 0], [0, 0, 1], [1, 1, 1]], float)
    expected = sums @ np.linalg.lstsq(sums, np.array(list(base.values())), rcond=None)[0]
    assert found == pytest.approx(dict(zip(base, expected)))


def test_intervals_widen(spark, small):
    rows = planning.forecast_intervals(spark, small, horizon=6).orderBy("store_number", "step").collect()
    assert rows and all(r.lower_95 <= r.lower_80 <= r.forecast <= r.upper_80 <= r.upper_95 for r in rows)
    for _, own in itertools.groupby(rows, lambda r: r.store_number):
        widths = [r.upper_95 - r.lower_95 for r in own]
        assert len(widths) == 6 and all(b >= a - 1e-6 for a, b in zip(widths, widths[1:]))


def test_stored_panel_of_units(spark, tmp_path):
    lines = ["unique_id,date,base_units,day,month,year,random_number"] + [f"S1-I1 ,{d},3.0,{d.day},{d.month},{d.year},NA" for d in WEEKS]
    (tmp_path / "panel.csv").write_text("\n".join(lines) + "\n")
    rows = planning.forecast_panel_csv(spark, str(tmp_path), horizon=2).orderBy("date").collect()
    assert [tuple(r) for r in rows] == [("S1-I1 ", WEEKS[-1] + dt.timedelta(weeks=i), 3.0) for i in (1, 2)]


def test_each_drop_file_is_loaded_once(spark, tmp_path):
    header = ",".join(name.replace("_", " ").title() for name, _ in SALES_COLUMNS)
    line = lambda no, pack=6: f'{no},1/2/2024,7,"Corner, Shop",Town,1,County,5,Kind,3,Vendor,9,Item,{pack},750,1.5,2.5,2,5.0,1.5'
    (tmp_path / "one.csv").write_text("\n".join([header, line("A"), line("A"), header, "cut,short"]) + "\n")
    first = ingest_csv_folder(spark, str(tmp_path))
    assert [(r.file_name, r.invoice_item_number, r.store_name, r.pack) for r in first.collect()] == [("one.csv", "A", "Corner, Shop", 6)] * 2
    (tmp_path / "two.csv").write_text("\r\n".join([header, line("B"), line("C", "six")]))
    for _ in range(2):
        found = ingest_csv_folder(spark, str(tmp_path))
        assert sorted(r.invoice_item_number for r in found.collect()) == ["A", "A", "B"]
    assert {(r.file_name, r.reason): r["count"] for r in set_aside_lines(spark, str(tmp_path)).groupBy("file_name", "reason").count().collect()} == {
        ("one.csv", "header"): 1, ("one.csv", "field_count"): 1, ("two.csv", "bad_number"): 1}
