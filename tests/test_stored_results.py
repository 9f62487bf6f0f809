"""Stored results stay trustworthy: keys come back exactly, earlier results stay readable, new lines count."""

import datetime as dt

from pyspark.sql import functions as F

from weeklycast.functions import exact_sum
from weeklycast.plans.forecasts import panel_content
from weeklycast.session import work_path
from weeklycast.sources.csv_lines import field_count, split_fields
from weeklycast.sources.panel_csv import write_headed_csv
from weeklycast.sources.store import replace_table
from weeklycast.sources.tables import publish_table


def test_csv_keeps_spaces_in_keys(spark, tmp_path):
    rows = [("S1-I2 ", 1.5), (" S1-I2", None), ("S1-I2", 2.0)]
    stored = write_headed_csv(spark.createDataFrame(rows, "unique_id string, forecast double"), str(tmp_path / "csv"))
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(rows, key=str)


def test_earlier_csv_results_stay_readable(spark, tmp_path):
    first = write_headed_csv(spark.range(3), str(tmp_path))
    assert (write_headed_csv(spark.range(5), str(tmp_path)).count(), first.count()) == (5, 3)


def test_publishing_replaces_a_name(spark, tmp_path):
    spark.range(4).write.saveAsTable("published_before", path=str(tmp_path / "old"))
    for rows in (spark.range(3), spark.range(5).withColumn("more", F.lit("x")), spark.range(2)):
        publish_table(rows, "published_before", str(tmp_path / "new"))
        assert sorted(map(tuple, spark.sql("SELECT * FROM published_before").collect())) == sorted(map(tuple, rows.collect()))


def test_earlier_results_stay_readable(spark):
    path = work_path(spark, "stored_results_test")
    first = replace_table(spark.range(3), path)
    replace_table(spark.range(5), path)
    assert first.count() == 3


def test_panel_content_follows_rows_not_order(spark):
    rows = spark.range(50).withColumn("x", F.col("id") * 0.5)
    assert panel_content(rows) == panel_content(rows.repartition(7).orderBy(F.desc("id")))
    assert panel_content(rows) != panel_content(rows.where("id <> 7"))


def test_money_sums_take_nan_and_fractions(spark):
    rows = spark.createDataFrame([(0.125,), (0.125,), (0.004,), (float("nan"),), (None,)], "v double")
    assert rows.agg(exact_sum("v")).first()[0] == 0.254


def test_fields_of_odd_lines(spark):
    lines = {'a,"b, ""c""",d': 3, 'a,5" pipe,3" pipe,d': 4, 'a,"cut, short, here': 2, "": 1, ",".join("x" * 70): 70}
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.n for r in rows.select("line", field_count(F.col("line")).alias("n")).collect()} == lines
    fields = {r.line: r.f for r in rows.select("line", split_fields(F.col("line")).alias("f")).collect()}
    assert fields['a,"b, ""c""",d'] == ["a", 'b, "c"', "d"] and len(fields[",".join("x" * 70)]) == 70
