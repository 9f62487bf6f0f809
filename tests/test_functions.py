import datetime as dt

from pyspark.sql import functions as F

from weeklycast.functions import exact_sum, gap_noise, parse_iso_date, parse_us_date, uniform_noise, week_start


def test_us_dates(spark):
    cases = {
        "7/5/2019": dt.date(2019, 7, 5), "07/05/2019": dt.date(2019, 7, 5), "2/29/2020": dt.date(2020, 2, 29),
        "2/29/2021": None, "02/30/2021": None, "03/04/21": None, "03/04/2021 12:00": None, "2021-03-04": None,
        "": None, "  ": None, "N/A": None, " 7/5/2019": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_us_date("s").alias("d"))
    assert {r["s"]: r["d"] for r in df.collect()} == cases


def test_iso_dates(spark):
    cases = {"2021-02-28": dt.date(2021, 2, 28), "2021-02-30": None, "2021-2-28": None, "NA": None,
             "07/04/2021": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_iso_date("s").alias("d"))
    assert {r["s"]: r["d"] for r in df.collect()} == cases


def test_week_start_is_previous_sunday(spark):
    days = [dt.date(2023, 12, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 6), dt.date(2024, 3, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", week_start("d").alias("w"))
    got = {r["d"]: r["w"] for r in df.collect()}
    assert got[dt.date(2023, 12, 30)] == dt.date(2023, 12, 24)
    assert got[dt.date(2023, 12, 31)] == dt.date(2023, 12, 31)
    assert got[dt.date(2024, 1, 6)] == dt.date(2023, 12, 31)
    assert got[dt.date(2024, 3, 1)] == dt.date(2024, 2, 25)


def test_noise_is_uniform_and_repeatable(spark):
    df = spark.range(20000).select(F.col("id").alias("k"), F.lit("2024-01-07").cast("date").alias("d"))
    a = df.select(uniform_noise(42, "k", "d").alias("r"))
    b = df.repartition(7).select(F.col("k"), uniform_noise(42, "k", "d").alias("r"))
    stats = a.agg(F.min("r"), F.max("r"), F.avg("r")).collect()[0]
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.01
    tenths = a.groupBy(F.floor(F.col("r") * 10)).count().collect()
    assert all(0.09 <= r["count"] / 20000 <= 0.11 for r in tenths)
    first = {r["k"]: r["r"] for r in df.select("k", uniform_noise(42, "k", "d").alias("r")).collect()}
    assert first == {r["k"]: r["r"] for r in b.collect()}
    g = spark.range(1).select(gap_noise(42).alias("g")).collect()[0]["g"]
    assert 0 <= g < 1


def test_hash_of_known_row(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 7))], "k bigint, d date")
    assert abs(df.select(uniform_noise(42, "k", "d")).collect()[0][0] - 0.25010154559277) < 1e-12


def test_exact_sum_is_order_free(spark):
    vals = [0.1, 0.2, 0.3, -0.6, 1e6 + 0.01, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert df.agg(exact_sum("x")).collect()[0][0] == 1000000.01
    assert spark.createDataFrame([(None,)], "x double").agg(exact_sum("x", zero_if_empty=True)).collect()[0][0] == 0.0


def _python_us_date(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    month, day, year = (int(p) for p in text.split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def test_us_dates_match_python_calendar_on_random_texts(spark):
    import random

    rng = random.Random(17)
    texts = []
    for _ in range(3000):
        month = rng.choice([rng.randint(0, 13), rng.randint(1, 12)])
        day = rng.choice([rng.randint(0, 32), rng.randint(28, 31)])
        year = rng.choice([rng.randint(1900, 2100), rng.randint(1, 99), 2000, 2100, 2024])
        width = rng.choice(["{m}/{d}/{y:04d}", "{m:02d}/{d:02d}/{y:04d}", "{m}/{d}/{y}", "{m}-{d}-{y:04d}",
                            " {m}/{d}/{y:04d}", "{m}/{d}/{y:04d}x"])
        texts.append(width.format(m=month, d=day, y=year))
    df = spark.createDataFrame([(t,) for t in texts], "s string").select("s", parse_us_date("s").alias("d"))
    got = {r["s"]: r["d"] for r in df.collect()}
    assert got == {t: _python_us_date(t) for t in texts}
    assert sum(v is not None for v in got.values()) > 500


def _python_iso_date(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(*(int(p) for p in text.split("-")))
    except ValueError:
        return None


def test_iso_dates_match_python_calendar_on_random_texts(spark):
    import random

    rng = random.Random(18)
    texts = []
    for _ in range(3000):
        y, m, d = rng.randint(1, 2200), rng.randint(0, 13), rng.randint(0, 32)
        texts.append(rng.choice(["{y:04d}-{m:02d}-{d:02d}", "{y}-{m}-{d}", "{y:04d}/{m:02d}/{d:02d}",
                                 "{y:04d}-{m:02d}-{d:02d} "]).format(y=y, m=m, d=d))
    df = spark.createDataFrame([(t,) for t in texts], "s string").select("s", parse_iso_date("s").alias("d"))
    got = {r["s"]: r["d"] for r in df.collect()}
    assert got == {t: _python_iso_date(t) for t in texts}
