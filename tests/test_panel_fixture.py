"""The store panel on a small hand-worked set of invoice rows (made up for the test)."""

import datetime as dt

from weeklycast.operators.aggregate import weekly_sales, with_sale_date
from weeklycast.operators.panel import complete_panel

ROWS = [
    (1, "12/30/2023", 10.0),   # Saturday belongs to the previous Sunday
    (1, "12/31/2023", 20.0),   # Sunday starts a week
    (1, "12/31/2023", 5.0),    # two rows on one day
    (1, "01/06/2024", 7.5),    # week spans the new year
    (1, "01/15/2024", 40.0),   # follows a gap week
    (1, "junk", 1000.0),       # dropped, store kept
    (2, "01/08/2024", None),   # all-null week; late starter
    (2, "01/20/2024", -3.0),   # negative amount still counts as active
    (3, "12/18/2023", 99.0),   # inactive store must not extend the calendar
    (3, "01/13/2024", 1.0),    # misses the latest week by one day
    (4, "02/30/2024", 50.0),   # impossible date
]

EXPECTED = {
    (1, dt.date(2023, 12, 24)): 10.0, (1, dt.date(2023, 12, 31)): 32.5, (1, dt.date(2024, 1, 7)): 0.0,
    (1, dt.date(2024, 1, 14)): 40.0, (2, dt.date(2023, 12, 24)): 0.0, (2, dt.date(2023, 12, 31)): 0.0,
    (2, dt.date(2024, 1, 7)): 0.0, (2, dt.date(2024, 1, 14)): -3.0,
}


def _panel(spark, rows):
    df = spark.createDataFrame(rows, "store_number bigint, date string, sale_dollars double")
    return complete_panel(weekly_sales(with_sale_date(df)), "store_number", "total_sales").collect()


def test_hand_worked_panel(spark):
    got = _panel(spark, ROWS)
    assert {(r["store_number"], r["date"]): r["total_sales"] for r in got} == EXPECTED
    for r in got:
        assert (r["day"], r["month"], r["year"]) == (r["date"].day, r["date"].month, r["date"].year)
    shared = {r["random_number"] for r in got if (r["store_number"], r["date"]) in
              {(1, dt.date(2024, 1, 7)), (2, dt.date(2023, 12, 24)), (2, dt.date(2023, 12, 31))}}
    assert len(shared) == 1
    own = [r["random_number"] for r in got if (r["store_number"], r["date"]) == (2, dt.date(2024, 1, 7))]
    assert own[0] not in shared


def test_null_store_is_a_series(spark):
    got = _panel(spark, ROWS + [(None, "01/16/2024", 8.0)])
    assert len(got) == 12
    nulls = sorted((r["date"], r["total_sales"]) for r in got if r["store_number"] is None)
    assert [v for _, v in nulls] == [0.0, 0.0, 0.0, 8.0]


def test_only_bad_dates_gives_empty_panel(spark):
    assert _panel(spark, [(1, "junk", 1.0), (2, "02/30/2024", 2.0)]) == []


def test_row_order_and_partitioning_do_not_matter(spark):
    a = _panel(spark, ROWS)
    df = spark.createDataFrame(list(reversed(ROWS)), "store_number bigint, date string, sale_dollars double")
    b = complete_panel(weekly_sales(with_sale_date(df.repartition(5))), "store_number", "total_sales").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_category_key_ignores_case_and_surrounding_space(spark):
    from weeklycast.plans.panels import category_key

    # Made-up category spellings, one with a no-break space.
    names = ["Añejo Tequila", "AÑEJO TEQUILA ", "\u00a0añejo tequila\t", None]
    df = spark.createDataFrame([(n,) for n in names], "category_name string")
    got = [r[0] for r in df.select(category_key()).collect()]
    assert got == ["AÑEJO TEQUILA"] * 3 + [None]
