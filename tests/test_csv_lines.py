"""Reading CSV drop files held as text lines; every line below is made up for the test."""

import pytest

from weeklycast.sources import csv_lines

HEADER = ("Invoice/Item Number,Date,Store Number,Store Name,City,Zip Code,County,Category,Category Name,"
          "Vendor Number,Vendor Name,Item Number,Item Description,Pack,Bottle Volume (ml),State Bottle Cost,"
          "State Bottle Retail,Bottles Sold,Sale (Dollars),Volume Sold (Liters)")
GOOD = "INV-1,07/02/2018,3817,Shop #1,TOWN,51045,CTY,1104480,Spiced Rum,211,Vend,253512,Rum,24,750,2.87,4.30,1,4.30,0.75"
QUOTED = ('INV-2,7/5/2019,10,"Shop, ""Main""",TOWN,,CTY,1,Cat,2,Vend,3,"Desc, with comma",6,375,1.5,2.25,-2,-4.50,'
          '0.75')
LINES = [
    (1, HEADER), (2, GOOD), (3, QUOTED), (4, ""), (5, HEADER), (6, "INV-3,07/02/2018,3817"),
    (7, GOOD + ",extra"), (8, GOOD.replace(",4.30,0.75", ",$4.30,0.75")), (9, GOOD.replace(",24,", ",2.5,")),
]


def _lines(spark):
    return spark.createDataFrame([("f1.csv", n, t) for n, t in LINES], "file_name string, line_no bigint, line string")


def test_reads_well_formed_lines(spark):
    rows = {r["line_no"]: r for r in csv_lines.read_sales_lines(_lines(spark)).collect()}
    assert sorted(rows) == [2, 3]
    q = rows[3]
    assert q["store_name"] == 'Shop, "Main"' and q["item_description"] == "Desc, with comma"
    assert q["zip_code"] is None and q["bottles_sold"] == -2 and q["sale_dollars"] == -4.5
    assert rows[2]["zip_code"] == "51045" and rows[2]["store_number"] == 3817


def test_quarantine_reasons_and_accounting(spark):
    bad = {r["line_no"]: r["reason"] for r in csv_lines.quarantined_lines(_lines(spark)).collect()}
    assert bad == {4: "empty", 5: "header", 6: "field_count", 7: "field_count", 8: "bad_number", 9: "bad_number"}
    ok = csv_lines.read_sales_lines(_lines(spark)).count()
    assert ok + len(bad) + 1 == len(LINES)


def test_files_with_their_own_headers(spark):
    names = HEADER.split(",")
    backwards, fields = ",".join(reversed(names)), GOOD.split(",")
    files = {"a.csv": [HEADER, GOOD, backwards], "b.csv": [backwards, ",".join(reversed(fields)), HEADER], "c.csv": [",".join(names[:3]), "INV-9,07/02/2018,7", GOOD]}
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)] + [("headless.csv", 2, GOOD)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    read = {r.file_name: r for r in csv_lines.read_sales_lines(lines).collect()}
    assert read["a.csv"][2:] == read["b.csv"][2:] and read["c.csv"].store_number == 7 and read["c.csv"].city is None and len(read) == 3
    # Another file's header is no header here, just a line whose numbers can't be read.
    bad = {(r.file_name, r.line_no): r.reason for r in csv_lines.quarantined_lines(lines).collect()}
    assert bad == {("a.csv", 3): "bad_number", ("b.csv", 3): "bad_number", ("c.csv", 3): "field_count", ("headless.csv", 2): "field_count"}


def test_header_names(spark):
    names = {r["position"]: r["column_name"] for r in csv_lines.header_names(_lines(spark)).collect()}
    assert names[1] == "invoice_item_number" and names[15] == "bottle_volume_ml" and names[19] == "sale_dollars"


def test_colliding_header_fails(spark):
    df = spark.createDataFrame([("f.csv", 1, "Sale Dollars,SALE (dollars)"), ("f.csv", 2, "1,2")],
                               "file_name string, line_no bigint, line string")
    with pytest.raises(Exception):
        csv_lines.header_names(df).collect()
