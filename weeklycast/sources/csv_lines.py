"""Raw CSV drop files held as a table of text lines (file_name, line_no, line).

Each file's line 1 is its header. Data lines are split into fields by JVM-side regular
expressions (a comma outside double quotes separates fields; a quoted field drops its outer
quotes and reads a doubled quote as one quote), checked, typed and mapped to columns by the
normalized header names. Lines that cannot be read are set aside with the first reason
that applies: ``empty``, ``header``, ``field_count`` or ``bad_number``.

Each line is parsed once by Spark's CSV parser (``from_csv``), and its fields are picked by their
place in its own file's header; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of the sales drop files after name normalization, with their types, in header order.
SALES_COLUMNS = [
    ("invoice_item_number", "string"), ("date", "string"), ("store_number", "bigint"), ("store_name", "string"),
    ("city", "string"), ("zip_code", "string"), ("county", "string"), ("category", "bigint"),
    ("category_name", "string"), ("vendor_number", "bigint"), ("vendor_name", "string"), ("item_number", "bigint"),
    ("item_description", "string"), ("pack", "int"), ("bottle_volume_ml", "int"), ("state_bottle_cost", "double"),
    ("state_bottle_retail", "double"), ("bottles_sold", "int"), ("sale_dollars", "double"),
    ("volume_sold_liters", "double"),
]

INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A quoted field: a quote right after a comma or the start of the line, then any characters or doubled
# quotes up to a quote before the next comma, or to the end of a line cut short. Quotes elsewhere are text.
QUOTED_FIELD = r'(?<![^,])"(?:[^"]|"")*+(?:"(?=,|$)|$)'
# A comma with an even number of quotes after it, so outside quoted fields of a well-formed line.
OUTER_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
#: With more files than this, lines and headers are joined by a shuffle instead of sending the headers to all tasks.
SENT_HEADERS = 100_000
# Standard CSV quoting: a doubled quote inside a quoted field stands for one quote.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def split_fields(line: Column) -> Column:
    """All fields of a well-formed line by position: outer quotes removed, doubled quotes undone."""
    bare = lambda f: F.replace(F.regexp_replace(f, '^"(.*)"$', "$1"), F.lit('""'), F.lit('"'))
    return F.transform(F.split(line, OUTER_COMMA, -1), bare)


def field_count(line: Column) -> Column:
    """Number of fields: commas outside quoted fields, plus one."""
    bare = F.regexp_replace(line, QUOTED_FIELD, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def normalize_name(raw: Column) -> Column:
    """Lower-case, runs of characters other than a-z and 0-9 become one underscore, no edge underscores."""
    return F.regexp_replace(F.regexp_replace(F.lower(raw), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")


def header_names(lines: DataFrame) -> DataFrame:
    """One row per distinct (position, raw_name) of the files' header lines, with the normalized name.

    Fails when a header has two positions giving the same name, or a name that comes out empty.
    """
    headers = lines.where(F.col("line_no") == 1).select("line").distinct()
    names = split_fields(F.col("line"))
    fields = headers.select("line", F.posexplode(names).alias("pos", "raw_name"))
    named = fields.select("line", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                          normalize_name(F.col("raw_name")).alias("column_name"))
    per_header = named.groupBy("line").agg(
        (F.count_distinct("column_name") < F.count(F.lit(1))).alias("collide"),
        F.max((F.col("column_name") == "").cast("int")).alias("empty"),
    )
    bad = per_header.where(F.col("collide") | (F.col("empty") == 1)).agg(F.count(F.lit(1))).scalar()
    checked = F.when(bad > 0, F.raise_error(F.lit("CSV header has colliding or empty column names")))
    return named.select("position", "raw_name", F.coalesce(checked.cast("string"), F.col("column_name"))
                        .alias("column_name")).distinct()


def _layout(header: Column) -> Column:
    """What a file's header says: its ``text``, the number of ``fields``, and the ``places`` of the sales columns, 0 for missing ones."""
    names = F.when(header == "", F.array().cast("array<string>")).otherwise(F.transform(split_fields(header), normalize_name))
    places = lambda found: F.array(*(F.array_position(found, name).cast("int") for name, _ in SALES_COLUMNS))
    return F.struct(header.alias("text"), F.size(names).alias("fields"), places(names).alias("places"),
                    ((F.size(F.array_distinct(names)) < F.size(names)) | F.array_contains(names, "")).alias("bad"))


def _with_layout(lines: DataFrame) -> tuple[DataFrame, int]:
    """Data lines with the ``layout`` of their own file's header, and the most fields that any header has.

    If all files have the same header, it is put in as a constant; else each file's layout is joined to its lines.
    """
    headers = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(_layout(F.min("line")).alias("layout"))
    layout = F.col("layout")
    seen = headers.agg(F.min(layout["text"]).alias("low"), F.max(layout["text"]).alias("high"), F.max(layout["fields"]).alias("fields"),
                       F.max(layout["bad"]).alias("bad"), F.count(F.lit(1)).alias("files"), F.first(layout["places"]).alias("places")).first()
    if seen.bad:
        raise ValueError("a CSV header has colliding or empty column names")
    data = lines.where(F.col("line_no") != 1)
    if seen.low is not None and seen.low == seen.high:
        same = F.struct(F.lit(seen.low).alias("text"), F.lit(seen.fields).alias("fields"), F.lit(seen.places).alias("places"))
        return data.withColumn("layout", same), seen.fields
    return data.join(F.broadcast(headers) if seen.files <= SENT_HEADERS else headers, "file_name", "left"), seen.fields or 0


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their typed fields and the reason they are set aside (null when readable).

    A file without a first line has no columns, so none of its lines can be read.
    """
    data, most = _with_layout(lines)
    columns = [f"f{i}" for i in range(max(1, most))]
    # Each line is parsed once: the generator keeps the optimizer from copying the parse into every field reference.
    parsed = data.select("file_name", "line_no", "line", "layout", field_count(F.col("line")).alias("count"),
                         F.inline(F.array(F.from_csv("line", ", ".join(f"{c} string" for c in columns), _CSV_OPTIONS))))
    parsed = parsed.withColumn("parts", F.array(*columns))
    values = {}
    for i, (name, _) in enumerate(SALES_COLUMNS):
        value = F.get("parts", F.col("layout.places")[i] - 1)
        values[name] = F.when(value != "", value)
    numbers_ok = F.lit(True)
    for name, kind in SALES_COLUMNS:
        if kind != "string":
            pattern = INTEGER_PATTERN if kind in ("int", "bigint") else DECIMAL_PATTERN
            numbers_ok = numbers_ok & (values[name].isNull() | (values[name].rlike(pattern) & values[name].try_cast(kind).isNotNull()))
    reason = (
        F.when(F.col("line") == "", "empty")
        .when(F.col("line") == F.col("layout.text"), "header")
        .when(F.col("count") != F.coalesce("layout.fields", F.lit(0)), "field_count")
        .when(~numbers_ok, "bad_number")
    )
    return parsed.select("file_name", "line_no", "line", reason.alias("reason"),
                         *[values[name].try_cast(kind).alias(name) for name, kind in SALES_COLUMNS])


def read_sales_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of every well-formed data line: file_name, line_no and the sales columns."""
    ok = classify_lines(lines).where(F.col("reason").isNull())
    return ok.select("file_name", "line_no", *[n for n, _ in SALES_COLUMNS])


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines set aside by the reader: file_name, line_no, line and reason."""
    bad = classify_lines(lines).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "line", "reason")
