"""DuckDB SQL fragments shared by the reference queries that test the jobs.

They restate the jobs' rules in plain SQL over the source tables (registered as views
under their table names): a valid sale date, the Sunday week start and the noise hash.
"""

# The parsed month/day/year sale date of invoice_lines, null when invalid.
US_DATE_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(date, '%m/%d/%Y')::DATE END"
)

# The parsed ISO date of unit_demand, null when invalid.
ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(date, '%Y-%m-%d')::DATE END"
)


def week_start_sql(d: str) -> str:
    """The Sunday on or before date expression ``d`` (DuckDB counts Sunday as day 0)."""
    return f"CAST({d} - CAST(dayofweek({d}) AS INTEGER) AS DATE)"


def noise_sql(seed: int, *parts: str) -> str:
    """The noise value of the given key and date expressions (nulls skipped, as concat_ws does)."""
    text = ", ".join([f"'{seed}'"] + [f"CAST({p} AS VARCHAR)" for p in parts])
    return f"(('0x' || substr(md5(concat_ws('|', {text})), 1, 8))::BIGINT / 4294967296.0)"


def money_sum_sql(x: str) -> str:
    """Exact sum in whole ten-thousandths, as the jobs compute it."""
    return f"(sum(CAST(round({x} * 10000) AS BIGINT)) / 10000.0)"
