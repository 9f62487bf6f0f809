"""Date parsing and weekly calendar expressions.

Weeks start on Sunday. ``date_trunc('week', ...)`` starts weeks on Monday, so the week
start is computed from ``dayofweek`` (1 = Sunday ... 7 = Saturday) instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year sale dates: one or two digit month and day, four digit year, nothing else.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# ISO dates of the prepared panel: four digit year, two digit month and day, nothing else.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(c: str | Column) -> Column:
    """The date named by an ``M/D/YYYY`` text, or null for any other text or an impossible day."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def parse_iso_date(c: str | Column) -> Column:
    """The date named by a ``YYYY-MM-DD`` text, or null; date-typed input passes through."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def day_of_week(d: str | Column) -> Column:
    """1 for Sunday up to 7 for Saturday."""
    return F.dayofweek(_col(d))


def week_start(d: str | Column) -> Column:
    """The Sunday on or before a date; a Sunday maps to itself."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def calendar_parts(d: str | Column, names: tuple[str, str, str] = ("day", "month", "year")) -> dict[str, Column]:
    """Day of month, month and year of a date as integer columns, keyed by output name."""
    d = _col(d)
    return {names[0]: F.dayofmonth(d), names[1]: F.month(d), names[2]: F.year(d)}


def weekly_dates(start: Column, end: Column) -> Column:
    """Array of every 7th day from ``start`` to ``end``, both included when they are whole weeks apart."""
    return F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))
