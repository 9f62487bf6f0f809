"""Exact sums of money columns.

Doubles summed in arbitrary order can differ in the last bits from run to run. Money is
summed in ten-thousandths as 64-bit integers instead, which is exact and independent of
partitioning, then divided back to units once at the end. NaN counts as missing.

Jobs that add up sums of several runs keep the whole numbers and divide last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money may have fractions of a cent: four decimal places count.
MONEY_SCALE = 10_000


def money_units(c: str | Column) -> Column:
    """A money value in whole ten-thousandths; null for NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), F.round(c * F.lit(MONEY_SCALE)).cast("bigint"))


def from_units(units: str | Column, zero_if_null: bool = False) -> Column:
    """Whole ten-thousandths as a double again."""
    money = (F.col(units) if isinstance(units, str) else units) / F.lit(float(MONEY_SCALE))
    return F.coalesce(money, F.lit(0.0)) if zero_if_null else money


def exact_sum(c: str | Column, zero_if_empty: bool = False) -> Column:
    """Sum of non-null values as double; null when all are null unless ``zero_if_empty``."""
    return from_units(F.sum(money_units(c)), zero_if_empty)
