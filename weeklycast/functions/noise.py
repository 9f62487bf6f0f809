"""Repeatable uniform noise regressor.

The value depends only on the seed and the row's key and date, never on partitioning,
row order or the number of workers, unlike ``rand(seed)``. It is the first 32 bits of the
MD5 of ``seed|key|date`` divided by 2^32, so it lies in [0, 1). Filled (gap) rows share one
value, the hash of ``seed|gap``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def _hash_unit(text: Column) -> Column:
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(_TWO_POW_32)


def uniform_noise(seed: int, *cols: str | Column) -> Column:
    """A value in [0, 1) from the seed and the given columns (each cast to text; nulls skipped)."""
    parts = [F.lit(str(seed))] + [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return _hash_unit(F.concat_ws("|", *parts))


def gap_noise(seed: int) -> Column:
    """The one value in [0, 1) shared by every filled row."""
    return _hash_unit(F.concat_ws("|", F.lit(str(seed)), F.lit("gap")))
