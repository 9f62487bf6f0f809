"""Reading vector columns as whole numbers, so that scores and distances are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector: str, scale: int, multiple: int = 1) -> DataFrame:
    """Rows with a usable ``vector``, its components turned into ``floor(scale * x)`` as longs.

    Rows whose vector is null, empty or holds a null, NaN or infinite component are left out. Shorter vectors are
    filled up with zeros to the longest one's length, rounded up to a ``multiple``.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = rows.where(F.size(vector) > 0).where(usable)
    longest = rows.agg(F.max(F.size(vector))).first()[0] or 0
    width = -(-longest // multiple) * multiple
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return rows.withColumn(vector, F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector))))
