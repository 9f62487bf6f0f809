"""Per-series helpers: forecast dates and future regressors.

Everything here is a column expression over one row per series (its last date), exploded
into ``horizon`` rows, so it runs in generated code and needs no per-series Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklycast.functions import calendar_parts, uniform_noise


def _check_horizon(horizon: int) -> None:
    if int(horizon) < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")


def future_dates(panel: DataFrame, key: str, horizon: int = 18, start_offset: int = 1,
                 date_col: str = "date") -> DataFrame:
    """``horizon`` weekly dates per series: step h is dated ``last + 7 * (h - 1 + start_offset)``.

    ``start_offset=1`` starts one week after the last observed week; ``start_offset=0``
    labels step 1 with the last observed week itself.
    """
    _check_horizon(horizon)
    last = panel.groupBy(key).agg(F.max(date_col).alias("__last"))
    steps = last.select(key, "__last", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("step"))
    return steps.select(
        key, F.col("step").cast("int").alias("step"),
        F.date_add("__last", (F.col("step") - 1 + F.lit(int(start_offset))) * 7).alias(date_col),
    )


def future_regressors(dates: DataFrame, key: str, seed: int = 42, date_col: str = "date",
                      noise_name: str = "random_number") -> DataFrame:
    """Calendar parts of each forecast date and fresh noise, in model order: day, month, year, noise.

    The noise is hashed from the seed, the key, the date and the tag ``future`` so it differs
    from the noise of observed weeks while staying repeatable.
    """
    return dates.select(
        "*", *[c.alias(n) for n, c in calendar_parts(date_col).items()],
        uniform_noise(seed, F.lit("future"), key, date_col).alias(noise_name),
    )
