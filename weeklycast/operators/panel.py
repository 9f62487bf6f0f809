"""Gap-free weekly panels.

A panel has one row per active series and calendar week. A series is active when it has
a row in the latest week W of the whole table (whatever the amount, even if that week is
partial). The calendar runs from the earliest week of any active series to W, so late
starters get leading zero weeks. Weeks without a row get value 0 and all share one noise
value.

Plan shape: the weekly aggregate is computed once (partial aggregation before its shuffle);
W and the calendar start are scalar subqueries that Spark evaluates once and inlines; the
grid is generated per active key with ``explode(sequence(...))`` (no join, no pairs), and
the observed weeks are joined to it on (key, date). A null key is a series of its own and
matches only itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklycast.functions import calendar_parts, gap_noise, uniform_noise
from weeklycast.functions.dates import weekly_dates


def latest_week(weekly: DataFrame, week: str = "week_start") -> Column:
    """W, the latest week of the table, as a scalar subquery column."""
    return weekly.agg(F.max(week)).scalar()


def latest_period_rows(weekly: DataFrame, week: str = "week_start") -> DataFrame:
    """Rows of the latest week: which keys count as active."""
    return weekly.where(F.col(week) == latest_week(weekly, week))


def _null_safe_semi(left: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    k = keys.select(F.col(key).alias("__k"))
    return left.join(k, F.col(key).eqNullSafe(F.col("__k")), how)


def keep_active_series(weekly: DataFrame, key: str, week: str = "week_start") -> DataFrame:
    """All weekly rows of keys that have a row in the latest week (null key matches itself)."""
    active = latest_period_rows(weekly, week).select(key)
    return _null_safe_semi(weekly, active, key, "left_semi")


def series_week_grid(weekly: DataFrame, key: str, week: str = "week_start", date_name: str = "date") -> DataFrame:
    """Every active key crossed with every calendar week, generated per key."""
    active_rows = keep_active_series(weekly, key, week)
    last = active_rows.agg(F.max(week)).scalar()
    first = active_rows.agg(F.min(week)).scalar()
    active = latest_period_rows(weekly, week).select(key)
    return active.select(key, F.explode(weekly_dates(first, last)).alias(date_name))


def materialize(weekly: DataFrame) -> DataFrame:
    """Store the weekly aggregate once in the shared checkpoint folder and cut its lineage.

    The panel reads the aggregate four times (latest week, calendar start, active keys and
    observed values); without this each read would rescan and re-aggregate the raw lines.
    The aggregate has one row per key and week, so it is small next to the lines.
    """
    from weeklycast.session import checkpoint_root

    checkpoint_root(weekly.sparkSession)
    return weekly.checkpoint(eager=True)


def complete_panel(weekly: DataFrame, key: str, value: str = "total_sales", week: str = "week_start",
                   date_name: str = "date", seed: int = 42,
                   noise_name: str = "random_number",
                   calendar_names: tuple[str, str, str] = ("day", "month", "year"),
                   stored: bool = True) -> DataFrame:
    """The gap-free panel: key, date, value, day, month, year, noise.

    ``weekly`` holds one row per key and week with the observed value; with ``stored`` it is
    checkpointed first so the raw input is scanned once.
    """
    if stored:
        weekly = materialize(weekly)
    grid = series_week_grid(weekly, key, week, date_name)
    obs = weekly.select(
        F.col(key).alias("__k"), F.col(week).alias("__d"), F.col(value).alias("__v"),
    )
    joined = grid.join(obs, F.col(key).eqNullSafe(F.col("__k")) & (F.col(date_name) == F.col("__d")), "left")
    observed = F.col("__d").isNotNull()
    return joined.select(
        F.col(key),
        F.col(date_name),
        F.coalesce(F.col("__v"), F.lit(0.0)).cast("double").alias(value),
        *[c.alias(n) for n, c in calendar_parts(F.col(date_name), calendar_names).items()],
        F.when(observed, uniform_noise(seed, F.col(key), F.col(date_name))).otherwise(gap_noise(seed)).alias(
            noise_name
        ),
    )
