"""Running a table-to-table function once per series across the cluster.

This is the grouped apply the forecast jobs use: rows are hash-partitioned by key into a
fixed number of partitions (so many small series spread over all tasks instead of being
coalesced into a few), each key's rows arrive in one pandas DataFrame sorted by date, and
the function's outputs are stacked. Parameters reach every call through a copy of the context
held in the function's closure; Spark ships it with the task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import weeklycast


def ship_package() -> None:
    """Send this package's functions to Python workers by value, so workers need no install."""
    cloudpickle.register_pickle_by_value(weeklycast)


def partition_by_series(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by key; one exchange that the following grouped apply reuses."""
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, key)


def apply_per_series(df: DataFrame, key: str, fn: Callable[..., pd.DataFrame], schema: str,
                     order_by: str | None = None, context: Mapping[str, Any] | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Run ``fn(pdf)`` (or ``fn(pdf, context)``) once per key and stack the outputs.

    ``order_by`` sorts each group before the call, since grouped rows arrive in no fixed order.
    The output must match ``schema``; include the key in it to keep track of the series.
    """
    ship_package()
    frozen = dict(context) if context is not None else None

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if order_by is not None:
            pdf = pdf.sort_values(order_by, kind="mergesort").reset_index(drop=True)
        return fn(pdf) if frozen is None else fn(pdf, frozen)

    return partition_by_series(df, key, partitions).groupBy(key).applyInPandas(run, schema)
