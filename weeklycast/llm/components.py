"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any path.

    ``links`` has two long columns, ``a`` and ``b``, in any order and with repeats. Each step takes the
    smallest label among the neighbours and then the label of that label, so long chains shorten
    quickly. Only the number of changed labels reaches the driver. No links give no rows.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("component")
    )
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        jump = lower.select(F.col("node").alias("next"), F.col("next").alias("far"))
        labels = lower.join(jump, "next").select("node", "old", F.least("next", "far").alias("component")).checkpoint()
        changed = labels.where("component <> old").limit(1).count()
        labels = labels.drop("old")
        if not changed:
            return labels
