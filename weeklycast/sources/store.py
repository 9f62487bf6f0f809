"""Writing job output as tables in the shared work folder.

Writing a result and reading it back cuts the lineage: later stages, retries after a lost
executor and other jobs start from the stored files instead of recomputing from the raw
lines. Each write makes a new folder, so earlier results stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet in a new folder under ``path`` and return the stored table."""
    path = f"{path}/{uuid.uuid4().hex}"
    writer = df.write
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
