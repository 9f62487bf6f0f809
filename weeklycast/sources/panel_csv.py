"""Headed CSV folders: the hand-off format between the preparation and forecast jobs and to other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklycast.sources.store import replace_table

# ISO dates. Spark trims text fields unless told not to, and keys have to come back as they are.
OPTIONS = {"header": True, "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_headed_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a headed CSV folder at ``path``/csv: empty text for nulls, no row-name column, replacing earlier output.

    Returns the rows as read back from it. They are stored beside it, so they stay readable when the next run
    replaces the CSV files.
    """
    df.write.mode("overwrite").options(**OPTIONS).csv(f"{path}/csv")
    return replace_table(df.sparkSession.read.schema(df.schema).options(**OPTIONS).csv(f"{path}/csv"), f"{path}/rows")


def read_panel_csv(spark: SparkSession, path: str, text_columns: tuple[str, ...] = ("date",),
                   cache: bool = True) -> DataFrame:
    """Read a prepared panel CSV with header, ``NA`` as missing and inferred types, cached for later jobs.

    Columns in ``text_columns`` are kept as text even when every value happens to be a date.
    """
    df = (spark.read.option("header", True).option("inferSchema", True).option("nullValue", "NA")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    df = df.select(*[F.col(c).cast("string").alias(c) if c in text_columns else F.col(c) for c in df.columns])
    return df.cache() if cache else df
