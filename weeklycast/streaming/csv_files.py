"""Loading a folder of CSV drop files into one typed sales table, each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklycast.session import job_path, read_if_exists
from weeklycast.sources.csv_lines import SALES_COLUMNS, classify_lines
from weeklycast.streaming.invoices import run_to_end

SALES_FIELDS = [name for name, _ in SALES_COLUMNS]


def ingest_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's new files and return the whole table: ``file_name`` and the sales columns.

    ``folder`` is a path or URI with a header in each file's first line. The stream's checkpoint records the files
    loaded, by name. A batch writes folders of its own, so a batch repeated after a stop replaces what it wrote.
    Lines that can't be read are set aside; see :func:`set_aside_lines`.
    """
    base = job_path(spark, "sales_files", folder)
    # Files count as new however old they are.
    files = spark.readStream.options(lineSep="\n", fileNameOnly=True, maxFileAge="36500d").text(folder)
    files = files.select("_metadata.file_name", "_metadata.file_block_start", F.regexp_replace("value", "\r$", "").alias("line"))

    def load(batch: DataFrame, batch_id: int) -> None:
        path = lambda name: f"{base}/{name}/batch={batch_id}"
        batch.withColumn("place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path("text"))
        text = batch.sparkSession.read.parquet(path("text"))
        # A file's first line is the first one of the piece that begins at its first byte.
        first = text.where("file_block_start = 0").groupBy("file_name").agg(F.min("place").alias("first"))
        lines = text.join(first, "file_name").select("file_name", (F.col("place") - F.col("first") + 1).alias("line_no"), "line")
        judged = classify_lines(lines)
        judged.where("reason is null").select("file_name", *SALES_FIELDS).write.mode("overwrite").parquet(path("sales"))
        judged.where("reason is not null").select("file_name", "line", "reason").write.mode("overwrite").parquet(path("set_aside"))

    run_to_end(files, f"{base}/checkpoint", load)
    schema = ", ".join(["file_name string", *(f"{name} {kind}" for name, kind in SALES_COLUMNS)])
    stored = read_if_exists(spark, f"{base}/sales")
    return spark.createDataFrame([], schema) if stored is None else stored.drop("batch")


def set_aside_lines(spark: SparkSession, folder: str) -> DataFrame | None:
    """``file_name``, ``line`` and ``reason`` of the lines that loading the folder has set aside so far."""
    stored = read_if_exists(spark, f"{job_path(spark, 'sales_files', folder)}/set_aside")
    return None if stored is None else stored.drop("batch")
