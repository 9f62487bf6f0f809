"""Session helpers: a tuned local session for tests and the shared work folder for job output."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "weeklycast") -> SparkSession:
    """A session with the settings the jobs assume: UTC dates, adaptive execution, Arrow, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        # Remove checkpointed aggregates once no DataFrame refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a local-mode
    session without the setting gets a fresh folder of its own, since there the local disk
    is the shared disk.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running weeklycast jobs")
    root = tempfile.mkdtemp(prefix="weeklycast-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for job output under the shared checkpoint folder, ``<root>/weeklycast/<parts>``."""
    root = checkpoint_root(spark)
    return "/".join([root, "weeklycast", *parts])


def job_path(spark: SparkSession, name: str, source: str, *params: object) -> str:
    """Output path of job ``name`` over the tables at ``source`` with the given parameters.

    The path carries a short fingerprint of the source and parameters, so runs over
    different inputs never overwrite each other's stored tables.
    """
    import hashlib

    tag = hashlib.sha1("|".join(map(str, (source, *params))).encode()).hexdigest()[:16]
    return work_path(spark, name, tag)


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet"):
    """The table at ``path``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None
