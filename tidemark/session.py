"""Spark session settings and the shared work folder.

Jobs that must cut lineage or stage a table write under the folder the cluster names in
``spark.checkpoint.dir``. A session that has none (a laptop, a test) gets one here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A session configured the way the jobs expect: UTC clock values, AQE on, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on (clock values kept as written)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only when none is set."""
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current and (current := spark.sparkContext.getCheckpointDir()):
        return current
    if not current:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
        spark.conf.set(CHECKPOINT_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "tidemark-work", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once as Parquet below the shared checkpoint folder and read from there.

    Like a checkpoint it ends the lineage, but the files are compressed, later passes read only the
    columns they need, and joins know how large the rows are. Nothing reads the shuffles of the write
    again, so their files go as soon as it ends: a job's disk holds one step's shuffles, not all of them.
    """
    spark = df.sparkSession
    path, before = work_dir(spark, "rows"), spark.conf.get(CLEANUP_KEY, None)
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_KEY)
        else:
            spark.conf.set(CLEANUP_KEY, before)
    return spark.read.schema(df.schema).parquet(path)
