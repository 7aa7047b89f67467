"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tallyspark", **conf: str) -> SparkSession:
    """Create or reuse a session with settings that suit the transaction jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time from measured sizes, and splits skewed join partitions.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    The setting is read from the session. Only a local session without the
    setting gets a fresh folder of its own; a cluster must name a shared one.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; a cluster job needs a shared folder for its outputs"
        )
    # The setting is a core configuration that a running session cannot
    # change, so a local session records its folder on the context instead.
    root = tempfile.mkdtemp(prefix="tallyspark-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "tallyspark", job, uuid.uuid4().hex)


@contextmanager
def small_reads(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Jobs that run inside this block read at most ``size`` of files in a task, or one file that can't be split.

    For steps that keep much more in memory than they read, such as one entry
    for each value of a compressed file.
    """
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage: later steps reread files that survive lost
    executors instead of computing the rows again.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
