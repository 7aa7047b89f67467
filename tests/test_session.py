"""A local session without a checkpoint setting still gets a work folder."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from tallyspark.session import small_reads

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
from pyspark.sql import SparkSession
from tallyspark.session import checkpoint_root, run_folder

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = checkpoint_root(spark)
assert spark.sparkContext.getCheckpointDir() is not None
path = run_folder(spark, "probe")
spark.range(3).write.parquet(path)
assert spark.read.parquet(path).count() == 3
print("ok", root)
"""


def test_local_session_without_checkpoint_setting():
    # An empty configuration folder keeps any installed defaults out of the
    # child session.
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="tallyspark-conf-"))
    env["PYTHONPATH"] = os.pathsep.join([ROOT, env.get("PYTHONPATH", "")])
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300, cwd=ROOT
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "ok" in done.stdout


def test_small_reads_bound_what_a_task_reads(spark, scratch_dir):
    path = os.path.join(scratch_dir, "files")
    spark.range(0, 64, 1, 64).write.parquet(path)

    def tasks():
        return spark.read.parquet(path).rdd.getNumPartitions()

    before = tasks()
    with small_reads(spark, "1k"):
        assert tasks() == 64 > before
    assert tasks() == before
