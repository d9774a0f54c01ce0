"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skylag.filesystem import Folder
from skylag.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    The setting is optional only in local mode, which falls back to a temporary directory
    that is removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skylag-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write to Parquet so that Spark gets accurate size statistics.

    A checkpoint inherits the size estimate of its plan. In a loop of self-joins that estimate is
    squared on every iteration, until computing it takes longer than the job.
    """
    return _write_and_reload(df, make_scratch_path(df.sparkSession, "rows"))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def iterate_until_converged(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], unconverged_expr: str
) -> DataFrame:
    """Apply `step` until no row matches the SQL predicate `unconverged_expr`.

    Each iteration's output is written to shared storage and deleted once the next iteration completes.
    """
    scratch_dir = Folder(df.sparkSession, make_scratch_path(df.sparkSession, "passes"))
    iteration = 0
    df = _write_and_reload(df, scratch_dir.path_of("0"))
    while not df.filter(unconverged_expr).isEmpty():
        df = _write_and_reload(step(df), scratch_dir.path_of(str(iteration + 1)))
        scratch_dir.remove(str(iteration))
        iteration += 1
    return df
