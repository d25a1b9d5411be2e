"""Spark session setup, checkpointing and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
STEPS_PER_TABLE_CHECKPOINT = 6
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The tables compress to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. None of the settings is required."""
    conf = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("tallycast").config(map=conf).getOrCreate()


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and Spark's default is suited to narrow rows.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallycast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, giving the planner accurate size statistics."""
    path = new_work_folder(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_step(df: DataFrame, step: int) -> DataFrame:
    """Checkpoint the state of an iterative computation.

    A checkpoint keeps its plan's size estimate, and a join squares that estimate at every step
    until planning takes longer than execution. Periodically writing to Parquet resets it.
    """
    return (
        checkpoint(df)
        if (step + 1) % STEPS_PER_TABLE_CHECKPOINT
        else checkpoint_to_parquet(df)
    )
