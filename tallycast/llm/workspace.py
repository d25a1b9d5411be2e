"""Intermediate tables for one operator run, written to shared storage to survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallycast.session import new_work_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Intermediate tables hold mostly hashes and ids, which do not benefit from dictionary encoding.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


class Workspace:
    """A new folder inside ``spark.checkpoint.dir`` that is removed when the ``with`` block ends.

    Whatever must outlive the block has to be checkpointed inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_work_folder(spark, "workspace")
        self._numbers = count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialise ``rows`` as a Parquet table that is deleted with the workspace."""
        path = f"{self._folder}/{next(self._numbers)}"
        return _write_and_read(rows, path, **NO_DICTIONARY_OPTIONS, **options)


def materialize_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` in shared storage. Unlike a checkpoint, this allows column pruning."""
    return _write_and_read(rows, new_work_folder(rows.sparkSession, purpose))


def _write_and_read(rows: DataFrame, path: str, **options: str) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes, since the table replaces them."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
