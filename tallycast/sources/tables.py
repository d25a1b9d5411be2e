"""Parquet result tables with atomic, idempotent writes.

Each write goes to its own directory and is committed only once Spark writes the ``_SUCCESS``
marker. Files are never renamed, overwritten or deleted, so this also works on object stores.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallycast.relational import get_latest_per_key
from tallycast.session import checkpoint
from tallycast.sources.inputs import escape_glob

RowFilter = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table of named partitions, stored as ``<folder>/<label>=<name>/write=<id>``.

    Any Parquet reader can load it as a regular partitioned table. ``codec`` overrides the
    session's compression codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        label: str = "run",
        codec: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.label = label
        self.codec = codec
        self._locations: dict[str, str] = {}

    def parts(self, prefix: str = "") -> list[str]:
        """Return the sorted names of committed partitions, optionally filtered by ``prefix``."""
        pattern = (
            escape_glob(f"{self.folder}/{self.label}={prefix}") + "*/write=*/_SUCCESS"
        )
        marker_glob = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        fs = marker_glob.getFileSystem(self.spark._jsc.hadoopConfiguration())
        paths = (
            status.getPath().getParent().toString()
            for status in fs.globStatus(marker_glob)
        )
        locations = {path.split("/")[-2].partition("=")[2]: path for path in paths}
        self._locations |= locations
        return sorted(locations)

    def has(self, partition: str) -> bool:
        return partition in self._locations or partition in self.parts(partition)

    def append(self, partition: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a partition unless it already exists, and return the stored partition."""
        if not self.has(partition):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            location = f"{self.folder}/{self.label}={partition}/write={uuid.uuid4()}"
            writer.parquet(location, compression=self.codec)
        return self.read([partition], df.schema)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append rows whose non-null keys are not yet in the table, and return the full table."""
        if partitions := self.parts():
            existing_keys = self.read(partitions, df.select(*keys).schema).distinct()
            df = checkpoint(
                df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
            )
        if not (partitions and df.isEmpty()):
            self.append_next(df)
        return self.read(schema=df.schema)

    def append_next(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next sequentially numbered partition."""
        return self.append(f"{len(self.parts()):08d}", df)

    def read(
        self,
        partitions: Sequence[str] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the given partitions, or all of them by default.

        If there are no partitions, ``schema`` is required and the result is empty.
        """
        partitions = self.parts() if partitions is None else partitions
        if missing := [
            partition for partition in partitions if not self.has(partition)
        ]:
            raise FileNotFoundError(f"{self.folder} has no part {', '.join(missing)}")
        locations = [self._locations[partition] for partition in partitions]
        if not locations:
            if schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.folder}")
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*map(escape_glob, locations))


class _Version(NamedTuple):
    """A version that supersedes all versions from ``since`` on; ``depth`` counts compactions."""

    number: int
    since: int
    depth: int

    @property
    def name(self) -> str:
        return f"{self.number:08d}_{self.since:08d}_{self.depth}"


class KeyedTable:
    """A merge-on-read table with one row per key, supporting overwrites and upserts.

    Each upsert writes only its own rows as a new version. Reads deduplicate by key, keeping the
    row with the highest ``precedence`` values and breaking ties by latest write. Every
    ``merge_every`` versions of the same depth are compacted into one, which limits read
    amplification without rewriting the whole table every few batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        merge_every: int = 8,
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self.precedence = precedence
        self.merge_every = merge_every
        self._files = AppendTable(spark, folder, label="version")
        self._live: list[_Version] = []

    def read(self, key_filter: RowFilter = lambda df: df) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``key_filter`` is applied before versions are merged, so excluded keys are not shuffled.
        """
        return self._merge(self._live_versions(), key_filter)

    def is_blank(self) -> bool:
        """Return whether the table has never been written to."""
        return not self._live_versions()

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, since=0)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Idempotently upsert rows with unique keys and return them as stored."""
        written_df = self._write(df)
        while True:
            latest = self._live_versions()[-self.merge_every :]
            if [version.depth for version in latest] != [
                latest[0].depth
            ] * self.merge_every:
                return written_df
            self._write(self._merge(latest), latest[0].since, latest[0].depth + 1)

    def _write(
        self, df: DataFrame, since: int | None = None, depth: int = 0
    ) -> DataFrame:
        number = max(
            (version.number + 1 for version in self._live_versions()), default=0
        )
        version = _Version(number, number if since is None else since, depth)
        return self._files.append(version.name, df.select(*self.schema.names))

    def _live_versions(self) -> list[_Version]:
        """Return the versions that have not been superseded, oldest first."""
        # After the first listing, look up only the next version number instead of the full history.
        while newer := self._files.parts(
            f"{self._live[-1].number + 1:08d}_" if self._live else ""
        ):
            for name in newer:
                version = _Version(*map(int, name.split("_")))
                self._live = [
                    *(old for old in self._live if old.number < version.since),
                    version,
                ]
        return self._live

    def _merge(
        self, versions: Sequence[_Version], key_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        if len(versions) <= 1:
            df = self._files.read([version.name for version in versions], self.schema)
            return key_filter(df).select(*self.schema.names)
        version_dfs = (
            self._files.read([version.name], self.schema).withColumn(
                "_n", lit(version.number)
            )
            for version in versions
        )
        df = key_filter(reduce(DataFrame.union, version_dfs))
        return get_latest_per_key(df, self.keys, [*self.precedence, "_n"]).select(
            *self.schema.names
        )
