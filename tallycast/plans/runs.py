"""Forecast run metadata and output tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size
from pyspark.sql.types import StructType

from tallycast.functions.periods import timestamp_ntz_literal
from tallycast.operators.intervals import explode_intervals
from tallycast.operators.outcomes import get_latest_run
from tallycast.sources.inputs import SCHEMAS
from tallycast.sources.tables import AppendTable

RUN_NAME_FORMAT = "%Y-%m-%d_%H%M%S"
RUN_ID_FORMAT = "%Y%m%d%H%M%S"
RUN_METADATA_COLUMNS = ("run_id", "start_time", "end_time")
LARGE_TABLE_CODEC = "zstd"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A run identified by its UTC start time. ``run_id`` defaults to that timestamp's digits.

    Passing the same run to a job again resumes it.
    """

    start_time: datetime = field(default_factory=utc_now)
    run_id: int | None = None

    def __post_init__(self) -> None:
        if self.run_id is None:
            object.__setattr__(
                self, "run_id", int(self.start_time.strftime(RUN_ID_FORMAT))
            )

    @classmethod
    def newest(cls, runs: DataFrame) -> Run | None:
        """Return the most recently started run in ``runs``, or None if there is none."""
        row = get_latest_run(runs)
        return cls(row.start_time, row.run_id) if row else None

    @property
    def name(self) -> str:
        return self.start_time.strftime(RUN_NAME_FORMAT)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the run metadata columns, with the current UTC time as ``end_time``."""
        return df.withColumns(
            {
                "run_id": lit(self.run_id).cast("bigint"),
                "start_time": timestamp_ntz_literal(self.start_time),
                "end_time": timestamp_ntz_literal(utc_now()),
            }
        )


class ForecastTable:
    """Forecasts written as nested paths and read back as flat rows.

    Paths must include run metadata and interval widths (see ``with_widths``). Labels are stored
    once per path, and each forecast once for all coverage levels. Interval bounds are computed on
    read as the forecast minus and plus the stored width. Parts stored as flat rows are read as is.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files = AppendTable(spark, folder, codec=LARGE_TABLE_CODEC)

    def parts(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the committed parts, optionally filtered by ``prefix``."""
        return self._files.parts(prefix)

    def append(self, part: str, paths: DataFrame) -> DataFrame:
        """Write ``paths`` as a part, unless it already exists, and return its rows."""
        self._files.append(part, paths)
        return self.read([part])

    def read(
        self, parts: Sequence[str] | None = None, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given parts (all by default) as one row per point and coverage level.

        If ``schema`` is given, only its columns are selected.
        """
        df = reduce(
            DataFrame.unionByName, map(self.unpack, self.as_stored(parts, schema))
        )
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return df if schema is None else df.select(*schema.names)

    def count_rows(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Count the rows per series that ``read`` would return, without exploding the paths."""

        def select_row_counts(part_df: DataFrame) -> DataFrame:
            is_nested = "points" in part_df.columns
            n_rows = (
                size("points.period") * size("widths.coverage") if is_nested else lit(1)
            )
            return part_df.select("series_id", n_rows.alias("count"))

        part_counts = map(select_row_counts, self.as_stored(parts, "series_id string"))
        total = F.sum("count").alias("count")
        return reduce(DataFrame.union, part_counts).groupBy("series_id").agg(total)

    def as_stored(
        self, parts: Sequence[str] | None = None, schema: StructType | str | None = None
    ) -> list[DataFrame]:
        """Return one DataFrame per part, in its storage layout.

        If there are no parts, the list holds a single empty DataFrame with ``schema``.
        """
        parts = self.parts() if parts is None else parts
        return [self._files.read([part]) for part in parts] or [
            self._files.read([], schema)
        ]

    @staticmethod
    def unpack(part_df: DataFrame) -> DataFrame:
        """Explode a nested part into flat rows. A flat part is returned unchanged."""
        if "points" not in part_df.columns:
            return part_df
        flat_df = explode_intervals(part_df)
        return flat_df.select(
            *flat_df.drop(*RUN_METADATA_COLUMNS).columns, *RUN_METADATA_COLUMNS
        )


class RunStore:
    """The append-only result tables under one folder. Part names are prefixed with the run name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.runs = AppendTable(spark, f"{folder}/runs")
        self.models = AppendTable(spark, f"{folder}/models", codec=LARGE_TABLE_CODEC)
        self.failures = AppendTable(spark, f"{folder}/failures")
        self.outcomes = AppendTable(spark, f"{folder}/outcomes")
        self.base_forecasts = ForecastTable(spark, f"{folder}/base_forecasts")
        self.published = AppendTable(
            spark, f"{folder}/published", codec=LARGE_TABLE_CODEC
        )
        self.reconciled = AppendTable(spark, f"{folder}/reconciled")

    def record_start(self, run: Run) -> None:
        """Append the run to the runs table with a null end time."""
        start_entry = self._entry(run).withColumn(
            "end_time", lit(None).cast("timestamp_ntz")
        )
        self.runs.append(f"{run.name}_started", start_entry)

    def record_end(self, run: Run, last_part: str) -> None:
        """Record that the run has attempted all of its series as of ``last_part``."""
        self.runs.append(f"{last_part}_ended", self._entry(run))

    def _entry(self, run: Run) -> DataFrame:
        return run.stamp(self.spark.range(1, numPartitions=1)).drop("id")

    def read_runs(self) -> DataFrame:
        """Return one row per run, with the schema of the ``forecast_runs`` input table."""
        entries = self.runs.read(schema=SCHEMAS["forecast_runs"])
        return entries.groupBy("run_id", "start_time").agg(
            F.max("end_time").alias("end_time")
        )

    def read_outcomes(self) -> DataFrame:
        """Return one row per attempt, with the ``series_outcomes`` schema plus ``n_stand_ins``."""
        return self.outcomes.read(
            schema=f"{SCHEMAS['series_outcomes']}, n_stand_ins bigint"
        )
