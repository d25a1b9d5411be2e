"""Apply user-defined Python functions to each series or group across the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.relational import pack


@dataclass
class SeriesContext:
    """Per-series input to a step. ``results`` holds both intermediate and output values.

    ``calendar`` maps each event to its values from ``calendar_start`` on, with NaN where unknown.
    """

    series_id: str
    first_period: date
    values: np.ndarray
    calendar_start: date | None
    calendar: dict[str, np.ndarray]
    results: dict[str, Any] = field(default_factory=dict)


CONTEXT_COLUMNS = ("series_id", "first_period", "values", "calendar_start", "events")
Step = Callable[[SeriesContext], None]
GroupFunction = Callable[[dict[str, np.ndarray]], Mapping[str, Sequence]]


def as_floats(values: pa.ListScalar) -> np.ndarray:
    """Convert an Arrow list of doubles to a NumPy array, with nulls as NaN."""
    return values.values.to_numpy(zero_copy_only=False, writable=True)


def format_error(error: Exception) -> str:
    """Format an exception as a non-empty message that is safe to store as UTF-8."""
    text = f"{type(error).__name__}: {error}".removesuffix(": ")
    return text.encode(errors="replace").decode()


def apply_series_steps(
    series_df: DataFrame, steps: Mapping[str, Step], result_ddl: str
) -> DataFrame:
    """Run named steps in order on each series and return one row per series.

    ``result_ddl`` declares which entries of ``SeriesContext.results`` become columns. If a step
    raises or produces a result of the wrong type, processing stops for that series only: its row
    has ``failed``, ``step`` and ``message`` set and null results.
    """
    schema = StructType.fromDDL(
        f"series_id string, failed boolean, step string, message string, {result_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)
    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(result_ddl)))

    def run_steps(context: SeriesContext) -> dict:
        outputs = {}
        for name, step in steps.items():
            try:
                step(context)
                outputs = pa.scalar(context.results, result_type).as_py()
            except Exception as error:
                return {"failed": True, "step": name, "message": format_error(error)}
        return {"failed": False, **outputs}

    def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts = map(_build_series_context, batch.to_struct_array())
            rows = [
                {"series_id": context.series_id, **run_steps(context)}
                for context in contexts
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return series_df.select(*CONTEXT_COLUMNS).mapInArrow(run_batches, schema)


def find_first_failure(steps: Mapping[str, Step]) -> Column:
    """Return the first failing ``step`` and its ``error`` per series, or null if all succeed."""
    schema = "struct<step: string, error: string>"
    if not steps:
        return lit(None).cast(schema)

    def run_steps(context: SeriesContext) -> tuple[str, str] | None:
        for name, step in steps.items():
            try:
                step(context)
            except Exception as error:
                return name, format_error(error)
        return None

    @arrow_udf(schema)
    def run_batch(rows: pa.Array) -> pa.Array:
        failures = [run_steps(_build_series_context(row)) for row in rows]
        return pa.array(
            failures, pa.struct({"step": pa.string(), "error": pa.string()})
        )

    return run_batch.asNondeterministic()(struct(*CONTEXT_COLUMNS))


def _build_series_context(row: pa.StructScalar) -> SeriesContext:
    return SeriesContext(
        series_id=row["series_id"].as_py(),
        first_period=row["first_period"].as_py(),
        values=as_floats(row["values"]),
        calendar_start=row["calendar_start"].as_py(),
        calendar={
            event["feature"].as_py(): as_floats(event["values"])
            for event in row["events"]
        },
    )


def apply_per_group(
    df: DataFrame, keys: Sequence[str], func: GroupFunction, result_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group and concatenate the results, including the grouping keys.

    ``func`` receives the non-key columns as a dict of NumPy arrays, sorted by those columns from
    left to right. It returns a mapping or pandas DataFrame with the scalar columns declared in
    ``result_ddl``. Each group must fit in a task's memory, so choose keys that bound the group
    size, such as node and horizon.

    Unlike ``applyInPandas``, which converts each group separately, this transfers thousands of
    groups per Arrow batch.
    """
    value_cols = [column for column in df.columns if column not in keys]
    result_fields = StructType.fromDDL(result_ddl)
    schema = StructType([*(df.schema[key] for key in keys), *result_fields])
    arrow_result_schema = to_arrow_schema(result_fields)

    def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [func(group) for group in _iter_groups(batch["members"])]
            sizes = [len(table[arrow_result_schema.names[0]]) for table in tables]
            non_empty_tables = [table for table, size in zip(tables, sizes) if size]
            if not non_empty_tables:
                continue
            output_batch = batch.drop_columns("members").take(
                np.repeat(np.arange(len(sizes)), sizes)
            )
            for column in arrow_result_schema:
                values = np.concatenate(
                    [table[column.name] for table in non_empty_tables]
                )
                array = pa.array(values, from_pandas=True).cast(column.type)
                output_batch = output_batch.append_column(column, array)
            yield output_batch

    return pack(df, keys, value_cols, "members").mapInArrow(run_batches, schema)


def _iter_groups(members: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    batch = pa.RecordBatch.from_struct_array(members.flatten())
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.column_names
    }
    for start, end in pairwise([0, *members.value_lengths().to_numpy().cumsum()]):
        yield {name: values[start:end] for name, values in columns.items()}
