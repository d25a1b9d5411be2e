"""Map-side aggregation of forecast rows into partial paths (pieces), to shuffle and sort fewer rows.

Spark's ``collect_list`` sorts a task's entire input by the long dimension labels and handles each
point as an object. This module instead packs bounded batches of rows in arrival order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

BYTES_AT_ONCE = 8 * 2**20
_NULL_PERIOD_SENTINEL = np.iinfo(np.int32).min


def to_pieces(rows: DataFrame, keys: Sequence[str], point: Sequence[str]) -> DataFrame:
    """Pack rows into one or more pieces per key, each with ``points`` sorted and unique by period.

    ``point`` lists the period column followed by numeric columns, which must not contain NaN.
    Duplicate periods within a piece are merged by taking the maximum of each numeric column.
    Grouping is null-safe.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes > BYTES_AT_ONCE:
                yield _pieces(pa.concat_batches(buffer), keys, point)
                buffer, n_bytes = [], 0
        if any(map(len, buffer)):
            yield _pieces(pa.concat_batches(buffer), keys, point)

    points_type = ArrayType(rows.select(*point).schema.toNullable())
    schema = rows.select(*keys).schema.toNullable().add("points", points_type)
    return rows.select(*keys, *point).mapInArrow(pack_partition, schema)


def _pieces(
    rows: pa.RecordBatch, keys: Sequence[str], point: Sequence[str]
) -> pa.RecordBatch:
    period, *value_columns = (rows[name] for name in point)
    path_ids = np.zeros(len(rows), np.int64)
    for name in keys:
        path_ids = _factorize(pa.array(path_ids * len(rows) + _factorize(rows[name])))
    sort_keys = (path_ids << 32) + period.cast(pa.int32()).fill_null(
        _NULL_PERIOD_SENTINEL
    ).to_numpy()
    order = sort_keys.argsort()
    group_starts = _find_run_starts(sort_keys[order])
    first_indices = order[group_starts]

    def max_per_group(values: pa.Array) -> pa.Array:
        maxima = np.fmax.reduceat(
            values.to_numpy(zero_copy_only=False)[order], group_starts
        )
        return pa.array(maxima, mask=np.isnan(maxima)).cast(values.type)

    points = pa.StructArray.from_arrays(
        [period.take(first_indices), *map(max_per_group, value_columns)], point
    )
    path_offsets = _find_run_starts(path_ids[first_indices])
    packed = pa.ListArray.from_arrays(np.append(path_offsets, len(points)), points)
    return (
        rows.select(keys)
        .take(first_indices[path_offsets])
        .append_column("points", packed)
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode each distinct value, including null, as an integer code below ``len(values)``."""
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))
