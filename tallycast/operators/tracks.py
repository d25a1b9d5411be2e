"""Group observations by series with one scan and one shuffle.

A *track* is one feature of one series. Each task first deduplicates its own rows to one per cell
and packs them by track. However often a series is restated, a task's shuffle output for it is
therefore bounded by its number of periods, and hot keys need not be detected in advance. Spark's
partial aggregation cannot do this, because it shuffles by the same key that it groups by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode_outer,
    flatten,
    monotonically_increasing_id,
    size,
    sort_array,
    transform,
    when,
)

from tallycast import relational
from tallycast.operators.observations import CELL_PRECEDENCE_COLUMNS

TRACK_KEY = ("series_id", "feature")
READING_COLUMNS = ("t", *CELL_PRECEDENCE_COLUMNS)
PIECES_SCHEMA = """series_id string, feature string,
            rows array<struct<t: int, loaded_at: timestamp_ntz, value: double>>"""
BYTES_AT_ONCE = 16 * 2**20


def collect_tracks(observations: DataFrame) -> DataFrame:
    """Return one row per track, partitioned by series, with its ``rows`` sorted by ``t``.

    ``observations`` has the track key, a period index ``t``, ``loaded_at`` and ``value``. If a cell
    still has duplicates, the row with the highest precedence comes last.
    """
    normalized = observations.withColumn(
        "loaded_at", col("loaded_at").cast("timestamp_ntz")
    )
    pieces = normalized.select(*TRACK_KEY, *READING_COLUMNS).mapInArrow(
        _deduplicate_and_pack, PIECES_SCHEMA
    )
    rows = sort_array(flatten(collect_list("rows"))).alias("rows")
    return (
        _deduplicate_pieces(pieces.repartition("series_id"))
        .groupBy(*TRACK_KEY)
        .agg(rows)
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate hot tracks, whose pieces come from many tasks, with a sort-based aggregation."""
    n_rows = F.sum(size("rows")).over(Window.partitionBy(*TRACK_KEY))
    is_hot = col("is_hot")
    first_row = col("rows")[0]
    chunks = when(is_hot, transform("rows", lambda row: array(row))).otherwise(
        array("rows")
    )
    group_key = when(is_hot, first_row["t"]).otherwise(monotonically_increasing_id())
    return (
        pieces.withColumn("is_hot", n_rows > relational.MAX_ROWS_TO_PACK)
        .withColumn("rows", explode_outer(chunks))
        .withColumn("group", group_key)
        .groupBy(*TRACK_KEY, "group")
        .agg(F.max("rows").alias("rows"))
    )


def _deduplicate_and_pack(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and pack a task's rows in bounded memory.

    Rows stay buffered until deduplication no longer frees enough space, and are then flushed.
    """
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes > BYTES_AT_ONCE:
            deduplicated, offsets = _deduplicate_cells(pa.concat_batches(buffer))
            buffer = [deduplicated]
            n_bytes = deduplicated.nbytes
            if n_bytes > BYTES_AT_ONCE / 2:
                yield _pieces(deduplicated, offsets)
                buffer, n_bytes = [], 0
    if any(map(len, buffer)):
        yield _pieces(*_deduplicate_cells(pa.concat_batches(buffer)))


def _deduplicate_cells(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each cell's highest-precedence row, sorted by track and time, and track offsets."""
    series_codes, feature_codes = (
        rows[name].dictionary_encode().indices.to_numpy() for name in TRACK_KEY
    )
    track_ids = series_codes.astype(np.int64) << 32 | feature_codes
    keys = rows.select(READING_COLUMNS).add_column(0, "track", pa.array(track_ids))
    sort_keys = [(name, "ascending") for name in keys.column_names]
    order = pc.sort_indices(keys, sort_keys, null_placement="at_start").to_numpy()
    is_last = (
        np.append(np.diff(track_ids[order]) | np.diff(rows["t"].to_numpy()[order]), 1)
        != 0
    )
    latest_indices = order[is_last]
    return rows.take(latest_indices), np.flatnonzero(
        np.diff(track_ids[latest_indices], prepend=-1)
    )


def _pieces(deduplicated: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
    cells = deduplicated.select(READING_COLUMNS).to_struct_array()
    rows = pa.ListArray.from_arrays(np.append(offsets, len(deduplicated)), cells)
    return deduplicated.select(TRACK_KEY).take(offsets).append_column("rows", rows)
