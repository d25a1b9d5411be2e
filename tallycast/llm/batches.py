"""Helpers for running vectorised Python on documents in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.types import StructType

from tallycast.llm.arrays import lengths_to_offsets, runs
from tallycast.llm.frames import unique_column_name
from tallycast.session import limit_arrow_batch_size

SLICE_BYTES = 2 * 2**20
WORD_CACHE_BYTES = 32 * 2**20


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of under ``size`` bytes or list elements, plus one full row."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        for start, length in zip(*runs(offsets // size)):
            yield batch.slice(start, length)
    # Python workers are reused across tasks and would otherwise retain their peak allocation.
    pa.default_memory_pool().release_unused()


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema``, which ``compute`` derives 1:1 from ``inputs`` rows.

    Unlike with ``mapInArrow``, the other columns never leave the JVM.
    """
    output_schema = StructType.fromDDL(schema)

    def compute_structs(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in compute(map(pa.RecordBatch.from_struct_array, structs)):
            yield batch.to_struct_array()

    udf = arrow_udf(compute_structs, output_schema)
    result_col = unique_column_name(df, "result")
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    udf_expr = udf.asNondeterministic()(struct(*inputs))
    result_df = limit_arrow_batch_size(df).withColumn(result_col, udf_expr)
    return result_df.withColumns(
        {name: col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


class WordCache:
    """Memoizes a vectorised function per distinct word, with bounded memory.

    When full, it evicts the most recently added words, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = WORD_CACHE_BYTES
    ):
        self.compute, self.max_bytes = compute, max_bytes
        self.words = pa.array([], pa.large_binary())
        self.results = compute(self.words)

    def __call__(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.results.nbytes > self.max_bytes:
            half = len(self.words) // 2
            self.words, self.results = self.words[:half], self.results[:half]
        encoded = words.dictionary_encode()
        cache_indices = (
            pc.index_in(encoded.dictionary, self.words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(cache_misses)
        )
        self.words = pa.concat_arrays([self.words, cache_misses])
        self.results = pa.concat_arrays([self.results, self.compute(cache_misses)])
        return self.results.take(cache_indices[encoded.indices.to_numpy()])
