"""Pack documents into training sequences using power-of-two decomposition.

Each document is split into chunks according to the binary representation of its token count, and
chunks of equal length form a bucket (Pouransari et al., 2024). Each chunk is its own sequence, so
sequences never cross document boundaries or need padding. Each batch is drawn from a single bucket.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    crc32,
    lit,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tallycast.llm.arrays import lengths_to_offsets
from tallycast.llm.batches import limit_arrow_batch_size, slice_batches, valid_utf8_text
from tallycast.llm.bpe import BytePairCodec
from tallycast.llm.frames import with_prefix_sums
from tallycast.llm.text import from_byte_buffer
from tallycast.llm.workspace import materialize_table

TOKEN_DTYPE = np.dtype("<u4")
BUCKET_BITS = 6
CHUNKS_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


def pack_sequences(
    docs: DataFrame,
    vocabulary: str | Path,
    end_id: int,
    max_length: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the tokens into numbered sequences.

    Returns one row per sequence: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``token_ids`` (little-endian uint32), ``checksum`` (CRC-32 of ``token_ids``) and
    ``sequence_id``. Sequence ids are consecutive from 0, ordered by bucket (shortest first) and
    shuffled within each bucket using ``seed``. They do not depend on the input partitioning.

    A null or empty text produces only the end token. Every row is packed, including those with a
    null or duplicate id. A long text produces as many ``max_length`` sequences as fit, followed by
    shorter ones. Other columns are ignored, and empty input produces empty output.

    Raises:
        ValueError: ``max_length`` is not a power of two.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("the longest sequence must be a power of two")
    codec = BytePairCodec.load(vocabulary)

    def tokenise_and_split(batches):
        encode = codec.encoder()
        for batch in slice_batches(batches):
            yield _split_into_sequences(
                batch["doc_id"], encode(batch["text"]), end_id, max_length
            )

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text())
    chunks = limit_arrow_batch_size(texts).mapInArrow(tokenise_and_split, CHUNKS_SCHEMA)
    chunks = materialize_table(
        chunks.withColumn("checksum", crc32("token_ids")), "sequences"
    )

    bucket = bit_count(col("length") - 1).cast("long")
    shuffle_key = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "start", "checksum"), BUCKET_BITS
    )
    ordered = chunks.withColumn(
        "order", shiftleft(bucket, 64 - BUCKET_BITS).bitwiseOR(shuffle_key)
    )
    tie_breakers = ["doc_id", "start", "doc_tokens"]
    return with_prefix_sums(
        ordered, "order", {"sequence_id": lit(1)}, tie_breakers
    ).drop("order")


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write the output of ``pack_sequences`` to a new Parquet directory, partitioned by length."""
    sorted_sequences = sequences.sortWithinPartitions("length", "sequence_id")
    sorted_sequences.write.partitionBy("length").parquet(output_dir)


def _split_into_sequences(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, max_length: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy()
    flat_ids = np.insert(
        token_ids.values.to_numpy().astype(TOKEN_DTYPE), offsets[1:], end_id
    )
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_lengths[:, None] // bucket_lengths
    chunk_counts[:, 1:] %= 2
    chunk_lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), chunk_counts.ravel()
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
    chunk_offsets = lengths_to_offsets(chunk_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": chunk_offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": chunk_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "token_ids": from_byte_buffer(
                flat_ids, chunk_offsets * TOKEN_DTYPE.itemsize
            ).cast(pa.binary()),
        }
    )
