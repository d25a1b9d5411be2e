"""Shuffle one small record per word of a corpus, at little more than the size of its fingerprint.

One Spark row per record would cost several times as much, so all records that a slice of documents
sends to the same shuffle key (``address``) are packed into one binary payload. Payloads use a
columnar byte layout, which lets shuffle compression remove the unused high bytes of ids, positions
and counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, octet_length, when

from tallycast.llm.arrays import mix64, runs
from tallycast.llm.batches import limit_arrow_batch_size, slice_batches

PACKED_RECORDS_SCHEMA = "address long, records binary"
MIN_TEXT_BYTES_PER_PAYLOAD = 32

Repacker = Callable[[np.ndarray], pa.RecordBatch]


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.filter(col("doc_id").isNotNull())


@dataclass(frozen=True)
class SlicePlan:
    """Plan for splitting a corpus into about ``n_slices`` slices, with as many shuffle keys."""

    slice_bytes: int
    n_slices: int

    @classmethod
    def of(cls, texts: DataFrame, slice_bytes: int) -> SlicePlan:
        """Build a plan from the total size of the corpus in bytes."""
        (total_bytes,) = texts.select(F.sum(octet_length("text"))).first()
        return cls(slice_bytes, (total_bytes or 0) // slice_bytes + 1)

    @property
    def n_districts(self) -> int:
        """The number of first-stage buckets in a two-stage shuffle, or 0 for a single stage.

        In a large corpus, a slice has so few records per shuffle key that packing would save nothing.
        Two shuffles, each with a fan-out of about ``sqrt(n_slices)``, keep the payloads large enough.
        """
        is_large = self.n_slices * MIN_TEXT_BYTES_PER_PAYLOAD > self.slice_bytes
        return isqrt(self.n_slices) if is_large else 0

    def send(
        self,
        texts: DataFrame,
        make_payloads: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    ) -> DataFrame:
        """Build the payloads for every slice, sorting by id so that task retries are deterministic."""

        def pack_partition(batches):
            for batch in slice_batches(batches, self.slice_bytes):
                yield from make_payloads(batch)

        sorted_texts = texts.sortWithinPartitions("doc_id", "text")
        return limit_arrow_batch_size(sorted_texts).mapInArrow(
            pack_partition, PACKED_RECORDS_SCHEMA
        )


@dataclass(frozen=True)
class RecordShuffle:
    """Co-locates records of dtype ``layout`` that have the same value in the 64-bit field ``by``.

    Many values share a shuffle key, unless ``is_an_address`` is set, which gives each value its own.
    """

    slicing: SlicePlan
    layout: np.dtype
    by: str
    is_an_address: bool = False

    def pack(self, ahead: bool = False, **fields: np.ndarray | int) -> pa.RecordBatch:
        """Pack the given fields into payloads, leaving any other fields zero.

        If ``ahead`` is set, the payloads pass through one ``relay`` of another shuffle before they
        enter this one.
        """
        records = np.zeros(len(fields[self.by]), self.layout)
        for name, values in fields.items():
            records[name] = values
        shuffle_keys = self._addresses(records)
        if n_buckets := self.slicing.n_districts:
            salt = xxhash.xxh3_64_intdigest(records) % n_buckets
            shuffle_keys = shuffle_keys % n_buckets * n_buckets + salt
        return _pack_records(records, shuffle_keys, ahead)

    def receive(
        self,
        payloads: DataFrame,
        reduce_fn: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Group records by shuffle key and apply ``reduce_fn`` to each group."""
        grouped = self._past_depots(payloads).groupBy("address")
        return grouped.applyInArrow(
            lambda table: reduce_fn(self._unpack(table)), schema
        )

    def relay(self, payloads: DataFrame, repack_fn: Repacker) -> DataFrame:
        """Apply ``repack_fn`` to each shuffle key's records, forwarding payloads marked ``ahead``."""
        shuffle_key = col("address")
        decoded_key = when(shuffle_key < 0, bitwise_not(shuffle_key)).otherwise(
            shuffle_key
        )
        return self._repack(self._past_depots(payloads), repack_fn).withColumn(
            "address", decoded_key
        )

    def _past_depots(self, payloads: DataFrame) -> DataFrame:
        if not self.slicing.n_districts:
            return payloads
        return self._repack(
            payloads, lambda records: _pack_records(records, self._addresses(records))
        )

    def _repack(self, payloads: DataFrame, repack_fn: Repacker) -> DataFrame:
        def repack_group(table):
            is_passthrough = table["address"][0].as_py() < 0
            return table if is_passthrough else pa.table(repack_fn(self._unpack(table)))

        return payloads.groupBy("address").applyInArrow(
            repack_group, PACKED_RECORDS_SCHEMA
        )

    def _addresses(self, records: np.ndarray) -> np.ndarray:
        hashes = mix64(records[self.by].astype(np.uint64)) >> 1
        return hashes if self.is_an_address else hashes % self.slicing.n_slices

    def _unpack(self, payloads: pa.Table) -> np.ndarray:
        buffers = (
            np.frombuffer(payload.as_buffer(), np.uint8)
            for payload in payloads["records"]
        )
        record_bytes = [
            buffer.reshape(self.layout.itemsize, -1).T.tobytes() for buffer in buffers
        ]
        return np.frombuffer(b"".join(record_bytes), self.layout)


def _pack_records(
    records: np.ndarray, shuffle_keys: np.ndarray, ahead: bool = False
) -> pa.RecordBatch:
    # Downcast the keys because NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        shuffle_keys.astype(np.min_scalar_type(shuffle_keys.max(initial=0))),
        stable=True,
    )
    shuffle_keys = shuffle_keys[order].astype(np.int64)
    byte_matrix = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    starts, lengths = runs(shuffle_keys)
    payloads = [
        byte_matrix[start : start + length].T.tobytes()
        for start, length in zip(starts, lengths)
    ]
    return pa.record_batch(
        {
            "address": ~shuffle_keys[starts] if ahead else shuffle_keys[starts],
            "records": pa.array(payloads, pa.binary()),
        }
    )
