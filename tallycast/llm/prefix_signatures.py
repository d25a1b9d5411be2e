"""Signatures for shingle sets such that any two similar sets share at least one signature.

Implements the partitioned k-wise prefix filter of Wang et al. (2016). Shingles are sorted from rare
to frequent and classified by document frequency. A rare shingle in a set's prefix is a signature by
itself. Frequent shingles are indexed only in combinations of two, three or more, which are far more
selective, and the prefix is extended to compensate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallycast.llm.arrays import is_run_start, mix64, runs, explode_indices
from tallycast.llm.parcels import RecordShuffle, SlicePlan
from tallycast.llm.text import FingerprintConfig, TokenizedTexts

OVERLAP_PER_CELL = 8

# ``row`` is a document's index within its slice, and ``sender`` is a hash of that slice.
RECORD_DTYPE = np.dtype(
    [("key", "u8"), ("sender", "u8"), ("row", "u4"), ("count", "u4"), ("kind", "u1")]
)
FIRST_HOLDER, OTHER_HOLDER, DOCUMENT = range(3)
SET_SIGNATURES_SCHEMA = """
    doc_id long, n_shingles long, digest binary, shared binary, typicality double,
    signatures array<long>"""


@dataclass(frozen=True)
class PrefixSignatureScheme:
    """Signature scheme for a given Jaccard ``threshold``.

    A shingle that occurs in at most ``class_limits[0]`` documents is indexed alone, one in at most
    ``class_limits[1]`` in pairs, and so on. The limits affect only performance, not the result.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def signatures(
        self, keys: np.ndarray, frequencies: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute the signatures of a set of ``size`` shingles.

        ``keys`` holds only the shingles that also occur in other documents, rarest first.

        Combinations are formed within hash cells, whose number grows with the set so that each
        holds a few shingles. A pair of sets is compared using the smaller set's cell count, so
        signatures are generated for every cell count that a smaller matching set can have.
        """
        min_match_size = ceil(self.threshold * size)
        max_misses = len(keys) - min_match_size
        if max_misses < 0 or not size:
            return np.empty(0, np.int64)
        widths = 1 + np.searchsorted(self.class_limits, frequencies)
        base_prefix = keys[: max_misses + 1]
        if widths[max_misses] == 1:
            return base_prefix.view(np.int64)
        level_signatures = [
            (
                _hash_combinations(keys, widths, max_misses, 2 ** (level - 1))
                if level
                else base_prefix
            )
            for level in range(self._level(min_match_size), self._level(size) + 1)
        ]
        return np.unique(np.concatenate(level_signatures)).view(np.int64)

    def _level(self, size: int) -> int:
        """Return the partitioning level for a set of ``size`` shingles.

        Level ``n`` has ``2 ** (n - 1)`` cells per class; at level 0 no shingles are combined. The
        cell count is low enough that two similar sets share a full combination in some cell.
        """
        slack_per_cell = sum(range(len(self.class_limits) + 1))
        overlap_per_cell = max(OVERLAP_PER_CELL, slack_per_cell + 1)
        return (ceil(self.threshold * size) // overlap_per_cell).bit_length()


def _hash_combinations(
    keys: np.ndarray, widths: np.ndarray, max_misses: int, n_cells: int
) -> np.ndarray:
    """Hash every combination of ``width`` shingles within each cell of the extended prefix.

    A set that shares no combination contains at most ``width - 1`` shingles of each cell. The
    prefix ends where such a set would have to miss more than ``max_misses`` shingles.
    """
    cells = widths * n_cells + (keys % n_cells).astype(np.int64)
    cell_order = np.argsort(cells, stable=True)
    _, ranks = explode_indices(runs(cells[cell_order])[1])
    prefix_end = np.sort(cell_order[ranks >= widths[cell_order] - 1])[max_misses]
    prefix = cell_order[cell_order <= prefix_end]
    keys, widths = keys[prefix], widths[prefix]
    starts, lengths = runs(cells[prefix])
    cell_ends = np.repeat(starts + lengths, lengths)

    completed = []
    hashes = keys
    last_indices = np.arange(len(keys))
    for width in range(1, widths.max() + 1):
        is_complete = widths[last_indices] == width
        completed.append(hashes[is_complete])
        hashes = hashes[~is_complete]
        last_indices = last_indices[~is_complete]
        parents, offsets = explode_indices(cell_ends[last_indices] - last_indices - 1)
        last_indices = last_indices[parents] + offsets + 1
        hashes = mix64(hashes[parents]) + keys[last_indices]
    return np.concatenate(completed)


def compute_set_signatures(
    texts: DataFrame,
    width: int,
    scheme: PrefixSignatureScheme,
    keying: FingerprintConfig,
    slice_bytes: int,
) -> DataFrame:
    """Compute shingle document frequencies and the signatures of each document's shingle set.

    These columns are null for sets that cannot match any other: ``signatures``, ``shared`` (the
    64-bit keys of the shingles shared with any document), ``typicality`` (the mean log frequency
    of the set's shingles) and ``digest`` (equal only for identical sets).
    """
    slice_plan = SlicePlan.of(texts, slice_bytes)
    out = RecordShuffle(slice_plan, RECORD_DTYPE, "key")
    back = RecordShuffle(slice_plan, RECORD_DTYPE, "sender", is_an_address=True)
    counts = slice_plan.send(
        texts, partial(_count_slice_shingles, width, keying, out, back)
    )
    totals = out.relay(counts, partial(_sum_document_frequencies, back))
    return back.receive(
        totals, partial(_compute_slice_signatures, scheme), SET_SIGNATURES_SCHEMA
    )


def _count_slice_shingles(
    width: int,
    keying: FingerprintConfig,
    out: RecordShuffle,
    back: RecordShuffle,
    batch: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Emit one partial count per distinct shingle in a slice.

    All other records bypass the aggregation and rejoin the totals in the ``back`` shuffle.
    """
    keys, rows = TokenizedTexts.of(batch["text"], fold_case=True).shingles(
        width, keying
    )
    doc_ids = batch["doc_id"].to_numpy()
    # Hash the full contents so that only identical slices share a shuffle key.
    slice_hash = xxhash.xxh3_64_intdigest(
        b"".join(map(np.ndarray.tobytes, (doc_ids, keys, rows)))
    )

    first, counts = runs(keys)
    yield out.pack(
        kind=FIRST_HOLDER,
        key=keys[first],
        sender=slice_hash,
        row=rows[first],
        count=counts,
    )

    def pack_bypass(kind: int, **fields: np.ndarray) -> pa.RecordBatch:
        senders = np.full(len(fields["key"]), slice_hash, np.uint64)
        return back.pack(ahead=True, kind=kind, sender=senders, **fields)

    yield pack_bypass(
        OTHER_HOLDER, key=np.delete(keys, first), row=np.delete(rows, first)
    )
    sizes = np.bincount(rows, minlength=len(batch))
    yield pack_bypass(
        DOCUMENT, key=doc_ids.view(np.uint64), row=np.arange(len(batch)), count=sizes
    )


def _sum_document_frequencies(
    back: RecordShuffle, records: np.ndarray
) -> pa.RecordBatch:
    """Sum the partial counts and send each slice the frequencies of its non-unique shingles."""
    order = np.argsort(records["key"])
    starts, lengths = runs(records["key"][order])
    totals = np.repeat(
        np.add.reduceat(records["count"][order], starts, dtype=np.int64), lengths
    )
    shared = records[order[totals > 1]]
    counts = np.minimum(totals[totals > 1], np.iinfo(RECORD_DTYPE["count"]).max)
    fields = {name: shared[name] for name in ("key", "sender", "row")}
    return back.pack(kind=FIRST_HOLDER, count=counts, **fields)


def _compute_slice_signatures(
    scheme: PrefixSignatureScheme, records: np.ndarray
) -> pa.Table:
    documents = records[records["kind"] == DOCUMENT]
    shingles = records[records["kind"] != DOCUMENT]
    shingles = shingles[np.lexsort((shingles["kind"], shingles["key"]))]
    frequencies = shingles["count"][np.repeat(*runs(shingles["key"]))]
    order = np.lexsort((frequencies, shingles["row"]))
    order = order[is_run_start(shingles["row"][order], shingles["key"][order])]
    rows = shingles["row"][order]
    keys = shingles["key"][order]
    frequencies = frequencies[order]

    doc_ids = documents["key"].astype(np.int64)
    sizes = documents["count"].astype(np.int64)
    starts, ends = (
        np.searchsorted(rows, documents["row"], side) for side in ("left", "right")
    )
    digests, shared, typicality, signatures = (
        [None] * len(documents) for _ in range(4)
    )
    for i, (span, size) in enumerate(zip(map(slice, starts, ends), sizes.tolist())):
        if len(
            doc_signatures := scheme.signatures(keys[span], frequencies[span], size)
        ):
            signatures[i], shared[i] = doc_signatures, keys[span].tobytes()
            typicality[i] = np.log(frequencies[span]).sum() / size
            # A set with a unique shingle cannot equal any other set, so make its digest unique.
            suffix = b"" if len(keys[span]) == size else f"{doc_ids[i]}/{size}".encode()
            digests[i] = xxhash.xxh3_128_digest(shared[i]) + suffix
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared, pa.binary()),
            "typicality": pa.array(typicality, pa.float64()),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
        }
    )
