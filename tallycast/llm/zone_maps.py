"""Zone map pruning for blocks of integer vectors ordered along a Hilbert curve.

A zone map stores a block's minimum and maximum for every dimension and for its labels. Interval
arithmetic then bounds the inner product of an anchor with every row in the block. A *window* is a
range of these scores within which an anchor's top-k rows are retrieved.

Vector components are integers of arbitrary magnitude, stored as doubles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallycast.llm.arrays import runs, explode_indices
from tallycast.llm.vectors import matrix_to_lists, lists_to_matrix

ROW_SCHEMA = "vec_id long, label long, is_anchor boolean, vector array<double>"
ZONE_MAP_COLUMNS = ("first_label", "last_label", "lowest", "highest")
BLOCK_SCHEMA = f"""shelf long, first_label long, last_label long, lowest array<double>,
            highest array<double>, rows array<struct<{ROW_SCHEMA}>>"""
MATCHES_SCHEMA = "anchor_id long, window int, vec_id long, score long"
# Below this limit, sums of integer products are exact in double precision.
MAX_EXACT_DOUBLE = 2**53
# Products that overflow a long are clamped to plus or minus this value, outside every window.
OVERFLOW_SCORE = 2**63 - 1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute each row's Hilbert index on a grid with side ``2 ** bits`` (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_bits
            axes[0] ^= np.where(is_set, low_mask, swap_bits)
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def build_blocks(
    batches: Iterable[pa.RecordBatch],
    dim: int,
    rows_per_block: int,
    rows_per_group: int,
) -> Iterator[pa.RecordBatch]:
    """Pack sorted rows into blocks with zone maps.

    Consecutive blocks form a group, identified in the ``shelf`` column by its first ``vec_id``.
    """
    for group in _rebatch(batches, rows_per_group):
        starts = np.arange(0, len(group), rows_per_block)
        labels = group["label"].to_numpy()
        vectors = lists_to_matrix(group["vector"], dim)
        rows = group.to_struct_array().combine_chunks()
        yield pa.record_batch(
            {
                "shelf": np.full(len(starts), group["vec_id"][0].as_py()),
                "first_label": np.minimum.reduceat(labels, starts),
                "last_label": np.maximum.reduceat(labels, starts),
                "lowest": matrix_to_lists(np.minimum.reduceat(vectors, starts)),
                "highest": matrix_to_lists(np.maximum.reduceat(vectors, starts)),
                "rows": pa.ListArray.from_arrays(np.append(starts, len(group)), rows),
            }
        )


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        cutoff = len(table) // batch_size * batch_size
        yield from (
            table.slice(start, batch_size) for start in range(0, cutoff, batch_size)
        )
        pending = table[cutoff:].to_batches()
    if sum(map(len, pending)):
        yield pa.Table.from_batches(pending)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of the rows of two integer-valued matrices.

    Results are clamped to plus or minus ``OVERFLOW_SCORE``. Arbitrary-precision integers are used
    only for rows that are too large to multiply exactly as doubles.
    """
    limit = math.isqrt(MAX_EXACT_DOUBLE // left.shape[1])
    large_left, large_right = (
        np.abs(matrix).max(axis=1) > limit for matrix in (left, right)
    )
    products = (
        (left * ~large_left[:, None]) @ (right * ~large_right[:, None]).T
    ).astype(np.int64)
    if large_left.any():
        products[large_left] = _bigint_products(left[large_left], right)
    if large_right.any():
        products[np.ix_(~large_left, large_right)] = _bigint_products(
            left[~large_left], right[large_right]
        )
    return products


def _bigint_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    to_bigint = np.frompyfunc(int, 1, 1)
    return (to_bigint(left) @ to_bigint(right).T).clip(-OVERFLOW_SCORE, OVERFLOW_SCORE)


@dataclass(frozen=True)
class ScoreWindows:
    """A batch of anchors (rows) and their inclusive ``low`` to ``high`` score windows (columns).

    ``same_label`` selects whether to match rows with the anchor's label or with any other label.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    @classmethod
    def of(cls, anchors: pa.Table, dim: int, same_label: bool) -> ScoreWindows:
        """Build from ``anchor_id``, ``label``, ``vector`` and the ``low``/``high`` list columns."""
        counts = anchors["low"].combine_chunks().value_lengths().to_numpy()
        low, high = (
            lists_to_matrix(anchors[bound], counts.max(), np.int64)
            for bound in ("low", "high")
        )
        # Pad anchors that have fewer windows with empty ranges (low > high).
        low[np.arange(counts.max()) >= counts[:, None]] = 1
        vectors = lists_to_matrix(anchors["vector"], dim)
        ids = anchors["anchor_id"].to_numpy()
        labels = anchors["label"].to_numpy()
        return cls(ids, labels, vectors, low, high, same_label)

    def must_read(self, zone_maps: pa.Table) -> np.ndarray:
        """Return an [anchor, block] mask of blocks that may hold a match for any anchor window."""
        dim = self.vectors.shape[1]
        block_min, block_max = (
            lists_to_matrix(zone_maps[bound], dim) for bound in ("lowest", "highest")
        )
        signed_parts = np.hstack(
            [np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)]
        )
        min_scores = inner_products(signed_parts, np.hstack([block_min, block_max]))
        max_scores = inner_products(signed_parts, np.hstack([block_max, block_min]))
        overlaps = np.zeros(max_scores.shape, bool)
        for low, high in zip(self.low.T[:, :, None], self.high.T[:, :, None]):
            overlaps |= np.maximum(min_scores, low) <= np.minimum(max_scores, high)

        labels = self.labels[:, None]
        min_label = zone_maps["first_label"].to_numpy()
        max_label = zone_maps["last_label"].to_numpy()
        if self.same_label:
            return overlaps & (min_label <= labels) & (labels <= max_label)
        return overlaps & ((min_label != labels) | (max_label != labels))

    def best_rows(self, blocks: pa.Table, k: int) -> pa.Table:
        """Return the top ``k`` rows of ``blocks`` per window by score, breaking ties by smaller id.

        Once a window has ``k`` rows, its ``low`` is raised in place to the k-th score so that later
        blocks can be pruned.
        """
        window_ids, ids, scores = top_k = np.empty((3, 0), np.int64)
        for block_idx in range(len(blocks)):
            block = blocks.slice(block_idx, 1)
            if len(anchor_idx := np.flatnonzero(self.must_read(block))):
                rows = block["rows"].combine_chunks().flatten()
                candidates = np.hstack([top_k, *self._contenders(anchor_idx, rows, k)])
                candidates = candidates[
                    :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
                ]
                _, ranks = explode_indices(runs(candidates[0])[1])
                self.low.flat[candidates[0, ranks == k - 1]] = candidates[
                    2, ranks == k - 1
                ]
                window_ids, ids, scores = top_k = candidates[:, ranks < k]
        anchors, window_idx = np.divmod(window_ids, self.low.shape[1])
        columns = self.ids[anchors], window_idx.astype(np.int32), ids, scores
        return pa.table(list(columns), ["anchor_id", "window", "vec_id", "score"])

    def _contenders(
        self, anchors: np.ndarray, rows: pa.Array, k: int
    ) -> Iterator[np.ndarray]:
        """Yield (window, id, score) arrays of candidate rows for each window's top ``k``."""
        ids = rows.field("vec_id").to_numpy()
        labels = rows.field("label").to_numpy()
        vectors = lists_to_matrix(rows.field("vector"), self.vectors.shape[1])
        scores = inner_products(self.vectors[anchors], vectors)
        is_eligible = (self.labels[anchors, None] == labels) == self.same_label
        is_eligible &= self.ids[anchors, None] != ids
        for window_idx, (low, high) in enumerate(
            zip(self.low[anchors].T, self.high[anchors].T)
        ):
            in_window = (
                is_eligible & (scores >= low[:, None]) & (scores <= high[:, None])
            )
            to_prune = np.flatnonzero(np.count_nonzero(in_window, axis=1) > 2 * k)
            if len(to_prune):
                masked_scores = np.where(
                    in_window[to_prune], scores[to_prune], low[to_prune, None]
                )
                in_window[to_prune] &= (
                    masked_scores
                    >= np.partition(masked_scores, -k, axis=1)[:, -k, None]
                )
            anchor_idx, row_idx = np.nonzero(in_window)
            window_ids = anchors[anchor_idx] * self.low.shape[1] + window_idx
            yield np.stack([window_ids, ids[row_idx], scores[anchor_idx, row_idx]])
