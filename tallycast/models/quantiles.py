"""Vectorised expanding-window quantiles over many short paths."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Non-negative doubles sort by their bit patterns, with NaN above infinity. This value sorts last.
_UNKNOWN_SENTINEL = np.iinfo(np.int64).max


def running_quantiles(
    errors: np.ndarray, is_known: np.ndarray, levels: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute interpolated quantiles of the known absolute ``errors``, shaped [point, path].

    Returns the quantiles over the first ``n`` points of each path as [level, n, path], and their
    sample sizes as [n, path]. Runtime is quadratic in the path length.
    """
    error_bits = np.where(is_known, errors.view(np.int64), _UNKNOWN_SENTINEL)
    counts = np.pad(is_known.cumsum(axis=0), ((1, 0), (0, 0)))
    sorted_bits = np.full_like(error_bits, _UNKNOWN_SENTINEL)
    quantiles = np.zeros((len(levels), *counts.shape))
    for n, error in enumerate(error_bits, start=1):
        sorted_bits[1:n] = np.minimum(
            np.maximum(sorted_bits[: n - 1], error), sorted_bits[1:n]
        )
        sorted_bits[0] = np.minimum(sorted_bits[0], error)
        position = np.outer(levels, np.maximum(counts[n] - 1, 0))
        lower_rank, upper_rank = np.floor(position).astype(int), np.ceil(
            position
        ).astype(int)
        low, high = (
            np.take_along_axis(sorted_bits, rank, 0).view(float)
            for rank in (lower_rank, upper_rank)
        )
        with np.errstate(invalid="ignore"):
            quantiles[:, n] = low + (high - low) * (position - lower_rank)
    return quantiles, counts
