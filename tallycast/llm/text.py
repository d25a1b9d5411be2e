"""Vectorised word tokenization and fingerprinting for Arrow arrays of texts."""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2s

import numpy as np
import pyarrow as pa

from tallycast.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    mix64,
    lengths_to_offsets,
    runs,
    explode_indices,
)

SPACE = 0x20
SECRET_BYTES = 16
# High bits of a shingle key, reserved to disambiguate fingerprint collisions within one text.
NUMBER_BITS = 8
MAX_ATTEMPTS = 10


@dataclass(frozen=True)
class FingerprintConfig:
    """Fingerprint settings: the secret hash key and the number of hash bits to use."""

    secret: bytes = b""
    bits: int = 64

    @classmethod
    def fresh(cls) -> FingerprintConfig:
        """Create a config with a random secret, so inputs cannot be crafted to collide."""
        return cls(secrets.token_bytes(SECRET_BYTES))

    @classmethod
    def attempts(cls) -> Iterator[FingerprintConfig]:
        """Yield random configs for retrying after a hash collision.

        Chance collisions alone should never exhaust the attempts.
        """
        for _ in range(MAX_ATTEMPTS):
            yield cls.fresh()
        raise RuntimeError(
            "fingerprints keep disagreeing with the texts; is the input changing?"
        )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices between consecutive offsets, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def read_integers(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read 1 to 8 bytes at each start offset as a single integer."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] << np.uint64(64 - 8 * lengths)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace (space and U+0009 to U+000D).

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[bounds[t]:bounds[t + 1]]`` and
    contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> TokenizedTexts:
        """Tokenize the texts, lowercasing ASCII letters first if ``fold_case`` is set."""
        data, bounds = to_byte_buffer(texts)
        if fold_case:
            data = data | ((data - ord("A") < 26).view(np.uint8) << 5)
        is_word_byte = np.concatenate(([False], _is_non_whitespace(data), [False]))
        before = is_word_byte[:-1]
        after = is_word_byte[1:]
        is_boundary = before != after
        is_boundary[bounds] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return all words as a binary array."""
        return from_byte_buffer(
            self.data[_is_non_whitespace(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        return self.spellings().dictionary_encode()

    def fingerprints(self, secret: bytes) -> np.ndarray:
        """Return a keyed 64-bit BLAKE2 hash of every word, hashing each distinct word once."""
        distinct_words = self.coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = b"".join([blake2s(secret + word).digest() for word in distinct_words])
        return np.frombuffer(hashes, np.uint64)[::4][self.coded.indices.to_numpy()]

    def windows(
        self,
        width: int,
        keep_short: bool = False,
        keying: FingerprintConfig = FingerprintConfig(),
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint, text index and word position of every ``width``-word window.

        With ``keep_short``, a non-empty text with fewer words produces a single window.
        """
        counts = self.counts
        text_ids, positions = explode_indices(counts)
        # Zero-pad after each text so that windows cannot cross into the next one.
        padded_idx = np.arange(len(text_ids)) + text_ids * width
        padded = np.zeros(len(text_ids) + (len(counts) + 1) * width, np.uint64)
        padded[padded_idx] = self.fingerprints(keying.secret)
        keys = np.zeros(len(padded) - width, np.uint64)
        for step in range(width):
            keys *= GOLDEN_RATIO_64
            keys += padded[step : step + len(keys)]
        last_start = np.maximum(counts - width, 0) if keep_short else counts - width
        is_valid = positions <= last_start[text_ids]
        return (
            mix64(keys[padded_idx[is_valid]] >> 64 - keying.bits),
            text_ids[is_valid],
            positions[is_valid],
        )

    def shingles(
        self, width: int, keying: FingerprintConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and text index of each text's distinct shingles, sorted by key then text.

        Distinct shingles within a text always get distinct keys. Two texts therefore share at least
        as many keys as shingles, even if fingerprints collide.
        """
        keys, text_ids, positions = self.windows(width, keep_short=True, keying=keying)
        keys >>= NUMBER_BITS
        order, codes = np.argsort(keys, stable=True), self.coded.indices.to_numpy()
        keys, text_ids = keys[order], text_ids[order]

        def get_word_codes(windows: np.ndarray) -> np.ndarray:
            first_word = self.offsets[text_ids[windows]] + positions[order[windows]]
            return codes.take(first_word[:, None] + np.arange(width), mode="clip")

        is_first = is_run_start(keys, text_ids)
        duplicates = np.flatnonzero(~is_first)
        if np.array_equal(get_word_codes(duplicates), get_word_codes(duplicates - 1)):
            return keys[is_first], text_ids[is_first]
        windows = np.column_stack(
            [keys.view(np.int64), text_ids, get_word_codes(np.arange(len(keys)))]
        )
        keys, text_ids = np.unique(windows, axis=0).T[:2]
        _, collision_ranks = explode_indices(runs(keys, text_ids)[1])
        keys = (keys | collision_ranks << 64 - NUMBER_BITS).view(np.uint64)
        order = np.lexsort((text_ids, keys))
        return keys[order], text_ids[order]


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    # Bytes are unsigned, so values below tab (0x09) wrap around to large values.
    return (data != SPACE) & (data - 0x09 > 0x0D - 0x09)
