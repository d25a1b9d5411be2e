"""Search one subtree of a frequency-vector trie for words at edit distance 1.

A word's frequency vector holds its letter count per letter group. A deletion decrements one count,
and a substitution decrements one and increments another, so a matching word's vector has at most
one *deficit* and one *surplus*. The search always applies the deficit first, so each pair of
distinct vectors is visited only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.arrays import mix64, lengths_to_offsets, runs, explode_indices

# Edit budget used by a search state: none, the deficit, or both the deficit and the surplus.
UNSPENT, DEFICIT, SURPLUS = range(3)
STATES_AT_ONCE = 2**15
ELEMENTS_AT_ONCE = 2**19


@dataclass(frozen=True)
class CodePointWords:
    """Words stored as one flat array of code points; word ``i`` starts at ``starts[i]``."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> CodePointWords:
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        return cls(code_points, lengths_to_offsets(lengths)[:-1], lengths)

    def frequency_vectors(self, groups: Sequence[str]) -> np.ndarray:
        """Count letters per group (rows) and word (columns). Every letter must be in a group."""
        alphabet = np.array(
            [ord(letter) for group in groups for letter in group], np.uint32
        )
        letter_to_group = np.zeros(int(alphabet.max(initial=0)) + 1, np.int64)
        letter_to_group[alphabet] = np.repeat(
            np.arange(len(groups)), [len(group) for group in groups]
        )
        n_words = len(self.lengths)
        flat_indices = letter_to_group[self.letters] * n_words + np.repeat(
            np.arange(n_words), self.lengths
        )
        return np.bincount(flat_indices, minlength=len(groups) * n_words).reshape(
            len(groups), n_words
        )

    def halves(self, gap: int) -> np.ndarray:
        """Hash each word's prefix (row 0) and suffix (row 1), skipping ``gap`` letters between."""
        word_ids, positions = explode_indices(self.lengths)
        hashed_lengths = np.maximum(self.lengths - gap, 0)
        ends = self.starts + self.lengths

        def cumulative_hash(distances: np.ndarray) -> np.ndarray:
            terms = mix64((distances + 1).astype(np.uint64) << 32 | self.letters)
            return np.cumsum(np.insert(terms, 0, 0))

        forward = cumulative_hash(positions)
        backward = cumulative_hash(self.lengths[word_ids] - positions)
        prefix_hashes = (
            forward[self.starts + hashed_lengths // 2] - forward[self.starts]
        )
        return np.stack(
            [prefix_hashes, backward[ends] - backward[ends - (hashed_lengths + 1) // 2]]
        )


class CountTrie:
    """A trie keyed by letter-group counts; each leaf holds the words with one frequency vector."""

    def __init__(self, words: CodePointWords, groups: Sequence[str]):
        self.words, self.groups = words, groups
        # Sorted edges per level, packed as (parent << 32 | count). An edge's index is its child id.
        self.levels = []
        nodes = np.zeros(len(words.lengths), np.int64)
        for counts in words.frequency_vectors(groups):
            edges, nodes = np.unique(nodes << 32 | counts, return_inverse=True)
            self.levels.append(edges)
        keys = (words.halves(0) + mix64(nodes.astype(np.uint64))).ravel()
        order = np.argsort(keys)
        self.leaf_keys = keys[order]
        self.leaf_words = order % max(len(nodes), 1)

    def near_pairs(
        self, probes: CodePointWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (probe id, word id, vectors are equal) for pairs at edit distance 1."""
        half_hashes = np.stack([probes.halves(0), probes.halves(1)])
        for probe_ids, leaves, budget_used in self._reachable_leaves(
            probes.frequency_vectors(self.groups)
        ):
            # A single edit leaves one half of a word unchanged, so looking up the half hashes
            # avoids comparing against every anagram in the leaf.
            is_deletion = (budget_used == DEFICIT).astype(int)
            keys = (
                half_hashes[is_deletion, :, probe_ids]
                + mix64(leaves.astype(np.uint64))[:, None]
            )
            match_starts = self.leaf_keys.searchsorted(keys)
            match_counts = self.leaf_keys.searchsorted(keys, "right") - match_starts
            cumulative_cost = lengths_to_offsets(
                match_counts.sum(axis=1) * (probes.lengths[probe_ids] + 1)
            )[:-1]
            for start, count in zip(*runs(cumulative_cost // ELEMENTS_AT_ONCE)):
                batch = slice(start, start + count)
                lookup_ids, match_offsets = explode_indices(match_counts[batch].ravel())
                candidates = self.leaf_words[
                    match_starts[batch].ravel()[lookup_ids] + match_offsets
                ]
                pairs = np.unique((start + lookup_ids // 2) << 32 | candidates)
                state_ids = pairs >> 32
                word_ids = pairs & 0xFFFFFFFF
                is_match = _is_one_edit_apart(
                    probes, probe_ids[state_ids], self.words, word_ids
                )
                state_ids = state_ids[is_match]
                yield probe_ids[state_ids], word_ids[is_match], budget_used[
                    state_ids
                ] == UNSPENT

    def _reachable_leaves(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (probe id, leaf, budget used) for leaves within budget, depth first."""
        root_states = np.zeros((3, vectors.shape[1]), np.int64)
        root_states[0] = np.arange(vectors.shape[1])
        stack = [(0, root_states)] if len(self.leaf_words) else []
        while stack:
            depth, states = stack.pop()
            if states.shape[1] > STATES_AT_ONCE:
                stack += [(depth, half) for half in np.array_split(states, 2, axis=1)]
            elif depth == len(self.levels):
                yield states
            else:
                stack.append(
                    (depth + 1, _descend(states, self.levels[depth], vectors[depth]))
                )


def _descend(states: np.ndarray, edges: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Follow each state's exact-count edge and, if budget remains, its deficit or surplus edge."""
    probe_ids, nodes, budget_used = states
    exact_keys = nodes << 32 | counts[probe_ids]
    branching = np.flatnonzero(budget_used < SURPLUS)
    edge_keys = np.concatenate(
        [
            exact_keys,
            exact_keys[branching] + np.where(budget_used[branching] == UNSPENT, -1, 1),
        ]
    )
    children = np.minimum(edges.searchsorted(edge_keys), len(edges) - 1)
    next_states = (
        np.concatenate([probe_ids, probe_ids[branching]]),
        children,
        np.append(budget_used, budget_used[branching] + 1),
    )
    matched = np.flatnonzero(edges[children] == edge_keys)
    return np.stack([column[matched] for column in next_states])


def _is_one_edit_apart(
    left: CodePointWords,
    left_ids: np.ndarray,
    right: CodePointWords,
    right_ids: np.ndarray,
) -> np.ndarray:
    """Return whether one substitution or deletion turns each left word into its right word."""
    pair_ids, positions = explode_indices(right.lengths[right_ids])
    left_indices = left.starts[left_ids][pair_ids] + positions
    right_letters = right.letters[right.starts[right_ids][pair_ids] + positions]
    differs = left.letters[left_indices] != right_letters

    first_mismatch = right.lengths[right_ids]
    np.minimum.at(first_mismatch, pair_ids[differs], positions[differs])
    length_diff = left.lengths[left_ids] - right.lengths[right_ids]
    shifted_indices = left_indices + length_diff[pair_ids] * (
        positions >= first_mismatch[pair_ids]
    )
    still_differs = left.letters[shifted_indices] != right_letters
    return (
        np.bincount(pair_ids[still_differs], minlength=len(left_ids)) + length_diff == 1
    )
