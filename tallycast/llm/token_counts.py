"""Count unigram tokenizer tokens without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a word. Dynamic programming then tracks
only the best score and token count at each position, so no lattice or backtracking is needed.
Each task counts each distinct word once, and there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tallycast.llm.arrays import lengths_to_offsets
from tallycast.llm.batches import (
    WordCache,
    slice_batches,
    valid_utf8_text,
    with_arrow_columns,
)
from tallycast.llm.text import SPACE, from_byte_buffer, to_byte_buffer

# The unigram space marker, and how far below the lowest piece score an unknown character scores.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log scores.

    With ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8 byte.
    Otherwise, consecutive out-of-vocabulary characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    def __post_init__(self) -> None:
        if SPACE_MARK not in self.scores:
            raise ValueError("the space must be a piece")
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.scores):
            raise ValueError("a piece may hold spaces only at its start")

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramVocabulary:
        """Load the pieces and scores from a SentencePiece model.

        They are treated as a unigram vocabulary regardless of the model type, so counts for a BPE
        model will not match those produced by its merge rules.

        Raises:
            ValueError: The model normalises text beyond marking spaces and adding a leading one.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        probe = " AÅﬁ\t  z "
        if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(
                f"{path} normalises its input; give its pieces and normalised text"
            )
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_token_checks)
        }
        return cls(scores, any(map(model.is_byte, piece_ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the length of each text's best segmentation after prepending a space.

    Follows the ``tokenizers`` library's unigram model: scores are summed in double precision, and
    ties between paths to a position go to the one with the longer last piece. Null and empty texts
    have 0 tokens. Rows are processed independently, so null or duplicate ids and empty tables need
    no special handling. Texts are never truncated. An existing ``n_tokens`` column is replaced.
    """

    def count_batches(batches):
        count_words = WordCache(_PieceCounter(vocabulary).count_all)
        for batch in slice_batches(batches):
            words, offsets = _split_before_spaces(batch["text"])
            cumulative_counts = lengths_to_offsets(count_words(words).to_numpy())
            yield pa.record_batch({"n_tokens": np.diff(cumulative_counts[offsets])})

    return with_arrow_columns(docs, [valid_utf8_text()], count_batches, "n_tokens long")


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces, returning the words and each text's word offset.

    This is safe because no piece can span such a boundary.
    """
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data, bounds = to_byte_buffer(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    is_split[bounds] = True
    split_offsets = np.flatnonzero(is_split)
    return from_byte_buffer(data, split_offsets), np.searchsorted(split_offsets, bounds)


class _PieceCounter:
    """Token counter backed by a vocabulary's Aho-Corasick automaton, built once per task."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.characters = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score, False))
        self.automaton.make_automaton()

    def count_all(self, words: pa.Array) -> pa.Array:
        marked_words = pc.replace_substring(
            words.cast(pa.large_string()), " ", SPACE_MARK
        )
        return pa.array(
            map(self.count, marked_words.to_numpy(zero_copy_only=False)), pa.int64()
        )

    def count(self, word: str) -> int:
        # Matches are ordered by end position, then longest first, so ties go to the longest piece.
        matches = self.automaton.iter(word)
        if not self.characters.issuperset(word):
            unknown_piece = (1, self.unknown_score, True)
            unknown_matches = [
                (i, unknown_piece)
                for i, char in enumerate(word)
                if char not in self.characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Index i holds the best path ending at character i; index -1 holds the empty path.
        best_scores = [-np.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown = None
        for end, (length, score, is_unknown) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if not is_unknown:
                    counts[end] = counts[end - length] + 1
                elif self.byte_fallback:
                    counts[end] = counts[end - 1] + len(word[end].encode())
                else:
                    counts[end] = counts[end - 1] + (last_unknown != end - 1)
                    last_unknown = end
        return counts[len(word) - 1]
