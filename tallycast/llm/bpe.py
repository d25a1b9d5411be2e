"""Byte-pair encoding and decoding using vectorised NumPy merge rounds.

The symbols of many words are stored in one flat array. In each round, every word merges its
lowest-ranked pair; ranks are looked up by binary search over the vocabulary's sorted pair keys.
Each task encodes a distinct word only once. No shuffle is required.

Vocabularies are ``tokenizers`` JSON files, and the token ids match that library exactly. Two kinds
are supported: byte-level vocabularies that preserve whitespace, and vocabularies that drop
whitespace, lowercase the text and use an end-of-word suffix.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallycast.llm.arrays import lengths_to_offsets, runs, explode_indices
from tallycast.llm.batches import (
    SLICE_BYTES,
    WordCache,
    slice_batches,
    valid_utf8_text,
    with_arrow_columns,
)
from tallycast.llm.text import SPACE, TokenizedTexts, from_byte_buffer, to_byte_buffer

NO_MERGE = np.iinfo(np.int32).max

# The pre-tokenization regex of byte-level vocabularies, and the bytes that map to themselves.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
NON_LATIN_PATTERN = r"[^\x00-\x{024F}]"


def encode(docs: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Add a ``token_ids`` column, without inserting special tokens, truncating or padding.

    Null or empty text yields no ids. Special tokens that appear in the text map to their ids.
    Rows are processed independently, so null or duplicate ids, empty DataFrames and texts of any
    length are supported. As in ``decode``, an existing column with the output name is overwritten.
    """
    codec = BytePairCodec.load(vocab_path)

    def encode_batches(batches):
        encode_texts = codec.encoder()
        for batch in slice_batches(batches):
            yield pa.record_batch({"token_ids": encode_texts(batch["text"])})

    return with_arrow_columns(
        docs, [valid_utf8_text()], encode_batches, "token_ids array<int>"
    )


def decode(df: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. The end-of-word suffix, if the vocabulary has one, decodes to a space.
    """
    codec = BytePairCodec.load(vocab_path)

    def decode_batches(batches):
        for batch in slice_batches(batches, SLICE_BYTES // 4, "token_ids"):
            yield pa.record_batch({"decoded": codec.decode(batch["token_ids"])})

    token_ids = col("token_ids").cast("array<long>").alias("token_ids")
    return with_arrow_columns(df, [token_ids], decode_batches, "decoded string")


def round_trip(docs: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, to check how a vocabulary alters a corpus."""
    codec = BytePairCodec.load(vocab_path)

    def round_trip_batches(batches):
        encode_texts = codec.encoder()
        for batch in slice_batches(batches):
            token_ids = encode_texts(batch["text"])
            yield pa.record_batch(
                {"token_ids": token_ids, "decoded": codec.decode(token_ids)}
            )

    return with_arrow_columns(
        docs,
        [valid_utf8_text()],
        round_trip_batches,
        "token_ids array<int>, decoded string",
    )


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into special tokens and words, each of which is merged independently."""

    pattern: str
    lowers: bool
    specials: tuple[str, ...]

    @classmethod
    def of(cls, spec: dict) -> PreTokenizer:
        """Parse the normalizer and pre-tokenizer config; raise ``ValueError`` if unsupported."""
        added_tokens = spec["added_tokens"]
        specials = tuple(
            sorted((token["content"] for token in added_tokens), key=len, reverse=True)
        )
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option] for token in added_tokens for option in unsupported_options
        ) or not all(
            regex.fullmatch(r"[<\[]\S*\p{L}\S*", special) for special in specials
        ):
            raise ValueError(
                "added tokens must be bracketed names that are matched as they stand"
            )
        match spec["normalizer"], spec["pre_tokenizer"]:
            case None, {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }:
                return cls(BYTE_LEVEL_PATTERN, False, specials)
            case {"normalizers": normalizers}, {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if (
                normalizers == LOWERCASE_NORMALIZERS
            ):
                return cls(pattern, True, specials)
        raise ValueError(
            "this vocabulary's normalizer or pre-tokenizer is not supported"
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts cheaply at safe word boundaries; return the chunks and per-text offsets."""
        if self.lowers:
            tokenized = TokenizedTexts.of(texts)
            return tokenized.spellings(), tokenized.offsets
        data, text_offsets = to_byte_buffer(texts)
        spaces = np.flatnonzero(data[3:] == SPACE) + 3
        # A space starts a word unless it follows whitespace. In UTF-8, non-ASCII whitespace
        # begins with the byte C2, E1, E2 or E3.
        prev1, prev2, prev3 = (data[spaces - lag] for lag in (1, 2, 3))
        may_follow_whitespace = (
            (prev1 <= SPACE) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~may_follow_whitespace]] = is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return from_byte_buffer(data, chunk_offsets), np.searchsorted(
            chunk_offsets, text_offsets
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words and special tokens.

        Outside Latin script, character classes and case mappings vary between Unicode versions, so
        those chunks take a slower path that uses the ``tokenizers`` library's own Unicode tables.
        """
        chunks = chunks.cast(pa.large_string())
        escaped_specials = [regex.escape(special) for special in self.specials]
        slow_path_mask = pc.match_substring_regex(
            chunks, "|".join([NON_LATIN_PATTERN, *escaped_specials])
        )
        find_words = regex.compile(self.pattern).findall
        split_on_specials = regex.compile(
            f"({'|'.join(escaped_specials) or '(?!)'})"
        ).split
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(self.pattern), "removed", True
        )
        normalizers = [tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()]
        normalize = (
            tokenizers.normalizers.Sequence(normalizers).normalize_str
            if self.lowers
            else str
        )

        def split_with_tokenizers(chunk: str) -> list[str]:
            words = []
            for part in split_on_specials(chunk):
                if part in self.specials:
                    words.append(part)
                else:
                    words += [
                        word for word, _ in splitter.pre_tokenize_str(normalize(part))
                    ]
            return words

        lowercase = self.lowers
        words = [
            (
                split_with_tokenizers(chunk)
                if use_slow_path
                else find_words(chunk.lower() if lowercase else chunk)
            )
            for chunk, use_slow_path in zip(
                chunks.to_numpy(zero_copy_only=False),
                np.asarray(slow_path_mask).tolist(),
            )
        ]
        return pa.array(words, pa.list_(pa.large_string()))


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merges: sorted pair keys, their ranks, and the merged id per rank."""

    keys: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def of(cls, model: dict) -> MergeTable:
        """Parse the merges in a model config; raise ``ValueError`` if they are out of order."""
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rows = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left, right, merged = np.array(rows, np.int64).reshape(-1, 3).T
        rank_by_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_id[merged] = np.arange(len(merged))
        # Each merge must rank after the merges that produce its inputs. Otherwise, merging all
        # occurrences of a pair at once would not be equivalent to merging them sequentially.
        if (
            np.maximum(rank_by_id[left], rank_by_id[right]) >= np.arange(len(merged))
        ).any():
            raise ValueError("a merge must come after those that make its parts")
        keys = left << 32 | right
        order = np.argsort(keys)
        # Append a sentinel key so that binary search results are always in bounds.
        keys = np.append(keys[order], np.iinfo(np.int64).max)
        return cls(
            keys, np.append(order, NO_MERGE).astype(np.int32), merged.astype(np.int32)
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``NO_MERGE`` if it has none."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], NO_MERGE)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fully merge the non-empty words delimited by ``offsets``; return ids and new offsets."""
        output_ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        lengths = np.diff(offsets)
        symbols, ranks = symbols.copy(), self.rank(symbols, np.roll(symbols, -1))
        while len(symbols):
            word_offsets = lengths_to_offsets(lengths)
            ranks[word_offsets[1:] - 1] = NO_MERGE
            word_min_ranks = np.minimum.reduceat(ranks, word_offsets[:-1])
            min_ranks = np.repeat(word_min_ranks, lengths)
            is_active = min_ranks != NO_MERGE
            finished = np.flatnonzero(~is_active)
            output_ids[positions[finished]] = symbols[finished]

            matches = np.flatnonzero(is_active & (ranks == min_ranks))
            # Overlapping occurrences, as in 'aaa', are merged left to right.
            matches = matches[
                explode_indices(runs(matches - np.arange(len(matches)))[1])[1] % 2 == 0
            ]
            symbols[matches] = self.merged_ids[ranks[matches]]
            ranks[matches] = -1
            is_active[matches + 1] = False
            lengths = np.add.reduceat(is_active, word_offsets[:-1], dtype=np.int32)
            lengths = lengths[lengths > 0]
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            positions = positions[remaining]

            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate((merged - 1, merged))
            ranks[stale] = self.rank(
                symbols[stale], symbols.take(stale + 1, mode="wrap")
            )
        return output_ids[output_ids >= 0], lengths_to_offsets(output_ids >= 0)[offsets]


@dataclass(frozen=True)
class BytePairCodec:
    """A parsed vocabulary that is serialised to tasks. Its size is independent of the data."""

    splitter: PreTokenizer
    merges: MergeTable
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    special_ids: np.ndarray
    spellings: pa.Array

    @classmethod
    def load(cls, path: str | Path) -> BytePairCodec:
        """Load a vocabulary file. The file only needs to exist on the driver.

        Raises:
            ValueError: The file describes a tokenizer whose output cannot be reproduced exactly.
        """
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(f"{path} is not a plain byte-pair vocabulary")
        pre_tokenizer = PreTokenizer.of(spec)
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}

        placeholders = map(chr, range(0x100, 0x200))
        byte_to_char = [
            chr(byte) if byte in PRINTABLE_BYTES else next(placeholders)
            for byte in range(256)
        ]
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_to_char)}
        token_bytes = [b""] * (max((vocab | added_tokens).values()) + 2)
        for token, token_id in vocab.items():
            token_text = token.replace(word_suffix, " ") if word_suffix else token
            token_bytes[token_id] = token_text.translate(char_to_byte).encode("latin-1")
        for token, token_id in added_tokens.items():
            token_bytes[token_id] = token.encode()
        return cls(
            pre_tokenizer,
            MergeTable.of(model),
            np.array([vocab[char] for char in byte_to_char], np.int32),
            np.array([vocab[char + word_suffix] for char in byte_to_char], np.int32),
            np.array(
                [added_tokens[special] for special in pre_tokenizer.specials], np.int32
            ),
            pa.array(token_bytes, pa.large_binary()),
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to token ids and caches encoded chunks."""
        encode_chunks = WordCache(self._encode_chunks)

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            chunks, offsets = self.splitter.chunks(texts)
            encoded = encode_chunks(chunks)
            return pa.ListArray.from_arrays(
                encoded.offsets.take(offsets), encoded.values
            )

        return encode_texts

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        chunk_words = self.splitter.words(chunks)
        dict_encoded = chunk_words.values.dictionary_encode()
        special_index = pc.index_in(
            dict_encoded.dictionary, pa.array(self.splitter.specials, pa.large_string())
        )
        # Replace each special token with a single-symbol placeholder so that no merge applies.
        data, offsets = to_byte_buffer(
            pc.if_else(special_index.is_valid(), "?", dict_encoded.dictionary)
        )
        symbols = self.byte_ids[data]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self.last_byte_ids[data[word_ends]]
        symbols[word_ends[np.asarray(special_index.is_valid())]] = self.special_ids[
            special_index.drop_null()
        ]
        ids, offsets = self.merges.merge(symbols, offsets)
        word_tokens = pa.ListArray.from_arrays(offsets, ids).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(chunk_words.offsets), word_tokens.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.spellings) - 1
        valid_ids = np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        data, offsets = to_byte_buffer(self.spellings.take(valid_ids))
        text_offsets = offsets[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        return pa.array(texts, pa.string())
