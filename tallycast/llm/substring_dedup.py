"""Remove passages that already occur in an earlier document, using Aho-Corasick automata.

1. All word windows are fingerprinted and shuffled by fingerprint to find those that recur in
   another document. Adjacent windows are merged into passages.
2. Each passage is extracted from its source document once, however many later documents repeat it.
   Matches are verified on the words, and documents affected by a hash collision are retried with
   new fingerprints.
3. The corpus is split into shards of documents. Each shard compiles its repeated passages into an
   Aho-Corasick automaton and scans all its documents with it. Only these exact word matches
   determine what is removed.

Because automata are sharded by the documents that need them, every document is scanned by exactly
one, and the work stays linear in the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    struct,
    transform,
)

from tallycast.llm.arrays import is_run_start, lengths_to_offsets, runs
from tallycast.llm.batches import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    slice_batches,
    with_arrow_columns,
)
from tallycast.llm.frames import unique_column_name
from tallycast.llm.parcels import RecordShuffle, SlicePlan, select_texts_with_id
from tallycast.llm.text import FingerprintConfig, TokenizedTexts
from tallycast.llm.workspace import Workspace
from tallycast.relational import broadcast_if_small, join_salted
from tallycast.session import checkpoint

SHARD_BYTES = 2**19
WINDOWS_PER_PASSAGE = 128
BITS_PER_LETTER = 5

# A position's low bits hold the word offset; its high bits distinguish texts that share an id.
POSITION_BITS = 32
OCCURRENCE_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8"), ("position", "i8")])
REPEAT_DTYPE = np.dtype(
    [("doc_id", "i8"), ("source_id", "i8"), ("shift", "i8"), ("position", "i8")]
)
PASSAGE_KEY = ["source_id", "start", "end"]
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RESULT_SCHEMA = """
    text string, n_words long, n_removed long,
    removed_spans array<struct<start: long, end: long>>"""


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, so the first document keeps a passage, and repeats within a single
    document are retained.

    Returns every input row with its remaining ``text``, ``n_words`` (before removal), ``n_removed``
    and ``removed_spans`` (word positions, end exclusive). Retained text keeps its whitespace.
    Null, empty and short texts are returned unchanged, as are rows with a null id, which are never
    used as a source. Rows that share an id are not deduplicated against each other. Long texts are
    not truncated, existing columns with the output names are replaced, and empty input gives empty
    output.

    The result is exact even if fingerprints collide. A collision costs one more pass over the
    corpus, which becomes likely beyond 2 ** 32 windows.

    Args:
        slice_bytes: Bytes of text that a task fingerprints at once. It bounds memory use and does
            not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts_with_id(docs)
    with Workspace(docs.sparkSession) as workspace:
        doc_passages = checkpoint(
            _find_verified_passages(texts, window, slice_bytes, workspace)
        )

    id_col = unique_column_name(docs, "owner")
    passages_col = unique_column_name(docs, "passages")
    joined = docs.join(
        doc_passages.toDF(id_col, passages_col), col("doc_id") == col(id_col), "left"
    )
    inputs = [
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        col(passages_col).alias("passages"),
    ]

    def scan_batches(batches):
        return (_scan_shard(shard) for shard in slice_batches(batches, SHARD_BYTES))

    return with_arrow_columns(joined, inputs, scan_batches, RESULT_SCHEMA).drop(
        id_col, passages_col
    )


def _find_verified_passages(
    texts: DataFrame, window: int, slice_bytes: int, workspace: Workspace
) -> DataFrame:
    """For each document, find passages of earlier documents that cover all its repeated windows.

    Fingerprinting yields a candidate passage for every repeated window, but a hash collision can
    yield the wrong one. Each document is retried with new fingerprints until all its candidates
    pass verification.
    """
    has_duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1").count() > 0
    slice_plan = SlicePlan.of(texts, slice_bytes)
    verified = []
    collision_ids = None
    for keying in FingerprintConfig.attempts():
        versioned_texts = texts.withColumn(
            "version", _text_version_hash(keying, has_duplicate_ids)
        )
        candidates = _find_candidate_passages(
            versioned_texts, window, slice_plan, keying
        )
        candidates = workspace.table(
            candidates
            if collision_ids is None
            else candidates.join(collision_ids, "doc_id")
        )
        passages = workspace.table(_extract_passage_texts(texts, candidates))
        matches = workspace.table(
            join_salted(candidates, passages, PASSAGE_KEY, "doc_id")
            .groupBy("doc_id")
            .agg(collect_list(struct("source_id", "passage", "places")).alias("claims"))
        )
        collision_ids = workspace.table(_find_collision_ids(versioned_texts, matches))
        source_passages = transform("claims", lambda match: match.dropFields("places"))
        verified.append(
            matches.join(collision_ids, "doc_id", "left_anti").select(
                "doc_id", source_passages
            )
        )
        if collision_ids.isEmpty():
            break
    return reduce(DataFrame.union, verified)


def _text_version_hash(keying: FingerprintConfig, has_duplicate_ids: bool) -> Column:
    """Return a 28-bit hash that distinguishes texts sharing an id, or 0 if all ids are unique."""
    digest = sha2(concat_ws("", lit(keying.secret.hex()), "text"), 256)
    return (conv(left(digest, lit(7)), 16, 10) if has_duplicate_ids else lit(0)).cast(
        "long"
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, slice_plan: SlicePlan, keying: FingerprintConfig
) -> DataFrame:
    """For each document, find word ranges of earlier ones that match by hash at ``places``."""
    by_window = RecordShuffle(slice_plan, OCCURRENCE_DTYPE, "key")
    by_document = RecordShuffle(slice_plan, REPEAT_DTYPE, "doc_id")
    occurrences = slice_plan.send(
        texts, partial(_emit_window_occurrences, window, keying, by_window, by_document)
    )
    repeats = by_window.relay(occurrences, partial(_match_occurrences, by_document))
    schema = "doc_id long, source_id long, start long, end long, places array<long>"
    return by_document.receive(repeats, partial(_merge_windows, window), schema)


def _emit_window_occurrences(
    window: int,
    keying: FingerprintConfig,
    by_window: RecordShuffle,
    by_document: RecordShuffle,
    batch: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Emit each window for its first document in the slice, and match later documents locally.

    This map-side combine keeps a passage shared by most documents from skewing the shuffle.
    """
    keys, rows, positions = TokenizedTexts.of(batch["text"]).windows(
        window, keying=keying
    )
    positions |= (batch["version"].to_numpy() << POSITION_BITS)[rows]
    order = np.argsort(keys, stable=True)
    keys, positions = keys[order], positions[order]
    doc_ids = batch["doc_id"].to_numpy()[rows[order]]
    yield by_document.pack(
        ahead=True, **_link_to_first_occurrence(keys, doc_ids, positions)
    )
    is_first_doc = doc_ids == doc_ids[np.repeat(*runs(keys))]
    yield by_window.pack(
        key=keys[is_first_doc],
        doc_id=doc_ids[is_first_doc],
        position=positions[is_first_doc],
    )


def _match_occurrences(
    by_document: RecordShuffle, sightings: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(sightings["key"])
    _, lengths = runs(sightings["key"][order])
    duplicates = sightings[order[np.repeat(lengths > 1, lengths)]]
    return by_document.pack(
        **_link_to_first_occurrence(
            *_sorted_unique_rows([duplicates[name] for name in OCCURRENCE_DTYPE.names])
        )
    )


def _link_to_first_occurrence(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Link windows in later documents to their first occurrence. Input is sorted by key and id."""
    first = np.repeat(*runs(keys))
    is_later_doc = doc_ids > doc_ids[first]
    sources = first[is_later_doc]
    return {
        "doc_id": doc_ids[is_later_doc],
        "source_id": doc_ids[sources],
        "shift": positions[is_later_doc] - positions[sources],
        "position": positions[sources],
    }


def _merge_windows(window: int, repeats: np.ndarray) -> pa.Table:
    """Merge windows that are consecutive in both documents into distinct passages.

    Long passages are split at fixed offsets, so near-duplicates of a source share the same chunks.
    """
    doc_ids, source_ids, shifts, positions = _sorted_unique_rows(
        [repeats[name] for name in REPEAT_DTYPE.names]
    )
    run_keys = positions - np.arange(len(positions))
    first, lengths = runs(
        doc_ids, source_ids, shifts, run_keys, positions // WINDOWS_PER_PASSAGE
    )
    starts = positions[first] % 2**POSITION_BITS
    ends = starts + lengths + window - 1
    match_positions = positions[first] + shifts[first]
    *key_columns, match_positions = _sorted_unique_rows(
        [doc_ids[first], source_ids[first], starts, ends, match_positions]
    )
    first, counts = runs(*key_columns)
    match_positions = pa.ListArray.from_arrays(
        lengths_to_offsets(counts), match_positions
    )
    return pa.table(
        [*(column[first] for column in key_columns), match_positions],
        ["doc_id", *PASSAGE_KEY, "places"],
    )


def _sorted_unique_rows(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Sort the rows lexicographically and drop duplicates."""
    order = np.lexsort(columns[::-1])
    order = order[is_run_start(*(column[order] for column in columns))]
    return [column[order] for column in columns]


def _extract_passage_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the text of each distinct word range from its source document."""
    ranges = candidates.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set(struct("start", "end")).alias("ranges")
    )

    def extract_ranges(batches):
        for batch in slice_batches(batches, SHARD_BYTES):
            words = TokenizedTexts.of(batch["text"])
            rows = batch["ranges"].value_parent_indices().to_numpy()
            starts, ends = (
                field.to_numpy() for field in batch["ranges"].flatten().flatten()
            )
            # A range can be out of bounds only if it belongs to another row with the same id.
            in_bounds = ends <= words.counts[rows]
            rows = rows[in_bounds]
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            word_offsets = words.offsets[rows]
            byte_ranges = zip(
                words.starts[word_offsets + starts], words.ends[word_offsets + ends - 1]
            )
            passages = pa.array(
                [words.data[a:b].tobytes() for a, b in byte_ranges], pa.binary()
            )
            columns = [batch["doc_id"].take(rows), starts, ends, passages]
            yield pa.record_batch(columns, [*PASSAGE_KEY, "passage"])

    schema = "source_id long, start long, end long, passage binary"
    return texts.join(ranges, "doc_id").mapInArrow(extract_ranges, schema).distinct()


def _find_collision_ids(versioned_texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ids of documents with a position at which every candidate fails verification.

    With duplicate ids, one position can have several candidates.
    """

    def verify_batches(batches):
        return map(_verify_matches, slice_batches(batches, SHARD_BYTES))

    matched_texts = versioned_texts.join(
        broadcast_if_small(matches.select("doc_id")), "doc_id", "left_semi"
    )
    with_passages = matched_texts.join(
        matches.select("doc_id", "claims.passage", "claims.places"), "doc_id"
    )
    return (
        limit_arrow_batch_size(with_passages)
        .mapInArrow(verify_batches, "doc_id long, place long, holds boolean")
        .groupBy("doc_id", "place")
        .agg(bool_or("holds").alias("holds"))
        .filter("NOT holds")
        .select("doc_id")
        .distinct()
    )


def _verify_matches(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Check whether each document contains its candidate passages at the expected positions."""
    parts = [
        part.cast(pa.large_binary())
        for part in (shard["text"], shard["passage"].flatten())
    ]
    encoded, code_width = _encode_words(TokenizedTexts.of(pa.concat_arrays(parts)))
    position_lists = shard["places"].flatten()
    passage_indices = position_lists.value_parent_indices()
    positions = position_lists.flatten()
    rows = shard["places"].value_parent_indices().take(passage_indices)
    versions, starts = np.divmod(positions.to_numpy(), 2**POSITION_BITS)
    text_matches = [
        encoded[row].startswith(encoded[len(shard) + passage], start * code_width)
        for row, passage, start in zip(
            rows.to_pylist(), passage_indices.to_pylist(), starts.tolist()
        )
    ]
    is_verified = np.array(text_matches, bool) & (
        versions == shard["version"].take(rows).to_numpy()
    )
    return pa.record_batch(
        {"doc_id": shard["doc_id"].take(rows), "place": positions, "holds": is_verified}
    )


def _scan_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build an automaton from a shard's passages, scan its documents and remove the matches."""
    source_ids, passages = shard["passages"].flatten().flatten()
    texts = shard["text"].cast(pa.large_binary())
    words = TokenizedTexts.of(
        pa.concat_arrays([texts, passages.cast(pa.large_binary())])
    )
    encoded, code_width = _encode_words(words)

    automaton = ahocorasick.Automaton()
    # Insert in descending order so that the smallest source id wins for duplicate passages.
    for source_id, passage in sorted(
        zip(source_ids.to_pylist(), encoded[len(shard) :])
    )[::-1]:
        automaton.add_word(passage, (source_id, len(passage) // code_width))
    automaton.make_automaton()

    cleaned_texts = texts.to_pylist()
    removed_spans = [[] for _ in range(len(shard))]
    for row, doc_id in enumerate(shard["doc_id"].to_pylist()):
        if doc_id is None or not len(automaton):
            continue
        removed_spans[row] = _merge_spans(
            [
                (end_index // code_width + 1 - length, end_index // code_width + 1)
                for end_index, (source_id, length) in automaton.iter(encoded[row])
                if source_id < doc_id
            ]
        )
        if removed_spans[row]:
            cleaned_texts[row] = _remove_spans(words, row, removed_spans[row])
    return pa.record_batch(
        {
            "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            "n_words": words.counts[: len(shard)],
            "n_removed": [
                sum(end - start for start, end in spans) for spans in removed_spans
            ],
            "removed_spans": pa.array(removed_spans, SPANS_TYPE),
        }
    )


def _encode_words(words: TokenizedTexts) -> tuple[list[str], int]:
    """Encode each distinct word as a short fixed-width code; return the texts and the code width.

    The first letter of a code uses a separate alphabet, so a match cannot begin inside a word.
    Short codes keep the automaton shallow regardless of word length.
    """
    dictionary_array = words.coded
    shifts = np.arange(
        0,
        max(len(dictionary_array.dictionary).bit_length(), 1),
        BITS_PER_LETTER,
        np.int32,
    )
    letters = (dictionary_array.indices.to_numpy()[:, None] >> shifts).astype(
        np.uint8
    ) % 2**BITS_PER_LETTER
    letters[:, 0] += 2**BITS_PER_LETTER
    encoded = letters.tobytes().decode("ascii")
    offsets = (words.offsets * len(shifts)).tolist()
    return [encoded[start:end] for start, end in zip(offsets, offsets[1:])], len(shifts)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    words: TokenizedTexts, row: int, spans: list[tuple[int, int]]
) -> bytes:
    """Remove word spans from a text.

    An interior gap is replaced by a newline if it contained one, and by a space otherwise.
    """
    word_range = slice(words.offsets[row], words.offsets[row + 1])
    starts = words.starts[word_range]
    ends = words.ends[word_range]
    parts = []
    cursor = words.bounds[row]
    text_end = words.bounds[row + 1]
    for start, end in spans:
        gap_start = ends[start - 1] if start else cursor
        parts.append(words.data[cursor:gap_start].tobytes())
        cursor = starts[end] if end < len(starts) else text_end
        if start and end < len(starts):
            parts.append(b"\n" if ord("\n") in words.data[gap_start:cursor] else b" ")
    return b"".join([*parts, words.data[cursor:text_end].tobytes()])
