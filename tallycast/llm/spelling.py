"""Group the spelling variants in a vocabulary under their canonical forms.

Words are indexed in a trie by their letter count in each letter group. The upper levels of the trie
partition the vocabulary across the cluster: a word is stored in its own subtree and probes those
reachable by one count decrement and one increment. Tasks then search the lower levels depth first
and verify the candidates in the leaves (see ``count_trie``). Word pairs are aggregated within each
task rather than shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    struct,
    translate,
    try_multiply,
    when,
    xxhash64,
)

from tallycast.llm.batches import valid_utf8_text
from tallycast.llm.count_trie import CountTrie, CodePointWords
from tallycast.llm.workspace import Workspace
from tallycast.relational import broadcast_if_small
from tallycast.session import checkpoint

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
N_GROUPS = 16
# Approximate fan-out per trie level for a natural-language vocabulary.
BRANCHING_FACTOR = 2.5
# The upper-level counts are the digits of a subtree id. Digit overflow only merges subtrees.
RADIX = 4
TILE_KEY = ("subtree", "stored_block", "probe_block")
NEIGHBOURS_SCHEMA = "word string, n long, n_near long, near string, near_n long"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` Latin-1 letters.

    Only A to Z are lowercased. A null or empty ``text`` yields no words, long texts are not
    truncated, and rows with null or duplicate ids are included. Other columns are ignored.
    """
    matches = regexp_extract_all(
        valid_utf8_text(), lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    words = docs.select("doc_id", explode_outer(matches).alias("word")).dropna(
        subset="word"
    )
    word = col("word")
    # ``translate`` is slow, so apply it only to the few words that contain an uppercase letter.
    lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return words.withColumn(
        "word", when(word.rlike("[A-Z]"), lowercased).otherwise(word)
    )


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, filtered by minimum length and count."""
    counts = words.filter(length("word") >= min_length).groupBy("word").count()
    return counts.withColumnRenamed("count", "n").filter(col("n") >= min_count)


def group_spellings(
    counts: DataFrame, dominance: int = 10, block_words: int = 2**15
) -> DataFrame:
    """Find each word's canonical spelling, given a table of ``word`` and its count ``n``.

    Two words are *neighbours* if their Levenshtein distance in code points is 1. Returns one row
    per word with ``n``, its neighbour count ``n_near``, its ``form``, the form's count ``form_n``,
    and the ``root`` reached by following forms transitively. The form is the most frequent
    neighbour, with ties broken by code point order; it is null unless it is at least ``dominance``
    times as frequent as the word itself.

    Rows with a null word or without a positive count are dropped, and the counts of duplicate words
    are summed. Words may be empty or of any length and script. Other columns are ignored, and empty
    input gives empty output.

    Args:
        block_words: Target number of words indexed per task. It does not affect the result.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    valid_counts = counts.select(
        make_valid_utf8("word").alias("word"), col("n").cast("long")
    )
    valid_counts = valid_counts.filter(col("word").isNotNull() & (col("n") > 0))
    with Workspace(counts.sparkSession) as workspace:
        words = workspace.table(valid_counts.groupBy("word").agg(F.sum("n").alias("n")))
        groups = build_letter_groups(words)
        tiles = _build_tiles(words, groups, block_words, workspace)
        neighbours = tiles.groupBy(*TILE_KEY).applyInArrow(
            lambda tile: _search_tile(tile, groups), NEIGHBOURS_SCHEMA
        )

        rank = when(col("near").isNotNull(), struct(-col("near_n"), "near", "near_n"))
        form = when(
            col("best.near_n") >= try_multiply("n", lit(dominance)), col("best")
        )
        forms = workspace.table(
            neighbours.groupBy("word", "n")
            .agg(F.sum("n_near").alias("n_near"), F.min(rank).alias("best"))
            .withColumns({"form": form["near"], "form_n": form["near_n"]})
            .drop("best")
        )
        with_roots = forms.join(_resolve_roots(forms, workspace), "word", "left")
        root = coalesce("root", "word").alias("root")
        return checkpoint(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def build_letter_groups(words: DataFrame) -> list[str]:
    """Partition a vocabulary's letters into groups of similar total frequency.

    The number of distinct letters collected to the driver is bounded by the size of Unicode.
    """
    letters = words.select(explode(split("word", "")).alias("letter")).filter(
        "letter != ''"
    )
    groups = [""] * N_GROUPS
    weights = np.zeros(N_GROUPS)
    frequencies = letters.groupBy("letter").count().collect()
    for letter, count in sorted(frequencies, key=lambda row: (-row[1], row[0])):
        min_group = weights.argmin()
        groups[min_group] += letter
        weights[min_group] += count
    return groups


def _build_tiles(
    words: DataFrame, groups: Sequence[str], block_words: int, workspace: Workspace
) -> DataFrame:
    """Assign each word to its own subtree (``is_stored``) and to all reachable ones as a probe.

    The partitioning depth grows with the vocabulary. If a subtree is still skewed, for example by
    many anagrams, its stored words and probes are hashed into blocks, and the blocks cross joined.
    """
    n_subtrees = max(words.count() / block_words, 1)
    depth = min(math.ceil(math.log(n_subtrees, BRANCHING_FACTOR)), N_GROUPS)
    place_values = [RADIX**level for level in range(depth)]
    probe_offsets = [
        0,
        *(-value for value in place_values),
        *(high - low for low, high in combinations(place_values, 2)),
    ]

    def count_letters(group: str) -> Column:
        return (length("word") - length(translate("word", group, ""))).cast("long")

    subtree_id = sum(
        (count_letters(group) * value for group, value in zip(groups, place_values)),
        lit(0),
    )
    assignments = (
        workspace.table(words.withColumn("home", subtree_id))
        .select("*", posexplode(lit([0, *probe_offsets])).alias("visit", "move"))
        .withColumns(
            {"subtree": col("home") + col("move"), "is_stored": col("visit") == 0}
        )
    )
    is_stored = col("is_stored")
    block_counts = assignments.groupBy("subtree").agg(
        ceil(count_if(is_stored) / block_words).alias("n_stored"),
        ceil(count_if(~is_stored) / (4 * block_words)).alias("n_probes"),
    )
    non_empty_subtrees = broadcast_if_small(
        workspace.table(block_counts.filter("n_stored > 0"))
    )

    def select_by_side(stored: Column, probe: Column) -> Column:
        return when(is_stored, stored).otherwise(probe)

    n_stored = col("n_stored")
    n_probes = col("n_probes")
    other_block = col("other")
    own_block = pmod(xxhash64("word"), select_by_side(n_stored, n_probes))
    return (
        assignments.join(non_empty_subtrees, "subtree")
        .withColumn(
            "other", explode(sequence(lit(0), select_by_side(n_probes, n_stored) - 1))
        )
        .withColumns(
            {
                "stored_block": select_by_side(own_block, other_block),
                "probe_block": select_by_side(other_block, own_block),
            }
        )
        .select(*TILE_KEY, "is_stored", "word", "n")
    )


def _search_tile(tile: pa.Table, groups: Sequence[str]) -> pa.Table:
    """Return each word's neighbour count and most frequent neighbour within a tile."""
    tile = tile.sort_by([("n", "descending"), ("word", "ascending")])
    is_stored = tile["is_stored"].to_numpy()
    n_near = np.zeros(len(tile), np.int64)
    best_rows = np.full(len(tile), len(tile))
    for word_rows, neighbour_rows in _find_neighbour_pairs(
        tile["word"].combine_chunks(), is_stored, groups
    ):
        np.add.at(n_near, word_rows, 1)
        np.minimum.at(best_rows, word_rows, neighbour_rows)
    best_indices = pa.array(best_rows, mask=n_near == 0)
    neighbour_columns = {
        "near": tile["word"].take(best_indices),
        "near_n": tile["n"].take(best_indices),
    }
    summary = pa.table(
        {"word": tile["word"], "n": tile["n"], "n_near": n_near, **neighbour_columns}
    )
    return summary.filter(pc.or_(is_stored, n_near > 0))


def _find_neighbour_pairs(
    words: pa.Array, is_stored: np.ndarray, groups: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (word, neighbour) row indices, each ordered pair once across all tiles."""
    stored = np.flatnonzero(is_stored)
    probes = np.flatnonzero(~is_stored)
    trie = CountTrie(CodePointWords.of(words.take(stored)), groups)
    for probe_indices, match_indices, is_mutual in trie.near_pairs(
        CodePointWords.of(words.take(probes))
    ):
        yield probes[probe_indices], stored[match_indices]
        yield stored[match_indices[~is_mutual]], probes[probe_indices[~is_mutual]]


def _resolve_roots(forms: DataFrame, workspace: Workspace) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping."""
    roots = forms.select("word", col("form").alias("root")).dropna()
    while True:
        next_hops = roots.toDF("root", "further")
        joined = workspace.table(
            roots.join(broadcast_if_small(next_hops), "root", "left")
        )
        if joined.filter(col("further").isNotNull()).isEmpty():
            return roots
        roots = joined.select("word", coalesce("further", "root").alias("root"))
