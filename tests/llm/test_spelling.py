"""Test spelling groups against a brute-force pairwise reference. All words are synthetic."""

import random
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallycast.llm import count_trie, spelling
from tallycast.llm.count_trie import CountTrie, CodePointWords
from tallycast.llm.spelling import count_words, group_spellings, extract_words
from tallycast.llm.workspace import Workspace
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import create_documents_df

COUNTS = "word string, n long"


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def build_expected_rows(counts, neighbours_by_word):
    """Build the expected rows from word counts and each word's neighbours at edit distance 1."""
    parents = {}
    for word, neighbours in neighbours_by_word.items():
        best = min(
            neighbours,
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        parents[word] = (
            best if neighbours and counts[best] >= 10 * counts[word] else None
        )

    def find_root(word):
        return word if parents[word] is None else find_root(parents[word])

    return [
        (
            word,
            parents[word],
            find_root(word),
            counts[word],
            len(neighbours_by_word[word]),
            counts.get(parents[word]),
        )
        for word in sorted(counts)
    ]


def brute_force_spelling_groups(counts):
    return build_expected_rows(
        counts, {a: [b for b in counts if is_one_edit_apart(a, b)] for a in counts}
    )


def run_group_spellings(spark, rows, **options):
    return to_sorted_tuples(
        group_spellings(spark.createDataFrame(list(rows), COUNTS), **options)
    )


@pytest.mark.parametrize("block_words", [2**15, 20])
def test_dense_vocabulary_matches_brute_force(spark, block_words):
    rng = random.Random(1)
    stems = ["".join(rng.choices("abcdefghijklmnopqrstéß漢𝔘", k=6)) for _ in range(40)]
    words = {"".join(rng.choices("abc", k=rng.randrange(7))) for _ in range(500)}
    for _ in range(600):
        stem, pos = rng.choice(stems), rng.randrange(6)
        words.add(
            stem[:pos]
            + rng.choice(["", *stem, "q", "z"])
            + stem[pos + rng.randrange(2) :]
        )
    counts = {
        word: rng.choice([1, 1, 2, 10, 20, 100, 1000, 10**4]) for word in sorted(words)
    }
    expected = brute_force_spelling_groups(counts)
    assert sum(parent not in (None, root) for _, parent, root, *_ in expected) > 20
    assert (
        run_group_spellings(spark, counts.items(), block_words=block_words) == expected
    )


def test_parents_ties_and_roots_match_hand_computed_example(spark):
    counts = {
        "recieve": 9,
        "receive": 900,
        "receve": 90,
        "recve": 9,
        "deceive": 900,
        "eceive": 91,
    }
    assert run_group_spellings(spark, [*counts.items(), ("xeceive", 90)]) == [
        ("deceive", None, "deceive", 900, 3, None),
        ("eceive", None, "eceive", 91, 3, None),
        ("receive", None, "receive", 900, 4, None),
        ("receve", "receive", "receive", 90, 3, 900),
        ("recieve", "receve", "receive", 9, 1, 90),
        ("recve", "receve", "receive", 9, 1, 90),
        ("xeceive", "deceive", "deceive", 90, 3, 900),
    ]


def test_long_parent_chain_resolves_to_root(spark):
    counts = {"a" * length: 10**length for length in range(19)}
    assert run_group_spellings(spark, counts.items()) == brute_force_spelling_groups(
        counts
    )


def test_handles_edge_case_words_and_counts(spark):
    long_word = "ab" * 5000
    rows = [
        (None, 5),
        ("zero", 0),
        ("none", None),
        ("", 1),
        ("x", 6),
        ("x", 4),
        (long_word, 30),
    ]
    counts_df = spark.createDataFrame([*rows, (long_word[1:], 3)], COUNTS)
    result = group_spellings(
        counts_df.withColumns({"form": lit(1), "subtree": lit("mine")})
    )
    assert to_sorted_tuples(result) == brute_force_spelling_groups(
        {"": 1, "x": 10, long_word: 30, long_word[1:]: 3}
    )
    assert run_group_spellings(spark, []) == []
    with pytest.raises(ValueError):
        group_spellings(counts_df, dominance=1)


def test_large_anagram_group_is_split_across_tiles(spark):
    anagrams = ["".join(letters) for letters in permutations("abcdef")]
    counts = dict.fromkeys(anagrams, 50) | {word[1:]: 5 for word in anagrams[::7]}
    assert run_group_spellings(
        spark, counts.items(), block_words=40
    ) == brute_force_spelling_groups(counts)
    counts_df = spark.createDataFrame(list(counts.items()), COUNTS)
    with Workspace(spark) as workspace:
        tiles = spelling._build_tiles(
            counts_df, spelling.build_letter_groups(counts_df), 40, workspace
        )
        tile_sizes = tiles.groupBy(*spelling.TILE_KEY).count()
        assert tile_sizes.agg(F.max("count")).first()[0] < len(counts) / 3


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abcd", max_size=5), unique=True, max_size=40),
    st.sampled_from([2, 2**15]),
)
def test_trie_emits_each_pair_in_one_direction_unless_flagged_mutual(words, batch_size):
    encoded = CodePointWords.of(pa.array(words, pa.string()))
    pairs = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(count_trie, "STATES_AT_ONCE", batch_size)
        patch.setattr(count_trie, "ELEMENTS_AT_ONCE", batch_size)
        for batch in CountTrie(encoded, ["ab", "c", "", "d"]).near_pairs(encoded):
            for probe, stored, is_mutual in zip(*batch):
                pairs += (
                    [(probe, stored)]
                    if is_mutual
                    else [(probe, stored), (stored, probe)]
                )
    candidates = permutations(enumerate(words), 2)
    assert sorted(pairs) == [
        (i, j) for (i, left), (j, right) in candidates if is_one_edit_apart(left, right)
    ]


def test_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    texts = [None, "", "ÉTÉ, Straße2×2 ωab", "straße " * 50_000, "ÉTÉ"]
    docs = create_documents_df(spark, [(None, text) for text in texts]).withColumn(
        "word", lit(7)
    )
    assert to_sorted_tuples(
        count_words(extract_words(docs), min_length=1, min_count=1)
    ) == [*(("ab", 1), ("straße", 50_001), ("ÉtÉ", 2), ("×", 1))]
    assert to_sorted_tuples(count_words(extract_words(docs, 3), min_length=4)) == [
        ("straße", 50_001)
    ]
