import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from tallycast.llm import queries
from tallycast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    HASH_COLLISION_WORDS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_duplicate_groups,
    patch_fingerprint_widths,
    generate_words,
    read_sample_table,
    words,
)


def brute_force_substring_dedup(rows, window):
    """Yield (doc_id, retained words, removed count), dropping n-grams found under a smaller id."""

    def iter_ngrams(text):
        return enumerate(zip(*(words(text)[i:] for i in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in iter_ngrams(text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        removed = {
            pos + i
            for pos, ngram in iter_ngrams(text)
            if min_doc_ids[ngram] < doc_id
            for i in range(window)
        }
        yield doc_id, [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ], len(removed)


# The small slice size forces the two-step code path used for very large corpora.
@pytest.mark.parametrize(("window", "slice_bytes"), [(13, 2000), (3, 2**22)])
def test_substring_dedup_matches_brute_force(spark, window, slice_bytes):
    rng = random.Random(window)
    long_doc = generate_words(rng, 60_000, vocabulary=10**6)
    word_lists = [
        *generate_duplicate_groups(seed=window),
        long_doc,
        long_doc[17:],
        ["echo"] * 500,
        ["echo"] * 40,
    ]
    word_lists += [["z" * 300_000, *long_doc[:20]]] * 2
    texts = [
        "".join(word + rng.choice("    \n\t") for word in doc) for doc in word_lists
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], start=-50))
    cleaned = remove_repeated_passages(
        create_documents_df(spark, rows), window, slice_bytes
    ).collect()
    actual = sorted((row.doc_id, words(row.text), row.n_removed) for row in cleaned)
    assert actual == list(brute_force_substring_dedup(rows, window))
    assert all(
        row.text == dict(rows)[row.doc_id] for row in cleaned if not row.n_removed
    )


def test_handles_whitespace_null_or_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "p q r s"),
        (2, " x  y a b c\nz\tp q r w a b c "),
        (3, "q r s"),
        (3, "q r s"),
        (4, None),
        (None, "a b c"),
    ]
    colliding_cols = {
        name: lit("mine") for name in ("passages", "_owner", "_result", "n_words")
    }
    cleaned = remove_repeated_passages(
        create_documents_df(spark, rows).withColumns(colliding_cols), 3
    ).collect()
    assert all(
        row.passages == row["_owner"] == row["_result"] == "mine" for row in cleaned
    )
    assert sorted(
        (r.doc_id or 9, r.text, r.n_words, r.removed_spans) for r in cleaned
    ) == [
        (1, "a b c", 3, []),
        (1, "a b c", 3, []),
        (1, "p q r s", 4, []),
        (2, " x  y\nz w", 13, [(2, 5), (6, 9), (10, 13)]),
        (3, "", 3, [(0, 3)]),
        (3, "", 3, [(0, 3)]),
        (4, None, 0, []),
        (9, "a b c", 3, []),
    ]


def test_substring_dedup_query_hashes_retained_words(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    ]
    expected = {
        (
            doc_id,
            len(retained) + n_removed,
            n_removed,
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, retained, n_removed in brute_force_substring_dedup(rows, 13)
    }
    assert {
        row[:4] for row in queries.substring_dedup(spark, sample_dir).collect()
    } == expected


@pytest.mark.parametrize("partitions", [1, 3])
def test_removes_duplicate_despite_crafted_hash_collision(spark, partitions):
    prefix = " ".join(f"w{i}" for i in range(12))
    texts = [
        f"{prefix} {suffix}"
        for suffix in (*HASH_COLLISION_WORDS, HASH_COLLISION_WORDS[1])
    ]
    cleaned = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts), partitions)
    )
    assert [row.n_removed for row in sorted(cleaned.collect())] == [0, 0, 13]


@pytest.mark.parametrize("partitions", [1, 4])
def test_result_is_exact_with_narrow_fingerprints(spark, monkeypatch, partitions):
    attempts = patch_fingerprint_widths(monkeypatch, 3, 13)
    texts = [
        " ".join(doc)
        for doc in generate_duplicate_groups(3, n_families=12, largest=10, longest=60)
    ]
    # Some ids have several different texts.
    rows = [(i * 4 // 5, text) for i, text in enumerate(texts)]
    cleaned = remove_repeated_passages(
        create_documents_df(spark, rows, partitions), 4
    ).collect()
    actual = sorted((row.doc_id, words(row.text), row.n_removed) for row in cleaned)
    assert actual == sorted(brute_force_substring_dedup(rows, 4))
    assert len(attempts) == 3
