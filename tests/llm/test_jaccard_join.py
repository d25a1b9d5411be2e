import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallycast.llm import components, jaccard_join, queries
from tallycast.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tallycast.llm.prefix_signatures import PrefixSignatureScheme
from tallycast.llm.text import FingerprintConfig, TokenizedTexts
from tests.llm.corpora import (
    HASH_COLLISION_WORDS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_duplicate_groups,
    patch_fingerprint_widths,
    generate_words,
    read_sample_table,
    connected_component_labels,
    words,
)


def brute_force_groups(rows, width, threshold_percent):
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = [word.encode().lower() for word in words(text)]
        starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
        shingle_sets[doc_id] = {
            b" ".join(tokens[start : start + width]) for start in starts
        }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x
        and 100 * min(len(x), len(y)) >= threshold_percent * max(len(x), len(y))
        and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    return sorted(
        (i, len(shingle_sets[i]), root)
        for i, root in connected_component_labels(shingle_sets, edges).items()
    )


@pytest.mark.parametrize("threshold", [Fraction(17, 20), Fraction(1, 2), Fraction(1)])
def test_sets_at_threshold_share_a_signature(threshold):
    scheme = PrefixSignatureScheme(threshold, (3, 6, 9))
    rng = np.random.default_rng(0)
    for _ in range(600):
        n_union = int(rng.integers(1, int(560 * threshold**2)))
        n_common = -int(-n_union * threshold // 1)
        keys = rng.integers(2**64, size=n_union, dtype=np.uint64)
        frequencies = rng.integers(rng.integers(2, 12), 13, size=n_union)
        if rng.random() < 0.5:
            # Worst case: the shingles unique to each set are the rarest, so they fill the prefixes.
            frequencies[::-1].sort()
        split = int(rng.integers(n_common, n_union + 1))
        signatures = []
        for indices in (np.arange(split), np.r_[:n_common, split:n_union]):
            indices = indices[np.lexsort((keys[indices], frequencies[indices]))]
            signatures.append(
                set(
                    scheme.signatures(keys[indices], frequencies[indices], len(indices))
                )
            )
        assert signatures[0] & signatures[1]


def test_single_shared_frequent_shingle_yields_no_candidate_pair():
    scheme = PrefixSignatureScheme(Fraction(4, 5), (3,))
    rng = np.random.default_rng(1)
    shingle_sets = rng.integers(2**64, size=(2, 100), dtype=np.uint64)
    shingle_sets[:, 0] = 7
    for frequency, is_candidate in ((2, True), (50, False)):
        a, b = (
            set(scheme.signatures(keys, np.full(100, frequency), 100))
            for keys in shingle_sets
        )
        assert bool(a & b) == is_candidate


@pytest.mark.parametrize(
    ("width", "percent", "tuning"),
    [
        (5, 80, {}),
        (2, 85, {"class_limits": (2, 9), "block_sets": 3, "slice_bytes": 2000}),
    ],
)
def test_groups_match_brute_force(spark, width, percent, tuning):
    rng = random.Random(width)
    chain = [generate_words(rng, 120, vocabulary=10**5)]
    long_doc = generate_words(rng, 40_000, vocabulary=10**6)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        " ".join(text)
        for text in (
            *generate_duplicate_groups(width),
            *chain,
            long_doc,
            apply_random_edits(rng, long_doc, 50),
        )
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "ÉA", "éa", "Éa"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-9))
    groups_df = group_near_duplicates(
        create_documents_df(spark, rows), width, percent / 100, **tuning
    )
    assert sorted(groups_df.collect()) == brute_force_groups(rows, width, percent)


def test_keeps_one_document_per_group_with_conflicting_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (3, None),
        (4, None),
        (None, "a b"),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"component_id": lit(0), "_later": lit(0)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 9 for row in deduplicated_df.collect()) == [
        1,
        1,
        3,
        4,
        9,
    ]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    ]
    actual = sorted(queries.jaccard_groups(spark, sample_dir).collect())
    assert actual == brute_force_groups(rows, 4, 85)


def test_hash_collision_words_are_not_grouped(spark):
    groups_df = group_near_duplicates(
        create_documents_df(spark, enumerate(HASH_COLLISION_WORDS))
    )
    assert sorted(groups_df.collect()) == [(0, 1, 0), (1, 1, 1)]


@pytest.mark.parametrize("bits", [2, 6, 64])
def test_hash_collisions_preserve_set_sizes_and_never_reduce_overlap(bits):
    texts = generate_duplicate_groups(1, n_families=6, largest=8, longest=60)
    tokenized = TokenizedTexts.of(pa.array(map(" ".join, texts), pa.string()))
    keys, row_indices = tokenized.shingles(3, FingerprintConfig(bits=bits))
    shingle_sets = [
        set(zip(*(text[i:] for i in range(min(3, len(text)))))) for text in texts
    ]
    hashed_sets = [set(keys[row_indices == i]) for i in range(len(texts))]
    assert list(map(len, hashed_sets)) == list(map(len, shingle_sets)) and len(
        keys
    ) == sum(map(len, shingle_sets))
    for a, b in combinations(range(len(texts)), 2):
        assert len(hashed_sets[a] & hashed_sets[b]) >= len(
            shingle_sets[a] & shingle_sets[b]
        )


@pytest.mark.parametrize("partitions", [1, 4])
def test_groups_are_exact_after_hash_collision_retry(spark, monkeypatch, partitions):
    attempts = patch_fingerprint_widths(monkeypatch, 4 + partitions)
    texts = [
        " ".join(text)
        for text in generate_duplicate_groups(2, n_families=8, largest=10, longest=60)
    ]
    rows = list(enumerate([*texts, *(f"lone{i}" for i in range(60))]))
    groups_df = group_near_duplicates(create_documents_df(spark, rows, partitions), 3)
    assert sorted(groups_df.collect()) == brute_force_groups(rows, 3, 80)
    assert len(attempts) == 2


def test_large_groups_and_star_graphs_do_not_skew_partitions(spark, spread_out):
    single_group_columns = {
        "family": col("id") % 1,
        "load": lit(1),
        "typicality": lit(0),
    }
    members_df = (
        spark.range(1, 4001)
        .withColumns(single_group_columns)
        .withColumnRenamed("id", "set_id")
    )
    star_edges_df = members_df.select("set_id", "family")
    for df in (
        jaccard_join._assign_family_blocks(members_df, 512),
        components._large_star(star_edges_df.toDF("high", "low")),
    ):
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) >= 4000 and max(partition_sizes) < 800
