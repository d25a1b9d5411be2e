"""Test fingerprints against a reference based on paragraph sets. All texts are synthetic."""

import hashlib
import random

from pyspark.sql.functions import (
    col,
    length,
    lit,
    sequence,
    spark_partition_id,
    transform,
    xxhash64,
)

from tallycast.llm import bloom_lookup, fingerprints
from tallycast.llm.fingerprints import (
    resolve_changed_paragraphs,
    compare_versions,
    with_fingerprints,
)
from tallycast.session import checkpoint
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, physical_plan

PAIRS_SCHEMA = "old_id long, new_id long"
RESULT_COLUMNS = ("old_id", "new_id", "removed", "added", "likeness")


def digests(text):
    lines = {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {""}
    hashes = (hashlib.sha256(line.encode()).digest() for line in lines)
    return {int.from_bytes(digest[:8], signed=True) for digest in hashes}


def jaccard_similarity(old_text, new_text):
    old, new = digests(old_text), digests(new_text)
    return len(old & new) / len(old | new) if old | new else 1.0


def compare_with_sets(texts, pairs):
    def diff_digests(left_id, right_id):
        return sorted(digests(texts[left_id]) - digests(texts[right_id]))

    return [
        (
            a,
            b,
            diff_digests(a, b),
            diff_digests(b, a),
            jaccard_similarity(texts[a], texts[b]),
        )
        for a, b in sorted(pairs)
    ]


def run_compare_versions(spark, rows, pairs):
    versions_df = checkpoint(with_fingerprints(create_documents_df(spark, rows)))
    return compare_versions(spark.createDataFrame(pairs, PAIRS_SCHEMA), versions_df)


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_recovers_differences_of_varying_sizes(spark):
    rng, texts = random.Random(1), []
    for _ in range(150):
        old = rng.sample(range(10**6), rng.choice([1, 3, 10, 40, 150]))
        unchanged = rng.sample(old, rng.randrange(len(old) + 1))
        texts += [
            make_paragraphs(old),
            make_paragraphs(
                unchanged + rng.sample(range(10**6), rng.choice([0, 1, 4, 30]))
            ),
        ]
    pairs = [(i, i + 1) for i in range(len(texts) - 1)]
    result_df = run_compare_versions(spark, enumerate(texts), pairs)
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == compare_with_sets(
        texts, pairs
    )
    assert {24, 96, 384} <= {row.n_cells for row in result_df.collect()}


def test_iblt_size_scales_with_difference_not_document_length(spark):
    texts = [
        make_paragraphs(range(20_000)),
        make_paragraphs(range(2, 20_001)),
        make_paragraphs(range(1000, 20_000)),
    ]
    small_diff, large_diff = sorted(
        run_compare_versions(spark, enumerate(texts), [(0, 1), (0, 2)]).collect()
    )
    assert (small_diff.n_cells, len(small_diff.removed), len(small_diff.added)) == (
        24,
        2,
        1,
    )
    assert (large_diff.n_cells, set(large_diff.removed)) == (
        1536,
        digests(make_paragraphs(range(1000))),
    )
    sizes_df = with_fingerprints(create_documents_df(spark, enumerate(texts))).select(
        length("fingerprint")
    )
    assert max(size for (size,) in sizes_df.collect()) < 1500


def test_fingerprint_depends_only_on_paragraph_set(spark):
    texts = ["a\nb", " b \r\n\na\na", "a\nB", "ab", None, "", " \n\t"]
    docs_df = create_documents_df(spark, enumerate(texts)).withColumns(
        {"digests": lit(1), "key": lit(2)}
    )
    rows = sorted(with_fingerprints(docs_df).collect())
    actual = [row.fingerprint for row in rows]
    assert (
        actual[0] == actual[1]
        and len(set(actual[1:5])) == 4
        and set(actual[4:]) == {"8"}
    )
    assert [(set(row.digests), row.key) for row in rows] == [
        (digests(text), 2) for text in texts
    ]


def test_handles_edge_case_texts_ids_and_pairs(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (5, None), (None, "no id")]
    pairs = [
        (a, b) for a in range(len(EDGE_CASE_TEXTS)) for b in range(len(EDGE_CASE_TEXTS))
    ]
    result_df = run_compare_versions(
        spark, rows, [*pairs, *pairs[:9], (None, 1), (1, 99)]
    )
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == compare_with_sets(
        EDGE_CASE_TEXTS, pairs
    )
    assert run_compare_versions(spark, [], []).count() == 0


def test_resolves_recovered_digests_to_paragraphs(spark):
    rows = [
        (1, "a\n\n b \nc\nb"),
        (2, "c\nd\na"),
        (2, "c\nd\na"),
        (3, None),
        (4, "a\nc\nd\ngone"),
    ]
    differences_df = run_compare_versions(spark, rows, [(1, 2), (2, 2), (3, 1), (4, 2)])
    docs_df = create_documents_df(spark, [*rows[:-1], (None, "b")]).withColumn(
        "paragraph", lit("mine")
    )
    assert to_sorted_tuples(resolve_changed_paragraphs(differences_df, docs_df)) == [
        *((1, 2, "added", 1, "d"), (1, 2, "removed", 1, "b")),
        *((3, 1, "added", position, text) for position, text in enumerate("abc")),
        (4, 2, "removed", None, None),
    ]
    assert resolve_changed_paragraphs(differences_df.limit(0), docs_df).count() == 0


def test_iblt_serialization_round_trip(spark):
    keys = transform(sequence(lit(1), "id"), lambda x: xxhash64(x))
    iblt_df = spark.range(1, 60).select(bloom_lookup.build_iblt(keys, 8).alias("table"))
    deserialized = bloom_lookup.deserialize_iblt(
        bloom_lookup.serialize_iblt(col("table"), 8)
    )
    assert all(
        original == restored
        for original, restored in iblt_df.select("table", deserialized).collect()
    )


def test_comparison_with_hot_key_avoids_skew_and_python_udfs(spark, spread_out):
    texts = [make_paragraphs([0, 1, i]) for i in range(2000)]
    versions_df = checkpoint(
        with_fingerprints(create_documents_df(spark, enumerate(texts)))
    )
    pairs_df = spark.createDataFrame([(i, 0) for i in range(len(texts))], PAIRS_SCHEMA)
    decoded_df = fingerprints._try_decode_differences(
        pairs_df, versions_df.withColumnRenamed("doc_id", "id"), 8
    )
    assert "Python" not in physical_plan(decoded_df) and "Arrow" not in physical_plan(
        decoded_df
    )
    partition_sizes = [
        size for _, size in decoded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(texts) and max(partition_sizes) < len(texts) / 4
