"""Test hard negative mining against a brute-force scan. All vectors are synthetic."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallycast.llm import hard_negatives
from tallycast.llm.hard_negatives import BlockStore, mine_hard_negatives
from tallycast.llm.zone_maps import OVERFLOW_SCORE, hilbert_keys, inner_products
from tests.comparison import to_sorted_tuples

LABELLED_SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force_hard_negatives(rows, anchor_stride):
    vectors = {i: [math.floor(256 * x) for x in vector] for i, _, vector in rows}
    labels = {i: label for i, label, _ in rows}
    expected = []
    for anchor in (i for i in vectors if i % anchor_stride == 0):
        scores = {
            i: sum(a * b for a, b in zip(vectors[anchor], vectors[i])) for i in vectors
        }
        candidates = (
            i for i in vectors if i != anchor and abs(scores[i]) < OVERFLOW_SCORE
        )
        ranked = sorted(candidates, key=lambda i: (-scores[i], i))
        negatives = [i for i in ranked if labels[i] != labels[anchor]]
        for positive in [i for i in ranked if labels[i] == labels[anchor]][:5]:
            positive_score = scores[positive]
            in_band = [
                i
                for i in negatives
                if 50 * positive_score <= 100 * scores[i] <= 95 * positive_score
            ][:3]
            expected += [
                (anchor, positive, rank, i, positive_score, scores[i])
                for rank, i in enumerate(in_band, 1)
            ]
    return sorted(expected)


def run_hard_negative_mining(spark, rows, anchor_stride, **options):
    embeddings_df = spark.createDataFrame(rows, LABELLED_SCHEMA).repartition(3)
    return to_sorted_tuples(
        mine_hard_negatives(
            embeddings_df, col("vec_id") % anchor_stride == 0, **options
        )
    )


def make_labelled_rows(vectors, labels):
    return list(zip(range(len(labels)), labels.tolist(), vectors.tolist()))


@pytest.mark.parametrize("block_rows", [512, 3])
def test_matches_brute_force_with_ties_and_duplicates(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TASK", 30)
    monkeypatch.setattr(hard_negatives, "ZONES_PER_TASK", 70)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (600, 20)) / 256
    vectors[::3] = vectors[0]
    rows = make_labelled_rows(
        vectors, np.where(rng.random(600) < 0.7, 0, rng.integers(-2, 60, 600))
    )
    expected = brute_force_hard_negatives(rows, 7)
    assert len(expected) > 700
    assert run_hard_negative_mining(spark, rows, 7, block_rows=block_rows) == expected


def test_zone_maps_prune_most_block_groups_for_clustered_vectors(spark, monkeypatch):
    rng, scan_fractions = np.random.default_rng(2), []
    centroids = rng.normal(size=(12, 6))
    vectors = centroids[rng.integers(12, size=6000)] + rng.normal(0, 0.1, (6000, 6))
    rows = make_labelled_rows(vectors, rng.integers(3, size=6000))
    original_route = BlockStore.route

    def route_spy(store, anchors_df, *args):
        routed_df = original_route(store, anchors_df, *args)
        n_block_groups = store.blocks.select("shelf").distinct().count()
        scan_fractions.append(routed_df.count() / (anchors_df.count() * n_block_groups))
        return routed_df

    monkeypatch.setattr(BlockStore, "route", route_spy)
    assert run_hard_negative_mining(
        spark, rows, 100, block_rows=4
    ) == brute_force_hard_negatives(rows, 100)
    assert len(scan_fractions) == 2 and max(scan_fractions) < 0.3


def test_score_band_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    scores = {
        1: (0, 100),
        2: (0, 0),
        3: (0, -40),
        4: (1, 96),
        5: (1, 95),
        6: (2, 50),
        7: (1, 49),
    }
    scores |= {0: (0, 1), 8: (1, 0), 9: (1, -30)}
    rows = [(i, label, [score / 256]) for i, (label, score) in scores.items()]
    expected = [(0, 1, 1, 5, 100, 95), (0, 1, 2, 6, 100, 50), (0, 2, 1, 8, 0, 0)]
    assert run_hard_negative_mining(spark, rows, 50) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = np.random.default_rng(3)
    valid_rows = make_labelled_rows(rng.normal(size=(40, 4)), rng.integers(2, size=40))
    valid_rows += [
        (40, 0, []),
        (42, 1, [0.0] * 4),
        (44, 1, [2.0]),
        (46, 0, [4e6] * 4),
        (48, 5, [1.0]),
    ]
    valid_rows += [(52, 0, [1e30])]
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf], [1e308]]
    rows = [
        *valid_rows,
        *valid_rows[:5],
        (0, -1, [9.0]),
        (None, 0, [1.0]),
        (50, None, [1.0]),
    ]
    rows += [(60 + 2 * i, 0, vector) for i, vector in enumerate(invalid_vectors)]
    embeddings_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    embeddings_df = embeddings_df.withColumns(
        {name: lit("mine") for name in ("rank", "vector", "key", "shelf")}
    )
    assert to_sorted_tuples(
        mine_hard_negatives(embeddings_df, col("vec_id") % 2 == 0)
    ) == brute_force_hard_negatives(valid_rows, 2)


def test_large_magnitude_vectors_can_be_anchors_positives_and_negatives(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(200, 5))
    vectors[::3, 0] *= 1e11
    vectors[::7, 1] *= 1e30
    vectors[1::2, 1] = 0
    rows = make_labelled_rows(vectors, rng.integers(3, size=200))
    expected = brute_force_hard_negatives(rows, 5)
    for id_index in (0, 1, 3):
        assert max(np.abs(vectors[row[id_index]]).max() for row in expected) > 1e28
    assert run_hard_negative_mining(spark, rows, 5, block_rows=2) == expected


def test_returns_empty_result_without_rows_or_anchors(spark):
    assert run_hard_negative_mining(spark, [], 1) == []
    assert (
        run_hard_negative_mining(
            spark, [(1, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.7])], 50
        )
        == []
    )


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_inner_products_are_exact_beyond_double_precision():
    vector = np.array([[2**30 + 1, 2**30 - 3]])
    assert inner_products(vector, vector)[0, 0] == (2**30 + 1) ** 2 + (2**30 - 3) ** 2
    left = np.array([[1e200, 3, -1e200]])
    right = np.array([[1e99, 5, 1e99], [-1, 0, 0]])
    assert inner_products(left, right).tolist() == [[15, -OVERFLOW_SCORE]]
