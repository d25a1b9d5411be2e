"""Test embedding deduplication and nearest-neighbour search against brute-force references."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallycast.llm import neighbours, queries
from tallycast.llm.embedding_dedup import fit_binary_index, group_similar_vectors
from tallycast.llm.kd_tree import KdTree
from tallycast.llm.neighbours import (
    NormBands,
    RandomProjection,
    chi_square_quantile,
    nearest_neighbours,
)
from tallycast.llm.vectors import matrix_to_lists, normalise_rows
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    create_embeddings_df,
    read_sample_table,
    connected_component_labels,
)


def rotate_to_cosine(rng, points, cosine):
    noise = rng.normal(size=points.shape)
    orthogonal = normalise_rows(
        noise - points * (points * noise).sum(axis=1, keepdims=True)
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors):
    return (normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


@pytest.mark.parametrize(("width", "offset"), [(64, 0.0), (200, 0.8), (4, 0.0)])
def test_finds_pairs_just_above_threshold_and_none_below(spark, width, offset):
    rng = np.random.default_rng(width)
    points = normalise_rows(rng.normal(size=(400, width)) + offset)
    above = rotate_to_cosine(rng, points[:300], 0.901)
    below = rotate_to_cosine(rng, points[300:], 0.899)
    vectors = np.vstack([points, 3 * above, below])
    rows = sorted(group_similar_vectors(create_embeddings_df(spark, vectors)).collect())
    actual = np.array([row.n_links for row in rows])
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()


def test_pairs_in_large_duplicate_groups_are_counted_once_across_tiles(spark):
    rng = np.random.default_rng(1)
    points = normalise_rows(rng.normal(size=(60, 32)))
    chain = [points[2:3]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.995))
    cluster = rotate_to_cosine(rng, np.repeat(points[:1], 70, axis=0), 0.995)
    vectors = rng.permutation(
        np.vstack([points, cluster, cluster[:9], *[points[1:2]] * 40, *chain])
    )
    rows = sorted(
        group_similar_vectors(
            create_embeddings_df(spark, vectors), block_rows=16
        ).collect()
    )
    adjacency = brute_force_adjacency(vectors)
    roots = connected_component_labels(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert rows == [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in range(len(vectors))
    ]


def test_dedup_query_finds_isolated_pairs_despite_dense_clusters(spark, tmp_path):
    rng = np.random.default_rng(4)
    centres, isolated = np.split(normalise_rows(rng.normal(size=(220, 64))), [20])
    clusters = rotate_to_cosine(rng, np.repeat(centres, 400, axis=0), 0.995)
    vectors = np.vstack([clusters, isolated, rotate_to_cosine(rng, isolated, 0.905)])
    create_embeddings_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = sorted(queries.embedding_dedup(spark, str(tmp_path)).collect())
    cluster_degrees, pair_degrees = np.split(
        np.array([row.n_links for row in rows]), [len(clusters)]
    )
    assert (
        (cluster_degrees == 399).all()
        and pair_degrees.max() == 1
        and pair_degrees.mean() >= 0.97
    )

    index = fit_binary_index(clusters, len(clusters), threshold=0.9, recall=0.99)
    unseen = normalise_rows(rng.normal(size=(3000, 64)))
    assert (index.keys(unseen) == index.keys(rotate_to_cosine(rng, unseen, 0.905))).any(
        axis=1
    ).mean() > 0.98


def test_full_recall_finds_all_pairs_including_those_at_threshold(spark):
    vectors = np.random.default_rng(5).integers(-2, 3, (150, 4)) + 0.0
    vectors = np.vstack([[3, 1, 0, 0], [3, 0, 1, 0], vectors[vectors.any(axis=1)]])
    products = vectors @ vectors.T
    squared_norms = (vectors**2).sum(axis=1)
    adjacency = (products > 0) & (
        100 * products**2 >= 81 * np.outer(squared_norms, squared_norms)
    )
    rows = group_similar_vectors(
        create_embeddings_df(spark, vectors), recall=1, block_rows=40
    ).collect()
    assert adjacency[0, 1] and [row.n_links for row in sorted(rows)] == list(
        adjacency.sum(axis=1) - 1
    )


def test_invalid_vectors_have_no_matches(spark):
    rows = list(enumerate([*EDGE_CASE_VECTORS, *EDGE_CASE_VECTORS], start=10))
    rows += [
        (1, [1e300, 0.0]),
        (2, [1e-300]),
        (2, [1e-300]),
        (3, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumn(
        "vector", lit("mine")
    )
    assert sorted(group_similar_vectors(df).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *((i, 0, i, True) for i in (3, *range(10, 22))),
    ]


def test_learned_hash_bits_are_balanced():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4000, 48)) * np.linspace(0.2, 2, 48) + 0.3
    index = fit_binary_index(points, len(points), threshold=0.9, recall=0.99)
    bits = index.keys(points)[:, :, None] >> np.arange(index.key_bits) & 1
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.05


def recall_at_k(rows, vectors, query_ids, k):
    results_by_query = defaultdict(list)
    for row in sorted(rows):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
        assert (
            row.rank == len(results_by_query[row.query_id]) + 1
            and row.vec_id != row.query_id
        )
        results_by_query[row.query_id].append((-row.score, row.vec_id))
    assert set(results_by_query) == set(query_ids)
    assert all(
        top_k == sorted(set(top_k)) and len(top_k) == k
        for top_k in results_by_query.values()
    )
    hits = 0
    for query_id, top_k in results_by_query.items():
        exact_top_k = [
            i for i in np.argsort(-vectors @ vectors[query_id]) if i != query_id
        ][:k]
        hits += len(set(exact_top_k) & {vec_id for _, vec_id in top_k})
    return hits / (k * len(results_by_query))


def test_recall_across_cells_with_varying_norms(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 40))
    vectors = (centres[rng.integers(12, size=3000)] + rng.normal(size=(3000, 40))) / 9
    vectors *= rng.lognormal(sigma=0.4, size=(3000, 1))
    df = create_embeddings_df(spark, vectors)
    rows = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), k=10, cell_rows=300
    ).collect()
    assert recall_at_k(rows, vectors, range(0, 3000, 20), 10) >= 0.9


def test_neighbours_query_recall_on_sample_data(spark, sample_dir):
    embeddings = sorted(
        read_sample_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embeddings])
    rows = queries.inner_product_neighbours(spark, sample_dir).collect()
    assert recall_at_k(rows, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_ties_between_duplicates_are_broken_by_smallest_id(spark):
    rng = np.random.default_rng(4)
    df = create_embeddings_df(
        spark, [*[rng.normal(size=9) * 9] * 200, *rng.normal(size=(50, 9))]
    )
    rows = nearest_neighbours(
        df, df.filter("vec_id IN (1, 150)"), k=3, cell_rows=32
    ).collect()
    assert [row.vec_id for row in sorted(rows)] == [0, 2, 3, 0, 1, 2]


def test_returns_all_valid_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 0.5]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(EDGE_CASE_VECTORS, start=10)
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumn("score", lit("mine"))
    result = nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3)"))
    assert sorted(result.collect()) == [(1, 1, 3, 1.0), (1, 2, 2, -3.0)]


@pytest.fixture
def verified(monkeypatch):
    """Record the number of pairs verified per call in this process, with prefiltering disabled."""
    pair_counts = []
    original_paired_products = neighbours.paired_products

    def multiply_and_count(left, rows, right, columns):
        pair_counts.append(len(rows))
        return original_paired_products(left, rows, right, columns)

    monkeypatch.setattr(neighbours, "paired_products", multiply_and_count)
    monkeypatch.setattr(neighbours, "DENSE_SHARE", 1)
    return pair_counts


def test_early_termination_skips_most_verifications_on_clustered_vectors(verified):
    rng = np.random.default_rng(5)
    vectors = rotate_to_cosine(
        rng, np.repeat(normalise_rows(rng.normal(size=(40, 64))), 50, axis=0), 0.98
    )
    min_scores = np.full(2000, -np.inf)
    table = pa.table(
        {"vec_id": range(2000), "vector": matrix_to_lists(vectors), "floor": min_scores}
    )
    projection = RandomProjection(
        rng.normal(size=(65, 12)), 1.0, chi_square_quantile(0.95, 12)
    )
    rows = neighbours._search_tile(table[::20], table, projection, k=10).to_pylist()
    assert len(rows) == 1000 and all(
        row["query_id"] // 50 == row["vec_id"] // 50 for row in rows
    )
    assert sum(verified) < 0.15 * 100 * 2000


def test_large_norm_outlier_does_not_degrade_pruning(spark, verified):
    rng = np.random.default_rng(7)
    vectors = rotate_to_cosine(
        rng, np.repeat(normalise_rows(rng.normal(size=(40, 64))), 50, axis=0), 0.98
    )
    vectors[7] *= 3
    norms = np.linalg.norm(vectors, axis=1)
    directions = rng.normal(size=(65, 12))
    max_norms, band_sizes = neighbours._compute_norm_bands(
        spark.createDataFrame(pa.table({"length": norms}))
    )
    projections = [
        RandomProjection(directions, max_norm, chi_square_quantile(0.95, 12))
        for max_norm in max_norms
    ]
    bands = NormBands.fit(projections, band_sizes, vectors, cell_rows=2000)
    cells = bands.cells(vectors, norms)
    min_scores = np.full(2000, -np.inf)
    table = pa.table(
        {"vec_id": range(2000), "vector": matrix_to_lists(vectors), "floor": min_scores}
    )
    actual = set()
    for cell in np.unique(cells):
        candidates = table.filter(cells == cell)
        projection = bands.projection_of(cell)
        top_k = neighbours._search_tile(
            table[::20], candidates, projection, k=10
        ).to_pydict()
        actual |= set(zip(top_k["query_id"], top_k["vec_id"]))
    scores = vectors @ vectors.T - 99 * np.eye(2000)
    expected = {(i, j) for i in range(0, 2000, 20) for j in np.argsort(-scores[i])[:10]}
    assert (band_sizes, bands.home) == ([1, 1999], 1)
    assert (
        len(actual & expected) >= 0.9 * len(expected)
        and sum(verified) < 0.15 * 100 * 2000
    )
    # No unit vector can score 2, so every cell except the outlier's is pruned.
    assert bands.locate(vectors[8:9], np.array([2.0]))[1].tolist() == [[True, False]]


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 6) == pytest.approx(12.592, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_kd_tree_leaf_distance_is_lower_bound_on_point_distance():
    rng = np.random.default_rng(6)
    points = rng.integers(4, size=(500, 3)).astype(float)
    query_points = rng.normal(size=(40, 3))
    tree = KdTree.fit(points[:60], min_leaves=50)
    squared_distances = ((query_points[:, None] - points) ** 2).sum(axis=2)
    assert (
        tree.gaps(query_points)[:, tree.leaves(points)] <= squared_distances + 1e-12
    ).all()
