"""Near-duplicate detection for embeddings using learned binary codes.

1. Iterative quantisation (Gong and Lazebnik, 2011) learns rotations under which the signs of a
   vector's principal components form a balanced binary code.
2. The code is split into substrings, each used as the key of one hash table (multi-index hashing;
   Norouzi, Punjani and Fleet, 2012). Vectors that share a substring collide in that table's bucket.
3. Candidates within a Hamming radius are reranked by exact cosine similarity. Only a fixed-size
   short code is replicated to every table; the full vector is shuffled only to buckets in which
   its short code has a candidate.

Identical vectors are indexed once, and oversized buckets are split into tiles. Each tile returns
counts and a spanning forest rather than its pairs. A pair is counted only in the first table in
which it collides.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from tallycast.llm.batches import slice_batches, with_arrow_columns
from tallycast.llm.components import find_local_roots, connected_components
from tallycast.llm.vectors import (
    matrix_to_lists,
    lists_to_matrix,
    paired_products,
    rescale_rows,
    sample_vectors,
    normalise_rows,
    deduplicate_vectors,
)
from tallycast.llm.workspace import Workspace
from tallycast.relational import NUM_SALT_BUCKETS, broadcast_if_small
from tallycast.session import checkpoint

BITS_PER_ROTATION = 64
ROTATION_ROUNDS = 20
BUCKET_ROWS = 256
MIN_KEY_BITS, MAX_KEY_BITS = 8, 31
# Centring widens the angles between vectors. Capping the centre's norm bounds that distortion.
MAX_CENTRE_LENGTH = 0.5
N_CALIBRATION_PAIRS = 2048
SHORT_CODE_BITS = 128
# Minimum margin of the Hamming radius, in standard deviations above the expected distance of a
# pair at the threshold.
RADIUS_DEVIATIONS = 4.5
COMPONENTS_PER_SLICE = 2**18
TILE_KEY = ("table", "key", "low", "high")
LINKS_SCHEMA = "vec_id long, n long, root_id long"


@dataclass(frozen=True)
class BinaryIndex:
    """Hyperplanes through ``centre``; each group of ``key_bits`` sign bits keys one hash table."""

    centre: np.ndarray
    planes: np.ndarray
    n_tables: int
    key_bits: int
    radius: int

    def signs(self, vectors: np.ndarray, n_bits: int) -> np.ndarray:
        return (normalise_rows(vectors) - self.centre) @ self.planes[:, :n_bits] > 0

    def keys(self, vectors: np.ndarray, n_tables: int | None = None) -> np.ndarray:
        """Return each vector's bucket key in the first ``n_tables`` tables (default: all)."""
        shape = (
            len(vectors),
            self.n_tables if n_tables is None else n_tables,
            self.key_bits,
        )
        substrings = self.signs(vectors, shape[1] * self.key_bits).reshape(shape)
        return substrings @ (1 << np.arange(self.key_bits, dtype=np.int32))

    def short_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the first ``SHORT_CODE_BITS`` bits of each code, packed into 64-bit words."""
        return np.packbits(self.signs(vectors, SHORT_CODE_BITS), axis=1).view(np.int64)


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 8192,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group vectors by linking pairs with a cosine similarity of at least ``threshold``.

    The search is approximate: it may miss pairs, but never links a pair below the threshold.

    Returns one row per id: ``vec_id``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (smallest id in its connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Shorter vectors are zero-padded. Rows with a null id are dropped, duplicate ids count once,
    other columns are ignored, and empty input produces empty output.

    Args:
        recall: Target recall for pairs exactly at the threshold, both inside dense clusters of
            near-duplicates and far from them. More similar pairs have higher recall, and identical
            vectors are always found. A value of 1 compares every block with every other.
        sample_size: Maximum number of vectors used to learn the rotations. All vectors are indexed.
        block_rows: Target number of a bucket's vectors on each side of a tile.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("the threshold and the recall must be above 0 and at most 1")
    with Workspace(embeddings.sparkSession) as workspace:
        # Salt the final join so that a heavily duplicated vector does not cause skew.
        salt = pmod(xxhash64("vec_id"), lit(NUM_SALT_BUCKETS)).cast("int")
        salted_rows = workspace.table(deduplicate_vectors(embeddings)).withColumn(
            "salt", salt
        )
        distinct_vectors = workspace.table(
            salted_rows.dropna()
            .groupBy("vector")
            .agg(F.min("vec_id"), count("*"), collect_set("salt"))
            .toDF("vector", "vec_id", "n_copies", "salts")
        )
        n_rows, dim = distinct_vectors.select(count("*"), F.max(size("vector"))).first()
        sample = sample_vectors(distinct_vectors, n_rows, sample_size, dim or 1)
        index = fit_binary_index(sample, n_rows, threshold, recall, seed)
        links = _find_similar_links(
            distinct_vectors.drop("salts"), index, threshold, block_rows, workspace
        )
        stored_links = workspace.table(links)

        components = connected_components(
            stored_links.select("vec_id", "root_id"), workspace
        )
        vector_results = (
            distinct_vectors.join(
                stored_links.groupBy("vec_id").agg(F.sum("n").alias("n")),
                "vec_id",
                "left",
            )
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select(
                "vector",
                explode("salts").alias("salt"),
                (coalesce("n", lit(0)) + col("n_copies") - 1).alias("n_links"),
                coalesce("component_id", "vec_id").alias("component_id"),
            )
        )
        component_id = coalesce("component_id", "vec_id")
        return checkpoint(
            salted_rows.join(vector_results, ["vector", "salt"], "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def fit_binary_index(
    sample: np.ndarray, n_rows: int, threshold: float, recall: float, seed: int = 0
) -> BinaryIndex:
    """Fit a binary index for a corpus of ``n_rows`` vectors distributed like ``sample``.

    Key length grows with the corpus to keep bucket sizes stable. Half of the sample is used to
    train the rotations. The learned hyperplanes avoid that half's dense clusters, so recall
    measured there would be too optimistic. Calibration pairs exactly at the threshold are therefore
    generated at held-out points, near them, and uniformly at random. Tables are added until each
    kind of pair reaches ``recall``, and there are never fewer than random hyperplanes would need.
    If the code has too few bits for that, the keys are shortened.
    """
    rng = np.random.default_rng(seed)
    points = normalise_rows(sample if len(sample) else np.ones((1, sample.shape[1])))
    mean = points.mean(axis=0)
    centre = mean * MAX_CENTRE_LENGTH / max(np.linalg.norm(mean), MAX_CENTRE_LENGTH)

    brute_force_index = BinaryIndex(
        centre, np.zeros((len(centre), SHORT_CODE_BITS)), 1, 0, 0
    )
    if recall == 1:
        return brute_force_index

    # Probability that a random hyperplane separates two vectors at the threshold.
    bit_flip_prob = acos(threshold) / pi

    def get_min_tables(key_bits: int) -> int:
        return ceil(-log(1 - recall) / (1 - bit_flip_prob) ** key_bits)

    max_key_bits = min(
        max(ceil(log2(max(n_rows, 1) / BUCKET_ROWS)), MIN_KEY_BITS), MAX_KEY_BITS
    )
    n_bits = max(2 * get_min_tables(max_key_bits) * max_key_bits, SHORT_CODE_BITS)
    planes = _learn_hyperplanes(
        points[::2] - centre, ceil(n_bits / BITS_PER_ROTATION), rng
    )

    endpoints = _sample_calibration_pairs(
        points[1::2] if len(points) > 1 else points, threshold, rng
    )
    bit_differs = np.not_equal(
        *((endpoint - centre) @ planes > 0 for endpoint in endpoints)
    )
    expected_distance = SHORT_CODE_BITS * bit_flip_prob
    radius = ceil(
        expected_distance
        + RADIUS_DEVIATIONS * sqrt(expected_distance * (1 - bit_flip_prob))
    )
    radius = max(radius, int(bit_differs[:, :, :SHORT_CODE_BITS].sum(axis=2).max()))
    for key_bits in range(max_key_bits, 0, -1):
        usable_bits = planes.shape[1] // key_bits * key_bits
        collides = (
            ~bit_differs[:, :, :usable_bits]
            .reshape(*bit_differs.shape[:2], -1, key_bits)
            .any(axis=3)
        )
        cumulative_recall = (
            np.logical_or.accumulate(collides, axis=2).mean(axis=1).min(axis=0)
        )
        if cumulative_recall[-1] >= recall:
            n_tables = max(
                int(np.argmax(cumulative_recall >= recall)) + 1,
                get_min_tables(key_bits),
            )
            return BinaryIndex(centre, planes, n_tables, key_bits, radius)
    return brute_force_index


def _learn_hyperplanes(
    centred: np.ndarray, n_rotations: int, rng: np.random.Generator
) -> np.ndarray:
    """Run iterative quantisation from a random initial rotation for each 64-bit code word."""
    _, principal_axes = np.linalg.eigh(centred.T @ centred)
    principal_axes = principal_axes[:, -BITS_PER_ROTATION:]
    projected = centred @ principal_axes
    planes = []
    for _ in range(n_rotations):
        rotation = _nearest_rotation(
            rng.normal(size=(principal_axes.shape[1], BITS_PER_ROTATION))
        )
        for _ in range(ROTATION_ROUNDS):
            # Adding the previous rotation regularises directions where the sample has no variance.
            rotation = _nearest_rotation(
                projected.T @ np.sign(projected @ rotation) + rotation
            )
        planes.append(principal_axes @ rotation)
    return np.hstack(planes)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _sample_calibration_pairs(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample pairs with the given cosine: at ``points``, near them, and uniformly at random."""

    def sample_rows(population: np.ndarray) -> np.ndarray:
        return population[rng.integers(len(population), size=N_CALIBRATION_PAIRS)]

    def rotate_towards(anchors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        noisy_targets = sample_rows(targets) + 0.1 * normalise_rows(
            rng.normal(size=anchors.shape)
        )
        orthogonal = normalise_rows(
            noisy_targets
            - anchors * (anchors * noisy_targets).sum(axis=1, keepdims=True)
        )
        return cosine * anchors + sqrt(1 - cosine**2) * orthogonal

    uniform_points = normalise_rows(
        rng.normal(size=(N_CALIBRATION_PAIRS, points.shape[1]))
    )
    anchors = np.stack(
        [
            sample_rows(points),
            rotate_towards(sample_rows(points), points),
            uniform_points,
        ]
    )
    return anchors, np.stack(
        [*map(rotate_towards, anchors, (points, points, uniform_points))]
    )


def _find_similar_links(
    vectors: DataFrame,
    index: BinaryIndex,
    threshold: float,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per tile and linked vector, with its link count ``n`` and tile-local root."""
    dim = len(index.centre)

    def encode_batches(batches):
        for batch in slice_batches(batches, COMPONENTS_PER_SLICE, "vector"):
            matrix = lists_to_matrix(batch["vector"], dim)
            keys = matrix_to_lists(index.keys(matrix))
            code = matrix_to_lists(index.short_codes(matrix))
            yield pa.record_batch({"keys": keys, "code": code})

    encoded = with_arrow_columns(
        vectors, ["vector"], encode_batches, "keys array<int>, code array<long>"
    )
    encoded = workspace.table(encoded.select("vec_id", "keys", "code"))
    entries = encoded.select("vec_id", "code", posexplode("keys").alias("table", "key"))
    block_counts = entries.groupBy("table", "key").agg(
        F.ceil(count("*") / block_rows).alias("n_blocks")
    )
    oversized_buckets = broadcast_if_small(
        workspace.table(block_counts.filter("n_blocks > 1"))
    )
    n_blocks = coalesce("n_blocks", lit(1))
    tiles = (
        entries.join(oversized_buckets, ["table", "key"], "left")
        .withColumn("block", pmod(xxhash64("vec_id"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "n_blocks")
    )

    def filter_candidates(tile):
        return tile.take(np.unique(np.concatenate(_find_candidate_pairs(tile, index))))

    candidates = tiles.groupBy(*TILE_KEY).applyInArrow(filter_candidates, tiles.schema)
    return (
        candidates.join(vectors, "vec_id")
        .groupBy(*TILE_KEY)
        .applyInArrow(lambda tile: _rerank(tile, index, threshold), LINKS_SCHEMA)
    )


def _find_candidate_pairs(
    tile: pa.Table, index: BinaryIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs in a tile whose short codes are within the Hamming radius."""
    low, high = (tile[name][0].as_py() for name in ("low", "high"))
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    code_words = (
        lists_to_matrix(tile["code"], SHORT_CODE_BITS // 64, np.int64).view(np.uint64).T
    )
    distances = sum(
        np.bitwise_count(word[left, None] ^ word[right]) for word in code_words
    )
    is_unique_pair = (left[:, None] < right) | (low != high)
    rows, columns = np.nonzero(is_unique_pair & (distances <= index.radius))
    return left[rows], right[columns]


def _rerank(tile: pa.Table, index: BinaryIndex, threshold: float) -> pa.Table:
    """Verify candidates by exact cosine, skipping pairs that collided in an earlier table."""
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    left, right = _find_candidate_pairs(tile, index)
    vectors = rescale_rows(lists_to_matrix(tile["vector"], len(index.centre)))
    for keys in index.keys(vectors, n_tables=tile["table"][0].as_py()).T:
        is_new = keys[left] != keys[right]
        left, right = left[is_new], right[is_new]
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    norm_products = np.sqrt(squared_norms[left] * squared_norms[right])
    cosines = paired_products(vectors, left, vectors, right) / norm_products
    left = left[cosines >= threshold]
    right = right[cosines >= threshold]
    n_links = np.bincount(left, n_copies[right], len(ids)) + np.bincount(
        right, n_copies[left], len(ids)
    )
    roots = ids[find_local_roots(len(ids), left, right)]
    return pa.table(
        {"vec_id": ids, "n": n_links.astype(np.int64), "root_id": roots}
    ).filter(n_links > 0)
