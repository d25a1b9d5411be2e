"""Approximate maximum inner product search (MIPS) using a small random-projection index.

Implements SRS (Sun et al., 2014). Vectors are projected onto a few Gaussian directions, which scales
each squared distance by a chi-square variable. A query retrieves candidates from a kd-tree in the
projected space, nearest leaves first, and scores them on the original vectors. It terminates early
once the chi-square test indicates that any better vector would probably have been found already.

The top levels of the tree partition the corpus into cells, which Spark distributes; each task builds
the subtree for its own cell. A query searches its home cell first, then probes only the cells that
the test does not prune. Appending one coordinate reduces inner product search to distance search
(Bachrach et al., 2014). This works best for vectors with similar norms, so each norm band has its own
transform and cells (Yan et al., 2018). Bands whose norms are too small to improve a query's results
are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    hypot,
    lit,
    log2,
    pmod,
    rint,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallycast.llm.arrays import lengths_to_offsets, runs
from tallycast.llm.batches import slice_batches, with_arrow_columns
from tallycast.llm.kd_tree import KdTree
from tallycast.llm.vectors import (
    lists_to_matrix,
    paired_products,
    sample_vectors,
    normalise_rows,
    deduplicate_vectors,
)
from tallycast.llm.workspace import Workspace
from tallycast.relational import broadcast_if_small
from tallycast.session import checkpoint

LEAF_ROWS = 128
QUERIES_PER_TILE = 1024
SAMPLES_PER_CELL = 4
BANDS_PER_DOUBLING = 4
# All remaining vectors with smaller norms go into the last band.
MAX_BANDS = 64
NUMBERS_PER_SLICE = 2**20
# Tolerance that stops rounding error from pruning a vector tied with the k-th result.
DISTANCE_SLACK = 1e-9
# If more than this fraction of a leaf's pairs need scoring, prefilter them with one matrix product.
DENSE_SHARE = 1 / 16
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class RandomProjection:
    """Gaussian random projection onto ``directions`` for vectors with norm at most ``longest``.

    ``quantile`` is the chi-square threshold for early termination.
    """

    directions: np.ndarray
    longest: float
    quantile: float

    @property
    def width(self) -> int:
        """The dimension of the original vectors."""
        return len(self.directions) - 1

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Scale vectors, append a coordinate that gives them unit norm, and project them."""
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        return np.hstack([scaled, extra_coord]) @ self.directions

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and project queries.

        Their extra coordinate is zero, so a smaller distance corresponds to a larger inner product.
        """
        return normalise_rows(vectors) @ self.directions[:-1]

    def reach(self, query_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the squared projected radius beyond which a vector is unlikely to reach each score.

        The result is negative if no vector has a large enough norm to reach that score.
        """
        with np.errstate(over="ignore"):
            squared_distances = 2 - 2 * (scores / query_norms / self.longest)
            return self.quantile * (squared_distances + DISTANCE_SLACK)


@dataclass(frozen=True)
class NormBands:
    """A projection and a top-level kd-tree for each norm band, in descending order of norm.

    Cells are numbered consecutively across bands. Queries search the ``home`` band first.
    """

    projections: list[RandomProjection]
    trees: list[KdTree]
    home: int

    @classmethod
    def fit(
        cls,
        projections: list[RandomProjection],
        sizes: list[int],
        sample: np.ndarray,
        cell_rows: int,
    ) -> NormBands:
        """Partition each band into cells.

        The home band is the highest-norm band that fills a cell, or the largest band if none does.
        """
        bands = _assign_bands(_vector_norms(sample), projections)
        trees = []
        for band, (projection, size) in enumerate(zip(projections, sizes)):
            points = projection.of_candidates(sample[bands == band])
            trees.append(
                KdTree.fit(
                    points, min(size / cell_rows, len(points) / SAMPLES_PER_CELL)
                )
            )
        return cls(projections, trees, int(np.minimum(sizes, cell_rows).argmax()))

    @property
    def width(self) -> int:
        return self.projections[0].width

    @property
    def first_cells(self) -> np.ndarray:
        """The first cell id of each band, followed by the total number of cells."""
        return lengths_to_offsets([len(tree) for tree in self.trees])

    def projection_of(self, cell: int) -> RandomProjection:
        return self.projections[np.searchsorted(self.first_cells, cell, "right") - 1]

    def cells(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the cell id of each candidate vector."""
        bands = _assign_bands(norms, self.projections)
        cells = self.first_cells[bands]
        for band in np.unique(bands):
            points = self.projections[band].of_candidates(vectors[bands == band])
            cells[bands == band] += self.trees[band].leaves(points)
        return cells

    def locate(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's home cell and a mask of the cells that may reach its minimum score."""
        points = self.projections[0].of_queries(queries)
        norms = _vector_norms(queries)
        probe_masks = [
            tree.gaps(points) <= projection.reach(norms, min_scores)[:, None]
            for projection, tree in zip(self.projections, self.trees)
        ]
        home_cells = self.first_cells[self.home] + self.trees[self.home].leaves(points)
        return home_cells, np.hstack(probe_masks)


def _assign_bands(norms: np.ndarray, projections: list[RandomProjection]) -> np.ndarray:
    return np.searchsorted(
        [-projection.longest for projection in projections[1:]], -norms, "right"
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_projections: int = 12,
    confidence: float = 0.95,
    sample_size: int = 16_384,
    cell_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Find each query's top ``k`` vectors by inner product, excluding the one with the same id.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, ``rank`` (one-based,
    with ties broken by smaller id), ``vec_id`` and the exact ``score``. If there are fewer than ``k``
    candidates, all of them are returned.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, other columns
    are ignored, and empty input produces empty output.

    Args:
        n_projections: Dimension of the projected index. Must be even.
        confidence: Minimum probability, over the random projections, of finding a true neighbour.
        sample_size: Maximum number of vectors used to fit the top-level trees. All vectors are indexed.
        cell_rows: Target number of candidates per task. Larger cells are split into blocks.
    """
    if k < 1 or n_projections < 2 or n_projections % 2 or not 0 < confidence < 1:
        raise ValueError(
            "need k >= 1, an even number of projections and a confidence in (0, 1)"
        )
    with Workspace(embeddings.sparkSession) as workspace:
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        vectors = workspace.table(
            deduplicate_vectors(embeddings).dropna().withColumn("length", norm)
        )
        query_df = workspace.table(deduplicate_vectors(queries).dropna())
        width = (
            vectors.drop("length")
            .union(query_df)
            .select(F.max(F.size("vector")))
            .first()[0]
            or 1
        )
        directions = np.random.default_rng(seed).normal(size=(width + 1, n_projections))
        quantile = chi_square_quantile(confidence, n_projections)
        max_norms, sizes = _compute_norm_bands(vectors)
        projections = [
            RandomProjection(directions, max_norm, quantile) for max_norm in max_norms
        ]
        sample = sample_vectors(vectors, sum(sizes), sample_size, width)
        bands = NormBands.fit(projections, sizes, sample, cell_rows)
        index = _CandidateIndex(vectors, bands, k, cell_rows, workspace)

        home_results = workspace.table(index.search(index.home_visits(query_df)))
        min_scores = home_results.groupBy("query_id").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        bounded = query_df.join(
            min_scores.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"
        )
        results = home_results.union(index.search(index.further_visits(bounded)))
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = results.select("query_id", rank.alias("rank"), "vec_id", "score")
        return checkpoint(ranked.filter(col("rank") <= k))


def _compute_norm_bands(vectors: DataFrame) -> tuple[list[float], list[int]]:
    """Return the maximum norm and row count of each band.

    The range of a double bounds the number of bands, so they are safe to collect.
    """
    band = rint(log2("length") * BANDS_PER_DOUBLING)
    band_stats = vectors.groupBy(band).agg(F.max("length"), count("*")).collect()
    max_norms, sizes = zip(
        *sorted([row[1:] for row in band_stats] or [(1.0, 0)], reverse=True)
    )
    last_band = min(len(sizes), MAX_BANDS) - 1
    return list(max_norms[: last_band + 1]), [
        *sizes[:last_band],
        sum(sizes[last_band:]),
    ]


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute a chi-square quantile by bisection. The degrees of freedom must be even."""
    low, high = 0.0, 4.0 * degrees + 100
    for _ in range(60):
        middle = (low + high) / 2
        half = middle / 2
        upper_tail = exp(-half) * sum(
            half**i / factorial(i) for i in range(degrees // 2)
        )
        low, high = (middle, high) if 1 - upper_tail < probability else (low, middle)
    return high


class _CandidateIndex:
    """Candidate vectors partitioned by top-level tree cell, then into blocks of bounded size."""

    def __init__(
        self,
        vectors: DataFrame,
        bands: NormBands,
        k: int,
        cell_rows: int,
        workspace: Workspace,
    ):
        self.bands = bands
        self.k = k
        self.workspace = workspace

        def assign_cells(batches):
            for batch in slice_batches(batches, NUMBERS_PER_SLICE, "vector"):
                matrix = lists_to_matrix(batch["vector"], bands.width)
                yield pa.record_batch(
                    {"cell": bands.cells(matrix, batch["length"].to_numpy())}
                )

        indexed = workspace.table(
            with_arrow_columns(vectors, ["vector", "length"], assign_cells, "cell long")
        )
        block_counts = indexed.groupBy("cell").agg(
            ceil(count("*") / cell_rows).alias("n_blocks")
        )
        # Safe to broadcast: the sample size and the number of bands bound the number of cells.
        self.sizes = broadcast(workspace.table(block_counts))
        self.blocks = indexed.join(self.sizes, "cell").withColumn("block", _block_id())

    def home_visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to one block of its home cell."""
        located = self._locate(queries.withColumn("floor", lit(float("inf"))))
        return (
            located.withColumns(
                {"cell": col("home"), "floor": lit(None).cast("double")}
            )
            .join(self.sizes, "cell")
            .withColumn("block", _block_id())
        )

    def further_visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to every other block that may contain a score of at least its ``floor``."""
        return (
            self._locate(queries)
            .withColumn("cell", explode("cells"))
            .join(self.sizes, "cell")
            .withColumn("block", explode(sequence(lit(0), col("n_blocks") - 1)))
            .filter((col("cell") != col("home")) | (col("block") != _block_id()))
        )

    def _locate(self, queries: DataFrame) -> DataFrame:
        bands = self.bands

        def locate_batches(batches):
            slice_size = (
                NUMBERS_PER_SLICE
                * bands.width
                // max(int(bands.first_cells[-1]), bands.width)
            )
            for batch in slice_batches(batches, slice_size, "vector"):
                vectors = lists_to_matrix(batch["vector"], bands.width)
                home_cells, mask = bands.locate(vectors, _min_scores(batch))
                cells = pa.ListArray.from_arrays(
                    lengths_to_offsets(mask.sum(1)), mask.nonzero()[1]
                )
                yield pa.record_batch({"home": home_cells, "cells": cells})

        schema = "home long, cells array<long>"
        return self.workspace.table(
            with_arrow_columns(queries, ["vector", "floor"], locate_batches, schema)
        )

    def search(self, probes: DataFrame) -> DataFrame:
        """Return the top ``k`` scores for each query in each block it probes.

        Blocks with many queries are salted to limit skew, with the candidates replicated per salt.
        """
        bands = self.bands
        k = self.k
        block_key = ["cell", "block"]

        def search_group(
            key: tuple, queries: pa.Table, candidates: pa.Table
        ) -> pa.Table:
            return _search_tile(
                queries, candidates, bands.projection_of(key[0].as_py()), k
            )

        n_salts = ceil(count("*") / QUERIES_PER_TILE).alias("n_shifts")
        salt_counts = broadcast_if_small(
            self.workspace.table(probes.groupBy(*block_key).agg(n_salts))
        )
        query_df = probes.join(salt_counts, block_key).select(
            *block_key,
            pmod(F.hash("vec_id"), "n_shifts").alias("shift"),
            "vec_id",
            "vector",
            "floor",
        )
        salts = explode(sequence(lit(0), col("n_shifts") - 1)).alias("shift")
        candidate_df = self.blocks.join(salt_counts, block_key).select(
            *block_key, salts, "vec_id", "vector"
        )
        grouped = [
            df.toDF(*df.columns).groupBy(*block_key, "shift")
            for df in (query_df, candidate_df)
        ]
        tiles = grouped[0].cogroup(grouped[1])
        return tiles.applyInArrow(
            search_group, "query_id long, vec_id long, score double"
        )


def _block_id() -> Column:
    return pmod(xxhash64("vec_id"), "n_blocks")


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * normalise_rows(vectors)).sum(axis=1)


def _min_scores(queries: pa.Table | pa.RecordBatch) -> np.ndarray:
    return queries["floor"].fill_null(-np.inf).to_numpy()


def _search_tile(
    queries: pa.Table, candidates: pa.Table, projection: RandomProjection, k: int
) -> pa.Table:
    """Search a block's leaves for all queries, nearest first, doubling the leaf count each round."""
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    query_vectors, vectors = (
        lists_to_matrix(t["vector"], projection.width) for t in (queries, candidates)
    )
    query_points = projection.of_queries(query_vectors)
    points = projection.of_candidates(vectors)
    tree = KdTree.fit(points, len(points) / LEAF_ROWS)
    leaves = tree.leaves(points)
    leaf_dists = tree.gaps(query_points)
    _, rounds = np.frexp(
        np.argsort(np.argsort(leaf_dists, axis=1, stable=True), axis=1)
    )
    # The tree cannot split identical points, so oversized leaves are processed in chunks.
    order = np.lexsort((ids, leaves))
    leaf_chunks = [
        (leaves[order[start]], chunk)
        for start, length in zip(*runs(leaves[order]))
        for chunk in np.array_split(
            order[start : start + length], max(length // LEAF_ROWS, 1)
        )
    ]

    top_k = _TopK(_min_scores(queries), k)
    query_norms = _vector_norms(query_vectors)
    for round_no in np.unique(rounds):
        for leaf, members in leaf_chunks:
            squared_radii = projection.reach(query_norms, top_k.floors)
            active = np.flatnonzero(
                (rounds[:, leaf] == round_no) & (leaf_dists[:, leaf] <= squared_radii)
            )
            if not len(active):
                continue
            is_near = _is_within_radius(
                query_points[active], points[members], squared_radii[active]
            )
            if is_near.mean() > DENSE_SHARE:
                tolerance = DISTANCE_SLACK * query_norms[active] * projection.longest
                min_scores = (top_k.floors[active] - tolerance)[:, None]
                is_near &= ~(query_vectors[active] @ vectors[members].T < min_scores)
            rows, columns = np.nonzero(
                is_near & (query_ids[active, None] != ids[members])
            )
            rows, columns = active[rows], members[columns]
            top_k.offer(
                rows,
                ids[columns],
                paired_products(query_vectors, rows, vectors, columns),
            )

    rows, columns = np.nonzero(top_k.scores > -np.inf)
    results = {"vec_id": top_k.ids[rows, columns], "score": top_k.scores[rows, columns]}
    return pa.table({"query_id": query_ids[rows], **results})


def _is_within_radius(
    origins: np.ndarray, points: np.ndarray, squared_radii: np.ndarray
) -> np.ndarray:
    """Return a mask of the points (columns) within the radius of each origin (rows)."""
    thresholds = squared_radii - (origins**2).sum(axis=1)
    return (points**2).sum(axis=1) - 2 * origins @ points.T <= thresholds[:, None]


class _TopK:
    """Tracks each query's top ``k`` candidates and the minimum score a new candidate must reach."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), -np.inf)
        self.ids = np.full((len(min_scores), k), NO_ID)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_eligible = scores >= self.floors[rows]
        changed = np.unique(rows[is_eligible])
        k = self.ids.shape[1]
        rows = np.concatenate((np.repeat(changed, k), rows[is_eligible]))
        ids = np.concatenate((self.ids[changed].ravel(), ids[is_eligible]))
        scores = np.concatenate((self.scores[changed].ravel(), scores[is_eligible]))
        order = np.lexsort((ids, -scores, rows))
        top_indices = order[runs(rows[order])[0][:, None] + np.arange(k)]
        self.ids[changed], self.scores[changed] = ids[top_indices], scores[top_indices]
        self.floors[changed] = np.maximum(
            self.floors[changed], self.scores[changed, -1]
        )
