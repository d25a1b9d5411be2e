"""Hard negative mining: find rows of another label that score close to an anchor's positives.

Candidates are sorted along a Hilbert curve and stored as Parquet blocks, each with a zone map (see
``zone_maps``). Blocks are organised into block groups (the ``shelf`` column). Each anchor first
searches its own block group, which narrows its score windows. The zone maps alone then determine
which other block groups it is routed to and which of their blocks it scans. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallycast.llm.batches import limit_arrow_batch_size, with_arrow_columns
from tallycast.llm.frames import as_fraction
from tallycast.llm.vectors import lists_to_matrix, sample_vectors
from tallycast.llm.workspace import Workspace
from tallycast.llm.zone_maps import (
    BLOCK_SCHEMA,
    MAX_EXACT_DOUBLE,
    MATCHES_SCHEMA,
    OVERFLOW_SCORE,
    ZONE_MAP_COLUMNS,
    ScoreWindows,
    build_blocks,
    hilbert_keys,
)
from tallycast.relational import MAX_LISTED_GROUPS
from tallycast.session import checkpoint

CURVE_DIMENSIONS, CURVE_BITS = 15, 4
SAMPLE_ROWS = 8192
BLOCKS_PER_BLOCK_GROUP = 16
ANCHORS_PER_TASK = ZONES_PER_TASK = 1024
# Small row groups let the Parquet reader skip block groups that no anchor is routed to.
BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
MAX_SCORE = OVERFLOW_SCORE - 1
ANCHOR_COLUMNS = ("anchor_id", "label", "vector", "home")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    band: tuple[float, float] = (0.5, 0.95),
    scale: int = 256,
    block_rows: int = 512,
) -> DataFrame:
    """Find the top negatives for each anchor-positive pair in a score band below the positive.

    Each component ``x`` is quantised to ``floor(scale * x)``, and a row's score is its inner
    product with the anchor. Rows are ranked by descending score, then ascending id. Positives are
    the top other rows with the anchor's integer ``label``. Negatives are the top rows of any other
    label whose score is within ``band`` times the positive's, so a positive scoring below zero has
    no negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``. A row is dropped if its id, label, vector or any component is null, or
    if a scaled component is not finite. Products are exact for components of any size; a pair is
    skipped only if its score overflows a long (magnitude 2 ** 63 - 1 or more). Short and empty
    vectors are zero-padded. Duplicate ids resolve to the row with the largest label and vector.
    Other columns are ignored, and empty input gives empty output.

    Args:
        is_anchor: Predicate that selects the anchor rows of ``embeddings``.
        block_rows: Number of rows covered by one zone map. Does not affect the result.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("at least one positive and one negative must be asked for")
    min_ratio, max_ratio = map(as_fraction, band)

    def scale_positive_scores(
        numerator: int, denominator: int, round_fn: Callable
    ) -> Column:
        def scale_score(score: Column) -> Column:
            return round_fn(score.cast("decimal(19)") * numerator / denominator).cast(
                "long"
            )

        return transform("positives.score", scale_score)

    with Workspace(embeddings.sparkSession) as workspace:
        keyed_vectors = _with_hilbert_key(
            _quantise_vectors(embeddings, is_anchor, scale), workspace
        )

        label_store = BlockStore.write(
            keyed_vectors, ["label", "key"], block_rows, workspace
        )
        unbounded_window = {"low": lit([-MAX_SCORE]), "high": lit([MAX_SCORE])}
        positive_matches = label_store.search(
            label_store.anchors().withColumns(unbounded_window), n_positives, True
        )
        positives = workspace.table(
            positive_matches.groupBy("anchor_id").agg(
                sort_array(collect_list(struct("vec_id", "score"))).alias("positives")
            )
        )

        global_store = BlockStore.write(keyed_vectors, ["key"], block_rows, workspace)
        score_windows = {
            "low": scale_positive_scores(
                min_ratio.numerator, min_ratio.denominator, ceil
            ),
            "high": scale_positive_scores(
                max_ratio.numerator, max_ratio.denominator, floor
            ),
        }
        anchors = (
            global_store.anchors()
            .join(positives, "anchor_id")
            .withColumns(score_windows)
        )
        negatives = global_store.search(anchors, n_negatives, same_label=False)
        positive = col("positives")[col("window")]
        return checkpoint(
            negatives.join(positives, "anchor_id").select(
                "anchor_id",
                positive["vec_id"].alias("positive_id"),
                "rank",
                col("vec_id").alias("negative_id"),
                positive["score"].alias("positive_score"),
                col("score").alias("negative_score"),
            )
        )


def _quantise_vectors(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Scale and floor each vector, drop invalid rows and deduplicate by id."""

    def safe_floor(x: Column) -> Column:
        # Larger doubles are already integral and could overflow the long that ``floor`` returns.
        return when(F.abs(x) < MAX_EXACT_DOUBLE, floor(x).cast("double")).otherwise(x)

    vector = transform(
        col("embedding").cast("array<double>"), lambda x: safe_floor(x * scale)
    )
    quantised_df = embeddings.select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        vector.alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # Spark orders NaN above infinity, so this comparison rejects both.
    valid_df = quantised_df.dropna().filter(
        forall("vector", lambda x: F.abs(x) < math.inf)
    )
    max_row = F.max(struct("label", "vector", "is_anchor")).alias("row")
    return valid_df.groupBy("vec_id").agg(max_row).select("vec_id", "row.*")


def _with_hilbert_key(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each vector's Hilbert curve ``key`` over the dimensions with the largest spread.

    Grid boundaries are quantiles of a bounded sample and do not affect the result. Spread is
    measured between the outermost quantiles, so outliers cannot skew the choice of dimensions.
    """
    rows = workspace.table(rows)
    n_rows, n_dims = rows.select(F.count("*"), _max_vector_size()).first()
    sample = np.vstack(
        [np.zeros(n_dims), sample_vectors(rows, n_rows, SAMPLE_ROWS, n_dims)]
    )
    boundaries = np.quantile(
        sample, np.arange(1, 2**CURVE_BITS) / 2**CURVE_BITS, axis=0, method="lower"
    )
    axes = np.argsort(boundaries[0] - boundaries[-1], stable=True)[:CURVE_DIMENSIONS]
    boundaries = boundaries[:, axes]

    def compute_keys(batches):
        for batch in batches:
            cells = (
                lists_to_matrix(batch["vector"], n_dims)[:, None, axes] > boundaries
            ).sum(axis=1)
            yield pa.record_batch({"key": hilbert_keys(cells, CURVE_BITS)})

    return workspace.table(
        with_arrow_columns(rows, ["vector"], compute_keys, "key long")
    )


def _max_vector_size() -> Column:
    return greatest(F.max(size("vector")), lit(1))


@dataclass(frozen=True)
class BlockStore:
    """A Parquet table with one row per block: block group (``shelf``), zone map and ``rows``."""

    blocks: DataFrame
    width: int
    workspace: Workspace

    @classmethod
    def write(
        cls, rows: DataFrame, order: list[str], block_rows: int, workspace: Workspace
    ) -> BlockStore:
        """Sort rows and write them as blocks. Ids break ties, so runs of equal keys are split."""
        (n_dims,) = rows.select(_max_vector_size()).first()
        block_group_rows = BLOCKS_PER_BLOCK_GROUP * block_rows
        sorted_df = rows.orderBy(*order, "vec_id").select(
            "vec_id", "label", "is_anchor", "vector"
        )
        blocks = limit_arrow_batch_size(sorted_df).mapInArrow(
            lambda batches: build_blocks(batches, n_dims, block_rows, block_group_rows),
            BLOCK_SCHEMA,
        )
        return cls(workspace.table(blocks, **BLOCK_WRITE_OPTIONS), n_dims, workspace)

    def anchors(self) -> DataFrame:
        """Return the anchor rows, with the block group that stores each one as ``home``."""
        rows = self.blocks.select(col("shelf").alias("home"), inline("rows"))
        return (
            rows.filter("is_anchor")
            .withColumnRenamed("vec_id", "anchor_id")
            .select(*ANCHOR_COLUMNS)
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows and their ``rank`` per score window (``low`` to ``high``)."""
        anchors = self.workspace.table(anchors.select(*ANCHOR_COLUMNS, "low", "high"))
        n_buckets = max(math.ceil(anchors.count() / ANCHORS_PER_TASK), 1)

        # Each block group stores few anchors, so the local search needs only one bucket (``team``).
        local_probes = anchors.withColumns(
            {"shelf": col("home"), "team": lit(0).cast("long")}
        )
        local_matches = self.workspace.table(self._read(local_probes, k, same_label))
        bucket = pmod(xxhash64("anchor_id"), lit(n_buckets))
        narrowed_anchors = _narrow_score_windows(anchors, local_matches, k).withColumn(
            "team", bucket
        )
        remote_probes = self.workspace.table(
            self.route(narrowed_anchors, n_buckets, same_label)
        )

        rank_window = Window.partitionBy("anchor_id", "window").orderBy(
            desc("score"), "vec_id"
        )
        matches = local_matches.union(self._read(remote_probes, k, same_label))
        return matches.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    def route(self, anchors: DataFrame, n_buckets: int, same_label: bool) -> DataFrame:
        """Replicate each anchor to every other block group with a block that it cannot prune.

        Only zone maps are read. Each anchor bucket (``team``) is cogrouped with one page of them
        at a time.
        """
        n_dims = self.width
        n_pages = max(math.ceil(self.blocks.count() / ZONES_PER_TASK), 1)

        def select_block_groups(bucket: pa.Table, zone_maps: pa.Table) -> pa.Table:
            if not (len(bucket) and len(zone_maps)):
                return pa.table({})
            anchor_idx, block_idx = np.nonzero(
                ScoreWindows.of(bucket, n_dims, same_label).must_read(zone_maps)
            )
            group_ids, group_idx = np.unique(
                zone_maps["shelf"].to_numpy(), return_inverse=True
            )
            probe_mask = np.zeros((len(bucket), len(group_ids)), bool)
            probe_mask[anchor_idx, group_idx[block_idx]] = True
            anchor_idx, group_idx = np.nonzero(
                probe_mask & (bucket["home"].to_numpy()[:, None] != group_ids)
            )
            return (
                bucket.drop("page")
                .take(anchor_idx)
                .append_column("shelf", [group_ids[group_idx]])
            )

        zone_maps = self.blocks.select(
            "shelf", *ZONE_MAP_COLUMNS, _explode_range(n_buckets).alias("team")
        )
        paged_zone_maps = zone_maps.withColumn(
            "page", pmod(xxhash64("shelf"), lit(n_pages))
        )
        paged_anchors = anchors.withColumn("page", _explode_range(n_pages))
        cogrouped = paged_anchors.groupBy("team", "page").cogroup(
            paged_zone_maps.groupBy("team", "page")
        )
        return cogrouped.applyInArrow(
            select_block_groups, anchors.withColumn("shelf", col("home")).schema
        )

    def _read(self, probes: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return each anchor's top matches in every block group that it probes."""
        n_dims = self.width

        def scan_blocks(bucket: pa.Table, blocks: pa.Table) -> pa.Table:
            return ScoreWindows.of(bucket, n_dims, same_label).best_rows(blocks, k)

        probe_keys = self.workspace.table(probes.select("shelf", "team").distinct())
        group_ids = [
            row.shelf
            for row in probe_keys.select("shelf").distinct().take(MAX_LISTED_GROUPS)
        ]
        group_filter = (
            col("shelf").isin(group_ids)
            if len(group_ids) < MAX_LISTED_GROUPS
            else lit(True)
        )
        probed_blocks = self.blocks.filter(group_filter).join(probe_keys, "shelf")
        cogrouped = probes.groupBy("shelf", "team").cogroup(
            probed_blocks.groupBy("shelf", "team")
        )
        return cogrouped.applyInArrow(scan_blocks, MATCHES_SCHEMA)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _narrow_score_windows(anchors: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Raise ``low`` to the lowest matched score in each window that already has ``k`` matches."""
    lower_bounds = (
        matches.groupBy("anchor_id", "window")
        .agg(when(F.count("*") >= k, F.min("score")).alias("last"))
        .groupBy("anchor_id")
        .agg(map_from_entries(collect_list(struct("window", "last"))).alias("floors"))
    )
    new_low = transform(
        "low", lambda low, i: coalesce(try_element_at("floors", i), low)
    )
    return (
        anchors.join(lower_bounds, "anchor_id", "left")
        .withColumn("low", new_low)
        .drop("floors")
    )
