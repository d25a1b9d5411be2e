"""Near-duplicate grouping by the exact Jaccard similarity of word shingles.

Candidates are sets that share a token-combination signature (see ``prefix_signatures``). Candidate
pairs are never materialised, as their number is quadratic in the size of a near-duplicate group:

1. Identical sets are deduplicated.
2. Each set is assigned to a candidate cluster (``family``), keyed by the smallest id it shares a
   signature with. A cluster is verified in blocks of bounded size, each of which includes the
   cluster's most representative member, the hub.
3. Members connected to their hub need no comparison with each other. All other candidates are
   verified block against block, and a set is shuffled only to the blocks of groups that share a
   signature with it.

Each block returns a spanning forest of its edges, and connected components merges the forests.

These steps operate on fingerprints, so hash collisions can cause false positives but never false
negatives. The forest edges are therefore verified against the original words, and any component
with a false positive is regrouped using new fingerprints.
"""

from __future__ import annotations

from fractions import Fraction
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallycast.llm.arrays import runs, explode_indices
from tallycast.llm.batches import SLICE_BYTES, limit_arrow_batch_size
from tallycast.llm.components import (
    find_local_parents,
    find_local_roots,
    connected_components,
)
from tallycast.llm.frames import as_fraction, unique_column_name
from tallycast.llm.parcels import select_texts_with_id
from tallycast.llm.prefix_signatures import (
    PrefixSignatureScheme,
    compute_set_signatures,
)
from tallycast.llm.text import FingerprintConfig, to_byte_buffer
from tallycast.llm.workspace import Workspace
from tallycast.relational import broadcast_if_small, join_salted, with_group_stats
from tallycast.session import checkpoint

BYTES_PER_SET = 4096
SHINGLES_PER_PRODUCT = 2048


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: tuple[int, ...] = (32, 4096),
    block_sets: int = 512,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's set holds its
    distinct sequences of ``shingle_words`` words. A shorter text is a single shingle; a null or
    blank text has none and matches nothing. The result is exact despite fingerprint collisions.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected
    component) for every row with a non-null id. Rows with a duplicate id are all returned, in the
    same component. Texts are never truncated, other columns are ignored, and empty input gives
    empty output. The tuning parameters below do not affect the result.

    Args:
        class_limits: Document frequency limits for indexing shingles singly, in pairs, and so on.
        block_sets: Number of sets per block; large sets count as several.
        slice_bytes: Bytes of text that a task shingles at a time.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    scheme = PrefixSignatureScheme(as_fraction(threshold), tuple(sorted(class_limits)))
    with Workspace(docs.sparkSession) as workspace:
        texts, verified_groups = select_texts_with_id(docs), []
        for fingerprint_config in FingerprintConfig.attempts():
            signatures = compute_set_signatures(
                texts, shingle_words, scheme, fingerprint_config, slice_bytes
            )
            documents = workspace.table(signatures)
            edges = _link_documents(documents, scheme.threshold, block_sets, workspace)
            roots = connected_components(edges, workspace).toDF("doc_id", "root")
            groups = documents.join(roots, "doc_id", "left").select(
                "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
            )
            false_positives = _find_false_positive_links(
                edges, texts, shingle_words, scheme.threshold, workspace
            )
            if false_positives.isEmpty():
                break
            invalid_components = (
                groups.join(false_positives, "doc_id", "left_semi")
                .select("component_id")
                .distinct()
            )
            retry_docs = workspace.table(
                join_salted(groups, invalid_components, ["component_id"], "doc_id")
            )
            verified_groups.append(groups.join(retry_docs, "doc_id", "left_anti"))
            texts = workspace.table(texts.join(retry_docs, "doc_id", "left_semi"))
        return checkpoint(reduce(DataFrame.union, verified_groups, groups))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each group, plus all rows with a null id."""
    groups = group_near_duplicates(docs, shingle_words, threshold)
    duplicate_id_col = unique_column_name(docs, "later")
    duplicates = groups.filter("doc_id != component_id").select(
        col("doc_id").alias(duplicate_id_col)
    )
    return docs.join(duplicates, col("doc_id") == col(duplicate_id_col), "left_anti")


def _link_documents(
    documents: DataFrame, threshold: Fraction, block_sets: int, workspace: Workspace
) -> DataFrame:
    """Return distinct (``doc_id``, ``other_id``) edges that span all fingerprint matches."""
    non_empty_docs = documents.filter(col("digest").isNotNull())
    first_values = [
        first(name).alias(name)
        for name in non_empty_docs.drop("doc_id", "digest").columns
    ]
    set_id = F.min("doc_id").alias("set_id")
    sets = workspace.table(non_empty_docs.groupBy("digest").agg(set_id, *first_values))
    doc_to_set = with_group_stats(
        non_empty_docs.select("digest", "doc_id"), ["digest"], [set_id], "doc_id"
    )
    edges = doc_to_set.drop("digest").union(
        _link_sets(sets, threshold, block_sets, workspace)
    )
    return workspace.table(
        edges.toDF("doc_id", "other_id").filter("doc_id != other_id").distinct()
    )


def _find_false_positive_links(
    edges: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Return the edges that fall below ``threshold`` when compared on the original words."""

    def verify_pairs(batches):
        get_shingles = lru_cache(maxsize=2)(partial(_shingles, width))

        def is_similar(text: bytes, other_text: bytes) -> bool:
            left = get_shingles(text)
            right = get_shingles(other_text)
            overlap = len(left & right)
            return overlap >= max(threshold * (len(left) + len(right) - overlap), 1)

        for batch in batches:
            is_match = map(
                is_similar, batch["text"].to_pylist(), batch["other"].to_pylist()
            )
            ids = batch.select(["doc_id", "other_id"])
            yield ids.append_column("holds", pa.array(is_match, pa.bool_()))

    endpoint_ids = broadcast_if_small(
        edges.select(explode(array(*edges.columns)).alias("doc_id"))
    )
    texts = texts.dropna().withColumn("text", col("text").cast("binary"))
    endpoint_texts = workspace.table(
        texts.join(endpoint_ids, "doc_id", "left_semi").distinct()
    )
    other_texts = endpoint_texts.toDF("other_id", "other")
    pairs = join_salted(
        edges.join(endpoint_texts, "doc_id"), other_texts, ["other_id"], "doc_id"
    )
    return workspace.table(
        limit_arrow_batch_size(pairs)
        .mapInArrow(verify_pairs, "doc_id long, other_id long, holds boolean")
        .groupBy("doc_id", "other_id")
        .agg(bool_or("holds").alias("holds"))
        .filter("NOT holds")
    )


def _shingles(width: int, text: bytes) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _link_sets(
    sets: DataFrame, threshold: Fraction, block_sets: int, workspace: Workspace
) -> DataFrame:
    """Return set id pairs with the same connected components as the full similarity graph."""
    postings = sets.select("set_id", explode("signatures").alias("signature"))
    id_bounds = [F.min("set_id").alias("family"), F.max("set_id").alias("last")]
    postings = with_group_stats(postings, ["signature"], id_bounds, "set_id")
    postings = workspace.table(postings.filter("family < last").drop("last"))
    members = workspace.table(
        postings.groupBy("set_id")
        .agg(F.min("family").alias("family"))
        .join(sets.drop("digest", "signatures"), "set_id")
        .withColumn("load", ceil(F.length("shared") / BYTES_PER_SET))
    )
    cluster_edges = workspace.table(
        _verify_tiles(_assign_family_blocks(members, block_sets), threshold)
    )
    assignments = workspace.table(_split_families(members, cluster_edges, block_sets))
    payloads = members.select(
        "set_id", "n_shingles", "shared", lit(False).alias("is_hub")
    )
    remaining_edges = _verify_tiles(
        _build_remaining_tiles(postings, assignments).join(payloads, "set_id"),
        threshold,
    )
    return cluster_edges.union(remaining_edges).select("set_id", "parent_id")


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("set_id"), col(n_blocks_col))


def _assign_family_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Hash-partition each candidate cluster into blocks, replicating its hub to every block."""
    stats = [
        ceil(F.sum("load") / block_sets).alias("n_blocks"),
        max_by("set_id", struct("typicality", "set_id")).alias("hub_id"),
    ]
    is_hub = col("set_id") == col("hub_id")
    all_block_ids = sequence(lit(0), col("n_blocks") - 1)
    block_ids = when(is_hub, all_block_ids).otherwise(array(_block_id("n_blocks")))
    return (
        with_group_stats(members, ["family"], stats, "set_id")
        .withColumns({"is_hub": is_hub, "block": explode(block_ids)})
        .withColumn("tile", xxhash64("family", "block"))
    )


def _split_families(
    members: DataFrame, cluster_edges: DataFrame, block_sets: int
) -> DataFrame:
    """Split each cluster into hub-connected members and the rest, and count each group's blocks."""
    hub_status = cluster_edges.groupBy("set_id").agg(
        F.max("reached_hub").alias("reached_hub")
    )
    flagged_members = members.select("set_id", "family", "load").join(
        hub_status, "set_id"
    )
    load_stats = [
        (F.sum("load") <= block_sets).alias("is_whole"),
        F.sum(when(col("reached_hub"), col("load"))).alias("near_load"),
        F.sum(when(~col("reached_hub"), col("load"))).alias("far_load"),
    ]
    load = when(col("reached_hub"), col("near_load")).otherwise(col("far_load"))
    n_blocks = ceil(load / block_sets).alias("n_blocks")
    group = struct("family", "reached_hub", "is_whole", n_blocks)
    members_with_stats = with_group_stats(
        flagged_members, ["family"], load_stats, "set_id"
    )
    return members_with_stats.select("set_id", group.alias("own"))


def _build_remaining_tiles(postings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign each set to a tile (block pair) for every block that may hold an undiscovered edge."""
    assigned_postings = postings.select("signature", "set_id").join(
        assignments, "set_id"
    )
    groups = assigned_postings.select("signature", col("own").alias("other")).distinct()
    both_reached_hub = col("own.reached_hub") & col("other.reached_hub")
    is_resolved = (col("own.family") == col("other.family")) & (
        col("own.is_whole") | both_reached_hub
    )
    block_keys = xxhash64("own", _block_id("own.n_blocks")), xxhash64("other", "block")
    return (
        join_salted(assigned_postings, groups, ["signature"], "set_id")
        .filter(~is_resolved)
        .select("set_id", "own", "other")
        .distinct()
        .withColumn("block", explode(sequence(lit(0), col("other.n_blocks") - 1)))
        .select(
            "set_id", xxhash64(least(*block_keys), greatest(*block_keys)).alias("tile")
        )
    )


def _verify_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's parent in a spanning forest of its tile. A root is its own parent."""

    def verify_tile(tile):
        tile = tile.sort_by("set_id")
        ids = tile["set_id"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        overlaps = _intersection_sizes(tile["shared"].combine_chunks())
        union_sizes = sizes[:, None] + sizes - overlaps
        adjacency = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        roots = find_local_roots(len(ids), *np.nonzero(np.triu(adjacency, 1)))
        reached_hub = np.isin(roots, roots[tile["is_hub"].to_numpy()])
        parents = ids[find_local_parents(adjacency, roots)]
        return pa.table(
            {"set_id": ids, "parent_id": parents, "reached_hub": reached_hub}
        )

    return (
        tiles.select("tile", "set_id", "n_shingles", "shared", "is_hub")
        .groupBy("tile")
        .applyInArrow(verify_tile, "set_id long, parent_id long, reached_hub boolean")
    )


def _intersection_sizes(sets: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes as incidence matrix products.

    Only off-diagonal entries are meaningful, as shingles found in a single set are skipped.
    """
    data, offsets = to_byte_buffer(sets)
    fingerprints, (set_idx, _) = data.view(np.uint64), explode_indices(
        np.diff(offsets) // 8
    )
    order = np.argsort(fingerprints)
    _, frequencies = runs(fingerprints[order])
    set_idx = set_idx[order[np.repeat(frequencies > 1, frequencies)]]
    shingle_idx, _ = explode_indices(frequencies[frequencies > 1])
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start, length in zip(*runs(shingle_idx // SHINGLES_PER_PRODUCT)):
        chunk = slice(start, start + length)
        incidence = np.zeros(
            (len(sets), shingle_idx[chunk][-1] - shingle_idx[start] + 1), np.float32
        )
        incidence[set_idx[chunk], shingle_idx[chunk] - shingle_idx[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
