"""Connected components: across the cluster, and within one block of a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallycast.llm.workspace import Workspace
from tallycast.relational import join_salted, with_group_stats


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Give ``node`` and ``component_id`` for every linked node but the smallest of its component.

    ``links`` has two id columns. This alternates the large-star and small-star steps of Kiveris et
    al. (2014), which need a polylogarithmic number of rounds and never add to the number of links.
    A node's neighbours are only aggregated or joined under a salt, so they never meet in one task.
    """
    ends = links.columns
    edges = links.select(greatest(*ends).alias("high"), least(*ends).alias("low"))
    edges = workspace.table(edges.filter("high != low").distinct())
    while not _is_forest_of_stars(edges):
        edges = workspace.table(_small_star(_large_star(edges)))
    return edges.toDF("node", "component_id")


def _large_star(edges: DataFrame) -> DataFrame:
    """Move the lower end of each edge on to that end's own lowest neighbour."""
    lowest = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = join_salted(edges, lowest, ["low"], "high", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its lower neighbours to the lowest of them."""
    joined = with_group_stats(edges, ["high"], [F.min("low").alias("lowest")], "low")
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Whether every node that has a lower neighbour has no other neighbour."""
    ends = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0


def find_local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size - 1`` and their links, the smallest node that each can reach."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots = above
        left, right = roots[left], roots[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return roots


def find_local_parents(linked: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """For each node, one that it is directly ``linked`` with and that is a step nearer its root."""
    parents = np.arange(len(roots))
    is_reached = roots == parents
    newest = np.flatnonzero(is_reached)
    while len(found := np.flatnonzero(linked[newest].any(axis=0) & ~is_reached)):
        parents[found] = newest[linked[np.ix_(newest, found)].argmax(axis=0)]
        is_reached[found], newest = True, found
    return parents
