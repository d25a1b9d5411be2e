"""Hierarchy operators: node listing, membership, validation and aggregation by level."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    bool_or,
    col,
    count,
    getbit,
    grouping_id,
    inline,
    lit,
    struct,
    translate,
    when,
)

from tallycast.functions.keys import STANDARD_HIERARCHY, Hierarchy
from tallycast.relational import with_group_stats, with_position

is_bottom = STANDARD_HIERARCHY.is_bottom


def with_node_labels(
    df: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Parse ``series_id`` into dimension labels and ``node_level`` (null for malformed ids)."""
    level = hierarchy.level_of_id("series_id")
    return df.withColumns({**hierarchy.split("series_id"), "node_level": level})


def list_nodes(df: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY) -> DataFrame:
    """Return one row per distinct series, with its labels and level."""
    return with_node_labels(df.select("series_id").distinct(), hierarchy)


def order_nodes(
    nodes_df: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Add each node's ``position``, sorting by declared level order with null levels last."""
    sort_cols = ("node_level", *hierarchy.dimensions, "series_id")
    return with_position(nodes_df, [asc_nulls_last(name) for name in sort_cols])


def roll_up(
    bottom_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    levels: Sequence[int] | None = None,
    hierarchy: Hierarchy = STANDARD_HIERARCHY,
) -> DataFrame:
    """Aggregate bottom-level rows by ``keys`` at the given levels (all levels by default).

    Rolled-up dimensions are labelled 'Total'.
    """
    if levels is not None and not levels:
        return roll_up(bottom_df, keys, measures, hierarchy=hierarchy).limit(0)
    labels = {
        name: when(getbit("_set", lit(bit)) == 1, hierarchy.total).otherwise(col(name))
        for bit, name in enumerate(reversed(hierarchy.dimensions))
    }
    grouping_sets = [
        [*keys, *hierarchy.levels[level]] for level in levels or hierarchy.all_levels
    ]
    return (
        bottom_df.groupingSets(grouping_sets, *keys, *hierarchy.dimensions)
        .agg(grouping_id().alias("_set"), *measures)
        .withColumns({**labels, "node_level": hierarchy.level_of_pattern(col("_set"))})
        .drop("_set")
    )


def _explode_ancestors(nodes_df: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    def build_ancestor(level: int) -> Column:
        node_id = hierarchy.node_id(hierarchy.levels[level])
        return struct(node_id.alias("node_id"), lit(level).alias("node_level"))

    ancestors = inline(array(*map(build_ancestor, hierarchy.all_levels)))
    bottom_df = nodes_df.filter(hierarchy.is_bottom())
    return bottom_df.select(ancestors, col("series_id").alias("bottom_id"))


def build_membership(
    nodes_df: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Build the sparse summing matrix: one row per bottom series and node that contains it.

    ``is_reported`` indicates whether the node has its own series in the input.
    """
    # Union in the reported nodes with a null bottom_id so one aggregation computes both stats.
    combined_df = _explode_ancestors(nodes_df, hierarchy).unionByName(
        nodes_df.select(col("series_id").alias("node_id")), allowMissingColumns=True
    )
    stats = [
        bool_or(col("bottom_id").isNull()).alias("is_reported"),
        count("bottom_id").alias("n_members"),
    ]
    stats_df = with_group_stats(combined_df, ["node_id"], stats, spread_by="bottom_id")
    return stats_df.filter(col("bottom_id").isNotNull())


def find_violations(
    nodes_df: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Find violations that would exclude a series from reconciliation or distort the result.

    Returns one row per series and ``problem``:

    - ``bad_key``: the id does not have one label per dimension.
    - ``unlisted_pattern``: no declared level aggregates over exactly those dimensions.
    - ``no_members``: an aggregate has no bottom series.
    - ``missing_aggregate``: an aggregate implied by the bottom series is not reported.
    - ``shared_<dimension>``: a label of a nested dimension occurs under multiple parents.
    - ``lookalike``: another id differs only in spaces or ASCII letter case.
    """
    is_well_formed = hierarchy.is_well_formed("series_id")
    invalid_df = nodes_df.filter(col("node_level").isNull()).withColumn(
        "problem", when(is_well_formed, "unlisted_pattern").otherwise("bad_key")
    )
    nested_dims = filter(hierarchy.parents, hierarchy.dimensions)
    shared_dfs = (
        _find_shared_labels(nodes_df, name, hierarchy) for name in nested_dims
    )
    checks = (
        invalid_df,
        _find_unmatched_totals(nodes_df, hierarchy),
        *shared_dfs,
        _find_near_duplicate_ids(nodes_df),
    )
    violations_df = reduce(
        DataFrame.union, (df.select("series_id", "problem") for df in checks)
    )
    return violations_df.filter(col("problem").isNotNull())


def _find_unmatched_totals(nodes_df: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    expected_df = _explode_ancestors(nodes_df, hierarchy).filter(
        hierarchy.is_aggregate()
    )
    return (
        nodes_df.filter(hierarchy.is_aggregate())
        .select("series_id", lit(True).alias("reported"))
        .union(expected_df.select("node_id", lit(False)))
        .groupBy("series_id")
        .agg(
            when(bool_and("reported"), "no_members")
            .when(~bool_or("reported"), "missing_aggregate")
            .alias("problem")
        )
    )


def _find_shared_labels(
    nodes_df: DataFrame, dimension: str, hierarchy: Hierarchy
) -> DataFrame:
    levels = [
        level
        for level, level_dims in enumerate(hierarchy.levels)
        if dimension in level_dims
    ]
    parent = struct(*hierarchy.parents(dimension))
    problem = when(F.min(parent) != F.max(parent), f"shared_{dimension}").alias(
        "problem"
    )
    labelled_df = nodes_df.filter(col("node_level").isin(levels))
    return with_group_stats(labelled_df, [dimension], [problem], spread_by="series_id")


def _find_near_duplicate_ids(nodes_df: DataFrame) -> DataFrame:
    normalized_id = translate(
        "series_id", string.ascii_uppercase + " ", string.ascii_lowercase
    )
    problem = when(count("*") > 1, "lookalike").alias("problem")
    normalized_df = nodes_df.select("series_id", normalized_id.alias("plain_id"))
    return with_group_stats(
        normalized_df, ["plain_id"], [problem], spread_by="series_id"
    )


def compare_reported_totals(
    values_df: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Sum the bottom series' ``value`` by period at each level and join the ``reported`` totals."""
    value = col("value")
    bottom_df = values_df.filter(hierarchy.is_bottom())
    join_keys = [*hierarchy.dimensions, "period"]
    levels = hierarchy.aggregate_levels
    measures = [F.sum(value).alias("total"), count("*").alias("n_members")]
    aggregates_df = values_df.filter(hierarchy.is_aggregate())
    reported_df = aggregates_df.select(*join_keys, value.alias("reported"))
    totals_df = roll_up(bottom_df, ["period"], measures, levels, hierarchy).join(
        reported_df, join_keys, "left"
    )
    bottom_totals_df = bottom_df.withColumns(
        {"total": value, "n_members": lit(1), "reported": value}
    )
    return totals_df.unionByName(bottom_totals_df.select(*totals_df.columns))
