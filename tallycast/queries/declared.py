"""User-defined hierarchies: four dimensions over order lines, and six levels over series ids."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.functions.keys import CROSSED_HIERARCHY, NODE_COLUMNS, Hierarchy
from tallycast.operators import facts
from tallycast.operators.evaluation import compute_coherence_gaps
from tallycast.operators.hierarchy import list_nodes, build_membership, find_violations
from tallycast.operators.observations import filter_valid_rows
from tallycast.operators.paths import to_rows
from tallycast.operators.stored import get_preferred_paths
from tallycast.plans.base_forecasts import ForecastJob
from tallycast.plans.declared import run_fact_cycle
from tallycast.queries.defaults import MONTHLY, RUN, new_store, read_order_lines
from tallycast.session import checkpoint, new_work_folder
from tallycast.sources.inputs import read_table, stream_table
from tallycast.streaming.observations import LevelTotals

MARKET_HIERARCHY = Hierarchy.crossing(
    ["product"], ["segment"], ["region", "nation"], separator=None
)
MARKET_CONFIG = replace(MONTHLY, hierarchy=MARKET_HIERARCHY)


def declared_hierarchy_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coherent forecasts of order revenue at twelve levels of product, segment and geography."""
    job = ForecastJob(new_store(spark), RUN, MARKET_CONFIG)
    reconciled = run_fact_cycle(read_order_lines(spark, data_dir), job)
    return reconciled.drop("run_id", "start_time", "end_time")


def declared_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order revenue and active member counts at each market hierarchy level."""
    bottom_totals = facts.sum_by_period(
        read_order_lines(spark, data_dir), MARKET_CONFIG
    )
    return facts.compute_level_totals(bottom_totals, MARKET_HIERARCHY).select(
        *(
            MARKET_HIERARCHY.level_name().alias("level_name"),
            *MARKET_HIERARCHY.dimensions,
            "period",
        ),
        *(col("value").alias("revenue"), "n_active"),
    )


def declared_hierarchy_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each market hierarchy node to its bottom-level nodes. Ids are JSON arrays of labels."""
    bottom_totals = facts.sum_by_period(
        read_order_lines(spark, data_dir), MARKET_CONFIG
    )
    membership = build_membership(
        checkpoint(facts.derive_hierarchy_nodes(bottom_totals, MARKET_HIERARCHY)),
        MARKET_HIERARCHY,
    )
    level_name = MARKET_HIERARCHY.level_name().alias("level_name")
    return membership.select(level_name, "node_id", "bottom_id", "n_members")


def crossed_hierarchy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series id violations to fix before adding a product-by-region level."""
    valid_rows = filter_valid_rows(read_table(spark, data_dir, "observations"), MONTHLY)
    return find_violations(
        checkpoint(list_nodes(valid_rows, CROSSED_HIERARCHY)), CROSSED_HIERARCHY
    )


def crossed_coherence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored aggregate forecasts with their bottom-up sums, including product by region."""
    paths = get_preferred_paths(
        read_table(spark, data_dir, "stored_forecasts"), hierarchy=CROSSED_HIERARCHY
    )
    return compute_coherence_gaps(to_rows(checkpoint(paths)), CROSSED_HIERARCHY).select(
        *(
            CROSSED_HIERARCHY.level_name().alias("level_name"),
            *NODE_COLUMNS,
            "period",
            "horizon",
        ),
        *("forecast", "bottom_up", "n_members", "is_coherent"),
    )


def stream_crossed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the crossed hierarchy's monthly totals from a stream of new and restated actuals."""
    config = replace(MONTHLY, hierarchy=CROSSED_HIERARCHY)
    job = LevelTotals(spark, new_work_folder(spark, "crossed_totals"), config)
    return job.catch_up(stream_table(spark, data_dir, "observations")).select(
        CROSSED_HIERARCHY.level_name().alias("level_name"),
        *NODE_COLUMNS,
        "period",
        "total",
        "n_series",
    )
