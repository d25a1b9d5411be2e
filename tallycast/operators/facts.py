"""Aggregate a fact table, such as order lines, into series at every level of a declared hierarchy.

Each fact row has a label for each dimension of ``config.hierarchy``, a ``day`` and a ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    lit,
    struct,
    unix_date,
)

from tallycast.config import ForecastConfig
from tallycast.functions.arrays import fill_missing_steps
from tallycast.functions.keys import Hierarchy
from tallycast.functions.numbers import finite_or_null
from tallycast.operators.hierarchy import roll_up
from tallycast.relational import pack
from tallycast.session import checkpoint


def sum_by_period(facts: DataFrame, config: ForecastConfig) -> DataFrame:
    """Sum ``value`` per bottom-level node and ``period``, up to a common ``last_period``.

    Facts with a null label or day, or without a finite value, are dropped. The latest period in
    the data is assumed to be incomplete and is excluded.
    """
    frequency = config.frequency
    dimensions = config.hierarchy.dimensions
    period = frequency.floor("day").alias("period")
    value = finite_or_null(col("value")).alias("value")
    valid_facts = facts.select(
        *(col(name).cast("string") for name in dimensions), period, value
    ).dropna()
    bottom = checkpoint(
        valid_facts.groupBy(*dimensions, "period").agg(F.sum("value").alias("value"))
    )
    (epoch_day,) = bottom.agg(unix_date(frequency.shift(F.max("period"), -1))).first()
    last_period = date_from_unix_date(lit(epoch_day).cast("int"))
    return bottom.filter(col("period") <= last_period).withColumn(
        "last_period", last_period
    )


def derive_hierarchy_nodes(bottom: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Return every node that has bottom-level rows, with its ``series_id`` and ``n_members``."""
    members = bottom.select(*hierarchy.dimensions).distinct()
    nodes = roll_up(members, [], [count("*").alias("n_members")], hierarchy=hierarchy)
    return nodes.withColumn("series_id", hierarchy.node_id())


def compute_level_totals(bottom: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Roll up ``sum_by_period`` output to every level, counting the members in each total."""
    measures = [F.sum("value").alias("value"), count("*").alias("n_active")]
    return roll_up(bottom, ["period", "last_period"], measures, hierarchy=hierarchy)


def build_node_series(bottom: DataFrame, config: ForecastConfig) -> DataFrame:
    """Build a series table of all nodes, zero-filled from each one's first period to ``last_period``.

    The output has the standard series columns plus the node's labels and ``node_level``.
    """
    hierarchy = config.hierarchy
    frequency = config.frequency
    period_offset = frequency.between("last_period", "period")
    totals = compute_level_totals(bottom, hierarchy).withColumn("t", period_offset)
    keys = ["node_level", *hierarchy.dimensions, "last_period"]
    first_offset = col("cells")[0]["t"]
    filled = fill_missing_steps(col("cells"), first_offset, lit(0), value=lit(0.0))
    target_features = array(struct(lit(config.target).alias("feature"), "values"))
    return (
        pack(totals, keys, ["t", "value"], "cells")
        .withColumn("values", filled["value"])
        .withColumns(
            {
                "series_id": hierarchy.node_id(),
                "first_period": frequency.shift("last_period", first_offset),
                "n_periods": 1 - first_offset,
                "features": target_features,
                "calendar_start": lit(None).cast("date"),
                "events": F.slice(target_features, 1, 0),
            }
        )
        .drop("cells")
    )
