"""End-to-end forecast job for a user-defined hierarchy over a fact table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at

from tallycast.config import ForecastConfig
from tallycast.operators.facts import (
    derive_hierarchy_nodes,
    build_node_series,
    sum_by_period,
)
from tallycast.operators.hierarchy import roll_up
from tallycast.operators.paths import keep_latest_points, to_paths, to_rows
from tallycast.operators.reconciliation.solve import reconcile
from tallycast.operators.reconciliation.weights import weight
from tallycast.plans.base_forecasts import ForecastJob
from tallycast.plans.coherent import compute_weights
from tallycast.session import checkpoint


def run_fact_cycle(facts: DataFrame, job: ForecastJob) -> DataFrame:
    """Forecast every node of ``job.config.hierarchy`` and reconcile the forecasts.

    Nodes, members and totals are all derived from ``facts`` (see ``operators.facts``). Labels may
    be any string, including 'Total'. The job writes its models, failures and base forecasts as
    usual. Failed nodes are excluded from both reconciliation and the output.

    Appends one row per node and horizon to the store's ``reconciled`` table and returns those rows:
    ``level_name``, the labels, ``period``, ``n_members``, ``last_actual``, the preferred ``method``
    with its ``base_forecast`` and ``weight``, and the reconciled ``forecast``.
    """
    hierarchy = replace(job.config.hierarchy, separator=None)
    job = replace(job, config=replace(job.config, hierarchy=hierarchy))
    bottom_totals = sum_by_period(facts, job.config)
    series = checkpoint(
        build_node_series(bottom_totals, job.config).drop(
            "node_level", *hierarchy.dimensions
        )
    )
    base_forecasts = job.from_series(series, series.count())

    last_actuals = series.select(
        "series_id", element_at("values", -1).alias("last_actual")
    )
    member_counts = derive_hierarchy_nodes(bottom_totals, hierarchy).select(
        "series_id", "n_members"
    )
    outlook = (
        _build_coherent_outlook(base_forecasts, job.config)
        .join(last_actuals.join(member_counts, "series_id"), "series_id")
        .withColumn("level_name", hierarchy.level_name())
        .select(
            *(
                "level_name",
                *hierarchy.dimensions,
                "horizon",
                "period",
                "n_members",
                "last_actual",
            ),
            *("method", "base_forecast", "weight", "forecast"),
        )
    )
    latest_part = max(
        job.store.base_forecasts.parts(job.run.name), default=job.run.name
    )
    return job.store.reconciled.append(latest_part, job.run.stamp(outlook))


def _build_coherent_outlook(
    base_forecasts: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Return each node's preferred base and reconciled forecasts from its latest origin."""
    hierarchy = config.hierarchy
    join_keys = [*hierarchy.dimensions, "node_level", "horizon"]
    preferred = base_forecasts.filter(
        col("is_preferred") & (col("coverage") == config.coverages[0])
    )
    weighted = compute_weights(
        to_paths(preferred, hierarchy=hierarchy), complete_only=False
    )
    weighted = checkpoint(keep_latest_points(weighted))
    reconciled = to_rows(reconcile(weighted, hierarchy=hierarchy))
    totals = roll_up(
        reconciled, ["horizon"], [F.sum("forecast").alias("forecast")], None, hierarchy
    )
    return (
        preferred.filter(
            col("period") == config.frequency.shift("last_period", col("horizon"))
        )
        .withColumnRenamed("forecast", "base_forecast")
        .join(weighted.select(*join_keys, weight().alias("weight")), join_keys)
        .join(totals, join_keys, "left")
        .fillna({"forecast": 0.0})
    )
