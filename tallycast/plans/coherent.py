"""The second job: reconcile base forecasts, rebuild their intervals, flag and publish them."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from tallycast.config import ForecastConfig
from tallycast.functions.keys import NODE_COLUMNS
from tallycast.functions.periods import Frequency, fiscal_quarter
from tallycast.operators.evaluation import flag_for_evaluation, get_nearest_horizons
from tallycast.operators.intervals import with_intervals
from tallycast.operators.paths import filter_standard_levels, to_rows
from tallycast.operators.reconciliation import weights
from tallycast.operators.reconciliation.solve import reconcile
from tallycast.operators.stored import get_preferred_paths
from tallycast.plans.runs import Run, RunStore
from tallycast.session import checkpoint

PUBLISHED_VALUES = (
    *(
        "period",
        "horizon",
        "coverage",
        "numeric_index",
        "string_index",
        "fiscal_quarter",
    ),
    *("actual", "forecast", "width", "lower_bound", "upper_bound", "use_for_eval"),
)
PUBLISHED_COLUMNS = (*NODE_COLUMNS, *PUBLISHED_VALUES)


def compute_weights(paths: DataFrame, complete_only: bool = True) -> DataFrame:
    """Compute each path's reconciliation weight from its errors over all periods.

    With ``complete_only``, periods missing a forecast for any node at that horizon are dropped
    after contributing to the weights. Otherwise all forecasts must be non-null.
    """
    scored = checkpoint(weights.with_error_stats(paths))
    weighted = weights.with_floored_variances(scored)
    if not complete_only:
        return weighted
    return weights.drop_incomplete_periods(
        weighted, weights.find_incomplete_periods(scored)
    )


def compute_point_in_time_weights(paths: DataFrame, frequency: Frequency) -> DataFrame:
    """Like ``compute_weights``, but weight each point by the errors known at its origin."""
    scored = checkpoint(weights.with_past_errors(paths, frequency))
    weighted = weights.with_floored_past_variances(scored)
    return weights.drop_incomplete_periods(
        weighted, weights.find_incomplete_periods(scored)
    )


def with_period_labels(rows: DataFrame, config: ForecastConfig) -> DataFrame:
    return rows.withColumns(
        {
            "numeric_index": config.frequency.year_fraction("period"),
            "string_index": config.frequency.label("period"),
            "fiscal_quarter": fiscal_quarter("period", config.fiscal_offset),
        }
    )


def publish(
    reconciled: DataFrame,
    store: RunStore,
    run: Run,
    as_of: date,
    config: ForecastConfig,
    part: str,
    max_points: float = math.inf,
) -> DataFrame:
    """Append reconciled paths, with new intervals and evaluation flags, to the published table.

    Args:
        max_points: An upper bound on path length, if known. Used only as a performance hint.
    """
    reconciled = checkpoint(reconciled)
    nearest_horizons = checkpoint(get_nearest_horizons(to_rows(reconciled)))
    # Formatting a date is slow, so it is done once per calendar period.
    labels = broadcast(with_period_labels(nearest_horizons.select("period"), config))
    rows = with_intervals(reconciled, config, max_points).join(labels, "period", "left")
    flagged = flag_for_evaluation(rows, nearest_horizons, as_of, config)
    as_of_col = lit(as_of.isoformat()).cast("date").alias("as_of")
    output = flagged.select(as_of_col, *config.hierarchy.dimensions, *PUBLISHED_VALUES)
    return store.published.append(part, run.stamp(output))


def run_reconciliation(
    stored: DataFrame, store: RunStore, run: Run, as_of: date, config: ForecastConfig
) -> DataFrame:
    """Run the full job on an append-only forecast table and return this run's published rows.

    The table has a column for each dimension of ``config.hierarchy``. Only nodes at the hierarchy's
    declared levels are reconciled.
    """
    hierarchy = config.hierarchy
    paths = get_preferred_paths(stored, hierarchy=hierarchy)
    reconciled = reconcile(
        compute_weights(filter_standard_levels(paths)), hierarchy=hierarchy
    )
    return publish(reconciled, store, run, as_of, config, run.name)
