"""Queries for hierarchy structure and forecast reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.functions.keys import NODE_COLUMNS
from tallycast.operators import evaluation, hierarchy, reports
from tallycast.operators.observations import filter_valid_rows
from tallycast.operators.paths import filter_standard_levels, to_rows
from tallycast.operators.reconciliation import solve, weights
from tallycast.operators.series import explode_target
from tallycast.plans import coherent
from tallycast.queries.defaults import (
    AS_OF,
    MONTHLY,
    RUN,
    new_store,
    read_preferred_paths,
    read_series,
)
from tallycast.session import checkpoint
from tallycast.sources.inputs import read_table

BOTTOM_ROW_KEY = (*NODE_COLUMNS, "period", "horizon")


def _read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.list_nodes(
        filter_valid_rows(read_table(spark, data_dir, "observations"), MONTHLY)
    )


def _read_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_standard_levels(read_preferred_paths(spark, data_dir))


def hierarchy_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every series with its labels, level and position in hierarchy order."""
    return hierarchy.order_nodes(_read_nodes(spark, data_dir))


def hierarchy_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each node to its bottom-level series."""
    return hierarchy.build_membership(checkpoint(_read_nodes(spark, data_dir)))


def hierarchy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed, misplaced, missing and near-duplicate nodes to fix before reconciliation."""
    return hierarchy.find_violations(checkpoint(_read_nodes(spark, data_dir)))


def aggregate_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bottom-level actuals to all five levels and compare them with the reported totals."""
    series = hierarchy.with_node_labels(
        read_series(spark, data_dir).drop("features", "events")
    )
    totals = hierarchy.compare_reported_totals(
        explode_target(checkpoint(series), MONTHLY.frequency)
    )
    return totals.select(
        *NODE_COLUMNS, "node_level", "period", "total", "n_members", "reported"
    )


def forecast_coherence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each aggregate node's base forecast with the sum of its members' forecasts."""
    return evaluation.compute_coherence_gaps(
        to_rows(checkpoint(_read_paths(spark, data_dir)))
    ).select(
        *(*NODE_COLUMNS, "node_level", "period", "horizon"),
        *("forecast", "bottom_up", "n_members", "is_coherent"),
    )


def inverse_mse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse-MSE reconciliation weight for each node and horizon."""
    weighted = coherent.compute_weights(
        _read_paths(spark, data_dir), complete_only=False
    )
    weight = weights.weight().alias("weight")
    return weighted.select(
        *NODE_COLUMNS, "node_level", "horizon", "n_residuals", "mse", weight
    )


def complete_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each month can be reconciled per horizon, or else its first missing node."""
    return weights.compute_period_completeness(
        checkpoint(_read_paths(spark, data_dir))
    ).select(
        "horizon", "period", "n_nodes", "n_forecast", "is_complete", "first_missing"
    )


def coherent_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored forecasts by weighted least squares and return the bottom level."""
    reconciled = to_rows(
        solve.reconcile(coherent.compute_weights(_read_paths(spark, data_dir)))
    )
    return coherent.with_period_labels(reconciled, MONTHLY).select(
        *BOTTOM_ROW_KEY, "numeric_index", "fiscal_quarter", "actual", "forecast"
    )


def finalize_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored forecasts, add intervals and evaluation flags, and publish them."""
    stored_forecasts = read_table(spark, data_dir, "stored_forecasts")
    published = coherent.run_reconciliation(
        stored_forecasts, new_store(spark), RUN, AS_OF, MONTHLY
    )
    return published.select(*coherent.PUBLISHED_COLUMNS)


def reconcile_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled and base forecasts at every level, with report labels."""
    weighted = coherent.compute_weights(_read_paths(spark, data_dir))
    reconciled = checkpoint(solve.reconcile(weighted))
    return reports.all_levels(to_rows(reconciled), to_rows(weighted)).select(
        *(*NODE_COLUMNS, "node_level", "label", "period", "horizon"),
        *("n_members", "forecast", "base_forecast", "actual"),
    )


def reconcile_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the forecasts with a non-negativity constraint on bottom-level values."""
    reconciled = solve.reconcile_nonnegative(
        coherent.compute_weights(_read_paths(spark, data_dir))
    )
    return to_rows(reconciled).select(*BOTTOM_ROW_KEY, "base_forecast", "forecast")


def reconcile_crossed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile across the five standard levels and other aggregates, such as product by region."""
    paths = read_preferred_paths(spark, data_dir).dropna(subset=list(NODE_COLUMNS))
    reconciled = solve.reconcile(coherent.compute_weights(paths))
    return to_rows(reconciled).select(*BOTTOM_ROW_KEY, "base_forecast", "forecast")


def reconciliation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile without look-ahead bias: weights use only the errors known at each origin."""
    weighted = coherent.compute_point_in_time_weights(
        _read_paths(spark, data_dir), MONTHLY.frequency
    )
    return to_rows(solve.reconcile(weighted)).select(
        *BOTTOM_ROW_KEY, "actual", "forecast"
    )


def reconciliation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy gain from reconciliation by level and horizon."""
    return evaluation.compute_reconciliation_gain(reconcile_all_levels(spark, data_dir))


def fiscal_quarter_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per node and fiscal quarter, with the prior-year amount.

    Amounts come from actuals or reconciled forecasts.
    """
    reconciled = to_rows(
        solve.reconcile(coherent.compute_weights(_read_paths(spark, data_dir)))
    )
    return reports.build_quarter_outlook(reconciled, MONTHLY).select(
        *(
            *NODE_COLUMNS,
            "node_level",
            "quarter_start",
            "fiscal_quarter",
            "amount",
            "forecast_amount",
        ),
        col("n_periods").alias("n_months"),
        "prior_year_amount",
    )
