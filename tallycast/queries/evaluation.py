"""Evaluation metrics for the stored forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.functions.keys import NODE_COLUMNS
from tallycast.functions.periods import fiscal_quarter
from tallycast.operators import evaluation
from tallycast.operators.paths import filter_standard_levels, to_rows
from tallycast.operators.series import explode_target
from tallycast.queries.defaults import (
    AS_OF,
    MONTHLY,
    read_latest_paths,
    read_preferred_paths,
    read_series,
)
from tallycast.queries.selection import prediction_intervals

ERROR_PROBABILITIES = (0.5, 0.8, 0.95, 0.99)
WORST_NODES_PER_REGION = 10


def use_for_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add evaluation flags to the preferred forecasts in past and future fiscal quarters."""
    forecasts = to_rows(read_preferred_paths(spark, data_dir))
    nearest_horizons = evaluation.get_nearest_horizons(forecasts)
    return evaluation.flag_for_evaluation(
        forecasts, nearest_horizons, AS_OF, MONTHLY
    ).select(
        *(*NODE_COLUMNS, "period", "horizon", "actual", "forecast"),
        fiscal_quarter("period", MONTHLY.fiscal_offset, separator="").alias(
            "fiscal_quarter"
        ),
        *("is_past", "use_for_eval"),
    )


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residuals used for reconciliation weights, to show which months dominate them."""
    residuals = evaluation.compute_standardised_residuals(
        filter_standard_levels(read_preferred_paths(spark, data_dir))
    )
    return residuals.select(
        *NODE_COLUMNS,
        "period",
        "horizon",
        "actual",
        "forecast",
        "residual",
        "standardised",
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics by hierarchy level, method and horizon."""
    forecasts = to_rows(read_latest_paths(spark, data_dir, whole=False))
    return evaluation.compute_accuracy_metrics(
        forecasts, ["node_level", "method", "horizon"]
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate relative error quantiles pooled over all nodes, to size intervals for new series."""
    forecasts = to_rows(read_latest_paths(spark, data_dir))
    quantiles = evaluation.approx_relative_error_quantiles(
        forecasts, ERROR_PROBABILITIES
    )
    return quantiles.select(
        "method", "horizon", "probability", "n_errors", "relative_error"
    )


def interval_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical coverage of the 80% and 95% prediction intervals."""
    return evaluation.compute_interval_coverage(prediction_intervals(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's error relative to a seasonal naive baseline (same month, prior year)."""
    forecasts = filter_standard_levels(to_rows(read_preferred_paths(spark, data_dir)))
    targets = explode_target(read_series(spark, data_dir), MONTHLY.frequency)
    return evaluation.compute_seasonal_naive_skill(forecasts, targets, MONTHLY)


def worst_forecast_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten bottom-level series per region with the largest one-month-ahead error."""
    one_step_forecasts = to_rows(read_preferred_paths(spark, data_dir)).filter(
        col("horizon") == 1
    )
    return evaluation.rank_nodes_by_error(
        one_step_forecasts, WORST_NODES_PER_REGION
    ).select("region", "position", "product", "line", "abs_error", "error_share")
