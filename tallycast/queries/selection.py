"""Method selection, ensembles and prediction intervals for the stored base forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.keys import NODE_COLUMNS
from tallycast.operators import ensembles
from tallycast.operators.intervals import with_intervals
from tallycast.operators.observations import get_target_cells
from tallycast.operators.paths import to_rows
from tallycast.operators.stored import AMOUNT_COLUMNS, get_latest_paths
from tallycast.plans.maintenance import write_refreshed_actuals
from tallycast.queries.defaults import (
    MONTHLY,
    VALIDATION_END,
    read_latest_paths,
    read_preferred_paths,
)
from tallycast.session import new_work_folder
from tallycast.sources.inputs import read_table

POINT_FORECAST_COLUMNS = (
    *NODE_COLUMNS,
    "node_level",
    "period",
    "horizon",
    "method",
    "actual",
    "forecast",
)


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one clean point forecast per month, horizon and method from each node's latest run."""
    stored_forecasts = read_table(spark, data_dir, "stored_forecasts")
    paths = get_latest_paths(
        stored_forecasts, [*AMOUNT_COLUMNS, "is_best"], whole=False
    )
    return (
        to_rows(paths).select(*POINT_FORECAST_COLUMNS, "is_best").fillna({"is_best": 0})
    )


def select_preferred_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's ensemble forecasts, falling back to the method flagged as best."""
    return to_rows(read_preferred_paths(spark, data_dir)).select(
        *POINT_FORECAST_COLUMNS
    )


def refresh_stored_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh preferred forecasts with actuals that arrived or were restated after their run."""
    targets = get_target_cells(read_table(spark, data_dir, "observations"), MONTHLY)
    output_dir = new_work_folder(spark, "refreshed")
    return write_refreshed_actuals(
        to_rows(read_preferred_paths(spark, data_dir)), targets, output_dir
    )


def best_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each node's individual methods by validation error and flag the best one."""
    return ensembles.rank_methods(read_latest_paths(spark, data_dir), VALIDATION_END)


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each node's individual methods, weighted by inverse validation error."""
    return ensembles.inverse_error_ensemble(
        read_latest_paths(spark, data_dir), VALIDATION_END
    )


def fitted_ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ensemble weights that minimise each node's validation error."""
    weights = ensembles.fit_ensemble_weights(
        read_latest_paths(spark, data_dir), VALIDATION_END
    )
    return weights.select(*NODE_COLUMNS, "method", "weight", "n_cases", "mse")


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 80% and 95% intervals for each base forecast from the errors known at its origin."""
    return with_intervals(read_latest_paths(spark, data_dir), MONTHLY).select(
        *(*NODE_COLUMNS, "method", "period", "horizon", "coverage"),
        *("actual", "forecast", "width", "lower_bound", "upper_bound"),
    )
