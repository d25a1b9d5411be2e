"""Forecast evaluation: row selection flags, accuracy, calibration and coherence."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    try_divide,
    when,
)

from tallycast.config import ForecastConfig
from tallycast.functions.keys import STANDARD_HIERARCHY, Hierarchy
from tallycast.functions.numbers import array_mean, square
from tallycast.functions.periods import is_before_current_quarter
from tallycast.operators.hierarchy import roll_up
from tallycast.operators.paths import residuals, to_rows

BOUND_TOLERANCE = 1e-6
# Absolute and relative tolerances; a total is coherent if its gap is within the two combined.
COHERENCE_AMOUNT, COHERENCE_SHARE = 0.01, 0.01
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _error() -> Column:
    return col("forecast") - col("actual")


def _drop_unscored_rows(forecasts: DataFrame) -> DataFrame:
    return forecasts.dropna(subset=["actual", "forecast"])


def compute_standardised_residuals(paths: DataFrame) -> DataFrame:
    """Compute actual minus forecast at every scored point, both raw and scaled by the path's RMSE."""
    rmse = sqrt(array_mean(col("known"), square))
    rows = to_rows(
        paths.withColumn("known", array_compact(residuals())).withColumn("rmse", rmse)
    )
    residual = col("actual") - col("forecast")
    residual_columns = {
        "residual": residual,
        "standardised": try_divide(residual, "rmse"),
    }
    return _drop_unscored_rows(rows).withColumns(residual_columns).drop("known", "rmse")


def get_nearest_horizons(forecasts: DataFrame) -> DataFrame:
    """Return the minimum forecast horizon per period across all nodes."""
    return forecasts.groupBy("period").agg(F.min("horizon").alias("nearest_horizon"))


def flag_for_evaluation(
    forecasts: DataFrame,
    nearest_horizons: DataFrame,
    as_of: date,
    config: ForecastConfig,
) -> DataFrame:
    """Add ``is_past`` and ``use_for_eval``, given the output of ``get_nearest_horizons``.

    Past fiscal quarters are evaluated at horizon 1, current and later ones at the nearest horizon.
    """
    is_past = is_before_current_quarter(col("period"), as_of, config.fiscal_offset)
    eval_horizon = when(is_past, 1).otherwise(col("nearest_horizon"))
    flags = {
        "is_past": is_past,
        "use_for_eval": (col("horizon") == eval_horizon).cast("int"),
    }
    # Safe to broadcast: the lookup table has one row per calendar period.
    joined = forecasts.join(
        broadcast(nearest_horizons.filter(~is_past)), "period", "left"
    )
    return joined.withColumns(flags).drop("nearest_horizon")


def compute_accuracy_metrics(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics per key. ``wape`` and ``bias`` are relative to total absolute actuals."""
    total_abs_actual = F.sum(F.abs("actual"))
    return (
        _drop_unscored_rows(forecasts)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            avg(F.abs(_error())).alias("mae"),
            sqrt(avg(square(_error()))).alias("rmse"),
            try_divide(F.sum(F.abs(_error())), total_abs_actual).alias("wape"),
            try_divide(F.sum(_error()), total_abs_actual).alias("bias"),
        )
    )


def approx_relative_error_quantiles(
    forecasts: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Estimate relative error quantiles per method and horizon using a quantile sketch."""
    relative_error = F.abs(_error()) / F.abs("actual")
    quantiles = percentile_approx(
        relative_error, list(probabilities), QUANTILE_ACCURACY
    )
    pairs = arrays_zip("probability", "relative_error")
    return (
        _drop_unscored_rows(forecasts)
        .filter(col("actual") != 0)
        .groupBy("method", "horizon")
        .agg(count("*").alias("n_errors"), quantiles.alias("relative_error"))
        .withColumn("probability", lit(list(probabilities)))
        .select("method", "horizon", "n_errors", inline(pairs))
    )


def compute_interval_coverage(intervals: DataFrame) -> DataFrame:
    """Compute empirical prediction interval coverage per method, horizon and nominal coverage."""
    is_below = col("lower_bound") - col("actual") > BOUND_TOLERANCE
    is_above = col("actual") - col("upper_bound") > BOUND_TOLERANCE
    return (
        _drop_unscored_rows(intervals)
        .filter(col("width").isNotNull())
        .groupBy("method", "horizon", "coverage")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_below).alias("n_below"),
            count_if(is_above).alias("n_above"),
            (count_if(~is_below & ~is_above) / count("*")).alias("hit_rate"),
            avg("width").alias("mean_width"),
        )
    )


def compute_seasonal_naive_skill(
    forecasts: DataFrame, targets: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Compute MAE per node and horizon relative to a seasonal naive (prior-year) baseline."""
    naive_forecasts = targets.select(
        "series_id",
        config.frequency.shift("period", int(config.frequency)).alias("period"),
        col("value").alias("naive"),
    )
    return (
        _drop_unscored_rows(forecasts)
        .withColumn("series_id", config.hierarchy.node_id())
        .join(naive_forecasts, ["series_id", "period"])
        .groupBy(*config.hierarchy.dimensions, "horizon")
        .agg(
            count("*").alias("n_rows"),
            avg(F.abs(_error())).alias("mae"),
            avg(F.abs(col("naive") - col("actual"))).alias("naive_mae"),
        )
        .withColumn("relative_mae", try_divide("mae", "naive_mae"))
    )


def rank_nodes_by_error(
    forecasts: DataFrame,
    top_n: int,
    group_column: str = "region",
    hierarchy: Hierarchy = STANDARD_HIERARCHY,
) -> DataFrame:
    """Return each group's ``top_n`` bottom-level nodes by absolute error, with their error share."""
    node_errors = (
        _drop_unscored_rows(forecasts.filter(hierarchy.is_bottom()))
        .groupBy(*hierarchy.dimensions)
        .agg(F.sum(F.abs(_error())).alias("abs_error"))
    )
    group_totals = node_errors.groupBy(group_column).agg(
        F.sum("abs_error").alias("group_error")
    )
    tie_breakers = [name for name in hierarchy.dimensions if name != group_column]
    # Spark also applies the limit before the shuffle, so a skewed group sends few rows to its task.
    rank_window = Window.partitionBy(group_column).orderBy(
        desc("abs_error"), *tie_breakers
    )
    return (
        node_errors.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(group_totals, group_column)
        .withColumn("error_share", try_divide("abs_error", "group_error"))
        .drop("group_error")
    )


def compute_coherence_gaps(
    forecasts: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Compare each aggregate node's forecast with the ``bottom_up`` sum of its members' forecasts."""
    keys = ["period", "horizon"]
    bottom = forecasts.filter(hierarchy.is_bottom())
    measures = [
        F.sum("forecast").alias("bottom_up"),
        count("forecast").alias("n_members"),
    ]
    bottom_up_sums = roll_up(
        bottom, keys, measures, hierarchy.aggregate_levels, hierarchy
    )
    gap = F.abs(col("forecast") - col("bottom_up"))
    return (
        forecasts.filter(hierarchy.is_aggregate())
        .join(bottom_up_sums, [*hierarchy.dimensions, *keys, "node_level"], "left")
        .fillna({"n_members": 0})
        .withColumn(
            "is_coherent", gap <= COHERENCE_AMOUNT + COHERENCE_SHARE * F.abs("forecast")
        )
    )


def compute_reconciliation_gain(
    reconciled: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Compare MAE before and after reconciliation on the same rows, per level and horizon."""
    return (
        reconciled.dropna(subset=["actual", "base_forecast"])
        .groupBy("node_level", "horizon")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(*hierarchy.dimensions).alias("n_nodes"),
            avg(F.abs(col("base_forecast") - col("actual"))).alias("base_mae"),
            avg(F.abs(_error())).alias("reconciled_mae"),
        )
        .withColumn("mae_ratio", try_divide("reconciled_mae", "base_mae"))
    )
