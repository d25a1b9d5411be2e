"""Reconciliation inputs: the error variance of each node, and which periods to reconcile.

A node's true variance is ``variance * 2 ** exponent``, so the errors of any finite values can be
squared and compared without overflow or underflow.

The tables broadcast here have one row per horizon, each with at most one entry per calendar period;
they do not grow with the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    min_by,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tallycast.functions.arrays import zip_fields
from tallycast.functions.keys import STANDARD_HIERARCHY, Hierarchy
from tallycast.functions.numbers import (
    log2_variance,
    scaled_mean_square,
    times_power_of_two,
)
from tallycast.functions.periods import Frequency
from tallycast.operators.paths import (
    filter_points,
    errors_known_at_origin,
    get_point_fields,
    residuals,
    to_rows,
    with_error_history,
    with_point_fields,
)

SCALED_VARIANCE_FIELDS = ("variance", "exponent")


def _min_positive_variance() -> Column:
    """Aggregate to the smallest positive variance and its exponent, defaulting to a variance of 1."""
    log_variance = log2_variance(col("variance"), col("exponent"))
    return struct(
        coalesce(min_by("variance", log_variance), lit(1.0)).alias("variance"),
        coalesce(min_by("exponent", log_variance), lit(0)).alias("exponent"),
    )


def _join_horizons(paths: DataFrame, per_horizon: DataFrame) -> DataFrame:
    return paths.join(broadcast(per_horizon), "horizon", "left")


def _repeat_per_point(value: Column | str) -> Column:
    return array_repeat(value, size("points.period"))


def with_exponents(paths: DataFrame) -> DataFrame:
    """Add an ``exponent`` of 0 to points whose variances are unscaled doubles."""
    if "exponent" in get_point_fields(paths):
        return paths
    return with_point_fields(paths, exponent=_repeat_per_point(lit(0)))


def weight() -> Column:
    """Return the row's inverse-variance weight, limited to the range of a double."""
    return times_power_of_two(1 / col("variance"), -col("exponent"))


def with_error_stats(paths: DataFrame) -> DataFrame:
    """Add ``n_residuals``, ``mse``, ``variance`` and ``exponent`` to each path.

    If a path has no residuals, its variance falls back to the mean square of its forecasts.
    """
    has_residuals = size("residuals") > 0
    errors = when(has_residuals, col("residuals")).otherwise(
        array_compact("points.forecast")
    )
    variance = col("scaled.variance")
    exponent = col("scaled.exponent")
    stats = {
        "n_residuals": size("residuals").cast("bigint"),
        "mse": when(has_residuals, times_power_of_two(variance, exponent)),
        "variance": variance,
        "exponent": exponent,
    }
    return (
        paths.withColumn("residuals", array_compact(residuals()))
        .withColumn("scaled", scaled_mean_square(errors))
        .withColumns(stats)
        .drop("residuals", "scaled")
    )


def with_floored_variances(scored_paths: DataFrame) -> DataFrame:
    """Apply a positive floor to the variances from ``with_error_stats`` and copy them to each point.

    A zero or null variance becomes the smallest positive variance of its horizon, or 1 if none exists.
    """
    floors = scored_paths.groupBy("horizon").agg(
        _min_positive_variance().alias("floor")
    )
    floored_columns = {
        name: when(col("variance") > 0, col(name)).otherwise(col("floor")[name])
        for name in SCALED_VARIANCE_FIELDS
    }
    floored = (
        _join_horizons(scored_paths, floors).withColumns(floored_columns).drop("floor")
    )
    return with_point_fields(
        floored, **{name: _repeat_per_point(name) for name in SCALED_VARIANCE_FIELDS}
    )


def with_past_errors(paths: DataFrame, frequency: Frequency) -> DataFrame:
    """Set each point's variance to the mean squared error known at its forecast origin.

    If no errors are known yet, fall back to the square of the point's forecast.
    """

    def estimate_variance(errors: Column, forecast: Column) -> Column:
        fallback = array_compact(array(forecast))
        return scaled_mean_square(when(size(errors) > 0, errors).otherwise(fallback))

    past_errors = transform(
        "periods", lambda period: errors_known_at_origin(period, frequency)
    )
    scaled_variances = zip_with(past_errors, "points.forecast", estimate_variance)
    return _with_scaled_points(with_error_history(paths), scaled_variances).drop(
        "periods", "errors"
    )


def with_floored_past_variances(scored_paths: DataFrame) -> DataFrame:
    """Apply a positive floor per horizon and period to the variances from ``with_past_errors``."""
    floors = (
        to_rows(scored_paths)
        .groupBy("horizon", "period")
        .agg(_min_positive_variance().alias("floor"))
        .groupBy("horizon")
        .agg(map_from_entries(collect_list(struct("period", "floor"))).alias("floors"))
    )

    def apply_floor(scaled_variance: Column, period: Column) -> Column:
        return when(scaled_variance["variance"] > 0, scaled_variance).otherwise(
            col("floors")[period]
        )

    scaled_variances = zip_fields(
        **{name: col("points")[name] for name in SCALED_VARIANCE_FIELDS}
    )
    floored_variances = zip_with(scaled_variances, "points.period", apply_floor)
    return _with_scaled_points(
        _join_horizons(scored_paths, floors), floored_variances
    ).drop("floors")


def _with_scaled_points(paths: DataFrame, scaled_variances: Column) -> DataFrame:
    fields = {name: col("scaled")[name] for name in SCALED_VARIANCE_FIELDS}
    return with_point_fields(
        paths.withColumn("scaled", scaled_variances), **fields
    ).drop("scaled")


def _count_nodes_per_period(paths: DataFrame) -> DataFrame:
    """Count each horizon's ``n_nodes`` and the nodes with a forecast in each of its ``periods``."""
    return (
        to_rows(paths.withColumn("start", get("points.period", 0)))
        .groupBy("horizon", "period")
        .agg(
            count("forecast").alias("n_forecast"),
            count_if(col("period") == col("start")).alias("n_starting"),
        )
        .groupBy("horizon")
        .agg(
            F.sum("n_starting").alias("n_nodes"),
            collect_list(struct("period", "n_forecast")).alias("periods"),
        )
    )


def find_incomplete_periods(paths: DataFrame) -> DataFrame:
    """Return each horizon's periods in which any node lacks a forecast, as the array ``incomplete``."""
    incomplete = F.filter(
        "periods", lambda period: period["n_forecast"] < col("n_nodes")
    )
    return _count_nodes_per_period(paths).select(
        "horizon", incomplete["period"].alias("incomplete")
    )


def drop_incomplete_periods(paths: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Drop the points in the periods returned by ``find_incomplete_periods``."""
    keep_mask = transform(
        "points.period", lambda period: ~array_contains("incomplete", period)
    )
    return filter_points(_join_horizons(paths, incomplete), keep_mask).drop(
        "incomplete"
    )


def compute_period_completeness(
    paths: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Compute ``is_complete`` and the ``first_missing`` node id for each horizon and period."""
    forecast_periods = F.filter(
        "points.period", lambda _, i: col("points.forecast")[i].isNotNull()
    )
    first_missing = (
        _join_horizons(paths, find_incomplete_periods(paths))
        .withColumn("period", explode(array_except("incomplete", forecast_periods)))
        .groupBy("horizon", "period")
        .agg(F.min(hierarchy.node_id()).alias("first_missing"))
    )
    return (
        _count_nodes_per_period(paths)
        .select("horizon", "n_nodes", inline("periods"))
        .withColumn("is_complete", col("n_forecast") == col("n_nodes"))
        .join(first_missing, ["horizon", "period"], "left")
    )
