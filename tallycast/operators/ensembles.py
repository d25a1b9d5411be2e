"""Rank and combine the base methods of stored forecasts by their validation errors."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    inline,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallycast.functions.arrays import count_on_or_before, zip_fields
from tallycast.functions.keys import NODE_COLUMNS
from tallycast.functions.numbers import array_mean, array_sum, clamp, square
from tallycast.models.simplex import solve_simplex_weights
from tallycast.operators.methods import ENSEMBLE
from tallycast.operators.paths import residuals

ENSEMBLE_FIT_TYPE = pa.struct(
    {"weights": pa.list_(pa.float64()), "n_cases": pa.int64(), "mse": pa.float64()}
)


def _with_validation_errors(paths: DataFrame, validation_end: date) -> DataFrame:
    """Return the non-ensemble paths with their validation ``errors``."""
    n_points = count_on_or_before(
        col("points.period"), lit(validation_end - timedelta(days=1))
    )
    return (
        paths.where(col("method") != ENSEMBLE)
        .withColumn("residuals", F.slice(residuals(), 1, n_points))
        .withColumn("errors", array_compact("residuals"))
    )


def _partition_errors_by_node(paths: DataFrame, validation_end: date) -> DataFrame:
    """Repartition the paths by node and apply ``_with_validation_errors``.

    A node has one path per method and horizon, so the partitions are not skewed, and every later
    grouping by node reuses the partitioning.
    """
    return _with_validation_errors(paths.repartition(*NODE_COLUMNS), validation_end)


def rank_methods(paths: DataFrame, validation_end: date) -> DataFrame:
    """Rank each node's methods by most scored rows, then lowest MAE, then name."""
    scores = size("errors").alias("n_errors"), array_sum(col("errors"), F.abs).alias(
        "error"
    )
    # Sort before summing so that equal errors give identical means and ties are broken by name.
    total_error = array_sum(sort_array(collect_list("error")))
    n_scored = F.sum("n_errors")
    rank_window = Window.partitionBy(*NODE_COLUMNS).orderBy(
        desc("n_scored"), "mae", "method"
    )
    return (
        _with_validation_errors(paths, validation_end)
        .select(*NODE_COLUMNS, "method", *scores)
        .repartition(*NODE_COLUMNS)
        .groupBy(*NODE_COLUMNS, "method")
        .agg(n_scored.alias("n_scored"), try_divide(total_error, n_scored).alias("mae"))
        .withColumn("position", row_number().over(rank_window))
        .withColumn("is_best", (col("position") == 1).cast("int"))
    )


def inverse_error_ensemble(paths: DataFrame, validation_end: date) -> DataFrame:
    """Average each node's methods, weighted by the inverse of their validation MSE.

    Methods without a score or a forecast are excluded. If any have zero MSE, they share all the
    weight equally. Paths are collected into one row per node and horizon, so no task has to hold
    a table of all of a node's points.
    """
    method_window = Window.partitionBy(*NODE_COLUMNS, "method")
    sse = F.sum(array_sum(col("errors"), square)).over(method_window)
    scored = _partition_errors_by_node(paths, validation_end).withColumn(
        "mse", try_divide(sse, F.sum(size("errors")).over(method_window))
    )
    path_struct = struct("method", "mse", "points.period", "points.forecast")
    periods = sort_array(array_distinct(flatten("paths.period")))
    period = col("period")
    index = col("index")
    members = col("members")

    def lookup_forecast(path: Column) -> Column:
        fallback_index = array_position(path["period"], period).cast("int") - 1
        point_index = when(get(path["period"], index) == period, index).otherwise(
            fallback_index
        )
        forecast = when(path["mse"].isNotNull(), get(path["forecast"], point_index))
        return struct(path["mse"].alias("mse"), forecast.alias("forecast"))

    def weight(member: Column) -> Column:
        return try_divide(lit(1.0), member["mse"])

    valid_members = F.filter(
        transform("paths", lookup_forecast), lambda x: x["forecast"].isNotNull()
    )
    zero_mse_forecasts = F.filter(members, lambda member: member["mse"] == 0)[
        "forecast"
    ]
    weighted_sum = array_sum(
        members, lambda member: weight(member) * member["forecast"]
    )
    mean = coalesce(
        array_mean(zero_mse_forecasts),
        try_divide(weighted_sum, array_sum(members, weight)),
    )
    min_forecast = array_min(members["forecast"])
    max_forecast = array_max(members["forecast"])
    return (
        scored.groupBy(*NODE_COLUMNS, "horizon")
        .agg(sort_array(collect_list(path_struct)).alias("paths"))
        .select("*", posexplode_outer(periods).alias("index", "period"))
        .where(period.isNotNull())
        .withColumn("members", valid_members)
        .select(
            *(*NODE_COLUMNS, "period", "horizon"),
            size(members).alias("n_methods"),
            clamp(mean, min_forecast, max_forecast).alias("forecast"),
        )
    )


def fit_ensemble_weights(paths: DataFrame, validation_end: date) -> DataFrame:
    """Fit the weights that minimise validation MSE for each node with more than one method.

    A *case* is a period and horizon for which all of the node's methods have a residual.
    """
    days = F.slice("points.period", 1, size("residuals")).alias("days")
    return (
        _partition_errors_by_node(paths, validation_end)
        .groupBy(*NODE_COLUMNS, "method")
        .agg(
            sort_array(collect_list(struct("horizon", days, "residuals"))).alias(
                "paths"
            )
        )
        .groupBy(*NODE_COLUMNS)
        .agg(sort_array(collect_list(struct("method", "paths"))).alias("methods"))
        .where(size("methods") > 1)
        .withColumn("mix", _fit_node_weights(col("methods.paths")))
        .select(
            *NODE_COLUMNS,
            inline(zip_fields(method=col("methods.method"), weight=col("mix.weights"))),
            *("mix.n_cases", "mix.mse"),
        )
    )


def _extract_validation_cases(paths: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one method's sorted (horizon, day) keys, encoded as integers, and their errors."""
    days = paths.field("days")
    horizons = np.repeat(
        paths.field("horizon").to_numpy(), days.value_lengths()
    ).astype(np.int64)
    case_keys = (horizons << 32) + days.flatten().cast(pa.int32()).to_numpy()
    errors = paths.field("residuals").flatten().to_numpy(zero_copy_only=False)
    return case_keys[~np.isnan(errors)], errors[~np.isnan(errors)]


def _fit_node_weights(paths_by_method: Column) -> Column:
    """Return a node's weights, number of shared cases and MSE; null if it has no shared cases."""

    def fit_node(node: pa.ListScalar) -> tuple | None:
        method_cases = [_extract_validation_cases(paths.values) for paths in node]
        shared_keys = reduce(np.intersect1d, (keys for keys, _ in method_cases))
        if not shared_keys.size:
            return None
        errors = np.column_stack(
            [errs[keys.searchsorted(shared_keys)] for keys, errs in method_cases]
        )
        weights = solve_simplex_weights(errors)
        return weights, len(errors), np.mean((errors @ weights) ** 2)

    @arrow_udf(from_arrow_type(ENSEMBLE_FIT_TYPE))
    def solve(nodes: pa.Array) -> pa.Array:
        return pa.array([fit_node(node) for node in nodes], ENSEMBLE_FIT_TYPE)

    return solve.asNondeterministic()(paths_by_method)
