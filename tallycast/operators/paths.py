"""Path tables: one row per node and horizon, with its forecasts over time in ``points``.

``points`` is a struct of parallel arrays in time order: ``period``, ``actual``, ``forecast`` and
any fields added by later steps. Errors, weights and intervals are computed within a path, so this
layout needs no window or shuffle, and Spark and Arrow can copy the primitive arrays in bulk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
    zip_with,
)

from tallycast.functions.arrays import count_on_or_before
from tallycast.functions.keys import STANDARD_HIERARCHY, Hierarchy
from tallycast.functions.periods import Frequency
from tallycast.relational import pack

POINT_FIELDS = ("period", "actual", "forecast")
_MISSING_ERROR_SENTINEL = -1.0
_UNPACKED_PREFIX = "_loose_"


def to_points_struct(structs: Column, fields: Sequence[str]) -> Column:
    """Convert a sorted array of structs to the struct of arrays used for ``points``."""
    return struct(*(structs[name].alias(name) for name in fields))


def to_paths(
    forecasts: DataFrame,
    fields: Sequence[str] = POINT_FIELDS,
    hierarchy: Hierarchy = STANDARD_HIERARCHY,
) -> DataFrame:
    """Pack forecast rows into a path table.

    Rows must be unique by node, horizon and period, and ``fields`` must start with the period.
    """
    if "node_level" not in forecasts.columns:
        forecasts = forecasts.withColumn("node_level", hierarchy.node_level())
    packed = pack(
        forecasts, [*hierarchy.dimensions, "node_level", "horizon"], fields, "points"
    )
    return packed.withColumn("points", to_points_struct(col("points"), fields))


def append_unpacked_points(paths: DataFrame, rows: DataFrame) -> DataFrame:
    """Union flat ``rows`` with a path table. The result must only be read through ``to_rows``.

    Values stay in scalar columns, since building single-element arrays costs as much as the scan.
    """
    unpacked = rows.withColumnsRenamed(
        {name: _UNPACKED_PREFIX + name for name in get_point_fields(paths)}
    )
    return paths.unionByName(unpacked, allowMissingColumns=True)


def to_rows(paths: DataFrame, index: str = "_index") -> DataFrame:
    """Explode paths into one row per point. Pass ``index`` to keep its position as that column."""
    # With a plain posexplode, Spark would evaluate the points twice more to filter out empty paths.
    rows = paths.select("*", posexplode_outer("points.period").alias(index, "period"))
    value_columns = {
        name: get(values, col(index))
        for name, values in get_point_fields(paths).items()
        if name != "period"
    }
    unpacked_columns = [
        name for name in paths.columns if name.startswith(_UNPACKED_PREFIX)
    ]
    if unpacked_columns:
        rows = rows.withColumn(
            "period", coalesce(_UNPACKED_PREFIX + "period", "period")
        )
        value_columns = {
            name: coalesce(_UNPACKED_PREFIX + name, value)
            for name, value in value_columns.items()
        }
    rows = rows.filter(col("period").isNotNull()).withColumns(value_columns)
    return rows.drop("points", "_index", *unpacked_columns)


def filter_standard_levels(nodes: DataFrame) -> DataFrame:
    return nodes.filter(col("node_level").isNotNull())


def get_point_fields(paths: DataFrame) -> dict[str, Column]:
    return {
        name: col(f"points.{name}") for name in paths.schema["points"].dataType.names
    }


def with_point_fields(paths: DataFrame, **arrays: Column) -> DataFrame:
    """Add or replace array fields in ``points``."""
    fields = get_point_fields(paths) | arrays
    return paths.withColumn(
        "points", struct(*(fields[name].alias(name) for name in fields))
    )


def filter_points(paths: DataFrame, keep_mask: Column) -> DataFrame:
    """Keep the points for which the parallel array ``keep_mask`` is true."""
    mask = col("_is_kept")
    start = col("_first")
    length = col("_length")

    def apply_mask(values: Column) -> Column:
        filtered = F.filter(values, lambda _, index: mask[index])
        return when(col("_is_stretch"), F.slice(values, start, length)).otherwise(
            filtered
        )

    # Slice when the selected points are contiguous, which is far faster than a per-element lambda.
    paths_with_mask = (
        paths.withColumn("_is_kept", keep_mask)
        .withColumn("_first", greatest(array_position(mask, True).cast("int"), lit(1)))
        .withColumn("_length", size(mask) - size(array_remove(mask, True)))
        .withColumn(
            "_is_stretch", size(array_remove(F.slice(mask, start, length), True)) == 0
        )
    )
    fields = {
        name: apply_mask(values) for name, values in get_point_fields(paths).items()
    }
    return with_point_fields(paths_with_mask, **fields).select(*paths.columns)


def keep_latest_points(paths: DataFrame) -> DataFrame:
    """Keep only the last point of each path."""
    latest = {
        name: F.slice(values, -1, 1) for name, values in get_point_fields(paths).items()
    }
    return with_point_fields(paths, **latest)


def residuals() -> Column:
    """Return actual minus forecast at each point of a path, or null where either is missing."""
    return zip_with(
        "points.actual", "points.forecast", lambda actual, forecast: actual - forecast
    )


def with_error_history(paths: DataFrame) -> DataFrame:
    """Add the ``periods`` and ``errors`` arrays required by ``errors_known_at_origin``."""

    def absolute_error(actual: Column, forecast: Column) -> Column:
        return coalesce(F.abs(actual - forecast), lit(_MISSING_ERROR_SENTINEL))

    errors = zip_with("points.actual", "points.forecast", absolute_error)
    return paths.withColumns({"periods": col("points.period"), "errors": errors})


def origin_period(period: Column, frequency: Frequency) -> Column:
    """Return the forecast origin for ``period``, i.e. ``period`` minus the path's horizon."""
    return frequency.shift(period, -col("horizon"))


def first_errors(errors: Column, n_periods: Column) -> Column:
    """Return the non-missing values among the first ``n_periods`` elements of ``errors``."""
    return array_remove(F.slice(errors, 1, n_periods), _MISSING_ERROR_SENTINEL)


def errors_known_at_origin(period: Column, frequency: Frequency) -> Column:
    """Return the path's absolute errors that were known at the forecast origin for ``period``."""
    n_periods = count_on_or_before(col("periods"), origin_period(period, frequency))
    return first_errors(col("errors"), n_periods)
