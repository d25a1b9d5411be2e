"""Empirical prediction intervals based on the errors known at each forecast origin.

Each point needs a quantile of all earlier errors, which is a running order statistic. Adding ``k``
errors moves that quantile by at most ``k`` ranks. A long path is therefore split into *spans*, and
each span retains only the earlier errors within that rank range, called its *window*. Spans are
split repeatedly until each point has only a few dozen errors to sort. The result is exact.

For paths known to be short, such as backtests, the same widths are computed per Arrow batch
without exploding the paths.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallycast.config import ForecastConfig
from tallycast.functions.arrays import count_on_or_before, let
from tallycast.functions.periods import Frequency
from tallycast.models.quantiles import running_quantiles
from tallycast.operators.paths import (
    POINT_FIELDS,
    first_errors,
    errors_known_at_origin,
    keep_latest_points,
    origin_period,
    to_rows,
    with_error_history,
)

SHORT_SPAN_LENGTH = 32
SPLITS_PER_SPAN = 4


def with_intervals(
    paths_df: DataFrame, config: ForecastConfig, max_points: float = math.inf
) -> DataFrame:
    """Explode paths into one row per point and ``coverage``, with ``width`` and both bounds.

    The width is the ``coverage`` quantile of the path's absolute errors up to the point's origin,
    and is null until ``min_errors`` errors are known. Bounds are not clipped at zero.

    Args:
        max_points: Upper bound on the path length, if known. Used only as an optimization.
    """
    if max_points <= SHORT_SPAN_LENGTH:
        return explode_intervals(with_widths(paths_df, config))
    return _compute_intervals(
        _explode_points(with_error_history(paths_df), config, max_points), config
    )


def with_widths(paths_df: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add interval ``widths`` to short paths, with one ``by_point`` array per ``coverage``."""
    field_names = [f"level_{i}" for i in range(len(config.coverages))]

    @arrow_udf(", ".join(f"{name} array<double>" for name in field_names))
    def compute_widths(points: pa.Array, horizons: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _compute_batch_widths(points, horizons, config), field_names
        )

    points = struct(*(f"points.{name}" for name in POINT_FIELDS))
    coverage_structs = (
        struct(lit(level).alias("coverage"), col("widths")[name].alias("by_point"))
        for level, name in zip(config.coverages, field_names)
    )
    widths_df = paths_df.withColumn(
        "widths", compute_widths.asNondeterministic()(points, "horizon")
    )
    return widths_df.withColumn("widths", array(*coverage_structs))


def explode_intervals(paths_df: DataFrame) -> DataFrame:
    """Explode the output of ``with_widths`` into the row format of ``with_intervals``."""
    points_df = to_rows(paths_df, index="point").select("*", inline_outer("widths"))
    points_df = points_df.withColumn("width", get("by_point", col("point")))
    return points_df.withColumns(_interval_bounds()).drop("widths", "by_point", "point")


def compute_latest_intervals(paths_df: DataFrame, config: ForecastConfig) -> DataFrame:
    """Compute the intervals of ``with_intervals`` for only the latest period of each path."""
    return _compute_intervals(
        _explode_points(keep_latest_points(with_error_history(paths_df)), config, 1),
        config,
    )


def _interval_bounds() -> dict[str, Column]:
    forecast = col("forecast")
    width = col("width")
    return {"lower_bound": forecast - width, "upper_bound": forecast + width}


def _compute_batch_widths(
    points: pa.StructArray, horizons: pa.Array, config: ForecastConfig
) -> list[pa.ListArray]:
    """Compute the interval widths for every path in a batch, as one list array per coverage."""
    periods, actuals, forecasts = points.flatten()
    lengths = periods.value_lengths().to_numpy()
    offsets = np.append(0, lengths.cumsum())
    path_idx = np.repeat(np.arange(len(lengths)), lengths)
    indices = (np.arange(len(path_idx)) - offsets[path_idx], path_idx)
    shape = (lengths.max(), len(lengths))

    residuals = pc.subtract(actuals.flatten(), forecasts.flatten())
    errors = np.zeros(shape)
    is_known = np.zeros(shape, bool)
    errors[indices] = np.abs(residuals.to_numpy(zero_copy_only=False))
    is_known[indices] = residuals.is_valid().to_numpy(zero_copy_only=False)

    times, period_length = _to_uniform_axis(periods.flatten(), config.frequency)
    times += path_idx << 40
    origins = times - horizons.to_numpy()[path_idx] * period_length
    n_points = times.searchsorted(origins, side="right") - offsets[path_idx]

    quantiles, counts = running_quantiles(errors, is_known, config.coverages)
    has_too_few_errors = counts[n_points, path_idx] < config.min_errors
    widths_by_coverage = (
        pa.array(q[n_points, path_idx], mask=has_too_few_errors) for q in quantiles
    )
    return [pa.ListArray.from_arrays(offsets, widths) for widths in widths_by_coverage]


def _to_uniform_axis(periods: pa.Array, frequency: Frequency) -> tuple[np.ndarray, int]:
    """Map dates to an integer axis with equal-length periods; also return that period length."""
    days = periods.to_numpy(zero_copy_only=False)
    if frequency is Frequency.WEEKLY:
        return days.astype(np.int64), 7
    months = days.astype("datetime64[M]")
    return (
        31 * months.astype(np.int64) + (days - months).astype(np.int64),
        31 * 12 // frequency,
    )


def _explode_points(
    paths_df: DataFrame, config: ForecastConfig, max_points: float
) -> DataFrame:
    """Return one row per point with the fields of its span. A short path is a single span."""
    empty_window = lit(0), array().cast("array<double>")
    path_fields = {
        "periods": col("periods"),
        "errors": col("errors"),
        "n_before": lit(0),
        "windows": array(
            [
                _build_quantile_window(lit(level), *empty_window)
                for level in config.coverages
            ]
        ),
    }
    if max_points <= SHORT_SPAN_LENGTH:
        return to_rows(paths_df).withColumns(path_fields)
    spans = _split_into_short_spans(
        _build_span(col("points.period"), **path_fields), config.frequency
    )
    points_df = to_rows(paths_df.withColumn("spans", spans), index="point")
    span = get("spans", (col("point") / SHORT_SPAN_LENGTH).cast("int"))
    span_fields = {
        name: coalesce(span[name], default) for name, default in path_fields.items()
    }
    return points_df.withColumns(span_fields).drop("spans", "point")


def _compute_intervals(points_df: DataFrame, config: ForecastConfig) -> DataFrame:
    new_errors = col("fresh")
    n_known = col("n_before") + size(new_errors)
    sorted_errors = when(
        size("window") > 0, sort_array(concat("window", new_errors))
    ).otherwise(new_errors)
    position = col("coverage") * (n_known - 1)
    lower_rank = floor(position).cast("int")
    upper_rank = ceil(position).cast("int")
    low, high = (
        get("ranked", rank - col("n_below")) for rank in (lower_rank, upper_rank)
    )
    quantile = low + (high - low) * (position - lower_rank)
    return (
        points_df.withColumn(
            "fresh", sort_array(errors_known_at_origin(col("period"), config.frequency))
        )
        .select("*", inline_outer("windows"))
        .withColumn("ranked", sorted_errors)
        .withColumn("width", when(n_known >= config.min_errors, quantile))
        .withColumns(_interval_bounds())
        .drop(
            "periods",
            "errors",
            "n_before",
            "windows",
            "fresh",
            "n_below",
            "window",
            "ranked",
        )
    )


def _build_span(targets: Column, **fields: Column) -> Column:
    """Build a span of ``targets`` with the ``periods`` and ``errors`` that become known within it.

    Errors known at its first point are counted in ``n_before`` and summarized in ``windows``.
    """
    return struct(
        targets.alias("targets"),
        *(column.alias(name) for name, column in fields.items()),
    )


def _build_quantile_window(coverage: Column, n_below: Column, errors: Column) -> Column:
    """Build a struct of the sorted earlier errors near a quantile and the count dropped below."""
    return struct(
        coverage.alias("coverage"), n_below.alias("n_below"), errors.alias("window")
    )


def _split_into_short_spans(whole: Column, frequency: Frequency) -> Column:
    """Split a path into spans of ``SHORT_SPAN_LENGTH`` points; null if it fits in one span."""

    def split_spans(spans: Column, depth: Column) -> Column:
        length = (SHORT_SPAN_LENGTH * F.pow(SPLITS_PER_SPAN, depth)).cast("int")
        return flatten(
            transform(spans, lambda span: _split_span(span, length, frequency))
        )

    n_short_spans = size("points.period") / SHORT_SPAN_LENGTH
    depths = sequence(floor(log(float(SPLITS_PER_SPAN), n_short_spans)), lit(0))
    return when(n_short_spans > 1, aggregate(depths, array(whole), split_spans))


def _split_span(span: Column, length: Column, frequency: Frequency) -> Column:
    def build_subspan(start: Column) -> Column:
        targets = F.slice(span["targets"], start, length)
        origins = (
            origin_period(element_at(targets, index), frequency) for index in (1, -1)
        )
        known_counts = array(
            [count_on_or_before(span["periods"], origin) for origin in origins]
        )
        return let(
            known_counts,
            lambda counts: _advance_span(
                span, targets, counts[0], counts[1] - counts[0]
            ),
        )

    return transform(sequence(lit(1), size(span["targets"]), length), build_subspan)


def _advance_span(
    span: Column, targets: Column, n_known: Column, n_pending: Column
) -> Column:
    """Merge a span's leading errors into its windows, then trim them to the ranks still needed."""
    known_errors = first_errors(span["errors"], n_known)
    n_before = span["n_before"] + size(known_errors)

    def trim_window(window: Column) -> Column:
        max_rank = floor(window["coverage"] * (n_before + n_pending - 1)).cast("int")
        # Keep one extra rank at each end to allow for rounding of the quantile position.
        n_below = greatest(max_rank - n_pending - 1, window["n_below"])
        sorted_errors = sort_array(concat(window["window"], known_errors))
        trimmed_errors = F.slice(
            sorted_errors, n_below - window["n_below"] + 1, n_pending + 4
        )
        return _build_quantile_window(window["coverage"], n_below, trimmed_errors)

    pending_fields = {
        name: F.slice(span[name], n_known + 1, n_pending)
        for name in ("periods", "errors")
    }
    windows = transform(span["windows"], trim_window)
    return _build_span(targets, **pending_fields, n_before=n_before, windows=windows)
