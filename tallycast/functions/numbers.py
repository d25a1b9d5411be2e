"""Arithmetic on numeric columns and numeric arrays."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    get,
    greatest,
    least,
    lit,
    log2,
    rint,
    size,
    struct,
    try_divide,
    when,
)

from tallycast.functions.arrays import let

# Values in this range can be squared and summed without rescaling.
SMALLEST_PLAIN, LARGEST_PLAIN = 1e-40, 1e80
# Log2 stand-in for infinity, large enough that any squared double relative to it underflows to 0.
INFINITE_MAGNITUDE = 4096.0


def finite_or_null(amount: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(amount) < math.inf, amount)


def normalize_actual(actual: Column) -> Column:
    """Normalize an actual for the forecast tables: infinity becomes 0 and NaN becomes null."""
    return when(F.abs(actual) == math.inf, 0.0).otherwise(finite_or_null(actual))


def array_sum(
    values: Column, func: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Sum ``func`` over an array in order, skipping nulls. An empty array sums to 0."""
    return aggregate(
        values, lit(0.0), lambda acc, value: acc + coalesce(func(value), lit(0.0))
    )


def array_mean(
    values: Column, func: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Return the mean of ``func`` over an array without nulls, or null if it is empty."""
    return try_divide(array_sum(values, func), size(values))


def scaled_mean_square(values: Column) -> Column:
    """Return the mean square of an array without nulls, as ``variance * 2**exponent``.

    The exponent is 0 unless the squares risk overflowing or underflowing a double.
    """

    def compute_scaled(array: Column) -> Column:
        max_abs = greatest(array_max(array), -array_min(array))
        is_extreme = (finite_or_null(max_abs) > 0) & ~max_abs.between(
            SMALLEST_PLAIN, LARGEST_PLAIN
        )
        # Dividing by a power of two is exact; shrinking the exponent keeps the scale representable.
        scale = when(is_extreme, F.pow(2.0, F.round(0.95 * log2(max_abs)))).otherwise(
            1.0
        )
        return let(scale, lambda factor: build_result(array, factor))

    def build_result(array: Column, scale: Column) -> Column:
        return struct(
            array_mean(array, lambda value: F.pow(value / scale, 2.0)).alias(
                "variance"
            ),
            rint(2 * log2(scale)).cast("int").alias("exponent"),
        )

    return let(values, compute_scaled)


def times_power_of_two(amount: Column, exponent: Column) -> Column:
    """Multiply by an even power of two in two steps, as the full power may not fit in a double."""
    half_power = F.pow(2.0, exponent / 2)
    return amount * half_power * half_power


def log2_variance(variance: Column, exponent: Column) -> Column:
    """Return the base-2 logarithm of a scaled variance, or null if the variance is not positive."""
    return when(variance == math.inf, INFINITE_MAGNITUDE).otherwise(
        log2(variance) + exponent
    )


def trailing_mean(values: Column, n_observed: Column, window: int) -> Column:
    """Return the mean of up to ``window`` values ending at the 1-based position ``n_observed``."""
    recent = F.array(*(get(values, n_observed - lag) for lag in range(window, 0, -1)))
    total = sum(coalesce(recent[i], lit(0.0)) for i in range(window))
    # Clamping removes rounding noise, so that a constant series has exactly zero error.
    return clamp(
        total / least(n_observed, lit(window)), array_min(recent), array_max(recent)
    )


def clamp(amount: Column, low: Column, high: Column) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return least(greatest(amount, low), high)


def square(amount: Column) -> Column:
    return amount * amount
