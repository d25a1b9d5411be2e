"""Operations on sorted arrays.

Spark evaluates higher-order function lambdas in interpreted mode, which is many times slower than
its bulk array functions. Per-element code therefore uses the bulk functions where possible.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    arrays_zip,
    concat,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(F.array(value), body)[0]


def zip_fields(**arrays: Column) -> Column:
    """Zip arrays into an array of structs with the given field names, null-padding shorter ones."""
    return arrays_zip(*(array.alias(name) for name, array in arrays.items()))


def count_on_or_before(days: Column, day: Column) -> Column:
    """Count the ``days`` on or before ``day``. The array must be distinct and ascending."""
    position = array_position(days, day)
    insertion_index = array_position(sort_array(concat(days, F.array(day))), day) - 1
    count = (
        when(day < get(days, 0), 0)
        .when(position > 0, position)
        .otherwise(insertion_index)
    )
    return count.cast("int")


def group_consecutive(items: Column, keys: Column) -> Column:
    """Group consecutive ``items`` that share a key in the sorted, parallel ``keys`` array."""
    end_markers = transform(
        keys, lambda key, i: when(~key.eqNullSafe(get(keys, i + 1)), i + 1)
    )

    def slice_groups(ends: Column) -> Column:
        starts = F.slice(concat(F.array(lit(0)), ends), 1, size(ends))
        return zip_with(
            starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
        )

    return let(array_compact(end_markers), slice_groups)


def fill_missing_steps(
    cells: Column, start: Column, end: Column, **fields: Column
) -> Column:
    """Add a struct of ``t`` and ``fields`` for each ``t`` missing in ``start..end``, then sort."""
    missing_steps = array_except(sequence(start, end), cells["t"])
    fill_values = [value.alias(name) for name, value in fields.items()]
    fill_cells = transform(missing_steps, lambda t: struct(t.alias("t"), *fill_values))
    return sort_array(concat(cells, fill_cells))
