"""DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    parse_json,
    pmod,
    sort_array,
    split,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

RANGES_PER_PARTITION = 16
MIN_RANGE_ROWS = 16
MAX_RANGES = 2**16


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so pairs exactly at it always pass."""
    if not 0.0001 <= threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def integer_array(values: Sequence[int]) -> Column:
    """Build a constant array of longs from a single string literal.

    Catalyst constant-folds the string once, whereas ``lit`` would make one JVM call per element.
    """
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def collect_constant_array(df: DataFrame, column: str) -> Column:
    """Collect a column into a sorted constant array. ``df`` must be of bounded size.

    Values are serialised as JSON, so they need not be representable as Python types.
    """
    (values_json,) = df.select(to_json(sort_array(collect_list(column)))).first()
    return parse_json(lit(values_json)).cast(ArrayType(df.schema[column].dataType))


def count_at_most(boundaries: Column, value: Column, max_boundaries: int) -> Column:
    """Count the elements <= ``value`` in a sorted array by binary search. Null gives 0."""
    steps = lit([2**power for power in reversed(range(max_boundaries.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return when(
                get(boundaries, count + step - 1) <= target, count + step
            ).otherwise(count)

        return aggregate(steps, lit(0), advance)

    # Bind the value to a lambda variable so it is evaluated once rather than at every step.
    return transform(array(value), binary_search)[0]


def with_prefix_sums(
    df: DataFrame,
    key: str,
    weights: Mapping[str, Column],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum, ordered by ``key``, for each named integer weight.

    Rows are range-partitioned and each range is summed in its own window, so only one total per
    range is collected. Range boundaries are sampled from the keys and do not affect the result.
    ``df`` is scanned more than once, and ``key`` should be nearly unique.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(RANGES_PER_PARTITION * n_partitions, MAX_RANGES)
    stride = max(df.count() // n_ranges, MIN_RANGE_ROWS)
    sampled_keys = df.select(key).filter(pmod(xxhash64(key), lit(stride)) == 0)
    boundaries = collect_constant_array(
        sampled_keys.distinct().limit(2 * n_ranges), key
    )
    range_col = unique_column_name(df, "range")
    ranged_df = df.withColumn(
        range_col, count_at_most(boundaries, col(key), 2 * n_ranges)
    )

    range_sums = (
        ranged_df.groupBy(range_col)
        .agg(*(F.sum(weight) for weight in weights.values()))
        .collect()
    )
    range_window = Window.partitionBy(range_col).orderBy(key, *tie_breakers)
    preceding_rows = range_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {}
    for position, (name, weight) in enumerate(weights.items(), start=1):
        sum_by_range = {row[0]: row[position] or 0 for row in range_sums}
        last_range = max(sum_by_range, default=0)
        range_offsets = accumulate(
            (sum_by_range.get(i, 0) for i in range(last_range)), initial=0
        )
        local_sum = coalesce(F.sum(weight).over(preceding_rows), lit(0))
        prefix_sums[name] = (
            get(integer_array(list(range_offsets)), col(range_col)) + local_sum
        )
    return ranged_df.withColumns(prefix_sums).drop(range_col)
