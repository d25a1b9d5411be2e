"""General-purpose DataFrame helpers that are robust to key skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tallycast.session import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_ROWS_TO_PACK = 10_000
MAX_LISTED_GROUPS = 1000
NUM_SALT_BUCKETS = 1024
# Minimum task size, as a fraction of a full task, when spreading work over idle cores.
MIN_TASK_FRACTION = 1 / 32


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order``. Nulls sort lowest.

    Uses an aggregate instead of a window so partial aggregation drops duplicates before the shuffle.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    sort_key = struct(*order)
    latest = (
        F.max(sort_key)
        if set(value_cols) == set(order)
        else max_by(struct(*value_cols), sort_key)
    )
    return rows.groupBy(*keys).agg(latest.alias("_winner")).select(*keys, "_winner.*")


def pack(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str], name: str
) -> DataFrame:
    """Return one row per key, with ``fields`` collected into a sorted array of structs.

    Partial aggregation means long keys are shuffled once per group instead of once per row.
    Use only on groups of bounded size; bound raw data with ``collapse_oversized_groups`` first.
    """
    packed = sort_array(collect_list(struct(*fields))).alias(name)
    # Spark collects lists with sort-based aggregation. A leading hash lets the sort compare eight
    # bytes instead of the full keys.
    return rows.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(packed).drop("_hash")


def collapse_oversized_groups(
    rows: DataFrame,
    group_sizes: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pre-aggregate the groups that are too large to ``pack`` using ``aggregate_fn``.

    ``group_sizes`` holds the group keys and ``n_rows``. Skewed groups are reduced in parallel before
    any shuffle, while the others skip the extra aggregation. If more than ``MAX_LISTED_GROUPS``
    groups are oversized, all rows are aggregated.
    """
    key_hash = xxhash64(*group_sizes.drop("n_rows").columns)
    oversized = group_sizes.filter(col("n_rows") > MAX_ROWS_TO_PACK).select(key_hash)
    hot_hashes = [hash_value for (hash_value,) in oversized.take(MAX_LISTED_GROUPS + 1)]
    if len(hot_hashes) > MAX_LISTED_GROUPS:
        return aggregate_fn(rows)
    if not hot_hashes:
        return rows
    return rows.filter(~key_hash.isin(hot_hashes)).unionByName(
        aggregate_fn(rows.filter(key_hash.isin(hot_hashes)))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality. Supports inner and left-sided joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def build_key_filter(
    changes: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a large table to the non-null keys in ``changes``.

    ``changes`` should be materialised. If the first key (a string or number) has few distinct values
    in ``changes``, they are also pushed down to the Parquet reader as a predicate.
    """
    changed_keys = changes.select(*keys).distinct()
    key_values = [
        key_value
        for (key_value,) in changed_keys.select(keys[0])
        .distinct()
        .take(MAX_LISTED_GROUPS + 1)
    ]
    predicate = (
        col(keys[0]).isin(key_values)
        if len(key_values) <= MAX_LISTED_GROUPS
        else lit(True)
    )
    return lambda rows: rows.filter(predicate).join(
        changed_keys, list(keys), "left_semi"
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast.

    This scans the input, so it should be materialised or cheap to compute.
    """
    (size_bytes,) = rows.select(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``rows`` is small enough.

    Adaptive query execution (AQE) would also detect this, but only after shuffling the large side.
    """
    return broadcast(rows) if is_broadcastable(rows) else rows


def repartition_by_work(
    rows: DataFrame, keys: Sequence[str], full_tasks: float
) -> DataFrame:
    """Repartition by ``keys`` for an estimated workload of ``full_tasks`` full-size tasks.

    AQE sizes partitions by compressed bytes, which is a poor estimate for rows that expand later.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    # Spark would not treat a single partition as hash-partitioned by the keys.
    n_tasks = max(full_tasks, min(cores, full_tasks / MIN_TASK_FRACTION), 2)
    return rows.repartition(math.ceil(n_tasks), *keys)


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], spread_by: str
) -> DataFrame:
    """Add per-group aggregates to each row, grouping by non-null ``keys``.

    A window would process each group in a single task. Instead, the aggregates are joined back on
    the keys and a salt derived from ``spread_by``, replicated only to the salts in each group.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS)))
    salted_stats = (
        salted.groupBy(*keys)
        .agg(*agg_exprs, collect_set("_salt").alias("_salt"))
        .withColumn("_salt", explode("_salt"))
    )
    return salted.join(salted_stats, [*keys, "_salt"]).drop("_salt")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join with salting to handle key skew in ``rows``. Supports inner and left-sided joins.

    The salt is derived from ``spread_by``, and each ``lookup`` row is replicated only to the salts
    that occur with its key. Unlike AQE skew handling, this also works when joining an aggregate.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS)))
    salts = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    salted_lookup = lookup.join(salts, list(keys)).withColumn("_salt", explode("_salt"))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def with_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number as ``position``, without shuffling to a single partition.

    Rows are range-partitioned and sorted, then offset by the row count of the preceding partitions.
    ``order`` should be unique, since tied rows cannot be split across partitions.
    """
    # The id holds the partition id in its upper bits and the row's local index in its lower 33.
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition = shiftright("_id", 33).cast("int")
    index = col("_id") % 2**33
    # Only one count per partition is collected to the driver.
    counts = dict(sorted_df.groupBy(partition).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=1
    )
    return sorted_df.withColumn(
        "position", get(lit(list(offsets)), partition) + index
    ).drop("_id")


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the exact median of a non-null ``value`` per non-null key, for groups of any size.

    Spark's built-in ``median`` collects a group's values in one task. This instead assigns global
    row numbers, using the other columns as tiebreakers, and looks up each group's middle positions.
    """
    tiebreakers = [column for column in rows.columns if column not in (*keys, value)]
    numbered = with_position(rows, [*keys, value, *tiebreakers])
    bounds_sum = F.min("position") + F.max("position")
    median_positions = numbered.groupBy(*keys).agg(
        array(shiftright(bounds_sum, 1), shiftright(bounds_sum + 1, 1)).alias(
            "position"
        )
    )
    return (
        median_positions.withColumn("position", explode("position"))
        .join(numbered.select("position", value), "position")
        .groupBy(*keys)
        .agg(avg(value).alias(name))
    )
