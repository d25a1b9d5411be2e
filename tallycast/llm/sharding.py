"""Hilbert curve sharding, so that a filter on any of several columns can skip most files.

Each column is quantised by rank, the cells are sorted along the curve, and that order is split into
contiguous ranges. Rows that are close on the curve are close in every column, which keeps each
file's min/max range narrow. Everything runs in Spark SQL, and full rows are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from tallycast.llm.frames import (
    collect_constant_array,
    count_at_most,
    integer_array,
    unique_column_name,
    with_prefix_sums,
)
from tallycast.session import checkpoint

MAX_CURVE_BITS = 40


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard`` and consecutive ``slot`` in that shard.

    Shards are contiguous ranges of the curve. Their row counts differ by at most one; with a
    ``weight`` column, such as a size in bytes, each is within one row's weight of an equal share.
    Rows within a cell are ordered by a hash of ``doc_id``, so a skewed cell can span shards.

    Nulls sort first in each dimension, and a null or negative weight counts as 0. Rows with null or
    duplicate ids get distinct slots. Small inputs may leave some shards empty, and empty input
    gives empty output. The result does not depend on input partitioning. Existing columns with the
    three output names are replaced. Identical texts may be assigned to different shards.

    Args:
        dimensions: Numeric, string, date or time columns. They are scanned more than once.
        bits: Each dimension is quantised to ``2 ** bits`` cells.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) <= MAX_CURVE_BITS or bits > 16:
        raise ValueError(
            f"need a shard, up to 16 bits a dimension and {MAX_CURVE_BITS} in all"
        )
    row_weight = (
        lit(1) if weight is None else greatest(col(weight).cast("long"), lit(0))
    )
    n_rows, total_weight = docs.select(count("*"), F.sum(row_weight)).first()
    cells = [_quantise(docs, dimension, n_rows, bits) for dimension in dimensions]

    order_col, position_col, prefix_weight_col = (
        unique_column_name(docs, stem) for stem in ("order", "position", "before")
    )
    hash_bits = 63 - bits * len(dimensions)
    sort_key = shiftleft(hilbert_index(cells, bits), hash_bits).bitwiseOR(
        shiftrightunsigned(xxhash64("doc_id"), 64 - hash_bits)
    )
    tiebreakers = ["doc_id", *dimensions, *([weight] if weight else [])]
    sum_exprs = {position_col: lit(1), prefix_weight_col: row_weight}
    ranked = with_prefix_sums(
        docs.withColumn(order_col, sort_key), order_col, sum_exprs, tiebreakers
    )

    # Assign each row to the shard that contains the midpoint of its cumulative weight range.
    scaled_midpoint = (2 * col(prefix_weight_col) + row_weight).cast(
        "decimal(20)"
    ) * n_shards
    shard = least(
        call_function("div", scaled_midpoint, lit(2 * (total_weight or 1))),
        lit(n_shards - 1),
    )
    shard_starts = dict(ranked.groupBy(shard).agg(F.min(position_col)).collect())
    shard_start = get(
        integer_array([shard_starts.get(i, 0) for i in range(n_shards)]),
        shard.cast("int"),
    )
    return ranked.withColumns(
        {
            "curve_index": shiftright(order_col, hash_bits),
            "shard": shard.cast("int"),
            "slot": col(position_col) - shard_start,
        }
    ).drop(order_col, position_col, prefix_weight_col)


def write_shards(
    assigned: DataFrame, folder: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` to a new folder, one contiguous slot range per file."""
    file_index_col = unique_column_name(assigned, "run")
    (
        assigned.withColumn(file_index_col, floor(col("slot") / rows_per_file))
        .repartition("shard", file_index_col)
        .drop(file_index_col)
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("shard")
        .parquet(folder)
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point in a grid with ``2 ** bits`` cells per side.

    Implements Skilling's (2004) transform as a fold over arrays, because the equivalent nested
    expression would double in size with every step.
    """
    n_axes = len(cells)
    # One step per bit and axis, starting from the most significant bit.
    steps = sequence(lit(0), lit(bits * n_axes - 1))

    def bit_mask(step: Column) -> Column:
        level = floor(step / n_axes).cast("int")
        return call_function("shiftright", lit(2 ** (bits - 1)).cast("long"), level)

    def is_bit_set(point: Column, step: Column) -> Column:
        return get(point, step % n_axes).bitwiseAND(bit_mask(step)) != 0

    def invert_or_swap(point: Column, step: Column) -> Column:
        """Invert the first axis's lower bits if the bit is set, else swap them with this axis's."""
        axis = step % n_axes
        lower_mask = bit_mask(step) - 1
        swap_mask = point[0].bitwiseXOR(get(point, axis)).bitwiseAND(lower_mask)

        def update_coordinate(value: Column, i: Column) -> Column:
            invert_bits = when(i == 0, lower_mask).otherwise(0)
            swap_bits = when((i == 0) | (i == axis), swap_mask).otherwise(0)
            return value.bitwiseXOR(
                when(is_bit_set(point, step), invert_bits).otherwise(swap_bits)
            )

        return transform(point, update_coordinate)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + (index + is_bit_set(point, step).cast("long")) % 2

        return aggregate(steps, lit(0).cast("long"), append_bit)

    return aggregate(
        steps, array(*cells).cast("array<long>"), invert_or_swap, decode_gray_code
    )


def _quantise(docs: DataFrame, dimension: str, n_rows: int, bits: int) -> Column:
    """Map each value of ``dimension`` to the quantile cell that contains its midpoint rank."""
    counts = checkpoint(
        docs.groupBy(col(dimension).alias("value")).agg(count("*").alias("n"))
    )
    ranked = with_prefix_sums(counts, "value", {"before": col("n")})
    cell = floor((col("before") + col("n") / 2) / max(n_rows, 1) * 2**bits)
    by_cell = ranked.filter(col("value").isNotNull()).groupBy(cell.alias("cell"))
    lower_bounds = checkpoint(by_cell.agg(F.min("value").alias("value")))
    insertion_point = count_at_most(
        collect_constant_array(lower_bounds, "value"), col(dimension), 2**bits
    )
    return coalesce(
        get(collect_constant_array(lower_bounds, "cell"), insertion_point - 1), lit(0)
    )
