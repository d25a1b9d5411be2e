"""A Bloom filter that drops non-matching rows at scan time, before a join shuffles them.

It uses two bytes per key, whereas a broadcast join needs the full key and a hash table. Spark only
injects runtime Bloom filters for small build sides. The filter is blocked: all bits of a key fall
in one word, so probing a row costs one hash and one memory access, in generated code.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tallycast.session import checkpoint

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 * 2**20
WORD_BITS, PLACE_BITS = 64, 6
MAX_HASH_FUNCTIONS = 6
WORDS_PER_PAGE = 4096


def bloom_prefilter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in the materialized ``build_df``, plus false positives.

    Key matching is null-safe. The false positive rate is under 1% for up to 16 million build keys.
    The filter size is capped there: the rate is 15% at four times that many keys, and filtering is
    skipped at eight times.
    """
    return build_bloom_splitter(build_df, keys)(rows)[0]


def build_bloom_splitter(
    build_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Build a reusable function that splits rows into those ``bloom_prefilter`` keeps and drops."""
    n_keys = max(build_df.count(), 1)
    n_words = min(
        math.ceil(n_keys * BITS_PER_KEY / WORD_BITS), 8 * MAX_FILTER_BYTES // WORD_BITS
    )
    n_hashes = min(n_words * WORD_BITS // (2 * n_keys), MAX_HASH_FUNCTIONS)
    if not n_hashes:
        return lambda rows: (rows, rows.limit(0))

    def get_index_and_mask(digest: Column) -> tuple[Column, Column]:
        mask = lit(0).cast("long")
        for shift in range(0, n_hashes * PLACE_BITS, PLACE_BITS):
            bit_index = shiftright(digest, shift).bitwiseAND(WORD_BITS - 1).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_index)
            )
        return (
            shiftrightunsigned(digest, MAX_HASH_FUNCTIONS * PLACE_BITS) % n_words
        ).cast("int"), mask

    masks_df = build_df.select(*get_index_and_mask(xxhash64(*keys))).toDF(
        "word", "bits"
    )
    bit_array = checkpoint(_collect_bit_array(masks_df, n_words)).scalar()
    word_index, mask = get_index_and_mask(col("_digest"))
    might_contain = mask.bitwiseAND(bitwise_not(get(bit_array, word_index))) == 0

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        # The generator blocks predicate pushdown, so the hash is not recomputed for every bit.
        hashed_df = rows.withColumn("_digest", explode(array(xxhash64(*keys))))
        return hashed_df.filter(might_contain).drop("_digest"), hashed_df.filter(
            ~might_contain
        ).drop("_digest")

    return split


def _collect_bit_array(masks_df: DataFrame, n_words: int) -> DataFrame:
    """Aggregate the filter's words into a single-row array, sorting them one page at a time."""

    def collect_sorted_bits(order_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, "bits")))["bits"]

    zero_words_df = masks_df.sparkSession.range(n_words).select(
        col("id").cast("int"), lit(0)
    )
    return (
        masks_df.union(zero_words_df)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor(col("word") / WORDS_PER_PAGE).alias("page"))
        .agg(collect_sorted_bits("word").alias("bits"))
        .agg(flatten(collect_sorted_bits("page")))
    )
