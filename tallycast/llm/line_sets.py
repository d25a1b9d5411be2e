"""Word-set signatures and candidate filters for a set-similarity join over lines.

The prefix, length and positional filters follow Xiao et al. (2008), and the bitmap filter follows
Sandes et al. (2020). None of them produces false negatives. Join conditions expect the two sides to
be aliased as ``a`` and ``b``.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_remove,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    floor,
    lit,
    log2,
    lower,
    posexplode,
    posexplode_outer,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallycast.llm.frames import integer_array

OTHER_WHITE_SPACE = "\t\v\f\r"
LEVEL_BITS = 8
LEVELS_PER_DOUBLING = 2
COUNTS_PER_ROW = 8
# Approximate word counts up to which 64-bit and 128-bit bitmaps remain selective.
WORDS_FOR_64_BITS, WORDS_FOR_128_BITS = 63, 200
WIDE_BITMAP_PARTS = 8
SUMMARY_COLUMNS = ("size", "bitmap", "half_bitmap", "wide_bitmap")


def normalise_lines(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with an array of lower-cased ``lines``, converting whitespace to spaces."""
    texts = texts.withColumn("text", lower("text"))
    for character in OTHER_WHITE_SPACE:
        # Checking with contains is several times faster than always replacing or splitting on a regex.
        text = col("text")
        replaced = replace("text", lit(character), lit(" "))
        texts = texts.withColumn(
            "text", when(text.contains(character), replaced).otherwise(text)
        )
    return texts.withColumn("lines", split("text", "\n")).drop("text")


def hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line, with its ``line_no`` and the ``hashes`` of its distinct words."""
    exploded_lines = posexplode_outer("lines").alias("line_no", "line")
    hashes = array_distinct(transform(split("line", " "), lambda word: xxhash64(word)))
    return (
        normalise_lines(texts)
        .select("*", exploded_lines)
        .withColumn("hashes", array_remove(hashes, xxhash64(lit(""))))
        .drop("lines", "line")
    )


def summarise_lines(lines: DataFrame, ratio: Fraction, count_slots: int) -> DataFrame:
    """Compute ``set_hash``, ``SUMMARY_COLUMNS`` and ``prefix`` from the output of ``hash_lines``.

    Lines without words are dropped. A token packs a word's log frequency into the high bits and its
    hash into the low bits, so rare words sort first. The input is scanned twice.
    """
    log_frequencies = _log_frequency_table(lines, count_slots)

    def to_token(word_hash: Column) -> Column:
        level = log_frequencies[word_hash.bitwiseAND(count_slots - 1)]
        packed = shiftleft(level, 64 - LEVEL_BITS).bitwiseOR(
            shiftrightunsigned(word_hash, LEVEL_BITS)
        )
        # Spark sorts an array several times faster when its elements are non-nullable.
        return coalesce(packed, lit(0))

    def with_bitmaps(tokens: Column) -> Column:
        parts = (
            _bitmap(tokens, WIDE_BITMAP_PARTS, part)
            for part in range(WIDE_BITMAP_PARTS)
        )
        return struct(
            tokens.alias("tokens"),
            _bitmap(tokens).alias("bitmap"),
            when(F.size(tokens) > WORDS_FOR_64_BITS, _bitmap(tokens, 2)).alias(
                "half_bitmap"
            ),
            when(F.size(tokens) > WORDS_FOR_128_BITS, array(*parts)).alias(
                "wide_bitmap"
            ),
        )

    size = F.size("tokens").cast("long")
    max_unmatched = floor(
        size * (ratio.denominator - ratio.numerator) / ratio.denominator
    )
    return (
        lines.filter(F.size("hashes") > 0)
        .withColumn(
            "set", transform(array(transform("hashes", to_token)), with_bitmaps)[0]
        )
        .withColumn("tokens", sort_array("set.tokens"))
        .select(
            *lines.drop("hashes").columns,
            xxhash64("tokens").alias("set_hash"),
            size.alias("size"),
            *(f"set.{bitmap}" for bitmap in SUMMARY_COLUMNS[1:]),
            F.slice("tokens", 1, max_unmatched.cast("int") + 1).alias("prefix"),
        )
    )


def _log_frequency_table(lines: DataFrame, count_slots: int) -> Column:
    """Return a literal array of log-scaled line counts, indexed by word hash slot.

    Slot collisions overestimate word frequencies, but the filters are correct for any fixed token
    order. Each row counts several slots so that the aggregation fits in the CPU cache.
    """
    n_rows = count_slots // COUNTS_PER_ROW
    words = lines.select(explode("hashes").alias("word"))
    slot_offset = col("word").bitwiseAND(count_slots - n_rows)
    counts = (count_if(slot_offset == start) for start in range(0, count_slots, n_rows))
    levels_df = words.groupBy(col("word").bitwiseAND(n_rows - 1)).agg(
        array(*(floor(LEVELS_PER_DOUBLING * log2(count + 1)) for count in counts))
    )
    levels = [0] * count_slots
    for row_index, row_levels in levels_df.collect():
        levels[row_index::n_rows] = row_levels
    return integer_array(levels)


def _bitmap(tokens: Column, n_parts: int = 1, part: int = 0) -> Column:
    """Build a 64-bit XOR bitmap in which each token in the given hash partition flips one bit.

    The Hamming distance between two sets' bitmaps, summed over all parts, is a lower bound on the
    size of their symmetric difference.
    """
    bit_masks = [*(2**position for position in range(63)), -(2**63)]
    mask_lookup = integer_array(
        [mask * (i == part) for i in range(n_parts) for mask in bit_masks]
    )

    def flip_bit(acc: Column, token: Column) -> Column:
        return acc.bitwiseXOR(mask_lookup[token.bitwiseAND(64 * n_parts - 1)])

    return aggregate(tokens, lit(0).cast("long"), flip_bit)


def prefix_postings(word_sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one posting per prefix token and per length class in which the line can match.

    Lengths are bucketed into power-of-two classes, and two lines join in the class of the shorter
    one. The join ``key`` is a hash of the token and class. If a token is the first that two lines
    share, only tokens from that position onward can overlap, which caps the other line's size at
    ``largest_partner``.
    """
    size = col("size").cast("double")
    max_overlap = size - col("position")
    min_match_size = ceil(size * ratio.numerator / ratio.denominator)
    length_classes = sequence(
        *(floor(log2(length)).cast("int") for length in (min_match_size, size))
    )
    class_start = call_function("shiftleft", lit(1), col("class"))
    half_bitmap = when(class_start > WORDS_FOR_64_BITS, col("half_bitmap")).otherwise(0)
    max_match_size = (
        max_overlap * (ratio.denominator + ratio.numerator) / ratio.numerator - size
    )
    return (
        word_sets.withColumn("class", explode_outer(length_classes))
        .select("*", posexplode("prefix").alias("position", "token"))
        .filter(max_match_size >= class_start)
        .select(
            # A hash collision only adds a candidate pair for the other filters to reject.
            F.hash("token", "class").alias("key"),
            "line_id",
            size.alias("size"),
            floor(max_match_size).cast("double").alias("largest_partner"),
            half_bitmap.alias("low_bits"),
            half_bitmap.bitwiseXOR(col("bitmap")).alias("high_bits"),
        )
    )


def postings_may_match(ratio: Fraction) -> Column:
    """Build the prefix, bitmap, positional and length join condition for postings of distinct lines.

    It is evaluated for every pair that shares a key, so it uses doubles to avoid overflow checks.
    """
    low_distance, high_distance = (
        bit_count(col(f"a.{name}").bitwiseXOR(col(f"b.{name}"))).cast("double")
        for name in ("low_bits", "high_bits")
    )
    return (
        (col("a.key") == col("b.key"))
        & _can_reach_threshold(low_distance + high_distance, ratio)
        & (col("b.size") <= col("a.largest_partner"))
        & (col("a.size") <= col("b.largest_partner"))
        & (col("a.line_id") != col("b.line_id"))
    )


def _can_reach_threshold(diff_size: Column, ratio: Fraction) -> Column:
    """Check whether two lines can meet the threshold given the size of their symmetric difference."""
    num, denom = ratio.numerator, ratio.denominator
    return diff_size * (denom + num) <= (col("a.size") + col("b.size")) * (denom - num)


def lines_match(ratio: Fraction) -> Column:
    """Check whether the word sets of two normalised ``line`` values meet the Jaccard threshold.

    The bitmaps in ``SUMMARY_COLUMNS`` reject most pairs before their words are compared.
    """
    full_xor, half_xor = (
        col(f"a.{name}").bitwiseXOR(col(f"b.{name}")) for name in SUMMARY_COLUMNS[1:3]
    )
    wide_xors = [
        col("a.wide_bitmap")[part].bitwiseXOR(col("b.wide_bitmap")[part])
        for part in range(WIDE_BITMAP_PARTS)
    ]

    def passes_bitmap_filter(*parts: Column) -> Column:
        return _can_reach_threshold(
            coalesce(reduce(add, map(bit_count, parts)), lit(0)), ratio
        )

    common_words = array_intersect(split("a.line", " "), split("b.line", " "))
    diff_size = (
        col("a.size") + col("b.size") - 2 * F.size(array_remove(common_words, ""))
    )
    return (
        passes_bitmap_filter(full_xor)
        & _can_reach_threshold(F.abs(col("a.size") - col("b.size")), ratio)
        & passes_bitmap_filter(half_xor, full_xor.bitwiseXOR(half_xor))
        & passes_bitmap_filter(*wide_xors)
        & _can_reach_threshold(diff_size, ratio)
    )
