"""Near-duplicate line removal using an exact set-similarity join in Spark SQL.

1. Count word frequencies across all documents and sort each line's words from rarest to most common.
2. Remove lines whose word set is an exact duplicate of one in an earlier document.
3. Self-join the remaining lines on their prefix tokens, applying the filters in ``line_sets``.
4. Verify the resulting candidates by comparing their words.

One earlier match is enough to remove a line, so these joins are semi-joins: they stop at the first
match and never enumerate all pairs in a cluster of near-duplicates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallycast.llm.frames import as_fraction, unique_column_name
from tallycast.llm.line_sets import (
    COUNTS_PER_ROW,
    SUMMARY_COLUMNS,
    hash_lines,
    lines_match,
    normalise_lines,
    postings_may_match,
    prefix_postings,
    summarise_lines,
)
from tallycast.llm.workspace import Workspace
from tallycast.relational import broadcast_if_small
from tallycast.session import checkpoint

SKEW_SAMPLE_STRIDE = 64
MAX_SKEWED_WORDS = 10_000
LINE_KEY = ["document", "line_no"]


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    count_slots: int = 2**18,
    block_lines: int = 2048,
) -> DataFrame:
    """Remove lines whose Jaccard similarity to an earlier line is at least ``threshold``.

    Text is split on line feeds. Lines are ordered by ``doc_id`` and then by position, so duplicates
    within a document are also removed. Each line is compared as a set of lower-cased words, split on
    ASCII whitespace. Matching runs against the original input, so the earlier line may itself be
    removed.

    Returns every input row with its deduplicated ``text``, ``n_lines`` (before removal),
    ``n_removed`` and ``removed_lines`` (zero-based positions). Lines without words are kept. Null
    and empty texts are returned unchanged, as are rows with a null id, which are excluded from
    matching. Duplicate rows are treated as one document; different texts with the same id are
    ordered by hash. Texts are never truncated, existing columns with the output names are
    overwritten, and empty input produces empty output.

    Words and word sets are identified by unkeyed 64-bit hashes. The collision probability is about
    1 in 2 ** 64 per pair, unless the input was crafted to collide.

    Args:
        count_slots: Size of the word-count hash table sent to tasks. Must be a power of two.
        block_lines: Target number of lines per verification block. Neither this nor ``count_slots``
            affects the result.
    """
    if count_slots < COUNTS_PER_ROW or count_slots.bit_count() != 1:
        raise ValueError(f"count_slots must be a power of two from {COUNTS_PER_ROW} up")
    ratio = as_fraction(threshold)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        _document_key().alias("document"), "text"
    )
    with Workspace(docs.sparkSession) as workspace:
        hashed = hash_lines(texts).persist()
        summaries = summarise_lines(hashed, ratio, count_slots)
        lines = workspace.table(
            summaries.withColumn("line_id", monotonically_increasing_id())
        )
        hashed.unpersist()
        flagged = _flag_exact_duplicates(lines, workspace)
        word_sets = flagged.filter("NOT is_copy")
        postings = workspace.table(
            _find_candidate_postings(word_sets, ratio, block_lines)
        )
        candidates = workspace.table(
            _fetch_candidate_lines(lines, postings, texts, block_lines, workspace)
        )
        near_duplicates = _verify_candidates(candidates, postings, ratio, workspace)
        duplicates = (
            flagged.filter("is_copy")
            .select(*LINE_KEY)
            .union(near_duplicates)
            .groupBy("document")
        )
        removals = checkpoint(duplicates.agg(sort_array(collect_set("line_no"))))
    return _remove_lines(docs, removals)


def _document_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("id"), F.hash("text").alias("version")
    )


def _flag_exact_duplicates(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``is_copy``, true if a document with a smaller id has a line with the same word set."""
    set_key = ["set_hash", "bitmap"]
    doc_id = col("document.id")
    id_ranges = lines.groupBy(*set_key).agg(
        F.min(doc_id).alias("first"), F.max(doc_id).alias("last")
    )
    duplicate_sets = workspace.table(id_ranges.filter("first < last").drop("last"))
    joined = lines.join(broadcast_if_small(duplicate_sets), set_key, "left")
    return joined.withColumn("is_copy", doc_id > coalesce("first", doc_id))


def _find_candidate_postings(
    word_sets: DataFrame, ratio: Fraction, block_lines: int
) -> DataFrame:
    """Return the prefix postings that pass all filters against at least one other line.

    The few keys that occur in very many prefixes would skew this join. They are detected from a
    sample, bypass the join and are always kept as candidates, since verification splits its work
    into blocks.
    """
    sample = prefix_postings(
        word_sets.filter(col("set_hash") % SKEW_SAMPLE_STRIDE == 0), ratio
    )
    counts = sample.groupBy("key").count()
    skewed_counts = counts.filter(col("count") * SKEW_SAMPLE_STRIDE > block_lines)
    top_skewed = skewed_counts.orderBy(desc("count"), "key").take(MAX_SKEWED_WORDS)
    is_skewed = col("key").isin([row.key for row in top_skewed])

    postings = prefix_postings(word_sets, ratio)
    unskewed = postings.filter(~is_skewed)
    matched = unskewed.alias("a").join(
        unskewed.alias("b"), postings_may_match(ratio), "left_semi"
    )
    return matched.union(postings.filter(is_skewed)).select("key", "line_id")


def _fetch_candidate_lines(
    lines: DataFrame,
    postings: DataFrame,
    texts: DataFrame,
    block_lines: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the lines that have a candidate posting, joined with their text.

    Each line is assigned to a single ``block`` of its ``home`` key (its most frequent candidate
    key), which avoids shuffling its text once per key.
    """
    # Pack the count into the high bits and the key into the low bits, so max picks the most frequent.
    home_key = shiftleft(count("*"), 32) + pmod("key", lit(2**32))
    home_keys = workspace.table(
        postings.join(postings.groupBy("key").agg(home_key.alias("home")), "key")
        .groupBy("line_id")
        .agg(F.max("home").alias("home"))
    )
    candidates = lines.join(broadcast_if_small(home_keys), "line_id")
    candidates = workspace.table(
        candidates.select("line_id", "home", *LINE_KEY, *SUMMARY_COLUMNS)
    )

    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("document")), "document", "left_semi"
    )
    exploded_lines = posexplode_outer("lines").alias("line_no", "line")
    return (
        normalise_lines(candidate_docs)
        .select("document", exploded_lines)
        .join(candidates.dropDuplicates(LINE_KEY), LINE_KEY)
        .withColumn("n_blocks", ceil(shiftright("home", 32) / block_lines))
        .withColumn("block", pmod(F.hash("line_id"), "n_blocks"))
    )


def _verify_candidates(
    candidates: DataFrame, postings: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the ``LINE_KEY`` columns of the candidates that match an earlier candidate.

    Most near-duplicates find a match in their own block. The rest probe every block under the home
    keys of the earlier lines with which they share a candidate key.
    """
    is_match = (
        (col("a.home") == col("b.home"))
        & (col("a.block") == col("b.block"))
        & (struct("a.document", "a.line_no") > struct("b.document", "b.line_no"))
        & lines_match(ratio)
    )

    def find_matches(probe_lines: DataFrame) -> DataFrame:
        matches = probe_lines.alias("a").join(
            candidates.alias("b"), is_match, "left_semi"
        )
        return matches.select("line_id", *LINE_KEY)

    home_matches = workspace.table(find_matches(candidates))
    home_postings = postings.join(
        candidates.select("line_id", "home", "n_blocks", "document.id"), "line_id"
    )
    homes_by_key = home_postings.groupBy("key", "home", "n_blocks").agg(
        F.min("id").alias("first_id")
    )
    unmatched = home_postings.join(home_matches, "line_id", "left_anti")
    probes = (
        unmatched.select("key", "line_id", "id", col("home").alias("own_home"))
        .join(homes_by_key, "key")
        .filter("first_id <= id AND (home != own_home OR n_blocks > 1)")
        .select("line_id", "home", "n_blocks")
        .distinct()
        .withColumn("block", explode(sequence(lit(0), col("n_blocks") - 1)))
    )
    probe_lines = candidates.drop("home", "n_blocks", "block").join(probes, "line_id")
    return home_matches.union(find_matches(probe_lines)).select(*LINE_KEY)


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    key_col, removed_col, lines_col = (
        unique_column_name(docs, stem) for stem in ("owner", "gone", "lines")
    )
    removals = broadcast_if_small(removals.toDF(key_col, removed_col))
    joined = docs.join(removals, _document_key() == col(key_col), "left")
    kept_line_nos = array_except(sequence(lit(0), size(lines_col) - 1), removed_col)
    deduped_text = array_join(
        transform(kept_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
    )
    removed_line_nos = coalesce(removed_col, array().cast("array<int>"))
    return (
        joined.withColumn(lines_col, split("text", "\n"))
        .withColumns(
            {
                "text": when(col(removed_col).isNull(), col("text")).otherwise(
                    deduped_text
                ),
                "n_lines": when(col("text") != "", size(lines_col))
                .otherwise(0)
                .cast("long"),
                "n_removed": size(removed_line_nos).cast("long"),
                "removed_lines": removed_line_nos,
            }
        )
        .drop(key_col, removed_col, lines_col)
    )
