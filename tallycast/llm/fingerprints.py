"""Bounded-size fingerprints for finding the paragraphs that differ between document versions.

A fingerprint is a small invertible Bloom lookup table (IBLT) of the document's paragraph digests
(see ``bloom_lookup``). Subtracting two IBLTs cancels all shared paragraphs, however many there are,
and peeling recovers the remaining digests (Eppstein, Goodrich, Uyeda and Varghese, 2011). Pairs
with too many differences to decode are retried with larger IBLTs. Implemented in pure Spark SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    conv,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallycast.llm import bloom_lookup
from tallycast.llm.workspace import Workspace
from tallycast.relational import join_salted
from tallycast.session import checkpoint

INITIAL_IBLT_WIDTH = 8
WIDTH_GROWTH_FACTOR = 4
N_SALTS = 256
PAIR_KEY = ("old_id", "new_id")


def split_paragraphs(text: Column) -> Column:
    """Split text into lines, trimming surrounding whitespace and dropping blank lines."""
    lines = split(coalesce(text, lit("")), "\n")
    return array_remove(
        transform(lines, lambda line: btrim(line, lit(" \t\v\f\r"))), ""
    )


def digest(paragraph: Column) -> Column:
    """Return the first 64 bits of a paragraph's SHA-256 hash as a signed integer."""
    return conv(substring(sha2(paragraph, 256), 1, 16), 16, -10).cast("long")


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the distinct paragraph ``digests`` of each row's full ``text`` and their ``fingerprint``.

    Texts with the same set of paragraphs have the same fingerprint, regardless of order or
    repetition. Null, empty or blank text has no digests and the fingerprint of an empty IBLT. Rows
    are processed independently, so null or duplicate ids and empty DataFrames are supported.
    Existing columns with either output name are overwritten; all others are preserved.
    """
    digests = array_distinct(
        transform(split_paragraphs(col("text").cast("string")), digest)
    )
    fingerprint = bloom_lookup.serialize_iblt(
        bloom_lookup.build_iblt(col("digests"), INITIAL_IBLT_WIDTH), INITIAL_IBLT_WIDTH
    )
    return docs.withColumn("digests", digests).withColumn("fingerprint", fingerprint)


def compare_versions(
    pairs: DataFrame, versions: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Find the paragraphs that differ between the two versions in each pair.

    ``old_id`` and ``new_id`` in ``pairs`` reference ``id_column`` in ``versions``, a persisted
    output of ``with_fingerprints``. The first attempt reads only the fingerprints. Each retry
    builds IBLTs four times as large from the digests, only for the pairs not yet decoded.

    Returns one row per distinct pair with the sorted ``removed`` and ``added`` digests, ``n_cells``
    (the size of the IBLTs that decoded them) and ``likeness`` (the Jaccard similarity of the two
    paragraph sets, or 1 if both are empty).

    Pairs with a null or unknown id are dropped. If an id is duplicated in ``versions``, the row
    with the largest fingerprint is used. Other columns are ignored, and empty ``pairs`` produces
    empty output.
    """
    versions = versions.select(col(id_column).alias("id"), "fingerprint", "digests")
    with Workspace(pairs.sparkSession) as workspace:
        pending_pairs = workspace.table(pairs.select(*PAIR_KEY).distinct())
        attempts, width = [], INITIAL_IBLT_WIDTH
        while not attempts or not pending_pairs.isEmpty():
            attempts.append(
                workspace.table(_try_decode_differences(pending_pairs, versions, width))
            )
            pending_pairs, width = (
                attempts[-1].filter("NOT is_solved").select(*PAIR_KEY),
                WIDTH_GROWTH_FACTOR * width,
            )
        return checkpoint(
            reduce(DataFrame.union, attempts).filter("is_solved").drop("is_solved")
        )


def resolve_changed_paragraphs(
    differences: DataFrame, docs: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Look up the paragraphs in ``docs`` for the digests returned by ``compare_versions``.

    Returns one row per pair and changed paragraph: ``old_id``, ``new_id``, ``change`` ('removed'
    or 'added'), ``paragraph`` and ``position`` (the zero-based index of its first occurrence in
    the version that contains it). Only versions containing such a paragraph are split and hashed.

    Identical versions produce no rows. ``position`` and ``paragraph`` are null if the version is
    missing from ``docs``, or its text is null or has changed since it was fingerprinted. All rows
    with a duplicate id are searched, and other columns are ignored.
    """
    change_structs = (
        struct(
            lit(change).alias("change"),
            col(version_column).alias("id"),
            col(change).alias("all"),
        )
        for change, version_column in zip(("removed", "added"), PAIR_KEY)
    )
    changes = differences.select(*PAIR_KEY, inline(array(*change_structs)))
    changes = changes.withColumn("digest", explode("all")).drop("all")
    changed_ids = changes.select("id").distinct()
    texts = docs.select(col(id_column).alias("id"), col("text").cast("string")).join(
        changed_ids, "id"
    )
    exploded_paragraphs = posexplode(split_paragraphs(col("text"))).alias(
        "position", "paragraph"
    )
    paragraph_lookup = (
        texts.select("id", exploded_paragraphs)
        .groupBy("id", digest(col("paragraph")).alias("digest"))
        .agg(F.min("position").alias("position"), F.min("paragraph").alias("paragraph"))
    )
    changes = changes.withColumn("pair", xxhash64(*PAIR_KEY))
    resolved = join_salted(changes, paragraph_lookup, ["id", "digest"], "pair", "left")
    return resolved.select(*PAIR_KEY, "change", "position", "paragraph")


def _try_decode_differences(
    pairs: DataFrame, versions: DataFrame, width: int
) -> DataFrame:
    """Subtract and peel each pair's IBLTs at the given width; ``is_solved`` marks success."""
    # Salt the joins to avoid skew when one version appears in many pairs.
    salted_pairs = pairs.withColumn("salt", pmod(xxhash64(*PAIR_KEY), lit(N_SALTS)))
    version_salts = salted_pairs.select(explode(array(*PAIR_KEY)).alias("id"), "salt")
    iblts = _build_salted_iblts(
        versions,
        version_salts.groupBy("id").agg(collect_set("salt").alias("salt")),
        width,
    )
    for side in ("old", "new"):
        side_iblts = iblts.toDF(f"{side}_id", f"{side}_size", f"{side}_table", "salt")
        salted_pairs = salted_pairs.join(side_iblts, [f"{side}_id", "salt"])

    difference = bloom_lookup.subtract_iblt(col("old_table"), col("new_table"))
    decoded_entries = col("peeled.found")
    is_solved = size("peeled.left") == 0
    total_size = col("old_size") + col("new_size")
    n_differing = size(decoded_entries)

    def get_sorted_keys(count: int) -> Column:
        matching_entries = F.filter(
            decoded_entries, lambda entry: entry["count"] == count
        )
        return when(is_solved, sort_array(matching_entries["key"]))

    jaccard_similarity = coalesce(
        try_divide(total_size - n_differing, total_size + n_differing), lit(1.0)
    )
    return salted_pairs.withColumn(
        "peeled", bloom_lookup.peel_iblt(difference, width)
    ).select(
        *PAIR_KEY,
        get_sorted_keys(1).alias("removed"),
        get_sorted_keys(-1).alias("added"),
        lit(bloom_lookup.N_SUBTABLES * width).cast("long").alias("n_cells"),
        jaccard_similarity.alias("likeness"),
        is_solved.alias("is_solved"),
    )


def _build_salted_iblts(
    versions: DataFrame, version_salts: DataFrame, width: int
) -> DataFrame:
    """Build each requested version's paragraph count and IBLT once, then replicate per salt."""
    if width == INITIAL_IBLT_WIDTH:
        versions = versions.drop("digests")
        iblt = bloom_lookup.deserialize_iblt(F.max("fingerprint"))
    else:
        iblt = bloom_lookup.build_iblt(max_by("digests", "fingerprint"), width)
    iblts = (
        versions.join(version_salts, "id")
        .groupBy("id", "salt")
        .agg(iblt.alias("table"))
    )
    total_count = aggregate("table.count", lit(0).cast("long"), lambda acc, x: acc + x)
    return iblts.select(
        "id", total_count / bloom_lookup.N_SUBTABLES, "table", explode("salt")
    )
