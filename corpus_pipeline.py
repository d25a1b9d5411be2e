"""Turn raw documents into training sequences: filter by language, deduplicate, and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns and keep ``n_chars`` in sync with the text. Stages handle
null and duplicate ids, null and very long texts and empty tables as their underlying operators do,
and pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallycast.llm.jaccard_join import drop_near_duplicates
from tallycast.llm.language_id import fit_language_model, filter_identified
from tallycast.llm.line_dedup import remove_similar_lines
from tallycast.llm.queries import read_documents, build_training_sequences
from tallycast.llm.substring_dedup import remove_repeated_passages
from tallycast.llm.workspace import materialize_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the corpus labels and drop mostly unidentified documents."""
    return filter_identified(docs, fit_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result."""
    return _apply_text_removal(docs, remove_similar_lines)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents left blank."""
    return _apply_text_removal(docs, remove_repeated_passages)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and split them into sequences with power-of-two lengths."""
    return build_training_sequences(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace each text with the output of ``remove_fn``, dropping documents it leaves blank."""
    passthrough = struct("*").withField("text", lit(""))
    cleaned_df = remove_fn(docs.select("doc_id", "text", passthrough.alias("row")))
    is_changed = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    filtered_df = cleaned_df.filter(
        ~is_changed | col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return filtered_df.select(row.alias("row")).select("row.*")
