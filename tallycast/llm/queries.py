"""Predefined corpus queries. Each takes a Spark session and the directory of the input tables.

The queries read ``documents.parquet`` (doc_id, text, lang, source, n_chars) or
``embeddings.parquet`` (vec_id, embedding), and report large outputs such as texts and token ids as
digests. Vocabularies are loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallycast.llm.bpe import round_trip
from tallycast.llm.embedding_dedup import group_similar_vectors
from tallycast.llm.jaccard_join import group_near_duplicates
from tallycast.llm.language_id import fit_language_model, identify_languages
from tallycast.llm.line_dedup import remove_similar_lines
from tallycast.llm.neighbours import nearest_neighbours
from tallycast.llm.packing import pack_sequences
from tallycast.llm.sharding import assign_shards
from tallycast.llm.substring_dedup import remove_repeated_passages
from tallycast.llm.token_counts import UnigramVocabulary, count_tokens
from tallycast.llm.workspace import materialize_table

END_OF_DOCUMENT_ID = 2


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in earlier documents and hash the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), window=13)
    single_spaced = trim(
        regexp_replace(_text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "removed_spans")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, using a 32,000-piece vocabulary as a unigram model."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        vocabulary_path("piece_bpe_32k.model")
    )
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity 0.9, its group, and whether to keep it."""
    return group_similar_vectors(read_embeddings(spark, data_dir), threshold=0.9)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenized = round_trip(
        read_documents(spark, data_dir), vocabulary_path("byte_bpe_50k.json")
    )
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk in the power-of-two training sequences."""
    return build_training_sequences(read_documents(spark, data_dir)).drop("token_ids")


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 4,096 word-level BPE tokens, including the ids."""
    vocabulary = vocabulary_path("word_bpe_49k.json")
    return pack_sequences(docs, vocabulary, END_OF_DOCUMENT_ID, max_length=4096).select(
        "doc_id",
        "start",
        "length",
        col("checksum").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "token_ids",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.85 over 4-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the ``held_out`` quarter."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold == 2)
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row counts, clustered by language, source and size.

    Growing to 17 shards would move rows between all shards, so ``grown_shard`` is always null.
    """
    metadata = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (octet_length(_text_or_empty()).cast("long") + 1).alias("size"),
        crc32(_text_or_empty()).alias("text_crc32"),
    )
    assigned = assign_shards(
        materialize_table(metadata, "metadata"), ["lang", "source", "size"], 16
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 inner-product neighbours of each vector whose id is divisible by 20."""
    embeddings = read_embeddings(spark, data_dir)
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line at a Jaccard similarity threshold of 0.8."""
    cleaned = remove_similar_lines(read_documents(spark, data_dir), threshold=0.8)
    return cleaned.select("doc_id", "n_lines", "n_removed", "removed_lines", "text")


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
