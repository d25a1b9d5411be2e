import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallycast.llm import queries
from tallycast.llm.workspace import materialize_table
from tests.llm.corpora import EMBEDDINGS_SCHEMA, read_sample_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [
    queries.substring_dedup,
    queries.unigram_token_counts,
    queries.embedding_dedup,
    queries.bpe_round_trip,
    queries.sequence_packing,
    queries.jaccard_groups,
    queries.language_mixtures,
    queries.hilbert_shards,
    queries.inner_product_neighbours,
    queries.line_dedup,
    corpus_pipeline.run,
]


def test_each_stage_removes_its_duplicate_type(spark):
    # Synthetic documents of random letters, with one duplicate injected for each stage.
    rng = random.Random(0)

    def generate_text(n_words):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n_words))

    footer = generate_text(9)
    passage = generate_text(60)
    halves = (generate_text(50), generate_text(50))
    texts = {
        1: f"{generate_text(40)}  {passage} {generate_text(40)}\n{footer}",
        2: "\n".join(halves),
        3: "12 34 ...",
        4: None,
        5: f"{(body := generate_text(30))}\n{footer}",
        6: footer,
        7: " ".join(halves),
        8: f"{(prefix := generate_text(50))} {passage} {(suffix := generate_text(50))}",
        None: footer,
    }
    rows = [
        (i, text, "xx", None, len(text or ""))
        for i, text in [*texts.items(), (2, texts[2])]
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("row", "n_removed", "score", "component_id")
    }
    docs_df = input_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )

    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_table(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 2, 2, 5, 6, 7, 8],
        [0, 1, 2, 2, 5, 7, 8],
        [0, 1, 2, 2, 5, 8],
        [0, 1, 2, 2, 5, 8],
    ]
    expected = texts | {5: body, 8: f"{prefix} {suffix}"}
    for row in docs_df.collect():
        assert (row.text, row.n_chars) == (
            expected[row.doc_id],
            len(expected[row.doc_id]),
        )
        assert all(row[name] == "mine" for name in conflicting_columns)
    packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    assert {row.doc_id for row in packed_rows} == {None, 1, 2, 5, 8}
    assert all(len(row.token_ids) == 4 * row.length for row in packed_rows)


def test_end_to_end_on_sample_data_with_empty_and_long_documents(
    spark, data_root, tmp_path
):
    sample_docs = [
        tuple(doc.values())
        for doc in read_sample_table(data_root / "sf0.001", "documents")
    ]
    _, longest_sample, lang, *_ = max(sample_docs, key=lambda doc: len(doc[1]))
    # Build a synthetic text by randomly sampling words from one sample document.
    long_text = " ".join(
        random.Random(0).choices(sorted(set(longest_sample.split())), k=60_000)
    )
    extra_texts = {9000: "", 9001: long_text, 9002: long_text, 9003: longest_sample}
    rows = sample_docs + [
        (i, text, lang, None, len(text)) for i, text in extra_texts.items()
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    chunks_pdf = corpus_pipeline.run(spark, str(tmp_path)).drop("token_ids").toPandas()
    assert set(chunks_pdf.doc_id) & set(extra_texts) == {
        9001
    } and chunks_pdf.doc_id.nunique() > 0.8 * len(sample_docs)
    assert chunks_pdf.sequence_id.is_unique and set(chunks_pdf.length) <= {
        2**power for power in range(13)
    }
    assert (
        chunks_pdf.groupby("doc_id").length.transform("sum") == chunks_pdf.doc_tokens
    ).all()
    assert chunks_pdf.doc_tokens.max() > 60_000


@pytest.fixture(scope="module")
def counts_on_empty_tables(spark, background, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("embeddings", EMBEDDINGS_SCHEMA),
    ):
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")

    def count_rows(query):
        return len(query(spark, str(data_dir)).collect())

    return {query: background.submit(count_rows, query) for query in QUERIES}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_produce_empty_results(counts_on_empty_tables, query):
    assert counts_on_empty_tables[query].result() == 0
