import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallycast.llm import queries
from tallycast.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_identified,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_sample_table

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ta to an",
    "lu": "lu le mé nu an el",
    "ru": "до да ни ра ос",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def speak(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, speak(lang, 200, seed=i), lang) for i in range(1, 5) for lang in SYLLABLES
    ]
    rows += [(None, None, "xx"), (7, "123 ...", "yy"), (8, "unlabelled", None)]
    return fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def run_language_id(spark, model, texts):
    return (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_model_learns_only_from_labelled_texts_with_letters(model):
    assert model.languages == ("ka", "lu", "ru")


def test_recovers_language_proportions_and_ignores_single_foreign_word(spark, model):
    bilingual, trilingual, one_foreign_word, long_doc = run_language_id(
        spark,
        model,
        [
            f"{speak('ka', 30)} {speak('lu', 70)}",
            f"{speak('ru', 50)}\n{speak('ka', 30).upper()}! {speak('lu', 20)}",
            f"{speak('ka', 200)} {speak('ru', 1)}",
            f"{speak('ka', 100_000)} {speak('ru', 300_000)}",
        ],
    )
    assert dict(bilingual.languages) == pytest.approx({"lu": 0.7, "ka": 0.3}, abs=0.03)
    assert dict(trilingual.languages) == pytest.approx(
        {"ru": 0.5, "ka": 0.3, "lu": 0.2}, abs=0.03
    )
    assert one_foreign_word.languages == [("ka", 1.0)]
    assert (long_doc.lang_pred, long_doc.score) == ("ru", pytest.approx(0.75, abs=0.01))


def reference_language_mixture(model, text, limit):
    """Estimate the language proportions of one text with plain expectation-maximization (EM).

    Add languages one at a time while the log-likelihood gain exceeds the penalty.
    """
    log_likelihoods = np.array(
        model.evidence(pa.array(text.split(), pa.binary()), limit).to_pylist()
    )

    def fit_em(lang_indices):
        likelihoods = np.exp(log_likelihoods[:, lang_indices])
        weights = np.full(len(lang_indices), 1 / len(lang_indices))
        for _ in range(300):
            weights = (likelihoods * weights / (likelihoods @ weights)[:, None]).mean(
                axis=0
            )
        return weights, np.log(likelihoods @ weights).sum()

    order = np.argsort(-fit_em([0, 1, 2])[0])
    n_languages = 1
    penalty = math.log(len(log_likelihoods)) + 0.05 * len(log_likelihoods)
    while (
        n_languages < 3
        and fit_em(order[: n_languages + 1])[1] - fit_em(order[:n_languages])[1]
        > penalty
    ):
        n_languages += 1
    return dict(
        zip(np.take(model.languages, order).tolist(), fit_em(order[:n_languages])[0])
    )


@pytest.mark.parametrize("limit", [8.0, math.inf])
def test_mixtures_match_reference_em(spark, model, limit):
    rng = random.Random(1)
    word_counts = [rng.choices([0, 0, 1, 3, 10, 60], k=3) for _ in range(80)]
    texts = [
        " ".join(map(speak, SYLLABLES, counts, range(i, i + 3)))
        for i, counts in enumerate(word_counts)
    ]
    texts = [text for text in texts if text.strip()]
    predictions_df = identify_languages(
        create_documents_df(spark, enumerate(texts)), model, max_evidence=limit
    )
    for text, row in zip(
        texts, predictions_df.orderBy("doc_id").collect(), strict=True
    ):
        assert dict(row.languages) == pytest.approx(
            reference_language_mixture(model, text, limit), abs=0.005
        )


def test_breaks_ties_by_label_order_and_enforces_max_languages(spark):
    tied_df = spark.createDataFrame(
        [(1, "same words", "zz"), (2, "same words", "aa")], LABELLED_SCHEMA
    )
    assert (
        run_language_id(spark, fit_language_model(tied_df, None), ["words"])[
            0
        ].lang_pred
        == "aa"
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(tied_df, max_languages=1)


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = ½ 🙂 ́", "7x"]
    for text, row in zip(texts, run_language_id(spark, model, texts)):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_filter_identified_preserves_schema_duplicates_and_null_ids(spark, model):
    multilingual_text = " ".join(speak(lang, 40) for lang in SYLLABLES)
    rows = [(1, speak("ka", 9))] * 2 + [
        (None, speak("lu", 9)),
        (2, multilingual_text),
        (3, None),
        (4, "42"),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"score": lit("mine"), "_row": lit(0)}
    )
    filtered_df = filter_identified(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id or 9 for row in filtered_df.collect()) == [1, 1, 9]


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = spark.createDataFrame(
        [(1, "words", None), (2, "42", None)], LABELLED_SCHEMA
    )
    model = fit_language_model(docs_df)
    assert [row.lang_pred for row in identify_languages(docs_df, model).collect()] == [
        "und",
        "und",
    ]
    assert [row.doc_id for row in filter_identified(docs_df, model).collect()] == [1]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_table(sample_dir, "documents")
    }
    rows = queries.language_mixtures(spark, sample_dir).collect()
    held_out_matches = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_labels) and 0.2 < len(held_out_matches) / len(rows) < 0.3
    )
    assert sum(held_out_matches) / len(held_out_matches) > 0.97
