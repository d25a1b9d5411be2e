"""Language identification for documents that may mix several languages.

Each language is a distribution over hashed byte n-grams, counted over all labelled documents. A
document is modelled as a mixture that draws each word from one of its languages. Expectation-
maximisation (EM) estimates the mixture weights, and languages are added greedily while each one
improves the likelihood by more than a penalty (following Lui, Lau and Baldwin, 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallycast.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, explode_indices
from tallycast.llm.batches import (
    SLICE_BYTES,
    WordCache,
    limit_arrow_batch_size,
    slice_batches,
    valid_utf8_text,
    with_arrow_columns,
)
from tallycast.llm.frames import unique_column_name
from tallycast.llm.text import TokenizedTexts, read_integers, to_byte_buffer

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
SLOT_BITS = 17
# Fraction of each language's probability mass that is spread uniformly over all hash slots.
SMOOTHING = 0.01
EM_TOLERANCE = 1e-3
RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each n-gram hash slot (columns) in each language (rows)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def evidence(self, words: pa.Array, limit: float) -> pa.FixedSizeListArray:
        """Return each word's log likelihood per language, relative to its most likely language.

        Values are clipped at ``-limit``. Words without a letter give null.
        """
        normalised = _normalise_words(words)
        totals = np.zeros((len(self.languages), len(words)), np.float32)
        for word_idx, slots in _hash_ngrams(normalised):
            for total, log_probs in zip(totals, self.log_probabilities):
                total += np.bincount(word_idx, log_probs[slots], len(words))
        # All n-gram orders cover the same bytes, so average them to avoid overcounting.
        log_ratios = np.maximum(
            (totals - totals.max(axis=0)) / len(NGRAM_ORDERS), -limit
        )
        return pa.FixedSizeListArray.from_arrays(
            pa.array(log_ratios.T.ravel()),
            len(self.languages),
            mask=normalised.is_null(),
        )


def fit_language_model(
    docs: DataFrame, max_languages: int | None = 256
) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text`` per ``lang``, using rows that have both.

    Duplicate rows are counted each time. Counts are pre-aggregated within each task, and at most
    one value per language and slot is collected to the driver.

    Args:
        max_languages: Raise a ValueError if there are more labels than this, because each adds
            half a megabyte to every task. None disables the limit.
    """
    labelled_df = docs.select(col("lang").cast("string"), valid_utf8_text()).dropna(
        subset="lang"
    )
    labels_df = labelled_df.select("lang").distinct()
    label_rows = (
        labels_df.collect()
        if max_languages is None
        else labels_df.take(max_languages + 1)
    )
    if max_languages is not None and len(label_rows) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )
    labels = sorted(row.lang for row in label_rows)

    def count_ngrams(batches):
        counts = defaultdict(lambda: np.zeros(2**SLOT_BITS))
        for batch in slice_batches(batches):
            for label in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], label))
                words, frequencies = (
                    TokenizedTexts.of(texts).spellings().value_counts().flatten()
                )
                slot_counts = counts[labels.index(label.as_py())]
                for word_idx, slots in _hash_ngrams(_normalise_words(words)):
                    slot_counts += np.bincount(
                        slots, frequencies.to_numpy()[word_idx], len(slot_counts)
                    )
        for label_idx, slot_counts in counts.items():
            slots = np.flatnonzero(slot_counts)
            flat_idx = label_idx * len(slot_counts) + slots
            yield pa.record_batch(
                {"cell": flat_idx, "n": slot_counts[slots].astype(np.int64)}
            )

    partial_counts = limit_arrow_batch_size(labelled_df).mapInArrow(
        count_ngrams, "cell long, n long"
    )
    total_counts = partial_counts.groupBy("cell").sum("n").toArrow()
    counts = np.zeros((len(labels), 2**SLOT_BITS))
    counts.flat[total_counts[0].to_numpy()] = total_counts[1].to_numpy()
    observed_idx = np.flatnonzero(counts.any(axis=1))
    probabilities = counts[observed_idx] / counts[observed_idx].sum(
        axis=1, keepdims=True
    )
    smoothed = (1 - SMOOTHING) * probabilities + SMOOTHING / 2**SLOT_BITS
    return LanguageModel(
        tuple(labels[i] for i in observed_idx), np.log(smoothed).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty_per_word: float = 0.05,
    max_evidence: float = 8.0,
) -> DataFrame:
    """Add each text's ``languages`` and shares, its top language ``lang_pred``, and a ``score``.

    ``score`` is the share of ``lang_pred`` times its probability relative to the rejected
    languages. Each additional language must improve the log likelihood of an ``n``-word text by
    ``log(n) + penalty_per_word * n``. Ties go to the label that sorts first.

    Null texts, texts without a letter, and all texts under an empty model get ``und``, a score of 0
    and no languages. Only ``text`` is read, and it is never truncated. Rows are independent, so
    null or duplicate ids and empty input need no special handling. Existing columns with the three
    output names are overwritten.

    Args:
        max_evidence: Cap on the log likelihood ratio that a single word, such as a name, can
            contribute against a language. Infinity disables the cap.
    """
    # A slice's evidence matrix has one value per word and language, so scale the slice to fit.
    slice_bytes = 4 * SLICE_BYTES // max(len(model.languages), 8)

    def predict(batches):
        get_evidence = WordCache(partial(model.evidence, limit=max_evidence))
        for batch in slice_batches(batches, slice_bytes):
            tokens = TokenizedTexts.of(batch["text"])
            word_evidence = get_evidence(tokens.spellings())
            word_counts = np.diff(
                lengths_to_offsets(np.asarray(word_evidence.is_valid()))[tokens.offsets]
            )
            evidence = (
                word_evidence.drop_null()
                .flatten()
                .to_numpy()
                .reshape(-1, len(model.languages))
            )
            shares = np.zeros((len(model.languages), len(batch)))
            scores = np.zeros(len(batch))
            if len(evidence):
                likelihoods = _WordLikelihoods(
                    np.ascontiguousarray(evidence.T), word_counts[word_counts > 0]
                )
                shares[:, word_counts > 0], scores[word_counts > 0] = _select_languages(
                    likelihoods, penalty_per_word
                )
            yield _build_result_batch(model.languages, shares.T, scores)

    def predict_undetermined(batches):
        for batch in batches:
            yield _build_result_batch(
                (UNDETERMINED,), np.zeros((len(batch), 1)), np.zeros(len(batch))
            )

    return with_arrow_columns(
        docs,
        [valid_utf8_text()],
        predict if model.languages else predict_undetermined,
        RESULT_SCHEMA,
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose top language is identified with at least ``min_score``.

    An empty model cannot score texts, so in that case only texts without a letter are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    row_col = unique_column_name(docs, "row")
    scored_df = identify_languages(
        docs.select(struct("*").alias(row_col), "text"), model
    )
    is_confident = (F.size("languages") > 0) & (col("score") >= min_score)
    return scored_df.filter(is_confident).select(f"{row_col}.*")


def _normalise_words(words: pa.Array) -> pa.Array:
    """Keep only letters and marks, lowercase and space-pad. Words without a letter become null."""
    words = words.cast(pa.string())
    has_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    stripped = pc.replace_substring_regex(
        words.filter(has_non_alpha), r"[^\pL\pM]+", ""
    )
    stripped = pc.if_else(pc.match_substring_regex(stripped, r"\pL"), stripped, None)
    lowercased = pc.utf8_lower(pc.replace_with_mask(words, has_non_alpha, stripped))
    return pc.binary_join_element_wise(" ", lowercased, " ", "")


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash slot of every byte n-gram, one n-gram order at a time."""
    data, offsets = to_byte_buffer(words)
    word_idx, _ = explode_indices(np.diff(offsets))
    remaining_bytes = offsets[1:][word_idx] - np.arange(len(data))
    for order in NGRAM_ORDERS:
        starts = np.flatnonzero(remaining_bytes >= order)
        ngrams = read_integers(data, starts, order) >> 24 | order
        yield word_idx[starts], (ngrams * GOLDEN_RATIO_64 >> 64 - SLOT_BITS).view(
            np.int64
        )


@dataclass(frozen=True)
class _WordLikelihoods:
    """Likelihoods or log likelihoods by language (rows) and word (columns), and words per text."""

    values: np.ndarray
    counts: np.ndarray

    def only(self, text_mask: np.ndarray) -> _WordLikelihoods:
        word_mask = np.repeat(text_mask, self.counts)
        return _WordLikelihoods(
            self.values.compress(word_mask, axis=1), self.counts[text_mask]
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, lengths_to_offsets(self.counts)[:-1], axis=-1
        ).astype(np.float64)

    def weighted(self, shares: np.ndarray) -> np.ndarray:
        return np.repeat(shares.astype(np.float32), self.counts, axis=1) * self.values

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed languages and return its shares and log likelihood.

        ``values`` must hold log likelihoods. Convergence is checked per text, so a result does not
        depend on the other texts in the batch.
        """
        log_likelihoods = self.values
        if not allowed.all():
            log_likelihoods = np.where(
                np.repeat(allowed, self.counts, axis=1), log_likelihoods, -np.inf
            )
        # Subtract each word's maximum over the allowed languages to avoid underflow.
        max_ll = log_likelihoods.max(axis=0)
        likelihoods = _WordLikelihoods(np.exp(log_likelihoods - max_ll), self.counts)
        shares = allowed / allowed.sum(axis=0)
        active_idx = np.arange(len(self.counts))
        active = likelihoods
        while len(active_idx):
            joint = active.weighted(shares[:, active_idx])
            new_shares = active.sum_per_text(joint / joint.sum(axis=0))
            new_shares /= new_shares.sum(axis=0)
            unconverged = (
                np.abs(new_shares - shares[:, active_idx]).max(axis=0) > EM_TOLERANCE
            )
            shares[:, active_idx] = new_shares
            if not unconverged.all():
                active_idx = active_idx[unconverged]
                active = active.only(unconverged)
        return shares, self.sum_per_text(
            max_ll + np.log(likelihoods.weighted(shares).sum(axis=0))
        )


def _select_languages(
    likelihoods: _WordLikelihoods, penalty_per_word: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's languages by penalised likelihood and return the shares and scores."""
    n_languages = len(likelihoods.values)
    text_idx = np.arange(len(likelihoods.counts))
    monolingual_ll = likelihoods.sum_per_text(likelihoods.values)
    full_shares, full_ll = likelihoods.fit(np.ones_like(monolingual_ll))
    ranks = np.argsort(np.argsort(-full_shares, axis=0, stable=True), axis=0)
    penalty = np.log(likelihoods.counts) + penalty_per_word * likelihoods.counts

    shares = (ranks == 0).astype(float)
    best_ll = monolingual_ll[ranks.argmin(axis=0), text_idx]
    is_active = np.ones(len(text_idx), bool)
    for size in range(2, n_languages + 1):
        # The full mixture's log likelihood is an upper bound, so most texts skip a second fit.
        is_active &= full_ll - best_ll > penalty
        if not is_active.any():
            break
        active_idx = np.flatnonzero(is_active)
        new_shares, new_ll = likelihoods.only(is_active).fit(
            ranks[:, active_idx] < size
        )
        is_active[active_idx] = improved = (
            new_ll - best_ll[active_idx] > penalty[active_idx]
        )
        shares[:, active_idx[improved]], best_ll[active_idx[improved]] = (
            new_shares[:, improved],
            new_ll[improved],
        )

    top_ll = monolingual_ll[shares.argmax(axis=0), text_idx]
    rejected_ll = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, monolingual_ll), axis=0
    )
    return shares, shares.max(axis=0) * np.exp(
        top_ll - np.logaddexp(top_ll, rejected_ll)
    )


def _build_result_batch(
    languages: tuple[str, ...], shares: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    labels = pa.array(languages, pa.string())
    order = np.argsort(-shares, axis=1, stable=True)
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_present = sorted_shares > 0
    entries = pa.StructArray.from_arrays(
        [labels.take(order[is_present]), sorted_shares[is_present]], ["lang", "share"]
    )
    return pa.record_batch(
        {
            "lang_pred": pc.if_else(
                is_present[:, 0], labels.take(order[:, 0]), UNDETERMINED
            ),
            "score": scores,
            "languages": pa.ListArray.from_arrays(
                lengths_to_offsets(is_present.sum(axis=1)), entries
            ),
        }
    )
