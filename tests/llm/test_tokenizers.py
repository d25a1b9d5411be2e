"""Test BPE, unigram token counts and sequence packing against reference tokenizer libraries."""

import hashlib
import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallycast.llm import bpe, queries
from tallycast.llm.packing import pack_sequences, write_buckets
from tallycast.llm.queries import vocabulary_path
from tallycast.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    physical_plan,
    read_sample_table,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'sStA1.é́İß漢🙂",
    "'ll",
    "<|endoftext|>",
    "the",
    "aa",
]


def load_reference_tokenizer(name):
    return tokenizers.Tokenizer.from_file(str(vocabulary_path(name)))


def reference_token_ids(tokenizer, texts):
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL])
def encoders(request):
    return bpe.BytePairCodec.load(
        vocabulary_path(request.param)
    ).encoder(), load_reference_tokenizer(request.param)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_token_ids_match_reference_for_arbitrary_text(encoders, texts):
    encode, tokenizer = encoders
    assert encode(pa.array(texts, pa.string())).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_token_ids_match_reference_for_latin_characters_and_very_long_word(encoders):
    encode, tokenizer = encoders
    texts = [f"a{c}b {c} {c}{c}1{c}. {c}\n{c}  x" for c in map(chr, range(0x400))]
    texts.append("".join(random.Random(0).choices("etaoinshr", k=30_000)))
    assert encode(pa.array(texts)).to_pylist() == reference_token_ids(tokenizer, texts)


def test_encode_decode_round_trips_without_shuffle(spark):
    rows = [
        (i % 3 or None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long text " * 600_000])
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "token_ids", lit("mine")
    )
    path = vocabulary_path(BYTE_LEVEL)
    decoded = bpe.decode(bpe.encode(docs, path), path).select("doc_id", "decoded")
    assert "Exchange" not in physical_plan(decoded)
    assert decoded.collect() == [(doc_id, text or "") for doc_id, text in rows]


def test_decoding_invalid_token_ids_matches_reference(spark):
    rng = random.Random(3)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(9)] for _ in range(300)
    ]
    df = spark.createDataFrame(
        zip([*id_lists, None, [None, -4, 64]]), "token_ids array<int>"
    )
    decoded = [
        row.decoded for row in bpe.decode(df, vocabulary_path(BYTE_LEVEL)).collect()
    ]
    assert decoded == [
        *load_reference_tokenizer(BYTE_LEVEL).decode_batch(
            id_lists, skip_special_tokens=False
        ),
        "",
        "a",
    ]


def test_rejects_vocabulary_with_unsupported_normalizer(tmp_path):
    spec = json.loads(vocabulary_path(BYTE_LEVEL).read_bytes()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not supported"):
        bpe.BytePairCodec.load(tmp_path / "other.json")


def test_round_trip_query_hashes_token_ids_and_text(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    expected = {
        (doc["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(doc["text"]))
        for doc, ids in zip(
            docs,
            reference_token_ids(
                load_reference_tokenizer(BYTE_LEVEL), [doc["text"] for doc in docs]
            ),
        )
    }
    assert set(queries.bpe_round_trip(spark, sample_dir).collect()) == expected


def reference_unigram_counts(vocabulary, texts):
    """Count tokens by running the reference library's Viterbi search on each unsplit text."""
    min_score = min(vocabulary.scores.values())
    fallback = [
        (f"<0x{byte:02X}>", min_score) for byte in range(256)
    ] * vocabulary.byte_fallback
    pieces = [("<unk>", min_score), *fallback, *vocabulary.scores.items()]
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.Unigram(pieces, 0, vocabulary.byte_fallback)
    )
    escaped_texts = [text and f" {text}".replace(" ", "▁") for text in texts]
    return [len(ids) for ids in reference_token_ids(tokenizer, escaped_texts)]


@pytest.mark.parametrize("seed", range(4))
def test_token_counts_match_reference_with_ties_and_unknown_characters(spark, seed):
    rng = random.Random(seed)
    pieces = {"▁", "▁▁", "a", "b"} | {
        rng.choice(["", "", "▁"]) + "".join(rng.choices("aabbc", k=rng.randint(2, 4)))
        for _ in range(30)
    }
    scores = {
        piece: -float(len(piece) + rng.choice([0, 0, 1])) for piece in sorted(pieces)
    }
    vocabulary = UnigramVocabulary(scores, byte_fallback=seed % 2 == 1)
    texts = [
        "".join(rng.choices("aaabbbc  é\n", k=rng.choice([3, 30, 3000])))
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "ab" * 100_000]
    docs = spark.createDataFrame([(None, text) for text in texts], DOCUMENTS_SCHEMA)
    docs = docs.withColumn("n_tokens", lit("mine"))
    counts = [row.n_tokens for row in count_tokens(docs, vocabulary).collect()]
    assert counts == reference_unigram_counts(vocabulary, texts)


def test_token_count_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    vocabulary = UnigramVocabulary.from_sentencepiece(
        vocabulary_path("piece_bpe_32k.model")
    )
    expected_counts = reference_unigram_counts(
        vocabulary, [doc["text"] for doc in docs]
    )
    actual = dict(queries.unigram_token_counts(spark, sample_dir).collect())
    assert actual == {doc["doc_id"]: count for doc, count in zip(docs, expected_counts)}


def test_token_counts_match_sentencepiece_in_unigram_mode(spark, tmp_path, sample_dir):
    # Space pieces have a placeholder score of -1e9, which causes the other scores to be lost to
    # float32 rounding in SentencePiece. The four appended bytes set the model type to unigram.
    placeholder, replacement = (
        np.array(score, "<f4").tobytes() for score in (-1e9, -4e4)
    )
    model = (
        vocabulary_path("piece_bpe_32k.model")
        .read_bytes()
        .replace(placeholder, replacement)
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(model + b"\x12\x02\x18\x01")

    texts = [doc["text"] for doc in read_sample_table(sample_dir, "documents")]
    vocabulary = UnigramVocabulary.from_sentencepiece(path)
    counts_df = count_tokens(
        create_documents_df(spark, enumerate(texts)), vocabulary
    ).orderBy("doc_id")
    encoded = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert [row.n_tokens for row in counts_df.collect()] == list(map(len, encoded))


def test_rejects_pieces_that_cross_word_boundaries():
    with pytest.raises(ValueError, match="only at its start"):
        UnigramVocabulary({"▁": -1.0, "of▁the": -1.0})


def test_packing_splits_documents_into_power_of_two_sequences(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *("word " * n for n in (6, 7, 8, 62, 63, 64, 5000))]
    path = vocabulary_path(WORD_LEVEL)
    packed = pack_sequences(
        create_documents_df(spark, enumerate(texts)), path, end_id=2, max_length=64
    )
    rows_by_doc = defaultdict(list)
    for row in packed.orderBy("start").collect():
        rows_by_doc[row.doc_id].append(row)
    for doc_id, ids in enumerate(
        reference_token_ids(load_reference_tokenizer(WORD_LEVEL), texts)
    ):
        doc_rows, n_tokens = rows_by_doc[doc_id], len(ids) + 1
        assert np.frombuffer(
            b"".join(row.token_ids for row in doc_rows), "<u4"
        ).tolist() == [*ids, 2]
        remainder_lengths = [size for size in (32, 16, 8, 4, 2, 1) if n_tokens & size]
        assert [row.length for row in doc_rows] == [64] * (
            n_tokens // 64
        ) + remainder_lengths
        assert [row.start + row.length for row in doc_rows] == [
            row.start for row in doc_rows[1:]
        ] + [n_tokens]

    sorted_rows = packed.orderBy("sequence_id").collect()
    assert [row.sequence_id for row in sorted_rows] == list(range(len(sorted_rows)))
    assert [row.length for row in sorted_rows] == sorted(
        row.length for row in sorted_rows
    )
    repacked = pack_sequences(
        create_documents_df(spark, enumerate(texts), 1), path, end_id=2, max_length=64
    )
    assert repacked.orderBy("sequence_id").collect() == sorted_rows
    write_buckets(packed, str(tmp_path / "buckets"))
    assert len(list((tmp_path / "buckets").glob("length=*"))) == 7


def test_packing_keeps_rows_with_null_or_duplicate_ids(spark):
    docs = create_documents_df(spark, [(1, "a"), (1, "a"), (None, None)]).withColumn(
        "length", lit("mine")
    )
    packed = queries.build_training_sequences(docs).select(
        "sequence_id", "doc_id", "length", "offset"
    )
    assert sorted(packed.collect()) == [(0, None, 1, 0), (1, 1, 2, 0), (2, 1, 2, 0)]


def test_packing_query_covers_each_token_exactly_once(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    encoded = reference_token_ids(
        load_reference_tokenizer(WORD_LEVEL), [doc["text"] for doc in docs]
    )
    tokens_by_doc = {
        doc["doc_id"]: np.array([*ids, 2], "<u4") for doc, ids in zip(docs, encoded)
    }
    coverage = {
        doc_id: np.zeros(len(ids), int) for doc_id, ids in tokens_by_doc.items()
    }
    for row in queries.sequence_packing(spark, sample_dir).collect():
        span = slice(row.start, row.start + row.length)
        assert row.ids_crc32 == zlib.crc32(tokens_by_doc[row.doc_id][span])
        assert (
            row.doc_tokens == len(tokens_by_doc[row.doc_id]) and 4096 % row.length == 0
        )
        coverage[row.doc_id][span] += 1
    assert all((counts == 1).all() for counts in coverage.values())
