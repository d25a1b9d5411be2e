import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, lit, when

from tallycast.llm.batches import WordCache, slice_batches
from tallycast.llm.components import find_local_roots, connected_components
from tallycast.llm.frames import with_prefix_sums
from tallycast.llm.text import TokenizedTexts
from tallycast.llm.workspace import Workspace
from tests.llm.corpora import connected_component_labels, words

text_fragments = st.sampled_from(
    ["a", "B", "é", "\x00", " ", "\n", "\x0b", "\x1c", "x" * 47, "y" * 8]
)
text_lists = st.lists(
    st.none() | st.lists(text_fragments, max_size=25).map("".join), max_size=6
)


@settings(deadline=None)
@given(text_lists, st.integers(1, 4))
def test_window_fingerprints_match_iff_words_match(texts, width):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    word_lists = [words(text) for text in texts]
    assert tokenized.spellings().to_pylist() == [
        word.encode() for text in word_lists for word in text
    ]
    keys, row_indices, positions = tokenized.windows(width, keep_short=True)
    ngrams = [
        tuple(word_lists[i][pos : pos + width])
        for i, pos in zip(row_indices, positions)
    ]
    assert len(keys) == sum(
        max(len(text) - width + 1, 1) for text in word_lists if text
    )
    assert len(set(keys)) == len(set(ngrams)) == len(set(zip(keys, ngrams)))


def test_slice_batches_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["a" * 30, None, "b" * 4, "c" * 4, "", "d" * 9]})
    slices = [part["text"].to_pylist() for part in slice_batches([batch], size=10)]
    assert slices == [["a" * 30], [None, "b" * 4, "c" * 4, "", "d" * 9]]


def test_word_cache_returns_correct_values_when_full():
    cache = WordCache(pc.binary_length, max_bytes=200)
    rng = random.Random(1)
    for _ in range(20):
        lookup_words = [b"x" * rng.randrange(60) for _ in range(30)]
        assert cache(pa.array(lookup_words, pa.large_binary())).to_pylist() == [
            len(w) for w in lookup_words
        ]
    assert len(cache.words) < 60


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_local_roots_are_smallest_reachable_nodes(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(find_local_roots(20, left, right))
    ) == connected_component_labels(range(20), edges)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7000, 7000),
    ]
    with Workspace(spark) as workspace:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), workspace
        )
        labels = dict(components_df.collect())
    expected = connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    assert labels == {node: root for node, root in expected.items() if node != root}


def test_workspace_removes_only_its_own_directory_on_error(spark):
    with pytest.raises(KeyError), Workspace(spark) as workspace:
        data_file = Path(urlparse(workspace.table(spark.range(3)).inputFiles()[0]).path)
        raise KeyError
    assert not data_file.parents[1].exists() and data_file.parents[2].exists()


def test_prefix_sums_accumulate_across_range_partitions(spark):
    key = when(col("id") > 0, format_string("%05d", "id"))
    df = spark.range(3000).select(key.alias("k"))
    prefix_sums = dict(with_prefix_sums(df, "k", {"before": lit(2)}).collect())
    assert prefix_sums == {f"{i:05d}" if i else None: 2 * i for i in range(3000)}
