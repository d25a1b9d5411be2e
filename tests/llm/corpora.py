"""Small test corpora and shared helpers. All texts and vectors defined here are synthetic."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tallycast.llm.text import FingerprintConfig

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

# Covers blank texts, unusual whitespace, non-Latin scripts and tokenizer special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "one",
    "  Two\twords  ",
    "no break here 　 wide\u0085 next \x1c sep\x00nul",
    "İstanbul ΟΔΟΣ Straße é ǅ ﬁ 漢字 かな 한국어 हिन्दी 🙂🙂 𝔘 ▁mark",
    "it's they'LL we'd 12345 3.14 ½ ... !!!   \n\n\n  end ",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endof",
    "a" * 301 + " " + "ab" * 200 + " " * 70 + "=" * 129,
]
# Two words, found by search, whose hashes collide under a chain of unkeyed integer mixers.
HASH_COLLISION_WORDS = ("ttudowomaabaaaaa", "qgqfsjxukhchnfhl")
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("-inf"), 1.0],
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark, rows, n_partitions=3):
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA).repartition(n_partitions)


def create_embeddings_df(spark, vectors):
    rows = [
        (i, v.tolist() if isinstance(v, np.ndarray) else v)
        for i, v in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).repartition(3)


def read_sample_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def generate_words(rng, n_words, vocabulary=400):
    """Generate random words with a Zipf-like frequency distribution."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return edited


def generate_duplicate_groups(seed, n_families=25, largest=40, longest=200):
    """Generate shuffled word lists forming groups of exact, near and heavily edited duplicates.

    Some groups share a common passage.
    """
    rng = random.Random(seed)
    shared_passage = generate_words(rng, 30)
    texts = []
    for group_index in range(n_families):
        original = generate_words(rng, rng.choice([1, 3, 6, 15, 40, 90, longest]))
        if group_index % 3 == 0:
            original[len(original) // 2 : len(original) // 2] = shared_passage
        group_size = largest if group_index < 3 else rng.choice([1, 2, 5])
        texts += [
            apply_random_edits(rng, original, rng.choice([0, 1, 1, 2, 3, 8]))
            for _ in range(group_size)
        ]
    rng.shuffle(texts)
    return texts


def connected_component_labels(node_ids, edges):
    labels = {node: node for node in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def patch_fingerprint_widths(monkeypatch, *widths):
    """Patch FingerprintConfig.fresh to use the given bit widths in order, then 64 bits.

    Return a list that records the config created for each attempt.
    """
    configs = []

    def fake_fresh():
        configs.append(
            FingerprintConfig(
                bytes([len(configs)]), [*widths, 64][min(len(configs), len(widths))]
            )
        )
        return configs[-1]

    monkeypatch.setattr(FingerprintConfig, "fresh", fake_fresh)
    return configs
