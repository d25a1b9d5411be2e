import random
import re
import zlib
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from tallycast.llm import queries
from tallycast.llm.sharding import assign_shards, hilbert_index, write_shards
from tallycast.llm.zone_maps import hilbert_keys
from tests.llm.corpora import EDGE_CASE_TEXTS, physical_plan, read_sample_table


def assert_shards_follow_curve_order(rows):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(sorted_rows))
    counts = Counter(row.shard for row in sorted_rows)
    assert [row.slot for row in sorted_rows] == [
        i for n in counts.values() for i in range(n)
    ]


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n_axes, bits):
    grid = spark.createDataFrame(list(product(range(2**bits), repeat=n_axes)))
    index = hilbert_index([col(name) for name in grid.columns], bits)
    path = sorted(grid.select(index, "*").collect())
    assert [row[0] for row in path] == list(range(len(path)))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(path)
    )
    assert all(max(row[1:]) < 2 ** (bits - 1) for row in path[: len(path) >> n_axes])


def test_shards_are_balanced_by_weight_with_skew_and_edge_case_values(spark):
    rng = random.Random(0)
    rows = [(i, "hot", 1.0, date(2020, 1, 1), 10, "mine") for i in range(300)]
    rows += [
        (
            rng.choice([None, 1, i]),
            rng.choice([None, "", 'é"', f"s{i}"]),
            rng.choice([None, float("nan"), float("-inf"), rng.random()]),
            rng.choice([None, date(202, 8, 1), date(9999, 12, 31)]),
            rng.choice([None, -5, 0, 3, 40]),
            "mine",
        )
        for i in range(300, 700)
    ]
    schema = "doc_id long, value string, n double, day date, bytes int, _order string"
    docs = spark.createDataFrame(rows, schema)
    assigned = assign_shards(docs, ["value", "n", "day"], 7, weight="bytes").collect()
    assert len(assigned) == len(rows) and all(
        row["_order"] == "mine" for row in assigned
    )
    assert_shards_follow_curve_order(assigned)
    loads = defaultdict(int)
    for row in assigned:
        loads[row.shard] += max(row.bytes or 0, 0)
    assert all(abs(loads[shard] - sum(loads.values()) / 7) <= 40 for shard in range(7))


def test_layout_allows_file_skipping_on_either_column(spark, tmp_path):
    docs = spark.range(4096).selectExpr(
        "id AS doc_id", "pow(id % 64, 3) AS x", "id DIV 64 AS y"
    )
    assigned = assign_shards(docs, ["x", "y"], 4)
    assert not re.search("Python|Pandas|Arrow|SinglePartition", physical_plan(assigned))
    reassigned = assign_shards(docs.repartition(5), ["x", "y"], 4)
    assert sorted(reassigned.collect()) == sorted(assigned.collect())
    write_shards(assigned, str(tmp_path / "shards"), rows_per_file=256)
    files = [
        pq.read_table(path).to_pydict() for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert len(files) == 16
    for column, filter_value in (("x", 20**3), ("y", 50)):
        assert (
            sum(
                min(file[column]) <= filter_value <= max(file[column]) for file in files
            )
            == 4
        )


def test_hilbert_shards_query_balances_row_counts(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    sizes = {doc["doc_id"]: len(doc["text"].encode()) + 1 for doc in docs}
    rows = queries.hilbert_shards(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == sizes
    assert_shards_follow_curve_order(rows)
    counts = Counter(row.shard for row in rows)
    assert (
        set(counts) == set(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_hilbert_shards_query_matches_global_sort_by_hilbert_index(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 200_000,
        *("x" * rng.randrange(40) for _ in range(148)),
    ]
    labels = [(rng.choice(["de", "en"]), f"s{rng.randrange(9)}") for _ in texts]
    rows = [
        (i, text, *doc_labels)
        for i, (text, doc_labels) in enumerate(zip(texts, labels))
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def quantize(values):
        return [
            256 * (2 * sorted(values).index(x) + values.count(x)) // 320 for x in values
        ]

    encoded = [(text or "").encode() for text in texts]
    sizes = [len(text) + 1 for text in encoded]
    curve_keys = hilbert_keys(
        np.column_stack([*map(quantize, zip(*labels)), quantize(sizes)]), 8
    )
    id_hashes = dict(docs.select("doc_id", xxhash64("doc_id")).collect())
    sorted_ids = sorted(id_hashes, key=lambda i: (curve_keys[i], id_hashes[i] % 2**64))
    assert sorted(queries.hilbert_shards(spark, str(tmp_path)).collect()) == sorted(
        (
            i,
            sizes[i],
            zlib.crc32(encoded[i]),
            "rows",
            *divmod(rank, 10),
            None,
            curve_keys[i],
        )
        for rank, i in enumerate(sorted_ids)
    )
