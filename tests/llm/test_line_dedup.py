import random
import re

import pytest
from pyspark.sql.functions import lit

from tallycast.llm import queries
from tallycast.llm.line_dedup import remove_similar_lines
from tallycast.llm.workspace import Workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_duplicate_groups,
    physical_plan,
    generate_words,
    read_sample_table,
    words,
)


def brute_force_line_dedup(rows, threshold_percent):
    seen_word_sets, cleaned_texts = set(), {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in (text or "").split("\n"):
            word_set = frozenset(words(line.lower()))
            overlaps = ((len(word_set & other), len(other)) for other in seen_word_sets)
            if not word_set or not any(
                100 * n >= threshold_percent * (len(word_set) + size - n)
                for n, size in overlaps
            ):
                retained_lines.append(line)
            seen_word_sets.add(word_set)
        cleaned_texts[doc_id] = None if text is None else "\n".join(retained_lines)
    return cleaned_texts


@pytest.mark.parametrize(
    ("percent", "tuning"), [(80, {}), (60, {"count_slots": 64, "block_lines": 4})]
)
def test_line_dedup_matches_brute_force(spark, percent, tuning):
    rng = random.Random(percent)
    long_line = generate_words(rng, 20_000, vocabulary=10**6)
    lines = generate_duplicate_groups(percent, n_families=120, longest=400) + [
        long_line,
        apply_random_edits(rng, long_line, 200),
    ]
    # Add pairs exactly at and just below the similarity threshold; either line may come first.
    for size in (5, 10, 100, 500):
        for n_missing in (0, 1):
            full_line = [f"s{size}m{n_missing}n{i}" for i in range(size)]
            lines += [full_line, full_line[: size * percent // 100 - n_missing]]
    rng.shuffle(lines)
    raw_lines = [
        rng.choice([" ", "\t", "  "]).join(line) + rng.choice(["", "\r"])
        for line in lines
    ]
    texts = [
        "\n".join(raw_lines[start : start + 4]) for start in range(0, len(raw_lines), 4)
    ]
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE\n\n\nx\nx\n"], start=-3
        )
    )
    cleaned_df = remove_similar_lines(
        create_documents_df(spark, rows), percent / 100, **tuning
    )
    assert dict(
        cleaned_df.select("doc_id", "text").collect()
    ) == brute_force_line_dedup(rows, percent)


def test_handles_edge_case_ids_and_conflicting_columns_without_python_udfs(
    spark, monkeypatch
):
    plans, original_table = [], Workspace.table

    def table_spy(workspace, df):
        plans.append(physical_plan(df))
        return original_table(workspace, df)

    monkeypatch.setattr(Workspace, "table", table_spy)
    rows = [(1, "a b\nb a\nc")] * 2 + [(2, "new\nC"), (2, "other\nfresh")]
    rows += [(3, None), (None, "c\nc")]
    conflicting_columns = {
        name: lit("mine") for name in ("document", "line", "_lines", "n_removed")
    }
    cleaned_df = remove_similar_lines(
        create_documents_df(spark, rows).withColumns(conflicting_columns)
    )
    cleaned_rows = cleaned_df.collect()
    assert all(
        row.document == row.line == row["_lines"] == "mine" for row in cleaned_rows
    )
    actual = (
        (r.doc_id or 9, r.text, r.n_lines, r.n_removed, r.removed_lines)
        for r in cleaned_rows
    )
    assert sorted(actual) == [
        (1, "a b\nc", 3, 1, [1]),
        (1, "a b\nc", 3, 1, [1]),
        (2, "new", 2, 1, [1]),
        (2, "other\nfresh", 2, 0, []),
        (3, None, 0, 0, []),
        (9, "c\nc", 2, 0, []),
    ]
    plans.append(physical_plan(cleaned_df))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_table(data_dir, "documents")
    ]
    actual = dict(
        queries.line_dedup(spark, data_dir).select("doc_id", "text").collect()
    )
    assert actual == brute_force_line_dedup(rows, 80)
