"""Test that row-level reads skip packing and shuffling for points that need no deduplication."""

from datetime import timedelta

import pytest

from tallycast import bloom, relational
from tallycast.functions.keys import STANDARD_HIERARCHY
from tallycast.operators import stored
from tallycast.operators.paths import to_rows
from tallycast.queries.evaluation import forecast_accuracy
from tallycast.queries.selection import latest_forecasts
from tallycast.sources.inputs import read_table
from tests.builders import LOADED_AT, make_df, month, write_tables
from tests.comparison import assert_same_rows, to_sorted_tuples

PERIOD_HORIZON_GRID = [
    (month(t), horizon)
    for t in range(-560, 100, 3)
    for horizon in (-15, 0, 1, 2, 17, 65)
]


def make_model_rows(
    product: str, cells, forecast: float = 3.0, start=LOADED_AT
) -> list[tuple]:
    values = (2.0, forecast, "ets", 1, 0.8, start, start, start)
    return [(product, "line", None, *cell, *values) for cell in cells]


@pytest.fixture
def packed_counts(monkeypatch) -> list[int]:
    original_to_pieces, counts = stored.to_pieces, []

    def to_pieces_spy(rows, keys, point):
        counts.append(rows.count())
        return original_to_pieces(rows, keys, point)

    monkeypatch.setattr(stored, "to_pieces", to_pieces_spy)
    return counts


@pytest.fixture
def one_retry(tmp_path) -> str:
    """Write a large model with a superseded run, and a single-point model with a duplicate key."""
    rows = [
        *make_model_rows(
            "A", PERIOD_HORIZON_GRID, forecast=9.0, start=LOADED_AT - timedelta(days=1)
        ),
        *make_model_rows("B", PERIOD_HORIZON_GRID[:1], forecast=1.0),
        *make_model_rows("A", PERIOD_HORIZON_GRID),
        *make_model_rows("B", PERIOD_HORIZON_GRID[:1]),
    ]
    return write_tables(tmp_path, stored_forecasts=rows)


def test_accuracy_packs_only_models_with_duplicates(spark, one_retry, packed_counts):
    scores = to_sorted_tuples(forecast_accuracy(spark, one_retry), "n_rows", "mae")
    assert scores == [(220, 1.0)] * 5 + [(221, 1.0)]
    assert packed_counts == [2]


def test_latest_forecasts_packs_only_models_with_duplicates(
    spark, one_retry, packed_counts
):
    result = to_sorted_tuples(
        latest_forecasts(spark, one_retry), "product", "period", "horizon", "forecast"
    )
    assert result == [
        *(("A", *cell, 3.0) for cell in PERIOD_HORIZON_GRID),
        ("B", *PERIOD_HORIZON_GRID[0], 3.0),
    ]
    assert packed_counts == [2]


def test_detects_all_duplicates_without_flagging_distinct_months(spark):
    cells = [(month(t), horizon) for t in range(70) for horizon in range(1, 37)]
    duplicate_cells = [
        *cells[::7],
        *PERIOD_HORIZON_GRID[:6],
        (None, 1),
        (month(0), None),
        (None, None),
    ]
    rows = make_model_rows("clean", cells)
    for i, cell in enumerate(duplicate_cells):
        rows += make_model_rows(str(i), [cell, (month(99), 1), cell])
    summary_df = stored._summarise_models(
        make_df(spark, "stored_forecasts", rows), STANDARD_HIERARCHY, find_repeats=True
    )
    assert to_sorted_tuples(summary_df, "may_repeat", "n_rows") == [
        (False, 2520),
        *[(True, 3)] * len(duplicate_cells),
    ]


@pytest.mark.parametrize("filter_bytes", [bloom.MAX_FILTER_BYTES, 8, 0])
def test_rows_match_whole_paths_for_any_bloom_filter_size(
    spark, spread_out, dirty_dir, monkeypatch, filter_bytes
):
    forecasts_df = read_table(spark, dirty_dir, "stored_forecasts").repartition(7)
    expected_df = to_rows(stored.get_latest_paths(forecasts_df))
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    assert_same_rows(
        to_rows(stored.get_latest_paths(forecasts_df, whole=False)), expected_df
    )
