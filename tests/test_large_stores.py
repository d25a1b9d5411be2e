"""Test reading and aggregating stored forecasts when there are too many models to broadcast."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from tallycast import relational
from tallycast.operators import stored
from tallycast.operators.paths import to_rows
from tallycast.operators.pieces import to_pieces
from tallycast.queries.catalog import all_queries
from tallycast.sources import wide
from tallycast.sources.inputs import read_table
from tests.builders import make_df, month
from tests.comparison import assert_same_rows, physical_plan, run_sql, to_sorted_tuples

QUERIES = all_queries()


@pytest.fixture
def many_models(spread_out, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize(
    "name",
    [
        "worst_forecast_nodes",
        "ensemble_forecast",
        "method_width_table",
        "prediction_intervals",
        "forecast_accuracy",
        "period_bounds",
    ],
)
def test_results_match_reference_without_broadcast(spark, many_models, dirty_dir, name):
    assert_same_rows(QUERIES[name](spark, dirty_dir), run_sql(name, dirty_dir))


def test_ensemble_aggregates_by_path_not_by_period(spark, dirty_dir):
    plan = physical_plan(QUERIES["ensemble_forecast"](spark, dirty_dir))
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    assert grouping_keys and not any("period" in keys for keys in grouping_keys)


def test_methods_are_scored_before_shuffle_by_node(spark, dirty_dir):
    plan = physical_plan(QUERIES["best_method"](spark, dirty_dir))
    post_shuffle, shuffle, _ = plan.partition("Exchange hashpartitioning(product")
    assert shuffle and "points" not in post_shuffle and "residuals" not in post_shuffle


def test_wide_table_pivot_has_bounded_task_size(spark, tmp_path, monkeypatch):
    row_bytes = 20 * (wide.CELL_BYTES + wide.SLOT_BYTES)
    monkeypatch.setattr(wide, "BYTES_PER_TASK", 50 * row_bytes)
    columns = "id div 20 AS key", "string(id % 20) AS label", "double(id) AS value"
    cells = spark.range(20_000).selectExpr(*columns)
    table = wide.WideTable(spark, str(tmp_path), "label", "value")
    table.write(cells, ["key"], F.sum)
    rows_per_file = (
        table.read().select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(n_rows for _, n_rows in to_sorted_tuples(rows_per_file)) < 100
    assert_same_rows(table.melt(), cells)


def test_models_per_task_are_bounded(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(stored, "MODELS_PER_TASK", 10)
    paths = stored.get_preferred_paths(
        read_table(spark, sample_dir, "stored_forecasts")
    )
    partition_sizes = [
        n_paths
        for _, n_paths in to_sorted_tuples(paths.groupBy(spark_partition_id()).count())
    ]
    assert len(partition_sizes) > 10 and max(partition_sizes) < 3 * 10 * 12


def test_task_emits_one_piece_per_path_and_merges_duplicates(spark):
    rows = [
        *(
            (None, month(1), 1.0, None),
            ("a", month(0), None, None),
            (None, month(0), 5.0, 0),
        ),
        *((None, month(1), None, 1), (None, month(1), -2.0, 0), ("", None, 3.0, 1)),
    ]
    table = make_df(
        spark, "line string, period date, forecast double, is_best int", rows
    )
    assert to_sorted_tuples(
        to_pieces(table.coalesce(1), ["line"], table.columns[1:])
    ) == [
        (None, [(month(0), 5.0, 0), (month(1), 1.0, 1)]),
        ("", [(None, 3.0, 1)]),
        ("a", [(month(0), None, None)]),
    ]


def test_paths_are_independent_of_input_partitioning(spark, many_models, dirty_dir):
    repartitioned_df = read_table(spark, dirty_dir, "stored_forecasts").repartition(7)
    rows = to_rows(
        stored.get_latest_paths(repartitioned_df, [*stored.AMOUNT_COLUMNS, "is_best"])
    )
    expected = run_sql("latest_forecasts", dirty_dir)
    assert_same_rows(
        rows.fillna({"is_best": 0}).select(expected.column_names), expected
    )
