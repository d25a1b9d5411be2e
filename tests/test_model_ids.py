"""Tests that stored forecast points are keyed by a collision-free numeric model ID."""

from pyspark.sql import functions as F

from tallycast import relational
from tallycast.operators import stored
from tallycast.operators.paths import to_rows
from tallycast.queries.selection import latest_forecasts, prediction_intervals
from tests.builders import LOADED_AT, make_df, month
from tests.comparison import assert_same_rows, physical_plan, run_sql, to_sorted_tuples


def test_packed_points_exclude_label_columns(spark, dirty_dir):
    plan = physical_plan(prediction_intervals(spark, dirty_dir))
    (packing_step,) = (step for step in plan.splitlines() if "MapInArrow" in step)
    assert not any(
        name in packing_step for name in ("product", "line", "region", "method")
    )


def test_model_hash_collision_retries_with_new_salt(spark, dirty_dir, monkeypatch):
    original_hash = stored._model_hash

    def colliding_hash(model, salt):
        return (
            original_hash(model, salt) % 5 if salt < 2 else original_hash(model, salt)
        )

    monkeypatch.setattr(stored, "_model_hash", colliding_hash)
    assert_same_rows(
        latest_forecasts(spark, dirty_dir), run_sql("latest_forecasts", dirty_dir)
    )


def test_node_keys_differing_only_in_null_position_remain_distinct(spark, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    expected = [("A", None, "x", 1.0), ("A", "x", None, 2.0)]
    rows = [
        (
            *node,
            month(0),
            1,
            None,
            forecast,
            "ets",
            1,
            0.8,
            LOADED_AT,
            LOADED_AT,
            LOADED_AT,
        )
        for *node, forecast in expected
    ]
    result = to_rows(stored.get_latest_paths(make_df(spark, "stored_forecasts", rows)))
    assert to_sorted_tuples(result, "product", "line", "region", "forecast") == expected
