"""Tests that period bounds of stored forecasts are computed without reading value columns."""

import pytest

from tallycast import relational
from tallycast.queries.reports import period_bounds
from tests.comparison import assert_same_rows, physical_plan, run_sql


@pytest.mark.parametrize("rows_to_pack", [relational.MAX_ROWS_TO_PACK, 51])
def test_prunes_actual_and_forecast_columns(
    spark, dirty_dir, monkeypatch, rows_to_pack
):
    monkeypatch.setattr(relational, "MAX_ROWS_TO_PACK", rows_to_pack)
    result = period_bounds(spark, dirty_dir)
    plan = physical_plan(result)
    assert "period#" in plan and "actual#" not in plan and "forecast#" not in plan
    assert_same_rows(result, run_sql("period_bounds", dirty_dir))
