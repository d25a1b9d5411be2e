"""Tests that interval widths are compared across methods within each row of the wide table."""

from tallycast.queries.reports import method_width_table
from tests.comparison import assert_same_rows, physical_plan, run_sql


def test_flags_method_with_narrowest_interval_without_shuffle(spark, dirty_dir):
    result = method_width_table(spark, dirty_dir)
    assert "Exchange" not in physical_plan(result)
    assert_same_rows(result, run_sql("method_width_table", dirty_dir))
