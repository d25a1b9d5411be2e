"""Test every query that has a SQL equivalent against DuckDB, on sample and very dirty data."""

import pytest

from tallycast.queries import sql
from tallycast.queries.catalog import all_queries
from tests.comparison import assert_same_rows, physical_plan, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare(spark, name: str, data_dir: str) -> None:
    expected = run_sql(name, data_dir)
    assert expected.num_rows > 0
    result = QUERIES[name](spark, data_dir)
    assert_same_rows(result, expected)
    plan = physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def comparisons(spark, background, request) -> dict:
    """Submit all selected test cases to run concurrently and return their futures."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    return {
        (case["name"], case["tables"]): background.submit(
            compare, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
