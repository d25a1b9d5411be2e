"""Helpers for comparing results with each other, with DuckDB, and with expected rows."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Executor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallycast.queries import sql
from tallycast.sources.inputs import SCHEMAS


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(str(path)).create_view(table)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-6
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (_to_sorted_table(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        _assert_same_values(actual_col, expected_col, name, atol)


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, atol: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls in {name}"
    )
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            actual.value_lengths(), expected.value_lengths(), name
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name, atol)
        return
    assert actual.type == expected.type, name
    if actual.equals(expected):
        return
    actual_np = np.asarray(actual.drop_null())
    expected_np = np.asarray(expected.drop_null())
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_np, expected_np, rtol=1e-9, atol=atol, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_np, expected_np, name)


def start_queries(
    executor: Executor, spark: SparkSession, data_dir: str, queries: Iterable
):
    """Submit the queries and return a function that waits for a given query's pandas DataFrame."""
    futures = {
        query: executor.submit(lambda query: query(spark, data_dir).toPandas(), query)
        for query in queries
    }
    return lambda query: futures[query].result()
