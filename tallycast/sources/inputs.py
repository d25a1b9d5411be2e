"""Schemas and readers for the input tables, stored at ``<data_dir>/<table_name>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallycast.functions.keys import STANDARD_HIERARCHY, Hierarchy

_OBSERVATIONS_SCHEMA = """
    series_id string, domain string, period date, feature string, value double,
    loaded_at timestamp_ntz"""

_STORED_VALUES_SCHEMA = """
    period date, horizon int, actual double, forecast double, method string, is_best int,
    coverage double, init_time timestamp_ntz, start_time timestamp_ntz, end_time timestamp_ntz"""

NESTED_FORECASTS_SCHEMA = """
    forecasts array<struct<period: date, horizon: string, actual: double, forecast: double,
                           method: string, is_best: int, coverage: double>>"""

SCHEMAS = {
    "observations": _OBSERVATIONS_SCHEMA,
    "weekly_observations": _OBSERVATIONS_SCHEMA,
    "weekly_history": _OBSERVATIONS_SCHEMA,
    "staged_observations": """
        staged_id bigint, domain string, date_index string, hierarchy string, feature string,
        value string, sent_at timestamp_ntz""",
    "value_corrections": """
        correction_id bigint, feature string, period date, new_value double,
        entered_at timestamp_ntz""",
    "stored_forecasts": f"{STANDARD_HIERARCHY.label_schema}, {_STORED_VALUES_SCHEMA}",
    "series_outcomes": f"""
        series_id string, run_id bigint, init_time timestamp_ntz, failed boolean, route string,
        step string, message string, {NESTED_FORECASTS_SCHEMA}""",
    "forecast_runs": "run_id bigint, start_time timestamp_ntz, end_time timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double, l_discount double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "part": "p_partkey bigint, p_brand string, p_type string",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_regionkey int, n_name string",
    "region": "r_regionkey int, r_name string",
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark matches the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_schema(table_name: str, hierarchy: Hierarchy) -> str:
    has_labels = table_name == "stored_forecasts"
    return (
        f"{hierarchy.label_schema}, {_STORED_VALUES_SCHEMA}"
        if has_labels
        else SCHEMAS[table_name]
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    hierarchy: Hierarchy = STANDARD_HIERARCHY,
) -> DataFrame:
    """Read a table with its declared schema. Stored forecasts use the labels of ``hierarchy``.

    Raises:
        ValueError: A declared column is missing. Spark would otherwise fill it with nulls.
    """
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.schema(_get_schema(table_name, hierarchy)).parquet(path)
    stored_cols = {column.lower() for column in spark.read.parquet(path).columns}
    if missing := [
        column for column in df.columns if column.lower() not in stored_cols
    ]:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")
    return df


def conform_to_schema(
    df: DataFrame, table_name: str, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Select and cast columns from another source, such as a database, to match a table's schema.

    Values that cannot be cast become null.
    """
    schema = StructType.fromDDL(_get_schema(table_name, hierarchy))
    return df.select(*(col(f.name).try_cast(f.dataType).alias(f.name) for f in schema))


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream with its declared schema, picking up new files as they arrive."""
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(f"{escape_glob(data_dir)}/{{{table_name}.parquet}}")
    )
