"""Builders for small test datasets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast import ForecastConfig
from tallycast.operators.series import prepare_series
from tallycast.sources.inputs import SCHEMAS

CONFIG = ForecastConfig()
LOADED_AT = datetime(2021, 8, 1)


def month(number: int, start: date = date(2014, 1, 1)) -> date:
    """Return the first day of the month ``number`` months after ``start``."""
    year, month_index = divmod(start.year * 12 + start.month - 1 + number, 12)
    return date(year, month_index + 1, 1)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each input table as a Parquet file and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_observation_rows(
    series_id: str,
    values: Iterable[float | None],
    feature: str = "Sell-Thru",
    start: int = 0,
) -> list[tuple]:
    """Build observation rows for consecutive months. Use ``...`` as a value to skip a month."""
    return [
        (series_id, "devices", month(start + offset), feature, value, LOADED_AT)
        for offset, value in enumerate(values)
        if value is not ...
    ]


def make_observations_df(
    spark: SparkSession, targets: Mapping[str, Iterable[float]]
) -> DataFrame:
    rows = [
        row
        for series_id, values in targets.items()
        for row in make_observation_rows(series_id, values)
    ]
    return make_df(spark, "observations", rows)


def make_series_df(
    spark: SparkSession, targets: Mapping[str, Iterable[float]]
) -> DataFrame:
    return prepare_series(make_observations_df(spark, targets), CONFIG)


def make_seasonal_sales(
    n: int, seed: int, noise: float = 5.0, season: int = 12
) -> np.ndarray:
    """Generate a series with an upward trend, annual seasonality and Gaussian noise."""
    rng, t = np.random.default_rng(seed), np.arange(n)
    return (
        200
        + 0.5 * t
        + 40 * np.sin(2 * np.pi * t / season + seed)
        + rng.normal(0, noise, n)
    )
