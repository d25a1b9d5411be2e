"""Reports for planners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.keys import NODE_COLUMNS
from tallycast.operators import reports, stored
from tallycast.operators.hierarchy import is_bottom
from tallycast.operators.intervals import compute_latest_intervals
from tallycast.operators.paths import to_rows
from tallycast.queries.defaults import (
    MONTHLY,
    read_latest_paths,
    read_preferred_paths,
    read_series,
)
from tallycast.session import new_work_folder
from tallycast.sources.inputs import read_table
from tallycast.sources.wide import WideTable


def horizon_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot forecasts by horizon to show how each month's forecast was revised over time."""
    return reports.build_horizon_matrix(
        read_preferred_paths(spark, data_dir), MONTHLY.max_horizon
    )


def region_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write product forecasts pivoted by region and return the table in long format."""
    table = WideTable(
        spark, new_work_folder(spark, "region_matrix"), "region", "forecast"
    )
    bottom_forecasts = to_rows(read_preferred_paths(spark, data_dir)).filter(
        is_bottom()
    )
    table.write(bottom_forecasts, ["product", "horizon", "period"], F.sum)
    return table.melt()


def method_width_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest interval widths pivoted by method and return them in long format."""
    table = WideTable(spark, new_work_folder(spark, "method_widths"), "method", "width")
    widths = compute_latest_intervals(read_latest_paths(spark, data_dir), MONTHLY)
    table.write(widths, [*NODE_COLUMNS, "horizon", "coverage"], F.max)
    return table.melt(is_narrowest=reports.is_narrowest)


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of stored forecasts per node and horizon, and that of the ensemble."""
    return stored.period_bounds(read_latest_paths(spark, data_dir, fields=()))


def rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the additions, removals and changes each rerun made to a node's stored forecasts."""
    return stored.rerun_changes(read_table(spark, data_dir, "stored_forecasts"))


def launch_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue uplift over the six months before and after a launch."""
    series = read_series(spark, data_dir, with_events=True)
    uplift = reports.compute_launch_uplift(series, MONTHLY.frequency)
    return uplift.withColumnRenamed("offset", "month_offset")
