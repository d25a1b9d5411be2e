"""Queries that run the streaming jobs until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.queries.defaults import MONTHLY, read_preferred_paths
from tallycast.session import new_work_folder
from tallycast.sources.inputs import stream_table
from tallycast.streaming.observations import (
    CurrentObservations,
    IntervalAlerts,
    LevelTotals,
    RollingForecasts,
)
from tallycast.streaming.progress import RunProgress
from tallycast.streaming.serving import LastGoodForecasts


def stream_observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late-arriving and restated rows into the current observations."""
    job = CurrentObservations(spark, new_work_folder(spark, "observations"), MONTHLY)
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly totals per product, line, region and overall."""
    job = LevelTotals(spark, new_work_folder(spark, "level_totals"), MONTHLY)
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each series' rolling-average forecast whenever its actuals change."""
    job = RollingForecasts(spark, new_work_folder(spark, "rolling_forecasts"), MONTHLY)
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_interval_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for actuals outside the one-month-ahead 95% prediction interval."""
    job = IntervalAlerts(
        read_preferred_paths(spark, data_dir), new_work_folder(spark, "alerts"), MONTHLY
    )
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempts, failures and forecast rows of running jobs in ten-minute windows."""
    job = RunProgress(spark, new_work_folder(spark, "run_progress"))
    return job.catch_up(stream_table(spark, data_dir, "series_outcomes"))


def stream_last_good_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each series' latest usable forecasts, falling back to an earlier run on failure."""
    job = LastGoodForecasts(spark, new_work_folder(spark, "last_good_forecasts"))
    return job.catch_up(stream_table(spark, data_dir, "series_outcomes"))
