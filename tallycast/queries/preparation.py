"""Queries for cleaned series, event calendars, features and training datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tallycast.operators import features
from tallycast.operators.features import LONG_FORMAT_COLUMNS
from tallycast.operators.series import (
    build_series,
    explode_calendar,
    pivot_features,
    is_event,
    explode_panel,
    prepare_series,
)
from tallycast.plans.preparation import prepare
from tallycast.queries.defaults import MONTHLY, WEEKLY, read_series
from tallycast.session import checkpoint
from tallycast.sources.inputs import read_table
from tallycast.sources.wide import column_names, collect_distinct_labels


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, gap-filled panel: one row per eligible series, feature and month."""
    prepared = prepare(read_table(spark, data_dir, "observations"), MONTHLY)
    return explode_panel(prepared.series, MONTHLY.frequency).select(
        *LONG_FORMAT_COLUMNS
    )


def wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly panel to one row per series and month, with one column per feature."""
    series = checkpoint(read_series(spark, data_dir))
    labels = collect_distinct_labels(series.select(explode("features.feature")))
    column_map = column_names(
        dict.fromkeys([MONTHLY.target, *labels]), taken=["series_id", "period"]
    )
    return pivot_features(
        series, list(column_map), MONTHLY.frequency, list(column_map.values())
    )


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, gap-filled weekly series; ``position`` is the 1-based week within a series."""
    observations = read_table(spark, data_dir, "weekly_observations")
    panel = explode_panel(
        prepare_series(observations, WEEKLY, with_events=False), WEEKLY.frequency
    )
    position = (col("index") + 1).alias("position")
    return panel.select("series_id", "feature", "period", position, "value")


def series_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' date range and the reason it is kept for forecasting or dropped."""
    observations = read_table(spark, data_dir, "observations")
    n_months = col("n_periods").alias("n_months")
    return build_series(observations, MONTHLY).select(
        "series_id", "first_period", "last_period", n_months, "n_features", "verdict"
    )


def route_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' route (its set of methods) and its validation and test start months."""
    n_months = col("n_periods").alias("n_months")
    return features.with_routes(read_series(spark, data_dir), MONTHLY).select(
        "series_id", n_months, "last_period", "route", "validation_start", "test_start"
    )


def _read_event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "observations").filter(is_event(MONTHLY))
    return build_series(events, MONTHLY)


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' gap-filled launch calendar, including launches after its last actual."""
    return explode_calendar(
        _read_event_series(spark, data_dir), MONTHLY.frequency
    ).select(*LONG_FORMAT_COLUMNS)


def event_lead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the launch calendar with lead features for the next six months."""
    return features.build_event_lead_features(
        _read_event_series(spark, data_dir), MONTHLY
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with twelve monthly lags of each feature."""
    return features.build_lag_features(read_series(spark, data_dir), MONTHLY)


def horizon_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each modelled series' origins and horizons as train, validation, test or future."""
    return features.build_horizon_dataset(read_series(spark, data_dir), MONTHLY).select(
        "series_id", "origin", "horizon", "period", "string_index", "actual", "split"
    )


def supervised_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression dataset: feature lags and event leads per origin and horizon."""
    series = read_series(spark, data_dir, with_events=True)
    return features.supervised_dataset(series, MONTHLY).select(
        *("series_id", "origin", "horizon", "period", "actual", "split"),
        *("features", "lags", "events", "leads"),
    )
