"""Queries that apply individual forecasting methods and user-defined functions to all series."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col

from tallycast.config import ForecastConfig
from tallycast.functions.keys import NODE_COLUMNS
from tallycast.operators import grouped, methods, orders, pooled, saved_models
from tallycast.operators.grouped import SeriesContext
from tallycast.operators.intervals import with_intervals
from tallycast.operators.modelling import fit_models
from tallycast.operators.paths import to_rows
from tallycast.operators.series import prepare_series
from tallycast.plans.base_forecasts import repartition_for_fitting
from tallycast.plans.preparation import prepare
from tallycast.plans.resume import roll_run_forward
from tallycast.queries.defaults import (
    MONTHLY,
    RUN,
    WEEKLY,
    new_store,
    read_order_lines,
    read_preferred_paths,
    read_series,
)
from tallycast.session import checkpoint
from tallycast.sources.inputs import read_table

FORECAST_COLUMNS = ("series_id", "origin", "horizon", "period", "actual", "forecast")


def _run_backtest(
    spark: SparkSession,
    data_dir: str,
    method: methods.ForecastMethod,
    report: bool = False,
) -> DataFrame:
    series = read_series(spark, data_dir, with_events=method.uses_features)
    return methods.backtest_method(series, method, MONTHLY, report)


def rolling_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with its three-month rolling average, using every month as an origin."""
    return methods.forecast_rolling_average(
        read_series(spark, data_dir), MONTHLY
    ).select(*FORECAST_COLUMNS)


def weekly_backtest_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling average prediction intervals at every weekly origin, not just the latest."""
    observations = read_table(spark, data_dir, "weekly_observations")
    paths = methods.build_rolling_average_paths(
        prepare_series(observations, WEEKLY, False), WEEKLY
    )
    return with_intervals(paths, WEEKLY).select(
        "series_id", "period", "horizon", "coverage", "actual", "forecast", "width"
    )


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest seasonal ARIMA with automatic order selection, refitting at the last 25 origins."""
    return _run_backtest(spark, data_dir, methods.ARIMA).select(
        *FORECAST_COLUMNS, "model"
    )


def ets_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest automatic exponential smoothing (ETS), refitting at the last 25 origins."""
    return _run_backtest(spark, data_dir, methods.ETS).select(
        *FORECAST_COLUMNS, "model"
    )


def stl_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast long series with STL: seasonally adjust, extrapolate, then restore seasonality."""
    return _run_backtest(spark, data_dir, methods.STL, report=True).select(
        *FORECAST_COLUMNS
    )


def regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the longest series with a per-series regression on lags and upcoming launches."""
    return _run_backtest(spark, data_dir, methods.REGRESSION, report=True).select(
        *FORECAST_COLUMNS
    )


def stl_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series longer than two years into trend, yearly seasonality and remainder."""
    return methods.decompose_series(read_series(spark, data_dir), MONTHLY)


def pooled_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one regression pooled across all series, and return its forecasts.

    The training cutoff is one year before the latest month.
    """
    series = read_series(spark, data_dir)
    series = checkpoint(series.drop("features", "events"))
    (cutoff,) = series.agg(add_months(F.max("last_period"), -12)).first()
    model = new_store(spark).models.append(
        RUN.name, pooled.train(series, cutoff, MONTHLY)
    )
    return pooled.predict(model, series, cutoff, MONTHLY).select(*FORECAST_COLUMNS)


def _save_and_roll_forward(
    series: DataFrame,
    months: int,
    config: ForecastConfig,
    forecast_methods: tuple[methods.ForecastMethod, ...],
) -> DataFrame:
    """Fit and save models with each series' last ``months`` held out, then roll them forward."""
    store = new_store(series.sparkSession)
    train_series = repartition_for_fitting(
        saved_models.drop_last_periods(series, months, config), series.count()
    )
    store.models.append(RUN.name, fit_models(train_series, config, forecast_methods))
    return roll_run_forward(series, store, RUN, config, forecast_methods).forecasts


def forecast_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save ETS models fitted with a six-month holdout, then reload them and roll them forward."""
    series = read_series(spark, data_dir).filter(
        col("n_periods") > 2 * MONTHLY.frequency
    )
    no_backtest_config = replace(MONTHLY, backtest_origins=1, validation_window=0)
    forecasts = _save_and_roll_forward(
        checkpoint(series), 6, no_backtest_config, (methods.ETS,)
    )
    is_rolled_ets = (col("method") == methods.ETS.name) & (
        col("origin") > col("fitted_through")
    )
    return forecasts.filter(is_rolled_ets).select(*FORECAST_COLUMNS, "fitted_through")


def roll_saved_run_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a full run with a one-year holdout, then roll all methods forward without refitting."""
    series = prepare(read_table(spark, data_dir, "observations"), MONTHLY).series
    return _save_and_roll_forward(series, 12, MONTHLY, methods.METHODS).select(
        "series_id",
        "route",
        "method",
        "fitted_through",
        *FORECAST_COLUMNS[1:],
        "is_best",
    )


def order_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order revenue and a twelve-month outlook at every level, by fiscal quarter."""
    return orders.build_revenue_outlook(read_order_lines(spark, data_dir), MONTHLY)


def _check_length(series: SeriesContext) -> None:
    if len(series.values) <= MONTHLY.frequency:
        raise ValueError(f"needs more than a year, has {len(series.values)} months")


def _log_transform(series: SeriesContext) -> None:
    if series.values.min() <= 0:
        raise ValueError(f"cannot take the logarithm of {series.values.min()}")
    series.results["logs"] = np.log(series.values)


def _fit_growth(series: SeriesContext) -> None:
    months = np.arange(len(series.values)) - (len(series.values) - 1) / 2
    series.results["growth"] = np.exp(
        months @ series.results["logs"] / (months @ months)
    )
    series.results["n_launches"] = sum(
        (event_values > 0).sum() for event_values in series.calendar.values()
    )


def guarded_series_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' monthly growth factor and launch count, or the step that failed."""
    steps = {
        "CheckLength": _check_length,
        "TakeLogs": _log_transform,
        "FitGrowth": _fit_growth,
    }
    series = read_series(spark, data_dir, with_events=True)
    return grouped.apply_series_steps(series, steps, "growth double, n_launches int")


def _find_bias_streaks(group: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    period, error = group["period"], group["error"]
    sign = np.sign(error)
    starts = np.flatnonzero(np.append(True, sign[1:] != sign[:-1]))
    ends = np.append(starts[1:], len(error))
    return {
        "first_period": period[starts],
        "last_period": period[ends - 1],
        "n_periods": ends - starts,
        "total_error": np.add.reduceat(error, starts),
    }


def apply_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of positive, negative or zero forecast error per node and horizon.

    A long streak indicates bias that an average would hide. The streaks are computed by a plain
    Python function that returns a table for each group.
    """
    error = (col("forecast") - col("actual")).alias("error")
    errors = to_rows(read_preferred_paths(spark, data_dir)).select(
        *NODE_COLUMNS, "horizon", "period", error
    )
    return grouped.apply_per_group(
        errors.dropna(subset="error"),
        [*NODE_COLUMNS, "horizon"],
        _find_bias_streaks,
        "first_period date, last_period date, n_periods int, total_error double",
    )
