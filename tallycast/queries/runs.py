"""Queries for end-to-end forecast runs and their outputs and logs."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallycast.config import ForecastConfig
from tallycast.functions.keys import ALL_TOTALS_HIERARCHY, NODE_COLUMNS
from tallycast.operators import modelling, outcomes
from tallycast.operators.grouped import SeriesContext
from tallycast.operators.observations import count_corrected_cells
from tallycast.operators.reconciliation.temporal import reconcile_with_quarters
from tallycast.operators.series import (
    build_series,
    filter_eligible_series,
    prepare_series,
)
from tallycast.plans import outcomes as outcome_jobs
from tallycast.plans.base_forecasts import (
    ForecastJob,
    run_base_forecasts,
    fit_and_save_models,
    repartition_for_fitting,
)
from tallycast.plans.coherent import PUBLISHED_COLUMNS
from tallycast.plans.cycle import backfill, run_cycle
from tallycast.plans.preparation import prepare
from tallycast.plans.resume import build_attempt_log, resume_run
from tallycast.plans.runs import Run
from tallycast.queries.defaults import (
    AS_OF,
    MONTHLY,
    QUARTERLY,
    RUN,
    WEEKLY,
    new_store,
    read_series,
)
from tallycast.session import checkpoint, new_work_folder
from tallycast.sources.inputs import read_table
from tallycast.sources.jdbc import Database


def _run_forecast_cycle(observations: DataFrame, config: ForecastConfig) -> DataFrame:
    store = new_store(observations.sparkSession)
    return run_cycle(observations, store, RUN, AS_OF, config).select(*PUBLISHED_COLUMNS)


def forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly pipeline, from raw observations to published coherent forecasts.

    Also writes the models, failures, base forecasts and final result to the store.
    """
    return _run_forecast_cycle(read_table(spark, data_dir, "observations"), MONTHLY)


def weekly_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekly pipeline and return coherent forecasts for the next twelve weeks."""
    return _run_forecast_cycle(
        read_table(spark, data_dir, "weekly_observations"), WEEKLY
    )


def weekly_history_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on multi-year weekly data, enough for the regression and ensemble."""
    return _run_forecast_cycle(read_table(spark, data_dir, "weekly_history"), WEEKLY)


def weekly_crossed_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the weekly history, reconciling all totals.

    This includes each line's total across products.
    """
    config = replace(WEEKLY, hierarchy=ALL_TOTALS_HIERARCHY)
    return _run_forecast_cycle(read_table(spark, data_dir, "weekly_history"), config)


def quarterly_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on quarterly totals and return three years of coherent forecasts."""
    return _run_forecast_cycle(read_table(spark, data_dir, "observations"), QUARTERLY)


def backfill_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the May and August 2021 monthly runs into one store, using point-in-time data."""
    observations = read_table(spark, data_dir, "observations")
    published = backfill(
        observations, new_store(spark), [date(2021, 5, 15), AS_OF], MONTHLY
    )
    return published.select("as_of", *PUBLISHED_COLUMNS)


def forecast_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtests, forecasts and intervals for each series and each method in its route."""
    observations = read_table(spark, data_dir, "observations")
    return run_base_forecasts(observations, new_store(spark), RUN, MONTHLY).select(
        *(
            "series_id",
            *NODE_COLUMNS,
            "period",
            "horizon",
            "method",
            "coverage",
            "actual",
            "forecast",
        ),
        *("is_best", "width", "lower_bound", "upper_bound"),
    )


def _select_latest_point_forecasts(base_forecasts: DataFrame) -> DataFrame:
    """Select the base point forecasts whose origin is their series' last month."""
    is_latest_origin = col("period") == MONTHLY.frequency.shift(
        "last_period", col("horizon")
    )
    return base_forecasts.filter(
        is_latest_origin & (col("coverage") == MONTHLY.coverages[0])
    )


def corrected_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts from planner-corrected values with forecasts from the reported values.

    Only series changed by a correction are refitted.
    """
    observations = read_table(spark, data_dir, "observations")
    corrections = read_table(spark, data_dir, "value_corrections")
    base_forecasts = ForecastJob(new_store(spark), RUN, MONTHLY).from_observations(
        observations, corrections
    )

    changed = checkpoint(count_corrected_cells(observations, corrections, MONTHLY))
    as_reported = prepare_series(observations, MONTHLY).join(
        changed, "series_id", "left_semi"
    )
    refitted = modelling.fit_models(
        repartition_for_fitting(as_reported, changed.count()), MONTHLY
    )
    join_keys = ["series_id", "method", "horizon"]
    reported_forecasts = modelling.latest_forecasts(checkpoint(refitted), MONTHLY)
    reported_forecasts = reported_forecasts.select(
        *join_keys, col("forecast").alias("reported")
    )
    old_forecast = when(col("n_corrected") == 0, col("forecast")).otherwise(
        col("reported")
    )
    return (
        _select_latest_point_forecasts(base_forecasts)
        .join(changed, "series_id", "left")
        .fillna({"n_corrected": 0})
        .join(reported_forecasts, join_keys, "left")
        .select(
            *join_keys,
            "period",
            "n_corrected",
            "forecast",
            old_forecast.alias("old_forecast"),
        )
    )


def reconcile_months_with_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series monthly and quarterly, then reconcile so months sum to quarters."""
    prepared = prepare(read_table(spark, data_dir, "observations"), MONTHLY)
    series = repartition_for_fitting(prepared.series, prepared.counts["kept"])

    def build_preferred_paths(config: ForecastConfig) -> DataFrame:
        models = modelling.fit_models(
            filter_eligible_series(series, config), config
        ).drop("models")
        return modelling.extract_backtest_paths(
            checkpoint(modelling.select_preferred_backtests(models)), config
        )

    return reconcile_with_quarters(
        build_preferred_paths(MONTHLY), build_preferred_paths(QUARTERLY)
    )


def _run_preferred_forecasts(
    observations: DataFrame, config: ForecastConfig
) -> DataFrame:
    store = new_store(observations.sparkSession)
    return run_base_forecasts(
        observations, store, RUN, config, preferred_only=True
    ).select(
        *("series_id", "route", "method", "period", "horizon", "coverage"),
        *("actual", "forecast", "width"),
    )


def weekly_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the base forecast job on weekly observations, keeping each series' preferred method."""
    return _run_preferred_forecasts(
        read_table(spark, data_dir, "weekly_observations"), WEEKLY
    )


def quarterly_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the base forecast job on quarterly totals, keeping each series' preferred method."""
    return _run_preferred_forecasts(
        read_table(spark, data_dir, "observations"), QUARTERLY
    )


def model_artifact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each series' models, then list the artifacts read back from the store."""
    observations = read_table(spark, data_dir, "observations")
    models = fit_and_save_models(observations, new_store(spark), RUN, MONTHLY)
    return modelling.describe_models(models).select(
        *("series_id", "method", "route"),
        lit(RUN.name).alias("run_name"),
        *("artifact_name", "failed", "params"),
    )


def resume_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the latest run and return the latest-origin point forecasts of the added series."""
    run = Run.newest(read_table(spark, data_dir, "forecast_runs")) or RUN
    attempts = read_table(spark, data_dir, "series_outcomes")
    series = read_series(spark, data_dir, with_events=True)
    new_forecasts = resume_run(series, attempts, new_store(spark), run, MONTHLY)

    reason = when(col("failed"), "failed").otherwise("not_started").alias("reason")
    return (
        _select_latest_point_forecasts(new_forecasts)
        .join(outcomes.get_run_status(attempts, run.run_id), "series_id", "left")
        .select(
            "run_id", "series_id", reason, "method", "horizon", "period", "forecast"
        )
    )


def _check_non_negative_target(series: SeriesContext) -> None:
    if series.values.min() < 0:
        raise ValueError(f"the target falls to {series.values.min()}")


def retry_failed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with a non-negative revenue check, resume without it, and return the attempt log."""
    prepared = prepare(read_table(spark, data_dir, "observations"), MONTHLY)
    store = new_store(spark)
    strict_job = ForecastJob(
        store, RUN, MONTHLY, checks={"CheckTarget": _check_non_negative_target}
    )
    strict_job.from_series(prepared.series, prepared.counts["kept"])

    latest_run = Run.newest(store.read_runs())
    resume_run(prepared.series, store.read_outcomes(), store, latest_run, MONTHLY)
    return build_attempt_log(store, latest_run)


def publish_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the workers' nested results into the base forecast table, with run timestamps."""
    published = outcome_jobs.publish_forecasts(
        read_table(spark, data_dir, "series_outcomes"),
        read_table(spark, data_dir, "forecast_runs"),
        new_work_folder(spark, "base_forecasts"),
    )
    return published.select(*outcome_jobs.BASE_COLUMNS)


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the workers' forecasts to a new database table and read the point forecasts back.

    Uses the database from the session config, falling back to an embedded one in local mode.
    """
    database = Database.from_session(spark) or Database.embedded(spark)
    table = f"base_forecasts_{uuid.uuid4().hex[:12]}"
    forecasts = outcomes.flatten_forecasts(
        read_table(spark, data_dir, "series_outcomes"),
        read_table(spark, data_dir, "forecast_runs"),
    )
    outcome_jobs.export_forecasts(forecasts, database, table)
    return outcome_jobs.import_point_forecasts(spark, database, table)


def failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every failed attempt, with the time at which its series next succeeded."""
    attempts = read_table(spark, data_dir, "series_outcomes")
    return outcome_jobs.log_failures(attempts, new_work_folder(spark, "failures"))


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise series failures and their causes by run, route and step."""
    return outcomes.summarise_failures(read_table(spark, data_dir, "series_outcomes"))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series at each stage of the latest run, from input to success or failure."""
    latest_run = outcomes.get_latest_run(read_table(spark, data_dir, "forecast_runs"))
    attempts = read_table(spark, data_dir, "series_outcomes")
    status = outcomes.get_run_status(
        attempts, latest_run.run_id if latest_run else None
    )
    series = build_series(read_table(spark, data_dir, "observations"), MONTHLY)
    return outcomes.count_series_by_stage(series, status)
