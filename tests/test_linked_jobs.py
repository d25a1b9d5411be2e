"""Tests for downstream jobs: backfills, corrections, retries, saved models and other frequencies."""

import logging
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallycast import ForecastConfig
from tallycast.operators.methods import METHODS, ForecastMethod, backtest_method
from tallycast.operators.outcomes import (
    count_series_by_stage,
    get_run_status,
    summarise_failures,
)
from tallycast.operators.series import build_series
from tallycast.plans.base_forecasts import ForecastJob
from tallycast.plans.resume import build_attempt_log, roll_run_forward
from tallycast.plans.runs import RunStore
from tallycast.queries import forecasting, preparation, runs
from tallycast.queries.defaults import RUN, WEEKLY
from tallycast.sources.inputs import read_table
from tests.brute_force import assert_close
from tests.builders import (
    CONFIG,
    LOADED_AT,
    month,
    make_observations_df,
    make_observation_rows,
    make_seasonal_sales,
    make_series_df,
    write_tables,
)
from tests.comparison import run_sql, start_queries, to_sorted_tuples

QUERIES = (
    runs.backfill_forecast_runs,
    runs.retry_failed_series,
    runs.forecast_panel,
    runs.quarterly_forecast_run,
    runs.reconcile_months_with_quarters,
    forecasting.roll_saved_run_forward,
)


@pytest.fixture(scope="module")
def result_of(spark, background, sample_dir):
    return start_queries(background, spark, sample_dir, QUERIES)


def test_retries_only_series_that_failed_validation(sample_dir, result_of):
    min_values = (
        run_sql("panel_targets", sample_dir)
        .to_pandas()
        .groupby("series_id")
        .value.min()
    )
    n_rows = result_of(runs.forecast_panel).groupby("series_id").size()
    expected = {(i, 1, "CheckTarget", 0) for i in min_values.index[min_values < 0]}
    expected |= {
        (i, 1 + (min_values[i] < 0), None, n_rows[i]) for i in min_values.index
    }
    attempts = result_of(runs.retry_failed_series)
    result = set(
        zip(attempts.series_id, attempts.attempt, attempts.step, attempts.n_rows)
    )
    assert result == expected
    assert (attempts.failed == attempts.message.notna()).all() and attempts.failed.any()


def test_temporal_reconciliation_matches_weighted_least_squares(result_of):
    def with_base_and_mse(df: pd.DataFrame, prefix: str) -> pd.DataFrame:
        df = df[df.coverage == 0.8]
        squared_errors = ((df.actual - df.forecast) ** 2).groupby(
            [df.series_id, df.horizon]
        )
        mse = squared_errors.transform("mean")
        return df.assign(**{f"{prefix}_base": df.forecast, f"{prefix}_mse": mse})

    panel = result_of(runs.forecast_panel)
    is_ensemble = panel.method == "ensembleCombo"
    has_ensemble = is_ensemble.groupby(panel.series_id).transform("any")
    months = with_base_and_mse(
        panel[is_ensemble | (~has_ensemble & (panel.is_best == 1))], "month"
    )
    quarters = with_base_and_mse(
        result_of(runs.quarterly_forecast_run), "quarter"
    ).query("horizon <= 4")
    quarters = quarters.sort_values("period").groupby(["series_id", "horizon"]).tail(1)

    result = result_of(runs.reconcile_months_with_quarters)
    keys = ["series_id", "horizon", "period"]
    assert_close(result, months.merge(result[keys]), ["month_base", "month_mse"], keys)
    quarter_starts = result[result.horizon % 3 == 1].assign(
        horizon=lambda df: df.horizon // 3 + 1
    )
    assert_close(quarter_starts, quarters, ["quarter_base", "quarter_mse"], keys)
    for _, group in result.groupby(["series_id", (result.horizon - 1) // 3]):
        variances = np.append(group.month_mse, group.quarter_mse.iloc[0])
        scale = np.where((variances > 0).all(), variances, [1, 1, 1, 3]) ** -0.5
        target = np.append(group.month_base, group.quarter_base.iloc[0]) * scale
        expected = np.linalg.lstsq(
            np.vstack([np.eye(3), np.ones(3)]) * scale[:, None], target
        )[0]
        np.testing.assert_allclose(group.forecast, expected, atol=1e-4)
        np.testing.assert_allclose(group.quarter_forecast, expected.sum(), atol=1e-4)


def test_rolled_forward_methods_beat_naive_baseline(sample_dir, result_of):
    result = result_of(forecasting.roll_saved_run_forward)
    assert (result.groupby(["series_id", "method"]).size() == 13 * 12).all()
    averages = run_sql("rolling_average_forecast", sample_dir).to_pandas()
    avg_forecasts = result.query("route == 'avg'")
    keys = ["series_id", "origin", "horizon", "period"]
    assert_close(
        avg_forecasts, averages.merge(avg_forecasts[keys]), ["actual", "forecast"], keys
    )

    targets = (
        run_sql("panel_targets", sample_dir)
        .to_pandas()
        .rename(columns={"period": "origin"})
    )
    ml_forecasts = result.query("route == 'ml'").merge(
        targets[["series_id", "origin", "value"]]
    )
    errors = ml_forecasts[["forecast", "value"]].sub(ml_forecasts.actual, axis=0).abs()
    error_sums = errors.groupby([ml_forecasts.method, ml_forecasts.series_id]).sum()
    ratios = (error_sums.forecast / error_sums.value).groupby("method").median()
    assert len(ratios) == 5 and ratios.max() < 0.9
    members = ml_forecasts.pivot(index=keys, columns="method", values="forecast")
    assert (
        members.pop("ensembleCombo")
        .between(members.min(axis=1), members.max(axis=1))
        .all()
    )


def test_wide_panel_contains_all_features(spark, sample_dir):
    wide_df = preparation.wide_panel(spark, sample_dir)
    labels = {
        field.name: field.metadata["label"]
        for field in wide_df.schema
        if field.metadata
    }
    long_df = (
        wide_df.toPandas()
        .rename(columns=labels)
        .melt(["series_id", "period"], var_name="feature")
    )
    panel = run_sql("prepare_panel", sample_dir).to_pandas()
    assert_close(
        long_df.dropna(), panel, ["value"], ["series_id", "period", "feature"], atol=0
    )
    assert labels["sell_thru"] == "Sell-Thru"


def test_corrections_propagate_to_screening_and_forecasts(spark, tmp_path):
    observations = [
        *make_observation_rows("raised", [3.0, 3.0, 3.0]),
        *make_observation_rows("revived", [0.0, 0.0, 0.0]),
        *make_observation_rows("agreed", [9.0, 9.0, 9.0]),
        *make_observation_rows("agreed", [5.0], "Covid", start=73),
    ]
    corrections = [
        (1, "Sell-Thru", month(2), 9.0, LOADED_AT),
        (2, "Covid", month(73), 1.0, LOADED_AT),
    ]
    data_dir = write_tables(
        tmp_path, observations=observations, value_corrections=corrections
    )
    result = runs.corrected_forecast_run(spark, data_dir).where("horizon = 1")
    assert to_sorted_tuples(
        result, "series_id", "period", "n_corrected", "forecast", "old_forecast"
    ) == [
        ("agreed", month(3), 0, 9, 9),
        ("raised", month(3), 1, 5, 3),
        ("revived", month(3), 1, 3, None),
    ]


def test_interrupted_fitting_preserves_saved_batches(spark, tmp_path, monkeypatch):
    def reject_one_series(series):
        assert series.series_id != "s3"

    observations = make_observations_df(spark, {f"s{i}": [1.0, 2.0] for i in range(8)})
    store = RunStore(spark, str(tmp_path))
    job = ForecastJob(store, RUN, CONFIG, series_per_wave=4)
    original_append = store.models.append

    def fail_after_first_append(part, df):
        if store.models.parts():
            raise ConnectionError("the cluster went away")
        return original_append(part, df)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(store.models, "append", fail_after_first_append)
        replace(job, checks={"Refuse": reject_one_series}).from_observations(
            observations
        )
    assert to_sorted_tuples(store.read_runs()) == [
        (20210815000000, RUN.start_time, None)
    ]
    assert 0 < store.read_outcomes().count() < 8

    replace(
        job, checks={"Refuse": reject_one_series}, series_per_wave=None
    ).from_observations(observations)
    outcomes = store.read_outcomes()
    summary = summarise_failures(outcomes)
    assert to_sorted_tuples(summary, "step", "n_failed", "n_attempted") == [
        ("Refuse", 1, 8)
    ]
    stages = count_series_by_stage(
        build_series(observations, CONFIG), get_run_status(outcomes, RUN.run_id)
    )
    assert (
        dict(to_sorted_tuples(stages)).items()
        >= {"succeeded": 7, "failed": 1, "pending": 0}.items()
    )

    result = job.from_observations(observations)
    assert to_sorted_tuples(result.groupBy("series_id").count()) == [
        (f"s{i}", 48) for i in range(8)
    ]
    assert store.read_outcomes().where("NOT failed").count() == 8
    assert store.read_runs().first().end_time > RUN.start_time


def test_counts_fallback_forecasts_and_unusable_saved_models(spark, tmp_path, caplog):
    def unstable_kernel(backtest):
        if backtest.values.min() < 0:
            raise ValueError("negative sales")
        for n_observed, rows in backtest.origins():
            overflows = (backtest.lengths[rows] == 20) & (n_observed > 18)
            forecasts = np.where(overflows, np.inf, 1.0)[:, None].repeat(
                backtest.horizons, axis=1
            )
            backtest.record(rows, n_observed, forecasts, "one", {"one": forecasts})

    method = ForecastMethod("shaky", unstable_kernel, ("tsnostl",), "FitModel")
    targets = {
        "broken": [-1.0] * 14,
        "overflows": [2.0] * 20,
        "sound": make_seasonal_sales(80, seed=1),
    }
    series = make_series_df(spark, targets)
    with caplog.at_level(logging.WARNING):
        backtest_method(series, method, CONFIG, report=True)
    assert "1 failed and 1 overflowed series" in caplog.text

    store = RunStore(spark, str(tmp_path))
    methods = [*METHODS, method]
    base_df = ForecastJob(store, RUN, CONFIG, methods).from_series(series)
    counts = to_sorted_tuples(build_attempt_log(store, RUN), "series_id", "n_stand_ins")
    assert counts == [("broken", 0), ("overflows", 2 * 12 * 2), ("sound", 0)]

    with caplog.at_level(logging.WARNING):
        result = roll_run_forward(series, store, RUN, CONFIG, methods)
    assert "2 of 3 saved series" in caplog.text
    assert to_sorted_tuples(result.skipped) == [
        ("broken", "shaky: ValueError: negative sales"),
        ("overflows", "the saved model cannot be used: KeyError: 'shaky'"),
    ]
    latest_df = base_df.where(
        "series_id = 'sound' AND period = add_months(last_period, horizon)"
    )
    keys = ["method", "is_best", "horizon", "period"]
    assert_close(
        result.forecasts.toPandas(),
        latest_df.where("coverage = 0.8").toPandas(),
        keys=keys,
    )


def test_validation_window_must_fit_within_backtest():
    assert ForecastConfig(frequency=52, validation_window=52, backtest_origins=105)
    for settings in (
        {"frequency": 52, "validation_window": 52},
        {"backtest_origins": 24},
    ):
        with pytest.raises(ValueError, match="validation_window"):
            ForecastConfig(**settings)
