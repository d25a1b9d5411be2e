"""End-to-end job tests: persisted output, failure handling and restarts."""

import json
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tallycast.operators.methods import ETS, ForecastMethod
from tallycast.operators.modelling import describe_models
from tallycast.operators.series import prepare_series
from tallycast.plans.base_forecasts import run_base_forecasts
from tallycast.plans.resume import resume_run
from tallycast.plans.runs import Run, RunStore
from tallycast.queries import runs
from tallycast.queries.defaults import RUN
from tallycast.sources.inputs import SCHEMAS, read_table
from tests import brute_force
from tests.brute_force import NODE_KEY, assert_close
from tests.builders import CONFIG, make_df, make_observations_df, make_seasonal_sales
from tests.comparison import run_sql, start_queries, to_sorted_tuples

ROUTE_METHODS = {
    "avg": ["rollingAverage"],
    "tsnostl": ["arima", "ets"],
    "tsall": ["arima", "ets", "stl"],
    "ml": ["arima", "ets", "stl", "regression", "ensembleCombo"],
}
POINT_KEY = ["series_id", "period", "horizon"]
MONTH = pd.DateOffset(months=1)
WEEKLY_QUERIES = (runs.weekly_forecast_run, runs.weekly_forecast_cycle)
QUARTERLY_QUERIES = (runs.quarterly_forecast_run, runs.quarterly_forecast_cycle)


def expected_series_methods(data_dir: str) -> pd.DataFrame:
    routes = run_sql("route_series", data_dir).to_pandas()
    return routes.assign(method=routes.route.map(ROUTE_METHODS)).explode("method")


def test_lists_saved_models_with_fitted_params(spark, dirty_dir):
    result = runs.model_artifact_store(spark, dirty_dir).toPandas()
    assert_close(
        result, expected_series_methods(dirty_dir), [], ["series_id", "method", "route"]
    )
    assert not result.failed.any()
    assert set(result.run_name) == {"2021-08-15_000000"}
    assert all(
        model["form"] and model["params"] for model in map(json.loads, result.params)
    )


@pytest.fixture(scope="module")
def result_of(spark, background, sample_dir):
    return start_queries(
        background, spark, sample_dir, WEEKLY_QUERIES + QUARTERLY_QUERIES
    )


def weekly_targets(data_dir: str) -> pd.DataFrame:
    return run_sql("weekly_panel", data_dir).to_pandas().query("feature == 'Sell-Thru'")


def quarterly_targets(data_dir: str) -> pd.DataFrame:
    months = run_sql("panel_targets", data_dir).to_pandas()
    months["period"] = (
        pd.to_datetime(months.period).dt.to_period("Q").dt.start_time.dt.date
    )
    quarters = months.groupby(["series_id", "period"], as_index=False).value
    return quarters.sum(min_count=3).dropna()


@pytest.mark.parametrize(
    ("query", "cycle_query", "read_targets", "year", "step", "long_from"),
    [
        (*WEEKLY_QUERIES, weekly_targets, 52, pd.DateOffset(weeks=1), 105),
        (*QUARTERLY_QUERIES, quarterly_targets, 4, pd.DateOffset(months=3), 24),
    ],
    ids=["weekly", "quarterly"],
)
def test_weekly_and_quarterly_runs_match_reference(
    result_of, sample_dir, query, cycle_query, read_targets, year, step, long_from
):
    targets = read_targets(sample_dir).sort_values("period")[
        ["series_id", "period", "value"]
    ]
    n = targets.groupby("series_id").value.transform("size")
    route = np.select(
        [n <= year, n <= 2 * year, n < 6 * year], ["avg", "tsnostl", "tsall"], "ml"
    )
    mean = targets.groupby("series_id").value.transform(
        lambda values: values.rolling(3, 1).mean()
    )
    origins = (
        targets.assign(n=n, route=route, forecast=mean).groupby("series_id").tail(25)
    )
    expected = pd.concat(
        origins.assign(
            horizon=h, period=(pd.to_datetime(origins.period) + h * step).dt.date
        )
        for h in range(1, 13)
    ).merge(targets.rename(columns={"value": "actual"}), how="left")

    result = result_of(query)
    points = result[result.coverage == 0.8]
    assert_close(points, expected, ["actual"], [*POINT_KEY, "route"])
    assert_close(
        points.query("route == 'avg'"), expected.query("route == 'avg'"), keys=POINT_KEY
    )
    assert (result.groupby("series_id").method.nunique() == 1).all()
    assert result[result.route == "tsall"].method.nunique() == 3
    assert ((result.route == "ml") == (result.method == "ensembleCombo")).all()
    brute_force.assert_intervals(result, ["series_id"], step)

    eval_df = points.merge(expected.loc[expected.n >= long_from, [*POINT_KEY, "value"]])
    errors = eval_df[["forecast", "value"]].sub(eval_df.actual, axis=0).abs()
    error_sums = errors.groupby(eval_df.series_id).sum()
    assert (error_sums.forecast / error_sums.value).median() < (
        0.9 if year == 4 else 1.1
    )

    nodes = (
        run_sql("hierarchy_nodes", sample_dir).to_pandas().dropna(subset="node_level")
    )
    coherent = brute_force.reconcile(brute_force.with_variances(points.merge(nodes)))
    published = result_of(cycle_query)
    assert_close(
        published[published.coverage == 0.8],
        coherent,
        ["actual", "forecast"],
        atol=1e-3,
    )
    brute_force.assert_intervals(published, NODE_KEY, step)


@pytest.fixture
def picky_methods() -> list[ForecastMethod]:
    """Return ETS and a second method that raises for any batch containing a negative value."""

    def fail_on_negative(backtest):
        if backtest.values.min() < 0:
            raise ValueError("negative sales")
        ETS.kernel(backtest)

    return [ETS, ForecastMethod("picky", fail_on_negative, ETS.routes, "FitModel")]


@pytest.fixture
def observations(spark):
    valid_sales = {
        name: make_seasonal_sales(n, seed=n)
        for name, n in {"a": 5, "b": 30, "c": 31}.items()
    }
    return make_observations_df(
        spark, valid_sales | {"bad": -make_seasonal_sales(80, seed=1)}
    )


def test_series_failure_is_isolated_and_recorded(
    spark, tmp_path, observations, picky_methods
):
    store = RunStore(spark, str(tmp_path))
    base_df = run_base_forecasts(observations, store, RUN, CONFIG, picky_methods)
    assert to_sorted_tuples(base_df.select("series_id").distinct()) == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert to_sorted_tuples(store.failures.read().drop("init_time")) == [
        ("bad", "ml", "FitModel", "picky: ValueError: negative sales")
    ]
    models = describe_models(store.models.read()).where("series_id = 'bad'")
    failed_by_method = dict(to_sorted_tuples(models, "method", "failed"))
    assert failed_by_method == {"ets": False, "picky": True, "ensembleCombo": True}

    invalid_df = observations.where("series_id = 'bad'")
    next_run = Run(datetime(2021, 9, 15, 8, 30, 5))
    assert run_base_forecasts(
        invalid_df, store, next_run, CONFIG, picky_methods
    ).isEmpty()
    assert (
        store.models.parts()
        == store.failures.parts()
        == [RUN.name, "2021-09-15_083005"]
    )
    assert store.base_forecasts.parts() == [RUN.name]


def test_restarts_do_not_drop_or_duplicate_rows(
    spark, tmp_path, monkeypatch, observations, picky_methods
):
    def make_attempt(series_id: str, run_id: int, minute: int, failed: bool) -> tuple:
        return (
            series_id,
            run_id,
            datetime(2021, 8, 15, 0, minute),
            failed,
            "ml",
            None,
            None,
            None,
        )

    attempts = [
        make_attempt("b", 1, 1, True),
        make_attempt("b", 1, 2, False),
        make_attempt("c", 2, 3, False),
    ]
    outcomes = make_df(spark, "series_outcomes", attempts)
    store = RunStore(spark, str(tmp_path))
    run = replace(RUN, run_id=1)
    resume_args = (prepare_series(observations, CONFIG), outcomes, store, run, CONFIG)

    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(store.base_forecasts, "append", raise_connection_error)
        resume_run(*resume_args, picky_methods)
    resume_run(*resume_args, [ETS])
    result = resume_run(*resume_args, [ETS])

    counts = to_sorted_tuples(result.groupBy("series_id").count())
    assert counts == [("a", 5 * 24), ("bad", 2 * 25 * 24), ("c", 2 * 25 * 24)]
    stored_df = store.outcomes.read(schema=SCHEMAS["series_outcomes"])
    assert to_sorted_tuples(
        stored_df.selectExpr("series_id", "run_id", "failed", "array_size(forecasts)")
    ) == [
        ("a", 1, False, 24),
        ("bad", 1, False, 48),
        ("bad", 1, True, None),
        ("c", 1, False, 48),
    ]
