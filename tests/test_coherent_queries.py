"""Test the reconciliation queries on sample data against dense single-machine solutions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallycast.functions.keys import LEVELS
from tallycast.queries import hierarchy
from tests import brute_force
from tests.brute_force import NODE_KEY, SYSTEM_KEY, assert_close
from tests.comparison import run_sql, start_queries


@pytest.fixture(scope="module")
def result_of(spark, background, sample_dir):
    queries = (
        hierarchy.coherent_forecasts,
        hierarchy.finalize_forecasts,
        hierarchy.reconcile_all_levels,
        hierarchy.reconciliation_gain,
        hierarchy.fiscal_quarter_outlook,
        hierarchy.reconcile_crossed_levels,
        hierarchy.reconciliation_backtest,
        hierarchy.reconcile_nonnegative,
    )
    return start_queries(background, spark, sample_dir, queries)


@pytest.fixture(scope="module")
def preferred(sample_dir) -> pd.DataFrame:
    return run_sql("select_preferred_method", sample_dir).to_pandas()


@pytest.fixture(scope="module")
def base(preferred) -> pd.DataFrame:
    standard = preferred.dropna(subset="node_level")
    return brute_force.filter_complete_periods(brute_force.with_variances(standard))


@pytest.fixture(scope="module")
def coherent(base) -> pd.DataFrame:
    return brute_force.reconcile(base)


def expand_to_all_levels(bottom: pd.DataFrame) -> pd.DataFrame:
    return pd.concat(
        bottom.assign(
            node_level=level,
            **{name: "Total" for name in NODE_KEY if name not in level_dims},
        )
        for level, level_dims in enumerate(LEVELS)
    )


@pytest.fixture(scope="module")
def all_levels(base, coherent) -> pd.DataFrame:
    groups = expand_to_all_levels(coherent).groupby(
        [*NODE_KEY, "node_level", *SYSTEM_KEY], as_index=False
    )
    sums = groups.agg(n_members=("forecast", "size"), forecast=("forecast", "sum"))
    base_values = base[[*NODE_KEY, *SYSTEM_KEY, "actual"]].assign(
        base_forecast=base.forecast
    )
    return sums.merge(base_values, how="left")


def test_coherent_forecasts(result_of, coherent):
    result = result_of(hierarchy.coherent_forecasts)
    assert_close(result, coherent, ["actual", "forecast"])
    assert (coherent.forecast - coherent.base_forecast).abs().max() > 1000
    july = result[result.period == date(2020, 7, 1)]
    assert set(zip(july.numeric_index, july.fiscal_quarter)) == {(2020.5, "FY21-Q1")}


def test_finalize_forecasts(result_of, coherent):
    result = result_of(hierarchy.finalize_forecasts)
    for coverage in (0.8, 0.95):
        assert_close(
            result[result.coverage == coverage], coherent, ["actual", "forecast"]
        )
    brute_force.assert_intervals(result, NODE_KEY, pd.DateOffset(months=1))
    min_horizon = result.groupby("period").horizon.transform("min")
    eval_horizon = min_horizon.where(result.period >= date(2021, 7, 1), 1)
    assert (result.use_for_eval == (result.horizon == eval_horizon)).all()
    assert (result.string_index == result.period.map(lambda day: f"{day:%Y-%m}")).all()


def test_reconcile_all_levels(result_of, all_levels):
    result = result_of(hierarchy.reconcile_all_levels)
    columns = ["node_level", "n_members", "forecast", "base_forecast", "actual"]
    assert_close(result, all_levels, columns)
    full_label = result["product"] + "_" + result.line + "_" + result.region
    labels = [
        "Total_Total",
        result["product"] + "_All",
        "All_" + result.line,
        full_label,
        full_label,
    ]
    assert (result.label == np.choose(result.node_level, labels)).all()


def test_reconciliation_gain(result_of, all_levels):
    scored = all_levels.dropna(subset=["actual", "base_forecast"])
    expected = (
        scored.assign(
            node=scored.groupby(NODE_KEY).ngroup(),
            before=(scored.base_forecast - scored.actual).abs(),
            after=(scored.forecast - scored.actual).abs(),
        )
        .groupby(["node_level", "horizon"], as_index=False)
        .agg(
            n_rows=("node", "size"),
            n_nodes=("node", "nunique"),
            base_mae=("before", "mean"),
            reconciled_mae=("after", "mean"),
        )
        .eval("mae_ratio = reconciled_mae / base_mae")
    )
    result = result_of(hierarchy.reconciliation_gain)
    assert_close(result, expected, expected.columns[2:], ["node_level", "horizon"])


def test_fiscal_quarter_outlook(result_of, coherent):
    min_horizon_rows = coherent.sort_values("horizon").drop_duplicates(
        [*NODE_KEY, "period"]
    )
    months = min_horizon_rows.assign(
        quarter_start=pd.to_datetime(min_horizon_rows.period)
        .dt.to_period("Q")
        .dt.start_time.dt.date,
        amount=min_horizon_rows.actual.fillna(min_horizon_rows.forecast),
        forecast_amount=min_horizon_rows.forecast.where(
            min_horizon_rows.actual.isna(), 0.0
        ),
    )
    keys = [*NODE_KEY, "node_level", "quarter_start"]
    quarters = (
        expand_to_all_levels(months)
        .groupby(keys, as_index=False)
        .agg(
            amount=("amount", "sum"),
            forecast_amount=("forecast_amount", "sum"),
            n_months=("period", "nunique"),
        )
    )
    prior_year = quarters[keys].assign(
        quarter_start=quarters.quarter_start.map(
            lambda day: day.replace(year=day.year + 1)
        ),
        prior_year_amount=quarters.amount,
    )
    expected = quarters.merge(prior_year, how="left")
    result = result_of(hierarchy.fiscal_quarter_outlook)
    assert_close(result, expected, expected.columns[len(keys) :], keys)


def test_reconcile_crossed_levels(result_of, preferred):
    labelled = preferred.dropna(subset=NODE_KEY)
    assert labelled.node_level.isna().any()
    crossed = brute_force.filter_complete_periods(brute_force.with_variances(labelled))
    result = result_of(hierarchy.reconcile_crossed_levels)
    assert_close(result, brute_force.reconcile(crossed), ["base_forecast", "forecast"])


def test_reconciliation_backtest(result_of, preferred):
    weighted = brute_force.with_past_variances(preferred.dropna(subset="node_level"))
    expected = brute_force.reconcile(brute_force.filter_complete_periods(weighted))
    result = result_of(hierarchy.reconciliation_backtest)
    assert_close(result, expected, ["actual", "forecast"])


def test_nonnegative_forecasts_satisfy_kkt_conditions(result_of, base, coherent):
    result = result_of(hierarchy.reconcile_nonnegative)
    assert_close(result, coherent, ["base_forecast"])
    assert coherent.forecast.min() < 0 and result.forecast.min() == 0

    solution = result[[*NODE_KEY, *SYSTEM_KEY]].assign(value=result.forecast)
    for _, nodes in base.merge(solution, how="left").groupby(SYSTEM_KEY):
        summing_matrix, is_bottom = brute_force.build_summing_matrix(nodes)
        values = nodes.value.to_numpy()[is_bottom]
        variance = nodes.variance.to_numpy()
        gradient = summing_matrix.T @ (
            (summing_matrix @ values - nodes.forecast.to_numpy()) / variance
        )
        scaled_gradient = gradient * np.sqrt(variance[is_bottom])
        assert np.abs(scaled_gradient[values > 0]).max() < 1e-5
        assert scaled_gradient.min() > -1e-5
