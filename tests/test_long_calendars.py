"""Tests that long weekly histories avoid redundant computation and use cores evenly."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallycast.models import regression, stl
from tallycast.plans import base_forecasts
from tallycast.queries.defaults import WEEKLY
from tests.builders import month, make_seasonal_sales
from tests.test_kernels import forecasts
from tests.test_reconciliation import T, make_ragged_hierarchy


def make_staggered_products() -> pd.DataFrame:
    """Build four products whose bottom-level series span three months each, with full-year totals."""
    base = make_ragged_hierarchy(0, (4, 2, 3), n_periods=12)
    base = base[(base.horizon == 1) & ((base["product"] != T) | (base.line == T))]
    active_product = base.period.map({month(t): f"product_{t // 3}" for t in range(12)})
    return base[
        (base["product"] == active_product) | (base.line == T) | (base.region == T)
    ]


def test_stl_forecast_smooths_only_endpoints_of_final_trend(monkeypatch):
    smooth, calls = stl._Loess.__call__, []
    monkeypatch.setattr(
        stl._Loess, "__call__", lambda *args: calls.append(1) or smooth(*args)
    )
    forecasts(stl, make_seasonal_sales(390, seed=0, season=52), WEEKLY)
    assert len(calls) == WEEKLY.backtest_origins * (2 * stl.N_PASSES - 1)


@pytest.mark.parametrize(
    ("n", "season"), [(8, 4), (47, 4), (48, 4), (157, 12), (395, 52)]
)
def test_stl_decomposition_matches_reference_implementation(n, season):
    values = np.column_stack(
        [make_seasonal_sales(n, seed, season=season) for seed in range(3)]
    )
    shifted = values - values[0]
    cycle = np.empty((n + 2 * season, 3))
    trend = np.outer(
        np.arange(n), (shifted[season:] - shifted[:-season]).mean(axis=0) / season
    )
    for _ in range(stl.N_PASSES):
        for position in range(season):
            subseries = (shifted - trend)[position::season]
            smooth = stl._Loess(
                len(subseries), stl.SEASONAL_SPAN_YEARS, linear=False, extend=1
            )
            cycle[position::season] = smooth(subseries)
        means = (
            pd.DataFrame(cycle)
            .rolling(season)
            .mean()
            .rolling(season)
            .mean()
            .rolling(3)
            .mean()
        )
        low_pass = stl._Loess(n, season | 1, linear=True)(means.dropna().to_numpy())
        seasonal = cycle[season:-season] - low_pass
        trend = stl._Loess(n, {4: 7, 12: 21, 52: 91}[season], linear=True)(
            shifted - seasonal
        )
    expected = trend + values[0], seasonal
    np.testing.assert_allclose(
        stl.decompose(values, season), expected, rtol=0, atol=1e-10
    )


def test_cumulative_sums_match_squared_residuals_at_each_origin():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(2, 30, 5))
    labels = rng.normal(size=(2, 30))
    coefs = regression.ridge_path(inputs, labels, first=8)
    expected = np.tril((labels[:, None] - coefs @ inputs.mT) ** 2, 7).sum(axis=2)
    np.testing.assert_allclose(
        regression._squared_residuals(coefs, inputs, labels), expected, 1e-12
    )


def test_fitting_partition_count_is_multiple_of_core_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    series = spark.range(9).toDF("series_id")
    n_series = n_cores * base_forecasts.MAX_SERIES_PER_TASK + 1
    assert (
        base_forecasts.repartition_for_fitting(series, n_series).rdd.getNumPartitions()
        == 2 * n_cores
    )
