"""Test the NumPy kernels in isolation for recovery of known signals and invariance properties."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallycast import Frequency
from tallycast.models import arima, ets, regression, stl
from tallycast.models.backtest import Backtest, History
from tallycast.models.simplex import solve_simplex_weights
from tests.builders import CONFIG, make_seasonal_sales

parametrize_all_kernels = pytest.mark.parametrize(
    "kernel", [arima, ets, stl, regression]
)
parametrize_seasonal_kernels = pytest.mark.parametrize("kernel", [arima, ets, stl])
hypothesis_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)
amounts = st.integers(-(10**10), 10**10).map(lambda cents: cents / 100) | st.just(0.0)


def run(kernel, *series, config=CONFIG) -> list[dict]:
    histories = [
        s if isinstance(s, History) else History(np.array(s, dtype=float))
        for s in series
    ]
    backtest = Backtest(histories, config)
    with np.errstate(all="ignore"):
        kernel.fit(backtest)
    return [backtest.result(row) for row in range(len(series))]


def forecasts(kernel, series, config=CONFIG) -> np.ndarray:
    return (
        run(kernel, series, config=config)[0]["forecasts"]
        .reshape(config.max_horizon, -1)
        .T
    )


@parametrize_all_kernels
@pytest.mark.parametrize("n", [1, 2, 13, 30, 80])
@pytest.mark.parametrize("level", [0.0, 0.1, -1234.56])
def test_constant_history_is_forecast_exactly(kernel, n, level):
    assert (forecasts(kernel, [level] * n) == level).all()


@parametrize_seasonal_kernels
@hypothesis_settings
@example(year=[1e6] * 11 + [1e6 + 0.01])
@given(year=st.lists(amounts, min_size=12, max_size=12))
def test_extrapolates_annual_seasonality(kernel, year):
    values = np.tile(year, 8)
    expected = [values[train_size : train_size + 12] for train_size in range(48, 73)]
    assert np.abs(forecasts(kernel, values[:72]) - expected).max() <= 1e-6 * np.ptp(
        year
    )


@parametrize_all_kernels
@pytest.mark.parametrize("frequency", Frequency)
@hypothesis_settings
@given(values=st.lists(amounts, min_size=1, max_size=40))
def test_forecasts_are_finite_for_any_history(kernel, frequency, values):
    result = forecasts(kernel, values, replace(CONFIG, frequency=frequency))
    assert result.shape == (min(len(values), 25), 12)
    assert np.isfinite(result).all()


@parametrize_all_kernels
@pytest.mark.parametrize("n", [30, 90])
def test_forecasts_have_no_lookahead(kernel, n):
    values = make_seasonal_sales(n, seed=1)
    covariate = make_seasonal_sales(n, seed=2)
    full = forecasts(kernel, History(values, [covariate]))
    for n_dropped in (1, 7, 24):
        truncated = forecasts(
            kernel, History(values[:-n_dropped], [covariate[:-n_dropped]])
        )
        np.testing.assert_allclose(truncated[-1], full[-1 - n_dropped], rtol=1e-10)


@parametrize_all_kernels
def test_batched_forecasts_exactly_match_single_series_forecasts(kernel):
    batch = [
        make_seasonal_sales(n, seed)
        for seed, n in enumerate([91, 91, 75, 40, 26, 14, 91, 3, 88])
    ]
    for series, batched_result in zip(batch, run(kernel, *batch)):
        np.testing.assert_array_equal(
            batched_result["forecasts"], forecasts(kernel, series).T.ravel()
        )


@parametrize_all_kernels
def test_outperforms_naive_forecast_on_holdout(kernel):
    errors, naive_errors = [], []
    for seed in range(20):
        history, holdout = np.split(make_seasonal_sales(96, seed), [84])
        errors.append(forecasts(kernel, history)[-1] - holdout)
        naive_errors.append(history[-1] - holdout)
    assert np.abs(errors).mean() < 0.4 * np.abs(naive_errors).mean()


def test_arima_recovers_ar2_process():
    values = np.random.default_rng(0).normal(size=2000)
    for t in range(2, len(values)):
        values[t] += 0.9 * values[t - 1] - 0.5 * values[t - 2]
    (result,) = run(arima, values + 50)
    assert result["forms"][-1] == "ARIMA(2,0,0)"
    assert result["params"]["ar"] == pytest.approx([0.9, -0.5], abs=0.05)
    next_value = 50 + 0.9 * values[-1] - 0.5 * values[-2]
    assert forecasts(arima, values + 50)[-1, [0, -1]] == pytest.approx(
        [next_value, 50], abs=0.15
    )


def test_arima_recovers_airline_model():
    shocks = np.random.default_rng(1).normal(size=1513)
    differences = np.convolve(
        shocks, np.convolve([1, -0.55], [1, *[0] * 11, -0.5]), "valid"
    )
    values = differences.cumsum().reshape(-1, 12).cumsum(axis=0).ravel()
    params = run(arima, values)[0]["params"]
    estimates = [params[name][0] for name in ("d", "ma", "seasonal_d", "seasonal_ma")]
    assert estimates == [1, -0.55, 1, -0.5]


def test_ets_selects_model_form_from_data():
    noise = np.random.default_rng(2).normal(size=120)
    t = np.arange(120)
    seasonal = 20 * np.sin(t * np.pi / 6)
    results = run(ets, noise, noise + 2 * t, noise + seasonal, noise + 2 * t + seasonal)
    forms = [result["forms"][-1] for result in results]
    assert forms == ["ETS(A,N,N)", "ETS(A,Ad,N)", "ETS(A,N,A)", "ETS(A,Ad,A)"]


def test_ets_resumes_from_saved_state():
    params = {
        **{"alpha": [0.5], "beta": [0.1], "phi": [0.9], "gamma": [0.0]},
        **{"level": [100.0], "trend": [10.0], "seasonal": [0.0] * 12, "seen": [30.0]},
    }
    level, trend = 109 + 0.5 * 11, 9 + 0.1 * 11
    expected = [level + 0.9 * trend, level + 1.71 * trend]
    assert ets.resume(params, History(np.array([120.0])), CONFIG)[
        1, :2
    ] == pytest.approx(expected)


@parametrize_all_kernels
@pytest.mark.parametrize("n", [1, 14, 30, 84])
def test_resumed_model_matches_last_fit_and_has_no_lookahead(kernel, n):
    values = make_seasonal_sales(n + 9, seed=5)
    covariate = make_seasonal_sales(n + 9, seed=6)
    launches = (np.arange(n + 20) % 7 == 0) * 2.0
    (fitted,) = run(kernel, History(values[:n], [covariate[:n]], [launches], -3))

    def resume_until(end: int) -> np.ndarray:
        new_history = History(values[n:end], [covariate[n:end]], [launches], -3 - n)
        return kernel.resume(fitted["params"], new_history, CONFIG)

    latest = fitted["forecasts"].reshape(12, -1)[:, -1]
    np.testing.assert_allclose(resume_until(n)[0], latest, rtol=1e-12)
    np.testing.assert_allclose(resume_until(n + 9)[:5], resume_until(n + 4), rtol=1e-12)


@parametrize_seasonal_kernels
def test_resuming_on_own_forecasts_leaves_remaining_forecasts_unchanged(kernel):
    (fitted,) = run(kernel, make_seasonal_sales(84, seed=7))
    path = fitted["forecasts"].reshape(12, -1)[:, -1]
    resumed = kernel.resume(fitted["params"], History(path[:5]), CONFIG)
    np.testing.assert_allclose(resumed[5, :7], path[5:], rtol=1e-10)


def test_regression_extrapolates_linear_trend():
    increase = forecasts(regression, 100 + 10.0 * np.arange(90))[-1] - 990
    np.testing.assert_allclose(increase, 10 * np.arange(1, 13), atol=0.1 * 120)


@pytest.mark.parametrize("n", [60, 67])
def test_stl_recovers_trend_and_seasonality(n):
    t = np.arange(n)
    true_trend = 100 + 2.0 * t
    true_seasonal = 30 * np.sin(t * np.pi / 6)
    trend, seasonal = stl.decompose((true_trend + true_seasonal)[:, None], 12)
    np.testing.assert_allclose(trend[:, 0], true_trend, atol=0.5)
    np.testing.assert_allclose(seasonal[:, 0], true_seasonal, atol=0.5)


def test_ridge_path_matches_full_refit_at_every_origin():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(2, 30, 5))
    labels = rng.normal(size=(2, 30))
    path = regression.ridge_path(features, labels, first=8)
    for horizon, origin in np.ndindex(2, 23):
        x = features[horizon, : 8 + origin]
        y = labels[horizon, : 8 + origin]
        expected = np.linalg.solve(
            x.T @ x + regression.RIDGE_PENALTY * np.eye(5), x.T @ y
        )
        np.testing.assert_allclose(path[horizon, origin], expected, atol=1e-12)


def test_regression_learns_prelaunch_dip_and_leading_covariate():
    rng = np.random.default_rng(4)
    launches = (rng.random(1030) < 0.2).astype(float)
    orders = rng.normal(size=1001)
    sales = 100 - 10 * launches[1:1002] + 5 * np.roll(orders, 1)

    def compute_mse(*regressors) -> float:
        next_month = forecasts(regression, History(sales[:-1], *regressors))[:, 0]
        return np.mean((next_month - sales[-25:]) ** 2)

    assert (
        compute_mse([orders[:-1]], [launches])
        < 0.7 * compute_mse([orders[:-1]])
        < 0.6 * compute_mse()
    )


@hypothesis_settings
@given(
    seed=st.integers(0, 10**6), n_cases=st.integers(1, 12), n_methods=st.integers(2, 6)
)
def test_simplex_weights_minimize_loss_over_all_subsets(seed, n_cases, n_methods):
    rng = np.random.default_rng(seed)
    errors = rng.normal(0.5, 1, (n_cases, n_methods)) * 10.0 ** rng.integers(
        -2, 3, n_methods
    )
    errors = (
        errors[:, rng.integers(n_methods, size=n_methods)] if seed % 3 == 0 else errors
    )
    weights = solve_simplex_weights(errors)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    for size in range(1, n_methods + 1):
        for subset in combinations(errors.T, size):
            free_weights = np.linalg.lstsq(
                (np.array(subset) - subset[0])[1:].T, -subset[0]
            )[0]
            subset_weights = np.append(1 - free_weights.sum(), free_weights)
            if subset_weights.min() >= 0:
                loss = np.sum((subset_weights @ subset) ** 2)
                assert np.sum((errors @ weights) ** 2) <= loss * (1 + 1e-9) + 1e-18
