"""Seasonal ARIMA(p,d,q)(0,D,Q) with p <= 2 and d, q, D, Q <= 1, by conditional least squares.

Differencing and moving-average terms come from a grid of invertible filters. After filtering, the
constant and the autoregressive terms form a linear regression, whose running moments give the
estimates and the AICc of every order at every origin in one pass over the series.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

from tallycast.config import ForecastConfig
from tallycast.models.backtest import Backtest, History, Params, penalised_error

# Pairs of (order of differencing, moving-average coefficient). The first filter is the random
# walk, which wins ties and is the fallback when the history is too short for any other model.
NONSEASONAL_GRID = (
    (1, 0.0),
    (1, -0.3),
    (1, -0.55),
    (1, -0.75),
    (1, -0.9),
    (0, 0.0),
    (0, -0.5),
    (0, 0.4),
)
SEASONAL_GRID = ((0, 0.0), (1, 0.0), (1, -0.5), (1, -0.85))
SEASONAL_D, SEASONAL_MA, D, MA = np.array(
    [s + o for s, o in product(SEASONAL_GRID, NONSEASONAL_GRID)]
).T.copy()
FILTERS = {"d": D, "ma": MA, "seasonal_d": SEASONAL_D, "seasonal_ma": SEASONAL_MA}
STATE_FIELDS = ("values", "yearly", "output")
AR_ORDERS = np.arange(3)
N_PARAMS = AR_ORDERS[:, None] + (D == 0) + (MA != 0) + (SEASONAL_MA != 0)
# Minimum number of residuals required before seasonal differencing can be selected.
MIN_SEASONAL_ERRORS = 6
STATIONARITY_LIMIT = 0.98


class _FilteredSeries:
    """A batch of series passed through every filter; arrays are [period, series, filter]."""

    def __init__(self, values: np.ndarray, season: int):
        n_series, n_periods = values.shape
        self.values = values
        self.season = season
        # Two trailing rows of zeros supply the lags of the first periods via negative indexing.
        self.yearly = deseasonalised = np.zeros((n_periods + 2, n_series, len(D)))
        self.output = output = np.zeros_like(deseasonalised)
        self.constant = constant = np.zeros((n_periods + 2, len(D)))
        for t in range(n_periods):
            if t < season:
                deseasonalised[t] = values[:, t, None] * (1 - SEASONAL_D)
            else:
                seasonal_diff = (
                    values[:, t, None] - SEASONAL_D * values[:, t - season, None]
                )
                deseasonalised[t] = (
                    seasonal_diff
                    - _seasonal_ma_weight(t // season) * deseasonalised[t - season]
                )
            has_lags = t >= D + season * SEASONAL_D
            output[t] = has_lags * (
                deseasonalised[t] - D * deseasonalised[t - 1] - MA * output[t - 1]
            )
            constant[t] = has_lags * (D == 0) * (1 - MA * constant[t - 1])

    def moments(self, t: int) -> np.ndarray:
        """Return the cross products of (constant, lag 1, lag 2, value) at period ``t``."""
        lags = (self.output[t - 1], self.output[t - 2], self.output[t])
        terms = np.stack(np.broadcast_arrays(self.constant[t], *lags))
        return terms[:, None] * terms

    def model(
        self, n_obs: int, rows: np.ndarray, filter_idx: np.ndarray, coefs: np.ndarray
    ) -> _ArimaModel:
        """Build a model from the state of each row's selected filter after ``n_obs`` observations."""
        last_year = np.maximum(np.arange(n_obs - self.season, n_obs), 0)[:, None]
        values = self.values[rows, last_year]
        deseasonalised = self.yearly[last_year, rows, filter_idx]
        output = [
            self.output[n_obs - 2, rows, filter_idx],
            self.output[n_obs - 1, rows, filter_idx],
        ]
        return _ArimaModel(
            filter_idx, coefs, list(values), list(deseasonalised), output, n_obs
        )


@dataclass
class _ArimaModel:
    """Per-series filter index, coefficients (constant, ar_1, ar_2) and filter state.

    The state is the last year of raw and seasonally filtered values, plus the last two outputs.
    It can also represent one series at several origins, with one entry of ``seen`` per origin.
    """

    pick: np.ndarray
    terms: np.ndarray
    values: list[np.ndarray]
    yearly: list[np.ndarray]
    output: list[np.ndarray]
    seen: int | np.ndarray

    def _carried(self, t: int | np.ndarray, seasonal_lag: np.ndarray) -> np.ndarray:
        year = np.maximum(t // len(self.values), 1)
        return (
            _seasonal_ma_weight(year[..., None])[..., self.pick].ravel() * seasonal_lag
        )

    def changes_ahead(self, horizons: int) -> np.ndarray:
        """Forecast changes from the last value by extending the AR model and inverting the filter."""
        (constant, ar_1, ar_2), filter_idx = self.terms, self.pick
        season, ma = len(self.values), MA[filter_idx]
        values = [*self.values]
        deseasonalised = [*self.yearly]
        output = [*self.output]
        for step in range(horizons):
            seasonal_ma_term = self._carried(self.seen + step, deseasonalised[-season])
            output.append(constant / (1 + ma) + ar_1 * output[-1] + ar_2 * output[-2])
            deseasonalised.append(
                output[-1] + ma * output[-2] + D[filter_idx] * deseasonalised[-1]
            )
            values.append(
                deseasonalised[-1]
                + seasonal_ma_term
                + SEASONAL_D[filter_idx] * values[-season]
            )
        return np.stack(values[season:], axis=1) - values[season - 1][:, None]

    def update(self, value: np.ndarray) -> None:
        """Update the filter state with the next observation."""
        filter_idx = self.pick
        seasonal_ma_term = self._carried(self.seen, self.yearly[0])
        deseasonalised = (
            value - SEASONAL_D[filter_idx] * self.values[0] - seasonal_ma_term
        )
        output = (
            deseasonalised
            - D[filter_idx] * self.yearly[-1]
            - MA[filter_idx] * self.output[-1]
        )
        for state, latest in (
            (self.values, value),
            (self.yearly, deseasonalised),
            (self.output, output),
        ):
            state[:] = [*state[1:], latest]
        self.seen += 1


def _seasonal_ma_weight(year: int | np.ndarray) -> np.ndarray:
    """Return the innovations algorithm's weight on last year's error; converges to SEASONAL_MA."""
    ma_squared = SEASONAL_MA**2
    return SEASONAL_MA * (1 - ma_squared ** (year - 1)) / (1 - ma_squared**year)


def _fit_ar_orders(moments: np.ndarray) -> np.ndarray:
    """Fit every AR order by applying the sweep operator to the constant and each lag in turn.

    Returns (constant, ar_1, ar_2, squared error), each as [series, order, filter].
    """
    swept = moments.copy()
    fits = []
    for pivot in AR_ORDERS:
        is_independent = swept[pivot, pivot] > 1e-10 * moments[pivot, pivot]
        pivot_row = np.where(
            is_independent, swept[pivot, pivot + 1 :] / swept[pivot, pivot], 0.0
        )
        swept[:, pivot + 1 :] -= swept[:, pivot, None] * pivot_row
        swept[pivot, pivot + 1 :] = pivot_row
        fits.append(swept[:, -1].copy())
        fits[-1][pivot + 1 : -1] = 0.0
    return np.stack(fits, axis=2)


def _forms(season: int) -> np.ndarray:
    names = np.empty(N_PARAMS.shape, dtype=object)
    for p, i in np.ndindex(names.shape):
        seasonal = (
            f"(0,1,{int(SEASONAL_MA[i] != 0)})[{season}]" if SEASONAL_D[i] else ""
        )
        names[p, i] = f"ARIMA({p},{int(D[i])},{int(MA[i] != 0)}){seasonal}"
    return names


def fit(backtest: Backtest) -> None:
    """Select orders, estimate coefficients and record forecasts at every origin."""
    season = backtest.season
    # Subtract the first value so that a large level does not cause precision loss in the moments.
    offsets = backtest.values[:, :1]
    filtered = _FilteredSeries(backtest.values - offsets, season)
    forms = _forms(season)
    moments = np.zeros_like(filtered.moments(0))
    score_start = next_period = 1
    for n_obs, rows in backtest.origins():
        allow_seasonal = n_obs > season + MIN_SEASONAL_ERRORS
        if allow_seasonal and score_start == 1:
            # All orders must be scored on the same periods, and seasonal models start a year later.
            moments[:] = 0.0
            score_start = next_period = season + 1
        for t in range(next_period, n_obs):
            moments += filtered.moments(t)
        next_period = n_obs

        fits = _fit_ar_orders(moments[:, :, rows])
        _, ar_1, ar_2, squared_error = fits
        n_errors = n_obs - score_start
        is_eligible = (allow_seasonal | (SEASONAL_D == 0)) & (n_errors > N_PARAMS + 1)
        is_stationary = (np.abs(ar_2) < 1) & (np.abs(ar_1) + ar_2 < STATIONARITY_LIMIT)
        score = penalised_error(squared_error, N_PARAMS, n_errors)
        score[~(is_eligible & is_stationary)] = np.inf
        ar_order, filter_idx = np.divmod(
            score.reshape(len(rows), -1).argmin(axis=1), len(D)
        )
        coefs = fits[:3, np.arange(len(rows)), ar_order, filter_idx]
        model = filtered.model(n_obs, rows, filter_idx, coefs)
        last_values = backtest.values[rows, n_obs - 1, None]
        params = {
            "offset": offsets[rows],
            "constant": coefs[0],
            "ar": coefs[1:].T,
            **{name: grid[filter_idx] for name, grid in FILTERS.items()},
            **{name: np.transpose(getattr(model, name)) for name in STATE_FIELDS},
            "last": last_values,
            "seen": np.full(len(rows), float(n_obs)),
        }
        forecasts = last_values + model.changes_ahead(backtest.horizons)
        backtest.record(rows, n_obs, forecasts, forms[ar_order, filter_idx], params)


def resume(params: Params, newer: History, config: ForecastConfig) -> np.ndarray:
    """Update a saved model with new observations and forecast, keeping orders and coefficients."""
    filter_idx = np.flatnonzero(
        np.all([grid == params[name] for name, grid in FILTERS.items()], axis=0)
    )
    coefs = np.append(params["constant"], params["ar"])[:, None]
    state = (list(params[name][:, None]) for name in STATE_FIELDS)
    model = _ArimaModel(filter_idx, coefs, *state, int(params["seen"][0]))
    n_obs = model.seen + np.arange(len(newer.values) + 1)

    def snapshot_state() -> list[np.ndarray]:
        return [
            np.concatenate(field)
            for field in (model.values, model.yearly, model.output)
        ]

    states = [snapshot_state()]
    for value in newer.values:
        model.update(value - params["offset"])
        states.append(snapshot_state())
    batched_model = _ArimaModel(
        filter_idx,
        coefs,
        *(list(np.column_stack(field)) for field in zip(*states)),
        n_obs,
    )
    last_values = np.append(params["last"], newer.values)
    return last_values[:, None] + batched_model.changes_ahead(config.max_horizon)
