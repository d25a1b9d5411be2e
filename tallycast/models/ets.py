"""Additive exponential smoothing with an optional damped trend and optional seasonality.

The whole parameter grid is evaluated in one pass over the series. The running error sums then give
the best form and parameters at each origin, so a backtest costs no more than a single fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

from tallycast.config import ForecastConfig
from tallycast.models.backtest import Backtest, History, Params, penalised_error

ALPHAS = (0.05, 0.12, 0.22, 0.35, 0.55, 0.85)
# Pairs of (trend gain as a fraction of alpha, damping factor). The first means no trend.
TRENDS = ((0.0, 0.0), (0.05, 0.98), (0.2, 0.9))
# Seasonal gains as a fraction of 1 - alpha. Zero means no seasonality.
GAMMAS = (0.0, 0.1, 0.35)
# Minimum number of observations after the first year before a seasonal model can be selected.
MIN_SEASONAL_ERRORS = 3
MODEL_FORMS = np.array(
    ["ETS(A,N,N)", "ETS(A,Ad,N)", "ETS(A,N,A)", "ETS(A,Ad,A)"], dtype=object
)


@dataclass
class Smoother:
    """Parameters and state for a batch of smoothers that have each processed ``seen`` observations.

    The first axis of the state indexes series; the second axis of ``seasonal`` indexes the period
    within the year.
    """

    alpha: np.ndarray
    beta: np.ndarray
    phi: np.ndarray
    gamma: np.ndarray
    level: np.ndarray
    trend: np.ndarray
    seasonal: np.ndarray
    seen: int

    def update(self, value: np.ndarray | float) -> np.ndarray:
        """Update the state with the next observation and return the one-step-ahead error."""
        years, season_idx = divmod(self.seen, self.seasonal.shape[1])
        self.trend = self.phi * self.trend
        error = value - (self.level + self.trend + self.seasonal[:, season_idx])
        self.level = self.level + self.trend + self.alpha * error
        self.trend += self.beta * error
        # Weight the early years equally so that noise from the first year decays quickly.
        gain = (
            (1 - self.alpha)
            * np.maximum(self.gamma, 1 / (years + 1))
            * (self.gamma > 0)
        )
        self.seasonal[:, season_idx] += gain * error
        self.seen += 1
        return error

    def forecast(self, horizons: int) -> np.ndarray:
        """Forecast ``horizons`` periods ahead, assuming one smoother per series."""
        damping = (
            np.repeat(self.phi[:, None], horizons, axis=1)
            .cumprod(axis=1)
            .cumsum(axis=1)
        )
        season_idx = (self.seen + np.arange(horizons)) % self.seasonal.shape[1]
        return (
            self.level[:, None]
            + damping * self.trend[:, None]
            + self.seasonal[:, season_idx]
        )

    def forms(self) -> np.ndarray:
        return MODEL_FORMS[(self.phi > 0) + 2 * (self.gamma > 0)]

    def params(self) -> Params:
        return vars(self) | {"seen": np.full(len(self.level), float(self.seen))}

    @classmethod
    def from_params(cls, params: Mapping[str, Sequence[float]]) -> Smoother:
        """Restore one series' smoother from its saved parameters."""
        state = {name: np.array(value, dtype=float) for name, value in params.items()}
        state.update(seasonal=state["seasonal"][None], seen=int(state["seen"][0]))
        return cls(**state)


class _GridSearch:
    """Evaluates the parameter grid on a batch of series and selects the best model per series."""

    def __init__(self, values: np.ndarray, season: int):
        grid = [
            (a, a * b, phi, g) for g, (b, phi), a in product(GAMMAS, TRENDS, ALPHAS)
        ]
        alpha, beta, phi, gamma = np.array(grid).T.copy()
        shape = (len(values), len(grid))
        level = np.broadcast_to(values[:, :1], shape)
        seasonal = np.zeros((len(values), season, len(grid)))
        self.grid = Smoother(
            alpha, beta, phi, gamma, level, np.zeros(shape), seasonal, seen=1
        )
        self.values = values
        self.season = season
        self.squared_error = np.zeros(shape)
        self.n_params = 1 + 2 * (phi > 0) + (gamma > 0)

    def best(self, n_obs: int, rows: np.ndarray) -> Smoother:
        """Advance to ``n_obs`` observations and return the lowest-AICc smoother for each row."""
        grid = self.grid
        while grid.seen < n_obs:
            self.squared_error += grid.update(self.values[:, grid.seen, None]) ** 2
            if grid.seen == self.season:
                self._start_seasons()
        score = penalised_error(self.squared_error[rows], self.n_params, n_obs - 1)
        if n_obs < self.season + MIN_SEASONAL_ERRORS:
            score[:, grid.gamma > 0] = np.inf
        best_idx = score.argmin(axis=1)
        gains = (
            gain[best_idx] for gain in (grid.alpha, grid.beta, grid.phi, grid.gamma)
        )
        state = (
            grid.level[rows, best_idx],
            grid.trend[rows, best_idx],
            grid.seasonal[rows, :, best_idx],
        )
        return Smoother(*gains, *state, seen=n_obs)

    def _start_seasons(self) -> None:
        """Initialise the seasonal models from the first year.

        Every model's error sum is reset to the series' minimum to keep the comparison fair.
        """
        grid = self.grid
        first_year = self.values[:, : self.season]
        mean = first_year.mean(axis=1, keepdims=True)
        is_seasonal = grid.gamma > 0
        grid.level[:, is_seasonal] = mean
        grid.trend[:, is_seasonal] = 0.0
        grid.seasonal[:, :, is_seasonal] = (first_year - mean)[:, :, None]
        self.squared_error[:] = self.squared_error.min(axis=1, keepdims=True)


def fit(backtest: Backtest) -> None:
    """Select the model form and parameters and record forecasts at every origin."""
    search = _GridSearch(backtest.values, backtest.season)
    for n_obs, rows in backtest.origins():
        best = search.best(n_obs, rows)
        backtest.record(
            rows, n_obs, best.forecast(backtest.horizons), best.forms(), best.params()
        )


def resume(params: Params, newer: History, config: ForecastConfig) -> np.ndarray:
    """Update a saved smoother with new observations and forecast, keeping its form and gains."""
    smoother = Smoother.from_params(params)
    forecasts = [smoother.forecast(config.max_horizon)]
    for value in newer.values:
        smoother.update(value)
        forecasts.append(smoother.forecast(config.max_horizon))
    return np.vstack(forecasts)
