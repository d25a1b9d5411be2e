"""Input and output containers for rolling-origin backtests of the forecasting kernels."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tallycast.config import ForecastConfig

Params = dict[str, np.ndarray]
# Model form recorded when a model overflows and the forecast falls back to the last observed value.
FALLBACK_MODEL = "last value"


@dataclass(frozen=True)
class History:
    """One series in time order. Event arrays begin ``event_offset`` periods after ``values``."""

    values: np.ndarray
    covariates: Sequence[np.ndarray] = ()
    events: Sequence[np.ndarray] = ()
    event_offset: int = 0


class Backtest:
    """Rolling-origin forecasts of one method for a batch of series.

    ``values`` has one row per series, left-aligned and zero-padded. An origin is identified by the
    number of observations available at it. Each series uses its last ``backtest_origins`` origins.
    """

    def __init__(self, histories: Sequence[History], config: ForecastConfig):
        self.histories = histories
        self.config = config
        self.season = int(config.frequency)
        self.horizons = config.max_horizon
        self.lengths = np.array([len(history.values) for history in histories])
        self.first_origins = np.maximum(self.lengths - config.backtest_origins + 1, 1)
        self.values = np.zeros((len(histories), self.lengths.max()))
        for row, history in enumerate(histories):
            self.values[row, : self.lengths[row]] = history.values
        max_origins = min(config.backtest_origins, self.lengths.max())
        self._forecasts = np.zeros((len(histories), max_origins, self.horizons))
        self._forms = np.empty((len(histories), max_origins), dtype=object)
        self._params: list[Params] = [{} for _ in histories]

    def origins(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each origin in time order, with the row indices of the series evaluated at it."""
        for n_obs in range(self.first_origins.min(), self.lengths.max() + 1):
            rows = np.flatnonzero(
                (self.first_origins <= n_obs) & (n_obs <= self.lengths)
            )
            if rows.size:
                yield n_obs, rows

    def record(
        self,
        rows: np.ndarray,
        n_obs: int | np.ndarray,
        forecasts: np.ndarray,
        forms: np.ndarray | str,
        params: Mapping[str, np.ndarray],
    ) -> None:
        """Store the results for an origin. Parameters are saved only for fits on the full history.

        If a model overflowed, use the last observed value and record ``FALLBACK_MODEL`` as its form.
        """
        origin_idx = n_obs - self.first_origins[rows]
        is_finite = np.isfinite(forecasts).all(axis=1)
        last_values = self.values[rows, n_obs - 1, None]
        self._forecasts[rows, origin_idx] = np.where(
            is_finite[:, None], forecasts, last_values
        )
        self._forms[rows, origin_idx] = np.where(is_finite, forms, FALLBACK_MODEL)
        for i in np.flatnonzero(self.lengths[rows] == n_obs):
            self._params[rows[i]] = {
                name: np.ravel(value[i]) for name, value in params.items()
            }

    def result(self, row: int) -> dict:
        """Return one series' forecasts (by horizon, then origin), forms (by origin) and parameters."""
        n_origins = self.lengths[row] - self.first_origins[row] + 1
        return {
            "forecasts": self._forecasts[row, :n_origins].T.ravel(),
            "forms": self._forms[row, :n_origins].tolist(),
            "params": self._params[row],
        }


Kernel = Callable[[Backtest], None]
# Forecasts from one series' saved parameters and new observations, without refitting. Returns
# [origin, horizon], with one origin at the end of the training data and one per new period.
Resumer = Callable[[Params, History, ForecastConfig], np.ndarray]


def penalised_error(
    squared_error: np.ndarray, n_params: np.ndarray, n_errors: int
) -> np.ndarray:
    """Scale squared errors so that they rank models as the AICc does, without taking logs."""
    dof = np.maximum(n_errors - n_params - 1, 0.1)
    score = np.maximum(squared_error, 0.0) * np.exp(2 * n_params / dof)
    return np.where(np.isnan(score), np.inf, score)
