"""Seasonal-trend decomposition by loess (Cleveland et al., 1990), and forecasts built on it.

Arrays have shape [period, series]. Matrix products are computed separately for each series, so
floating-point rounding does not depend on the batch. Each series is contiguous in memory during
decomposition.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallycast.config import ForecastConfig
from tallycast.models.backtest import Backtest, History, Params
from tallycast.models.ets import ALPHAS

SEASONAL_SPAN_YEARS = 11
N_PASSES = 2
# As in the theta method, the drift is half of the long-run slope.
DRIFT_SHARE = 0.5
MODEL_FORMS = np.array(["ETS(A,N,N)", "STL + smoothing with drift"], dtype=object)
# Number of consecutive points computed in one row of a matrix product.
POINTS_PER_CHUNK = 32


class _Loess:
    """Tricube-weighted smoother for ``n`` evenly spaced values.

    Extrapolates ``extend`` points at each end. All points with a centred window share the same
    weights, so weights are computed for one window only. Moving averages with the widths in
    ``averages`` are applied before smoothing, by convolving them into those weights.
    """

    def __init__(
        self,
        n: int,
        span: int,
        linear: bool,
        extend: int = 0,
        averages: tuple[int, ...] = (),
    ):
        width = min(span, n)
        offsets = np.arange(width)[:, None] - np.arange(-extend, width + extend)
        radius = np.abs(offsets).max(axis=0) + max(span - n, 0) / 2
        self.weights = (1 - (np.abs(offsets) / radius) ** 3) ** 3
        self.weights /= self.weights.sum(axis=0)
        if linear:
            mean_offset = (self.weights * offsets).sum(axis=0)
            variance = (self.weights * (offsets - mean_offset) ** 2).sum(axis=0)
            self.weights *= 1 - mean_offset * (offsets - mean_offset) / variance
        for length in averages:
            self.weights = (
                _banded_matrix(np.full(length, 1 / length), len(self.weights))
                @ self.weights
            )
        self.middle = self.weights.shape[1] // 2
        self.centred = _banded_matrix(self.weights[:, self.middle], POINTS_PER_CHUNK)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        rows = np.ascontiguousarray(values.T)
        width = len(self.weights)
        n_windows = len(values) - width + 1
        if n_windows == 1:
            return (rows[:, None] @ self.weights)[:, 0].T
        padded = np.hstack([rows, np.zeros((len(rows), -n_windows % POINTS_PER_CHUNK))])
        windows = sliding_window_view(padded, len(self.centred), axis=1)[
            :, ::POINTS_PER_CHUNK
        ]
        head = rows[:, None, :width] @ self.weights[:, : self.middle]
        centred = (windows.copy() @ self.centred).reshape(len(rows), -1)
        tail = rows[:, None, -width:] @ self.weights[:, self.middle + 1 :]
        return np.hstack([head[:, 0], centred[:, :n_windows], tail[:, 0]]).T

    def rise(self, values: np.ndarray) -> np.ndarray:
        """Return the last smoothed value minus the first."""
        rows = np.ascontiguousarray(values.T)
        width = len(self.weights)
        first_weights, last_weights = self.weights[:, [0, -1]].T.copy()
        return np.vecdot(rows[:, -width:], last_weights) - np.vecdot(
            rows[:, :width], first_weights
        )


# Use a plain dict: this module is pickled by value for the executors, and a functools cache
# would not be.
_LOESS_CACHE: dict[tuple, _Loess] = {}


def _get_loess(n: int, span: int, **options) -> _Loess:
    """Return a cached smoother. Series of at least ``span`` points share one, so few are stored."""
    key = (min(n, span), span, *options.items())
    if key not in _LOESS_CACHE:
        _LOESS_CACHE[key] = _Loess(n, span, **options)
    return _LOESS_CACHE[key]


def _banded_matrix(weights: np.ndarray, n_columns: int) -> np.ndarray:
    """Build a convolution matrix: each column holds ``weights``, shifted down one more row."""
    return sliding_window_view(np.pad(weights, n_columns - 1), n_columns)[
        :, ::-1
    ].copy()


def _trend_smoother(n: int, season: int) -> _Loess:
    return _get_loess(
        n, math.ceil(1.5 * season / (1 - 1.5 / SEASONAL_SPAN_YEARS)) | 1, linear=True
    )


def _smooth_cycle_subseries(values: np.ndarray, season: int) -> np.ndarray:
    """Smooth each seasonal position across years, and extend it by one year at both ends."""
    n, n_series = values.shape
    full_years, remainder = divmod(n, season)
    padded = np.zeros((n_series, full_years + 1, season))
    padded.reshape(n_series, -1)[:, :n] = values.T
    cycle = np.empty((n_series, full_years + 3, season))
    # The first ``remainder`` positions have one extra observation.
    for years, positions in (
        (full_years + 1, slice(remainder)),
        (full_years, slice(remainder, None)),
    ):
        smoother = _get_loess(years, SEASONAL_SPAN_YEARS, linear=False, extend=1)
        subseries = padded[:, :years, positions]
        result = cycle[:, : years + 2, positions]
        if years <= SEASONAL_SPAN_YEARS:
            result[:] = smoother.weights.T @ subseries
        elif subseries.size:
            result.mT[:] = smoother(subseries.mT.reshape(-1, years).T).T.reshape(
                result.mT.shape
            )
    return cycle.reshape(n_series, -1)[:, : n + 2 * season].T


def _subtract_first_value(values: np.ndarray) -> np.ndarray:
    """Subtract each series' first value, so that smoothing keeps constant series exactly constant."""
    return np.subtract(values, values[0], order="F")


def _seasonal_component(shifted: np.ndarray, season: int) -> np.ndarray:
    """Estimate the seasonal component of series shifted by ``_subtract_first_value``."""
    n = len(shifted)
    low_pass_filter = _get_loess(
        n, season | 1, linear=True, averages=(season, season, 3)
    )

    def estimate_seasonal(trend: np.ndarray) -> np.ndarray:
        cycle = _smooth_cycle_subseries(shifted - trend, season)
        return cycle[season:-season] - low_pass_filter(cycle)

    # Initialise the trend from the mean yearly growth, so the slope does not leak into the
    # seasonal component.
    yearly_growth = (shifted[-season:] - shifted[:season]).cumsum(axis=0)[-1] / (
        n - season
    )
    seasonal = estimate_seasonal(
        np.outer(yearly_growth / season, np.arange(n, dtype=float)).T
    )
    for _ in range(N_PASSES - 1):
        seasonal = estimate_seasonal(_trend_smoother(n, season)(shifted - seasonal))
    return seasonal


def decompose(values: np.ndarray, season: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components of equal-length series of at least two years."""
    shifted = _subtract_first_value(values)
    seasonal = _seasonal_component(shifted, season)
    return (
        _trend_smoother(len(values), season)(shifted - seasonal) + values[0],
        seasonal,
    )


def _fit_ses_with_drift(
    values: np.ndarray, lengths: np.ndarray, drift: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit simple exponential smoothing with drift; return the best alpha and its final level.

    ``lengths`` gives the number of values in each column and must be sorted in ascending order.
    """
    alphas = np.array(ALPHAS)
    level = np.tile(values[0], (len(alphas), 1))
    squared_error = np.zeros_like(level)
    for t in range(1, len(values)):
        active = slice(lengths.searchsorted(t, side="right"), None)
        level[:, active] += drift[active]
        error = values[t, active] - level[:, active]
        squared_error[:, active] += error * error
        level[:, active] += alphas[:, None] * error
    best_index = squared_error.argmin(axis=0)
    return alphas[best_index], level[best_index, np.arange(len(best_index))]


def fit(backtest: Backtest) -> None:
    """Decompose the history at every origin, forecast the adjusted series and add seasonality back."""
    season = backtest.season
    steps = np.arange(backtest.horizons)
    rows_by_origin = dict(backtest.origins())
    rows = np.concatenate(list(rows_by_origin.values()))
    lengths = np.repeat(list(rows_by_origin), list(map(len, rows_by_origin.values())))
    # Use one column per series and origin, so that all are smoothed in a single pass.
    adjusted = np.zeros((lengths[-1], len(rows)))
    drift = np.zeros(len(rows))
    last_seasonal = np.zeros((len(rows), season))
    for n_observed, series_rows in rows_by_origin.items():
        origin_slice = slice(*lengths.searchsorted([n_observed, n_observed + 1]))
        history = backtest.values[series_rows, :n_observed].T
        if n_observed >= 2 * season:
            shifted = _subtract_first_value(history)
            seasonal = _seasonal_component(shifted, season)
            trend_change = _trend_smoother(n_observed, season).rise(shifted - seasonal)
            history -= seasonal
            last_seasonal[origin_slice] = seasonal[-season:].T
            drift[origin_slice] = DRIFT_SHARE * trend_change / (n_observed - 1)
        adjusted[:n_observed, origin_slice] = history
    alpha, level = _fit_ses_with_drift(adjusted, lengths, drift)
    forecasts = (
        level[:, None] + drift[:, None] * (steps + 1) + last_seasonal[:, steps % season]
    )
    params = {"alpha": alpha, "level": level, "drift": drift, "seasonal": last_seasonal}
    backtest.record(
        rows, lengths, forecasts, MODEL_FORMS.take(lengths >= 2 * season), params
    )


def resume(params: Params, newer: History, config: ForecastConfig) -> np.ndarray:
    """Update the level with new values and forecast using the saved seasonality, alpha and drift."""
    (alpha,), (drift,), levels = params["alpha"], params["drift"], list(params["level"])
    origins, steps = np.ogrid[: len(newer.values) + 1, : config.max_horizon]
    seasonal = params["seasonal"].take(origins + steps, mode="wrap")
    for adjusted in newer.values - seasonal[:-1, 0]:
        predicted = levels[-1] + drift
        levels.append(predicted + alpha * (adjusted - predicted))
    return np.array(levels)[:, None] + drift * (steps + 1) + seasonal
