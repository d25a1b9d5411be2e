"""Ridge regression per series and horizon on feature lags and upcoming events.

The design matrices hold the rows of ``operators.features.supervised_dataset``, but are built
from the series' arrays inside the task: as a table they would be a few hundred times larger than
their source.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallycast.config import ForecastConfig
from tallycast.models.backtest import Backtest, History, Params

RIDGE_PENALTY = 100.0
# Inputs are standardised and then scaled by these factors. A larger factor means less shrinkage.
SAME_SEASON_SCALE = 3.0
COVARIATE_SCALE = 0.3
EVENT_SCALE = 2.0
# An input is refitted without shrinkage if its effect on the residuals exceeds this many standard
# errors.
SIGNIFICANCE_THRESHOLD = 4.0


def lag_windows(values: np.ndarray, lags: int) -> np.ndarray:
    """Return lagged values as [feature, origin, lag], newest first; NaN before the series start."""
    padded = np.hstack([np.full((len(values), lags - 1), np.nan), values])
    return sliding_window_view(padded, lags, axis=1)[:, :, ::-1]


def lead_windows(history: History, n_periods: int, leads: int) -> np.ndarray:
    """Return the event values after each period as [period, event and lead]; 0 where missing."""
    periods = (
        np.arange(n_periods)[:, None] + np.arange(1, leads + 1) - history.event_offset
    )
    windows = [np.zeros((n_periods, 0))]
    for values in history.events:
        in_calendar = (periods >= 0) & (periods < len(values))
        windows.append(np.nan_to_num(values).take(periods, mode="clip") * in_calendar)
    return np.hstack(windows)


def _standardise(
    windows: np.ndarray, n_earlier: float = 0, earlier_spread: np.ndarray | float = 0.0
) -> tuple[np.ndarray, ...]:
    """Centre and scale each window using only the data available at its origin.

    Also returns the levels and scales used, and each feature's sum of window standard deviations
    before the last origin.
    """
    is_present = ~np.isnan(windows)
    counts = is_present.sum(axis=2)
    diffs = np.where(is_present, windows - windows[:, :, :1], 0.0)
    mean_diff = diffs.sum(axis=2) / counts
    deviations = (diffs - mean_diff[:, :, None]) * is_present
    std = np.sqrt((deviations**2).sum(axis=2) / counts)
    n_origins = n_earlier + np.arange(1, std.shape[1] + 1)
    scale = (std + (earlier_spread + std.cumsum(axis=1)) / n_origins) / 2
    level = windows[:, :, 0] + mean_diff
    return (
        _safe_divide(deviations, scale[:, :, None]),
        level,
        scale,
        std[:, :-1].sum(axis=1),
    )


def _safe_divide(values: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return values / np.where(scale > 0, scale, np.inf)


def _build_design_matrix(
    lagged: np.ndarray, ahead: np.ndarray, config: ForecastConfig
) -> np.ndarray:
    """Build [horizon, period, input] from target lags, covariate lags, intercept and event leads."""
    n, lags = lagged.shape[1:]
    steps = np.arange(1, config.max_horizon + 1)
    lag_inputs = np.hstack(
        [lagged[0], *(COVARIATE_SCALE * lagged[1:]), np.ones((n, 1))]
    )
    design = np.zeros((len(steps), len(ahead), lag_inputs.shape[1] + ahead.shape[1]))
    event_inputs = EVENT_SCALE * ahead
    for rows, step in zip(design, steps.tolist()):
        rows[step : step + n, : lag_inputs.shape[1]] = lag_inputs
        rows[step : step + n, lag_inputs.shape[1] :] = event_inputs[step : step + n]
        rows[:, -step % config.frequency : lags : config.frequency] *= SAME_SEASON_SCALE
    return design


def ridge_path(inputs: np.ndarray, labels: np.ndarray, first: int) -> np.ndarray:
    """Fit ridge coefficients [horizon, origin, input] on an expanding window of rows.

    The initial fit uses the first ``first`` rows, and later rows are added one at a time by
    recursive least squares. A single Cholesky factorisation covers all the updates, so refitting
    at every origin costs about as much as a single fit.
    """
    x_init = inputs[:, :first]
    x_new = inputs[:, first:]
    gram = x_init.mT @ x_init
    diagonal = np.arange(inputs.shape[2])
    gram[:, diagonal, diagonal] += RIDGE_PENALTY
    solution = np.linalg.solve(
        gram, np.dstack([x_init.mT @ labels[:, :first, None], x_new.mT])
    )
    coef_init = solution[:, :, :1]
    gains = solution[:, :, 1:]
    whitening = np.linalg.inv(
        np.linalg.cholesky(x_new @ gains + np.eye(x_new.shape[1]))
    )
    updates = (whitening @ gains.mT) * (
        whitening @ (labels[:, first:, None] - x_new @ coef_init)
    )
    return np.hstack([coef_init.mT, updates]).cumsum(axis=1)


def _squared_residuals(
    coef_path: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the in-sample residual sum of squares of a ``ridge_path`` as [horizon, origin].

    At a ridge solution it can be derived from cumulative sums, without recomputing predictions.
    """
    first = labels.shape[1] - coef_path.shape[1] + 1
    xty_init = labels[:, None, :first] @ inputs[:, :first]
    xty = np.hstack([xty_init, labels[:, first:, None] * inputs[:, first:]]).cumsum(
        axis=1
    )
    yty = (labels**2).cumsum(axis=1)[:, first - 1 :]
    return np.maximum(yty - np.vecdot(coef_path, xty + RIDGE_PENALTY * coef_path), 0.0)


def _refit_strongest_feature(
    coef_path: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Regress the residuals on the input that explains them best, if its effect is significant.

    Most inputs are noise and need the heavy penalty, which would also over-shrink a strong
    predictor. Updates ``coef_path`` in place.
    """
    first = labels.shape[1] - coef_path.shape[1] + 1
    train_mask = np.tri(coef_path.shape[1], labels.shape[1], first - 1)

    # At a ridge solution, an input's dot product with the residuals is penalty * coefficient.
    residual_dot = RIDGE_PENALTY * coef_path
    correction = _safe_divide(
        residual_dot, np.stack([train_mask @ rows**2 for rows in inputs])
    )
    gain = residual_dot * correction
    best_index = (*np.indices(gain.shape[:2], sparse=True), gain.argmax(axis=2))
    rss = _squared_residuals(coef_path, inputs, labels)
    # Count only rows with an intercept; the first rows of each horizon have no origin.
    n_rows = train_mask.sum(axis=1) - np.arange(1, len(coef_path) + 1)[:, None]
    is_significant = gain[best_index] > SIGNIFICANCE_THRESHOLD**2 * _safe_divide(
        rss, n_rows
    )
    coef_path[best_index] += correction[best_index] * is_significant
    return coef_path


def fit(backtest: Backtest) -> None:
    """Refit and forecast at every origin, training only on rows whose label is known by then."""
    config = backtest.config
    steps = np.arange(1, backtest.horizons + 1)[:, None]
    for row, history in enumerate(backtest.histories):
        n = backtest.lengths[row]
        first = backtest.first_origins[row]
        features = np.stack([history.values, *history.covariates])
        windows = lag_windows(features, config.feature_lags)
        lagged, levels, scales, earlier_spread = _standardise(windows)
        level, scale = levels[0], scales[0]
        event_leads = lead_windows(history, n + len(steps), config.event_leads)
        event_scales = np.abs(event_leads).max(axis=0)
        design = _build_design_matrix(
            lagged, _safe_divide(event_leads, event_scales), config
        )

        label_origins = np.maximum(np.arange(n) - steps, 0)
        labels = _safe_divide(
            history.values - level[label_origins], scale[label_origins]
        )
        coef_path = _refit_strongest_feature(
            ridge_path(design[:, :n], labels, first), design[:, :n], labels
        )

        origins = np.arange(first - 1, n)
        predicted = (design[steps - 1, origins + steps] * coef_path).sum(axis=2)
        forecasts = level[origins] + scale[origins] * predicted
        state = {
            "coefficients": coef_path[:, -1],
            "recent": windows[:, -1, ::-1],
            "earlier_spread": earlier_spread,
            "event_sizes": event_scales,
            "seen": float(n),
        }
        params = {name: [value] * len(origins) for name, value in state.items()}
        backtest.record(
            np.full_like(origins, row), origins + 1, forecasts.T, "ridge", params
        )


def resume(params: Params, newer: History, config: ForecastConfig) -> np.ndarray:
    """Apply the saved coefficients to the lags and event leads of each new origin."""
    lags = config.feature_lags
    steps = np.arange(1, config.max_horizon + 1)[:, None]
    features = np.hstack(
        [params["recent"].reshape(-1, lags), [newer.values, *newer.covariates]]
    )
    windows = lag_windows(features, lags)[:, lags - 1 :]
    scaling_state = params["seen"][0] - 1, params["earlier_spread"][:, None]
    lagged, (level, *_), (scale, *_), _ = _standardise(windows, *scaling_state)

    origins = np.arange(len(level))
    aligned_history = replace(newer, event_offset=newer.event_offset + 1)
    event_leads = lead_windows(
        aligned_history, len(origins) + len(steps), config.event_leads
    )
    design = _build_design_matrix(
        lagged, _safe_divide(event_leads, params["event_sizes"]), config
    )
    coefficients = params["coefficients"].reshape(len(steps), 1, -1)
    return (
        level + scale * (design[steps - 1, origins + steps] * coefficients).sum(axis=2)
    ).T
