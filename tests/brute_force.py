"""Naive single-machine reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd

NODE_KEY = ["product", "line", "region"]
SYSTEM_KEY = ["horizon", "period"]


def build_summing_matrix(nodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the summing matrix (nodes by bottom nodes) and a boolean mask of the bottom nodes."""
    is_bottom = (nodes[NODE_KEY] != "Total").all(axis=1).to_numpy()
    summing_matrix = np.ones((len(nodes), is_bottom.sum()), dtype=bool)
    for name in NODE_KEY:
        codes = nodes[name].factorize()[0]
        is_total = (nodes[name] == "Total").to_numpy()
        summing_matrix &= is_total[:, None] | (codes[:, None] == codes[is_bottom])
    return summing_matrix.astype(float), is_bottom


def reconcile(base: pd.DataFrame) -> pd.DataFrame:
    """Return bottom-level forecasts reconciled by dense least squares per horizon and period."""
    reconciled = []
    for _, nodes in base.groupby(SYSTEM_KEY):
        summing_matrix, is_bottom = build_summing_matrix(nodes)
        scale = 1 / np.sqrt(nodes["variance"].to_numpy())
        design = summing_matrix * scale[:, None]
        target = nodes["forecast"].to_numpy() * scale
        inverse = np.linalg.inv(design.T @ design)
        solution = np.zeros(is_bottom.sum())
        for _ in range(4):
            solution += inverse @ (design.T @ (target - design @ solution))
        bottom = nodes[is_bottom]
        reconciled.append(
            bottom.assign(base_forecast=bottom["forecast"], forecast=solution)
        )
    return pd.concat(reconciled)


def reconcile_exactly(nodes: pd.DataFrame) -> pd.DataFrame:
    """Reconcile one horizon and period by Gauss-Jordan elimination in exact rational arithmetic."""
    summing_matrix, is_bottom = build_summing_matrix(nodes)
    summing_matrix = summing_matrix.astype(int).astype(object)
    weighted = summing_matrix.T * [
        1 / Fraction(variance) for variance in nodes["variance"]
    ]
    system = np.column_stack(
        [weighted @ summing_matrix, weighted @ list(map(Fraction, nodes["forecast"]))]
    )
    for pivot in range(len(system)):
        pivot_row = system[pivot] / system[pivot, pivot]
        system -= np.outer(system[:, pivot], pivot_row)
        system[pivot] = pivot_row
    return nodes[is_bottom].assign(forecast=system[:, -1].astype(float))


def with_variances(base: pd.DataFrame) -> pd.DataFrame:
    """Add a variance per node and horizon, estimated from forecast errors over all periods."""
    squares = base.assign(
        error=(base.actual - base.forecast) ** 2, size=base.forecast**2
    )
    means = squares.groupby([*NODE_KEY, "horizon"])[["error", "size"]].transform("mean")
    return _with_floored_variance(
        base, means["error"].fillna(means["size"]), ["horizon"]
    )


def with_past_variances(base: pd.DataFrame) -> pd.DataFrame:
    """Add a variance per row, estimated from the errors known at its forecast origin."""
    past_errors = errors_known_at_origin(
        base, [*NODE_KEY, "horizon"], pd.DateOffset(months=1)
    )
    mse = past_errors.map(lambda errors: np.mean(errors**2) if errors.size else np.nan)
    return _with_floored_variance(base, mse.fillna(base.forecast**2), SYSTEM_KEY)


def _with_floored_variance(
    base: pd.DataFrame, variance: pd.Series, keys: list[str]
) -> pd.DataFrame:
    positive = variance.where(variance > 0)
    floor = positive.groupby([base[key] for key in keys]).transform("min")
    return base.assign(variance=positive.fillna(floor).fillna(1.0))


def filter_complete_periods(base: pd.DataFrame) -> pd.DataFrame:
    n_nodes = base.drop_duplicates([*NODE_KEY, "horizon"]).groupby("horizon").size()
    return base[
        base.groupby(SYSTEM_KEY).forecast.transform("count")
        == base.horizon.map(n_nodes)
    ]


def errors_known_at_origin(
    df: pd.DataFrame, keys: Sequence[str], step: pd.DateOffset
) -> pd.Series:
    """For each row, return its group's absolute errors up to and including its forecast origin."""
    period = pd.to_datetime(df["period"])
    origin = period.groupby(df["horizon"]).transform(
        lambda dates: dates - step * int(dates.name)
    )
    period = period.to_numpy()
    origin = origin.to_numpy()
    abs_error = (df["actual"] - df["forecast"]).abs().to_numpy()
    past_errors = np.empty(len(df), dtype=object)
    for group_indices in df.groupby(list(keys), dropna=False).indices.values():
        valid_indices = group_indices[~np.isnan(abs_error[group_indices])]
        for i in group_indices:
            past_errors[i] = abs_error[
                valid_indices[period[valid_indices] <= origin[i]]
            ]
    return pd.Series(past_errors, df.index)


def assert_intervals(
    df: pd.DataFrame, keys: Sequence[str], step: pd.DateOffset
) -> None:
    """Assert that ``width`` and any bounds match the quantiles of past errors in ``df``."""
    past_errors = errors_known_at_origin(df, [*keys, "horizon", "coverage"], step)
    expected_widths = [
        (
            np.interp(
                coverage * (errors.size - 1), np.arange(errors.size), np.sort(errors)
            )
            if errors.size >= 4
            else np.nan
        )
        for errors, coverage in zip(past_errors, df["coverage"])
    ]
    assert not np.isnan(expected_widths).all()
    np.testing.assert_allclose(df["width"], expected_widths, rtol=1e-9, atol=1e-9)
    if "lower_bound" in df:
        np.testing.assert_array_equal(df["lower_bound"], df["forecast"] - df["width"])
        np.testing.assert_array_equal(df["upper_bound"], df["forecast"] + df["width"])


def assert_close(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    columns: Sequence[str] = ("forecast",),
    keys: Sequence[str] = (*NODE_KEY, *SYSTEM_KEY),
    atol: float = 1e-4,
) -> None:
    """Assert that both DataFrames have the same unique keys and approximately equal ``columns``."""
    merged = actual.merge(
        expected, on=list(keys), suffixes=("", "_expected"), validate="1:1"
    )
    assert len(merged) == len(actual) == len(expected) > 0
    for name in columns:
        np.testing.assert_allclose(
            merged[name], merged[f"{name}_expected"], 1e-9, atol, err_msg=name
        )
