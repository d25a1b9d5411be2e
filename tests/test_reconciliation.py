"""Tests for the reconciliation solver against dense and exact solutions on small hierarchies."""

from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallycast.operators.paths import to_paths
from tallycast.queries.hierarchy import coherent_forecasts
from tallycast.session import checkpoint
from tests import brute_force
from tests.brute_force import NODE_KEY, SYSTEM_KEY
from tests.builders import LOADED_AT, month, write_tables

T = "Total"
COLUMNS = [*NODE_KEY, "forecast", "variance"]


def make_single_period_nodes(rows) -> pd.DataFrame:
    nodes = pd.DataFrame(rows, columns=COLUMNS).astype(
        {"forecast": float, "variance": float}
    )
    return nodes.assign(horizon=1, period=month(0))


def create_paths_df(spark, base_forecasts: pd.DataFrame):
    df = spark.createDataFrame(
        pa.Table.from_pandas(base_forecasts.astype({"horizon": "int32"}))
    )
    return checkpoint(to_paths(df, ["period", "forecast", "variance"]))


def make_ragged_hierarchy(
    seed: int, shape: tuple[int, int, int], n_periods: int = 3
) -> pd.DataFrame:
    """Build nodes at all eight aggregation levels, with shared line labels and ~25% missing per period."""
    rng = np.random.default_rng(seed)
    labels = (
        [T, *(f"{name}_{i}" for i in range(count))]
        for name, count in zip(NODE_KEY, shape)
    )
    rows = [
        (*node, rng.normal(10, 30), np.exp(rng.normal(0, 2)), horizon, month(t))
        for node, horizon, t in product(product(*labels), (1, 2), range(n_periods))
        if rng.random() < 0.75 or node == ("product_0", "line_0", "region_0")
    ]
    return pd.DataFrame(rows, columns=[*COLUMNS, *SYSTEM_KEY])


def test_reconciles_large_new_series_with_no_line_total_and_zero_error_totals(
    spark, tmp_path
):
    nodes = [
        *((T, T, T, 55_000_300, 55_000_300), (T, T, "E", 55_000_095, 55_000_095)),
        *((T, T, "W", 192, 190), ("A", T, T, 55_000_110, 55_000_110)),
        *(("A", "A1", "E", None, 50_000_000), ("A", "A1", "W", 100.5, 100)),
        *(("B", "B1", "E", 83, 80), ("B", "B1", "W", 74, 70)),
    ]
    stored_rows = [
        (*row[:3], month(80), 1, *row[3:], "ets", 1, 0.8, *[LOADED_AT] * 3)
        for row in nodes
    ]
    result = coherent_forecasts(
        spark, write_tables(tmp_path, stored_forecasts=stored_rows)
    ).toPandas()
    expected = [55_000_009.8444, 100.3299, 86.2725, 102.2622]
    assert result.sort_values(NODE_KEY).forecast.tolist() == pytest.approx(
        expected, abs=1e-4
    )


def brute_force_nonnegative_fit(nodes: pd.DataFrame) -> pd.DataFrame:
    """Solve weighted non-negative least squares by trying every subset of bottom-level nodes."""
    summing_matrix, is_bottom = brute_force.build_summing_matrix(nodes)
    scale = 1 / np.sqrt(nodes.variance.to_numpy())
    design = summing_matrix * scale[:, None]
    target = nodes.forecast.to_numpy() * scale
    n_bottom = is_bottom.sum()
    candidates = []
    subsets = (
        subset
        for size in range(n_bottom + 1)
        for subset in combinations(range(n_bottom), size)
    )
    for free_indices in map(list, subsets):
        values = np.zeros(n_bottom)
        values[free_indices] = np.linalg.lstsq(design[:, free_indices], target)[0]
        if values.min() >= 0:
            candidates.append(values)
    best = min(candidates, key=lambda values: np.sum((design @ values - target) ** 2))
    return nodes[is_bottom].assign(forecast=best)
