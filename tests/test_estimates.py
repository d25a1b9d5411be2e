"""Test that queries with approximate or non-unique results stay within their error bounds."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tallycast.operators.observations import estimate_active_series
from tallycast.queries import evaluation, inputs, selection
from tests.brute_force import NODE_KEY, assert_close
from tests.builders import CONFIG, month
from tests.comparison import run_sql, to_sorted_tuples

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])


def brute_force_min_mse(errors: np.ndarray) -> float:
    """Return the minimum MSE over convex combinations of methods by solving every subset."""
    losses = []
    for size in range(1, errors.shape[1] + 1):
        for subset in map(np.array, combinations(errors.T, size)):
            directions = (subset[1:] - subset[0]).T
            scale = np.maximum(np.linalg.norm(directions, axis=0), 1e-300)
            free_weights = np.linalg.lstsq(directions / scale, -subset[0])[0] / scale
            weights = np.append(1 - free_weights.sum(), free_weights)
            losses += [np.mean((weights @ subset) ** 2)] if weights.min() >= 0 else []
    return min(losses)


@parametrize_datasets
def test_fitted_weights_minimize_mse(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = selection.fitted_ensemble_weights(spark, data_dir).toPandas()
    ensembles_by_node = dict(
        list(result.fillna("<null>").sort_values("method").groupby(NODE_KEY))
    )
    rows = (
        run_sql("validation_errors", data_dir)
        .to_pandas()
        .fillna(dict.fromkeys(NODE_KEY, "<null>"))
    )
    assert len(ensembles_by_node) > 5
    for node, group in rows.groupby(NODE_KEY):
        cases = group.pivot(
            index=["period", "horizon"], columns="method", values="miss"
        ).dropna()
        if cases.shape[1] < 2 or cases.empty:
            continue
        ensemble = ensembles_by_node.pop(node)
        errors = cases.to_numpy()
        assert ensemble.method.tolist() == cases.columns.tolist()
        assert set(ensemble.n_cases) == {len(cases)}
        assert ensemble.weight.min() >= 0 and ensemble.weight.sum() == pytest.approx(
            1, abs=1e-12
        )
        actual_mse = np.mean((errors @ ensemble.weight) ** 2)
        min_mse = pytest.approx(brute_force_min_mse(errors), rel=1e-8, abs=1e-7)
        assert [*set(ensemble.mse), actual_mse] == [min_mse, min_mse]
    assert not ensembles_by_node


@parametrize_datasets
def test_error_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = run_sql("latest_forecasts", data_dir).to_pandas().query("actual != 0")
    errors = ((rows.forecast - rows.actual).abs() / rows.actual.abs()).dropna()
    groups = errors.groupby([rows.method, rows.horizon])
    result = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert len(result) == 4 * groups.ngroups
    for method, horizon, probability, n, quantile in result:
        values = groups.get_group((method, horizon))
        assert n == len(values)
        assert (values < quantile).sum() <= (probability + 0.001) * n + 1
        assert (values <= quantile).sum() >= (probability - 0.001) * n - 1


def test_small_series_counts_are_exact(spark, dirty_dir):
    rows = pd.read_parquet(f"{dirty_dir}/observations.parquet").dropna()
    active = rows[np.isfinite(rows.value) & (rows.value != 0)]
    yearly = active.assign(
        fiscal_year=active.period.map(lambda day: day.year + (day.month > 6))
    )
    keys = ["domain", "feature", "fiscal_year"]
    groups = pd.concat([yearly, active]).groupby(keys, dropna=False, as_index=False)
    expected = groups.series_id.agg(n_rows="size", n_series="nunique")
    result = inputs.approx_series_counts(spark, dirty_dir).toPandas()
    assert_close(result, expected, ["n_rows", "n_series"], keys)


def test_large_series_counts_are_close_and_ignore_duplicates_and_order(spark):
    rows = spark.range(150_000, numPartitions=1).select(
        col("id").cast("string").alias("series_id"),
        *(lit("devices").alias("domain"), lit("Units").alias("feature")),
        *(lit(month(0)).alias("period"), lit(1.0).alias("value")),
    )
    baseline = to_sorted_tuples(
        estimate_active_series(rows, CONFIG), "fiscal_year", "n_series"
    )
    with_duplicates = estimate_active_series(rows.union(rows).repartition(7), CONFIG)
    assert [count for _, count in baseline] == pytest.approx([150_000] * 2, rel=0.03)
    assert to_sorted_tuples(with_duplicates, "fiscal_year", "n_series") == baseline
