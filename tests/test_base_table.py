"""Test that the base forecast table stores forecast paths and explodes them into rows on read."""

import math
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest

from tallycast.operators import intervals
from tallycast.operators.modelling import extract_backtest_paths
from tallycast.operators.paths import to_paths
from tallycast.plans.base_forecasts import run_base_forecasts
from tallycast.plans.runs import RunStore
from tallycast.queries.defaults import QUARTERLY, RUN, WEEKLY
from tests.builders import (
    CONFIG,
    make_df,
    month,
    make_observations_df,
    make_seasonal_sales,
)
from tests.comparison import assert_same_rows
from tests.test_intervals import POINTS_SCHEMA


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Return the directory of a store holding one run of three series with three methods each."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    series_ids = ("A||A1||E", "A||A1||W", "A||A1||Total")
    targets = {
        series_id: make_seasonal_sales(40, seed)
        for seed, series_id in enumerate(series_ids)
    }
    run_base_forecasts(
        make_observations_df(spark, targets), RunStore(spark, store_dir), RUN, CONFIG
    )
    return store_dir


def test_path_is_stored_as_one_row_and_exploded_on_read(spark, folder):
    store = RunStore(spark, folder)
    assert spark.read.parquet(f"{folder}/base_forecasts").count() == 3 * 3 * 12
    expected_df = intervals.with_intervals(
        extract_backtest_paths(store.models.read(), CONFIG), CONFIG
    )
    stored_df = store.base_forecasts.read()
    assert_same_rows(
        stored_df.drop("end_time"), RUN.stamp(expected_df).drop("end_time"), atol=0
    )


@pytest.mark.parametrize(
    ("config", "period"),
    [
        (CONFIG, month),
        (CONFIG, lambda t: month(t) - timedelta(days=1)),
        (QUARTERLY, lambda t: month(3 * t)),
        (WEEKLY, lambda t: date(1969, 10, 6) + timedelta(weeks=t)),
    ],
)
def test_batched_intervals_match_reference_for_short_paths_with_gaps_and_non_finite_values(
    spark, config, period
):
    rng = np.random.default_rng(0)
    config = replace(config, coverages=(0.1, 0.5, 0.95))
    actuals = [None, None, 1.0, 1.0, math.inf, math.nan, *rng.normal(size=20).tolist()]
    rows = [
        (
            str(length),
            "1",
            "E",
            horizon,
            period(t),
            actuals[rng.integers(len(actuals))],
            0.5,
        )
        for length in (1, 6, 20, 32)
        for horizon in (1, 2, 7)
        for t in range(length)
        if rng.random() < 0.85
    ]
    paths = to_paths(make_df(spark, POINTS_SCHEMA, rows))
    batched = intervals.explode_intervals(intervals.with_widths(paths, config))
    assert_same_rows(batched, intervals.with_intervals(paths, config), atol=0)
