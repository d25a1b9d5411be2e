"""Test running quantiles on long paths against a full sort of all earlier errors at each point."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, size

from tallycast.operators import intervals
from tallycast.operators.paths import to_paths, to_rows
from tallycast.queries.defaults import WEEKLY
from tests.brute_force import NODE_KEY, assert_close, assert_intervals
from tests.builders import make_df

POINTS_SCHEMA = """product string, line string, region string, horizon int, period date, actual double,
            forecast double"""
ERROR_GENERATORS = {
    "noisy": lambda t, rng: rng.normal(),
    "growing": lambda t, rng: t,
    "shrinking": lambda t, rng: 1e6 / (t + 1),
    "tied": lambda t, rng: rng.integers(3),
    "mostly unknown": lambda t, rng: (
        rng.normal() if t > 300 and rng.random() < 0.1 else None
    ),
}


def make_long_paths(spark, n_weeks: int, horizons=(1, 40)):
    """Build paths for each error pattern, with about 10% of weeks missing and a two-year gap."""
    rng = np.random.default_rng(0)
    rows = [
        (
            pattern,
            "1",
            "E",
            horizon,
            date(1980, 1, 7) + timedelta(weeks=t),
            generate_error(t, rng),
            0.0,
        )
        for pattern, generate_error in ERROR_GENERATORS.items()
        for horizon in horizons
        for t in range(n_weeks)
        if rng.random() < 0.9 and not 500 < t < 600
    ]
    return to_paths(make_df(spark, POINTS_SCHEMA, rows))


def test_interval_widths_are_exact_on_long_paths(spark):
    paths = make_long_paths(spark, 1500)
    config = replace(WEEKLY, coverages=(0.02, 0.5, 0.8, 0.95))
    rows = intervals.with_intervals(paths, config).toPandas()
    assert len(rows) == 4 * to_rows(paths).count() > 4 * 10 * 1200
    assert_intervals(rows, NODE_KEY, pd.DateOffset(weeks=1))

    expected = rows[
        rows.period == rows.groupby(["product", "horizon"]).period.transform("max")
    ]
    latest_intervals = intervals.compute_latest_intervals(paths, config).toPandas()
    assert_close(
        latest_intervals,
        expected,
        ["width"],
        keys=["product", "horizon", "coverage"],
        atol=0,
    )


def test_sort_size_per_point_does_not_grow_with_path_length(spark, monkeypatch):
    max_sort_sizes = []

    def spy_to_rows(paths, index):
        sort_size = size("errors") + size(col("windows")[0]["window"])
        max_sort_sizes.append(
            paths.select(inline("spans")).agg(F.max(sort_size)).first()[0]
        )
        return to_rows(paths, index)

    monkeypatch.setattr(intervals, "to_rows", spy_to_rows)
    intervals.with_intervals(make_long_paths(spark, 8000, horizons=[1]), WEEKLY)
    assert max_sort_sizes[0] <= 2 * intervals.SHORT_SPAN_LENGTH + 4
