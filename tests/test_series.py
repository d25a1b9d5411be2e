"""Tests for series preparation, features and prediction intervals on small, hand-checkable inputs."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from tallycast import Frequency
from tallycast.models import regression
from tallycast.models.backtest import History
from tallycast.operators.features import supervised_dataset
from tallycast.operators.intervals import with_intervals
from tallycast.operators.paths import to_paths
from tallycast.operators.series import pivot_features, prepare_series
from tallycast.plans.preparation import prepare
from tests.builders import (
    CONFIG,
    make_df,
    month,
    make_observation_rows,
    make_seasonal_sales,
)
from tests.comparison import to_sorted_tuples


@pytest.fixture(scope="module")
def observations(spark):
    rows = [
        *make_observation_rows("gap", [..., 10, ..., 30]),
        *make_observation_rows("gap", [1, 2, 3, 4], "Units"),
        *make_observation_rows("single", [5]),
        *make_observation_rows("single", [1, ..., 0], "Launch", start=6),
        *make_observation_rows("single_wide", [5]),
        *make_observation_rows("single_wide", [1], "Units"),
        *make_observation_rows("cancel", [5, -5]),
        *make_observation_rows("zero_target", [0, None]),
        *make_observation_rows("zero_target", [1, 1], "Price"),
        *make_observation_rows("no_target", [1, 2, 3, 4], "Units"),
    ]
    return make_df(spark, "observations", rows)


def test_prepare_trims_fills_and_counts_series_and_preserves_calendars(observations):
    prepared = prepare(observations, CONFIG)
    assert prepared.counts == {
        "read": 6,
        "with_target": 5,
        "not_singleton": 4,
        "kept": 3,
    }
    assert to_sorted_tuples(prepared.series, "series_id", "first_period", "values") == [
        ("gap", month(1), [10, 0, 30]),
        ("single_wide", month(0), [5]),
        ("zero_target", month(0), [0, 0]),
    ]
    calendar = to_sorted_tuples(prepared.calendar, "period", "value")
    assert calendar == [(month(6), 1), (month(7), None), (month(8), 0)]


def test_target_only_screening_with_custom_fill_value(observations):
    config = replace(CONFIG, screen_target_only=True, fill_value=-1.0)
    series = prepare_series(observations, config)
    assert to_sorted_tuples(series, "series_id", "values") == [
        ("gap", [10, -1, 30]),
        ("single_wide", [5]),
    ]


def test_pivots_features_to_columns(observations):
    series = prepare_series(observations, CONFIG)
    wide_df = pivot_features(series, ["Units", "Price"], CONFIG.frequency)
    assert to_sorted_tuples(wide_df.filter("period = '2014-02-01'")) == [
        ("gap", month(1), 2, None),
        ("zero_target", month(1), None, 1),
    ]


def test_quarterly_resampling_drops_partial_quarters_but_keeps_calendar_events(spark):
    rows = [
        *make_observation_rows("long", range(1, 11), start=1),
        *make_observation_rows("long", [1, 0, 0, 0, 1], "Launch", start=2),
        *make_observation_rows("short", [1, 2, 3], start=1),
    ]
    config = replace(
        CONFIG, frequency=Frequency.QUARTERLY, source_frequency=Frequency.MONTHLY
    )
    (series,) = prepare_series(make_df(spark, "observations", rows), config).collect()
    assert (series.first_period, series.last_period) == (
        date(2014, 4, 1),
        date(2014, 7, 1),
    )
    assert series["values"] == [3 + 4 + 5, 6 + 7 + 8]
    assert (series.calendar_start, series.events) == (
        date(2014, 1, 1),
        [("Launch", [1, 0, 1])],
    )


def test_regression_kernel_features_match_supervised_dataset(spark):
    target = make_seasonal_sales(20, 1)
    units = make_seasonal_sales(20, 2)
    launches = [1, None, 0, 2] * 5
    rows = [
        *make_observation_rows("a", target),
        *make_observation_rows("a", units, "Units"),
        *make_observation_rows("a", launches, "Launch", start=10),
    ]
    series = prepare_series(make_df(spark, "observations", rows), CONFIG)
    history = History(
        target, [units], [np.array(launches, dtype=float)], event_offset=10
    )
    lags = regression.lag_windows(np.stack([target, units]), 12)
    leads = regression.lead_windows(history, 32, 6)
    period_index = {month(t): t for t in range(32)}
    for row in supervised_dataset(series, CONFIG).collect():
        kernel_lags = lags[:, period_index[row.origin]].ravel()
        np.testing.assert_array_equal(np.array(row.lags, float), kernel_lags)
        assert [lead or 0 for lead in row.leads] == leads[
            period_index[row.period]
        ].tolist()


def test_interval_widths_use_only_errors_known_at_origin(spark):
    rows = [
        ("A", "A1", "E", 1, month(t), y, 10.0)
        for t, y in enumerate([12, 6, 11, 3, None])
    ]
    schema = """product string, line string, region string, horizon int, period date,
                actual double, forecast double"""
    paths = to_paths(make_df(spark, schema, rows))
    intervals = with_intervals(paths, replace(CONFIG, min_errors=2))
    result = to_sorted_tuples(intervals, "coverage", "period", "width")
    expected = [None, None, 3.6, 3.2, 5.2, None, None, 3.9, 3.8, 6.55]
    assert [width for _, _, width in result] == pytest.approx(expected)
