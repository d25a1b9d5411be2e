"""Tests for applying user-defined steps and functions per series or group."""

import numpy as np
import pandas as pd

from tallycast.operators.grouped import apply_series_steps, apply_per_group
from tallycast.queries import forecasting
from tests.brute_force import NODE_KEY, assert_close
from tests.builders import make_df, make_series_df
from tests.comparison import run_sql, to_sorted_tuples


def test_step_error_aborts_only_the_failing_series(spark):
    def validate_and_sum(series):
        if series.values[0] < 0:
            raise KeyError
        series.results["total"] = series.values.sum()

    def record_last_value(series):
        is_mistyped = series.series_id == "mistyped"
        series.results["last"] = "not a number" if is_mistyped else series.values[-1]

    series_df = make_series_df(
        spark, {"good": [1, 2, 4], "negative": [-1, 5], "mistyped": [1, 1]}
    )
    steps = {"Check": validate_and_sum, "Describe": record_last_value}
    result_df = apply_series_steps(series_df, steps, "total double, last double")
    good, mistyped, negative = to_sorted_tuples(result_df)
    assert good == ("good", False, None, None, 7, 4)
    assert negative == ("negative", True, "Check", "KeyError", None, None)
    assert mistyped[1:3] + mistyped[4:] == (True, "Describe", None, None)


def test_growth_and_launch_counts(spark, dirty_dir, sample_dir):
    for data_dir in (dirty_dir, sample_dir):
        result = (
            forecasting.guarded_series_apply(spark, data_dir)
            .toPandas()
            .set_index("series_id")
        )
        targets = run_sql("panel_targets", data_dir).to_pandas().sort_values("period")
        launches = (
            run_sql("event_calendar", data_dir).to_pandas().query("value > 0").series_id
        )
        assert len(result) == targets.series_id.nunique()
        for series_id, values in targets.groupby("series_id").value:
            row = result.loc[series_id]
            failed_step = (
                "CheckLength"
                if len(values) < 13
                else "TakeLogs" if values.min() <= 0 else None
            )
            assert (row.failed, row.step, bool(row.message)) == (
                bool(failed_step),
                failed_step,
                bool(failed_step),
            )
            if failed_step:
                assert np.isnan([row.growth, row.n_launches]).all()
            else:
                slope = np.polyfit(np.arange(len(values)), np.log(values), 1)[0]
                assert np.isclose(row.growth, np.exp(slope), rtol=1e-10)
                assert row.n_launches == (launches == series_id).sum()


def test_apply_per_group_sorts_input_and_allows_any_output_row_count(spark):
    def find_increases(columns: dict) -> pd.DataFrame:
        group = pd.DataFrame(columns)
        return group.assign(rise=group.value.diff(), first=group.loc[0, "value"]).query(
            "rise > 0"
        )

    rows = [("a", 3, 9.0), ("a", 1, 1.0), ("a", 2, 4.0), ("b", 1, 5.0)]
    null_key_rows = [(None, 1, None), (None, 2, 1.0), (None, 3, 3.0), (None, 3, 3.0)]
    df = make_df(spark, "key string, t int, value double", rows + null_key_rows)
    result_df = apply_per_group(
        df, ["key"], find_increases, "t int, rise double, first double"
    )
    assert to_sorted_tuples(result_df) == [
        (None, 3, 2, None),
        ("a", 2, 3, 1),
        ("a", 3, 5, 1),
    ]


def test_bias_streaks(spark, dirty_dir):
    keys = [*NODE_KEY, "horizon"]
    forecasts = (
        run_sql("select_preferred_method", dirty_dir)
        .to_pandas()
        .sort_values([*keys, "period"])
    )
    forecasts = forecasts.assign(error=forecasts.forecast - forecasts.actual).dropna(
        subset="error"
    )
    expected = (
        forecasts.assign(streak=np.sign(forecasts.error).diff().ne(0).cumsum())
        .groupby([*keys, "streak"], dropna=False, as_index=False)
        .agg(
            first_period=("period", "min"),
            last_period=("period", "max"),
            n_periods=("period", "size"),
            total_error=("error", "sum"),
        )
    )
    result = forecasting.apply_per_group(spark, dirty_dir).toPandas()
    streak_keys = [*keys, "first_period", "last_period"]
    assert_close(result, expected, ["n_periods", "total_error"], streak_keys)
