"""Test that the attempt log derives base forecast row counts from forecast path lengths."""

from tallycast.plans.base_forecasts import run_base_forecasts
from tallycast.plans.resume import build_attempt_log
from tallycast.plans.runs import RunStore
from tallycast.queries.defaults import RUN
from tallycast.sources.tables import AppendTable
from tests.builders import CONFIG, make_observations_df, make_seasonal_sales
from tests.comparison import physical_plan, to_sorted_tuples


def test_counts_base_forecast_rows_without_exploding_paths(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    assert store.base_forecasts.count_rows().isEmpty()
    targets = {
        "A||A1||E": make_seasonal_sales(40, seed=0),
        "A||A1||W": make_seasonal_sales(5, seed=1),
    }
    forecasts_df = run_base_forecasts(
        make_observations_df(spark, targets), store, RUN, CONFIG
    )
    log_df = build_attempt_log(store, RUN)
    expected = to_sorted_tuples(forecasts_df.groupBy("series_id").count())
    assert "Generate" not in physical_plan(log_df)
    assert to_sorted_tuples(log_df, "series_id", "n_rows") == expected

    AppendTable(spark, f"{tmp_path}/base_forecasts").append("plain", forecasts_df)
    assert to_sorted_tuples(store.base_forecasts.count_rows()) == [
        (series_id, 2 * n) for series_id, n in expected
    ]
