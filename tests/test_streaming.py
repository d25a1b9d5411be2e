"""Test that streams match batch results regardless of order, batching, duplicates and restarts."""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallycast.queries.defaults import read_preferred_paths
from tallycast.sources.inputs import stream_table
from tallycast.streaming.observations import (
    CurrentObservations,
    IntervalAlerts,
    LevelTotals,
    RollingForecasts,
)
from tallycast.streaming.progress import RunProgress
from tallycast.streaming.serving import LastGoodForecasts
from tests.builders import (
    CONFIG,
    make_arrow_table,
    make_df,
    month,
    make_observation_rows,
)
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples

JOBS = {
    "stream_observation_upsert": lambda spark, output_dir, _: CurrentObservations(
        spark, output_dir, CONFIG
    ),
    "stream_level_totals": lambda spark, output_dir, _: LevelTotals(
        spark, output_dir, CONFIG
    ),
    "stream_rolling_forecast": lambda spark, output_dir, _: RollingForecasts(
        spark, output_dir, CONFIG
    ),
    "stream_interval_alerts": lambda spark, output_dir, data_dir: IntervalAlerts(
        read_preferred_paths(spark, data_dir), output_dir, CONFIG
    ),
    "stream_run_progress": lambda spark, output_dir, _: RunProgress(spark, output_dir),
    "stream_last_good_forecasts": lambda spark, output_dir, _: LastGoodForecasts(
        spark, output_dir
    ),
}
OUTCOME_JOBS = ("stream_run_progress", "stream_last_good_forecasts")


def run_with_a_stop(spark, tmp_path, dirty_dir, name):
    """Stream three shuffled, overlapping files, restarting once after a pre-commit failure."""
    table_name = "series_outcomes" if name in OUTCOME_JOBS else "observations"
    source_table = pq.read_table(f"{dirty_dir}/{table_name}.parquet")
    input_dir = tmp_path / "in" / f"{table_name}.parquet"
    input_dir.mkdir(parents=True)
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(source_table.num_rows), 3
    )

    def stage_batch(batch_id: int):
        indices_with_duplicates = np.append(
            batch_indices[batch_id], batch_indices[0][:50]
        )
        pq.write_table(
            source_table.take(indices_with_duplicates),
            input_dir / f"{batch_id}.parquet",
        )
        return stream_table(
            spark, str(input_dir.parent), table_name, max_files_per_batch=1
        )

    job = JOBS[name](spark, f"{tmp_path}/out", dirty_dir)
    job.catch_up(stage_batch(0))

    def update_then_fail(batch, update=job.update):
        update(batch)
        raise ConnectionError("stopped before the batch was committed")

    job.update = update_then_fail
    with pytest.raises(StreamingQueryException):
        job.catch_up(stage_batch(1))

    restarted_job = JOBS[name](spark, f"{tmp_path}/out", dirty_dir)
    return restarted_job.catch_up(stage_batch(2))


@pytest.fixture(scope="module")
def running(spark, background, tmp_path_factory, dirty_dir) -> dict:
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    return {
        name: background.submit(run_with_a_stop, spark, job_dir, dirty_dir, name)
        for name, job_dir in job_dirs.items()
    }


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_matches_batch_result(running, dirty_dir, name):
    assert_same_rows(running[name].result(), run_sql(name, dirty_dir))


def test_active_stream_output_is_visible_to_other_readers(spark, tmp_path):
    input_dir = tmp_path / "observations.parquet"
    input_dir.mkdir()
    writer, reader = (
        RollingForecasts(spark, f"{tmp_path}/out", CONFIG) for _ in range(2)
    )
    query = writer.start(
        stream_table(spark, str(tmp_path), "observations"), "0 seconds"
    )
    try:
        for start, value, expected in [(5, 6.0, 6.0), (0, 100.0, 2.0), (6, 3.0, 3.0)]:
            # Write to a temporary path and rename so the stream never sees a partial file.
            arrow_table = make_arrow_table(
                "observations", make_observation_rows("a", [value], start=start)
            )
            pq.write_table(arrow_table, tmp_path / "next")
            (tmp_path / "next").rename(input_dir / f"{start}.parquet")
            query.processAllAvailable()
            assert to_sorted_tuples(reader.read(), "forecast") == [(expected,)] * 12
    finally:
        query.stop()


def test_restating_series_writes_only_ancestor_totals(spark, tmp_path):
    series_ids = [
        f"{product}||{line}||{region}"
        for product in "AB"
        for line in "12"
        for region in "EW"
    ]
    job = LevelTotals(spark, str(tmp_path), CONFIG)
    job.update(
        make_df(
            spark,
            "observations",
            [row for i in series_ids for row in make_observation_rows(i, [1.0] * 3)],
        )
    )
    job.update(
        make_df(spark, "observations", make_observation_rows("A||1||E", [5.0], start=1))
    )
    latest_write_dir = max((tmp_path / "totals").iterdir())
    written_rows = to_sorted_tuples(
        spark.read.parquet(str(latest_write_dir)).drop(
            "node_level", "n_series", "write"
        )
    )
    assert written_rows == [
        ("A", "1", "Total", month(1), 6),
        ("A", "Total", "Total", month(1), 8),
        ("Total", "Total", "E", month(1), 8),
        ("Total", "Total", "Total", month(1), 12),
    ]


def test_served_forecasts_fall_back_to_last_successful_run_or_are_removed(
    spark, tmp_path
):
    job = LastGoodForecasts(spark, str(tmp_path))

    def apply_outcome(run_id: int, hour: int, forecast: float | None) -> list[tuple]:
        attempt = (
            "a",
            run_id,
            datetime(2021, 8, 1, hour),
            forecast is None,
            "avg",
            None,
            None,
        )
        forecasts = [(month(91), "1", None, forecast, "ets", 1, 0.8)]
        job.update(make_df(spark, "series_outcomes", [(*attempt, forecasts)]))
        return to_sorted_tuples(job.read(), "run_id", "forecast", "is_stale")

    assert apply_outcome(7, 1, 10.0) == [(7, 10, False)]
    assert apply_outcome(3, 5, 20.0) == [(3, 20, False)]
    assert apply_outcome(3, 9, None) == [(7, 10, True)]
    assert apply_outcome(3, 8, 30.0) == [(7, 10, True)]
    assert apply_outcome(7, 2, None) == []
