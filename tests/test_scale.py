"""Scalability tests for large and skewed data: physical plans and fallback code paths."""

import re
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tallycast import bloom, relational
from tallycast.operators import stored, tracks
from tallycast.operators.observations import resolve_cells
from tallycast.operators.series import build_series
from tallycast.queries.catalog import all_queries
from tallycast.session import STEPS_PER_TABLE_CHECKPOINT, checkpoint_step
from tallycast.sources.inputs import read_table
from tests.builders import CONFIG, month
from tests.comparison import assert_same_rows, physical_plan, run_sql, to_sorted_tuples

QUERIES = all_queries()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and half of those share one value."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).otherwise(row_id % 50).alias("key")
    value = when(row_id % 6 == 0, 7.0).otherwise(row_id * 37 % 1001).alias("value")
    return spark.range(30_001, numPartitions=4).select("id", key, value)


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_assigns_global_row_numbers_with_balanced_partitions(spread_out, skewed):
    numbered_df = relational.with_position(skewed, ["key", desc("id")])
    result = to_sorted_tuples(numbered_df, "position", "key", "id")
    expected = sorted((row[1:] for row in result), key=lambda row: (row[0], -row[1]))
    assert result == [
        (position, *row) for position, row in enumerate(expected, start=1)
    ]
    assert largest_partition_share(numbered_df) < 0.25


def test_median_is_exact_with_hot_key_and_ties(spread_out, skewed):
    groups = skewed.toPandas().groupby("key").value
    medians = relational.exact_median(skewed, ["key"], "value", "median")
    assert to_sorted_tuples(medians) == [
        (key, median(values)) for key, values in groups
    ]


def test_group_stats_avoid_partition_skew(spread_out, skewed):
    stats_df = relational.with_group_stats(
        skewed, ["key"], [F.count("*").alias("n")], "id"
    )
    counts = to_sorted_tuples(stats_df.groupBy("key", "n").count())
    assert counts[0] == (0, 10_401, 10_401) and all(
        n == count for _, n, count in counts
    )
    assert largest_partition_share(stats_df) < 0.25


def test_deduplicates_oversized_series_before_packing(skewed):
    df = skewed.select(
        *(col("key").alias("series_id"), lit(month(0)).alias("period")),
        *(lit("Units").alias("feature"), "value", col("id").alias("loaded_at")),
    )
    group_sizes = df.groupBy("series_id").agg(F.count("*").alias("n_rows"))
    deduplicated_df = relational.collapse_oversized_groups(
        df, group_sizes, resolve_cells
    )
    assert to_sorted_tuples(deduplicated_df.where("series_id = 0"), "loaded_at") == [
        (30_000,)
    ]
    assert deduplicated_df.count() == 30_001 - 10_400


def test_build_series_is_lazy_with_one_scan_and_one_shuffle(spark, dirty_dir):
    observations = read_table(spark, dirty_dir, "observations")
    sc = spark.sparkContext
    sc.setJobGroup("planning", "building the plan of the series")
    plan = physical_plan(build_series(observations, CONFIG))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (plan.count("FileScan"), len(re.findall(r"\bExchange ", plan))) == (1, 1)
    assert not sc.statusTracker().getJobIdsForGroup("planning")


def test_deduplicates_skewed_series_before_and_after_shuffle(skewed, monkeypatch):
    monkeypatch.setattr(tracks, "BYTES_AT_ONCE", 100_000)
    monkeypatch.setattr(relational, "MAX_ROWS_TO_PACK", 20)
    row_id = col("id")
    is_hot_key = col("key") == 0
    observations = skewed.select(
        *(col("key").cast("string").alias("series_id"), lit("Units").alias("feature")),
        when(is_hot_key, row_id % 7).otherwise(0).cast("int").alias("t"),
        *(
            timestamp_seconds(row_id % 1000).cast("timestamp_ntz").alias("loaded_at"),
            "value",
        ),
    )
    packed_df = observations.mapInArrow(
        tracks._deduplicate_and_pack, tracks.PIECES_SCHEMA
    ).where("series_id = '0'")
    assert to_sorted_tuples(packed_df.select(F.size("rows"))) == [(7,)] * 4

    rows_by_series = dict(
        tracks.collect_tracks(observations).select("series_id", "rows").collect()
    )
    hot_key_rows = to_sorted_tuples(
        observations.where("series_id = '0'"), "t", "loaded_at", "value"
    )
    assert rows_by_series["0"] == [
        max(row for row in hot_key_rows if row[0] == t) for t in range(7)
    ]
    assert len(rows_by_series) == 50 and len(rows_by_series["1"]) == 4


def test_size_estimates_stay_bounded_across_iterations(spark):
    state = spark.range(10).select((col("id") + 1).alias("key"))
    for step in range(STEPS_PER_TABLE_CHECKPOINT):
        state = checkpoint_step(state.join(state, "key"), step)
    assert state.count() == 10
    assert (
        int(state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 10**5
    )


@pytest.mark.parametrize(
    ("name", "listed_groups"),
    [
        ("prepare_panel", 1000),
        ("latest_forecasts", 1000),
        ("rerun_changes", 1),
        ("best_method", 1),
    ],
)
def test_large_table_fallbacks_match_reference_sql(
    spark, spread_out, monkeypatch, dirty_dir, name, listed_groups
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(relational, "MAX_ROWS_TO_PACK", 51)
    monkeypatch.setattr(relational, "MAX_LISTED_GROUPS", listed_groups)
    result = QUERIES[name](spark, dirty_dir)
    assert "Broadcast" not in physical_plan(result)
    assert_same_rows(result, run_sql(name, dirty_dir))


@pytest.mark.parametrize(
    ("name", "n_shuffles", "n_python_steps"),
    [
        ("supervised_dataset", 1, 0),
        ("arima_forecast", 1, 1),
        ("prediction_intervals", 1, 0),
    ],
)
def test_per_series_operations_add_no_shuffle(
    spark, dirty_dir, name, n_shuffles, n_python_steps
):
    plan = physical_plan(QUERIES[name](spark, dirty_dir))
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert plan.count("EvalPython") == n_python_steps
    assert re.search(r"PushedFilters: .*EqualTo\((domain,devices|coverage,0.8)\)", plan)


def test_stored_rows_are_shuffled_once_without_broadcast(
    spark, spread_out, monkeypatch, dirty_dir
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    result = QUERIES["select_preferred_method"](spark, dirty_dir)
    # One exchange is for the packed rows, the other for the list of selected methods.
    assert len(re.findall(r"\bExchange ", physical_plan(result))) == 2
    assert_same_rows(result, run_sql("select_preferred_method", dirty_dir))


def test_filters_most_unmatched_rows_before_shuffle_without_broadcast(
    spark, spread_out, monkeypatch, sample_dir
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    original_choose = stored._choose_after_packing
    counts = []

    def choose_spy(df, models, point):
        join_keys = models.drop("model_id").columns
        matched_df = relational.join_null_safe(df, models, join_keys, "left_semi")
        counts.extend([df.count(), matched_df.count()])
        return original_choose(df, models, point)

    monkeypatch.setattr(stored, "_choose_after_packing", choose_spy)
    result = QUERIES["select_preferred_method"](spark, sample_dir)
    assert_same_rows(result, run_sql("select_preferred_method", sample_dir))
    n_points = (
        read_table(spark, sample_dir, "stored_forecasts")
        .where("coverage = 0.8")
        .count()
    )
    n_shuffled, n_matched = counts
    assert n_matched < n_points / 2 and n_shuffled - n_matched < 0.02 * (
        n_points - n_matched
    )


@pytest.mark.parametrize(
    ("filter_bytes", "least", "most"),
    [(2**25, 0, 0.01), (10_000, 0.1, 0.2), (4000, 1, 1)],
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, filter_bytes, least, most
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    is_match = col("id") % 5 == 0
    df = spark.range(100_000).withColumn("label", when(col("id") % 3 > 0, "x"))
    filtered_df = bloom.bloom_prefilter(df, df.where(is_match), ["label", "id"])
    n_matched, n_false_positives = filtered_df.select(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert n_matched == 20_000 and least <= n_false_positives / 80_000 <= most
    assert "Exchange" not in physical_plan(filtered_df)
    assert bloom.bloom_prefilter(df, df.limit(0), ["id"]).isEmpty()


def test_salted_join_distributes_hot_key_across_partitions(spark, spread_out):
    df = spark.range(4000).withColumn("key", greatest(col("id") - 3000, lit(0)))
    group_sizes = df.where("key < 900").groupBy("key").count()
    joined_df = relational.join_salted(df, group_sizes, ["key"], "id", "left")
    assert to_sorted_tuples(joined_df.groupBy(col("count").alias("size")).count()) == [
        *((None, 100), (1, 899), (3001, 3001))
    ]
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 800
    )
