"""Worker outcomes: one row per attempt to forecast a series, with a nested array of forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    posexplode,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tallycast.functions.keys import STANDARD_HIERARCHY, Hierarchy
from tallycast.functions.numbers import normalize_actual
from tallycast.functions.text import message_pattern, parse_count
from tallycast.operators.series import screening_counts
from tallycast.relational import broadcast_if_small, get_latest_per_key

ATTEMPT_KEY = ("run_id", "series_id", "init_time")


def get_final_attempts(outcomes: DataFrame, *columns: str) -> DataFrame:
    """Return the key and the given ``columns`` of the latest attempt per run and series."""
    attempts = outcomes.select(*ATTEMPT_KEY, *columns)
    return get_latest_per_key(attempts, ["run_id", "series_id"], order=["init_time"])


def get_latest_run(runs: DataFrame) -> Row | None:
    """Return the most recently started run, or None if there are no runs."""
    return runs.orderBy(desc("start_time"), desc("run_id")).first()


def get_run_status(outcomes: DataFrame, run_id: int | None) -> DataFrame:
    """Return the final attempt's ``failed`` flag for each series attempted in a run."""
    attempts = get_final_attempts(outcomes.filter(col("run_id") == run_id), "failed")
    return attempts.select("series_id", "failed")


def has_forecasts() -> Column:
    """Return whether an attempt succeeded with at least one forecast."""
    return (~col("failed") & (size("forecasts") > 0)).eqNullSafe(True)


def explode_forecasts(attempts: DataFrame) -> DataFrame:
    """Explode ``forecasts`` into one row per element, with its ``index`` and parsed fields."""
    other_columns = [name for name in attempts.columns if name != "forecasts"]
    parsed_fields = {
        "horizon": parse_count(col("horizon")),
        "actual": normalize_actual(col("actual")),
    }
    exploded = attempts.select(
        *other_columns, posexplode("forecasts").alias("index", "element")
    )
    return exploded.select(*other_columns, "index", "element.*").withColumns(
        parsed_fields
    )


def flatten_forecasts(
    outcomes: DataFrame, runs: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Flatten successful final attempts into base forecast rows with their run's timestamps.

    ``row_id`` is a deterministic hash that distinguishes identical forecasts within an attempt.
    """
    attempts = (
        get_final_attempts(outcomes, "failed", "forecasts")
        .filter(~col("failed"))
        .join(broadcast_if_small(runs), "run_id", "left")
        .withColumns(hierarchy.split("series_id"))
        .select(
            *ATTEMPT_KEY, *hierarchy.dimensions, "start_time", "end_time", "forecasts"
        )
    )
    return (
        explode_forecasts(attempts)
        .withColumn("row_id", xxhash64(*ATTEMPT_KEY, "index"))
        .drop("index")
    )


def get_failures_with_recovery(outcomes: DataFrame) -> DataFrame:
    """Return every failed attempt, with the time of the series' next success as ``recovered_at``.

    To limit skew, one window runs within each minute and another over per-minute aggregates, so a
    series with many attempts is still spread across tasks.
    """
    minute = substring(col("init_time").cast("string"), 1, len("yyyy-MM-dd HH:mm"))
    attempts = (
        outcomes.select(*ATTEMPT_KEY, "failed", "route", "step", "message")
        .distinct()
        .withColumns(
            {"minute": minute, "success": when(~col("failed"), col("init_time"))}
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    later_minutes_window = (
        Window.partitionBy("series_id")
        .orderBy(desc("minute"))
        .rowsBetween(*preceding_frame)
    )
    # A success with the same timestamp does not count as a recovery, so failures sort before it.
    same_minute_window = (
        Window.partitionBy("series_id", "minute")
        .orderBy(desc("init_time"), desc("failed"))
        .rowsBetween(*preceding_frame)
    )
    next_success_by_minute = (
        attempts.groupBy("series_id", "minute")
        .agg(F.min("success").alias("success"))
        .select(
            "series_id",
            "minute",
            F.min("success").over(later_minutes_window).alias("afterwards"),
        )
    )
    return (
        attempts.join(next_success_by_minute, ["series_id", "minute"])
        .withColumn(
            "recovered_at",
            coalesce(F.min("success").over(same_minute_window), "afterwards"),
        )
        .filter("failed")
        .select(*ATTEMPT_KEY, "route", "step", "message", "recovered_at")
    )


def summarise_failures(outcomes: DataFrame) -> DataFrame:
    """Count final failures by run, route and step, with their most common message pattern."""
    keys = ("run_id", "route", "failed", "step")
    count, pattern = col("count"), col("pattern")
    top_pattern = F.min(when(pattern.isNotNull(), struct(-count, pattern)))["pattern"]
    return (
        get_final_attempts(outcomes, "route", "failed", "step", "message")
        .groupBy(*keys, message_pattern(col("message")).alias("pattern"))
        .count()
        .groupBy(*keys)
        .agg(F.sum(count).alias("count"), top_pattern.alias("top_message"))
        .withColumn(
            "n_attempted", F.sum(count).over(Window.partitionBy("run_id", "route"))
        )
        .filter("failed")
        .select(
            *("run_id", "route", "step"),
            count.alias("n_failed"),
            "n_attempted",
            (count / col("n_attempted")).alias("failure_rate"),
            "top_message",
        )
    )


def count_series_by_stage(series: DataFrame, status: DataFrame) -> DataFrame:
    """Count the series at each pipeline stage, from the input to a run's successes and failures."""
    passed_screening = col("verdict") == "kept"
    failed = col("failed")
    counts = series.join(status, "series_id", "left").agg(
        *screening_counts(),
        count_if(passed_screening & ~failed).alias("succeeded"),
        count_if(passed_screening & failed).alias("failed"),
        count_if(passed_screening & failed.isNull()).alias("pending"),
    )
    return counts.unpivot([], None, "stage", "n_series")
