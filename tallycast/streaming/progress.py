"""Streaming job that tracks run progress from worker outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, lit, when

from tallycast.functions.periods import timestamp_ntz_literal
from tallycast.operators.outcomes import ATTEMPT_KEY
from tallycast.sources.tables import KeyedTable
from tallycast.streaming.job import StreamJob

WINDOW_KEY = ("run_id", "route", "window_start")


class RunProgress(StreamJob):
    """Maintains attempt, failure and forecast row counts per run, route and time window."""

    ATTEMPTS = """run_id bigint, series_id string, init_time timestamp_ntz, route string,
                  window_start timestamp_ntz, failed boolean, n_forecast_rows int"""
    COUNTS = """run_id bigint, route string, window_start timestamp_ntz, n_attempts bigint,
                n_failed bigint, n_forecast_rows bigint"""

    def __init__(self, spark: SparkSession, folder: str, window: str = "10 minutes"):
        super().__init__(folder)
        self.window = window
        self.attempts = KeyedTable(
            spark, f"{folder}/attempts", self.ATTEMPTS, ATTEMPT_KEY
        )
        self.counts = KeyedTable(spark, f"{folder}/counts", self.COUNTS, WINDOW_KEY)

    def update(self, batch_df: DataFrame) -> None:
        n_rows = coalesce(when(~col("failed"), array_size("forecasts")), lit(0))
        window = F.window("init_time", self.window)
        attempts = batch_df.select(
            *(*ATTEMPT_KEY, "route", "failed"),
            window["start"].alias("window_start"),
            n_rows.alias("n_forecast_rows"),
        )
        updates_df = self.attempts.upsert(attempts.distinct())
        start, end = (
            updates_df.select(window)
            .agg(F.min("window.start"), F.max("window.end"))
            .first()
        )
        if start is None:
            return
        init_time = col("init_time")
        affected_df = self.attempts.read().filter(
            (init_time >= timestamp_ntz_literal(start))
            & (init_time < timestamp_ntz_literal(end))
        )
        self.counts.upsert(
            affected_df.groupBy(*WINDOW_KEY).agg(
                count("*").alias("n_attempts"),
                count_if("failed").alias("n_failed"),
                F.sum("n_forecast_rows").alias("n_forecast_rows"),
            )
        )

    def read(self) -> DataFrame:
        return self.counts.read()
