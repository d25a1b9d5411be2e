"""Streaming job that publishes the last known good forecasts from worker outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from tallycast.operators.outcomes import (
    get_final_attempts,
    explode_forecasts,
    has_forecasts,
)
from tallycast.plans.outcomes import attempt_marks
from tallycast.relational import build_key_filter
from tallycast.sources.inputs import NESTED_FORECASTS_SCHEMA
from tallycast.sources.tables import KeyedTable
from tallycast.streaming.job import StreamJob


class LastGoodForecasts(StreamJob):
    """Serves the latest available forecasts per series, using only each run's final attempt.

    The high-water mark for each run and series is stored with its forecasts. If a failure
    supersedes a success, the series falls back to a success from another run. A late-arriving
    attempt that is already superseded has no effect. Each batch rewrites only the series in it.
    """

    SCHEMA = f"""series_id string, run_id bigint, init_time timestamp_ntz, is_stale boolean,
                 {NESTED_FORECASTS_SCHEMA}"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.marks = attempt_marks(spark, f"{folder}/attempts", NESTED_FORECASTS_SCHEMA)
        self.served = KeyedTable(spark, f"{folder}/served", self.SCHEMA, ["series_id"])

    def update(self, batch_df: DataFrame) -> None:
        cleaned_df = batch_df.withColumn(
            "forecasts", when(has_forecasts(), col("forecasts"))
        )
        final_df = get_final_attempts(cleaned_df, "forecasts").sortWithinPartitions(
            "series_id"
        )
        series_filter = build_key_filter(self.marks.upsert(final_df), ["series_id"])

        sort_key = when(col("forecasts").isNotNull(), struct("init_time", "run_id"))
        latest_success = max_by(struct("run_id", "init_time", "forecasts"), sort_key)
        # A series with no successful attempt is upserted with null forecasts to retract its rows.
        self.served.upsert(
            self.marks.read(series_filter)
            .groupBy("series_id")
            .agg(latest_success.alias("good"), F.max("init_time").alias("last_tried"))
            .withColumn("is_stale", col("last_tried") > col("good.init_time"))
            .select("series_id", "is_stale", "good.*")
        )

    def read(self) -> DataFrame:
        """Return one row per served forecast; ``is_stale`` flags series with a later attempt."""
        return explode_forecasts(self.served.read()).drop("index")
