"""Base class for streaming jobs.

Restatements can arrive years late, so no watermark would let Spark safely evict state. State is
therefore stored in keyed Parquet tables rather than on the executors. Every update either upserts
by key or recomputes from upserted rows, so Spark can safely replay a micro-batch after a restart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Process a micro-batch. Implementations must be idempotent and order-independent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream_df: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start a streaming query that triggers every ``interval`` until it is stopped."""
        return self._writer(stream_df).trigger(processingTime=interval).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint, then return the result."""
        self._writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.update(batch_df)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")
