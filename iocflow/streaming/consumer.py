"""A configured streaming query that runs with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from iocflow.functions.json_text import JSON_OPTIONS
from iocflow.settings import ROCKSDB_STATE_STORE_SETTINGS, unless_set
from iocflow.sources.files import StoragePath


@dataclass(frozen=True)
class Consumer:
    """A stream writer and its checkpoint location. A new consumer starts at the earliest offset."""

    writer: DataStreamWriter
    position: StoragePath

    @classmethod
    def appending(
        cls,
        stream_df: DataFrame,
        table_dir: StoragePath,
        checkpoint_dir: StoragePath,
        file_format: str = "parquet",
    ) -> Consumer:
        """Create a consumer that appends to a Parquet or JSON table with exactly-once semantics."""
        writer = stream_df.writeStream.format(file_format).options(
            path=table_dir.path, **JSON_OPTIONS
        )
        return cls(writer, checkpoint_dir)

    @classmethod
    def calling(
        cls,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], object],
        checkpoint_dir: StoragePath,
    ) -> Consumer:
        """Create a consumer that calls ``handler(batch_df, delivery_id)`` for each micro-batch.

        After a restart, the last batch may be replayed with the same rows and ``delivery_id``.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id:010d}")

        return cls(stream_df.writeStream.foreachBatch(process_batch), checkpoint_dir)

    def start(self, interval: timedelta | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``. If None, process available data and stop."""
        if interval is None:
            writer = self.writer.trigger(availableNow=True)
        else:
            interval_ms = interval // timedelta(milliseconds=1)
            writer = self.writer.trigger(processingTime=f"{interval_ms} milliseconds")
        # A query copies the session's settings when it starts.
        with unless_set(self.position.spark, ROCKSDB_STATE_STORE_SETTINGS):
            return writer.option("checkpointLocation", self.position.path).start()

    def drain(self) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start().awaitTermination()
