"""A common interface for message topics backed by Kafka or a shared file system.

Messages are published with ``topic``, ``message_key`` and ``payload`` columns. Reads also return
``sent_at`` and a ``message_id`` that identifies the message's position in its topic.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat_ws, current_timestamp, lpad
from pyspark.sql.streaming import DataStreamReader

from iocflow.functions.times import to_utc_ntz
from iocflow.schema import to_ddl
from iocflow.settings import MAX_OFFSETS_PER_TRIGGER
from iocflow.sources.files import StoragePath
from iocflow.sources.tables import stream_files

NORMALIZED_TOPIC = "threat.normalized"
LIVE_FEED_TOPIC = "threat.live"
ALERT_TOPIC = "threat.alerts"
REJECTED_TOPIC = "threat.rejected"

_STORED_MESSAGE_SCHEMA = {
    "topic": "string",
    "message_key": "string",
    "sent_at": "timestamp_ntz",
    "payload": "string",
}

# Longer than any delivery takes from writing its first file to commit, so maxFileAge skips none.
_MAX_PUBLISH_DELAY_DAYS = 7


class MessageBroker(Protocol):
    """Interface for publishing and consuming messages."""

    def publish(
        self, messages_df: DataFrame, delivery_id: str | None = None
    ) -> dict[str, int]:
        """Publish a DataFrame of messages and return the message count per topic.

        ``delivery_id`` identifies the batch, so backends with idempotent writes can skip replays.
        """

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Read the topics as a single stream, starting from the earliest message."""

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Read the current contents of the topics as a batch DataFrame."""

    def mark(self, topics: Sequence[str]) -> Callable[[], None]:
        """Return a callback that acknowledges the messages currently in the topics. Call it once
        all subscribers have consumed those messages, so that they are not scanned again.
        """


class FileBroker:
    """A broker with one directory per topic and one subdirectory per delivery. Replays are ignored.

    Deliveries consumed by all subscribers are archived to ``consumed/``, so each trigger lists only
    the backlog. Archived deliveries remain available to batch reads but are no longer streamed.
    """

    def __init__(self, folder: StoragePath):
        self._folder = folder
        self._consumed = folder / "consumed"

    def publish(
        self, messages_df: DataFrame, delivery_id: str | None = None
    ) -> dict[str, int]:
        delivery_id = delivery_id or uuid.uuid4().hex
        output_df = messages_df.withColumn(
            "sent_at", to_utc_ntz(current_timestamp())
        ).select(*_STORED_MESSAGE_SCHEMA)
        with self._folder.staging() as staging_dir:
            output_df.withColumn("to", col("topic")).write.partitionBy("to").parquet(
                staging_dir.path
            )
            staged_df = staging_dir.read_parquet(
                _STORED_MESSAGE_SCHEMA | {"to": "string"}
            )
            counts = dict(staged_df.groupBy("to").count().collect())
            for topic in counts:
                if not (self._consumed / topic / delivery_id).exists():
                    (self._folder / topic / delivery_id).adopt(
                        staging_dir / f"to={topic}"
                    )
        return counts

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        delivery_glob = "{" + ",".join(topics) + "}/*"
        stream_df = stream_files(
            self._folder.create(),
            delivery_glob,
            _STORED_MESSAGE_SCHEMA,
            _MAX_PUBLISH_DELAY_DAYS,
        )
        return self._identified(stream_df)

    def read(self, topics: Sequence[str]) -> DataFrame:
        reader = self._folder.spark.read.schema(to_ddl(_STORED_MESSAGE_SCHEMA)).option(
            "recursiveFileLookup", "true"
        )
        topic_dirs = [
            root / topic for root in (self._folder, self._consumed) for topic in topics
        ]
        return self._identified(
            reader.parquet(*(topic_dir.create().path for topic_dir in topic_dirs))
        )

    def mark(self, topics: Sequence[str]) -> Callable[[], None]:
        pending = [
            (topic, path)
            for topic in topics
            for path in (self._folder / topic).children()
        ]

        def archive_deliveries() -> None:
            for topic, delivery_dir in pending:
                (self._consumed / topic / delivery_dir.name).adopt(delivery_dir)

        return archive_deliveries

    @staticmethod
    def _identified(messages_df: DataFrame) -> DataFrame:
        row_index = lpad(col("_metadata.row_index").cast("string"), 12, "0")
        message_id = concat_ws("/", "topic", "_metadata.file_name", row_index)
        return messages_df.select(
            message_id.alias("message_id"), *_STORED_MESSAGE_SCHEMA
        )


class KafkaBroker:
    """A Kafka-backed broker with at-least-once delivery. Requires Spark's Kafka connector."""

    def __init__(self, spark: SparkSession, brokers: str):
        self._spark = spark
        self._brokers = {"kafka.bootstrap.servers": brokers}

    def publish(
        self, messages_df: DataFrame, delivery_id: str | None = None
    ) -> dict[str, int]:
        kafka_df = self.to_kafka(messages_df).persist()
        try:
            kafka_df.write.format("kafka").options(**self._brokers).save()
            return dict(kafka_df.groupBy("topic").count().collect())
        finally:
            kafka_df.unpersist()

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        limit = MAX_OFFSETS_PER_TRIGGER.of(self._spark)
        return self._load(
            self._spark.readStream.option("maxOffsetsPerTrigger", limit), topics
        )

    def read(self, topics: Sequence[str]) -> DataFrame:
        return self._load(self._spark.read, topics)

    def mark(self, topics: Sequence[str]) -> Callable[[], None]:
        # No-op: each subscriber's offsets already prevent it from rereading consumed messages.
        return lambda: None

    @staticmethod
    def to_kafka(messages_df: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema."""
        return messages_df.select("topic", "message_key", "payload").toDF(
            "topic", "key", "value"
        )

    @staticmethod
    def from_kafka(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to the message schema."""
        offset = lpad(col("offset").cast("string"), 19, "0")
        return kafka_df.select(
            concat_ws("/", "topic", "partition", offset).alias("message_id"),
            "topic",
            col("key").cast("string").alias("message_key"),
            to_utc_ntz(col("timestamp")).alias("sent_at"),
            col("value").cast("string").alias("payload"),
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, topics: Sequence[str]
    ) -> DataFrame:
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **self._brokers,
        }
        return self.from_kafka(reader.format("kafka").options(**options).load())
