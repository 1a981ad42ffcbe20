"""End-to-end streaming job: publish the feeds, normalize, store and alert."""

import logging
import threading
import time
from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from iocflow.clock import format_path_timestamp, utc_now
from iocflow.feeds import select_feeds
from iocflow.feeds.base import Feed
from iocflow.feeds.messages import RAW_TOPICS
from iocflow.operators.keyed import union_by_name
from iocflow.schema import ALERT_SCHEMA
from iocflow.sources.tables import stream_table
from iocflow.sources.topics import LIVE_FEED_TOPIC, NORMALIZED_TOPIC, MessageBroker
from iocflow.streaming import stages
from iocflow.streaming.consumer import Consumer
from iocflow.streaming.extras import OPTIONAL_CONSUMERS, build_optional_consumers
from iocflow.streaming.flusher import FLUSH_SIZE, Flusher
from iocflow.workspace import Workspace

logger = logging.getLogger(__name__)

# How often the stages downstream of the publishers poll for new messages.
POLL_INTERVAL = timedelta(seconds=10)
# How long shutdown waits for a running batch. An interrupted batch is replayed on restart.
STOP_GRACE_PERIOD = timedelta(minutes=5)
# How often deliveries that every consumer has processed are archived.
CLEANUP_INTERVAL = timedelta(minutes=10)

FEED_ERRORS = "feed_errors"


class FeedStreams:
    """Runs one query per feed, one each to normalize, store and alert, and any ``extras``.

    A feed failure is recorded in ``errors`` and in the workspace logs, and doesn't stop the
    other feeds. A failure in a shared stage is raised.
    """

    def __init__(
        self,
        landing_dir: str,
        workspace: Workspace,
        sources: Iterable[str] | None = None,
        topics: MessageBroker | None = None,
        flush_size: int = FLUSH_SIZE,
        extras: Iterable[str] = (),
    ):
        self.errors: dict[str, str] = {}
        self._landing_dir = landing_dir
        self._workspace = workspace
        self._topics = topics = topics or workspace.topics
        self._feeds = {feed.name: feed for feed in select_feeds(sources)}
        self._cadences = {name: feed.cadence for name, feed in self._feeds.items()}
        self._flusher = Flusher(
            workspace.store, workspace.position("flusher"), flush_size
        )
        self._running: dict[str, StreamingQuery] = {}

        records = stages.parse_unified_records(topics.subscribe([NORMALIZED_TOPIC]))
        # The steps downstream of the publishers. Each reads the previous step's output.
        self._shared_steps = [
            {
                "normalizer": stages.normalizer(
                    topics.subscribe(RAW_TOPICS), workspace, topics
                )
            },
            {
                "flusher": self._flusher.fed_by(records),
                "alerter": stages.alerter(records, workspace),
                **build_optional_consumers(extras, landing_dir, workspace, topics),
            },
        ]

    def run_once(self) -> None:
        """Process all landed data through every stage, flush the buffer, and return."""
        try:
            for step in [self._publishers(in_steps=True), *self._shared_steps]:
                self._running = {
                    name: consumer.start() for name, consumer in step.items()
                }
                for name, query in self._running.items():
                    try:
                        query.awaitTermination()
                    except StreamingQueryException as error:
                        self._failed(name, error)
        finally:
            self.stop()
        self._topics.mark(self._fully_consumed())()
        self._flusher.flush_remainder()

    def start(
        self,
        cadences: Mapping[str, timedelta] | None = None,
        poll_interval: timedelta = POLL_INTERVAL,
    ) -> None:
        """Start all queries from their checkpoints. ``cadences`` overrides feed trigger intervals."""
        self._cadences.update(cadences or {})
        # A feed processes its whole backlog on each trigger, since the next may be hours away.
        for step in [self._publishers(in_steps=False), *self._shared_steps]:
            for name, consumer in step.items():
                self._running[name] = consumer.start(
                    self._cadences.get(name, poll_interval)
                )

    def catch_up(self) -> None:
        """Block until the running queries have processed all data that has landed so far."""
        for name, query in self._running.items():
            try:
                _await_backlog(query)
            except StreamingQueryException as error:
                self._failed(name, error)

    def tidy(self) -> None:
        """Wait for the consumers to process the topics' current messages, then archive those."""
        archive_consumed = self._topics.mark(self._fully_consumed())
        running_queries = list(self._running.items())
        consumer_queries = [
            query for name, query in running_queries if name not in self._feeds
        ]
        for query in consumer_queries:
            _await_backlog(query)
        # Stopping a query also ends the wait, but leaves messages unprocessed.
        if consumer_queries and all(query.isActive for query in consumer_queries):
            archive_consumed()

    def supervise(self, stop_event: threading.Event) -> None:
        """Monitor queries until ``stop_event`` is set. Retry failed feeds after one trigger interval."""
        retry_at: dict[str, float] = {}
        cleanup_timer: threading.Timer | None = None
        while not stop_event.wait(timeout=1):
            # Cleanup waits for busy consumers, so run it in a thread to avoid blocking monitoring.
            if cleanup_timer is None or not cleanup_timer.is_alive():
                cleanup_timer = threading.Timer(
                    CLEANUP_INTERVAL.total_seconds(), self.tidy
                )
                cleanup_timer.daemon = True
                cleanup_timer.start()
            for name, query in list(self._running.items()):
                if name not in retry_at and (error := query.exception()):
                    self._failed(name, error)
                    retry_at[name] = (
                        time.monotonic() + self._cadences[name].total_seconds()
                    )
            for name in [
                name for name, due_at in retry_at.items() if due_at <= time.monotonic()
            ]:
                del retry_at[name]
                publisher = self._publishers(in_steps=False)[name]
                self._running[name] = publisher.start(self._cadences[name])
        if cleanup_timer is not None:
            cleanup_timer.cancel()

    def stop(self, flush: bool = False) -> None:
        """Stop the queries gracefully between batches, upstream first.

        Records below the flush threshold stay buffered for the next run unless ``flush`` is set.
        """
        for query in self._running.values():
            deadline = time.monotonic() + STOP_GRACE_PERIOD.total_seconds()
            while _is_busy(query) and time.monotonic() < deadline:
                time.sleep(0.01)
            query.stop()
        self._running = {}
        if flush:
            self._flusher.flush_remainder()

    def _publishers(self, in_steps: bool) -> dict[str, Consumer]:
        def build_publisher(feed: Feed) -> Consumer:
            spark = self._workspace.spark
            table = feed.responses_table
            responses = stream_table(spark, self._landing_dir, table, in_steps)
            return stages.build_feed_publisher(
                feed, responses, self._workspace, self._topics
            )

        return {name: build_publisher(feed) for name, feed in self._feeds.items()}

    def _fully_consumed(self) -> list[str]:
        """Return the topics whose consumers all run in this job.

        The live feed is excluded while an optional consumer is paused, to retain its backlog.
        """
        job_consumers = {name for step in self._shared_steps for name in step}
        extras = {
            name
            for name in OPTIONAL_CONSUMERS
            if self._workspace.position(name).exists()
        }
        live_feed_topics = (
            [LIVE_FEED_TOPIC] if extras and extras <= job_consumers else []
        )
        return [*RAW_TOPICS, NORMALIZED_TOPIC, *live_feed_topics]

    def _failed(self, name: str, error: StreamingQueryException) -> None:
        if name not in self._feeds:
            raise error
        self.errors[name] = str(error).partition("\n")[0]
        logger.error("feed %s failed: %s", name, self.errors[name])
        now = utc_now()
        log_entry = {
            "source": name,
            "message": self.errors[name],
            "failed_at": now.isoformat(),
        }
        (self._workspace.logs / FEED_ERRORS).write_note(
            f"{format_path_timestamp(now)}.json", log_entry
        )


def count_stored_and_alerted(workspace: Workspace) -> DataFrame:
    """Count history records, distinct indicators and logged alerts per source and severity."""
    stored_df = workspace.store.history().select(
        "source", "severity", "indicator_value", "row_id"
    )
    alerts_df = workspace.alert_log.read_json(ALERT_SCHEMA).select(
        "source", "severity", "alert_timestamp"
    )
    return (
        union_by_name([stored_df, alerts_df])
        .groupBy("source", "severity")
        .agg(
            count("row_id").alias("stored"),
            count_distinct("indicator_value").alias("indicators"),
            count("alert_timestamp").alias("alerts"),
        )
    )


def _await_backlog(query: StreamingQuery) -> None:
    # Wait twice: the first wait can be satisfied by a source poll that began before this call.
    query.processAllAvailable()
    query.processAllAvailable()


def _is_busy(query: StreamingQuery) -> bool:
    return query.isActive and query.status["isTriggerActive"]
