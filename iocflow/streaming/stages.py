"""Stages of the streaming pipeline. Each is a consumer with its own checkpoint.

::

    responses -> publisher -> raw topics -> normalizer -> normalized topic -> flusher, alerter
                                                       -> live feed        -> optional consumers
                                                       -> rejected topic
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode_outer,
    from_json,
    inline,
    lit,
    when,
)

from iocflow.analytics.history import filter_non_null_keys
from iocflow.feeds import messages as raw
from iocflow.feeds.base import Feed
from iocflow.functions.json_text import JSON_OPTIONS, to_json_object
from iocflow.functions.severity import is_severe
from iocflow.functions.text import concat_distinct_sorted
from iocflow.functions.times import format_processing_time
from iocflow.model.forest import SeverityModel
from iocflow.model.scoring import score
from iocflow.operators.keyed import union_by_name
from iocflow.operators.skew import fits_broadcast
from iocflow.schema import RECORD_KEY_COLUMNS, UNIFIED_SCHEMA, Schema, to_ddl
from iocflow.sources.tables import read_optional_table
from iocflow.sources.topics import (
    ALERT_TOPIC,
    LIVE_FEED_TOPIC,
    NORMALIZED_TOPIC,
    REJECTED_TOPIC,
    MessageBroker,
)
from iocflow.streaming.consumer import Consumer
from iocflow.streaming.dedup import deduplicate_stream, make_deduplicating_handler
from iocflow.workspace import Workspace

logger = logging.getLogger(__name__)

# Optional stage names. Each also names the stage's checkpoint and its output table, if any.
ALERT_MESSAGES = "alert_messages"
LIVE_SCORES = "live_scores"
FIRST_SIGHTINGS = "first_sightings"
WATCHLIST_HITS = "watchlist_hits"


def publish_landed_records(
    spark: SparkSession,
    landing_dir: str,
    topics: MessageBroker,
    feeds: Sequence[Feed],
    key_by_indicator: bool,
) -> dict[str, int]:
    """Publish all landed records in one batch, optionally keyed by indicator. Return counts by topic."""

    def build_messages(feed: Feed) -> DataFrame:
        responses = read_optional_table(spark, landing_dir, feed.responses_table)
        return raw.to_messages(
            feed, feed.extract(responses), feed.key_field if key_by_indicator else None
        )

    counts = {feed.topic: 0 for feed in feeds} | topics.publish(
        union_by_name(map(build_messages, feeds))
    )
    logger.info("published %s", counts)
    return counts


def build_feed_publisher(
    feed: Feed, responses: DataFrame, workspace: Workspace, topics: MessageBroker
) -> Consumer:
    """Build a consumer that flattens responses and publishes the records to the feed's raw topic."""
    messages = raw.to_messages(feed, feed.extract(responses))
    return Consumer.calling(
        messages, topics.publish, workspace.position(f"publisher_{feed.name}")
    )


def normalizer(
    messages: DataFrame, workspace: Workspace, topics: MessageBroker
) -> Consumer:
    """Build a consumer that normalizes raw messages onto the normalized topic and the live feed.

    Messages keep their ``message_id`` and ``sent_at``. Those that fail normalization are logged
    and routed to the rejected (dead-letter) topic with the reason.
    """
    is_valid = col("reason").isNull()
    payload = when(
        is_valid, to_json_object("message_id", "sent_at", *UNIFIED_SCHEMA)
    ).otherwise(to_json_object("message_id", "topic", "reason", "payload"))
    target_topics = when(is_valid, lit([NORMALIZED_TOPIC, LIVE_FEED_TOPIC])).otherwise(
        lit([REJECTED_TOPIC])
    )
    output_df = (
        raw.decode(messages)
        .withColumn("pipeline_timestamp", format_processing_time("+00:00"))
        .select("message_key", payload.alias("payload"), target_topics.alias("topic"))
        .withColumn("topic", explode_outer("topic"))
    )

    def publish_batch(batch_df: DataFrame, delivery_id: str) -> None:
        if rejected_count := topics.publish(batch_df, delivery_id).get(REJECTED_TOPIC):
            logger.warning(
                "skipped %d bad messages; they are on %s",
                rejected_count,
                REJECTED_TOPIC,
            )

    return Consumer.calling(output_df, publish_batch, workspace.position("normalizer"))


def parse_unified_records(
    messages: DataFrame, schema: Schema = UNIFIED_SCHEMA
) -> DataFrame:
    """Parse records from batch or streaming messages on the normalized topic or the live feed."""
    record = from_json("payload", to_ddl(schema), JSON_OPTIONS)
    return messages.select(inline(array(record)))


def alerter(records: DataFrame, workspace: Workspace) -> Consumer:
    """Build a consumer that appends critical and high records to the alert log with processing time."""
    checkpoint_dir = workspace.position("alerter")
    return Consumer.appending(
        _build_alerts(records), workspace.alert_log, checkpoint_dir, "json"
    )


def alert_publisher(
    records: DataFrame, workspace: Workspace, topics: MessageBroker
) -> Consumer:
    """Build a consumer that publishes alerts to the alert topic, keyed by indicator."""
    messages = _build_alerts(records).select(
        lit(ALERT_TOPIC).alias("topic"),
        col("indicator_value").alias("message_key"),
        to_json_object("*").alias("payload"),
    )
    return Consumer.calling(
        messages, topics.publish, workspace.position(ALERT_MESSAGES)
    )


def live_scorer(records: DataFrame, workspace: Workspace) -> Consumer:
    """Build a consumer that scores each message once, using the latest model as of this call.

    ``records`` must include the ``message_id`` and ``sent_at`` columns for deduplication.
    """
    model = SeverityModel.load(workspace.models)
    table_dir = workspace.table(LIVE_SCORES)

    def write_scores(batch_df: DataFrame, delivery_id: str) -> None:
        (table_dir / f"delivery={delivery_id}").write_once(
            score(model, batch_df).write.parquet
        )

    dedup_handler = make_deduplicating_handler(
        write_scores, workspace.seen_messages(LIVE_SCORES)
    )
    return Consumer.calling(records, dedup_handler, workspace.position(LIVE_SCORES))


def deduplicator(records: DataFrame, workspace: Workspace) -> Consumer:
    """Build a consumer that appends only the first record ever seen per source and indicator."""
    return _build_append_consumer(
        deduplicate_stream(filter_non_null_keys(records), RECORD_KEY_COLUMNS),
        workspace,
        FIRST_SIGHTINGS,
    )


def build_watchlist_consumer(
    records: DataFrame, watchlist: DataFrame, workspace: Workspace
) -> Consumer:
    """Build a consumer that appends records matching the watchlist, with their watchlisted types.

    A watchlist that is too large to broadcast falls back to a shuffle join. The query is
    stateless, so adaptive query execution can then split the skewed partition of a hot key.
    """
    lookup_df = watchlist.groupBy(col("indicator").alias("indicator_value")).agg(
        concat_distinct_sorted("indicator_type").alias("watched_as")
    )
    lookup_df = broadcast(lookup_df) if fits_broadcast(watchlist) else lookup_df
    return _build_append_consumer(
        records.join(lookup_df, "indicator_value"), workspace, WATCHLIST_HITS
    )


def _build_alerts(records: DataFrame) -> DataFrame:
    return records.where(is_severe()).withColumn(
        "alert_timestamp", format_processing_time()
    )


def _build_append_consumer(
    stream_df: DataFrame, workspace: Workspace, table_name: str
) -> Consumer:
    return Consumer.appending(
        stream_df, workspace.table(table_name), workspace.position(table_name)
    )
