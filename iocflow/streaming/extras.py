"""Optional live feed consumers that can run alongside the streaming job's core consumers."""

from collections.abc import Iterable
from functools import partial

from iocflow.functions.times import UTC_OFFSET_PATTERN, parse_iso_timestamp
from iocflow.schema import UNIFIED_SCHEMA
from iocflow.sources.tables import read_table
from iocflow.sources.topics import LIVE_FEED_TOPIC, MessageBroker
from iocflow.streaming import stages
from iocflow.streaming.consumer import Consumer
from iocflow.streaming.rollups import ROLLUPS
from iocflow.workspace import Workspace

OPTIONAL_CONSUMERS = (
    stages.ALERT_MESSAGES,
    stages.LIVE_SCORES,
    stages.FIRST_SIGHTINGS,
    stages.WATCHLIST_HITS,
    *ROLLUPS,
)

_LIVE_RECORD_SCHEMA = {
    "message_id": "string",
    "sent_at": "timestamp_ntz",
} | UNIFIED_SCHEMA


def build_optional_consumers(
    names: Iterable[str], landing_dir: str, workspace: Workspace, broker: MessageBroker
) -> dict[str, Consumer]:
    """Build the requested ``OPTIONAL_CONSUMERS``. The watchlist is read from ``landing_dir``."""
    names = list(names)
    if unknown := set(names).difference(OPTIONAL_CONSUMERS):
        raise ValueError(
            f"unknown extras {sorted(unknown)}; choose from {list(OPTIONAL_CONSUMERS)}"
        )
    if not names:
        return {}
    records = stages.parse_unified_records(
        broker.subscribe([LIVE_FEED_TOPIC]), _LIVE_RECORD_SCHEMA
    )
    timestamped_df = records.withColumn(
        "run_at", parse_iso_timestamp("pipeline_timestamp", suffix=UTC_OFFSET_PATTERN)
    )

    def create_watchlist_consumer() -> Consumer:
        watchlist_df = read_table(workspace.spark, landing_dir, "watchlist")
        return stages.build_watchlist_consumer(records, watchlist_df, workspace)

    factories = {
        stages.ALERT_MESSAGES: partial(
            stages.alert_publisher, records, workspace, broker
        ),
        stages.LIVE_SCORES: partial(stages.live_scorer, records, workspace),
        stages.FIRST_SIGHTINGS: partial(stages.deduplicator, records, workspace),
        stages.WATCHLIST_HITS: create_watchlist_consumer,
        **{
            name: partial(rollup.consumer, timestamped_df, workspace)
            for name, rollup in ROLLUPS.items()
        },
    }
    return {name: factories[name]() for name in names}
