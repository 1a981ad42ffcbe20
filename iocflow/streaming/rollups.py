"""Incrementally maintained rollup tables: latest state, hourly volume and alert bursts.

The merges are order-independent, so late-arriving rows need no special handling.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from iocflow.functions.severity import is_severe
from iocflow.functions.times import floor_hours
from iocflow.operators.keyed import last_per_key
from iocflow.schema import RECORD_SCHEMA, RECORD_KEY_COLUMNS
from iocflow.sources.files import StoragePath
from iocflow.streaming.consumer import Consumer
from iocflow.streaming.merged_table import UpsertTable
from iocflow.workspace import Workspace

BURST_GAP_HOURS = 6


@dataclass(frozen=True)
class Rollup:
    """A workspace rollup table: ``changes`` maps records to rows and ``merge`` combines them."""

    name: str
    changes: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    counts_messages_once: bool = False

    def consumer(self, records: DataFrame, workspace: Workspace) -> Consumer:
        """Build the consumer that upserts each micro-batch of records into the table."""
        dedup_dir = (
            workspace.seen_messages(self.name) if self.counts_messages_once else None
        )
        checkpoint_dir = workspace.position(self.name)
        return self._table(workspace).fed_by(
            self.changes(records), checkpoint_dir, dedup_dir
        )

    def merged_away(self, workspace: Workspace) -> list[StoragePath]:
        """Return the table segments that compaction has made obsolete."""
        return self._table(workspace).merged_away()

    def read(self, workspace: Workspace) -> DataFrame:
        """Read the table as of the last batch. Its consumer must have been built first."""
        return self._table(workspace).read()

    def _table(self, workspace: Workspace) -> UpsertTable:
        return UpsertTable(workspace.table(self.name), self.merge)


def state_changes(records: DataFrame) -> DataFrame:
    """Map each record to a state update for its indicator, with a delivery count of 1."""
    delivery_count = lit(1).cast("bigint").alias("deliveries")
    return records.select("message_id", "sent_at", *RECORD_SCHEMA, delivery_count)


def merge_states(states: DataFrame) -> DataFrame:
    """Return the most recently sent state and total delivery count per source and indicator."""
    order_columns = ["sent_at", "message_id"]
    return last_per_key(
        states, RECORD_KEY_COLUMNS, order_columns, deliveries=F.sum("deliveries")
    )


def volume_changes(records: DataFrame) -> DataFrame:
    """Map each message to its contribution to the hourly aggregates."""
    return records.select(
        "message_id",
        "sent_at",
        floor_hours("sent_at").alias("hour_start"),
        "source",
        lit(1).cast("bigint").alias("records"),
        is_severe().cast("bigint").alias("alerts"),
        col("severity_score").alias("max_score"),
    )


def merge_volumes(volumes: DataFrame) -> DataFrame:
    """Aggregate the record count, alert count and maximum score per hour and source."""
    return volumes.groupBy("hour_start", "source").agg(
        F.sum("records").alias("records"),
        F.sum("alerts").alias("alerts"),
        F.max("max_score").alias("max_score"),
    )


def burst_changes(records: DataFrame) -> DataFrame:
    """Map each alert to a single-alert burst at its collection time, ``run_at``."""
    return records.where(is_severe() & (col("indicator_value") != "")).select(
        "indicator_value",
        col("run_at").alias("burst_start"),
        col("run_at").alias("burst_end"),
        lit(1).cast("bigint").alias("alerts"),
        (col("severity") == "critical").cast("bigint").alias("critical_alerts"),
    )


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Sessionize by indicator, merging bursts that overlap or are at most ``BURST_GAP_HOURS`` apart.

    Bursts that start in the same gap-sized time bucket always belong to the same session. They
    are pre-aggregated before the shuffle, so the window function sees at most four rows per
    indicator per day, regardless of alert volume.
    """
    aggregations = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("alerts").alias("alerts"),
        F.sum("critical_alerts").alias("critical_alerts"),
    ]
    window = Window.partitionBy("indicator_value").orderBy("burst_start")
    previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = col("burst_start") > previous_end + expr(
        f"INTERVAL {BURST_GAP_HOURS} HOURS"
    )
    return (
        bursts.groupBy("indicator_value", floor_hours("burst_start", BURST_GAP_HOURS))
        .agg(*aggregations)
        .withColumn("opens", is_new_burst)
        .withColumn("burst_no", count_if("opens").over(window))
        .groupBy("indicator_value", "burst_no")
        .agg(*aggregations)
        .drop("burst_no")
    )


LATEST_STATES = Rollup("newest_states", state_changes, merge_states)
HOURLY_VOLUME = Rollup(
    "hourly_volume", volume_changes, merge_volumes, counts_messages_once=True
)
ALERT_BURSTS = Rollup("alert_bursts", burst_changes, merge_bursts)
ROLLUPS = {
    rollup.name: rollup for rollup in (LATEST_STATES, HOURLY_VOLUME, ALERT_BURSTS)
}
