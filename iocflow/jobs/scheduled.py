"""Incrementally process a backlog of independent scheduled collection runs.

The unit of work is a *feed run* (stored in the ``turns`` column): one feed's responses in one run.
A feed run is pending while it has unprocessed responses. All pending feed runs are processed
together, with ``run_id`` in every key, so the number of Spark jobs does not grow with the backlog.
"""

import logging
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from iocflow.clock import format_path_timestamp, utc_now
from iocflow.feeds import FEEDS
from iocflow.feeds.base import NOT_FOUND, Feed
from iocflow.feeds.unify import INGEST_SCHEMA, ingest_responses, select_unified_records
from iocflow.functions.numbers import null_to_zero
from iocflow.functions.severity import mean_score, count_severe_records
from iocflow.jobs.batch import finalize_summary, summarize_error
from iocflow.operators.keyed import last_per_key, union_by_name
from iocflow.operators.skew import lookup_join
from iocflow.schema import RECORD_KEY_COLUMNS, SOURCES, UNIFIED_SCHEMA, to_ddl
from iocflow.session import run_concurrently
from iocflow.sources.files import create_empty_df
from iocflow.sources.ledger import MAX_RETAINED_ENTRIES
from iocflow.sources.scratch import materialize
from iocflow.sources.tables import is_read_failure, read_optional_table
from iocflow.workspace import Workspace

logger = logging.getLogger(__name__)

RUN_OUTCOME_SCHEMA = {
    "run_id": "bigint",
    "started_at": "timestamp_ntz",
    "sources_run": "array<string>",
    "errors": "array<struct<source string, message string>>",
    "total_records": "bigint",
    "critical_count": "bigint",
    "high_count": "bigint",
    "avg_score": "double",
}
_FEED_RUN_SCHEMA = {
    "source": "string",
    "responses": "bigint",
    "failure": "string",
    "fetched_at": "timestamp_ntz",
}
_STORED_OUTCOME_SCHEMA = RUN_OUTCOME_SCHEMA | {
    "turns": f"array<struct<{to_ddl(_FEED_RUN_SCHEMA)}>>",
    "stamp": "string",
}
_METRIC_COLUMNS = ("total_records", "critical_count", "high_count")
_COUNT_DIMENSIONS = ("source", "severity", "indicator_type", "threat_type")
_SUMMARIES_TABLE = "scheduled_runs"
_SCHEDULED_LABEL = "_scheduled"


@dataclass
class CatchUpReport:
    """The number of ``runs`` processed and the error message for each ``unreadable`` feed."""

    runs: int = 0
    unreadable: dict[str, str] = field(default_factory=dict)


def read_finished_runs(workspace: Workspace) -> DataFrame:
    """Return one summary row per processed collection run."""
    return _read_run_outcomes(workspace).select(*RUN_OUTCOME_SCHEMA)


def catch_up(landing_dir: str, workspace: Workspace) -> CatchUpReport:
    """Store, snapshot and summarize every run with a pending feed run, and record it in the ledger.

    A feed with an invalid response in a run contributes no records to that run. A late-arriving
    response makes its feed run pending again, and only records missing from history are appended;
    if it is invalid, previously stored records are retained. An unreadable feed does not block the
    others, and its feed runs stay pending. The summaries are written last and mark the feed runs
    as processed, so an interrupted job can simply be rerun.
    """
    spark = workspace.spark
    store = workspace.store
    now = utc_now()
    report = CatchUpReport()
    finished_runs_df = _read_run_outcomes(workspace)
    closed = finished_runs_df.select("run_id", inline("turns"))
    ingest_tasks = [
        partial(_ingest_pending_feed_runs, landing_dir, closed, feed, report)
        for feed in FEEDS
    ]
    ingested_df = union_by_name(run_concurrently(spark, ingest_tasks))
    feed_runs_df = materialize(_combine_feed_runs(ingested_df, closed))
    min_run_id, max_run_id, report.runs = feed_runs_df.agg(
        F.min("run_id"), F.max("run_id"), count_distinct("run_id")
    ).first()
    feed_errors = [
        {"source": name, "message": message}
        for name, message in report.unreadable.items()
    ]
    if not report.runs:
        if feed_errors:
            workspace.ledger.record(
                finalize_summary({"status": "failed", "errors": feed_errors}, now)
            )
        return report

    def read_stored_records() -> DataFrame:
        is_in_scope = col("stamp").endswith(_SCHEDULED_LABEL) & col("run_id").between(
            min_run_id, max_run_id
        )
        return store.history().where(is_in_scope)

    valid_feed_runs_df = feed_runs_df.where(col("failure").isNull()).select(
        "run_id", "source", "run_at"
    )
    records_df = lookup_join(
        select_unified_records(ingested_df, "run_id"),
        valid_feed_runs_df,
        ["run_id", "source"],
    )
    new_records_df = records_df.join(
        read_stored_records(), ["run_id", *RECORD_KEY_COLUMNS], "anti"
    )
    timestamped_df = new_records_df.withColumn(
        "pipeline_timestamp", lit(now.isoformat())
    )
    store.append_history(timestamped_df, now, _SCHEDULED_LABEL)

    # An interrupted attempt may have left records in history under a different stamp partition.
    records_df = read_stored_records()
    stamps = [stamp for (stamp,) in records_df.select("stamp").distinct().collect()]
    for stamp in stamps:
        store.snapshot_history(stamp)
    summaries_df = materialize(_build_run_summaries(feed_runs_df, records_df))
    latest_id, previous_latest_id = (
        _get_latest_nonempty_run_id(df) for df in (summaries_df, finished_runs_df)
    )
    if latest_id is not None and (
        previous_latest_id is None or latest_id >= previous_latest_id
    ):
        store.replace_latest(
            records_df.where(col("run_id") == latest_id).select(*UNIFIED_SCHEMA)
        )

    workspace.ledger.record(
        *_build_ledger_entries(summaries_df, records_df, feed_errors, now)
    )
    (
        workspace.table(_SUMMARIES_TABLE) / f"stamp={format_path_timestamp(now)}"
    ).write_once(summaries_df.write.parquet)
    return report


def _read_run_outcomes(workspace: Workspace) -> DataFrame:
    summaries_df = workspace.table(_SUMMARIES_TABLE).read_parquet(
        _STORED_OUTCOME_SCHEMA
    )
    return last_per_key(summaries_df, ["run_id"], ["stamp"])


def _ingest_pending_feed_runs(
    landing_dir: str, closed: DataFrame, feed: Feed, report: CatchUpReport
) -> DataFrame:
    """Ingest a feed's pending runs, adding one row per run with its ``responses`` count."""
    spark = closed.sparkSession
    try:
        responses_df = read_optional_table(spark, landing_dir, feed.responses_table)
        response_counts_df = responses_df.groupBy(
            "run_id", lit(feed.name).alias("source")
        ).agg(F.count("*").alias("responses"))
        pending_runs_df = materialize(
            response_counts_df.join(closed, response_counts_df.columns, "anti")
        )
        # This lower bound lets the scan skip the response bodies of all older runs.
        recent_df = responses_df.where(
            col("run_id") >= pending_runs_df.agg(F.min("run_id")).scalar()
        )
        pending_responses_df = lookup_join(
            recent_df, pending_runs_df.select("run_id"), ["run_id"], "semi"
        )
        return union_by_name(
            [
                materialize(
                    ingest_responses(feed, pending_responses_df, within=["run_id"])
                ),
                pending_runs_df,
            ]
        )
    except Exception as error:
        if not is_read_failure(error):
            raise
        report.unreadable[feed.name] = summarize_error(error)
        logger.error("feed %s is unreadable: %s", feed.name, summarize_error(error))
        return create_empty_df(
            spark, {"run_id": "bigint", "responses": "bigint"} | INGEST_SCHEMA
        )


def _combine_feed_runs(ingested_df: DataFrame, closed: DataFrame) -> DataFrame:
    """Return all feed runs of runs with pending work, with failure reasons and run start times."""
    reasons = sort_array(collect_set(nullif("failure", lit(NOT_FOUND))))
    pending_df = ingested_df.groupBy("run_id", "source").agg(
        F.max("responses").alias("responses"),
        nullif(array_join(reasons, ", "), lit("")).alias("failure"),
        F.min("fetched_at").alias("fetched_at"),
    )
    unchanged_df = closed.join(pending_df, "run_id", "semi").join(
        pending_df, ["run_id", "source"], "anti"
    )
    run_at = F.min("fetched_at").over(Window.partitionBy("run_id"))
    return pending_df.unionByName(unchanged_df).withColumn("run_at", run_at)


def _build_run_summaries(feed_runs_df: DataFrame, records_df: DataFrame) -> DataFrame:
    def collect_in_feed_order(value: Column) -> Column:
        per_source_values = [
            F.max(when(col("source") == name, value)) for name in SOURCES
        ]
        return array_compact(array(*per_source_values))

    failure = col("failure")
    error = when(failure.isNotNull(), struct("source", failure.alias("message")))
    runs_df = feed_runs_df.groupBy("run_id").agg(
        F.min("run_at").alias("started_at"),
        collect_in_feed_order(col("source")).alias("sources_run"),
        collect_in_feed_order(error).alias("errors"),
        collect_list(struct(*_FEED_RUN_SCHEMA)).alias("turns"),
    )
    metrics_df = records_df.groupBy("run_id").agg(
        F.count("*").alias("total_records"),
        *count_severe_records(),
        F.round(mean_score(), 2).alias("avg_score"),
    )
    return runs_df.join(metrics_df, "run_id", "left").withColumns(
        {n: null_to_zero(n) for n in _METRIC_COLUMNS}
    )


def _get_latest_nonempty_run_id(summaries_df: DataFrame) -> int | None:
    return summaries_df.where(col("total_records") > 0).agg(F.max("run_id")).first()[0]


def _build_ledger_entries(
    summaries_df: DataFrame,
    records_df: DataFrame,
    feed_errors: list[dict[str, str]],
    started_at: datetime,
) -> list[dict[str, Any]]:
    """Build ledger entries for the most recent runs, up to the ledger's retention limit."""
    recent_runs = summaries_df.orderBy(desc("run_id")).take(MAX_RETAINED_ENTRIES)[::-1]
    # Safe to collect: the feed mappings bound the cardinality of the grouping columns.
    recent_records_df = records_df.where(
        col("run_id").isin([run.run_id for run in recent_runs])
    )
    groups = recent_records_df.groupBy("run_id", *_COUNT_DIMENSIONS).count().collect()

    def count_by(run: Row, column: str) -> list[dict[str, Any]]:
        counts = Counter()
        for group in groups:
            if group.run_id == run.run_id:
                counts[group[column]] += group["count"]
        return [
            {"name": name, "records": count} for name, count in sorted(counts.items())
        ]

    def build_entry(run: Row) -> dict[str, Any]:
        breakdowns = {
            f"by_{column}": count_by(run, column) for column in _COUNT_DIMENSIONS
        }
        return {
            "run_key": f"run {run.run_id}",
            "status": "success",
            "sources_run": run.sources_run,
            "errors": [error.asDict() for error in run.errors] + feed_errors,
            "stats": {name: run[name] for name in (*_METRIC_COLUMNS, "avg_score")}
            | breakdowns,
        }

    return [finalize_summary(build_entry(run), started_at) for run in recent_runs]
