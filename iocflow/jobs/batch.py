"""Batch pipeline: ingest the feeds, unify, store and score the records, and update the firewall."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from iocflow.analytics.statistics import run_statistics
from iocflow.clock import utc_now
from iocflow.feeds import select_feeds
from iocflow.feeds.base import NOT_FOUND, Feed
from iocflow.feeds.unify import (
    INGEST_SCHEMA,
    ingest_responses,
    select_unified_records,
    worst_first,
)
from iocflow.firewall.update import update_firewall
from iocflow.functions.numbers import null_to_zero
from iocflow.functions.severity import mean_score, count_severe_records
from iocflow.model.forest import ModelNotFoundError
from iocflow.model.scoring import replace_scored_table
from iocflow.operators.keyed import union_by_name
from iocflow.schema import SCORED_SCHEMA
from iocflow.session import run_concurrently
from iocflow.sources.files import create_empty_df
from iocflow.sources.scratch import materialize
from iocflow.sources.tables import is_read_failure, read_table
from iocflow.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedResult:
    """One feed's ingestion result for a run. ``error`` is set if its table was unreadable."""

    feed: Feed
    harvested: DataFrame
    responses: int = 0
    failures: dict[str, int] = field(default_factory=dict)
    error: str | None = None

    def complaints(self) -> list[str]:
        """Return this feed's error messages for the run summary."""
        error_counts = {
            reason: n
            for reason, n in sorted(self.failures.items())
            if reason != NOT_FOUND
        }
        messages = [
            f"{reason} in {n} of {self.responses} responses"
            for reason, n in error_counts.items()
        ]
        return [self.error] if self.error else messages

    def figures(self) -> DataFrame:
        """Return one row of feed metrics, from responses received to records saved."""
        return select_unified_records(self.harvested, "copies").agg(
            lit(self.feed.name).alias("source"),
            lit(self.responses).cast("bigint").alias("responses"),
            lit(sum(self.failures.values())).cast("bigint").alias("failed_responses"),
            null_to_zero(F.sum("copies")).alias("extracted"),
            count("*").alias("saved"),
            *count_severe_records(),
            F.round(mean_score(), 2).alias("avg_score"),
        )


@dataclass(frozen=True)
class BatchRun:
    """A completed run: the summary recorded in the ledger and the per-feed results."""

    summary: dict[str, Any]
    deliveries: Sequence[FeedResult]


@dataclass(frozen=True)
class BatchInterval:
    """A scheduled run's data interval: responses fetched in ``(start, end]``, in UTC.

    Only the newest interval's run overwrites the latest table and its downstream outputs.
    ``harvested`` maps feed names to already ingested results, so their responses aren't read again.
    """

    start: datetime
    end: datetime
    is_newest: bool = True
    harvested: Mapping[str, FeedResult] = field(default_factory=dict, compare=False)

    def holds(self) -> Column:
        """Return a predicate that matches responses fetched within the interval."""
        start, end = (
            lit(f"{bound:%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")
            for bound in (self.start, self.end)
        )
        return (col("fetched_at") > start) & (col("fetched_at") <= end)


def run_batch(
    landing_dir: str,
    workspace: Workspace,
    sources: Iterable[str] | None = None,
    use_model: bool = True,
    use_firewall: bool = True,
    strict: bool = False,
    canonical_types: bool = False,
    period: BatchInterval | None = None,
) -> BatchRun:
    """Process the responses in ``landing_dir`` as one run and record it in the ledger.

    If ``period`` is given, only its responses are processed and its end is the run timestamp.

    Failures are isolated: an invalid response or unreadable feed loses only its own records, and
    scoring and firewall errors are non-fatal. Only an error in unifying or saving fails the run.

    ``strict`` excludes unsafe values from the blocklists. ``canonical_types`` normalizes the
    verdict feed's ``ip_address`` type to ``ip``, the name used by the other feeds and the model.
    """
    feeds = select_feeds(sources)
    started_at = utc_now()
    summary = {
        "status": "failed",
        "sources_run": [feed.name for feed in feeds],
        "errors": [],
    }
    run_at, is_newest = (period.end, period.is_newest) if period else (started_at, True)
    if period:
        summary["run_key"] = run_at.isoformat()
    try:
        feed_results = collect_feeds(workspace.spark, landing_dir, feeds, period)
        for result in feed_results:
            for message in result.complaints():
                _record_error(summary, result.feed.name, message)
        records_df = union_feed_records(feed_results)
        if canonical_types:
            records_df = records_df.replace("ip_address", "ip", ["indicator_type"])
        _save_records(records_df, workspace, run_at, is_newest, summary)
        if use_model and is_newest and "files" in summary:
            _score_latest_records(workspace, summary)
        if use_firewall and "ml" in summary:
            _block(workspace, strict, summary)
        summary["status"] = "success"
    except Exception as error:
        _record_error(summary, "run", summarize_error(error))
        raise
    finally:
        workspace.ledger.record(finalize_summary(summary, started_at))
    return BatchRun(summary, feed_results)


def collect_feeds(
    spark: SparkSession,
    landing_dir: str,
    feeds: Sequence[Feed],
    period: BatchInterval | None = None,
) -> list[FeedResult]:
    """Ingest the feeds concurrently. Each runs as a separate Spark job, which isolates failures."""
    tasks = [partial(_collect_feed, spark, landing_dir, feed, period) for feed in feeds]
    return run_concurrently(spark, tasks)


def union_feed_records(feed_results: Sequence[FeedResult]) -> DataFrame:
    """Union all feeds' records. The key includes the source, so no second shuffle is needed."""
    return union_by_name(
        select_unified_records(result.harvested) for result in feed_results
    )


def _collect_feed(
    spark: SparkSession, landing_dir: str, feed: Feed, period: BatchInterval | None
) -> FeedResult:
    if period and feed.name in period.harvested:
        return period.harvested[feed.name]
    try:
        responses_df = read_table(spark, landing_dir, feed.responses_table)
        responses_df = responses_df.where(period.holds()) if period else responses_df
        ingested_df = materialize(ingest_responses(feed, responses_df))
    except Exception as error:
        if not is_read_failure(error):
            raise
        logger.error("feed %s failed: %s", feed.name, summarize_error(error))
        return FeedResult(
            feed, create_empty_df(spark, INGEST_SCHEMA), error=summarize_error(error)
        )
    failures_df = ingested_df.where(col("failure").isNotNull()).select(
        "failure", "copies"
    )
    return FeedResult(
        feed, ingested_df, responses_df.count(), dict(failures_df.collect())
    )


def _save_records(
    records_df: DataFrame,
    workspace: Workspace,
    run_at: datetime,
    as_latest: bool,
    summary: dict[str, Any],
) -> None:
    timestamped_df = records_df.withColumn(
        "pipeline_timestamp", lit(run_at.isoformat())
    )
    save = partial(
        workspace.store.save,
        timestamped_df,
        run_at,
        arrange=worst_first,
        as_latest=as_latest,
    )
    save_result, stats = run_concurrently(
        workspace.spark, [save, partial(run_statistics, records_df)]
    )
    files = asdict(save_result)
    if history_error := files.pop("history_error"):
        _record_error(summary, "history", summarize_error(history_error))
    if save_result.total_saved:
        summary.update(stats=stats, files=files)


def _score_latest_records(workspace: Workspace, summary: dict[str, Any]) -> None:
    with _capture_stage_errors("model", summary):
        summary["ml"] = replace_scored_table(workspace.store.latest_path, workspace)


def _block(workspace: Workspace, strict: bool, summary: dict[str, Any]) -> None:
    with _capture_stage_errors("firewall", summary):
        scored_df = workspace.scored.read_parquet(SCORED_SCHEMA)
        summary["firewall"] = asdict(
            update_firewall(scored_df, workspace.firewall, strict=strict)
        )


@contextmanager
def _capture_stage_errors(stage: str, summary: dict[str, Any]) -> Iterator[None]:
    """Record an optional stage's error in the summary instead of raising it."""
    try:
        yield
    except ModelNotFoundError as error:
        logger.warning("%s, so scoring and the firewall are skipped", error)
    except Exception as error:
        logger.exception("the %s stage failed; the run goes on", stage)
        _record_error(summary, stage, summarize_error(error))


def _record_error(summary: dict[str, Any], source: str, message: str) -> None:
    summary["errors"].append({"source": source, "message": message})


def summarize_error(error: Exception | str) -> str:
    """Return the first line of the error message, or the error's repr if the message is empty."""
    return str(error).strip().partition("\n")[0] or repr(error)


def finalize_summary(summary: dict[str, Any], started_at: datetime) -> dict[str, Any]:
    """Add the start time, end time and duration to a run summary in place, and return it."""
    ended_at = utc_now()
    summary.update(
        run_start=started_at.replace(tzinfo=None).isoformat(),
        run_end=ended_at.replace(tzinfo=None).isoformat(),
        duration_seconds=round((ended_at - started_at).total_seconds(), 2),
    )
    logger.info(
        "run ended with %s after %s s", summary["status"], summary["duration_seconds"]
    )
    return summary
