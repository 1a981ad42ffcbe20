"""Reports on the run ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_size,
    col,
    count_if,
    desc,
    explode,
    get,
    lit,
    min_by,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from iocflow.functions.numbers import null_to_zero
from iocflow.functions.times import parse_iso_timestamp
from iocflow.operators.ordering import top, with_preceding_values
from iocflow.sources.ledger import MAX_RETAINED_ENTRIES
from iocflow.sources.scratch import materialize


def summarize_ledger(
    summaries: DataFrame, count: int = MAX_RETAINED_ENTRIES
) -> DataFrame:
    """Summarize the last ``count`` ledger entries, ranked oldest first."""
    latest = summaries.orderBy(desc("entry_no")).limit(count)
    return top(latest, count, "entry_no").select(
        "entry_no",
        "place",
        "status",
        "run_start",
        "duration_seconds",
        null_to_zero(array_size("sources_run")).alias("source_count"),
        null_to_zero(array_size("errors")).alias("error_count"),
        null_to_zero("stats.total_records").alias("total_records"),
    )


def get_latest_runs(summaries: DataFrame, count: int = 10) -> DataFrame:
    """Return the last ``count`` runs, ranked newest first by start time truncated to the minute."""
    start_minute = substring(
        parse_iso_timestamp("run_start").cast("string"), 1, len("2025-03-01 14:53")
    )
    latest = (
        summaries.orderBy(desc("entry_no"))
        .limit(count)
        .withColumn("run_time", start_minute)
    )
    ranked = top(latest, count, desc("run_time"), desc("entry_no"))
    return ranked.select("entry_no", "place", "run_time", "duration_seconds", "status")


def compute_feed_reliability(summaries: DataFrame) -> DataFrame:
    """Return each feed's run, failure and record counts, failure rate and most frequent error."""
    source = col("source")
    feed_runs = _explode_feed_runs(summaries)
    totals = feed_runs.groupBy("source").agg(
        F.count("*").alias("runs"),
        count_if(array_size("messages") > 0).alias("failures"),
        null_to_zero(F.sum("records")).alias("records"),
    )
    top_errors = (
        feed_runs.select(source, explode(array_compact("messages")).alias("message"))
        .groupBy("source", "message")
        .count()
        .groupBy("source")
        .agg(min_by("message", struct(-col("count"), "message")).alias("top_error"))
    )
    failure_rate = (col("failures") / col("runs")).alias("failure_rate")
    return totals.join(top_errors, "source", "left").select(
        "source", "runs", "failures", failure_rate, "records", "top_error"
    )


def detect_volume_anomalies(
    summaries: DataFrame, window_size: int = 30, min_periods: int = 5, factor: float = 3
) -> DataFrame:
    """Return feed runs with ``more`` or ``fewer`` records than the baseline by over ``factor``.

    Only runs with no errors for the feed are considered. The baseline is the median record count of
    the previous ``window_size`` such runs, and requires at least ``min_periods`` of them.
    """
    successful_runs = (
        _explode_feed_runs(summaries)
        .where(null_to_zero(array_size("messages")) == 0)
        .drop("messages")
    )
    prior_count = size("before")
    records = col("records")
    baseline = col("usual_records")
    median_low, median_high = (
        get("before", shiftright(prior_count - offset, 1)).cast("double")
        for offset in (1, 0)
    )
    direction = when(records > baseline * factor, "more").when(
        records < baseline / factor, "fewer"
    )
    return (
        with_preceding_values(
            materialize(successful_runs),
            "source",
            ["entry_no"],
            "records",
            window_size,
            "before",
        )
        .where(prior_count >= min_periods)
        .withColumn("before", sort_array("before"))
        .withColumn("usual_records", (median_low + median_high) / 2)
        .select("entry_no", "source", records, baseline, direction.alias("direction"))
        .where(col("direction").isNotNull())
    )


def _explode_feed_runs(summaries: DataFrame) -> DataFrame:
    """Return one row per ledger entry and feed, with its error ``messages`` and record count."""
    source = col("source")
    source_counts = F.filter("stats.by_source", lambda stat: stat["name"] == source)
    record_count = aggregate(
        source_counts["records"],
        lit(0).cast("bigint"),
        lambda acc, x: acc + null_to_zero(x),
    )
    sources = explode(array_distinct(array_compact("sources_run")))
    return summaries.withColumn("source", sources).select(
        "entry_no",
        source,
        F.filter("errors", lambda error: error["source"] == source)["message"].alias(
            "messages"
        ),
        null_to_zero(record_count).alias("records"),
    )
