"""Deduplicate unified records, keeping the first record for each source and indicator."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    log1p,
    rint,
    signum,
    when,
)

from iocflow.feeds import messages as raw
from iocflow.feeds.base import Feed
from iocflow.functions.numbers import null_to_zero, sum_if
from iocflow.operators.keyed import first_per_key, union_by_name
from iocflow.operators.skew import lookup_join
from iocflow.schema import RECORD_SCHEMA, RECORD_KEY_COLUMNS, SOURCES
from iocflow.sources.scratch import materialize

INGEST_SCHEMA = {
    "failure": "string",
    "copies": "bigint",
    "fetched_at": "timestamp_ntz",
} | RECORD_SCHEMA


def ingest_responses(
    feed: Feed, responses_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Normalize and deduplicate a feed's responses with a single parse and a single shuffle.

    Rows with an ``indicator_value`` hold the first unified record for that value, ordered by
    response ID and position in the body. The other rows aggregate the responses that produced no
    record, one row per ``failure`` reason. Each row includes its group's row count as ``copies``
    and its earliest ``fetched_at``. The ``within`` columns are added to the deduplication key.
    """
    order_cols = ["response_id", *feed.positions]
    entries_df = feed.unify(
        feed.flatten(responses_df),
        *within,
        *order_cols,
        "fetched_at",
        "failure",
        "is_record"
    )
    value = when(col("is_record"), col("indicator_value"))
    # Sorting is fast only when the leading key differs, so the mostly null ``failure`` goes second.
    deduped_df = first_per_key(
        entries_df.withColumn("indicator_value", value).drop("is_record"),
        ["indicator_value", "failure", *within],
        order_cols,
        copies=count("*"),
        fetched_at=F.min("fetched_at"),
    )
    return deduped_df.select(*within, *INGEST_SCHEMA)


def select_unified_records(ingested_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the unified records from the output of ``ingest_responses``."""
    return ingested_df.where(col("indicator_value").isNotNull()).select(
        *extra_cols, *RECORD_SCHEMA
    )


def worst_first(records: DataFrame) -> DataFrame:
    """Sort deduplicated records by descending score, breaking ties by key to avoid skew."""
    return records.orderBy(desc("severity_score"), *RECORD_KEY_COLUMNS)


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Return the unified record of the first message for each source and indicator."""
    deduped_df = first_per_key(
        raw.normalize_messages(messages_df, "message_id"),
        RECORD_KEY_COLUMNS,
        ["message_id"],
    )
    return deduped_df.select("message_id", *RECORD_SCHEMA)


def with_score_rank(records: DataFrame) -> DataFrame:
    """Add ``score_rank``: 1 plus the number of records with a higher score.

    Only distinct scores are ranked, first within log-scale buckets about 1% wide and then across
    buckets, whose number is bounded by the range of a double. Scores are compared to six decimal
    places, so that 87.3 / 10 from one feed ties with 8.73 from another.
    """
    keyed_df = materialize(
        records.withColumn("_grade", 0.0 - rint(col("severity_score") * 1e6))
    )
    bucket = (signum("_grade") * rint(100 * log1p(F.abs("_grade")))).alias("band")
    score_counts_df = keyed_df.groupBy("_grade", bucket).count()
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets_df = score_counts_df.groupBy("band").agg(
        F.sum(F.sum("count"))
        .over(preceding_window.orderBy("band"))
        .alias("in_earlier_bands")
    )
    offset_in_bucket = F.sum("count").over(
        preceding_window.partitionBy("band").orderBy("_grade")
    )
    rank = (
        null_to_zero("in_earlier_bands") + null_to_zero(offset_in_bucket) + 1
    ).alias("score_rank")
    ranks_df = score_counts_df.join(broadcast(bucket_offsets_df), "band").select(
        "_grade", rank
    )
    return lookup_join(keyed_df, ranks_df, ["_grade"]).drop("_grade")


def count_messages_by_stage(messages_df: DataFrame) -> DataFrame:
    """Count each feed's messages that were rejected, dropped as duplicates, and kept."""
    accepted_value = when(col("reason").isNull(), col("indicator_value"))
    value_counts_df = (
        raw.decode(
            messages_df.where(col("topic").isin(*raw.RAW_TOPICS)),
            fields=RECORD_KEY_COLUMNS,
        )
        .groupBy("source", accepted_value.alias("value"))
        .count()
    )
    all_sources_df = messages_df.sparkSession.range(1).select(
        explode(lit(list(SOURCES))).alias("source")
    )
    totals_df = (
        union_by_name([value_counts_df, all_sources_df])
        .groupBy("source")
        .agg(
            null_to_zero(F.sum("count")).alias("messages"),
            sum_if(col("value").isNull(), "count").alias("rejected"),
            sum_if(col("value").isNotNull(), "count").alias("normalized"),
            count("value").alias("kept"),
        )
    )
    duplicates = (col("normalized") - col("kept")).alias("duplicates")
    return totals_df.select(
        "source", "messages", "rejected", "normalized", duplicates, "kept"
    )
