"""Data quality checks for incoming feed data and stored records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from iocflow.feeds.base import Feed
from iocflow.functions.binding import once
from iocflow.functions.json_text import extract_json_keys
from iocflow.functions.numbers import null_to_zero
from iocflow.functions.text import coalesce_text
from iocflow.functions.times import feed_time, seconds_between
from iocflow.operators.ordering import with_running_max
from iocflow.schema import (
    INDICATOR_TYPES,
    SEVERITIES,
    SOURCES,
    THREAT_TYPES,
    UNIFIED_SCHEMA,
)
from iocflow.sources.scratch import materialize


def find_invalid_responses(feed: Feed, responses: DataFrame) -> DataFrame:
    """Return responses that lack HTTP status 200 or a complete JSON object, with a ``reason``."""
    parsed = feed.parse(responses, fields="")
    return parsed.where(col("failure").isNotNull()).select(
        lit(feed.name).alias("source"),
        "response_id",
        "run_id",
        "http_status",
        col("failure").alias("reason"),
        "body",
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return present and missing counts and the time range per topic and top-level field."""
    messages_with_fields = messages.withColumn(
        "names", once(extract_json_keys("payload"))
    )
    # Each parseable payload also counts under a null field name, which gives the topic's total.
    field_name = explode(array_append("names", lit(None).cast("string"))).alias(
        "field_name"
    )
    field_counts = (
        messages_with_fields.select("topic", "sent_at", field_name)
        .groupBy("topic", "field_name")
        .agg(
            count("*").alias("present"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    # The window runs over one aggregated row per field name, not over the raw messages.
    total_payloads = F.max("present").over(Window.partitionBy("topic"))
    return field_counts.select(
        "topic",
        "field_name",
        "present",
        (total_payloads - col("present")).alias("missing"),
        "first_sent_at",
        "last_sent_at",
    ).where(col("field_name").isNotNull())


def compute_message_lateness(messages: DataFrame) -> DataFrame:
    """Summarize late-arriving messages per topic, showing what a watermark would have dropped.

    Lateness is the gap between a message's ``sent_at`` and the maximum ``sent_at`` of all messages
    received so far. Duplicate deliveries count once.
    """
    distinct_messages = materialize(
        messages.select("message_id", "topic", "sent_at").distinct()
    )
    hours_late = col("hours_late")
    return (
        with_running_max(distinct_messages, ["message_id"], "sent_at", "latest")
        .withColumn("hours_late", seconds_between(col("sent_at"), col("latest")) / 3600)
        .groupBy("topic")
        .agg(
            count("*").alias("messages"),
            count_if(hours_late > 0).alias("late"),
            count_if(hours_late > 1).alias("over_an_hour"),
            count_if(hours_late > 24).alias("over_a_day"),
            F.max(hours_late).alias("max_hours_late"),
        )
    )


def validate_unified_schema(records: DataFrame) -> None:
    """Raise ``ValueError`` unless the table has the unified columns, in order and rightly typed."""
    actual_dtypes = [
        (name, dtype) for name, dtype in records.dtypes if name in UNIFIED_SCHEMA
    ]
    if actual_dtypes != list(UNIFIED_SCHEMA.items()):
        raise ValueError(
            f"expected the unified columns {UNIFIED_SCHEMA}, found {dict(actual_dtypes)}"
        )


def audit_schema_violations(history: DataFrame) -> DataFrame:
    """Return the failing row count and first failing row id for each unified schema rule."""
    validate_unified_schema(history)
    rules = {
        "source": col("source").isin(*SOURCES),
        "indicator_type": col("indicator_type").isin(*INDICATOR_TYPES),
        "threat_type": col("threat_type").isin(*THREAT_TYPES),
        "severity": col("severity").isin(*SEVERITIES),
        "severity_score": col("severity_score").between(0, 10),
        "indicator_value": col("indicator_value") != "",
    }

    def summarize_violations(check_name: str, is_valid: Column) -> Column:
        failing_id = when(~is_valid.eqNullSafe(True), col("row_id"))
        return struct(
            lit(check_name).alias("check_name"),
            count(failing_id).alias("failed_rows"),
            F.min(failing_id).alias("first_row_id"),
        )

    row_checks = history.agg(
        array(*map(summarize_violations, rules, rules.values())).alias("checks")
    )
    id_collision_check = (
        history.groupBy("record_id")
        .agg(
            count("*").alias("rows"),
            F.min("row_id").alias("row_id"),
            count_distinct("indicator_value").alias("indicators"),
        )
        .where(col("indicators") > 1)
        .agg(lit("record_id"), null_to_zero(F.sum("rows")), F.min("row_id"))
    )
    return row_checks.select(inline("checks")).union(id_collision_check)


def compute_freshness(history: DataFrame) -> DataFrame:
    """Bucket each source's records by age at ingestion: ``day``, ``week`` or ``older``.

    Future and unparseable timestamps go in separate ``future`` and ``unreadable`` buckets.
    """
    age_hours = col("age_hours")
    age_band = (
        when(age_hours.isNull(), "unreadable")
        .when(age_hours < 0, "future")
        .when(age_hours < 24, "day")
        .when(age_hours < 7 * 24, "week")
        .otherwise("older")
    )
    age_seconds = seconds_between(feed_time(col("last_seen")), col("run_at"))
    return (
        history.withColumn("age_hours", age_seconds / 3600)
        .groupBy(
            coalesce_text("source", "unknown").alias("source"),
            age_band.alias("age_band"),
        )
        .agg(count("*").alias("records"), avg(age_hours).alias("avg_age_hours"))
    )
