"""Reports on the alert log and the firewall apply log, both provided as numbered JSON lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by

from iocflow.functions.json_text import with_parsed_json
from iocflow.functions.numbers import nan_to_null, null_to_zero
from iocflow.functions.text import coalesce_text
from iocflow.functions.times import (
    UTC_OFFSET_PATTERN,
    parse_iso_timestamp,
    seconds_between,
)
from iocflow.operators.ordering import get_last_rows, asof_join_forward, top
from iocflow.schema import (
    ALERT_SCHEMA,
    APPLY_RESULT_SCHEMA,
    RECORD_SCHEMA,
    Schema,
    to_ddl,
)

# Number of lines at the end of the log to search for the latest alerts.
ALERT_TAIL_LINES = 50


def parse_log_entries(lines: DataFrame, schema: Schema) -> DataFrame:
    """Return ``line_no`` and the schema's fields for each line that is a complete JSON object."""
    parsed = with_parsed_json(lines, "entry", "line_text", to_ddl(schema))
    fields = [f"entry.{name}" for name in schema]
    return parsed.where(col("entry").isNotNull()).select("line_no", *fields)


def alerts(alert_lines: DataFrame) -> DataFrame:
    """Parse well-formed alert lines into unified records with an ``alerted_at`` timestamp."""
    alerted_at = parse_iso_timestamp("alert_timestamp").alias("alerted_at")
    return _parse_alert_entries(alert_lines).select(
        "line_no", *RECORD_SCHEMA, alerted_at
    )


def get_latest_alerts(alert_lines: DataFrame, count: int = 20) -> DataFrame:
    """Return the last ``count`` well-formed alerts in the tail of the log, ranked newest first."""
    parsed = _parse_alert_entries(
        get_last_rows(alert_lines, ALERT_TAIL_LINES, "line_no")
    )
    latest = parsed.orderBy(desc("line_no")).limit(count)
    output_columns = [
        "severity",
        "indicator_type",
        "indicator_value",
        "severity_score",
        "alert_timestamp",
    ]
    ranked = top(latest, count, desc("alert_timestamp"), desc("line_no"))
    return ranked.select("line_no", "place", *output_columns)


def summarize_apply_log(apply_lines: DataFrame) -> DataFrame:
    """Return apply, IP and domain counts and the last logged apply per backend and status."""
    return (
        parse_log_entries(apply_lines, APPLY_RESULT_SCHEMA)
        .groupBy(
            coalesce_text("backend", "unknown").alias("backend"),
            coalesce_text("status", "n/a").alias("status"),
        )
        .agg(
            F.count("*").alias("applies"),
            null_to_zero(F.sum("ips")).alias("ips"),
            null_to_zero(F.sum("domains")).alias("domains"),
            F.max("line_no").alias("last_line_no"),
            coalesce_text(max_by("applied_at", "line_no"), "never").alias(
                "last_applied_at"
            ),
        )
    )


def compute_alert_to_apply_latency(
    alert_lines: DataFrame, apply_lines: DataFrame
) -> DataFrame:
    """As-of join each alert to the next successful firewall apply, with the delay in seconds."""
    alert_events = parse_log_entries(alert_lines, {"alert_timestamp": "string"}).select(
        "line_no", parse_iso_timestamp("alert_timestamp").alias("at")
    )
    apply_events = (
        parse_log_entries(apply_lines, APPLY_RESULT_SCHEMA)
        .where(col("status") == "success")
        .select(
            "line_no",
            parse_iso_timestamp("applied_at", suffix=UTC_OFFSET_PATTERN).alias("at"),
        )
    )
    return asof_join_forward(
        alert_events.dropna(), apply_events.dropna(), "at", "line_no"
    ).select(
        "line_no",
        col("at").alias("alerted_at"),
        col("next.line_no").alias("apply_line_no"),
        seconds_between(col("at"), col("next.at")).alias("delay_seconds"),
    )


def _parse_alert_entries(alert_lines: DataFrame) -> DataFrame:
    entries = parse_log_entries(alert_lines, ALERT_SCHEMA)
    return entries.withColumn("severity_score", nan_to_null("severity_score"))
