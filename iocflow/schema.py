"""Schemas and allowed values for the unified threat record and the tables that extend it.

A schema is an ordered mapping of column name to SQL type, so that schemas compose with ``|``
and need no Spark session. ``to_ddl`` converts one to a DDL string for Spark's readers.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The documented values of the unified columns. Severities are in ascending order.
SOURCES = ("abuseipdb", "otx", "virustotal", "nvd")
SEVERITIES = ("info", "low", "medium", "high", "critical")
INDICATOR_TYPES = ("ip", "domain", "url", "file_hash", "cve")
THREAT_TYPES = ("malware", "phishing", "botnet", "vulnerability", "suspicious", "apt")

# Severities that trigger an alert and, when predicted, a block.
HIGH_SEVERITIES = ("high", "critical")

# A single indicator as reported by one feed.
RECORD_SCHEMA = {
    "record_id": "string",
    "source": "string",
    "indicator_type": "string",
    "indicator_value": "string",
    "threat_type": "string",
    "severity": "string",
    "severity_score": "double",
    "country": "string",
    "tags": "string",
    "description": "string",
    "first_seen": "string",
    "last_seen": "string",
}
RECORD_KEY_COLUMNS = ("source", "indicator_value")

UNIFIED_SCHEMA = RECORD_SCHEMA | {"pipeline_timestamp": "string"}
HISTORY_SCHEMA = {
    "row_id": "bigint",
    "run_id": "bigint",
    "run_at": "timestamp_ntz",
} | UNIFIED_SCHEMA
ALERT_SCHEMA = UNIFIED_SCHEMA | {"alert_timestamp": "string"}

PREDICTION_SCHEMA = {
    "predicted_severity": "string",
    "predicted_score": "double",
    "confidence": "double",
    "block_recommended": "boolean",
}
SCORED_SCHEMA = UNIFIED_SCHEMA | PREDICTION_SCHEMA

LOG_LINE_SCHEMA = {"line_no": "bigint", "line_text": "string"}

# One line of the firewall's apply log.
APPLY_RESULT_SCHEMA = {
    "status": "string",
    "ips": "bigint",
    "domains": "bigint",
    "applied_at": "string",
    "backend": "string",
}

_RECORD_COUNTS_TYPE = "array<struct<name string, records bigint>>"
RUN_SUMMARY_SCHEMA = {
    "entry_no": "bigint",
    "status": "string",
    "run_start": "string",
    "run_end": "string",
    "duration_seconds": "double",
    "sources_run": "array<string>",
    "errors": "array<struct<source string, message string>>",
    "stats": f"""struct<
        total_records bigint, by_source {_RECORD_COUNTS_TYPE}, by_severity {_RECORD_COUNTS_TYPE},
        by_indicator_type {_RECORD_COUNTS_TYPE}, by_threat_type {_RECORD_COUNTS_TYPE},
        critical_count bigint, high_count bigint, avg_score double>""",
    "files": """struct<
        total_saved bigint, run_timestamp string, parquet_path string, json_path string>""",
    "ml": """struct<
        total bigint, info_count bigint, low_count bigint, medium_count bigint,
        high_count bigint, critical_count bigint, flagged bigint, flagged_percent double,
        avg_confidence double>""",
    "firewall": """struct<
        status string, generated_at string, total_blocked bigint, ips_blocked bigint,
        domains_blocked bigint, by_severity map<string, bigint>, by_source map<string, bigint>,
        output_dir string, rules_left_out bigint, reason string>""",
    # Identifies a scheduled run by its scheduled time or its collection run.
    "run_key": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a Spark DDL string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
