"""Summarize firewall status in one row. Missing files and malformed lines yield defaults, not errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    max_by,
    sort_array,
    struct,
    transform,
)

from iocflow.analytics.logs import parse_log_entries
from iocflow.firewall.rendering import ADDRESS_LIST_FILE
from iocflow.firewall.update import RULES_HEADER_FILE
from iocflow.functions.json_text import with_parsed_json
from iocflow.functions.numbers import null_to_zero
from iocflow.functions.text import split_lines, coalesce_text
from iocflow.operators.keyed import union_by_name
from iocflow.operators.ordering import get_last_rows
from iocflow.schema import APPLY_RESULT_SCHEMA
from iocflow.sources.text_files import read_lines, read_log
from iocflow.workspace import Workspace

ALERT_TAIL_LINES = 20
APPLY_TAIL_LINES = 100


def get_status_from_exports(
    exports_df: DataFrame, alert_lines_df: DataFrame, apply_lines_df: DataFrame
) -> DataFrame:
    """Return the firewall status from the latest export and the alert and apply log tables."""
    latest_export_df = get_last_rows(exports_df, 1, "export_id")
    return _build_status(
        latest_export_df.select(
            explode(split_lines("block_ips_text")).alias("line_text")
        ),
        latest_export_df.select("rules_json"),
        get_last_rows(alert_lines_df, ALERT_TAIL_LINES, "line_no"),
        get_last_rows(apply_lines_df, APPLY_TAIL_LINES, "line_no"),
    )


def get_status_from_workspace(workspace: Workspace) -> DataFrame:
    """Return the firewall status from the output files and logs in a workspace."""
    firewall_dir = workspace.firewall.current() or workspace.firewall.folder
    return _build_status(
        read_lines(firewall_dir / ADDRESS_LIST_FILE),
        read_lines(firewall_dir / RULES_HEADER_FILE, whole=True).toDF("rules_json"),
        read_log(workspace.alert_log, last=ALERT_TAIL_LINES),
        read_log(workspace.apply_log, last=APPLY_TAIL_LINES),
    )


def _build_status(
    address_lines_df: DataFrame,
    rules_df: DataFrame,
    alert_tail_df: DataFrame,
    apply_tail_df: DataFrame,
) -> DataFrame:
    is_entry = (col("line_text") != "") & ~col("line_text").startswith("#")
    metrics_df = union_by_name(
        [
            address_lines_df.agg(count_if(is_entry).alias("blocked_ips")),
            _compute_rule_metrics(rules_df),
            _compute_alert_metrics(alert_tail_df),
            _get_last_apply(apply_tail_df),
        ]
    )
    # Each input is a single row with its own columns, so max() merges them into one row.
    return metrics_df.agg(*(F.max(name).alias(name) for name in metrics_df.columns))


def _compute_rule_metrics(rules_df: DataFrame) -> DataFrame:
    header_schema = "generated_at string, total_rules bigint, domains_blocked bigint"
    valid_df = with_parsed_json(rules_df, "header", "rules_json", header_schema).where(
        col("header").isNotNull()
    )
    return valid_df.agg(
        null_to_zero(F.max("header.domains_blocked")).alias("blocked_domains"),
        null_to_zero(F.max("header.total_rules")).alias("total_rules"),
        coalesce_text(
            F.max(coalesce_text("header.generated_at", "unknown")), "never"
        ).alias("rules_generated"),
    )


def _compute_alert_metrics(lines_df: DataFrame) -> DataFrame:
    alerts_df = parse_log_entries(lines_df, {"severity": "string"})
    counts_df = alerts_df.groupBy(
        coalesce_text("severity", "unknown").alias("severity")
    ).count()
    formatted_counts = transform(
        sort_array(collect_list(struct("severity", "count"))),
        lambda pair: concat_ws("=", pair["severity"], pair["count"]),
    )
    return counts_df.agg(
        null_to_zero(F.sum("count")).alias("recent_alerts"),
        array_join(formatted_counts, ",").alias("alert_severities"),
    )


def _get_last_apply(lines_df: DataFrame) -> DataFrame:
    return parse_log_entries(lines_df, APPLY_RESULT_SCHEMA).agg(
        coalesce_text(max_by("applied_at", "line_no"), "never").alias(
            "last_rule_apply"
        ),
        coalesce_text(max_by("status", "line_no"), "n/a").alias("last_apply_status"),
    )
