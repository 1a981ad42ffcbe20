"""Generate blocklists, the ipset script, a hosts file, rules and a report from scored records."""

import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, substring

from iocflow.clock import utc_now
from iocflow.firewall import rendering
from iocflow.firewall.blocklists import BlockList, compute_block_metrics, flagged
from iocflow.firewall.hazards import sanitize_indicators
from iocflow.functions.json_text import JSON_OPTIONS
from iocflow.functions.text import coalesce_text
from iocflow.schema import SCORED_SCHEMA
from iocflow.session import run_concurrently
from iocflow.sources.files import StoragePath, VersionedPath, create_empty_df
from iocflow.sources.scratch import materialize
from iocflow.sources.tables import read_records

logger = logging.getLogger(__name__)

# Rules are stored as JSON Lines so they can be written and read in parallel. A separate header file
# holds their timestamp, totals and directory name, and is the input to the apply step.
RULES_DIR = "firewall_rules"
RULES_HEADER_FILE = "firewall_rules.json"
REPORT_FILE = "last_update.json"

RULE_SCHEMA = {
    "indicator_value": "string",
    "indicator_type": "string",
    "source": "string",
    "threat_type": "string",
    "predicted_severity": "string",
    "predicted_score": "double",
    "confidence": "double",
    "country": "string",
    "description": "string",
    "action": "string",
    "generated_at": "string",
}
_MAX_DESCRIPTION_LENGTH = 200
# Sources and severities are free text, so the report includes only the most frequent values.
_MAX_REPORTED_METRICS = 1_000


@dataclass
class UpdateReport:
    """Update result: ``success``, ``dry_run``, ``no_action``, or ``failed`` with a ``reason``."""

    status: str
    generated_at: str | None = None
    total_blocked: int = 0
    ips_blocked: int = 0
    domains_blocked: int = 0
    by_severity: dict[str, int] = field(default_factory=dict)
    by_source: dict[str, int] = field(default_factory=dict)
    output_dir: str | None = None
    rules_left_out: int = 0
    reason: str | None = None


def update_from_table(
    data_path: str, files: VersionedPath, **options: bool
) -> UpdateReport:
    """Run ``update_firewall`` on the table at ``data_path``; report ``failed`` if it is missing."""
    try:
        scored_df = read_records(files.folder.spark, data_path)
    except FileNotFoundError:
        logger.error("no scored records at %s", data_path)
        return UpdateReport("failed", reason="data file missing")
    return update_firewall(scored_df, files, **options)


def update_firewall(
    scored_df: DataFrame,
    files: VersionedPath,
    dry_run: bool = False,
    strict: bool = False,
) -> UpdateReport:
    """Atomically replace all firewall files with ones generated from the flagged records.

    Existing files are kept if the records are unscored, none are flagged, or ``dry_run`` is set.
    With ``strict``, hazardous values are sanitized or excluded; see ``hazards``.
    """
    if "block_recommended" not in scored_df.columns:
        logger.error("the records have no block flag; score them first")
        return UpdateReport("failed", reason="missing predictions")
    # Scan the scored table once; all later steps use only its flagged rows.
    candidates_df = flagged(scored_df).select(
        *(c for c in (*RULE_SCHEMA, "block_recommended") if c in SCORED_SCHEMA)
    )
    candidates_df = candidates_df if dry_run else materialize(candidates_df)
    blocked_df = (
        flagged(sanitize_indicators(candidates_df)) if strict else candidates_df
    )
    blocked_df = materialize(blocked_df) if strict and not dry_run else blocked_df

    report = UpdateReport("dry_run" if dry_run else "success", utc_now().isoformat())
    totals_first = [col("metric").startswith("by_"), desc("amount"), "label"]
    metric_rows = (
        compute_block_metrics(blocked_df)
        .orderBy(*totals_first)
        .take(_MAX_REPORTED_METRICS)
    )
    for metric, label, amount in sorted(metric_rows):
        if metric.startswith("by_"):
            getattr(report, metric)[label] = amount
        else:
            setattr(report, metric, amount)
    if strict:
        report.rules_left_out = candidates_df.count() - report.total_blocked
    if report.total_blocked == 0:
        return UpdateReport("no_action", rules_left_out=report.rules_left_out)
    if not dry_run:
        with files.replacing() as output_dir:
            report.output_dir = output_dir.path
            _write_files(blocked_df, output_dir, report)
    logger.info("firewall update: %s", report)
    return report


def build_block_rules(scored_df: DataFrame, generated_at: str) -> DataFrame:
    """Build one block rule per flagged record, regardless of indicator type."""
    rule_columns = {
        "description": substring(
            coalesce_text("description"), 1, _MAX_DESCRIPTION_LENGTH
        ),
        "action": lit("block"),
        "generated_at": lit(generated_at),
    }
    return flagged(scored_df).withColumns(rule_columns).select(*RULE_SCHEMA)


def read_rules(files: VersionedPath) -> DataFrame:
    """Read the rules from the latest update, or return an empty DataFrame if there is none."""
    rules_root = files.current()
    return (
        (rules_root / RULES_DIR).read_json(RULE_SCHEMA)
        if rules_root
        else create_empty_df(files.folder.spark, RULE_SCHEMA)
    )


def _write_files(
    scored_df: DataFrame, output_dir: StoragePath, report: UpdateReport
) -> None:
    generated_at = report.generated_at

    def write_addresses() -> None:
        addresses = BlockList.of_addresses(scored_df)
        rendering.write_address_list(addresses, output_dir, generated_at)
        rendering.write_ipset_script(addresses, output_dir, generated_at)

    def write_domains() -> None:
        domains = BlockList.of_domains(scored_df)
        rendering.write_domain_list(domains, output_dir, generated_at)
        rendering.write_hosts_file(domains, output_dir, generated_at)

    def write_rules() -> None:
        build_block_rules(scored_df, generated_at).write.options(**JSON_OPTIONS).json(
            (output_dir / RULES_DIR).path
        )

    run_concurrently(output_dir.spark, [write_addresses, write_domains, write_rules])
    header = {
        "generated_at": generated_at,
        "total_rules": report.total_blocked,
        "ips_blocked": report.ips_blocked,
        "domains_blocked": report.domains_blocked,
        "rules_folder": RULES_DIR,
    }
    output_dir.write_note(RULES_HEADER_FILE, header)
    output_dir.write_note(REPORT_FILE, asdict(report))
