"""Queries that build, plan and audit firewall blocklists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from iocflow.analytics.logs import parse_log_entries
from iocflow.clock import utc_now
from iocflow.firewall import apply, coverage, hazards, monitor, rendering, update
from iocflow.firewall.blocklists import (
    BlockList,
    compute_block_metrics,
    flagged,
    with_blocklist_positions,
)
from iocflow.schema import APPLY_RESULT_SCHEMA
from iocflow.sources.files import VersionedPath
from iocflow.sources.tables import read_optional_table, read_table, get_table_path
from iocflow.sources.text_files import read_log
from iocflow.workspace import Workspace


def firewall_rules_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all firewall files for the scored records, then read back and return the rules."""
    files = Workspace.at(spark, out_dir).firewall
    update.update_from_table(get_table_path(data_dir, "scored_threats"), files)
    return update.read_rules(files).drop("generated_at")


def firewall_rules_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write firewall files that are safe to load; return the rules with blocklist positions."""
    files = Workspace.at(spark, out_dir).firewall
    update.update_from_table(
        get_table_path(data_dir, "scored_threats"), files, strict=True
    )
    return with_blocklist_positions(update.read_rules(files).drop("generated_at"))


def firewall_rollout_dry_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rules file, apply it as a dry run, and return its targets with firewall status."""
    workspace = Workspace.at(spark, out_dir)
    update.update_from_table(
        get_table_path(data_dir, "scored_threats"), workspace.firewall
    )
    rules_file = apply.RulesFile.at(workspace.firewall.folder)
    apply.apply_rules(rules_file, workspace.apply_log)

    log_entry = parse_log_entries(
        read_log(workspace.apply_log, last=1), APPLY_RESULT_SCHEMA
    ).first()
    logged_count = when(col("kind") == "ip", log_entry and log_entry.ips).otherwise(
        log_entry and log_entry.domains
    )
    status = monitor.get_status_from_workspace(workspace).first()
    count_columns = ("total_rules", "blocked_ips", "blocked_domains")
    return rules_file.targets().select(
        "*",
        logged_count.cast("bigint").alias("logged"),
        *(lit(status[name]).cast("bigint").alias(name) for name in count_columns),
        lit(status.last_apply_status).alias("last_apply_status"),
    )


def block_report_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a firewall update would block without writing any files."""
    metrics_df = compute_block_metrics(read_table(spark, data_dir, "scored_threats"))
    nothing_flagged = (col("metric") == "total_blocked") & (col("amount") == 0)
    return metrics_df.withColumn(
        "status", when(nothing_flagged, "no_action").otherwise("dry_run")
    )


def block_ip_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sorted IP blocklist and return the addresses with their positions."""
    addresses = BlockList.of_addresses(read_table(spark, data_dir, "scored_threats"))
    with _get_output_table(spark, out_dir, "address_list").replacing() as folder:
        rendering.write_address_list(addresses, folder, utc_now().isoformat())
    return addresses.numbered().withColumnRenamed("target", "ip")


def block_domain_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sorted domain blocklist and return the domains with their positions."""
    domains = BlockList.of_domains(read_table(spark, data_dir, "scored_threats"))
    with _get_output_table(spark, out_dir, "domain_list").replacing() as folder:
        rendering.write_domain_list(domains, folder, utc_now().isoformat())
    return domains.numbered().withColumnRenamed("target", "domain")


def ipset_script(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ipset script that drops traffic for blocked IPs and return its commands.

    No script is written if no records are flagged, since it would only flush the active set.
    """
    scored_df = read_table(spark, data_dir, "scored_threats")
    addresses = BlockList.of_addresses(scored_df)
    commands = rendering.build_script_commands(addresses)
    if addresses.size == 0 and flagged(scored_df).isEmpty():
        return commands.limit(0)
    with _get_output_table(spark, out_dir, "ipset_script").replacing() as folder:
        rendering.write_ipset_script(addresses, folder, utc_now().isoformat())
    return commands


def hosts_sinkhole(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return hosts file entries that sinkhole the blocked domains."""
    domains = BlockList.of_domains(read_table(spark, data_dir, "scored_threats"))
    with _get_output_table(spark, out_dir, "hosts_file").replacing() as folder:
        rendering.write_hosts_file(domains, folder, utc_now().isoformat())
    return rendering.build_hosts_entries(domains)


def firewall_apply_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and log a dry-run plan of what each exported rules file would block."""
    plans = apply.build_plans_from_documents(
        read_table(spark, data_dir, "rule_exports"), "export_id"
    )
    return apply.log_plans(plans, Workspace.at(spark, out_dir).apply_log)


def firewall_monitor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row firewall status from the latest export and the tails of both logs."""
    table_names = ("rule_exports", "alert_lines", "apply_lines")
    return monitor.get_status_from_exports(
        *(read_optional_table(spark, data_dir, name) for name in table_names)
    )


def blocklist_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the new IP blocklist against the latest export: addresses to add, remove and keep."""
    return coverage.diff_blocked_addresses(
        read_table(spark, data_dir, "scored_threats"),
        read_optional_table(spark, data_dir, "rule_exports"),
    )


def blocklist_export_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs added and removed by each export to identify runs with high churn."""
    return coverage.compute_export_churn(
        read_optional_table(spark, data_dir, "rule_exports")
    )


def block_list_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocklist entries that would break the script or block the local network."""
    return hazards.find_blocklist_hazards(read_table(spark, data_dir, "scored_threats"))


def block_cidr_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse blocked IPs into a minimal set of CIDR ranges for firewalls with a rule limit."""
    return coverage.collapse_to_cidrs(read_table(spark, data_dir, "scored_threats"))


def block_subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged IPs by /24 subnet to identify candidates for subnet-level blocking."""
    return coverage.aggregate_by_subnet(read_table(spark, data_dir, "scored_threats"))


def unblocked_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerted IPs and domains that the blocklists don't cover."""
    return coverage.find_uncovered_alerts(
        read_optional_table(spark, data_dir, "alert_lines"),
        read_table(spark, data_dir, "scored_threats"),
    )


def alert_time_to_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each alerted IP took to appear on an exported blocklist, if it ever did."""
    return coverage.compute_time_to_block(
        read_optional_table(spark, data_dir, "alert_lines"),
        read_optional_table(spark, data_dir, "rule_exports"),
    )


def _get_output_table(
    spark: SparkSession, out_dir: str | None, name: str
) -> VersionedPath:
    return VersionedPath(Workspace.at(spark, out_dir).table(name))
