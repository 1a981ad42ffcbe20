"""Queries for the dashboard, the logs and the run ledger."""

from pyspark.sql import DataFrame, SparkSession

from iocflow.analytics import dashboard, dossiers, logs, runs
from iocflow.analytics.dashboard import Search
from iocflow.jobs.dashboard import refresh_dashboard
from iocflow.operators.keyed import union_by_name
from iocflow.sources.tables import read_optional_table, read_table
from iocflow.workspace import Workspace

SAVED_SEARCHES = (
    Search(pattern="cve-2024"),
    Search(pattern="^24[0-7][.]", indicator_type="ip"),
    Search(indicator_type="domain"),
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all dashboard tables and return the union of the four chart tables."""
    tables = refresh_dashboard(
        read_table(spark, data_dir, "threats"),
        read_optional_table(spark, data_dir, "alert_lines"),
        read_optional_table(spark, data_dir, "run_summaries"),
        Workspace.at(spark, out_dir).dashboard,
    )
    return union_by_name(tables[f"chart_{panel}"] for panel in dashboard.PANELS)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs with the default filters applied."""
    return dashboard.compute_kpis(
        dashboard.aggregate_panel_counts(read_table(spark, data_dir, "threats"))
    )


def indicator_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's top 100 matches by severity score and its total match count."""
    return dashboard.search(read_table(spark, data_dir, "threats"), SAVED_SEARCHES)


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 parseable alerts, newest first."""
    return logs.get_latest_alerts(read_optional_table(spark, data_dir, "alert_lines"))


def alert_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full alert log into a typed table, dropping malformed lines."""
    return logs.alerts(read_optional_table(spark, data_dir, "alert_lines"))


def alert_history_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with prior indicator history to distinguish new threats from known ones."""
    alerts = logs.alerts(read_optional_table(spark, data_dir, "alert_lines"))
    return dossiers.enrich_alerts_with_history(
        alerts, read_table(spark, data_dir, "threats")
    )


def apply_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the firewall apply log by backend and status, with each group's latest entry."""
    return logs.summarize_apply_log(read_optional_table(spark, data_dir, "apply_lines"))


def alert_to_apply_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each alert to the next successful firewall apply."""
    return logs.compute_alert_to_apply_latency(
        read_optional_table(spark, data_dir, "alert_lines"),
        read_optional_table(spark, data_dir, "apply_lines"),
    )


def run_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten runs with start minute, duration and status, newest first."""
    return runs.get_latest_runs(read_optional_table(spark, data_dir, "run_summaries"))


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's failure rate, most frequent error and record count."""
    return runs.compute_feed_reliability(
        read_optional_table(spark, data_dir, "run_summaries")
    )


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a feed's record count is above 3x or below 1/3 of its rolling median."""
    return runs.detect_volume_anomalies(
        read_optional_table(spark, data_dir, "run_summaries")
    )
