"""Queries on the stored history of unified records."""

from pyspark.sql import DataFrame, SparkSession

from iocflow.analytics import history, quality, reputation, statistics
from iocflow.sources.tables import read_records, read_table, get_table_path


def threat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count, counts by source, severity and type, and the mean score."""
    return statistics.compute_table_statistics(read_table(spark, data_dir, "threats"))


def threat_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored records that violate each constraint of the unified schema."""
    return quality.audit_schema_violations(
        read_records(spark, get_table_path(data_dir, "threats"))
    )


def critical_threats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved SQL query that lists all critical records, highest score first."""
    return history.query_history(
        read_table(spark, data_dir, "threats"), history.CRITICAL_THREATS_SQL
    )


def indicator_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's first and last run time, sighting count and maximum score."""
    return history.compute_indicator_lifetimes(read_table(spark, data_dir, "threats"))


def severity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each indicator's periods of constant severity, marking escalations and downgrades."""
    return history.build_severity_periods(read_table(spark, data_dir, "threats"))


def daily_indicator_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's daily indicators with the previous day and all earlier history."""
    return history.compute_daily_churn(read_table(spark, data_dir, "threats"))


def daily_threat_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per feed, with a rolling 7-day record count."""
    return history.compute_daily_trend(read_table(spark, data_dir, "threats"))


def cross_source_corroboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators reported by multiple feeds, with the range of their latest scores."""
    return history.find_corroborated_indicators(read_table(spark, data_dir, "threats"))


def feed_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feeds by how many indicators each reports exclusively or reports first."""
    return history.compute_feed_lead_times(read_table(spark, data_dir, "threats"))


def indicator_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a time-decayed score per indicator across all feeds, used to expire stale blocks."""
    return reputation.compute_reputation_scores(read_table(spark, data_dir, "threats"))


def indicator_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators with stored variants that differ in whitespace, defanging or case."""
    return history.find_spelling_variants(read_table(spark, data_dir, "threats"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of each feed's records at ingestion time."""
    return quality.compute_freshness(read_table(spark, data_dir, "threats"))


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags and CWE IDs per feed."""
    return history.count_tags(read_table(spark, data_dir, "threats"))


def approx_distinct_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct indicator counts per feed and day, per feed, and over all history."""
    return statistics.estimate_distinct_indicators(
        read_table(spark, data_dir, "threats")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the scores per feed and threat type."""
    return statistics.estimate_score_quantiles(read_table(spark, data_dir, "threats"))


def approx_heavy_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent indicators (heavy hitters), with estimated counts."""
    return statistics.estimate_heavy_hitters(read_table(spark, data_dir, "threats"))
