"""Queries on the feeds' landed responses and raw messages."""

from pyspark.sql import DataFrame, SparkSession

from iocflow.analytics import campaigns, dossiers, feed_reports, quality
from iocflow.feeds import ABUSE, CVES, PULSES, VERDICTS, messages, unify
from iocflow.feeds.base import Feed
from iocflow.jobs.quarantine import quarantine_messages, quarantine_responses
from iocflow.sources.tables import read_table
from iocflow.workspace import Workspace


def extract_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per reported IP address from valid AbuseIPDB responses."""
    return ABUSE.extract(read_table(spark, data_dir, "abuse_responses"))


def extract_pulses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per indicator of a supported type from valid OTX pulse pages."""
    return PULSES.extract(read_table(spark, data_dir, "pulse_responses"))


def extract_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row of engine counts per successful VirusTotal lookup."""
    return VERDICTS.extract(read_table(spark, data_dir, "verdict_responses"))


def extract_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each CVE entry with its English text, preferred score, weaknesses and products."""
    return CVES.extract(read_table(spark, data_dir, "cve_responses"))


def abuse_top_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 IPs by their latest report's confidence score, with a minimum of 90."""
    return feed_reports.rank_abusive_ips(read_table(spark, data_dir, "abuse_responses"))


def pulse_page_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's pulse pagination (up to three pages) with counts and the stop reason."""
    return feed_reports.summarize_pagination(
        read_table(spark, data_dir, "pulse_responses")
    )


def watchlist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest VirusTotal verdict for each IP address and domain on the watchlist."""
    return feed_reports.get_latest_verdicts(
        read_table(spark, data_dir, "verdict_responses"),
        read_table(spark, data_dir, "watchlist"),
    )


def cve_recent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each CVE modified in the week before it was fetched."""
    return feed_reports.get_recently_modified_cves(
        read_table(spark, data_dir, "cve_responses")
    )


def cve_product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current vulnerabilities by vendor and product."""
    return feed_reports.summarize_product_exposure(
        read_table(spark, data_dir, "cve_responses")
    )


def indicator_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cross-feed profile of each indicator, including fields the unified schema omits."""
    table_names = (feed.responses_table for feed in (ABUSE, VERDICTS, PULSES))
    return dossiers.build_indicator_profiles(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def pulse_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pulses into campaigns using connected components over shared indicators."""
    pulse_indicators = campaigns.extract_pulse_indicators(
        read_table(spark, data_dir, "pulse_responses")
    )
    return campaigns.cluster_campaigns(pulse_indicators)


def watchlist_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup candidates within four shared-pulse hops of a watchlist indicator."""
    pulse_indicators = campaigns.extract_pulse_indicators(
        read_table(spark, data_dir, "pulse_responses")
    )
    return campaigns.find_related_indicators(
        pulse_indicators, read_table(spark, data_dir, "watchlist")
    )


def response_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid responses from all feeds and return them with rejection reasons."""
    return quarantine_responses(data_dir, Workspace.at(spark, out_dir)).drop("body")


def normalize_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize AbuseIPDB messages to the unified schema, scoring them by confidence."""
    return _normalize_feed(spark, data_dir, ABUSE)


def normalize_pulses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize OTX messages to the unified schema, deriving the threat type from tags."""
    return _normalize_feed(spark, data_dir, PULSES)


def normalize_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize VirusTotal messages to the unified schema, scoring them by detection ratio."""
    return _normalize_feed(spark, data_dir, VERDICTS)


def normalize_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize NVD messages to the unified schema."""
    return _normalize_feed(spark, data_dir, CVES)


def unify_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per source and indicator, then rank and sort by descending score."""
    deduplicated_df = unify.deduplicate_messages(
        read_table(spark, data_dir, "raw_messages")
    )
    return unify.worst_first(unify.with_score_rank(deduplicated_df))


def unify_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's raw messages by outcome: rejected, duplicate or kept."""
    return unify.count_messages_by_stage(read_table(spark, data_dir, "raw_messages"))


def message_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine raw messages that fail normalization and return them with rejection reasons."""
    raw_messages = read_table(spark, data_dir, "raw_messages")
    quarantined_df = quarantine_messages(raw_messages, Workspace.at(spark, out_dir))
    return quarantined_df.select("message_id", "topic", "reason", "payload")


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields present in each topic to detect schema drift."""
    return quality.profile_payload_fields(read_table(spark, data_dir, "raw_messages"))


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message lateness per topic to estimate what a consumer's watermark would drop."""
    return quality.compute_message_lateness(read_table(spark, data_dir, "raw_messages"))


def _normalize_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    raw_messages = read_table(spark, data_dir, "raw_messages")
    return messages.normalize_messages(raw_messages, "message_id", feeds=[feed])
