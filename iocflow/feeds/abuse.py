"""AbuseIPDB feed: reported IP addresses with a confidence score from 0 to 100."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from iocflow.feeds.base import Columns, Feed, clean_score, explode_with_position
from iocflow.functions.severity import severity_of_score
from iocflow.functions.text import coalesce_text

# Maps each flat column to its JSON field name and SQL type.
_FIELDS = {
    "ip_address": ("ipAddress", "string"),
    "confidence_score": ("abuseConfidenceScore", "double"),
    "country_code": ("countryCode", "string"),
    "usage_type": ("usageType", "string"),
    "isp": ("isp", "string"),
    "domain": ("domain", "string"),
    "total_reports": ("totalReports", "bigint"),
    "last_reported_at": ("lastReportedAt", "string"),
    "distinct_reporters": ("numDistinctUsers", "bigint"),
}


class AbuseFeed(Feed):
    """Feed of reported IP addresses. The severity score is the confidence rescaled to 0-10."""

    name = "abuseipdb"
    responses_table = "abuse_responses"
    cadence = timedelta(hours=1)
    body_fields = f"data array<struct<{', '.join(map(' '.join, _FIELDS.values()))}>>"
    flat_schema = {field: sql_type for field, (_, sql_type) in _FIELDS.items()}
    key_field = "ip_address"
    text_scores = ("confidence_score",)

    def entries(self, parsed_df: DataFrame) -> DataFrame:
        reports_df = explode_with_position(
            parsed_df, "document.data", "entry_no", "entry"
        )
        return reports_df.withColumn("is_record", col("entry_no").isNotNull())

    def flat_columns(self, entry: Column) -> Columns:
        return {field: entry[json_field] for field, (json_field, _) in _FIELDS.items()}

    def score(self, flat: Columns) -> Column:
        return clean_score(flat["confidence_score"]) / 10

    def unified_columns(self, flat: Columns, score: Column) -> Columns:
        ip_address = coalesce_text(flat["ip_address"])
        return {
            "record_id": concat(lit("abuse_"), ip_address),
            "source": lit(self.name),
            "indicator_type": lit("ip"),
            "indicator_value": ip_address,
            "threat_type": lit("suspicious"),
            "severity": severity_of_score(score),
            "severity_score": score,
            "country": coalesce_text(flat["country_code"]),
            "tags": lit("malicious-ip"),
            "description": concat(
                lit("Reported "),
                coalesce_text(flat["total_reports"].cast("string"), "N/A"),
                lit(" times. ISP: "),
                coalesce_text(flat["isp"], "N/A"),
            ),
            "first_seen": lit(None).cast("string"),
            "last_seen": coalesce_text(flat["last_reported_at"]),
        }
