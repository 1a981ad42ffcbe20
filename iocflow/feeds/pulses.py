"""OTX feed: paginated threat reports (pulses), each with a list of indicators."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    substring,
    when,
)

from iocflow.feeds.base import Columns, Feed, explode_with_position
from iocflow.functions.text import joined, coalesce_text

# Maps supported OTX indicator types to unified types.
_INDICATOR_TYPE_MAP = {
    "IPv4": "ip",
    "domain": "domain",
    "URL": "url",
    "FileHash-MD5": "file_hash",
    "FileHash-SHA256": "file_hash",
}

# Maps tag substrings to threat types. The first matching keyword in this order takes precedence.
_THREAT_TYPE_KEYWORDS = {
    "malware": "malware",
    "phish": "phishing",
    "botnet": "botnet",
    "ransomware": "malware",
    "apt": "apt",
}

# Length of the indicator prefix included in a record ID.
_ID_LENGTH = 20


def is_wanted(indicator: Column) -> Column:
    """Check whether a pulse indicator has a supported type."""
    return coalesce_text(indicator["type"]).isin(*_INDICATOR_TYPE_MAP)


class PulseFeed(Feed):
    """Feed of indicators from threat reports. OTX has no scores, so severity is always medium."""

    name = "otx"
    responses_table = "pulse_responses"
    cadence = timedelta(minutes=30)
    body_fields = """
        next string,
        results array<struct<
            id string, name string, modified string, tags array<string>,
            indicators array<struct<type string, indicator string, description string>>>>"""
    flat_schema = {
        "indicator": "string",
        "indicator_type": "string",
        "pulse_name": "string",
        "pulse_id": "string",
        "tags": "string",
        "pulse_modified": "string",
        "description": "string",
    }
    key_field = "indicator"
    positions = ("pulse_no", "entry_no")

    def entries(self, parsed_df: DataFrame) -> DataFrame:
        pulses_df = explode_with_position(
            parsed_df, "document.results", "pulse_no", "pulse"
        )
        pulses_df = pulses_df.withColumn("pulse_tags", joined(col("pulse.tags")))
        indicators_df = explode_with_position(
            pulses_df, "pulse.indicators", "entry_no", "entry"
        )
        return indicators_df.withColumn("is_record", is_wanted(col("entry")))

    def flat_columns(self, entry: Column) -> Columns:
        return {
            "indicator": coalesce_text(entry["indicator"]),
            "indicator_type": entry["type"],
            "pulse_name": coalesce_text("pulse.name", "unknown"),
            "pulse_id": coalesce_text("pulse.id"),
            "tags": col("pulse_tags"),
            "pulse_modified": coalesce_text("pulse.modified"),
            "description": coalesce_text(entry["description"]),
        }

    def score(self, flat: Columns) -> Column:
        return lit(5.0)

    def unified_columns(self, flat: Columns, score: Column) -> Columns:
        indicator = coalesce_text(flat["indicator"])
        tags = coalesce_text(flat["tags"])
        lower_tags = lower(tags)
        type_cases = (
            when(flat["indicator_type"] == otx_type, name)
            for otx_type, name in _INDICATOR_TYPE_MAP.items()
        )
        threat_cases = (
            when(lower_tags.contains(keyword), name)
            for keyword, name in _THREAT_TYPE_KEYWORDS.items()
        )
        return {
            "record_id": concat_ws(
                "_",
                lit("otx"),
                coalesce_text(flat["pulse_id"]),
                substring(indicator, 1, _ID_LENGTH),
            ),
            "source": lit(self.name),
            "indicator_type": coalesce(*type_cases, lit("unknown")),
            "indicator_value": indicator,
            "threat_type": coalesce(*threat_cases, lit("suspicious")),
            "severity": lit("medium"),
            "severity_score": score,
            "country": lit(""),
            "tags": tags,
            "description": concat(lit("Pulse: "), coalesce_text(flat["pulse_name"])),
            "first_seen": lit(None).cast("string"),
            "last_seen": coalesce_text(flat["pulse_modified"]),
        }
