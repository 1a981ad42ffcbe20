"""Verdict feed: the number of scan engines that flag a queried IP address or domain."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, lit, rint, size, when

from iocflow.feeds.base import NOT_FOUND, Columns, Feed
from iocflow.functions.numbers import null_to_zero
from iocflow.functions.severity import severity_of_score
from iocflow.functions.text import joined, coalesce_text

_VERDICT_CATEGORIES = ("malicious", "suspicious", "harmless", "undetected")
ENGINE_COUNT_COLUMNS = tuple(f"{category}_count" for category in _VERDICT_CATEGORIES)

# An indicator is classified as malware when more than this many engines flag it as malicious.
_MALWARE_ENGINE_THRESHOLD = 5


class VerdictFeed(Feed):
    """Scanner verdicts, scored by the proportion of engines that flag the indicator as malicious."""

    name = "virustotal"
    responses_table = "verdict_responses"
    cadence = timedelta(hours=2)
    body_fields = """
        data struct<id string, attributes struct<
            last_analysis_stats struct<malicious int, suspicious int, harmless int, undetected int>,
            reputation int, country string, as_owner string, tags array<string>,
            last_analysis_date bigint>>"""
    flat_schema = {
        "indicator": "string",
        "indicator_type": "string",
        **dict.fromkeys(ENGINE_COUNT_COLUMNS, "int"),
        "reputation": "int",
        "country": "string",
        "as_owner": "string",
        "tags": "string",
        "last_analysis_date": "bigint",
    }
    key_field = "indicator"
    positions = ()
    text_counts = ENGINE_COUNT_COLUMNS
    status_reasons = {404: NOT_FOUND} | Feed.status_reasons

    def entries(self, parsed: DataFrame) -> DataFrame:
        data = col("document.data")
        # A struct schema can't distinguish {} from an object with only null or unknown fields.
        # Only those rare bodies are parsed a second time, as a map.
        all_fields = from_json("body", "data map<string, string>")["data"]
        has_content = (
            when(data.isNull(), False)
            .when(data["id"].isNotNull() | data["attributes"].isNotNull(), True)
            .otherwise(null_to_zero(size(all_fields)) > 0)
        )
        return parsed.withColumns({"entry": data, "is_record": has_content})

    def flat_columns(self, entry: Column) -> Columns:
        attributes = entry["attributes"]
        stats = attributes["last_analysis_stats"]
        return {
            "indicator": coalesce_text(entry["id"]),
            "indicator_type": col("indicator_type"),
            **{
                f"{category}_count": null_to_zero(stats[category])
                for category in _VERDICT_CATEGORIES
            },
            "reputation": null_to_zero(attributes["reputation"]),
            "country": coalesce_text(attributes["country"]),
            "as_owner": coalesce_text(attributes["as_owner"]),
            "tags": joined(attributes["tags"]),
            "last_analysis_date": attributes["last_analysis_date"],
        }

    def score(self, flat: Columns) -> Column:
        malicious, *other_counts = (
            null_to_zero(flat[name]).cast("double") for name in ENGINE_COUNT_COLUMNS
        )
        total_engines = sum(other_counts, malicious)
        # Compute the score in hundredths so that ties stay exact and rint rounds them half to even.
        return when(
            total_engines > 0, rint(malicious * 1000 / total_engines) / 100
        ).otherwise(0.0)

    def unified_columns(self, flat: Columns, score: Column) -> Columns:
        indicator = coalesce_text(flat["indicator"])
        malicious = null_to_zero(flat["malicious_count"])
        suspicious = null_to_zero(flat["suspicious_count"])
        return {
            "record_id": concat(lit("vt_"), indicator),
            "source": lit(self.name),
            "indicator_type": coalesce_text(flat["indicator_type"], "unknown"),
            "indicator_value": indicator,
            "threat_type": when(
                malicious > _MALWARE_ENGINE_THRESHOLD, "malware"
            ).otherwise("suspicious"),
            "severity": severity_of_score(score),
            "severity_score": score,
            "country": coalesce_text(flat["country"]),
            "tags": coalesce_text(flat["tags"]),
            "description": concat(
                lit("Flagged by "),
                malicious.cast("string"),
                lit(" engines as malicious, "),
                suspicious.cast("string"),
                lit(" suspicious."),
            ),
            "first_seen": lit(None).cast("string"),
            "last_seen": coalesce_text(flat["last_analysis_date"].cast("string")),
        }
