"""NVD feed: recently modified CVE records with their scores, weaknesses and affected products."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    nullif,
    size,
    substring,
    upper,
    when,
)

from iocflow.feeds.base import Columns, Feed, clean_score, explode_with_position
from iocflow.functions.severity import severity_of_score
from iocflow.functions.text import coalesce_text

# CVSS metric arrays, in order of precedence.
_METRIC_LISTS = ("cvssMetricV31", "cvssMetricV30", "cvssMetricV2")
_METRIC = "struct<baseSeverity string, cvssData struct<baseScore double, baseSeverity string>>"

# Maps NVD severity labels to unified severities.
_SEVERITY_BY_LABEL = {
    "CRITICAL": "critical",
    "HIGH": "high",
    "MEDIUM": "medium",
    "LOW": "low",
    "NONE": "info",
}

# Default description and truncation limits for flat records.
_NO_DESCRIPTION = "No description available"
_MAX_DESCRIPTION_LENGTH = 300
_MAX_LISTED_PRODUCTS = 3


def extract_vulnerable_products(entry: Column) -> Column:
    """Return the CPE criteria of all products that an entry marks as vulnerable, in order."""
    nodes = _flatten_null_safe(entry["cve"]["configurations"]["nodes"])
    matches = _flatten_null_safe(nodes["cpeMatch"])
    return F.filter(matches, lambda match: match["vulnerable"])["criteria"]


class CveFeed(Feed):
    """Feed of CVEs. The NVD severity label takes precedence over the score-derived severity."""

    name = "nvd"
    responses_table = "cve_responses"
    cadence = timedelta(hours=6)
    body_fields = f"""
        vulnerabilities array<struct<cve struct<
            id string, published string, lastModified string, vulnStatus string,
            descriptions array<struct<lang string, value string>>,
            metrics struct<{", ".join(f"{version} array<{_METRIC}>" for version in _METRIC_LISTS)}>,
            weaknesses array<struct<description array<struct<value string>>>>,
            configurations array<struct<nodes array<struct<
                cpeMatch array<struct<vulnerable boolean, criteria string>>>>>>>>>"""
    flat_schema = {
        "cve_id": "string",
        "published": "string",
        "last_modified": "string",
        "status": "string",
        "description": "string",
        "cvss_score": "double",
        "cvss_severity": "string",
        "cwe": "string",
        "affected_products": "string",
    }
    key_field = "cve_id"
    text_scores = ("cvss_score",)

    def entries(self, parsed_df: DataFrame) -> DataFrame:
        cves_df = explode_with_position(
            parsed_df, "document.vulnerabilities", "entry_no", "entry"
        )
        return cves_df.withColumn("is_record", col("entry_no").isNotNull())

    def flat_columns(self, entry: Column) -> Columns:
        cve = entry["cve"]
        english_desc = get(
            F.filter(cve["descriptions"], lambda desc: desc["lang"] == "en"), 0
        )
        description = coalesce_text(english_desc["value"], _NO_DESCRIPTION)
        metric_arrays = [cve["metrics"][version] for version in _METRIC_LISTS]
        metric = get(coalesce(*(when(size(arr) > 0, arr) for arr in metric_arrays)), 0)
        weaknesses = _flatten_null_safe(cve["weaknesses"]["description"])["value"]
        products = F.slice(extract_vulnerable_products(entry), 1, _MAX_LISTED_PRODUCTS)
        return {
            "cve_id": coalesce_text(cve["id"]),
            "published": coalesce_text(cve["published"]),
            "last_modified": coalesce_text(cve["lastModified"]),
            "status": coalesce_text(cve["vulnStatus"]),
            "description": substring(description, 1, _MAX_DESCRIPTION_LENGTH),
            "cvss_score": metric["cvssData"]["baseScore"],
            "cvss_severity": coalesce(
                nullif(metric["baseSeverity"], lit("")),
                metric["cvssData"]["baseSeverity"],
            ),
            "cwe": coalesce_text(array_join(weaknesses, ", ", null_replacement="")),
            "affected_products": coalesce_text(
                array_join(products, " | ", null_replacement="")
            ),
        }

    def score(self, flat: Columns) -> Column:
        return clean_score(flat["cvss_score"])

    def unified_columns(self, flat: Columns, score: Column) -> Columns:
        cve_id = coalesce_text(flat["cve_id"])
        label = upper(coalesce_text(flat["cvss_severity"], "NONE"))
        severity_cases = (
            when(label == nvd_label, name)
            for nvd_label, name in _SEVERITY_BY_LABEL.items()
        )
        return {
            "record_id": concat(lit("nvd_"), cve_id),
            "source": lit(self.name),
            "indicator_type": lit("cve"),
            "indicator_value": cve_id,
            "threat_type": lit("vulnerability"),
            "severity": coalesce(*severity_cases, severity_of_score(score)),
            "severity_score": score,
            "country": lit(""),
            "tags": coalesce_text(flat["cwe"]),
            "description": substring(
                coalesce_text(flat["description"]), 1, _MAX_DESCRIPTION_LENGTH
            ),
            "first_seen": coalesce_text(flat["published"]),
            "last_seen": coalesce_text(flat["last_modified"]),
        }


def _flatten_null_safe(arrays: Column) -> Column:
    """Flatten nested arrays, skipping null inner arrays that would make ``flatten`` return null."""
    return flatten(array_compact(arrays))
