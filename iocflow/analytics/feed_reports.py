"""Queries and reports built directly from a single feed's responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    make_dt_interval,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from iocflow.feeds import ABUSE, CVES, PULSES, VERDICTS
from iocflow.feeds.cves import extract_vulnerable_products
from iocflow.feeds.pulses import is_wanted
from iocflow.feeds.verdicts import ENGINE_COUNT_COLUMNS
from iocflow.functions.numbers import nan_to_null, null_to_zero
from iocflow.functions.text import is_filled
from iocflow.functions.times import MILLISECONDS_PATTERN, parse_iso_timestamp
from iocflow.operators.keyed import last_per_key
from iocflow.operators.ordering import top
from iocflow.operators.skew import lookup_join

# Captures the fourth and fifth fields of a CPE string such as cpe:2.3:a:vendor:product:version.
_VENDOR_PRODUCT_PATTERN = r"\A(?:[^:]*+:){3}([^:]*+:[^:]*+)"


def rank_abusive_ips(
    responses: DataFrame, min_confidence: float = 90, count: int = 100
) -> DataFrame:
    """Return the top IPs, ranked by their latest report's confidence score, then report count."""
    output_columns = ["confidence_score", "total_reports", "country_code"]
    order_by = ["response_id", "entry_no"]
    reports = ABUSE.extract(responses).where(is_filled("ip_address"))
    latest = last_per_key(
        reports.select("ip_address", *order_by, *output_columns),
        ["ip_address"],
        order_by,
    )
    high_confidence = latest.where(nan_to_null("confidence_score") >= min_confidence)
    ranked = top(
        high_confidence,
        count,
        desc("confidence_score"),
        desc("total_reports"),
        "ip_address",
    )
    return ranked.select("ip_address", "place", *output_columns)


def summarize_pagination(responses: DataFrame, max_pages: int = 3) -> DataFrame:
    """Return the pulse feed's page, pulse and indicator counts and pagination ``outcome`` per run.

    Pagination stops at a ``missing_page``, an ``empty_page``, the ``last_page``, or after
    ``max_pages`` (``budget``). A ``failed`` page discards all earlier pages of the run.
    """
    page_schema = (
        "next string, results array<struct<indicators array<struct<type string>>>>"
    )
    body_within_limit = when(col("page_no") <= max_pages, col("body"))
    parsed = PULSES.parse(responses.withColumn("body", body_within_limit), page_schema)
    pulse_count = null_to_zero(array_size("document.results"))
    indicators = flatten(array_compact("document.results.indicators"))
    stop_reason = (
        when(col("failure").isNotNull(), "failed")
        .when(pulse_count == 0, "empty_page")
        .when(~is_filled("document.next"), "last_page")
    )
    page_stats = struct(
        "response_id",
        stop_reason.alias("ending"),
        (pulse_count > 0).cast("int").alias("pages"),
        pulse_count.cast("bigint").alias("pulses"),
        null_to_zero(array_size(F.filter(indicators, is_wanted)))
        .cast("bigint")
        .alias("indicators"),
    )
    page_numbers = range(1, max_pages + 1)
    runs = parsed.groupBy("run_id").agg(
        *(
            F.min(when(col("page_no") == n, page_stats)).alias(f"page_{n}")
            for n in page_numbers
        )
    )

    outcome, consumed_pages = lit(None), []
    for page in (col(f"page_{n}") for n in page_numbers):
        consumed_pages.append(when(outcome.isNull(), page))
        outcome = coalesce(outcome, when(page.isNull(), "missing_page"), page["ending"])
    outcome = coalesce(outcome, lit("budget"))
    totals = [
        when(outcome == "failed", 0)
        .otherwise(sum(null_to_zero(p[name]) for p in consumed_pages))
        .alias(name)
        for name in ("pages", "pulses", "indicators")
    ]
    return runs.select("run_id", outcome.alias("outcome"), *totals)


def get_latest_verdicts(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the latest verdict and the verdict count for each watchlist entry that has any."""
    join_keys = ["indicator", "indicator_type"]
    output_columns = ["response_id", "fetched_at", *ENGINE_COUNT_COLUMNS, "reputation"]
    matched = lookup_join(responses, watchlist, join_keys, "semi").withColumn(
        "asked", struct(*join_keys)
    )
    verdicts = VERDICTS.extract(matched, "asked", "fetched_at").select(
        "asked.*", *output_columns
    )
    latest = last_per_key(
        verdicts, join_keys, ["fetched_at", "response_id"], answers=F.count("*")
    )
    return latest.select(*join_keys, "answers", *output_columns)


def get_recently_modified_cves(
    responses: DataFrame, days: int = 7, count: int | None = None
) -> DataFrame:
    """Return the latest version of each CVE modified within ``days`` before it was fetched.

    If ``count`` is given, return only that many of the most recently modified CVEs.
    """
    output_columns = ["status", "cvss_score", "cvss_severity"]
    order_by = ["modified_at", "response_id", "entry_no"]
    fetched_at = col("fetched_at")
    lookback = make_dt_interval(lit(days))
    recent = (
        CVES.extract(responses, "fetched_at")
        .where(is_filled("cve_id"))
        .withColumn(
            "modified_at", parse_iso_timestamp("last_modified", MILLISECONDS_PATTERN)
        )
        .where(col("modified_at").between(fetched_at - lookback, fetched_at))
        .select("cve_id", *order_by, *output_columns)
    )
    latest = last_per_key(recent, ["cve_id"], order_by, sightings=F.count("*"))
    modified_cves = latest.select("cve_id", "modified_at", *output_columns, "sightings")
    if count is None:
        return modified_cves
    return modified_cves.orderBy(desc("modified_at"), "cve_id").limit(count)


def summarize_product_exposure(
    responses: DataFrame, severe_threshold: float = 7
) -> DataFrame:
    """Aggregate CVEs by vulnerable vendor and product, using each CVE's latest entry.

    NaN scores are excluded from the severe count and the maximum, but only nulls count as unscored.
    """
    vendor_products = transform(
        extract_vulnerable_products(col("entry")),
        lambda cpe: regexp_extract(cpe, _VENDOR_PRODUCT_PATTERN, 1),
    )
    # Keep the pairs as strings until the end, since Spark deduplicates structs in quadratic time.
    products = array_distinct(F.filter(vendor_products, is_filled)).alias("products")
    order_by = ["response_id", "entry_no"]
    entries = (
        CVES.extract(responses, products)
        .where(is_filled("cve_id"))
        .select("cve_id", *order_by, "cvss_score", "products")
    )
    score = col("cvss_score")
    name_parts = split("vendor_product", ":")
    return (
        last_per_key(entries, ["cve_id"], order_by)
        .select(explode("products").alias("vendor_product"), score)
        .groupBy(name_parts[0].alias("vendor"), name_parts[1].alias("product"))
        .agg(
            F.count("*").alias("cves"),
            count_if(nan_to_null(score) >= severe_threshold).alias("severe_cves"),
            count_if(score.isNull()).alias("unscored_cves"),
            F.max(nan_to_null(score)).alias("max_score"),
        )
    )
