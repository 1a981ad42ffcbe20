"""Indicator profiles from current feed data, and point-in-time enrichment of alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from iocflow.feeds import ABUSE, PULSES, VERDICTS
from iocflow.feeds.base import Feed
from iocflow.functions.numbers import null_to_zero
from iocflow.functions.severity import is_severe
from iocflow.functions.text import is_filled
from iocflow.operators.keyed import union_by_name
from iocflow.operators.ordering import with_prior_aggregates
from iocflow.sources.scratch import materialize

# Profile columns taken from each feed's latest entry for an indicator.
_DETAIL_COLUMNS = {
    ABUSE.name: (
        "confidence_score",
        "total_reports",
        "distinct_reporters",
        "isp",
        "usage_type",
    ),
    VERDICTS.name: ("malicious_count", "reputation", "as_owner"),
    PULSES.name: ("pulse_name",),
}


def build_indicator_profiles(
    abuse: DataFrame, verdicts: DataFrame, pulses: DataFrame
) -> DataFrame:
    """Combine three feeds' responses into one row per ``indicator``, with the details of each
    feed's latest entry, the number of ``pulses`` that reference it, and ``last_fetched_at``.

    Indicators are matched exactly. The feeds are unioned and aggregated rather than joined, so a
    very frequent indicator does not become a hot key.
    """

    def extract_entries(
        feed: Feed, responses: DataFrame, *extra_columns: Column
    ) -> DataFrame:
        entry = struct(
            "response_id", *feed.positions, *_DETAIL_COLUMNS[feed.name]
        ).alias(feed.name)
        records = feed.extract(responses, "fetched_at").where(is_filled(feed.key_field))
        return records.select(
            col(feed.key_field).alias("indicator"), "fetched_at", entry, *extra_columns
        )

    pulse_id = nullif("pulse_id", lit("")).alias("pulse_id")
    latest_aggs = [F.max(name).alias(name) for name in (*_DETAIL_COLUMNS, "fetched_at")]
    feed_dfs = (
        extract_entries(ABUSE, abuse),
        extract_entries(VERDICTS, verdicts),
        extract_entries(PULSES, pulses, pulse_id),
    )
    return (
        union_by_name(feed_dfs)
        .groupBy("indicator")
        .agg(*latest_aggs, count_distinct("pulse_id").alias("pulses"))
        .select(
            "indicator",
            *(
                f"{feed}.{name}"
                for feed, names in _DETAIL_COLUMNS.items()
                for name in names
            ),
            "pulses",
            col("fetched_at").alias("last_fetched_at"),
        )
    )


def enrich_alerts_with_history(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich each timestamped alert with its indicator's history strictly before the alert time.

    Adds the total, severe and trailing 24-hour sighting counts, the distinct source count, the
    first sighting time and the latest severity. Alerts and sightings are not joined. They are
    unioned into one timeline per indicator, and each alert looks up the running totals at the alert
    time and 24 hours earlier.
    """
    valid_history = history.where(is_filled("indicator_value")).withColumnRenamed(
        "run_at", "at"
    )
    sightings = valid_history.groupBy("indicator_value", "at").agg(
        count("*").alias("sightings"),
        count_if(is_severe()).alias("severe"),
        F.min("at").alias("first"),
        F.max(struct("at", "row_id", "severity")).alias("last"),
    )
    first_seen = valid_history.where(col("source").isNotNull()).groupBy(
        "indicator_value", "source"
    )
    first_seen = first_seen.agg(F.min("at").alias("at"), lit(1).alias("sources")).drop(
        "source"
    )
    lookup_times = array("alerted_at", col("alerted_at") - expr("INTERVAL 24 HOURS"))
    lookups = alerts.where(col("alerted_at").isNotNull()).select(
        "line_no", "indicator_value", "alerted_at", explode(lookup_times).alias("at")
    )
    timeline = union_by_name([sightings, first_seen, lookups]).withColumn(
        "is_event", isnull("line_no")
    )
    running_totals = with_prior_aggregates(
        materialize(timeline),
        "indicator_value",
        ["at", "is_event", "line_no"],
        sums=["sightings", "severe", "sources"],
        minima=["first"],
        maxima=["last"],
    )

    def value_at_alert(column: str) -> Column:
        return F.max(when(col("at") == col("alerted_at"), col(column)))

    prior_sightings = null_to_zero(value_at_alert("sightings"))
    return (
        running_totals.where(~col("is_event"))
        .groupBy("line_no", "indicator_value", "alerted_at")
        .agg(
            prior_sightings.alias("prior_sightings"),
            null_to_zero(value_at_alert("severe")).alias("prior_severe"),
            (prior_sightings - F.min(null_to_zero("sightings"))).alias("sightings_24h"),
            null_to_zero(value_at_alert("sources")).cast("int").alias("prior_sources"),
            value_at_alert("first").alias("known_since"),
            value_at_alert("last")["severity"].alias("last_severity"),
        )
    )
