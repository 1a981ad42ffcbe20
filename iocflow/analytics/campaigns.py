"""Graph analytics on the relationships between pulses and indicators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from iocflow.feeds import PULSES
from iocflow.functions.text import is_filled
from iocflow.operators.graph import connected_components, find_nearest_seeds
from iocflow.sources.scratch import materialize


def extract_pulse_indicators(responses: DataFrame) -> DataFrame:
    """Return the distinct ``(pulse_id, indicator)`` pairs across all pulse responses."""
    entries = PULSES.extract(responses).where(
        is_filled("pulse_id") & is_filled("indicator")
    )
    return materialize(entries.select("pulse_id", "indicator").distinct())


def cluster_campaigns(pulse_indicators: DataFrame) -> DataFrame:
    """Assign each pulse to a campaign: a connected component linked by shared indicators."""
    memberships = pulse_indicators.withColumnsRenamed(
        {"pulse_id": "node", "indicator": "group"}
    )
    return connected_components(memberships).select(
        col("node").alias("pulse_id"),
        col("component").alias("campaign_id"),
        col("nodes").alias("campaign_pulses"),
        col("groups").alias("campaign_indicators"),
    )


def find_related_indicators(
    pulse_indicators: DataFrame, watchlist: DataFrame, max_hops: int = 4
) -> DataFrame:
    """Return indicators within ``max_hops`` shared pulses of their nearest watchlist entry."""
    memberships = pulse_indicators.withColumnsRenamed(
        {"indicator": "node", "pulse_id": "group"}
    )
    seeds = watchlist.select(col("indicator").alias("node"))
    return find_nearest_seeds(memberships, seeds, max_hops).select(
        col("node").alias("indicator"), "hops", col("seed").alias("nearest_watched")
    )
