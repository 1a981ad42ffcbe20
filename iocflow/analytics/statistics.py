"""Exact and approximate (sketch-based) summary statistics for unified records."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from iocflow.analytics.history import filter_non_null_keys
from iocflow.functions.numbers import finite, sum_if
from iocflow.functions.text import coalesce_text
from iocflow.operators.skew import find_frequent_values

DIMENSIONS = ("source", "severity", "indicator_type", "threat_type")

# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8% beyond.
_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def compute_table_statistics(records: DataFrame) -> DataFrame:
    """Count records per value of each dimension and add a ``total`` row with severity metrics.

    A single scan pre-aggregates by all dimensions; every metric is rolled up from that result.
    """
    score = finite("severity_score")
    grouped_df = records.groupBy(*DIMENSIONS).agg(
        count("*").alias("rows"),
        F.sum(score).alias("score_sum"),
        count(score).alias("scores"),
    )
    labels = {"total": lit("")} | {name: col(name) for name in DIMENSIONS}
    groups = [
        struct(lit(k).alias("dimension"), v.alias("label")) for k, v in labels.items()
    ]
    metrics = {
        "critical_count": sum_if(col("severity") == "critical", "rows"),
        "high_count": sum_if(col("severity") == "high", "rows"),
        "avg_score": F.round(try_divide(F.sum("score_sum"), F.sum("scores")), 2),
    }
    is_total = col("dimension") == "total"
    return (
        grouped_df.select("*", inline(array(*groups)))
        .where(col("label").isNotNull())
        .groupBy("dimension", "label")
        .agg(
            F.sum("rows").alias("records"),
            *(when(is_total, metric).alias(name) for name, metric in metrics.items()),
        )
    )


def run_statistics(records: DataFrame) -> dict[str, Any] | None:
    """Collect ``compute_table_statistics`` as the run summary's ``stats``, or None if empty.

    Collecting is safe because the dimensions of newly unified records have low cardinality.
    """
    rows = sorted(
        compute_table_statistics(records).collect(),
        key=lambda row: (-row.records, row.label),
    )
    total = next((row for row in rows if row.dimension == "total"), None)
    if total is None:
        return None
    dimension_counts = {
        f"by_{name}": [
            {"name": r.label, "records": r.records} for r in rows if r.dimension == name
        ]
        for name in DIMENSIONS
    }
    metrics = {
        name: total[name] for name in ("critical_count", "high_count", "avg_score")
    }
    return {"total_records": total.records, **dimension_counts, **metrics}


def estimate_distinct_indicators(history_df: DataFrame) -> DataFrame:
    """Estimate distinct indicators per source and ``day``, per ``source``, and over ``all``.

    Theta sketches are built once per source and day, then unioned for the coarser rollup levels.
    """
    daily_df = (
        filter_non_null_keys(history_df)
        .groupBy("source", to_date("run_at").alias("day"))
        .agg(
            count("*").alias("records"),
            # Hash first because the sketch ignores empty strings, which are valid values here.
            theta_sketch_agg(xxhash64("indicator_value"), _SKETCH_BITS).alias("sketch"),
        )
    )
    rollup_df = daily_df.rollup("source", "day").agg(
        F.sum("records").alias("records"),
        theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "indicators"
        ),
    )
    level = when(col("source").isNull(), "all").when(col("day").isNull(), "source")
    return rollup_df.select(
        level.otherwise("day").alias("level"),
        coalesce_text("source").alias("source"),
        coalesce_text(col("day").cast("string")).alias("period"),
        "records",
        "indicators",
    )


def estimate_score_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile scores per source and threat type."""
    scores_df = records.select(
        "source", "threat_type", finite("severity_score").alias("score")
    )
    percentiles = percentile_approx(
        "score", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        scores_df.dropna()
        .groupBy("source", "threat_type")
        .agg(
            count("*").alias("records"),
            *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_heavy_hitters(records: DataFrame) -> DataFrame:
    """Find, in one pass, all indicators with a frequency of at least 0.1% and none below 0.05%.

    The threshold is the midpoint, so the margin on each side exceeds the sketch's error bound.
    """
    return (
        find_frequent_values(records, "indicator_value", count=2_000)
        .where(col("estimate") >= 0.00075 * col("total"))
        .select("indicator_value", col("estimate").alias("sightings"))
    )
