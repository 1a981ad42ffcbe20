"""Per-indicator reputation scores that combine all feeds and decay since the latest report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    map_from_arrays,
    product,
)

from iocflow.analytics.history import RECENCY_COLUMNS, filter_non_null_keys
from iocflow.functions.numbers import finite
from iocflow.functions.severity import severity_of_score
from iocflow.functions.times import seconds_between
from iocflow.operators.keyed import last_per_key
from iocflow.schema import RECORD_KEY_COLUMNS

# Half-life of a report's weight by indicator type. Addresses are reassigned quickly, whereas files
# and vulnerabilities don't change, so unlisted types don't decay.
HALF_LIFE_DAYS = {"ip": 7.0, "ip_address": 7.0, "url": 14.0, "domain": 30.0}


def compute_reputation_scores(
    history: DataFrame, half_lives: Mapping[str, float] = HALF_LIFE_DAYS
) -> DataFrame:
    """Return each indicator's ``reputation`` (0 to 10) and severity as of the latest run.

    Each feed's latest finite score is decayed by age and treated as the probability that the
    indicator is malicious. Feeds are assumed independent (noisy-OR), so two scores of 5 give 7.5.
    """
    reports = filter_non_null_keys(history).select(
        *RECORD_KEY_COLUMNS,
        *RECENCY_COLUMNS,
        "indicator_type",
        finite("severity_score").alias("score"),
    )
    scored = reports.where((col("indicator_value") != "") & col("score").isNotNull())
    latest_run_at = history.agg(F.max("run_at")).scalar()
    half_life_by_type = map_from_arrays(
        lit(list(half_lives)), lit(list(half_lives.values()))
    )
    age_days = seconds_between(col("run_at"), latest_run_at) / 86_400
    decay = coalesce(
        F.pow(0.5, age_days / half_life_by_type[col("indicator_type")]), lit(1.0)
    )
    probability = greatest(lit(0.0), least(col("score") / 10, lit(1.0))) * decay
    return (
        last_per_key(scored, RECORD_KEY_COLUMNS, RECENCY_COLUMNS)
        .withColumn("doubt", 1 - probability)
        .groupBy("indicator_value")
        .agg(
            count("*").alias("feeds"),
            F.max("run_at").alias("last_run_at"),
            F.round(10 * (1 - product("doubt")), 8).alias("reputation"),
        )
        .withColumn("severity", severity_of_score(col("reputation")))
    )
