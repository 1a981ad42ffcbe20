"""Indicator analytics over the append-only history table.

Recency is determined by ``run_at``, then ``row_id``, so a late-arriving run does not override
newer data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    get,
    lower,
    max_by,
    min_by,
    posexplode,
    sort_array,
    split,
    struct,
    to_date,
    transform,
    trim,
    unix_date,
    when,
)

from iocflow.functions.indicators import plain_spelling
from iocflow.functions.numbers import finite, null_to_zero
from iocflow.functions.severity import (
    is_severe,
    severity_to_label,
    mean_score,
    count_severe_records,
    label_to_severity,
)
from iocflow.functions.text import concat_distinct_sorted, coalesce_text
from iocflow.functions.times import seconds_between
from iocflow.operators.keyed import last_per_key
from iocflow.operators.streaks import find_streaks
from iocflow.schema import RECORD_SCHEMA, RECORD_KEY_COLUMNS, SEVERITIES

RECENCY_COLUMNS = ("run_at", "row_id")

CRITICAL_THREATS_SQL = """
    SELECT indicator_value, severity, severity_score, country
    FROM threats
    WHERE severity = 'critical'
    -- Most critical rows share a few scores. The id lets the sort cut such ties into ranges.
    ORDER BY nanvl(severity_score, NULL) DESC NULLS LAST, row_id
"""


def query_history(history: DataFrame, query: str) -> DataFrame:
    """Run an ad-hoc SQL query on history, which stays registered as the temp view ``threats``."""
    history.createOrReplaceTempView("threats")
    return history.sparkSession.sql(query)


def filter_non_null_keys(records: DataFrame) -> DataFrame:
    """Return the records with a non-null source and indicator value."""
    return records.where(col("source").isNotNull() & col("indicator_value").isNotNull())


def get_latest_records(history: DataFrame) -> DataFrame:
    """Return the latest record for each source and indicator."""
    records = filter_non_null_keys(history).select(*RECENCY_COLUMNS, *RECORD_SCHEMA)
    return last_per_key(records, RECORD_KEY_COLUMNS, RECENCY_COLUMNS).select(
        *RECORD_SCHEMA
    )


def compute_indicator_lifetimes(history: DataFrame) -> DataFrame:
    """Return counts, time range, maximum score and latest severity per source and indicator."""
    return (
        filter_non_null_keys(history)
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(
            count("*").alias("sightings"),
            count_distinct("run_id").alias("runs"),
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
            F.max(finite("severity_score")).alias("max_score"),
            max_by("severity", struct(*RECENCY_COLUMNS)).alias("last_severity"),
        )
    )


def build_severity_periods(history: DataFrame) -> DataFrame:
    """Return constant-severity periods per source and indicator, with the direction of change."""
    valid_records = filter_non_null_keys(history).where(
        col("severity").isin(*SEVERITIES)
    )
    direction = (
        when(col("previous").isNull(), "first")
        .when(col("level") > col("previous"), "up")
        .otherwise("down")
    )
    return find_streaks(
        valid_records.withColumn("level", severity_to_label()),
        RECORD_KEY_COLUMNS,
        *RECENCY_COLUMNS,
        "level",
    ).select(
        *RECORD_KEY_COLUMNS,
        col("streak_no").alias("period_no"),
        label_to_severity("level").alias("severity"),
        col("started").alias("valid_from"),
        col("ended").alias("valid_to"),
        col("length").alias("sightings"),
        direction.alias("direction"),
    )


def compute_daily_churn(history: DataFrame) -> DataFrame:
    """Count active, added, dropped and first-seen indicators per source, day over day."""
    # The collected set is bounded by the number of calendar days, regardless of the row count.
    active_days = (
        filter_non_null_keys(history)
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(sort_array(collect_set(unix_date(to_date("run_at")))).alias("days"))
    )
    is_carried_over = get("days", col("place") - 1) == col("day") - 1
    daily_counts = (
        active_days.select("source", "days", posexplode("days").alias("place", "day"))
        .groupBy("source", "day")
        .agg(
            count("*").alias("active"),
            count_if(is_carried_over).alias("carried_over"),
            count_if(col("place") == 0).alias("brand_new"),
        )
    )
    previous_day_window = (
        Window.partitionBy("source").orderBy("day").rangeBetween(-1, -1)
    )
    return daily_counts.select(
        "source",
        date_from_unix_date("day").alias("run_date"),
        "active",
        (col("active") - col("carried_over")).alias("added"),
        (
            null_to_zero(F.sum("active").over(previous_day_window))
            - col("carried_over")
        ).alias("dropped"),
        "brand_new",
    )


def compute_daily_trend(history: DataFrame) -> DataFrame:
    """Return run statistics and a rolling 7-day record count per source and day."""
    daily_stats = history.groupBy(
        coalesce_text("source", "unknown").alias("source"),
        to_date("run_at").alias("run_date"),
    ).agg(
        count("*").alias("records"),
        *count_severe_records(),
        mean_score().alias("avg_score"),
    )
    window_7d = (
        Window.partitionBy("source").orderBy(unix_date("run_date")).rangeBetween(-6, 0)
    )
    return daily_stats.withColumn("records_7d", F.sum("records").over(window_7d))


def find_corroborated_indicators(history: DataFrame) -> DataFrame:
    """Return indicators reported by multiple sources, with the range of their latest scores."""
    valid_records = filter_non_null_keys(history).where(col("indicator_value") != "")
    latest = last_per_key(
        valid_records.select(
            *RECORD_KEY_COLUMNS,
            *RECENCY_COLUMNS,
            finite("severity_score").alias("score"),
        ),
        RECORD_KEY_COLUMNS,
        RECENCY_COLUMNS,
        sightings=count("*"),
    )
    return (
        latest.groupBy("indicator_value")
        .agg(
            count("*").cast("int").alias("source_count"),
            concat_distinct_sorted("source").alias("sources"),
            F.sum("sightings").alias("sightings"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .where(col("source_count") > 1)
    )


def compute_feed_lead_times(history: DataFrame) -> DataFrame:
    """Count each feed's exclusive, shared and first-reported indicators, with its average lag.

    ``first_to_report`` and ``avg_lag_hours`` cover only ``shared`` indicators. Lag is measured from
    when the earliest feed stored the indicator; tied feeds all count as first.
    """
    first_seen = (
        filter_non_null_keys(history)
        .where(col("indicator_value") != "")
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(F.min("run_at").alias("debut"))
    )
    # After the aggregation, each window partition has at most one row per feed.
    indicator_window = Window.partitionBy("indicator_value")
    lag_hours = (
        seconds_between(F.min("debut").over(indicator_window), col("debut")) / 3600
    )
    lag = col("lag")
    return (
        first_seen.withColumn(
            "lag", when(count("*").over(indicator_window) > 1, lag_hours)
        )
        .groupBy("source")
        .agg(
            count_if(lag.isNull()).alias("exclusive"),
            count(lag).alias("shared"),
            count_if(lag == 0).alias("first_to_report"),
            avg(lag).alias("avg_lag_hours"),
        )
    )


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Return indicators stored under multiple spellings, which exact deduplication misses."""
    spellings = records.where(col("indicator_value").isNotNull()).groupBy(
        "indicator_value"
    )
    most_frequent_first = struct(-col("count"), "indicator_value")
    return (
        spellings.count()
        .groupBy(plain_spelling("indicator_value").alias("indicator"))
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("sightings"),
            min_by("indicator_value", most_frequent_first).alias("usual_spelling"),
        )
        .where(col("spellings") > 1)
    )


def count_tags(records: DataFrame) -> DataFrame:
    """Count records, distinct indicators and severe records per source and lowercased tag."""
    tags = array_distinct(transform(split(lower("tags"), ","), lambda tag: trim(tag)))
    return (
        records.where(col("source").isNotNull())
        .withColumn("tag", explode(array_remove(tags, "")))
        .groupBy("source", "tag")
        .agg(
            count("*").alias("records"),
            count_distinct("indicator_value").alias("indicators"),
            count_if(is_severe()).alias("severe_records"),
        )
    )
