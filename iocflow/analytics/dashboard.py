"""Dashboard queries over a table of unified records: KPIs, charts and search."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    lit,
    nullif,
    row_number,
    size,
    when,
)

from iocflow.functions.numbers import (
    finite,
    nan_to_null,
    null_to_zero,
    safe_divide,
    sum_if,
)
from iocflow.schema import SEVERITIES, SOURCES

PANELS = ("severity", "source", "threat_type", "country")
ANY_TYPE = "all"

_RESULT_COLUMNS = (
    "source",
    "indicator_type",
    "indicator_value",
    "threat_type",
    "severity",
    "severity_score",
    "country",
    "last_seen",
)


@dataclass(frozen=True)
class Filters:
    """Severity and source filters applied to every view. Defaults to all known values."""

    severities: Sequence[str] = SEVERITIES
    sources: Sequence[str] = SOURCES

    def condition(self) -> Column:
        """Return a predicate that selects the records matching the filters."""
        return col("severity").isin(*self.severities) & col("source").isin(
            *self.sources
        )


@dataclass(frozen=True)
class Search:
    """Search criteria: an unanchored, case-insensitive indicator regex and an exact type."""

    pattern: str | None = None
    indicator_type: str = ANY_TYPE

    def condition(self) -> Column:
        """Return the search predicate. An unset pattern or the type ``all`` adds no constraint."""
        predicate = lit(True)
        if self.indicator_type != ANY_TYPE:
            predicate &= col("indicator_type") == self.indicator_type
        if self.pattern:
            predicate &= col("indicator_value").rlike(f"(?iu){self.pattern}")
        return predicate


DEFAULT_FILTERS = Filters()
DEFAULT_SEARCH = Search()


def aggregate_panel_counts(records: DataFrame) -> DataFrame:
    """Pre-aggregate counts and scores by all ``PANELS`` columns, as input for KPIs and charts."""
    score = finite("severity_score")
    return records.groupBy(*PANELS).agg(
        F.count("*").alias("count"),
        F.count(score).alias("scores"),
        F.sum(score).alias("score_sum"),
    )


def compute_kpis(
    panel_counts: DataFrame, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Return one row of filtered KPIs from the output of ``aggregate_panel_counts``.

    ``filtered_delta`` is the filtered record count minus the unfiltered count.
    """
    predicate = filters.condition()
    filtered_count = sum_if(predicate, "count")
    avg_score = safe_divide(sum_if(predicate, "score_sum"), sum_if(predicate, "scores"))
    return panel_counts.agg(
        filtered_count.alias("total_threats"),
        (filtered_count - null_to_zero(F.sum("count"))).alias("filtered_delta"),
        *(
            sum_if(predicate & (col("severity") == severity), "count").alias(
                f"{severity}_count"
            )
            for severity in ("critical", "high")
        ),
        F.round(avg_score, 2).alias("avg_score"),
        size(collect_set(when(predicate, col("source")))).alias("active_sources"),
    )


def build_chart_data(
    panel_counts: DataFrame, filters: Filters = DEFAULT_FILTERS, max_countries: int = 10
) -> DataFrame:
    """Return label counts for the four charts from the output of ``aggregate_panel_counts``.

    Labels are ranked by descending count. The country chart is limited to ``max_countries``.
    """
    filtered_counts = panel_counts.where(filters.condition())
    # The window runs over one aggregated row per label, not over the raw records.
    rank_window = Window.partitionBy("panel").orderBy(desc("records"), "label")
    return (
        filtered_counts.withColumn("country", nullif("country", lit("")))
        .unpivot("count", list(PANELS), "panel", "label")
        .where(col("label").isNotNull())
        .groupBy("panel", "label")
        .agg(F.sum("count").alias("records"))
        .withColumn("place", row_number().over(rank_window))
        .where((col("panel") != "country") | (col("place") <= max_countries))
    )


def search(
    records: DataFrame,
    searches: Sequence[Search],
    filters: Filters = DEFAULT_FILTERS,
    count: int = 100,
) -> DataFrame:
    """Return the top ``count`` matches by severity score and the total match count per search.

    Searches are numbered from 1. Ties are broken by ``row_id`` if present. The table is scanned
    twice regardless of the number of searches, and each task emits only its local top matches.
    """
    columns = [name for name in ("row_id", *_RESULT_COLUMNS) if name in records.columns]
    search_numbers = [
        when(query.condition(), i) for i, query in enumerate(searches, start=1)
    ]
    matches = (
        records.where(filters.condition())
        .select(explode(array(*search_numbers)).alias("search_no"), *columns)
        .where(col("search_no").isNotNull())
    )
    rank_window = Window.partitionBy("search_no").orderBy(
        nan_to_null("severity_score").desc(), *columns
    )
    ranked = matches.withColumn("place", row_number().over(rank_window))
    # Safe to broadcast because there is only one row per search.
    total_per_search = matches.groupBy("search_no").agg(
        F.count("*").alias("total_matches")
    )
    return (
        ranked.where(col("place") <= count)
        .join(broadcast(total_per_search), "search_no")
        .select("search_no", "place", *columns, "total_matches")
    )
