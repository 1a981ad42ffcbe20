"""Tests for history and log reports: estimates vs. exact results, and logic on handwritten rows."""

import json
import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from iocflow.analytics import dashboard, history, logs, quality, reputation, statistics
from iocflow.plans import dashboard as dashboard_queries
from iocflow.plans import history as queries
from tests.support import (
    NOON,
    collect_column,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
    threat,
)

DAY = timedelta(days=1)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_is_within_tolerance_at_every_rollup_level(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT ['day', 'source', '', 'all'][grouping(feed, day) + 1], coalesce(feed, ''),
               coalesce(day, ''), count(*), count(DISTINCT indicator_value)
        FROM (SELECT source AS feed, run_at::DATE::VARCHAR AS day, indicator_value FROM threats
              WHERE source IS NOT NULL AND indicator_value IS NOT NULL)
        GROUP BY ROLLUP (feed, day)""")
    expected = {row[:4]: row[4] for row in exact.fetchall()}
    estimates_df = queries.approx_distinct_indicators(spark, data_dir)
    actual = {row[:4]: row[4] for row in collect_rows(estimates_df)}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_distinct_above_sketch_size_ignores_duplicates_and_partitioning(spark):
    threats_df = spark.range(300_000).selectExpr(
        "string(id % 2) AS source",
        "string(id DIV 2) AS indicator_value",
        "TIMESTAMP_NTZ '2025-03-05 00:00:00' AS run_at",
    )
    baseline, with_duplicates = (
        collect_rows(
            statistics.estimate_distinct_indicators(df), "level", "source", "indicators"
        )
        for df in (threats_df, threats_df.union(threats_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert [estimate for _, _, estimate in baseline] == pytest.approx(
        [150_000] * 5, rel=0.05
    )


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT source, threat_type, list(severity_score) FROM threats
        WHERE source IS NOT NULL AND threat_type IS NOT NULL AND isfinite(severity_score)
        GROUP BY ALL""")
    scores_by_group = {
        (source, kind): scores for source, kind, scores in groups.fetchall()
    }
    actual = queries.approx_score_quantiles(spark, data_dir).collect()
    assert len(actual) == len(scores_by_group)
    for row in actual:
        scores = scores_by_group[row.source, row.threat_type]
        assert row.records == len(scores)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in scores
            assert sum(score <= estimate for score in scores) >= (
                quantile - 0.01
            ) * len(scores)
            assert sum(score < estimate for score in scores) <= (quantile + 0.01) * len(
                scores
            )


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, data_dir):
    count_sql = "SELECT indicator_value AS v, count(*) FROM threats WHERE v IS NOT NULL GROUP BY v"
    counts = dict(connect_duckdb(data_dir).sql(count_sql).fetchall())
    total = sum(counts.values())
    actual = dict(queries.approx_heavy_indicators(spark, data_dir).collect())
    assert {
        value for value, count in counts.items() if count >= 0.001 * total
    } <= actual.keys()
    for value, estimate in actual.items():
        assert counts[value] >= 0.0005 * total
        assert abs(estimate - counts[value]) <= 0.0005 * total


def test_critical_threats_sql_sorts_by_score_descending_and_registers_view(
    spark, tables
):
    scores = [9.0, None, 10.0, float("nan"), 2.0]
    tables.add(
        "threats", [threat(str(s), "critical", severity_score=s) for s in scores]
    )
    result_df = queries.critical_threats_sql(spark, tables.path)
    actual = [row.indicator_value for row in result_df.collect()]
    assert actual[:3] == ["10.0", "9.0", "2.0"]
    assert spark.sql("SELECT * FROM threats").count() == len(actual) == 5


def test_severity_periods_are_ordered_by_run_time_and_skip_invalid_severities(tables):
    sightings = [(0, "low"), (1, "HIGH"), (2, "low"), (5, "medium"), (3, "critical")]
    rows = [
        threat("x", severity, run_at=NOON + day * DAY) for day, severity in sightings
    ]
    periods_df = history.build_severity_periods(tables.add("threats", rows))
    assert collect_rows(
        periods_df, "period_no", "severity", "valid_to", "sightings", "direction"
    ) == [
        (1, "low", NOON + 3 * DAY, 2, "first"),
        (2, "critical", NOON + 5 * DAY, 1, "up"),
        (3, "medium", None, 1, "down"),
    ]


def test_daily_churn_treats_missing_previous_day_as_empty(tables):
    days = {0: "aab", 1: "bc", 3: "ac"}
    rows = [
        threat(value, run_at=NOON + day * DAY) for day in days for value in days[day]
    ]
    assert collect_rows(history.compute_daily_churn(tables.add("threats", rows))) == [
        ("otx", date(2025, 4, 1), 2, 2, 0, 2),
        ("otx", date(2025, 4, 2), 2, 1, 1, 1),
        ("otx", date(2025, 4, 4), 2, 2, 0, 0),
    ]


def test_tags_are_lower_cased_by_unicode_rules(tables):
    tags = "\N{GREEK CAPITAL LETTER ALPHA}\N{GREEK CAPITAL LETTER SIGMA}, İP"
    result_df = history.count_tags(tables.add("threats", [threat("x", tags=tags)]))
    assert set(collect_column(result_df, "tag")) == set(tags.lower().split(", "))


def test_age_bands_include_lower_bound(tables):
    ages = [-timedelta(microseconds=1), 0 * DAY, DAY, 7 * DAY]
    rows = [threat("x", last_seen=(NOON - age).isoformat()) for age in ages]
    bands = collect_rows(
        quality.compute_freshness(tables.add("threats", rows)), "age_band", "records"
    )
    assert bands == [("day", 1), ("future", 1), ("older", 1), ("week", 1)]


def test_audit_rejects_tables_not_matching_unified_schema(tables):
    df = tables.add("threats")
    wrong_type_df = df.withColumn(
        "severity_score", col("severity_score").cast("string")
    )
    for invalid_df in (df.drop("tags"), wrong_type_df, df.select(*sorted(df.columns))):
        with pytest.raises(ValueError, match="unified columns"):
            quality.audit_schema_violations(invalid_df)


def test_dashboard_filters_apply_to_kpis_and_charts(tables):
    rows = [
        threat("a", "high", severity_score=7.0, country="DE"),
        threat("b", "critical", severity_score=10.0, source="nvd"),
        threat("c", "low", severity_score=1.0),
    ]
    counts_df = dashboard.aggregate_panel_counts(tables.add("threats", rows))
    filters = dashboard.Filters(["high", "critical"], ["otx"])
    assert collect_rows(dashboard.compute_kpis(counts_df, filters)) == [
        (1, -2, 0, 1, 7.0, 1)
    ]
    assert collect_column(dashboard.build_chart_data(counts_df, filters), "label") == [
        "DE",
        "high",
        "otx",
    ]
    exclude_all = dashboard.Filters(sources=[])
    assert collect_rows(dashboard.compute_kpis(counts_df, exclude_all)) == [
        (0, -3, 0, 0, 0.0, 0)
    ]


def test_search_counts_all_matches_and_returns_top_n_by_score(tables):
    scores = {
        "CVE-1": 2.0,
        "cve-2": float("nan"),
        "xCve-3": 9.0,
        "cve": 10.0,
        None: 10.0,
    }
    rows = [threat(value, severity_score=score) for value, score in scores.items()]
    threats_df = tables.add("threats", rows).drop("row_id")
    result_df = dashboard.search(threats_df, [dashboard.Search(r"cve-\d")], count=2)
    assert collect_rows(result_df, "place", "indicator_value", "total_matches") == [
        (1, "xCve-3", 3),
        (2, "CVE-1", 3),
    ]
    assert re.search("WindowGroupLimit .*, 2, Partial", get_physical_plan(result_df))


def test_reputation_decays_by_indicator_type_and_combines_sources(tables):
    def make_report(value, indicator_type, days_ago, score, source="otx"):
        columns = {
            "indicator_type": indicator_type,
            "severity_score": score,
            "source": source,
        }
        return threat(value, run_at=NOON - days_ago * DAY, **columns)

    rows = [
        *(
            make_report("address", "ip", 20, 10.0),
            make_report("address", "ip", 14, 8.0),
        ),
        *(
            make_report("file", "file_hash", 300, 5.0),
            make_report("file", "file_hash", 0, 5.0, "nvd"),
        ),
    ]
    result_df = reputation.compute_reputation_scores(tables.add("threats", rows))
    assert collect_rows(result_df, "indicator_value", "reputation", "severity") == [
        ("address", 2.0, "low"),
        ("file", 7.5, "high"),
    ]


def test_latest_alerts_are_selected_by_log_order_and_ranked_by_timestamp(tables):
    timestamps = ["9", "1", "3", None, "2"]
    lines = [*(json.dumps({"alert_timestamp": ts}) for ts in timestamps), ""]
    alert_lines = tables.add("alert_lines", [{"line_text": line} for line in lines])
    ranked = collect_rows(
        logs.get_latest_alerts(alert_lines, count=4), "place", "alert_timestamp"
    )
    assert ranked == [(1, "3"), (2, "2"), (3, "1"), (4, None)]


def test_views_are_empty_when_logs_are_missing(spark, tables):
    for view in (
        "alert_log_read",
        "recent_alerts",
        "alert_to_apply_delay",
        "run_history_view",
    ):
        assert getattr(dashboard_queries, view)(spark, tables.path).collect() == []
