"""DuckDB reference SQL that computes the expected dashboard and log query results."""

from iocflow.plans.feeds_sql import parse_json_object
from iocflow.plans.history_sql import FINITE_SCORE

_FILTERED_THREATS = """(SELECT * FROM threats
    WHERE severity IN ('critical', 'high', 'medium', 'low', 'info')
      AND source IN ('abuseipdb', 'otx', 'virustotal', 'nvd'))"""


def parse_json_lines(relation: str) -> str:
    """Build a subquery selecting ``line_no`` and ``doc`` for lines that are valid JSON objects."""
    return f"""(SELECT * FROM (SELECT line_no, {parse_json_object("line_text")} AS doc FROM {relation})
        WHERE doc IS NOT NULL)"""


def _parse_timestamp(expr: str, suffix: str = "") -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    return f"if(regexp_full_match({expr}, '{pattern}{suffix}'), TRY_CAST({expr} AS TIMESTAMP), NULL)"


DASHBOARD_REFRESH = f"""
SELECT panel, label, count(*) AS records,
       row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label)::INT AS place
FROM (SELECT severity, source, threat_type, nullif(country, '') AS country FROM {_FILTERED_THREATS})
     UNPIVOT (label FOR panel IN (severity, source, threat_type, country))
GROUP BY panel, label
QUALIFY panel <> 'country' OR place <= 10
"""

DASHBOARD_KPIS = f"""
SELECT count(*) AS total_threats, count(*) - (SELECT count(*) FROM threats) AS filtered_delta,
       count(*) FILTER (severity = 'critical') AS critical_count,
       count(*) FILTER (severity = 'high') AS high_count,
       coalesce(round(avg({FINITE_SCORE}), 2), 0) AS avg_score,
       count(DISTINCT source)::INT AS active_sources
FROM {_FILTERED_THREATS}
"""

INDICATOR_SEARCH = f"""
SELECT search_no,
       row_number() OVER (PARTITION BY search_no
           ORDER BY nullif(severity_score, 'NaN'::DOUBLE) DESC NULLS LAST, row_id)::INT AS place,
       row_id, source, indicator_type, indicator_value, threat_type, severity, severity_score,
       country, last_seen, count(*) OVER (PARTITION BY search_no) AS total_matches
FROM (SELECT 1 AS search_no, * FROM {_FILTERED_THREATS} WHERE indicator_value ILIKE '%cve-2024%'
      UNION ALL SELECT 2, * FROM {_FILTERED_THREATS}
          WHERE regexp_matches(indicator_value, '^24[0-7][.]') AND indicator_type = 'ip'
      UNION ALL SELECT 3, * FROM {_FILTERED_THREATS} WHERE indicator_type = 'domain')
QUALIFY place <= 100
"""

_SCORE = "nullif((doc->>'severity_score')::DOUBLE, 'NaN'::DOUBLE) AS severity_score"

RECENT_ALERTS = f"""
SELECT line_no,
       row_number() OVER (ORDER BY (doc->>'alert_timestamp') DESC NULLS LAST, line_no DESC)::INT
           AS place,
       doc->>'severity' AS severity, doc->>'indicator_type' AS indicator_type,
       doc->>'indicator_value' AS indicator_value, {_SCORE},
       doc->>'alert_timestamp' AS alert_timestamp
FROM (FROM {parse_json_lines("(FROM alert_lines ORDER BY line_no DESC LIMIT 50)")}
      ORDER BY line_no DESC LIMIT 20)
"""

ALERT_LOG_READ = f"""
SELECT line_no, doc->>'record_id' AS record_id, doc->>'source' AS source,
       doc->>'indicator_type' AS indicator_type, doc->>'indicator_value' AS indicator_value,
       doc->>'threat_type' AS threat_type, doc->>'severity' AS severity, {_SCORE},
       doc->>'country' AS country, doc->>'tags' AS tags, doc->>'description' AS description,
       doc->>'first_seen' AS first_seen, doc->>'last_seen' AS last_seen,
       {_parse_timestamp("(doc->>'alert_timestamp')")} AS alerted_at
FROM {parse_json_lines("alert_lines")}
"""

ALERT_HISTORY_CONTEXT = f"""
SELECT line_no, a.indicator_value, alerted_at, count(row_id) AS prior_sightings,
       count(*) FILTER (t.severity IN ('critical', 'high')) AS prior_severe,
       count(*) FILTER (run_at >= alerted_at - INTERVAL 24 HOUR) AS sightings_24h,
       count(DISTINCT t.source)::INT AS prior_sources, min(run_at) AS known_since,
       first(t.severity ORDER BY run_at DESC, row_id DESC) AS last_severity
FROM ({ALERT_LOG_READ}) a
LEFT JOIN threats t ON nullif(t.indicator_value, '') = a.indicator_value AND run_at < alerted_at
WHERE alerted_at IS NOT NULL GROUP BY ALL
"""

APPLY_LOG_SUMMARY = f"""
SELECT coalesce(doc->>'backend', 'unknown') AS backend, coalesce(doc->>'status', 'n/a') AS status,
       count(*) AS applies, coalesce(sum((doc->>'ips')::BIGINT), 0)::BIGINT AS ips,
       coalesce(sum((doc->>'domains')::BIGINT), 0)::BIGINT AS domains,
       max(line_no) AS last_line_no,
       arg_max(coalesce(doc->>'applied_at', 'never'), line_no) AS last_applied_at
FROM {parse_json_lines("apply_lines")} GROUP BY 1, 2
"""

ALERT_TO_APPLY_DELAY = f"""
WITH applications AS (
    SELECT {_parse_timestamp("(doc->>'applied_at')", "[+]00:00")} AS applied_at, min(line_no) AS apply_line_no
    FROM {parse_json_lines("apply_lines")}
    WHERE (doc->>'status') = 'success' AND applied_at IS NOT NULL GROUP BY 1
)
SELECT line_no, alerted_at, apply_line_no,
       (epoch_us(applied_at) - epoch_us(alerted_at)) / 1e6 AS delay_seconds
FROM (FROM ({ALERT_LOG_READ}) WHERE alerted_at IS NOT NULL)
ASOF LEFT JOIN applications ON alerted_at <= applied_at
"""

RUN_HISTORY_VIEW = f"""
SELECT entry_no,
       row_number() OVER (ORDER BY run_time DESC NULLS LAST, entry_no DESC)::INT AS place,
       run_time, duration_seconds, status
FROM (SELECT *, strftime({_parse_timestamp("run_start")}, '%Y-%m-%d %H:%M') AS run_time
      FROM run_summaries ORDER BY entry_no DESC LIMIT 10)
"""

FEED_RELIABILITY = """
WITH turns AS (
    SELECT * FROM (SELECT DISTINCT entry_no, unnest(sources_run) AS source FROM run_summaries)
    WHERE source IS NOT NULL
), faults AS (
    FROM (SELECT entry_no, unnest(errors, recursive := true) FROM run_summaries)
    SEMI JOIN turns USING (entry_no, source)
), tallies AS (
    FROM (SELECT entry_no, unnest(stats.by_source, recursive := true) FROM run_summaries) t
    SEMI JOIN turns ON turns.entry_no = t.entry_no AND turns.source = t.name
)
SELECT source, runs, failures, failures / runs AS failure_rate,
       (SELECT coalesce(sum(records), 0)::BIGINT FROM tallies WHERE name = feeds.source) AS records,
       (SELECT message FROM faults f WHERE f.source = feeds.source AND message IS NOT NULL
        GROUP BY message ORDER BY count(*) DESC, message LIMIT 1) AS top_error
FROM (SELECT source, count(*) AS runs,
             (SELECT count(DISTINCT entry_no) FROM faults f WHERE f.source = t.source) AS failures
      FROM turns t GROUP BY source) feeds
"""

FEED_VOLUME_ANOMALIES = """
WITH deliveries AS (
    SELECT entry_no, source,
           coalesce(list_sum([t.records FOR t IN stats.by_source IF t.name = source]), 0)::BIGINT
               AS records
    FROM (SELECT *, unnest(list_distinct(sources_run)) AS source FROM run_summaries)
    WHERE coalesce(len([e FOR e IN errors IF e.source = source]), 0) = 0
)
SELECT *, (median(records) OVER recent)::DOUBLE AS usual_records,
       CASE WHEN records > 3 * usual_records THEN 'more'
            WHEN 3 * records < usual_records THEN 'fewer' END AS direction
FROM deliveries
WINDOW recent AS (PARTITION BY source ORDER BY entry_no ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND direction IS NOT NULL
"""
