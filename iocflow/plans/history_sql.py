"""Expected results of the history queries, expressed as DuckDB SQL over the input tables."""

from iocflow.plans.feeds_sql import band

FINITE_SCORE = "if(isfinite(severity_score), severity_score, NULL)"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

_KEYED_THREATS = (
    "(SELECT * FROM threats WHERE source IS NOT NULL AND indicator_value IS NOT NULL)"
)


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


THREAT_STATS = f"""
SELECT 'total' AS dimension, '' AS label, count(*) AS records,
       count(*) FILTER (severity = 'critical') AS critical_count,
       count(*) FILTER (severity = 'high') AS high_count,
       round(avg({FINITE_SCORE}), 2) AS avg_score
FROM threats HAVING count(*) > 0
UNION ALL BY NAME
SELECT dimension, label, count(*) AS records
FROM (SELECT source, severity, indicator_type, threat_type FROM threats)
     UNPIVOT (label FOR dimension IN (source, severity, indicator_type, threat_type))
GROUP BY ALL
"""

THREAT_SCHEMA_AUDIT = """
WITH checked AS (
    SELECT row_id,
           source IN ('abuseipdb', 'otx', 'virustotal', 'nvd') AS source,
           indicator_type IN ('ip', 'domain', 'url', 'file_hash', 'cve') AS indicator_type,
           threat_type IN ('malware', 'phishing', 'botnet', 'vulnerability', 'suspicious', 'apt')
               AS threat_type,
           severity IN ('critical', 'high', 'medium', 'low', 'info') AS severity,
           severity_score BETWEEN 0 AND 10 AS severity_score,
           indicator_value <> '' AS indicator_value,
           count(DISTINCT indicator_value) OVER (PARTITION BY record_id) < 2 AS record_id
    FROM threats
)
SELECT check_name, count(row_id) FILTER (holds IS NOT TRUE) AS failed_rows,
       min(row_id) FILTER (holds IS NOT TRUE) AS first_row_id
FROM (FROM checked UNION ALL BY NAME SELECT NULL AS row_id)
     UNPIVOT INCLUDE NULLS (holds FOR check_name IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY ALL
"""

CRITICAL_THREATS_SQL = """
SELECT indicator_value, severity, severity_score, country FROM threats WHERE severity = 'critical'
"""

INDICATOR_LIFETIMES = f"""
SELECT source, indicator_value, count(*) AS sightings, count(DISTINCT run_id) AS runs,
       min(run_at) AS first_run_at, max(run_at) AS last_run_at, max({FINITE_SCORE}) AS max_score,
       list(severity ORDER BY run_at, row_id)[-1] AS last_severity
FROM {_KEYED_THREATS} GROUP BY ALL
"""

SEVERITY_PERIODS = f"""
WITH rated AS (
    SELECT *, list_position(['info', 'low', 'medium', 'high', 'critical'], severity) AS level,
           severity IS DISTINCT FROM lag(severity) OVER (
               PARTITION BY source, indicator_value ORDER BY run_at, row_id) AS opens
    FROM {_KEYED_THREATS} WHERE level IS NOT NULL
), periods AS (
    SELECT source, indicator_value, period_no, severity, level,
           min(run_at) AS valid_from, count(*) AS sightings
    FROM (SELECT *, count(*) FILTER (opens) OVER (
              PARTITION BY source, indicator_value ORDER BY run_at, row_id) AS period_no
          FROM rated)
    GROUP BY ALL
)
SELECT source, indicator_value, period_no, severity, valid_from,
       lead(valid_from) OVER in_order AS valid_to, sightings,
       CASE WHEN period_no = 1 THEN 'first' WHEN level > lag(level) OVER in_order THEN 'up'
            ELSE 'down' END AS direction
FROM periods WINDOW in_order AS (PARTITION BY source, indicator_value ORDER BY period_no)
"""

DAILY_INDICATOR_CHURN = f"""
WITH seen AS (SELECT DISTINCT source, indicator_value, run_at::DATE AS run_date FROM {_KEYED_THREATS}),
yesterday AS (SELECT * REPLACE (run_date + 1 AS run_date) FROM seen),
events AS (
    SELECT *, 'active' AS event FROM seen
    UNION ALL SELECT *, 'added' FROM (FROM seen EXCEPT FROM yesterday)
    UNION ALL SELECT *, 'dropped' FROM (FROM yesterday EXCEPT FROM seen)
    UNION ALL SELECT source, indicator_value, min(run_date), 'new' FROM seen GROUP BY ALL
)
SELECT source, run_date, count(*) FILTER (event = 'active') AS active,
       count(*) FILTER (event = 'added') AS added, count(*) FILTER (event = 'dropped') AS dropped,
       count(*) FILTER (event = 'new') AS brand_new
FROM events GROUP BY ALL HAVING active > 0
"""

DAILY_THREAT_TREND = f"""
SELECT *, sum(records) OVER (PARTITION BY source ORDER BY run_date
                             RANGE INTERVAL 6 DAY PRECEDING)::BIGINT AS records_7d
FROM (SELECT coalesce(source, 'unknown') AS source, run_at::DATE AS run_date, count(*) AS records,
             count(*) FILTER (severity = 'critical') AS critical_count,
             count(*) FILTER (severity = 'high') AS high_count, avg({FINITE_SCORE}) AS avg_score
      FROM threats GROUP BY 1, 2)
"""

CROSS_SOURCE_CORROBORATION = f"""
SELECT indicator_value, count(*)::INT AS source_count,
       string_agg(source, ',' ORDER BY source) AS sources, sum(sightings)::BIGINT AS sightings,
       min(score) AS min_score, max(score) AS max_score
FROM (SELECT indicator_value, source, count(*) AS sightings,
             list({FINITE_SCORE} ORDER BY run_at, row_id)[-1] AS score
      FROM {_KEYED_THREATS} WHERE indicator_value <> '' GROUP BY ALL)
GROUP BY indicator_value HAVING count(*) > 1
"""

FEED_LEAD_TIMES = f"""
WITH debuts AS (
    SELECT source, indicator_value, min(run_at) AS debut
    FROM {_KEYED_THREATS} WHERE indicator_value <> '' GROUP BY ALL
)
SELECT source, count(*) FILTER (feeds = 1) AS exclusive, count(*) FILTER (feeds > 1) AS shared,
       count(*) FILTER (feeds > 1 AND debut = earliest) AS first_to_report,
       avg((epoch_us(debut) - epoch_us(earliest)) / 1e6 / 3600) FILTER (feeds > 1) AS avg_lag_hours
FROM debuts
JOIN (SELECT indicator_value, count(*) AS feeds, min(debut) AS earliest FROM debuts GROUP BY ALL)
    USING (indicator_value)
GROUP BY source
"""

INDICATOR_REPUTATION = f"""
WITH newest AS (
    SELECT *, (epoch_us(last_run) - epoch_us(run_at)) / 864e8 AS days,
           CASE indicator_type WHEN 'ip' THEN 7 WHEN 'ip_address' THEN 7 WHEN 'url' THEN 14
               WHEN 'domain' THEN 30 ELSE 'infinity'::DOUBLE END AS half_life,
           least(greatest(severity_score, 0), 10) / 10 * pow(0.5, days / half_life) AS chance
    FROM (SELECT *, (SELECT max(run_at) FROM threats) AS last_run FROM {_KEYED_THREATS})
    WHERE indicator_value <> '' AND isfinite(severity_score)
    QUALIFY row_number() OVER (PARTITION BY source, indicator_value
                               ORDER BY run_at DESC, row_id DESC) = 1
)
SELECT indicator_value, count(*) AS feeds, max(run_at) AS last_run_at,
       round(10 * (1 - product(1 - chance)), 8) AS reputation, {band("reputation")} AS severity
FROM newest GROUP BY indicator_value
"""

INDICATOR_VARIANTS = f"""
WITH spellings AS (
    SELECT indicator_value, count(*) AS sightings,
           replace(replace({strip_whitespace("indicator_value")}, '[.]', '.'), '[:]', ':') AS armed
    FROM threats WHERE indicator_value IS NOT NULL GROUP BY indicator_value
)
SELECT regexp_replace(lower(head), '^hxxp(s?:)', 'http\\1') || armed[length(head) + 1:]
           AS indicator,
       count(*) AS spellings, sum(sightings)::BIGINT AS sightings,
       first(indicator_value ORDER BY sightings DESC, indicator_value) AS usual_spelling
FROM (SELECT *, regexp_extract(armed, '^([^/]*//)?[^/?#]*') AS head FROM spellings)
GROUP BY 1 HAVING count(*) > 1
"""

FEED_FRESHNESS = r"""
WITH aged AS (
    SELECT source, (epoch_us(run_at) - CASE
        WHEN regexp_full_match(last_seen, '\d{1,10}') THEN last_seen::BIGINT * 1000000
        WHEN regexp_full_match(last_seen, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN epoch_us(TRY_CAST(last_seen AS TIMESTAMP))
        WHEN regexp_full_match(last_seen, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
                                          || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN epoch_us(TRY_CAST(last_seen AS TIMESTAMPTZ)) END) / 1e6 / 3600 AS age
    FROM threats
)
SELECT coalesce(source, 'unknown') AS source,
       CASE WHEN age IS NULL THEN 'unreadable' WHEN age < 0 THEN 'future' WHEN age < 24 THEN 'day'
            WHEN age < 168 THEN 'week' ELSE 'older' END AS age_band,
       count(*) AS records, avg(age) AS avg_age_hours
FROM aged GROUP BY 1, 2
"""

TAG_FREQUENCIES = """
SELECT source, tag, count(*) AS records, count(DISTINCT indicator_value) AS indicators,
       count(*) FILTER (severity IN ('critical', 'high')) AS severe_records
FROM (SELECT DISTINCT row_id, source, indicator_value, severity,
             lower(trim(unnest(string_split(tags, ',')), ' ')) AS tag
      FROM threats WHERE source IS NOT NULL)
WHERE tag <> '' GROUP BY ALL
"""
