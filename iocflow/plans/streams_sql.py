"""Expected final states of the streaming queries, expressed as DuckDB SQL over the input tables."""

from iocflow.plans import feeds_sql
from iocflow.plans.batch_sql import LANDED_RECORDS

_SENT_RECORDS = f"""(FROM ({feeds_sql.NORMALIZED_MESSAGES})
    JOIN (SELECT DISTINCT message_id, sent_at FROM raw_messages) USING (message_id))"""

RAW_TOPIC_PUBLISH = f"""
SELECT topic, coalesce(message_key, '') AS message_key, count(*) AS messages
FROM (SELECT 'threat.raw.abuseipdb' AS topic, ip_address AS message_key
      FROM ({feeds_sql.EXTRACT_ABUSE})
      UNION ALL SELECT 'threat.raw.otx', indicator FROM ({feeds_sql.EXTRACT_PULSES})
      UNION ALL SELECT 'threat.raw.virustotal', indicator FROM ({feeds_sql.EXTRACT_VERDICTS})
      UNION ALL SELECT 'threat.raw.nvd', cve_id FROM ({feeds_sql.EXTRACT_CVES}))
GROUP BY 1, 2
"""

STREAM_FEEDS_ONCE = f"SELECT * EXCLUDE (run_id, place) FROM ({LANDED_RECORDS})"

STREAM_NORMALIZE = feeds_sql.NORMALIZED_MESSAGES

STREAM_ALERTS = """
SELECT * EXCLUDE (run_id, run_at, pipeline_timestamp) FROM threats
WHERE severity IN ('critical', 'high')
"""

STREAM_ALERT_TOPIC = STREAM_ALERTS

STREAM_WATCHLIST_HITS = """
SELECT row_id, run_at, source, indicator_value, severity,
       string_agg(DISTINCT w.indicator_type, ',' ORDER BY w.indicator_type) AS watched_as
FROM threats JOIN watchlist w ON indicator = indicator_value GROUP BY ALL
"""

STREAM_CURRENT_UPSERT = f"""
SELECT source, indicator_value, message_id, sent_at, threat_type, severity, severity_score,
       count(*) OVER pair AS deliveries
FROM {_SENT_RECORDS} WINDOW pair AS (PARTITION BY source, indicator_value)
QUALIFY row_number() OVER (pair ORDER BY sent_at DESC, message_id DESC) = 1
"""

STREAM_HOURLY_VOLUME = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, source, count(DISTINCT message_id) AS records,
       count(DISTINCT message_id) FILTER (severity IN ('critical', 'high')) AS alerts,
       max(severity_score) AS max_score
FROM {_SENT_RECORDS} GROUP BY ALL
"""

STREAM_ALERT_BURSTS = """
WITH alerts AS (
    SELECT *, run_at - lag(run_at) OVER (PARTITION BY indicator_value ORDER BY run_at)
                  > INTERVAL 6 HOUR AS opens
    FROM threats WHERE severity IN ('critical', 'high') AND indicator_value <> ''
)
SELECT indicator_value, min(run_at) AS burst_start, max(run_at) AS burst_end, count(*) AS alerts,
       count(*) FILTER (severity = 'critical') AS critical_alerts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY indicator_value ORDER BY run_at)
                    AS burst_no FROM alerts)
GROUP BY indicator_value, burst_no
"""
