"""DuckDB reference SQL that computes the expected batch job results from the input tables."""

from iocflow.plans import feeds_sql

_FLAT_RECORDS = {
    "abuseipdb": (feeds_sql.EXTRACT_ABUSE, "abuse_responses", "entry_no"),
    "otx": (feeds_sql.EXTRACT_PULSES, "pulse_responses", "pulse_no, entry_no"),
    "virustotal": (feeds_sql.EXTRACT_VERDICTS, "verdict_responses", "1"),
    "nvd": (feeds_sql.EXTRACT_CVES, "cve_responses", "entry_no"),
}

# All landed records in the unified schema, with their run ID and position in the feed's responses.
LANDED_RECORDS = " UNION ALL ".join(
    f"""SELECT run_id, place, {feeds_sql.UNIFIED_COLUMNS[source]}
        FROM (SELECT run_id, [response_id, {position}] AS place, to_json(flat) AS doc
              FROM ({extract_sql}) flat JOIN {table} USING (response_id))"""
    for source, (extract_sql, table, position) in _FLAT_RECORDS.items()
)

FEED_ETL_RUN = f"""
SELECT * EXCLUDE (run_id, place) FROM ({LANDED_RECORDS})
QUALIFY row_number() OVER (PARTITION BY source, indicator_value ORDER BY place) = 1
"""

FEED_SUBSET_RUN = f"""
WITH responses AS ({feeds_sql.CHECKED_RESPONSES}), landed AS ({LANDED_RECORDS})
SELECT source,
       (SELECT count(*) FROM responses r WHERE r.source = chosen.source) AS responses,
       (SELECT count(reason) FROM responses r WHERE r.source = chosen.source) AS failed_responses,
       (SELECT count(*) FROM landed l WHERE l.source = chosen.source) AS extracted,
       count(record_id) AS saved,
       count(*) FILTER (severity = 'critical') AS critical_count,
       count(*) FILTER (severity = 'high') AS high_count,
       round(avg(severity_score), 2) AS avg_score
FROM (SELECT unnest(['abuseipdb', 'nvd']) AS source) chosen
LEFT JOIN ({FEED_ETL_RUN}) USING (source)
GROUP BY chosen.source
"""

SCHEDULED_FEED_RUNS = f"""
WITH turns AS (
    SELECT run_id, source, min(fetched_at) AS fetched_at,
           coalesce(bool_or(reason <> 'not_found'), false) AS failed,
           list_position(['abuseipdb', 'otx', 'virustotal', 'nvd'], source) AS feed_no
    FROM ({feeds_sql.CHECKED_RESPONSES}) GROUP BY run_id, source
), runs AS (
    SELECT run_id, min(fetched_at) AS started_at,
           string_agg(source, ',' ORDER BY feed_no) AS sources_run,
           coalesce(string_agg(source, ',' ORDER BY feed_no) FILTER (failed), '') AS failed_sources
    FROM turns GROUP BY run_id
), records AS (
    SELECT * FROM ({LANDED_RECORDS}) JOIN turns USING (run_id, source) WHERE NOT failed
    QUALIFY row_number() OVER (PARTITION BY run_id, source, indicator_value ORDER BY place) = 1
)
SELECT run_id, started_at, sources_run, failed_sources, count(record_id) AS total_records,
       count(*) FILTER (severity = 'critical') AS critical_count,
       count(*) FILTER (severity = 'high') AS high_count,
       round(avg(severity_score)::DECIMAL(18, 9), 2)::DOUBLE AS avg_score
FROM runs LEFT JOIN records USING (run_id) GROUP BY ALL
"""

THREAT_STORE_SAVE = """
WITH days AS (
    SELECT run_at::DATE AS save_date, count(*) AS records,
           count(DISTINCT indicator_value) AS indicators,
           count(*) FILTER (severity = 'critical') AS critical_count,
           coalesce(sum(severity_score) FILTER (isfinite(severity_score)), 0) AS score_sum
    FROM threats GROUP BY ALL
)
SELECT unnest(['parquet', 'json', 'history']) AS store, * FROM days
UNION ALL
SELECT 'latest', * FROM days WHERE save_date = (SELECT max(save_date) FROM days)
"""

HISTORY_ARCHIVE = """
SELECT run_at::DATE AS run_date, count(DISTINCT t) AS records, count(*) - records AS replayed
FROM (SELECT * EXCLUDE (row_id) FROM threats) t GROUP BY 1
"""

JSON_SNAPSHOT_RELOAD = """
SELECT * EXCLUDE (run_id, run_at, pipeline_timestamp)
         REPLACE (if(isfinite(severity_score), severity_score, NULL) AS severity_score)
FROM threats
"""

THREAT_CURRENT_UPSERT = f"""
WITH stored AS (
    SELECT * FROM threats WHERE source IS NOT NULL AND indicator_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, indicator_value
                               ORDER BY run_at DESC, row_id DESC) = 1
), arrived AS ({FEED_ETL_RUN})
SELECT source, indicator_value, a.threat_type, a.severity, a.severity_score, a.last_seen,
       if(row_id IS NULL, 'inserted', 'updated') AS outcome, s.severity AS previous_severity
FROM arrived a LEFT JOIN stored s USING (source, indicator_value)
UNION ALL
SELECT source, indicator_value, threat_type, severity, severity_score, last_seen, 'kept', NULL
FROM stored ANTI JOIN arrived USING (source, indicator_value)
"""

RUN_LEDGER_RETENTION = """
SELECT entry_no, row_number() OVER (ORDER BY entry_no)::INT AS place, status, run_start,
       duration_seconds, coalesce(len(sources_run), 0)::INT AS source_count,
       coalesce(len(errors), 0)::INT AS error_count,
       coalesce(stats.total_records, 0) AS total_records
FROM (SELECT * FROM run_summaries ORDER BY entry_no DESC LIMIT 30)
"""
