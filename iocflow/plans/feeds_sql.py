"""DuckDB reference SQL that computes the expected feed query results from the input tables."""


def parse_json_object(column: str) -> str:
    """Build SQL that parses a column as JSON, yielding null unless it is a single valid object."""
    return f"""CASE WHEN json_valid({column}) THEN
        CASE WHEN json_type({column}) = 'OBJECT' THEN {column}::JSON END END"""


def _select_valid_responses(table: str) -> str:
    return f"""(SELECT * FROM (SELECT *, {parse_json_object("body")} AS doc FROM {table})
        WHERE http_status = 200 AND doc IS NOT NULL)"""


def _select_payloads(source: str) -> str:
    return f"""(SELECT * FROM (SELECT *, {parse_json_object("payload")} AS doc FROM raw_messages)
        WHERE topic = 'threat.raw.{source}' AND doc IS NOT NULL)"""


EXTRACT_ABUSE = f"""
SELECT response_id, entry_no::INT AS entry_no,
       e->>'ipAddress' AS ip_address,
       (e->>'abuseConfidenceScore')::DOUBLE AS confidence_score,
       e->>'countryCode' AS country_code,
       e->>'usageType' AS usage_type,
       e->>'isp' AS isp,
       e->>'domain' AS domain,
       (e->>'totalReports')::BIGINT AS total_reports,
       e->>'lastReportedAt' AS last_reported_at,
       (e->>'numDistinctUsers')::BIGINT AS distinct_reporters
FROM (SELECT response_id, unnest(doc->'$.data[*]') AS e,
             generate_subscripts(doc->'$.data[*]', 1) AS entry_no
      FROM {_select_valid_responses("abuse_responses")})
"""

EXTRACT_PULSES = f"""
SELECT response_id, pulse_no::INT AS pulse_no, entry_no::INT AS entry_no,
       coalesce(e->>'indicator', '') AS indicator,
       e->>'type' AS indicator_type,
       pulse_name, pulse_id, tags, pulse_modified,
       coalesce(e->>'description', '') AS description
FROM (SELECT response_id, pulse_no,
             coalesce(p->>'name', 'unknown') AS pulse_name,
             coalesce(p->>'id', '') AS pulse_id,
             coalesce(array_to_string(p->>'$.tags[*]', ', '), '') AS tags,
             coalesce(p->>'modified', '') AS pulse_modified,
             unnest(p->'$.indicators[*]') AS e,
             generate_subscripts(p->'$.indicators[*]', 1) AS entry_no
      FROM (SELECT response_id, unnest(doc->'$.results[*]') AS p,
                   generate_subscripts(doc->'$.results[*]', 1) AS pulse_no
            FROM {_select_valid_responses("pulse_responses")}))
WHERE (e->>'type') IN ('IPv4', 'domain', 'URL', 'FileHash-MD5', 'FileHash-SHA256')
"""

EXTRACT_VERDICTS = f"""
SELECT response_id, coalesce(doc->>'$.data.id', '') AS indicator, indicator_type,
       coalesce((a->>'$.last_analysis_stats.malicious')::INT, 0) AS malicious_count,
       coalesce((a->>'$.last_analysis_stats.suspicious')::INT, 0) AS suspicious_count,
       coalesce((a->>'$.last_analysis_stats.harmless')::INT, 0) AS harmless_count,
       coalesce((a->>'$.last_analysis_stats.undetected')::INT, 0) AS undetected_count,
       coalesce((a->>'reputation')::INT, 0) AS reputation,
       coalesce(a->>'country', '') AS country,
       coalesce(a->>'as_owner', '') AS as_owner,
       coalesce(array_to_string(a->>'$.tags[*]', ', '), '') AS tags,
       (a->>'last_analysis_date')::BIGINT AS last_analysis_date
FROM (SELECT *, doc->'$.data.attributes' AS a FROM {_select_valid_responses("verdict_responses")})
WHERE len(json_keys(doc, '$.data')) > 0
"""

_CVE_ENTRIES = f"""
SELECT response_id, entry_no::INT AS entry_no,
       coalesce(c->>'id', '') AS cve_id,
       coalesce(c->>'published', '') AS published,
       coalesce(c->>'lastModified', '') AS last_modified,
       coalesce(c->>'vulnStatus', '') AS status,
       left(coalesce([d->>'value' FOR d IN texts IF (d->>'lang') = 'en'][1],
                     'No description available'), 300) AS description,
       (metric->>'$.cvssData.baseScore')::DOUBLE AS cvss_score,
       coalesce(nullif(metric->>'baseSeverity', ''), metric->>'$.cvssData.baseSeverity')
           AS cvss_severity,
       coalesce(array_to_string([coalesce(w->>'value', '') FOR w IN weaknesses], ', '), '') AS cwe,
       [coalesce(m->>'criteria', '') FOR m IN matches IF (m->>'vulnerable') = 'true'] AS products
FROM (SELECT *, c->'$.descriptions[*]' AS texts, c->'$.weaknesses[*].description[*]' AS weaknesses,
             c->'$.configurations[*].nodes[*].cpeMatch[*]' AS matches,
             coalesce(c->'$.metrics.cvssMetricV31[0]', c->'$.metrics.cvssMetricV30[0]',
                      c->'$.metrics.cvssMetricV2[0]') AS metric
      FROM (SELECT response_id, unnest(doc->'$.vulnerabilities[*]')->'cve' AS c,
                   generate_subscripts(doc->'$.vulnerabilities[*]', 1) AS entry_no
            FROM {_select_valid_responses("cve_responses")}))
"""

EXTRACT_CVES = f"""
SELECT * EXCLUDE (products),
       coalesce(array_to_string(products[1:3], ' | '), '') AS affected_products
FROM ({_CVE_ENTRIES})
"""

ABUSE_TOP_CONFIDENCE = f"""
SELECT ip_address,
       row_number() OVER (ORDER BY confidence_score DESC, total_reports DESC NULLS LAST,
                                   ip_address)::INT AS place,
       confidence_score, total_reports, country_code
FROM (SELECT * FROM ({EXTRACT_ABUSE}) WHERE ip_address <> ''
      QUALIFY row_number() OVER (PARTITION BY ip_address
                                 ORDER BY response_id DESC, entry_no DESC) = 1)
WHERE confidence_score >= 90 AND NOT isnan(confidence_score)
QUALIFY place <= 100
"""

PULSE_PAGE_BUDGET = f"""
WITH landed AS (
    SELECT *, CASE WHEN http_status = 200 THEN {parse_json_object("body")} END AS doc
    FROM pulse_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY response_id) = 1
), steps AS (
    SELECT run_id, page_no, coalesce(len(doc->'$.results[*]'), 0) AS pulses, indicators,
           CASE WHEN response_id IS NULL THEN 'missing_page'
                WHEN doc IS NULL THEN 'failed'
                WHEN pulses = 0 THEN 'empty_page'
                WHEN coalesce(doc->>'next', '') = '' THEN 'last_page'
                WHEN page_no = 3 THEN 'budget' END AS ending
    FROM (SELECT run_id, unnest([1, 2, 3]) AS page_no FROM (SELECT DISTINCT run_id FROM landed))
    LEFT JOIN landed USING (run_id, page_no)
    LEFT JOIN (SELECT response_id, count(*) AS indicators FROM ({EXTRACT_PULSES}) GROUP BY ALL)
        USING (response_id)
), walked AS (
    SELECT *, arg_min(ending, page_no) OVER (PARTITION BY run_id) AS outcome
    FROM steps
    QUALIFY page_no <= min(page_no) FILTER (ending IS NOT NULL) OVER (PARTITION BY run_id)
)
SELECT run_id, outcome,
       count(*) FILTER (outcome <> 'failed' AND pulses > 0)::INT AS pages,
       coalesce(sum(pulses) FILTER (outcome <> 'failed'), 0)::BIGINT AS pulses,
       coalesce(sum(indicators) FILTER (outcome <> 'failed'), 0)::BIGINT AS indicators
FROM walked GROUP BY run_id, outcome
"""

WATCHLIST_LOOKUP = f"""
SELECT r.indicator, r.indicator_type, count(*) OVER asked AS answers, response_id, fetched_at,
       malicious_count, suspicious_count, harmless_count, undetected_count, reputation
FROM (SELECT * FROM verdict_responses SEMI JOIN watchlist USING (indicator, indicator_type)) r
JOIN ({EXTRACT_VERDICTS}) USING (response_id)
WINDOW asked AS (PARTITION BY r.indicator, r.indicator_type)
QUALIFY row_number() OVER (asked ORDER BY fetched_at DESC, response_id DESC) = 1
"""

CVE_RECENT_CHANGES = rf"""
SELECT cve_id, modified_at, status, cvss_score, cvss_severity,
       count(*) OVER (PARTITION BY cve_id) AS sightings
FROM (SELECT *, try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%g') AS modified_at
      FROM ({EXTRACT_CVES}) JOIN cve_responses USING (response_id)
      WHERE regexp_full_match(last_modified, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}'))
WHERE cve_id <> '' AND modified_at BETWEEN fetched_at - INTERVAL 7 DAY AND fetched_at
QUALIFY row_number() OVER (PARTITION BY cve_id
                           ORDER BY modified_at DESC, response_id DESC, entry_no DESC) = 1
"""

CVE_PRODUCT_EXPOSURE = f"""
WITH last_entries AS (
    SELECT * FROM ({_CVE_ENTRIES}) WHERE cve_id <> ''
    QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY response_id DESC, entry_no DESC) = 1
), named AS (
    SELECT DISTINCT cve_id, cvss_score, fields[4] AS vendor, fields[5] AS product
    FROM (SELECT cve_id, cvss_score, string_split(unnest(products), ':') AS fields
          FROM last_entries)
    WHERE len(fields) >= 5
)
SELECT vendor, product, count(*) AS cves, count(*) FILTER (score >= 7) AS severe_cves,
       count(*) FILTER (cvss_score IS NULL) AS unscored_cves, max(score) AS max_score
FROM (SELECT *, nullif(cvss_score, 'NaN'::DOUBLE) AS score FROM named) GROUP BY ALL
"""

INDICATOR_DOSSIER = f"""
WITH abuse AS (
    SELECT ip_address AS indicator, confidence_score, total_reports, distinct_reporters, isp,
           usage_type, max(fetched_at) OVER own AS abuse_at
    FROM ({EXTRACT_ABUSE}) JOIN abuse_responses USING (response_id)
    WINDOW own AS (PARTITION BY ip_address)
    QUALIFY row_number() OVER (own ORDER BY response_id DESC, entry_no DESC) = 1
), verdicts AS (
    SELECT v.indicator, malicious_count, reputation, as_owner,
           max(fetched_at) OVER own AS verdict_at
    FROM ({EXTRACT_VERDICTS}) v JOIN verdict_responses USING (response_id)
    WINDOW own AS (PARTITION BY v.indicator)
    QUALIFY row_number() OVER (own ORDER BY response_id DESC) = 1
), reports AS (
    SELECT indicator, arg_max(pulse_name, [response_id, pulse_no]) AS pulse_name,
           count(DISTINCT nullif(pulse_id, '')) AS named, max(fetched_at) AS pulse_at
    FROM ({EXTRACT_PULSES}) JOIN pulse_responses USING (response_id) GROUP BY indicator
)
SELECT * EXCLUDE (abuse_at, verdict_at, named, pulse_at), coalesce(named, 0) AS pulses,
       greatest(abuse_at, verdict_at, pulse_at) AS last_fetched_at
FROM abuse FULL JOIN verdicts USING (indicator) FULL JOIN reports USING (indicator)
WHERE indicator <> ''
"""

_PULSE_INDICATORS = f"""
SELECT DISTINCT pulse_id, indicator FROM ({EXTRACT_PULSES})
WHERE pulse_id <> '' AND indicator <> ''
"""

PULSE_CAMPAIGNS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({_PULSE_INDICATORS}),
links AS MATERIALIZED (
    SELECT DISTINCT a.pulse_id AS here, b.pulse_id AS there
    FROM pairs a JOIN pairs b USING (indicator)
), reach AS (
    SELECT here AS pulse_id, there FROM links
    UNION
    SELECT pulse_id, links.there FROM reach JOIN links ON links.here = reach.there
), members AS (SELECT pulse_id, min(there) AS campaign_id FROM reach GROUP BY ALL)
SELECT pulse_id, campaign_id, campaign_pulses, campaign_indicators
FROM members
JOIN (SELECT campaign_id, count(DISTINCT pulse_id) AS campaign_pulses,
             count(DISTINCT indicator) AS campaign_indicators
      FROM members JOIN pairs USING (pulse_id) GROUP BY ALL) USING (campaign_id)
"""

WATCHLIST_PIVOT = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({_PULSE_INDICATORS}),
walks AS (
    SELECT indicator, 0 AS hops, indicator AS nearest_watched
    FROM pairs SEMI JOIN watchlist USING (indicator)
    UNION
    SELECT indicator, hops + 1, nearest_watched
    FROM (SELECT DISTINCT pulse_id, hops, nearest_watched
          FROM walks JOIN pairs USING (indicator) WHERE hops < 4)
    JOIN pairs USING (pulse_id)
)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY indicator ORDER BY hops, nearest_watched) = 1
"""

CHECKED_RESPONSES = f"""
SELECT source, response_id, run_id, fetched_at, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status = 404 AND source = 'virustotal' THEN 'not_found'
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN {parse_json_object("body")} IS NULL THEN 'bad_body' END AS reason
FROM (SELECT 'abuseipdb' AS source, * FROM abuse_responses
      UNION ALL BY NAME SELECT 'otx' AS source, * FROM pulse_responses
      UNION ALL BY NAME SELECT 'virustotal' AS source, * FROM verdict_responses
      UNION ALL BY NAME SELECT 'nvd' AS source, * FROM cve_responses)
"""

RESPONSE_QUARANTINE = f"""
SELECT * EXCLUDE (fetched_at) FROM ({CHECKED_RESPONSES}) WHERE reason IS NOT NULL
"""


def band(score: str) -> str:
    """Build a SQL expression that maps a score to its severity level."""
    return f"""CASE WHEN {score} >= 9 THEN 'critical' WHEN {score} >= 7 THEN 'high'
        WHEN {score} >= 4 THEN 'medium' WHEN {score} > 0 THEN 'low' ELSE 'info' END"""


def _score_field(field: str) -> str:
    cast_expr = f"TRY_CAST(doc->>'{field}' AS DOUBLE)"
    return f"CASE WHEN isfinite({cast_expr}) THEN round({cast_expr}, 2) ELSE 0 END"


def _text_field(field: str, default: str = "") -> str:
    return f"coalesce(doc->>'{field}', '{default}')"


def _count(opinion: str) -> str:
    return f"TRY_CAST({_text_field(f'{opinion}_count', '0')} AS HUGEINT)"


_VERDICT_CATEGORIES = ("malicious", "suspicious", "harmless", "undetected")
_TOTAL_ENGINES = f"({' + '.join(map(_count, _VERDICT_CATEGORIES))})"
_HAS_VALID_COUNTS = " AND ".join(
    rf"regexp_full_match({_text_field(f'{category}_count', '0')}, '\s*[+-]?\d+\s*')"
    for category in _VERDICT_CATEGORIES
)
_ABUSE_SCORE = f"({_score_field('confidence_score')} / 10)"
_VERDICT_SCORE = f"""CASE WHEN {_TOTAL_ENGINES} > 0
    THEN round_even(1000 * {_count("malicious")} / {_TOTAL_ENGINES}, 0) / 100 ELSE 0 END"""

# Per-source SELECT lists that map a flattened record (JSON object ``doc``) to the unified schema.
UNIFIED_COLUMNS = {
    "abuseipdb": f"""
        'abuse_' || {_text_field("ip_address")} AS record_id, 'abuseipdb' AS source,
        'ip' AS indicator_type, {_text_field("ip_address")} AS indicator_value,
        'suspicious' AS threat_type,
        {band(_ABUSE_SCORE)} AS severity, {_ABUSE_SCORE} AS severity_score,
        {_text_field("country_code")} AS country, 'malicious-ip' AS tags,
        'Reported ' || {_text_field("total_reports", "N/A")} || ' times. ISP: ' || {_text_field("isp", "N/A")}
            AS description,
        NULL::VARCHAR AS first_seen, {_text_field("last_reported_at")} AS last_seen""",
    "otx": f"""
        'otx_' || {_text_field("pulse_id")} || '_' || left({_text_field("indicator")}, 20) AS record_id,
        'otx' AS source,
        CASE doc->>'indicator_type' WHEN 'IPv4' THEN 'ip' WHEN 'domain' THEN 'domain'
            WHEN 'URL' THEN 'url' WHEN 'FileHash-MD5' THEN 'file_hash'
            WHEN 'FileHash-SHA256' THEN 'file_hash' ELSE 'unknown' END AS indicator_type,
        {_text_field("indicator")} AS indicator_value,
        CASE WHEN {_text_field("tags")} ILIKE '%malware%' THEN 'malware'
            WHEN {_text_field("tags")} ILIKE '%phish%' THEN 'phishing'
            WHEN {_text_field("tags")} ILIKE '%botnet%' THEN 'botnet'
            WHEN {_text_field("tags")} ILIKE '%ransomware%' THEN 'malware'
            WHEN {_text_field("tags")} ILIKE '%apt%' THEN 'apt' ELSE 'suspicious' END AS threat_type,
        'medium' AS severity, 5::DOUBLE AS severity_score, '' AS country, {_text_field("tags")} AS tags,
        'Pulse: ' || {_text_field("pulse_name")} AS description,
        NULL::VARCHAR AS first_seen, {_text_field("pulse_modified")} AS last_seen""",
    "virustotal": f"""
        'vt_' || {_text_field("indicator")} AS record_id, 'virustotal' AS source,
        {_text_field("indicator_type", "unknown")} AS indicator_type,
        {_text_field("indicator")} AS indicator_value,
        if({_count("malicious")} > 5, 'malware', 'suspicious') AS threat_type,
        {band(_VERDICT_SCORE)} AS severity, {_VERDICT_SCORE} AS severity_score,
        {_text_field("country")} AS country, {_text_field("tags")} AS tags,
        'Flagged by ' || {_count("malicious")} || ' engines as malicious, '
            || {_count("suspicious")} || ' suspicious.' AS description,
        NULL::VARCHAR AS first_seen, {_text_field("last_analysis_date")} AS last_seen""",
    "nvd": f"""
        'nvd_' || {_text_field("cve_id")} AS record_id, 'nvd' AS source, 'cve' AS indicator_type,
        {_text_field("cve_id")} AS indicator_value, 'vulnerability' AS threat_type,
        CASE upper({_text_field("cvss_severity", "NONE")}) WHEN 'CRITICAL' THEN 'critical'
            WHEN 'HIGH' THEN 'high' WHEN 'MEDIUM' THEN 'medium' WHEN 'LOW' THEN 'low'
            WHEN 'NONE' THEN 'info' ELSE {band(_score_field("cvss_score"))} END AS severity,
        {_score_field("cvss_score")} AS severity_score, '' AS country, {_text_field("cwe")} AS tags,
        left({_text_field("description")}, 300) AS description,
        {_text_field("published")} AS first_seen, {_text_field("last_modified")} AS last_seen""",
}

NORMALIZE_ABUSE = f"SELECT message_id, {UNIFIED_COLUMNS['abuseipdb']} FROM {_select_payloads('abuseipdb')}"
NORMALIZE_PULSES = (
    f"SELECT message_id, {UNIFIED_COLUMNS['otx']} FROM {_select_payloads('otx')}"
)
NORMALIZE_CVES = (
    f"SELECT message_id, {UNIFIED_COLUMNS['nvd']} FROM {_select_payloads('nvd')}"
)
NORMALIZE_VERDICTS = f"""
SELECT message_id, {UNIFIED_COLUMNS["virustotal"]} FROM {_select_payloads("virustotal")}
WHERE {_HAS_VALID_COUNTS}
"""

NORMALIZED_MESSAGES = " UNION ALL ".join(
    [NORMALIZE_ABUSE, NORMALIZE_PULSES, NORMALIZE_VERDICTS, NORMALIZE_CVES]
)

UNIFY_FIRST_WINS = f"""
SELECT *, rank() OVER (ORDER BY round(severity_score, 6) DESC) AS score_rank
FROM (SELECT * FROM ({NORMALIZED_MESSAGES})
      QUALIFY row_number() OVER (PARTITION BY source, indicator_value ORDER BY message_id) = 1)
"""

UNIFY_STAGE_COUNTS = f"""
SELECT source, messages, messages - normalized AS rejected, normalized,
       normalized - kept AS duplicates, kept
FROM (SELECT source, count(message_id) AS normalized, count(DISTINCT indicator_value) AS kept,
             (SELECT count(*) FROM raw_messages WHERE topic = 'threat.raw.' || source) AS messages
      FROM (SELECT unnest(['abuseipdb', 'otx', 'virustotal', 'nvd']) AS source)
      LEFT JOIN ({NORMALIZED_MESSAGES}) USING (source) GROUP BY source)
"""

MESSAGE_QUARANTINE = f"""
SELECT message_id, topic,
       CASE WHEN topic NOT IN ('threat.raw.abuseipdb', 'threat.raw.otx', 'threat.raw.virustotal',
                               'threat.raw.nvd') THEN 'unknown_topic'
            WHEN doc IS NULL THEN 'bad_payload'
            WHEN topic = 'threat.raw.virustotal' AND NOT ({_HAS_VALID_COUNTS}) THEN 'bad_count'
       END AS reason,
       payload
FROM (SELECT *, {parse_json_object("payload")} AS doc FROM raw_messages)
WHERE reason IS NOT NULL
"""

MESSAGE_FIELD_CENSUS = f"""
SELECT topic, field_name, count(*) AS present, max(payloads) - count(*) AS missing,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (SELECT topic, sent_at, count(*) OVER (PARTITION BY topic) AS payloads,
             unnest(list_distinct(json_keys(doc))) AS field_name
      FROM (SELECT *, {parse_json_object("payload")} AS doc FROM raw_messages)
      WHERE doc IS NOT NULL)
GROUP BY topic, field_name
"""

MESSAGE_LATENESS = """
SELECT topic, count(*) AS messages, count(*) FILTER (hours > 0) AS late,
       count(*) FILTER (hours > 1) AS over_an_hour, count(*) FILTER (hours > 24) AS over_a_day,
       max(hours) AS max_hours_late
FROM (SELECT topic, (max(sent) OVER (ORDER BY message_id) - sent) / 1e6 / 3600 AS hours
      FROM (SELECT DISTINCT message_id, topic, epoch_us(sent_at) AS sent FROM raw_messages))
GROUP BY topic
"""
