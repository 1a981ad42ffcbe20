"""Expected results of the firewall queries, expressed as DuckDB SQL over the input tables."""

from iocflow.plans.dashboard_sql import ALERT_LOG_READ, parse_json_lines
from iocflow.plans.feeds_sql import parse_json_object
from iocflow.plans.history_sql import WHITESPACE_PATTERN, strip_whitespace

_IPV4_PATTERN = r"\d{1,3}(\.\d{1,3}){3}"
_DOMAIN_PATTERN = r"([a-zA-Z0-9-]+\.)+[a-zA-Z]{2,}"
_BLOCK_IP_LINES = r"unnest(regexp_split_to_array(block_ips_text, '\r\n|\r|\n'))"


def _matches_pattern(pattern: str, expr: str = "indicator_value") -> str:
    return f"regexp_full_match({expr}, '{WHITESPACE_PATTERN}*{pattern}{WHITESPACE_PATTERN}*')"


def _build_block_list_query(alias: str, pattern: str) -> str:
    return f"""
        SELECT indicator_value AS {alias}, row_number() OVER (ORDER BY indicator_value) AS place
        FROM scored_threats WHERE block_recommended AND {_matches_pattern(pattern)} GROUP BY indicator_value"""


BLOCK_IP_LIST = _build_block_list_query("ip", _IPV4_PATTERN)
BLOCK_DOMAIN_LIST = _build_block_list_query("domain", _DOMAIN_PATTERN)

FIREWALL_RULES_BUILD = """
SELECT indicator_value, indicator_type, source, threat_type, predicted_severity, predicted_score,
       confidence, country, left(coalesce(description, ''), 200) AS description, 'block' AS action
FROM scored_threats WHERE block_recommended
"""

FIREWALL_RULES_STRICT = f"""
WITH shaped AS (
    SELECT *, {strip_whitespace("indicator_value")} AS bare,
           CASE WHEN {_matches_pattern(_IPV4_PATTERN)} THEN 'ip' WHEN {_matches_pattern(_DOMAIN_PATTERN)} THEN 'domain' END
               AS listed_as,
           if(listed_as = 'ip', string_split(bare, '.')::INT[], NULL) AS o
    FROM ({FIREWALL_RULES_BUILD})
), mended AS (
    SELECT * EXCLUDE (bare, o)
             REPLACE (CASE listed_as WHEN 'ip' THEN array_to_string(o, '.')
                           WHEN 'domain' THEN lower(bare) ELSE bare END AS indicator_value)
    FROM shaped
    WHERE o IS NULL OR NOT (list_max(o) > 255 OR o[1] IN (0, 10, 127)
        OR o[1:2] IN ([169, 254], [192, 168]) OR o[1] = 172 AND o[2] BETWEEN 16 AND 31)
)
SELECT *, if(listed_as IS NULL, NULL,
             dense_rank() OVER (PARTITION BY listed_as ORDER BY indicator_value)) AS place
FROM mended
"""

FIREWALL_ROLLOUT_DRY_RUN = f"""
WITH flagged AS (FROM scored_threats WHERE block_recommended), targets AS (
    SELECT CASE WHEN {_matches_pattern(_IPV4_PATTERN)} THEN 'ip' WHEN {_matches_pattern(_DOMAIN_PATTERN)} THEN 'domain' END
               AS kind,
           indicator_value AS target, count(*) AS rules
    FROM flagged GROUP BY ALL HAVING kind IS NOT NULL
)
SELECT *, (sum(rules) OVER (PARTITION BY kind))::BIGINT AS logged,
       (SELECT count(*) FROM flagged) AS total_rules,
       (SELECT count(*) FROM targets WHERE kind = 'ip') AS blocked_ips,
       (SELECT count(*) FROM targets WHERE kind = 'domain') AS blocked_domains,
       'dry_run' AS last_apply_status
FROM targets
"""

BLOCK_REPORT_DRY_RUN = f"""
WITH flagged AS (FROM scored_threats WHERE block_recommended), figures AS (
    SELECT 'total_blocked' AS metric, '' AS label, count(*) AS amount FROM flagged
    UNION ALL SELECT 'ips_blocked', '', count(*) FROM ({BLOCK_IP_LIST})
    UNION ALL SELECT 'domains_blocked', '', count(*) FROM ({BLOCK_DOMAIN_LIST})
    UNION ALL SELECT 'by_severity', predicted_severity, count(*) FROM flagged GROUP BY ALL
    UNION ALL SELECT 'by_source', source, count(*) FROM flagged GROUP BY ALL
)
SELECT *, if(EXISTS (FROM flagged), 'dry_run', 'no_action') AS status FROM figures
WHERE label IS NOT NULL AND (metric = 'total_blocked' OR EXISTS (FROM flagged))
"""

IPSET_SCRIPT = f"""
WITH addresses AS ({BLOCK_IP_LIST}), script AS (
    SELECT ['set -e', 'ipset create threat_blocklist hash:ip -exist',
            'ipset flush threat_blocklist']
        || coalesce(list('ipset add threat_blocklist ' || ip ORDER BY place), [])
        || ['iptables -I INPUT  -m set --match-set threat_blocklist src -j DROP'
                || ' 2>/dev/null || true',
            'iptables -I OUTPUT -m set --match-set threat_blocklist dst -j DROP'
                || ' 2>/dev/null || true',
            'echo "' || count(*) || ' IPs blocked."'] AS commands
    FROM addresses
)
SELECT generate_subscripts(commands, 1) AS command_no, unnest(commands) AS command
FROM script WHERE EXISTS (FROM scored_threats WHERE block_recommended)
"""

HOSTS_SINKHOLE = f"""
SELECT unnest([2 * place - 1, 2 * place]) AS entry_no, domain,
       unnest(['0.0.0.0  ' || domain, '0.0.0.0  www.' || domain]) AS entry
FROM ({BLOCK_DOMAIN_LIST})
"""

FIREWALL_APPLY_PLAN = f"""
WITH documents AS (SELECT export_id, {parse_json_object("rules_json")} AS doc FROM rule_exports),
sorted_out AS (
    SELECT export_id, doc->>'$.rules[*].indicator_value' AS named,
           [v FOR v IN named IF {_matches_pattern(_IPV4_PATTERN, "v")}] AS addresses,
           [v FOR v IN named IF {_matches_pattern(_DOMAIN_PATTERN, "v")}] AS hosts
    FROM documents WHERE doc IS NOT NULL
)
SELECT export_id, 'dry_run' AS status, len(addresses) AS ips, len(hosts) AS domains,
       coalesce(array_to_string(addresses[1:10], ','), '') AS ip_preview,
       coalesce(array_to_string(hosts[1:10], ','), '') AS domain_preview,
       greatest(ips - 10, 0) AS more_ips
FROM sorted_out
UNION ALL BY NAME
SELECT export_id, 'failed' AS status FROM documents WHERE doc IS NULL
"""

FIREWALL_MONITOR_STATE = f"""
WITH last_export AS (
    SELECT block_ips_text, {parse_json_object("rules_json")} AS doc
    FROM rule_exports ORDER BY export_id DESC LIMIT 1
), severities AS (
    SELECT coalesce(doc->>'severity', 'unknown') AS severity, count(*) AS alerts
    FROM {parse_json_lines("(FROM alert_lines ORDER BY line_no DESC LIMIT 20)")} GROUP BY 1
), last_apply AS (
    FROM {parse_json_lines("(FROM apply_lines ORDER BY line_no DESC LIMIT 100)")}
    ORDER BY line_no DESC LIMIT 1
)
SELECT (SELECT count(*) FROM (SELECT {_BLOCK_IP_LINES} AS line FROM last_export)
        WHERE line <> '' AND line NOT LIKE '#%') AS blocked_ips,
       coalesce((SELECT (doc->>'domains_blocked')::BIGINT FROM last_export), 0) AS blocked_domains,
       coalesce((SELECT (doc->>'total_rules')::BIGINT FROM last_export), 0) AS total_rules,
       coalesce((SELECT coalesce(doc->>'generated_at', 'unknown') FROM last_export
                 WHERE doc IS NOT NULL), 'never') AS rules_generated,
       (SELECT coalesce(sum(alerts), 0)::BIGINT FROM severities) AS recent_alerts,
       (SELECT coalesce(string_agg(severity || '=' || alerts, ',' ORDER BY severity), '')
        FROM severities) AS alert_severities,
       coalesce((SELECT doc->>'applied_at' FROM last_apply), 'never') AS last_rule_apply,
       coalesce((SELECT doc->>'status' FROM last_apply), 'n/a') AS last_apply_status
"""

BLOCKLIST_DELTA = f"""
WITH wanted AS (SELECT DISTINCT {strip_whitespace("ip")} AS ip FROM ({BLOCK_IP_LIST})), in_force AS (
    SELECT DISTINCT ip
    FROM (SELECT {strip_whitespace(_BLOCK_IP_LINES)} AS ip
          FROM (FROM rule_exports WHERE block_ips_text IS NOT NULL ORDER BY export_id DESC LIMIT 1))
    WHERE ip <> '' AND ip NOT LIKE '#%'
)
SELECT ip, CASE WHEN in_force.ip IS NULL THEN 'add' WHEN wanted.ip IS NULL THEN 'remove'
                ELSE 'keep' END AS action
FROM wanted FULL JOIN in_force USING (ip)
"""

BLOCKLIST_EXPORT_CHURN = f"""
WITH lists AS (
    SELECT export_id,
           coalesce(list(DISTINCT ip) FILTER (ip <> '' AND ip NOT LIKE '#%'), []) AS ips
    FROM (SELECT export_id, {strip_whitespace(_BLOCK_IP_LINES)} AS ip FROM rule_exports) GROUP BY export_id
)
SELECT export_id, len(ips) AS listed, len(ips) - len(list_intersect(ips, earlier)) AS added,
       len(earlier) - len(list_intersect(ips, earlier)) AS removed
FROM (SELECT *, coalesce(lag(ips) OVER (ORDER BY export_id), []) AS earlier FROM lists)
"""

_ADDRESSES = rf"""(
SELECT * FROM (SELECT *, regexp_extract_all(indicator_value, '\d{{1,3}}')::INT[] AS octets
               FROM scored_threats WHERE {_matches_pattern(_IPV4_PATTERN)})
WHERE list_max(octets) <= 255
)"""

BLOCK_SUBNET_ROLLUP = f"""
SELECT array_to_string(octets[1:3], '.') || '.0/24' AS subnet,
       count(DISTINCT octets[4]) FILTER (block_recommended) AS blocked_ips,
       count(DISTINCT octets[4]) AS seen_ips, count(*) FILTER (block_recommended) AS flagged_rows
FROM {_ADDRESSES} GROUP BY 1 HAVING flagged_rows > 0
"""

BLOCK_CIDR_COVER = f"""
WITH blocked AS (
    SELECT DISTINCT list_reduce(octets::BIGINT[], lambda high, low: high * 256 + low) AS address
    FROM {_ADDRESSES} WHERE block_recommended
), filled AS (
    SELECT bits, address >> bits AS network
    FROM (SELECT address, unnest(range(33)) AS bits FROM blocked)
    GROUP BY ALL HAVING count(*) = 1::BIGINT << bits
)
SELECT array_to_string([((network << bits) >> shift) % 256 FOR shift IN [24, 16, 8, 0]], '.')
           || '/' || (32 - bits) AS subnet,
       1::BIGINT << bits AS addresses
FROM filled ANTI JOIN (SELECT bits - 1 AS half_bits, network AS whole FROM filled)
    ON bits = half_bits AND network >> 1 = whole
"""

BLOCK_LIST_HAZARDS = f"""
WITH listed AS (
    SELECT indicator_value, {strip_whitespace("indicator_value")} AS bare, count(*) AS flagged_rows,
           CASE WHEN {_matches_pattern(_IPV4_PATTERN)} THEN 'ip' WHEN {_matches_pattern(_DOMAIN_PATTERN)} THEN 'domain' END AS kind
    FROM scored_threats WHERE block_recommended GROUP BY indicator_value HAVING kind IS NOT NULL
), judged AS (
    SELECT *, if(kind = 'ip', array_to_string(o, '.'), lower(bare)) AS plain,
           CASE WHEN list_max(o) > 255 THEN 'impossible_address'
                WHEN o[1] IN (0, 10, 127) OR o[1:2] IN ([169, 254], [192, 168])
                    OR o[1] = 100 AND o[2] BETWEEN 64 AND 127
                    OR o[1] = 172 AND o[2] BETWEEN 16 AND 31 THEN 'own_network'
                WHEN length(bare) > 253 OR list_max([length(part) FOR part IN parts]) > 63
                    THEN 'name_too_long'
                WHEN kind = 'ip' AND plain <> bare THEN 'leading_zeros'
                WHEN bare <> indicator_value THEN 'padded' END AS hazard
    FROM (SELECT *, string_split(bare, '.') AS parts, if(kind = 'ip', parts::INT[], NULL) AS o
          FROM listed)
)
SELECT indicator_value, kind, hazard,
       if(hazard IN ('leading_zeros', 'padded'), plain, NULL) AS safe_form, flagged_rows
FROM judged WHERE hazard IS NOT NULL
"""

UNBLOCKED_ALERTS = f"""
WITH alerted AS (
    SELECT lower({strip_whitespace("indicator_value")}) AS target,
           if({_matches_pattern(_IPV4_PATTERN)}, 'ip', 'domain') AS kind,
           count(*) AS alerts, max(line_no) AS last_line_no
    FROM ({ALERT_LOG_READ}) WHERE {_matches_pattern(_IPV4_PATTERN)} OR {_matches_pattern(_DOMAIN_PATTERN)} GROUP BY 1, 2
), scored AS (
    SELECT lower({strip_whitespace("indicator_value")}) AS target,
           bool_or(coalesce(block_recommended, false)) AS flagged
    FROM scored_threats WHERE {_matches_pattern(_IPV4_PATTERN)} OR {_matches_pattern(_DOMAIN_PATTERN)} GROUP BY 1
)
SELECT alerted.*, if(flagged IS NULL, 'not_scored', 'not_flagged') AS reason
FROM alerted LEFT JOIN scored USING (target) WHERE flagged IS NOT TRUE
"""

ALERT_TIME_TO_BLOCK = f"""
WITH alerted AS (
    SELECT {strip_whitespace("indicator_value")} AS ip, min(alerted_at) AS alerted_at
    FROM ({ALERT_LOG_READ}) WHERE {_matches_pattern(_IPV4_PATTERN)} AND alerted_at IS NOT NULL GROUP BY 1
), lists AS (FROM rule_exports WHERE block_ips_text IS NOT NULL), listed AS (
    SELECT ip, min(written_at) AS listed_at
    FROM (SELECT export_id, written_at, {strip_whitespace(_BLOCK_IP_LINES)} AS ip FROM lists) JOIN alerted USING (ip)
    WHERE written_at > alerted_at
       OR export_id = (SELECT export_id FROM lists WHERE written_at <= alerted_at
                       ORDER BY written_at DESC, export_id DESC LIMIT 1)
    GROUP BY ip
)
SELECT *, CASE WHEN listed_at IS NULL THEN 'never_listed'
               WHEN listed_at < alerted_at THEN 'listed_before' ELSE 'listed_after' END AS outcome,
       if(outcome = 'listed_after', (epoch_us(listed_at) - epoch_us(alerted_at)) / 1e6 / 3600, NULL)
           AS hours_to_block
FROM alerted LEFT JOIN listed USING (ip)
"""
