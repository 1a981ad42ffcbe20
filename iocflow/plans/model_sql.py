"""Expected results of the exact model queries, expressed as DuckDB SQL over the input tables."""

from iocflow.plans.feeds_sql import NORMALIZED_MESSAGES

_CLASSES = "['info', 'low', 'medium', 'high', 'critical']"
_LABEL = f"(coalesce(list_position({_CLASSES}, severity), 1) - 1)::INT"
_COUNTRIES = "US CN RU DE NL FR GB KR BR IN UA IR"


def _build_flag_columns(prefix: str, predicate_template: str, values: str) -> str:
    return ", ".join(
        f"coalesce({predicate_template.format(value)}, false)::INT AS {prefix}_{value.lower()}"
        for value in values.split()
    )


_TYPE_FLAGS = _build_flag_columns(
    "type", "indicator_type = '{}'", "ip domain url file_hash cve unknown"
)
_SOURCE_FLAGS = _build_flag_columns(
    "source", "source = '{}'", "abuseipdb otx virustotal nvd"
)
_THREAT_FLAGS = _build_flag_columns(
    "threat",
    "threat_type = '{}'",
    "malware phishing botnet vulnerability suspicious apt",
)
_COUNTRY_FLAGS = _build_flag_columns("country", "country = '{}'", _COUNTRIES)
_TAG_FLAGS = _build_flag_columns(
    "tag",
    "tags ILIKE '%{}%'",
    "malware phishing botnet ransomware apt trojan spyware c2 exploit",
)

_FEATURES = f"""
       coalesce(nullif(severity_score, 'NaN'::DOUBLE), 0) AS severity_score,
       {_TYPE_FLAGS}, {_SOURCE_FLAGS}, {_THREAT_FLAGS}, {_COUNTRY_FLAGS},
       coalesce(country <> '' AND country NOT IN {tuple(_COUNTRIES.split())}, false)::INT
           AS country_other,
       coalesce(country <> '', false)::INT AS has_country,
       {_TAG_FLAGS},
       least(coalesce(length(description), 0), 500) / 500 AS desc_length
"""

FEATURE_MATRIX = f"SELECT row_id, {_FEATURES}, {_LABEL} AS label FROM threats"

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT true AS is_history, {_FEATURES} FROM threats
    UNION ALL SELECT false, {_FEATURES} FROM ({NORMALIZED_MESSAGES})
), bins AS (
    SELECT feature, count(*) FILTER (is_history) AS trained,
           count(*) FILTER (NOT is_history) AS arriving
    FROM sides UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (is_history))))
    GROUP BY feature, CASE feature
        WHEN 'severity_score' THEN if(x > 0, floor(least(x, 10.1) * 10 + 1e-9), -1)
        WHEN 'desc_length' THEN round(x * 500)::INT // 20 ELSE x END
), shares AS (
    SELECT *, (trained + 0.5) / sum(trained + 0.5) OVER (PARTITION BY feature) AS p,
           (arriving + 0.5) / sum(arriving + 0.5) OVER (PARTITION BY feature) AS q
    FROM bins
)
SELECT feature, round(sum((q - p) * ln(q / p)), 6) AS stability_index,
       CASE WHEN stability_index >= 0.25 THEN 'drifted' WHEN stability_index >= 0.1 THEN 'shifted'
            ELSE 'stable' END AS verdict
FROM shares GROUP BY feature HAVING sum(trained) > 0 AND sum(arriving) > 0
"""

CLASS_WEIGHTS = f"""
SELECT label, {_CLASSES}[label + 1] AS class_name, records,
       sum(records) OVER () / (records * count(*) OVER ()) AS weight
FROM (SELECT {_LABEL} AS label, count(*) AS records FROM threats GROUP BY 1)
"""

CONFUSION_MATRIX = f"""
WITH pairs AS (
    SELECT *, unnest({_CLASSES}) AS predicted_severity
    FROM (SELECT unnest({_CLASSES}) AS true_severity)
), outcomes AS (
    SELECT record_id, {_CLASSES}[{_LABEL} + 1] AS true_severity, predicted_severity
    FROM scored_threats
)
SELECT *, coalesce(records / nullif(sum(records) OVER (PARTITION BY true_severity), 0), 0)
              AS true_share
FROM (SELECT true_severity, predicted_severity, count(record_id) AS records
      FROM pairs LEFT JOIN outcomes USING (true_severity, predicted_severity) GROUP BY ALL)
"""

CLASS_REPORT = f"""
WITH matrix AS ({CONFUSION_MATRIX}), classes AS (
    SELECT true_severity AS class_name, records AS hits,
           coalesce(records / nullif(predictions, 0), 0) AS precision_score,
           true_share AS recall_score,
           coalesce(2 * precision_score * recall_score
                    / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           support
    FROM (SELECT *, sum(records) OVER (PARTITION BY true_severity) AS support,
                 sum(records) OVER (PARTITION BY predicted_severity) AS predictions FROM matrix)
    WHERE true_severity = predicted_severity
)
SELECT * REPLACE (support::BIGINT AS support),
       (SELECT coalesce(sum(hits) / nullif(sum(support), 0), 0) FROM classes) AS accuracy
FROM (SELECT * EXCLUDE (hits) FROM classes
      UNION ALL
      SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)
      FROM classes
      UNION ALL
      SELECT 'weighted avg', sum(precision_score * support) / greatest(sum(support), 1),
             sum(recall_score * support) / greatest(sum(support), 1),
             sum(f1_score * support) / greatest(sum(support), 1), sum(support)
      FROM classes)
"""

SCORED_SUMMARY = """
SELECT count(*) AS total,
       count(*) FILTER (predicted_severity = 'info') AS info_count,
       count(*) FILTER (predicted_severity = 'low') AS low_count,
       count(*) FILTER (predicted_severity = 'medium') AS medium_count,
       count(*) FILTER (predicted_severity = 'high') AS high_count,
       count(*) FILTER (predicted_severity = 'critical') AS critical_count,
       count(*) FILTER (block_recommended) AS flagged,
       round((100 * flagged / nullif(total, 0))::DECIMAL(18, 9), 1)::DOUBLE AS flagged_percent,
       round(avg(confidence) FILTER (isfinite(confidence)), 3) AS avg_confidence
FROM scored_threats
"""

CONFIDENCE_CALIBRATION = """
SELECT least(floor(confidence::DECIMAL(18, 16) * 10), 9)::INT AS band, count(*) AS records,
       avg(confidence) AS avg_confidence,
       count(*) FILTER (predicted_severity = severity) / count(*) AS agreement,
       count(*) FILTER (block_recommended) AS flagged,
       count(*) FILTER (block_recommended AND coalesce(severity, '') NOT IN ('high', 'critical'))
           AS wrongly_flagged
FROM scored_threats WHERE predicted_severity IS NOT NULL AND confidence BETWEEN 0 AND 1
GROUP BY 1
"""
