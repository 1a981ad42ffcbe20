"""Conversions between severity names, scores and class labels, plus common aggregations."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count_if, expr, get, lit, when

from iocflow.functions.numbers import finite
from iocflow.schema import HIGH_SEVERITIES, SEVERITIES


def severity_of_score(score: Column) -> Column:
    """Map a score from 0 to 10 to a severity name using the CVSS rating scale."""
    return (
        when(score >= 9, "critical")
        .when(score >= 7, "high")
        .when(score >= 4, "medium")
        .when(score > 0, "low")
        .otherwise("info")
    )


def severity_to_label(severity: str = "severity") -> Column:
    """Encode a severity column as a class label, 0 (info) to 4 (critical), defaulting to 0."""
    cases = " ".join(
        f"WHEN '{name}' THEN {label}" for label, name in enumerate(SEVERITIES)
    )
    return expr(f"CASE {severity} {cases} ELSE 0 END")


def label_to_severity(label: Column | str) -> Column:
    """Decode a class label to its severity name."""
    return get(lit(list(SEVERITIES)), label)


def is_severe(severity: str = "severity") -> Column:
    """Return true where the severity is exactly high or critical, and null where it is null."""
    return col(severity).isin(*HIGH_SEVERITIES)


def count_severe_records() -> list[Column]:
    """Return the ``critical_count`` and ``high_count`` aggregations for unified records."""
    return [
        count_if(col("severity") == name).alias(f"{name}_count")
        for name in ("critical", "high")
    ]


def mean_score() -> Column:
    """Aggregate the finite severity scores into their mean, or null if there are none."""
    return avg(finite("severity_score"))
