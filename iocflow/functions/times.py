"""Strict parsing of the timestamp formats used by feeds and logs.

All timestamps are ``timestamp_ntz`` values in UTC, so results never depend on the session timezone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    expr,
    lit,
    nullif,
    regexp_extract,
    substring,
    to_date,
    translate,
    unix_micros,
    when,
)

OPTIONAL_FRACTION_PATTERN = r"(?:\.[0-9]{1,6})?"
MILLISECONDS_PATTERN = r"\.[0-9]{3}"
UTC_OFFSET_PATTERN = r"\+00:00"
OPTIONAL_OFFSET_PATTERN = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?"

_ISO_DATETIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_iso_timestamp(
    text: Column | str, fraction: str = OPTIONAL_FRACTION_PATTERN, suffix: str = ""
) -> Column:
    """Parse a string like ``2025-03-05T06:03:33``. Other formats and invalid dates yield null.

    ``fraction`` and ``suffix`` are regex patterns for what must follow the seconds. The suffix is
    validated, but any offset in it is not applied.
    """
    extracted = regexp_extract(
        text, rf"\A({_ISO_DATETIME_PATTERN}{fraction}){suffix}\z", 1
    )
    return nullif(extracted, lit("")).try_cast("timestamp_ntz")


def feed_time(text: Column) -> Column:
    """Parse a feed timestamp to UTC from epoch seconds or an ISO string with an optional offset."""
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (-5, -2))
    sign = substring(text, -6, 1)
    offset_minutes = (
        when(sign == "+", hours * 60 + minutes)
        .when(sign == "-", -hours * 60 - minutes)
        .otherwise(0)
    )
    local_time = parse_iso_timestamp(text, suffix=OPTIONAL_OFFSET_PATTERN)
    return when(
        text.rlike(r"\A[0-9]{1,10}\z"),
        expr(_EPOCH) + expr("INTERVAL 1 SECOND") * text.cast("bigint"),
    ).otherwise(local_time - expr("INTERVAL 1 MINUTE") * offset_minutes)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def floor_hours(timestamp: Column | str, hours: int = 1) -> Column:
    """Truncate a timestamp to the start of its ``hours``-hour bucket, aligned to midnight."""
    hour = F.hour(timestamp)
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return midnight + expr("INTERVAL 1 HOUR") * (hour - hour % hours)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)


def format_iso_timestamp(timestamp: Column, suffix: str = "") -> Column:
    """Format a timestamp as an ISO string like ``2025-03-05T06:03:33.754``, plus ``suffix``."""
    return concat(translate(timestamp.cast("string"), " ", "T"), lit(suffix))


def format_processing_time(suffix: str = "") -> Column:
    """Format the query's UTC time as ISO. A replayed micro-batch keeps its original timestamp."""
    return format_iso_timestamp(to_utc_ntz(current_timestamp()), suffix)
