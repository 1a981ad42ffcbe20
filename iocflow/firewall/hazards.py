"""Detect flagged values that look like IP addresses or domains but are unsafe to load into a firewall.

The blocklists include these values unchanged. An invalid address aborts the ipset script partway,
leading zeros are parsed as octal, and a private address blocks the internal network.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from ipaddress import IPv4Network

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, length, lower, when

from iocflow.firewall.blocklists import flagged
from iocflow.functions.indicators import address_number, format_ipv4, target_kind
from iocflow.functions.text import strip

# "This host", private, loopback and link-local address ranges (RFC 6890).
INTERNAL_NETWORKS = (
    "0.0.0.0/8",
    "10.0.0.0/8",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.168.0.0/16",
)
# Carrier-grade NAT range, which is internal only with some providers (RFC 6598).
SHARED_ADDRESS_SPACE = "100.64.0.0/10"

# Maximum DNS name and label lengths (RFC 1035).
_MAX_DOMAIN_LENGTH = 253
_MAX_LABEL_LENGTH = 63


def find_blocklist_hazards(scored_df: DataFrame) -> DataFrame:
    """Return each hazardous blocklist value, with its ``safe_form`` if it can be sanitized."""
    values_df = (
        flagged(scored_df)
        .groupBy("indicator_value")
        .agg(count("*").alias("flagged_rows"))
    )
    hazards_df = _with_hazard_columns(values_df).where(col("hazard").isNotNull())
    return hazards_df.select(
        "indicator_value", "kind", "hazard", "safe_form", "flagged_rows"
    )


def sanitize_indicators(scored_df: DataFrame) -> DataFrame:
    """Trim indicator values, strip leading zeros from IP addresses and lowercase domains.

    Clears the block flag for invalid addresses and those in ``INTERNAL_NETWORKS``. Shared addresses
    and overlong names don't break a firewall load, so ``find_blocklist_hazards`` only reports them.
    """
    kind, ip_number = col("kind"), col("number")
    is_fatal = kind.eqNullSafe("ip") & (
        ip_number.isNull() | _is_in_networks(ip_number, INTERNAL_NETWORKS)
    )
    sanitized_columns = {
        "indicator_value": coalesce(when(~is_fatal, _normalize_value()), "bare"),
        "block_recommended": col("block_recommended") & ~is_fatal,
    }
    return (
        _with_hazard_columns(scored_df)
        .withColumns(sanitized_columns)
        .select(*scored_df.columns)
    )


def _is_in_networks(ip_number: Column, networks: Sequence[str]) -> Column:
    ip_ranges = [
        (int(network[0]), int(network[-1])) for network in map(IPv4Network, networks)
    ]
    return reduce(operator.or_, (ip_number.between(*bounds) for bounds in ip_ranges))


def _normalize_value() -> Column:
    address = format_ipv4(col("number"))
    domain = lower("bare")
    return when(col("kind") == "ip", address).when(col("kind") == "domain", domain)


def _with_hazard_columns(df: DataFrame) -> DataFrame:
    """Add the ``kind``, first matching ``hazard`` and ``safe_form`` of each ``indicator_value``."""
    value, kind, trimmed, ip_number = map(
        col, ("indicator_value", "kind", "bare", "number")
    )
    is_internal = _is_in_networks(ip_number, [*INTERNAL_NETWORKS, SHARED_ADDRESS_SPACE])
    is_too_long = (length(trimmed) > _MAX_DOMAIN_LENGTH) | trimmed.rlike(
        f"[^.]{{{_MAX_LABEL_LENGTH + 1}}}"
    )
    fatal_hazard = (
        when((kind == "ip") & ip_number.isNull(), "impossible_address")
        .when(is_internal, "own_network")
        .when((kind == "domain") & is_too_long, "name_too_long")
    )
    normalized = _normalize_value()
    fixable_hazard = when(
        (kind == "ip") & (normalized != trimmed), "leading_zeros"
    ).when(kind.isNotNull() & (trimmed != value), "padded")
    return df.withColumns(
        {
            "kind": target_kind(value),
            "bare": strip(value),
            "number": address_number(value),
        }
    ).withColumns(
        {
            "hazard": coalesce(fatal_hazard, fixable_hazard),
            "safe_form": when(fatal_hazard.isNull(), normalized),
        }
    )
