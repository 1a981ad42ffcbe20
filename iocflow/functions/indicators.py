"""Column expressions to classify and normalize the indicator values that a firewall can block."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    shiftright,
    split_part,
    when,
)

from iocflow.functions.text import strip

# Patterns for blockable IP addresses and domains. Possessive quantifiers keep matching linear and
# avoid stack overflows on values that are kilobytes long.
_ADDRESS_PATTERN = r"\A[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z"
_DOMAIN_PATTERN = r"\A(?:[a-zA-Z0-9-]++\.)++[a-zA-Z]{2,}+\z"

# Threat reports defang indicators to prevent accidental clicks, e.g. hxxp[:]//a[.]example/path.
_DEFANGED_SEPARATOR_PATTERN = r"\[([.:])\]"
_URL_SPLIT_PATTERN = r"(?s)\A((?:[^/]*+//)?+[^/?#]*+)(.*)"


def is_address(value: Column | str) -> Column:
    """Check whether the trimmed value is a dotted quad of 1-3 digit groups. Octets over 255 pass."""
    return strip(value).rlike(_ADDRESS_PATTERN)


def is_domain(value: Column | str) -> Column:
    """Check whether the trimmed value is two or more dot-separated ASCII labels with an alphabetic TLD."""
    return strip(value).rlike(_DOMAIN_PATTERN)


def target_kind(value: Column | str) -> Column:
    """Classify a value as ``ip`` or ``domain``; return null if it belongs on neither blocklist."""
    return when(is_address(value), "ip").when(is_domain(value), "domain")


def address_number(value: Column | str) -> Column:
    """Convert an IPv4 address to an integer, ignoring padding and leading zeros; null if invalid."""
    octet_pattern = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
    address = strip(value)
    ip_number = lit(0)
    for octet_index in range(1, 5):
        ip_number = ip_number * 256 + split_part(
            address, lit("."), lit(octet_index)
        ).cast("bigint")
    return when(
        address.rlike(rf"\A{octet_pattern}(?:\.{octet_pattern}){{3}}\z"), ip_number
    )


def format_ipv4(ip_number: Column) -> Column:
    """Format an integer IPv4 address in dotted-decimal notation."""
    return concat_ws(
        ".", *(shiftright(ip_number, shift) % 256 for shift in (24, 16, 8, 0))
    )


def format_cidr(network_address: Column, prefix_length: Column) -> Column:
    """Format an integer network address and prefix length in CIDR notation."""
    return concat(format_ipv4(network_address), lit("/"), prefix_length.cast("string"))


def plain_spelling(value: Column | str) -> Column:
    """Trim, refang and lowercase an indicator, preserving the case of a URL's path."""
    refanged = regexp_replace(strip(value), _DEFANGED_SEPARATOR_PATTERN, "$1")
    authority, path = (
        regexp_extract(refanged, _URL_SPLIT_PATTERN, group) for group in (1, 2)
    )
    return concat(regexp_replace(lower(authority), r"\Ahxxp(s?:)", "http$1"), path)
