"""Render blocklists as plain-text lists, an ipset script and a hosts file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    inline,
    lit,
    posexplode,
)

from iocflow.firewall.blocklists import BlockList
from iocflow.sources.files import StoragePath
from iocflow.sources.text_files import write_text

ADDRESS_LIST_FILE = "block_ips.txt"
DOMAIN_LIST_FILE = "block_domains.txt"
IPSET_SCRIPT_FILE = "iptables_rules.sh"
HOSTS_FILE = "hosts_block.txt"

# Script commands, in order: setup, one add command per address, then the final commands.
_SETUP_COMMANDS = (
    "set -e",
    "ipset create threat_blocklist hash:ip -exist",
    "ipset flush threat_blocklist",
)
_IPSET_ADD_PREFIX = "ipset add threat_blocklist "
_FINAL_COMMANDS = (
    "iptables -I INPUT  -m set --match-set threat_blocklist src -j DROP 2>/dev/null || true",
    "iptables -I OUTPUT -m set --match-set threat_blocklist dst -j DROP 2>/dev/null || true",
    'echo "{count} IPs blocked."',
)

# Each domain gets one hosts file entry per prefix.
_SINKHOLE_PREFIXES = ("0.0.0.0  ", "0.0.0.0  www.")


def write_address_list(
    addresses: BlockList, output_dir: StoragePath, generated_at: str
) -> None:
    """Write one IP address per line, after a header with the timestamp and total count."""
    header = [
        f"# Address block list, generated {generated_at}",
        f"# Total: {addresses.size} IPs",
    ]
    _write(addresses, output_dir / ADDRESS_LIST_FILE, [*header, ""], col("target"))


def write_domain_list(
    domains: BlockList, output_dir: StoragePath, generated_at: str
) -> None:
    """Write one domain per line, after a header with the timestamp and total count."""
    header = [
        f"# Domain block list, generated {generated_at}",
        f"# Total: {domains.size} domains",
    ]
    _write(domains, output_dir / DOMAIN_LIST_FILE, [*header, ""], col("target"))


def write_ipset_script(
    addresses: BlockList, output_dir: StoragePath, generated_at: str
) -> None:
    """Write a shell script that loads the addresses into an ipset and drops their traffic."""
    header = [
        "#!/bin/bash",
        f"# Firewall rules, generated {generated_at}",
        f"# Drops traffic from and to {addresses.size} addresses. Needs root.",
        "",
        *_SETUP_COMMANDS,
    ]
    _write(
        addresses,
        output_dir / IPSET_SCRIPT_FILE,
        header,
        _format_add_command(),
        _format_final_commands(addresses),
    )


def write_hosts_file(
    domains: BlockList, output_dir: StoragePath, generated_at: str
) -> None:
    """Write hosts file entries that sinkhole each domain and its www subdomain."""
    header = [
        f"# Sink-holed domains, generated {generated_at}",
        "# Lines to add to a hosts file",
    ]
    _write(
        domains,
        output_dir / HOSTS_FILE,
        [*header, ""],
        array_join(_format_hosts_entries(), "\n"),
    )


def build_script_commands(addresses: BlockList) -> DataFrame:
    """Return one row per ipset script command, with a 1-based ``command_no``."""
    static_commands = [
        *enumerate(_SETUP_COMMANDS, start=1),
        *enumerate(
            _format_final_commands(addresses),
            start=len(_SETUP_COMMANDS) + addresses.size + 1,
        ),
    ]
    command_numbers, commands = (
        lit(list(values)) for values in zip(*static_commands, strict=True)
    )
    spark = addresses.targets.sparkSession
    static_commands_df = spark.range(1).select(
        inline(arrays_zip(command_numbers, commands))
    )
    add_commands_df = addresses.numbered().select(
        (col("place") + len(_SETUP_COMMANDS)).alias("command_no"),
        _format_add_command().alias("command"),
    )
    return add_commands_df.union(static_commands_df)


def build_hosts_entries(domains: BlockList) -> DataFrame:
    """Return one row per hosts file entry, with its domain and a 1-based ``entry_no``."""
    entries_df = domains.numbered().select(
        "*", posexplode(_format_hosts_entries()).alias("of", "entry")
    )
    entry_no = (col("place") - 1) * len(_SINKHOLE_PREFIXES) + col("of") + 1
    return entries_df.select(
        entry_no.alias("entry_no"), col("target").alias("domain"), "entry"
    )


def _format_add_command() -> Column:
    return concat(lit(_IPSET_ADD_PREFIX), "target")


def _format_final_commands(addresses: BlockList) -> list[str]:
    return [command.format(count=addresses.size) for command in _FINAL_COMMANDS]


def _format_hosts_entries() -> Column:
    return array(*(concat(lit(prefix), "target") for prefix in _SINKHOLE_PREFIXES))


def _write(
    blocklist: BlockList,
    path: StoragePath,
    header: Sequence[str],
    line: Column,
    footer: Sequence[str] = (),
) -> None:
    body_df = blocklist.targets.select(
        col("target").alias("sort_key"), line.alias("line")
    )
    write_text(path, header, body_df, blocklist.size, footer)
