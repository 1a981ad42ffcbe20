"""Analyze blocklist churn, subnet clustering and coverage gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    transform,
    when,
)

from iocflow.analytics.logs import parse_log_entries
from iocflow.firewall.blocklists import flagged
from iocflow.functions.indicators import (
    address_number,
    is_address,
    format_cidr,
    target_kind,
)
from iocflow.functions.text import split_lines, strip
from iocflow.functions.times import parse_iso_timestamp, seconds_between
from iocflow.operators.keyed import union_by_name
from iocflow.operators.ordering import get_last_rows, with_row_number
from iocflow.operators.skew import lookup_join
from iocflow.sources.scratch import materialize


def diff_blocked_addresses(scored_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Diff flagged IPs against the latest exported list, marking each ``add``, ``remove`` or ``keep``."""
    latest_export_df = get_last_rows(
        exports_df.where(col("block_ips_text").isNotNull()), 1, "export_id"
    )
    old_df = latest_export_df.select(
        explode(_parse_address_list()).alias("ip"), lit("remove").alias("action")
    )
    new_df = (
        flagged(scored_df)
        .where(is_address("indicator_value"))
        .select(strip("indicator_value").alias("ip"), lit("add").alias("action"))
    )
    is_new = col("action") == "add"
    action = (
        when(bool_and(is_new), "add").when(bool_or(is_new), "keep").otherwise("remove")
    )
    return old_df.union(new_df).groupBy("ip").agg(action.alias("action"))


def compute_export_churn(exports_df: DataFrame) -> DataFrame:
    """Return each exported list's size and the number of IPs added and removed since the previous one.

    Each entry is emitted twice: for its own list and as the previous state of the next list.
    Consecutive lists are then compared by grouping on list and address, so an address that appears
    in every list does not become a hot key.
    """
    ip_lists_df = exports_df.where(col("block_ips_text").isNotNull())
    numbered_df = with_row_number(
        materialize(ip_lists_df.select("export_id")), ["export_id"], "list_no"
    )
    is_listed = col("is_listed")
    was_listed = col("was_listed")
    metrics = {
        "listed": is_listed,
        "added": is_listed & ~was_listed,
        "removed": was_listed & ~is_listed,
    }
    changes_df = (
        ip_lists_df.join(numbered_df, "export_id")
        .select("list_no", explode(_parse_address_list()).alias("ip"))
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy((col("list_no") + col("ahead")).alias("list_no"), "ip")
        .agg(
            (F.min("ahead") == 0).alias("is_listed"),
            (F.max("ahead") == 1).alias("was_listed"),
        )
        .groupBy("list_no")
        .agg(*(count_if(condition).alias(name) for name, condition in metrics.items()))
    )
    return (
        numbered_df.join(changes_df, "list_no", "left")
        .select("export_id", *metrics)
        .fillna(0)
    )


def collapse_to_cidrs(scored_df: DataFrame) -> DataFrame:
    """Return the minimal set of CIDR blocks that exactly covers the blocked IPs, with their sizes.

    Uses gaps and islands: within a range of consecutive addresses, address minus row number is
    constant. A range needs at most two blocks of each size: the lowest and the highest, each only
    if its sibling block is not contained in the range.
    """
    addresses_df = flagged(scored_df).select(
        address_number("indicator_value").alias("address")
    )
    ranges_df = (
        with_row_number(
            materialize(addresses_df.distinct().dropna()), ["address"], "place"
        )
        .groupBy(col("address") - col("place"))
        .agg(F.min("address").alias("low"), F.max("address").alias("high"))
    )
    block_sizes = lit([1 << bits for bits in range(33)])
    first_block = expr("(low + size - 1) DIV size")
    last_block = expr("(high + 1) DIV size - 1")
    unpaired_blocks = array(
        when(first_block % 2 == 1, first_block), when(last_block % 2 == 0, last_block)
    )
    subnet = format_cidr(col("network") * col("size"), 32 - col("bits"))
    return (
        ranges_df.select("low", "high", posexplode(block_sizes).alias("bits", "size"))
        .where(first_block <= last_block)
        .withColumn("network", explode(array_compact(unpaired_blocks)))
        .select(subnet.alias("subnet"), col("size").alias("addresses"))
    )


def aggregate_by_subnet(scored_df: DataFrame) -> DataFrame:
    """Count blocked and observed IPs in each /24 subnet that has at least one blocked IP."""
    addresses_df = (
        scored_df.groupBy(address_number("indicator_value").alias("address"))
        .agg(count_if("block_recommended").alias("flagged_rows"))
        .where(col("address").isNotNull())
    )
    subnets_df = addresses_df.groupBy(
        col("address").bitwiseAND(-256).alias("network")
    ).agg(
        count_if(col("flagged_rows") > 0).alias("blocked_ips"),
        count("*").alias("seen_ips"),
        F.sum("flagged_rows").alias("flagged_rows"),
    )
    return subnets_df.where(col("blocked_ips") > 0).select(
        format_cidr(col("network"), lit(24)).alias("subnet"),
        "blocked_ips",
        "seen_ips",
        "flagged_rows",
    )


def find_uncovered_alerts(alert_lines_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return alerted IPs and domains that are ``not_flagged`` or ``not_scored``.

    Matching ignores case and surrounding whitespace. The inputs are combined with a union and a
    single aggregation instead of a join.
    """
    alerts_df = parse_log_entries(alert_lines_df, {"indicator_value": "string"})
    flags_df = scored_df.select(
        "indicator_value", col("block_recommended").eqNullSafe(True).alias("is_flagged")
    )
    is_flagged = col("is_flagged")
    return (
        union_by_name([alerts_df, flags_df])
        .groupBy(_normalize_target("indicator_value").alias("target"))
        .agg(
            count("line_no").alias("alerts"),
            F.max("line_no").alias("last_line_no"),
            bool_or(is_flagged).alias("is_flagged"),
        )
        .where(
            (col("alerts") > 0)
            & ~is_flagged.eqNullSafe(True)
            & col("target").isNotNull()
        )
        .select(
            "target",
            target_kind("target").alias("kind"),
            "alerts",
            "last_line_no",
            when(is_flagged.isNull(), "not_scored")
            .otherwise("not_flagged")
            .alias("reason"),
        )
    )


def compute_time_to_block(
    alert_lines_df: DataFrame, exports_df: DataFrame
) -> DataFrame:
    """Compute the hours from each IP's first alert until it appeared in the active blocklist.

    An exported list is active until the next one is written. ``outcome`` is ``listed_before`` if
    the list active at alert time contained the IP, ``listed_after`` if a later list did, and
    ``never_listed`` otherwise. ``listed_at`` is the time that list was written.
    """
    alerts_df = parse_log_entries(
        alert_lines_df, {"indicator_value": "string", "alert_timestamp": "string"}
    )
    first_alerts_df = materialize(
        alerts_df.where(is_address("indicator_value"))
        .groupBy(strip("indicator_value").alias("ip"))
        .agg(F.min(parse_iso_timestamp("alert_timestamp")).alias("alerted_at"))
        .where(col("alerted_at").isNotNull())
    )
    ip_lists_df = exports_df.where(col("block_ips_text").isNotNull())
    order_cols = ["written_at", "export_id"]
    numbered_df = with_row_number(
        materialize(ip_lists_df.select(*order_cols)), order_cols, "list_no"
    )
    next_exports_df = numbered_df.selectExpr(
        "list_no - 1 AS list_no", "written_at AS replaced_at"
    )
    validity_df = numbered_df.join(next_exports_df, "list_no", "left").select(
        "export_id", "replaced_at"
    )
    entries_df = ip_lists_df.join(validity_df, "export_id").withColumn(
        "ip", explode(_parse_address_list())
    )
    listings_df = (
        lookup_join(
            entries_df.select("ip", "written_at", "replaced_at"),
            first_alerts_df,
            ["ip"],
        )
        .where(~(col("replaced_at") <= col("alerted_at")).eqNullSafe(True))
        .groupBy("ip")
        .agg(F.min("written_at").alias("listed_at"))
    )
    hours = seconds_between(col("alerted_at"), col("listed_at")) / 3600
    outcome = when(hours < 0, "listed_before").when(hours >= 0, "listed_after")
    return first_alerts_df.join(listings_df, "ip", "left").withColumns(
        {
            "outcome": outcome.otherwise("never_listed"),
            "hours_to_block": when(hours >= 0, hours),
        }
    )


def _parse_address_list() -> Column:
    """Split an export's address list into trimmed lines, dropping comments and blank lines."""
    lines = transform(split_lines("block_ips_text"), strip)
    return F.filter(lines, lambda line: (line != "") & ~line.startswith("#"))


def _normalize_target(col_name: str) -> Column:
    """Trim and lowercase an IP address or domain; return null for any other value."""
    return when(target_kind(col_name).isNotNull(), lower(strip(col_name)))
