"""Build IP address and domain blocklists and compute firewall update metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from iocflow.functions.indicators import is_address, is_domain, target_kind
from iocflow.functions.numbers import null_to_zero
from iocflow.operators.keyed import union_by_name
from iocflow.operators.ordering import with_row_number
from iocflow.operators.skew import lookup_join
from iocflow.sources.scratch import materialize


def flagged(scored_df: DataFrame) -> DataFrame:
    """Return the records to block. Filters on the flag, since users may override the label."""
    return scored_df.where(col("block_recommended"))


@dataclass(frozen=True)
class BlockList:
    """Distinct flagged values of one kind (IP or domain), unnormalized, in a ``target`` column."""

    targets: DataFrame
    size: int

    @classmethod
    def of_addresses(cls, scored_df: DataFrame) -> BlockList:
        """Build the IP address blocklist."""
        return cls._of(scored_df, is_address("target"))

    @classmethod
    def of_domains(cls, scored_df: DataFrame) -> BlockList:
        """Build the domain blocklist."""
        return cls._of(scored_df, is_domain("target"))

    def numbered(self) -> DataFrame:
        """Return the targets with a 1-based row number, ``place``, in code point order."""
        return with_row_number(self.targets, ["target"], "place")

    @classmethod
    def _of(cls, scored_df: DataFrame, condition: Column) -> BlockList:
        values_df = flagged(scored_df).select(col("indicator_value").alias("target"))
        targets_df = materialize(values_df.where(condition).distinct())
        return cls(targets_df, targets_df.count())


def with_blocklist_positions(rules_df: DataFrame) -> DataFrame:
    """Add each rule's blocklist (``listed_as``) and 1-based position in that list (``place``)."""
    blocked_df = rules_df.withColumn("block_recommended", lit(True))
    blocklists = BlockList.of_addresses(blocked_df), BlockList.of_domains(blocked_df)
    positions_df = materialize(
        union_by_name(bl.numbered() for bl in blocklists).toDF(
            "indicator_value", "place"
        )
    )
    classified_df = rules_df.withColumn("listed_as", target_kind("indicator_value"))
    return lookup_join(classified_df, positions_df, ["indicator_value"], "left")


def compute_block_metrics(scored_df: DataFrame) -> DataFrame:
    """Summarize what an update would block as ``metric``, ``label`` and ``amount`` rows.

    Nothing is written. If no records are flagged, the only row is a ``total_blocked`` of 0.
    """
    flagged_df = flagged(scored_df)
    kind = target_kind("indicator_value")
    totals_df = (
        flagged_df.groupBy("indicator_value")
        .count()
        .agg(
            null_to_zero(F.sum("count")).alias("total_blocked"),
            F.sum(kind.eqNullSafe("ip").cast("int")).alias("ips_blocked"),
            F.sum(kind.eqNullSafe("domain").cast("int")).alias("domains_blocked"),
        )
        .withColumn("label", lit(""))
        .unpivot("label", None, "metric", "amount")
    )
    breakdown_df = (
        flagged_df.groupBy(
            col("predicted_severity").alias("by_severity"),
            col("source").alias("by_source"),
        )
        .count()
        .unpivot("count", None, "metric", "label")
        .groupBy("metric", "label")
        .agg(F.sum("count").alias("amount"))
    )
    return breakdown_df.unionByName(totals_df).dropna()
