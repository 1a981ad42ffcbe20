"""Build dry-run plans of what firewall rules would block. Plans are logged; no host is modified."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sort_array,
    when,
)

from iocflow.firewall.update import RULES_HEADER_FILE
from iocflow.functions.indicators import is_address, is_domain, target_kind
from iocflow.functions.json_text import JSON_OPTIONS, with_parsed_json
from iocflow.functions.numbers import null_to_zero
from iocflow.functions.text import joined
from iocflow.functions.times import format_processing_time
from iocflow.schema import APPLY_RESULT_SCHEMA
from iocflow.sources.files import StoragePath, VersionedPath
from iocflow.sources.scratch import materialize
from iocflow.sources.text_files import read_lines

BACKENDS = ("iptables", "hosts", "dry_run")
PREVIEW_LENGTH = 10

_INLINE_RULES_SCHEMA = "rules array<struct<indicator_value string>>"


@dataclass(frozen=True)
class ApplyReport:
    """Planning result: a plan with status ``dry_run``, or status ``failed`` with a ``reason``."""

    status: str
    reason: str | None = None
    ips: int | None = None
    domains: int | None = None
    ip_preview: str | None = None
    domain_preview: str | None = None
    more_ips: int | None = None


@dataclass(frozen=True)
class RulesFile:
    """A JSON document with either inline ``rules`` or a reference to a ``rules_folder``."""

    file: StoragePath

    @classmethod
    def at(cls, path: StoragePath) -> "RulesFile":
        """Resolve a JSON file path, or the current rules file in a firewall output directory."""
        if path.name.endswith(".json"):
            return cls(path)
        return cls((VersionedPath(path).current() or path) / RULES_HEADER_FILE)

    @cached_property
    def header(self) -> Row | None:
        """The ``total_rules`` and ``rules_folder`` fields; None unless the file is a complete JSON object."""
        header_schema = "total_rules bigint, rules_folder string"
        parsed_df = with_parsed_json(
            self.document(), "header", "rules_json", header_schema
        )
        row = parsed_df.select("header").first()
        return row and row.header

    def document(self) -> DataFrame:
        """Read the whole file into a ``rules_json`` column."""
        return read_lines(self.file, whole=True).toDF("rules_json")

    def rules(self) -> DataFrame:
        """Return each rule's ``indicator_value``, or no rows if the file is missing or unreadable."""
        if self.header and self.header.rules_folder:
            rules_dir = self.file.resolve("..").resolve(self.header.rules_folder)
            return rules_dir.read_json(
                {"indicator_value": "string"}, mode="DROPMALFORMED"
            )
        parsed_df = with_parsed_json(
            self.document(), "document", "rules_json", _INLINE_RULES_SCHEMA
        )
        return parsed_df.select(inline("document.rules"))

    def targets(self) -> DataFrame:
        """Return each ``target`` the file would block, with its ``kind`` and ``rules`` count."""
        value = col("indicator_value")
        return (
            self.rules()
            .groupBy(target_kind(value).alias("kind"), value.alias("target"))
            .agg(count("*").alias("rules"))
            .where(col("kind").isNotNull())
        )


def apply_rules(
    rules_file: RulesFile, log_path: StoragePath, backend: str = "dry_run"
) -> ApplyReport:
    """Build and log a plan of what a rules file would block. Failures are not written to the log.

    For rules stored in a directory, the row count must match the header's ``total_rules``, so that
    a partial copy is never applied.
    """
    if not rules_file.file.exists():
        return ApplyReport("failed", "rules file missing")
    if rules_file.header is None:
        return ApplyReport("failed", "rules file unreadable")
    if rules_file.header.rules_folder is None:
        plan_df = build_plans_from_documents(rules_file.document())
    else:
        rules_df = materialize(rules_file.rules())
        if rules_df.count() != rules_file.header.total_rules:
            return ApplyReport("failed", "rules incomplete")
        plan_df = build_plan_from_rules(rules_df)
    return ApplyReport(**log_plans(plan_df, log_path, backend).first().asDict())


def build_plans_from_documents(documents_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one plan per rules document in ``rules_json``, with previews in file order.

    Duplicate rules are counted separately. Unparseable documents get status ``failed`` and null
    metrics.
    """
    values = col("document.rules.indicator_value")
    addresses = col("addresses")
    domains = col("domain_names")
    classified_df = with_parsed_json(
        documents_df, "document", "rules_json", _INLINE_RULES_SCHEMA
    ).withColumns(
        {
            "addresses": F.filter(values, is_address),
            "domain_names": F.filter(values, is_domain),
        }
    )
    plan_columns = _build_plan_columns(
        array_size(addresses), array_size(domains), addresses, domains
    )
    is_parsed = col("document").isNotNull()
    return classified_df.select(
        *extra_cols,
        when(is_parsed, "dry_run").otherwise("failed").alias("status"),
        *(when(is_parsed, column).alias(name) for name, column in plan_columns.items()),
    )


def build_plan_from_rules(rules_df: DataFrame) -> DataFrame:
    """Build a single plan from a rules table of any size, with previews in code point order."""
    value = col("indicator_value")

    def build_preview(condition: Column) -> Column:
        preview_df = (
            rules_df.where(condition).select(value).orderBy(value).limit(PREVIEW_LENGTH)
        )
        return preview_df.agg(sort_array(collect_list(value))).scalar()

    conditions = {"ips": is_address(value), "domains": is_domain(value)}
    counts_df = rules_df.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    plan_columns = _build_plan_columns(
        *map(col, conditions), *map(build_preview, conditions.values())
    )
    return counts_df.select(
        lit("dry_run").alias("status"),
        *(column.alias(name) for name, column in plan_columns.items()),
    )


def log_plans(
    plans_df: DataFrame, log_path: StoragePath, backend: str = "dry_run"
) -> DataFrame:
    """Append each successful plan to the apply log and return all plans."""
    if backend not in BACKENDS:
        raise ValueError(f"unknown backend {backend!r}; choose from {BACKENDS}")
    plans_df = materialize(plans_df)
    log_df = plans_df.where(col("status") != "failed").withColumns(
        {"applied_at": format_processing_time("+00:00"), "backend": lit(backend)}
    )
    log_df.select(*APPLY_RESULT_SCHEMA).write.mode("append").options(
        **JSON_OPTIONS
    ).json(log_path.path)
    return plans_df


def _build_plan_columns(
    address_count: Column, domain_count: Column, addresses: Column, domains: Column
) -> dict[str, Column]:
    ip_count = null_to_zero(address_count).cast("bigint")
    return {
        "ips": ip_count,
        "domains": null_to_zero(domain_count).cast("bigint"),
        "ip_preview": joined(F.slice(addresses, 1, PREVIEW_LENGTH), ","),
        "domain_preview": joined(F.slice(domains, 1, PREVIEW_LENGTH), ","),
        "more_ips": greatest(ip_count - PREVIEW_LENGTH, lit(0)),
    }
