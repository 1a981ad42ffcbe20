"""Input tables, each stored as a ``NAME.parquet`` file or directory under a data directory."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from iocflow.schema import (
    HISTORY_SCHEMA,
    LOG_LINE_SCHEMA,
    RUN_SUMMARY_SCHEMA,
    SCORED_SCHEMA,
    UNIFIED_SCHEMA,
    Schema,
    to_ddl,
)
from iocflow.settings import MAX_BYTES_PER_TRIGGER, MAX_FILE_AGE_DAYS
from iocflow.sources.files import FixedPathTable, StoragePath, VersionedPath

# Spark's error conditions for missing and corrupt input.
_READ_ERROR_CLASSES = ("PATH_NOT_FOUND", "FAILED_READ_FILE")

# The minimum on-disk size of JSON text that justifies its own task, and the size per core at which
# the scan's input splits already keep all cores busy.
_MIN_TASK_BYTES = 512 << 10
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 32 << 20

_FETCH_METADATA_SCHEMA = {
    "response_id": "bigint",
    "run_id": "bigint",
    "fetched_at": "timestamp_ntz",
}
_HTTP_RESPONSE_SCHEMA = {"http_status": "int", "body": "string"}
_LOOKUP_SCHEMA = {"indicator": "string", "indicator_type": "string"}

TABLE_SCHEMAS: dict[str, Schema] = {
    "abuse_responses": _FETCH_METADATA_SCHEMA | _HTTP_RESPONSE_SCHEMA,
    "pulse_responses": _FETCH_METADATA_SCHEMA
    | {"page_no": "int"}
    | _HTTP_RESPONSE_SCHEMA,
    "verdict_responses": _FETCH_METADATA_SCHEMA
    | _LOOKUP_SCHEMA
    | _HTTP_RESPONSE_SCHEMA,
    "cve_responses": _FETCH_METADATA_SCHEMA | _HTTP_RESPONSE_SCHEMA,
    "watchlist": _LOOKUP_SCHEMA,
    "raw_messages": {
        "message_id": "bigint",
        "topic": "string",
        "message_key": "string",
        "sent_at": "timestamp_ntz",
        "payload": "string",
    },
    "threats": HISTORY_SCHEMA,
    "scored_threats": SCORED_SCHEMA,
    "rule_exports": {
        "export_id": "bigint",
        "written_at": "timestamp_ntz",
        "rules_json": "string",
        "block_ips_text": "string",
    },
    "alert_lines": LOG_LINE_SCHEMA,
    "apply_lines": LOG_LINE_SCHEMA,
    "run_summaries": RUN_SUMMARY_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", str(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        get_table_path(data_dir, name)
    )
    return _repartition_for_parsing(df, data_dir, name)


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, such as a log. Return an empty DataFrame if it is missing."""
    df = StoragePath(spark, get_table_path(data_dir, name)).read_parquet(
        TABLE_SCHEMAS[name]
    )
    return _repartition_for_parsing(df, data_dir, name)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table with its stored schema, using the current version if it is versioned.

    A path ending in ``.json`` is read as JSON documents, each holding an array of unified records.
    """
    source = FixedPathTable(StoragePath(spark, path)).settled()
    if not source.exists():
        raise FileNotFoundError(f"no table at {path}")
    if source.name.endswith(".json"):
        return source.read_json(UNIFIED_SCHEMA, multiLine="true", mode="FAILFAST")
    return spark.read.parquet((VersionedPath(source).current() or source).path)


def is_read_failure(error: Exception) -> bool:
    """Return whether the error indicates a missing table or an unreadable file."""
    return any(error_class in str(error) for error_class in _READ_ERROR_CLASSES)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, rate_limited: bool = True
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # The file source requires a directory or a glob, so use a glob to support single-file tables.
    pattern = f"{{{name}.parquet}}"
    max_age_days = MAX_FILE_AGE_DAYS.of(spark)
    df = stream_files(
        StoragePath(spark, data_dir),
        pattern,
        TABLE_SCHEMAS[name],
        max_age_days,
        rate_limited,
    )
    return _repartition_for_parsing(df, data_dir, name)


def stream_files(
    base_dir: StoragePath,
    pattern: str,
    schema: Schema,
    max_age_days: int,
    rate_limited: bool = True,
) -> DataFrame:
    """Stream the Parquet files in ``base_dir`` that match a glob pattern, oldest first.

    If ``rate_limited``, a backlog is split into size-limited micro-batches; otherwise it is read in
    one batch. Files over ``max_age_days`` older than the newest are no longer tracked or read.
    """
    reader = base_dir.spark.readStream.schema(to_ddl(schema)).option(
        "maxFileAge", f"{max_age_days}d"
    )
    if rate_limited:
        reader = reader.option(
            "maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER.of(base_dir.spark)
        )
    return reader.parquet(posixpath.join(escape_glob(base_dir.path), pattern))


def _repartition_for_parsing(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a table of JSON bodies or payloads if it has too few files to keep cores busy.

    JSON text is small on disk but expensive to parse. Large tables are returned unchanged.
    """
    if not {"body", "payload"}.intersection(TABLE_SCHEMAS[name]):
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, size_bytes = StoragePath(
        df.sparkSession, get_table_path(data_dir, name)
    ).extent()
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    should_repartition = (
        num_files < num_tasks
        and size_bytes < num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
    )
    return df.repartition(num_tasks) if should_repartition else df
