"""Compact the history table into a read-optimized archive.

History has one directory per write, and a stream writes thousands of times a day. The archive is
partitioned by day, has well-sized files sorted by indicator, and deduplicates replayed rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, xxhash64

from iocflow.schema import HISTORY_SCHEMA
from iocflow.sources.files import FixedPathTable, StoragePath

ARCHIVE_SCHEMA = HISTORY_SCHEMA | {"copies": "bigint", "run_date": "date"}

_DAILY_ROW_COUNTS_FILE = "_rows_per_day.json"


def archive_history(history_df: DataFrame, archive_path: StoragePath) -> list[date]:
    """Incrementally update the archive from history and return the partition dates rewritten.

    Rows that differ only in ``row_id`` are deduplicated, keeping the lowest ID and storing the row
    count in ``copies``. History is append-only, so comparing row counts detects the changed days.
    Change detection scans one column, and only the changed days' rows are shuffled, once.
    """
    dated_df = history_df.select(*HISTORY_SCHEMA, to_date("run_at").alias("run_date"))
    current_counts = dict(dated_df.groupBy("run_date").count().collect())
    previous_counts = archive_path.read_note(_DAILY_ROW_COUNTS_FILE) or {}
    changed_days = sorted(
        day
        for day, count in current_counts.items()
        if previous_counts.get(str(day)) != count
    )
    if not changed_days:
        return []

    content_columns = [name for name in HISTORY_SCHEMA if name != "row_id"]
    # The content hash prevents partition skew when one indicator dominates a single run.
    range_keys = ["run_date", "indicator_value", "run_id", "content_hash"]
    is_recent = col("run_at") >= lit(changed_days[0]).cast("timestamp_ntz")
    deduplicated_df = (
        dated_df.where(is_recent & col("run_date").isin(changed_days))
        .withColumn("content_hash", xxhash64(*content_columns))
        .repartitionByRange(*range_keys)
        .groupBy(*dict.fromkeys(range_keys + content_columns))
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
        .select(*ARCHIVE_SCHEMA)
        .sortWithinPartitions("run_date", "indicator_value")
    )
    with archive_path.staging() as staging_dir:
        deduplicated_df.write.partitionBy("run_date").parquet(staging_dir.path)
        for partition in staging_dir.children():
            FixedPathTable(archive_path / partition.name).swap_in(partition)
    archive_path.write_note(
        _DAILY_ROW_COUNTS_FILE,
        previous_counts | {str(day): current_counts[day] for day in changed_days},
    )
    return changed_days


def read_archive(archive_path: StoragePath) -> DataFrame:
    """Read the archive, or return an empty DataFrame if nothing has been archived yet."""
    return archive_path.read_parquet(ARCHIVE_SCHEMA)
