"""Quarantine invalid responses and messages with their full payloads for inspection and replay."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from iocflow.analytics.quality import find_invalid_responses
from iocflow.feeds import FEEDS
from iocflow.feeds.messages import rejected
from iocflow.operators.keyed import union_by_name
from iocflow.sources.files import StoragePath, VersionedPath
from iocflow.sources.tables import read_optional_table
from iocflow.workspace import Workspace

logger = logging.getLogger(__name__)

# Sidecar file with a quarantine table's row counts by reason.
COUNTS_FILE = "_counts.json"


def quarantine_responses(landing_dir: str, workspace: Workspace) -> DataFrame:
    """Overwrite the quarantine table with ``landing_dir``'s invalid responses and return it."""
    invalid_df = union_by_name(
        find_invalid_responses(
            feed,
            read_optional_table(workspace.spark, landing_dir, feed.responses_table),
        )
        for feed in FEEDS
    )
    return _write_quarantine_table(
        invalid_df, workspace.table("quarantined_responses"), ["source", "reason"]
    )


def quarantine_messages(messages_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the quarantine table with ``messages_df``'s rejected messages and return it."""
    return _write_quarantine_table(
        rejected(messages_df), workspace.table("quarantined_messages"), ["reason"]
    )


def _write_quarantine_table(
    df: DataFrame, table: StoragePath, group_columns: Sequence[str]
) -> DataFrame:
    with VersionedPath(table).replacing() as version:
        df.write.parquet(version.path)
        stored_df = version.read_parquet(dict(df.dtypes))
        counts = [
            row.asDict()
            for row in sorted(stored_df.groupBy(*group_columns).count().collect())
        ]
        version.write_note(COUNTS_FILE, counts)
    logger.info("quarantined in %s: %s", table.path, counts)
    return stored_df
