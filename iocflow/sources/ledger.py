"""A log of the most recent batch run summaries, stored as JSON Lines."""

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from iocflow.functions.json_text import JSON_OPTIONS
from iocflow.schema import RUN_SUMMARY_SCHEMA
from iocflow.sources.files import (
    StoragePath,
    VersionedPath,
    create_empty_df,
    create_small_df,
)

logger = logging.getLogger(__name__)

MAX_RETAINED_ENTRIES = 30


class RunSummaryLog:
    """Run summaries ordered by ``entry_no``. Appends retain only the latest ``max_entries``."""

    def __init__(self, folder: StoragePath, max_entries: int = MAX_RETAINED_ENTRIES):
        self._spark = folder.spark
        self._versions = VersionedPath(folder)
        self._kept = max_entries

    def read(self) -> DataFrame:
        """Read the valid entries. A missing or corrupt log reads as empty to avoid failing runs."""
        try:
            version = self._versions.current()
        except Exception:
            logger.exception("the ledger is unreadable and counts as empty")
            version = None
        if version is None:
            return create_empty_df(self._spark, RUN_SUMMARY_SCHEMA)
        entries_df = version.read_json(RUN_SUMMARY_SCHEMA, ignoreCorruptFiles="true")
        return entries_df.where(col("entry_no").isNotNull())

    def replace(self, entries_df: DataFrame) -> None:
        """Replace the entire log, for example when importing an existing one."""
        with self._versions.replacing() as version:
            entries_df.write.options(**JSON_OPTIONS).json(version.path)

    def append(self, entries_df: DataFrame) -> None:
        """Append already numbered entries and apply the retention limit."""
        self._keep_last(self.read().unionByName(entries_df))

    def record(self, *summaries: dict[str, Any]) -> None:
        """Append run summaries, assigning them the next entry numbers.

        Summaries with a ``run_key`` are upserted on that key, so reruns do not create duplicates.
        """
        entries_df = self.read()
        (max_entry_no,) = entries_df.agg(F.max("entry_no")).first()
        new_entries = [
            {**summary, "entry_no": n}
            for n, summary in enumerate(summaries, (max_entry_no or 0) + 1)
        ]
        run_keys = [summary["run_key"] for summary in summaries if "run_key" in summary]
        unchanged_df = entries_df.where(~col("run_key").isin(run_keys).eqNullSafe(True))
        self._keep_last(
            unchanged_df.unionByName(
                create_small_df(self._spark, RUN_SUMMARY_SCHEMA, new_entries)
            )
        )

    def superseded(self) -> list[StoragePath]:
        """List the previous versions of the log."""
        return self._versions.superseded()

    def _keep_last(self, entries_df: DataFrame) -> None:
        self.replace(
            entries_df.orderBy(desc("entry_no")).limit(self._kept).orderBy("entry_no")
        )
