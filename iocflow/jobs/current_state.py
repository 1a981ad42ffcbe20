"""Persistent table with the current record for each source and indicator."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from iocflow.schema import RECORD_SCHEMA, RECORD_KEY_COLUMNS
from iocflow.sources.files import StoragePath, VersionedPath

_LAST_MERGE_SCHEMA = {"outcome": "string", "previous_severity": "string"}


class CurrentState:
    """Current-state table with atomic updates: each writes a new version, then switches to it."""

    def __init__(self, folder: StoragePath):
        self._versions = VersionedPath(folder)

    def records(self) -> DataFrame:
        """Return the current records."""
        return self._versions.read_parquet(RECORD_SCHEMA)

    def last_merge(self) -> DataFrame:
        """Return the current records, each with its outcome from the last merge.

        ``outcome`` is inserted, updated or kept; ``previous_severity`` is the pre-update severity.
        """
        return self._versions.read_parquet(RECORD_SCHEMA | _LAST_MERGE_SCHEMA)

    def start_from(self, records_df: DataFrame) -> None:
        """Overwrite the table. The records must be unique by source and indicator."""
        with self._versions.replacing() as version:
            records_df.write.parquet(version.path)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a run's deduplicated records. Repeating a merge leaves the records unchanged."""
        value_columns = [
            name for name in RECORD_SCHEMA if name not in RECORD_KEY_COLUMNS
        ]
        existing_df = self.records().select(
            *RECORD_KEY_COLUMNS, struct(*value_columns).alias("old")
        )
        incoming_df = updates_df.select(
            *RECORD_KEY_COLUMNS, struct(*value_columns).alias("new")
        )
        old, new = col("old"), col("new")
        outcome = (
            when(old.isNull(), "inserted")
            .when(new.isNull(), "kept")
            .otherwise("updated")
        )
        self.start_from(
            existing_df.join(incoming_df, list(RECORD_KEY_COLUMNS), "full").select(
                *RECORD_KEY_COLUMNS,
                *(coalesce(new, old)[name].alias(name) for name in value_columns),
                outcome.alias("outcome"),
                when(new.isNotNull(), old["severity"]).alias("previous_severity"),
            )
        )
