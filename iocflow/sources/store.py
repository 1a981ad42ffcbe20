"""The threat store: snapshots of each save, a latest table, and an append-only history.

::

    snapshots/parquet/stamp=<stamp>/    Parquet snapshot of one save
    snapshots/json/stamp=<stamp>/       the same snapshot as JSON Lines, for sharing
    latest/                             the most recent save, as plain Parquet
    history/stamp=<stamp>/              all saves as one partitioned table

Retrying a save with the same stamp only fills in missing output. Concurrent writers are not
supported.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from iocflow.clock import format_path_timestamp, utc_now
from iocflow.functions.json_text import JSON_OPTIONS
from iocflow.functions.numbers import finite
from iocflow.operators.ordering import with_unique_ids
from iocflow.schema import HISTORY_SCHEMA, UNIFIED_SCHEMA, Schema
from iocflow.session import run_concurrently
from iocflow.settings import unless_set
from iocflow.sources.files import FixedPathTable, StoragePath

logger = logging.getLogger(__name__)

_STAMP_SCHEMA = {"stamp": "string"}
_LAST_ROW_ID_FILE = "_last_row_id.json"
_MAX_SAVES_AT_ONCE = 100_000
# Without this, a cached sort keeps all its shuffle partitions, however few rows they have.
_COMPACT_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@dataclass
class SaveReport:
    """The result of one save. ``history_error`` is set if only the history write failed."""

    total_saved: int = 0
    run_timestamp: str | None = None
    parquet_path: str | None = None
    json_path: str | None = None
    history_error: str | None = field(default=None, kw_only=True)


def json_snapshot_writer(records: DataFrame) -> DataFrameWriter:
    """Return a JSON Lines writer. Non-finite scores become null, as JSON cannot represent them."""
    sanitized_df = records.withColumn("severity_score", finite("severity_score"))
    return sanitized_df.write.format("json").options(**JSON_OPTIONS)


class ThreatStore:
    """Reads and writes batches of unified records under one root directory."""

    def __init__(self, folder: StoragePath):
        self._folder = folder
        self._parquet = folder / "snapshots" / "parquet"
        self._json = folder / "snapshots" / "json"
        self._history = folder / "history"
        self._latest = FixedPathTable(folder / "latest")

    @property
    def latest_path(self) -> str:
        """The fixed path of the latest table."""
        return self._latest.folder.path

    def save(
        self,
        records: DataFrame,
        saved_at: datetime | None = None,
        label: str = "",
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        as_latest: bool = True,
    ) -> SaveReport:
        """Snapshot the records, replace the latest table, and append them to history.

        The stamp is the save timestamp followed by ``label``. ``arrange`` optionally sorts the
        records first. An empty batch writes nothing. The records are computed and sorted only once.
        """
        if records.isEmpty():
            return SaveReport()
        saved_at = saved_at or utc_now()
        stamp = format_path_timestamp(saved_at) + label
        snapshot = self._parquet / f"stamp={stamp}"
        with _write_parquet_snapshot(records, snapshot, arrange) as snapshot_df:
            write_json = json_snapshot_writer(snapshot_df).save
            write_tasks = [partial((self._json / snapshot.name).write_once, write_json)]
            if as_latest:
                write_tasks.append(partial(self.replace_latest, snapshot_df))
            row_count, *_ = run_concurrently(
                records.sparkSession, [snapshot_df.count, *write_tasks]
            )
        report = self._report(stamp, row_count)
        try:
            self.append_history(
                snapshot.read_parquet(dict(records.dtypes)), saved_at, label
            )
        except Exception as error:
            logger.exception("save %s is missing from history", stamp)
            report.history_error = str(error)
        return report

    def save_many(self, history_df: DataFrame) -> list[SaveReport]:
        """Save rows that already have the history columns, as one batch per distinct ``stamp``.

        Equivalent to calling ``save`` for each stamp in order, but each output is written in a
        single pass over the data instead of one pass per stamp.
        """
        counts = sorted(
            history_df.groupBy("stamp").count().take(_MAX_SAVES_AT_ONCE + 1)
        )
        if len(counts) > _MAX_SAVES_AT_ONCE:
            raise ValueError(
                f"more than {_MAX_SAVES_AT_ONCE} stamps; save them in several calls"
            )
        partitions = [f"stamp={stamp}" for stamp, _ in counts]
        if not partitions:
            return []

        def write_partitions(writer: DataFrameWriter, table_dir: StoragePath) -> None:
            with table_dir.staging() as staging_dir:
                writer.partitionBy("stamp").save(staging_dir.path)
                for partition in partitions:
                    (table_dir / partition).adopt(staging_dir / partition)

        run_concurrently(
            history_df.sparkSession,
            [
                lambda: write_partitions(
                    history_df.write.format("parquet"), self._parquet
                ),
                lambda: write_partitions(json_snapshot_writer(history_df), self._json),
            ],
        )
        self.replace_latest(
            self._folder.spark.read.parquet((self._parquet / partitions[-1]).path)
        )
        reports = [self._report(str(stamp), row_count) for stamp, row_count in counts]
        try:
            write_partitions(history_df.write.format("parquet"), self._history)
        except Exception as error:
            logger.exception("%d saves may be missing from history", len(partitions))
            for report in reports:
                report.history_error = str(error)
        return reports

    def append_history(
        self, records: DataFrame, saved_at: datetime, label: str = ""
    ) -> None:
        """Atomically append records to history, filling in any missing history columns.

        By default, ``run_at`` is the save timestamp, ``run_id`` is that timestamp in epoch
        microseconds, and ``row_id`` increases monotonically across saves.
        """
        partition_dir = (
            self._history / f"stamp={format_path_timestamp(saved_at)}{label}"
        )
        if partition_dir.exists():
            return
        last_row_id = self._folder.read_note(_LAST_ROW_ID_FILE) or 0
        defaults = {
            "run_id": lit(round(saved_at.timestamp() * 1e6)),
            "run_at": lit(f"{saved_at:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz"),
        }
        missing_cols = {
            name: col for name, col in defaults.items() if name not in records.columns
        }
        if "row_id" not in records.columns:
            records = with_unique_ids(records, "row_id", last_row_id + 1)
        with self._history.staging() as staging_dir:
            metrics = Observation()
            df = records.withColumns(missing_cols).select(*HISTORY_SCHEMA)
            df.observe(metrics, F.max("row_id").alias("row_id")).write.parquet(
                staging_dir.path
            )
            self._folder.write_note(
                _LAST_ROW_ID_FILE, max(metrics.get["row_id"] or 0, last_row_id)
            )
            partition_dir.adopt(staging_dir)

    def replace_latest(self, records: DataFrame) -> None:
        """Replace the latest table without writing a snapshot."""
        with self._latest.replacing() as staging_dir:
            records.write.parquet(staging_dir.path)

    def snapshot_history(self, stamp: str) -> None:
        """Backfill any missing snapshots for ``stamp`` from its history partition."""
        partition = f"stamp={stamp}"
        history_df = (self._history / partition).read_parquet(HISTORY_SCHEMA)
        (self._parquet / partition).write_once(history_df.write.parquet)
        (self._json / partition).write_once(json_snapshot_writer(history_df).save)

    def latest(self, schema: Schema = UNIFIED_SCHEMA) -> DataFrame:
        """Read the latest table, which is empty before the first save."""
        return self._latest.read_parquet(schema)

    def superseded(self) -> list[StoragePath]:
        """List the previous versions of the latest table."""
        return self._latest.superseded()

    def history(self) -> DataFrame:
        """Read the full history, including the ``stamp`` partition column."""
        return self._history.read_parquet(HISTORY_SCHEMA | _STAMP_SCHEMA)

    def parquet_snapshots(self, schema: Schema = UNIFIED_SCHEMA) -> DataFrame:
        """Read all Parquet snapshots, including the ``stamp`` partition column."""
        return self._parquet.read_parquet({**schema, **_STAMP_SCHEMA})

    def json_snapshots(self, schema: Schema = UNIFIED_SCHEMA) -> DataFrame:
        """Read all JSON snapshots, including the ``stamp`` partition column."""
        return self._json.read_json({**schema, **_STAMP_SCHEMA})

    def _report(self, stamp: str, row_count: int) -> SaveReport:
        logger.info("saved %d records as %s", row_count, stamp)
        partition = f"stamp={stamp}"
        return SaveReport(
            row_count,
            stamp,
            (self._parquet / partition).path,
            (self._json / partition).path,
        )


@contextmanager
def _write_parquet_snapshot(
    records: DataFrame,
    snapshot: StoragePath,
    arrange: Callable[[DataFrame], DataFrame] | None,
) -> Iterator[DataFrame]:
    """Write the Parquet snapshot and yield its data for reuse in other writes.

    Scans do not preserve file order, so sorted data is cached rather than read back.
    """
    if arrange is None:
        snapshot.write_once(records.write.parquet)
        yield snapshot.read_parquet(dict(records.dtypes))
        return
    with unless_set(records.sparkSession, _COMPACT_CACHE_SETTINGS):
        sorted_df = arrange(records).persist()
    try:
        snapshot.write_once(sorted_df.write.parquet)
        yield sorted_df
    finally:
        sorted_df.unpersist()
