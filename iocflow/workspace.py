"""Directory layout for all job output and state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from iocflow.sources.files import FixedPathTable, StoragePath, VersionedPath
from iocflow.sources.ledger import RunSummaryLog
from iocflow.sources.scratch import create_scratch_dir
from iocflow.sources.store import ThreatStore
from iocflow.sources.topics import FileBroker


@dataclass(frozen=True)
class Workspace:
    """The output layout of one deployment. Jobs that share a workspace use each other's output."""

    root: StoragePath

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> Workspace:
        """Return the workspace at ``path``, or by default a temporary one scoped to the application."""
        if path is None:
            return cls(create_scratch_dir(spark))
        return cls(StoragePath(spark, str(path)))

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read and write the workspace."""
        return self.root.spark

    @property
    def store(self) -> ThreatStore:
        """The threat store: snapshots, the latest table and history."""
        return ThreatStore(self.root / "threats")

    @property
    def archive(self) -> StoragePath:
        """History partitioned by day, with replayed rows deduplicated."""
        return self.root / "archive"

    @property
    def ledger(self) -> RunSummaryLog:
        """The summaries of the most recent batch runs."""
        return RunSummaryLog(self.root / "ledger")

    @property
    def models(self) -> StoragePath:
        """The trained severity models and their metrics."""
        return self.root / "models"

    @property
    def scored(self) -> FixedPathTable:
        """The latest table with the model's predictions."""
        return FixedPathTable(self.root / "scored")

    @property
    def firewall(self) -> VersionedPath:
        """Blocklists, firewall rules and their report, replaced together as one version."""
        return VersionedPath(self.root / "firewall")

    @property
    def dashboard(self) -> VersionedPath:
        """The dashboard tables, replaced together as one version."""
        return VersionedPath(self.root / "dashboard")

    @property
    def logs(self) -> StoragePath:
        """The job log directory."""
        return self.root / "logs"

    @property
    def alert_log(self) -> StoragePath:
        """One JSON line per alert."""
        return self.logs / "alerts"

    @property
    def apply_log(self) -> StoragePath:
        """One JSON line per planned application of firewall rules."""
        return self.logs / "firewall_apply"

    @property
    def topics(self) -> FileBroker:
        """File-backed topics, for streaming without an external broker."""
        return FileBroker(self.root / "topics")

    def table(self, name: str) -> StoragePath:
        """Return the path of a job's output table."""
        return self.root / "tables" / name

    def position(self, consumer_name: str) -> StoragePath:
        """Return the checkpoint directory for a streaming query's offsets and state."""
        return self.root / "positions" / consumer_name

    def seen_messages(self, consumer_name: str) -> StoragePath:
        """Return the directory where a streaming query stores message IDs for deduplication."""
        return self.root / "seen_messages" / consumer_name
