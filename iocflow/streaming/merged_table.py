"""A streaming upsert table whose write cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from iocflow.schema import Schema, to_ddl
from iocflow.sources.files import StoragePath, create_empty_df
from iocflow.streaming.consumer import Consumer
from iocflow.streaming.dedup import make_deduplicating_handler

_SCHEMA_FILE = "_schema.json"
_MANIFEST_FILE = "_contents.json"


class UpsertTable:
    """Merge-on-read upserts on plain Parquet, with tiered compaction.

    ``merge_fn`` combines rows into as few as possible and must be associative and commutative.
    Each batch is merged separately and stored as one segment, and reads merge the segments. Once
    a tier has ``fan_in`` segments, they are compacted into one segment of the next tier, which
    keeps the segment count low and write amplification logarithmic. A segment is committed once
    the manifest lists it.
    """

    def __init__(
        self,
        folder: StoragePath,
        merge_fn: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        self._folder = folder
        self._merge = merge_fn
        self._fan_in = fan_in

    def fed_by(
        self,
        changes_df: DataFrame,
        checkpoint_dir: StoragePath,
        dedup_dir: StoragePath | None = None,
    ) -> Consumer:
        """Build the consumer that upserts a stream into the table, which adopts the stream's schema.

        If ``dedup_dir`` is given, messages are deduplicated using the IDs stored there. The rows
        must then also have ``message_id`` and ``sent_at`` columns, which the table omits.
        """
        stored_df = (
            changes_df.drop("message_id", "sent_at") if dedup_dir else changes_df
        )
        self._folder.write_note(_SCHEMA_FILE, dict(stored_df.dtypes))
        handler = (
            make_deduplicating_handler(self._apply, dedup_dir)
            if dedup_dir
            else self._apply
        )
        return Consumer.calling(changes_df, handler, checkpoint_dir)

    def merged_away(self) -> list[StoragePath]:
        """Return the segments that compaction has made obsolete."""
        manifest = self._contents()
        active_segments = {segment for tier in manifest["tiers"] for segment in tier}
        # Segments newer than the last committed delivery belong to a write still in progress.
        last_delivery_id = manifest["delivery"] or ""
        segments = self._folder.children()
        return [
            path
            for path in segments
            if path.name < last_delivery_id and path.name not in active_segments
        ]

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        segments = [segment for tier in self._contents()["tiers"] for segment in tier]
        if not segments:
            return create_empty_df(self._folder.spark, self._schema)
        df = self._read(segments)
        return df if len(segments) == 1 else self._merge(df).select(*self._schema)

    def _apply(self, changes_df: DataFrame, delivery_id: str) -> None:
        """Upsert one batch into the table, unless it is a replay of the last committed batch."""
        manifest = self._contents()
        if manifest["delivery"] == delivery_id:
            return
        segment = self._write(changes_df, delivery_id)
        tiers = manifest["tiers"]
        for level, tier in enumerate(tiers, start=1):
            tier.append(segment)
            if len(tier) < self._fan_in:
                break
            segment = self._write(self._read(tier), f"{delivery_id}-tier{level}")
            tier.clear()
        else:
            tiers.append([segment])
        self._folder.write_note(
            _MANIFEST_FILE, {"delivery": delivery_id, "tiers": tiers}
        )

    @cached_property
    def _schema(self) -> Schema:
        schema = self._folder.read_note(_SCHEMA_FILE)
        if schema is None:
            raise FileNotFoundError(f"no stream has fed {self._folder.path} yet")
        return schema

    def _contents(self) -> dict:
        return self._folder.read_note(_MANIFEST_FILE) or {"delivery": None, "tiers": []}

    def _write(self, df: DataFrame, segment: str) -> str:
        (self._folder / segment).write_once(
            self._merge(df).select(*self._schema).write.parquet
        )
        return segment

    def _read(self, segments: Sequence[str]) -> DataFrame:
        paths = [(self._folder / segment).path for segment in segments]
        return self._folder.spark.read.schema(to_ddl(self._schema)).parquet(*paths)
