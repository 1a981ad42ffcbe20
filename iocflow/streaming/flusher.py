"""Buffer a stream of unified records and flush them to the threat store at a size threshold."""

from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring_index

from iocflow.clock import utc_now
from iocflow.operators.keyed import union_by_name
from iocflow.sources.files import StoragePath
from iocflow.sources.store import ThreatStore
from iocflow.streaming.consumer import Consumer

FLUSH_SIZE = 500

_PROGRESS_FILE = "progress.json"
_FLUSH_LABEL = "_flush"


def parse_flush_number(save_stamp: Column | str) -> Column:
    """Extract the flush number from a save stamp, or null if the save was not a flush."""
    return substring_index(save_stamp, _FLUSH_LABEL, -1).try_cast("bigint")


@dataclass
class _FlushProgress:
    last_delivery: str | None = None
    flushes: int = 0
    # IDs of the deliveries that are buffered until the flush threshold is reached.
    waiting: list[str] = field(default_factory=list)
    waiting_records: int = 0
    # Set while a flush is in progress, so that a retry uses the same timestamp and the same
    # records: the buffered ones, plus those of ``flush_delivery`` if it is set.
    flush_started: str | None = None
    flush_delivery: str | None = None


class Flusher:
    """Buffers small batches on shared storage and flushes once ``size`` records are pending."""

    def __init__(
        self, store: ThreatStore, checkpoint_dir: StoragePath, size: int = FLUSH_SIZE
    ):
        if size < 1:
            raise ValueError("the flush size must be at least 1")
        self._store = store
        self._position = checkpoint_dir
        self._size = size

    def fed_by(self, records: DataFrame) -> Consumer:
        """Build the consumer that passes a stream of unified records to this flusher."""
        return Consumer.calling(records, self.accept, self._position / "query")

    def accept(self, batch_df: DataFrame, delivery_id: str) -> None:
        """Flush the batch with all buffered records, or buffer it if the total is below the threshold."""
        progress = self._load()
        if progress.last_delivery == delivery_id:
            return
        if progress.flush_started and progress.flush_delivery is None:
            progress = self._flush(progress)
        # Cap the count at the flush size to avoid a full scan of a large batch.
        record_count = batch_df.select().limit(self._size).count()
        if (
            progress.waiting_records + record_count >= self._size
            or progress.flush_delivery == delivery_id
        ):
            self._flush(progress, batch_df, delivery_id)
            return
        if record_count:
            self._parked(delivery_id).write_once(batch_df.write.parquet)
            progress.waiting.append(delivery_id)
            progress.waiting_records += record_count
        progress.last_delivery = delivery_id
        self._keep(progress)

    def flush_remainder(self) -> None:
        """Flush the buffered records regardless of the threshold. Call after the stream ends.

        A flush that was interrupted mid-batch is left to complete when that batch is replayed.
        """
        progress = self._load()
        if progress.waiting and progress.flush_delivery is None:
            self._flush(progress)

    def _flush(
        self,
        progress: _FlushProgress,
        batch_df: DataFrame | None = None,
        delivery_id: str | None = None,
    ) -> _FlushProgress:
        if progress.flush_started is None or progress.flush_delivery != delivery_id:
            progress.flush_started, progress.flush_delivery = (
                utc_now().isoformat(),
                delivery_id,
            )
            self._keep(progress)
        dfs = [] if batch_df is None else [batch_df]
        if progress.waiting:
            paths = [self._parked(buffered_id).path for buffered_id in progress.waiting]
            dfs.append(self._position.spark.read.parquet(*paths))
        flush_number = progress.flushes + 1
        started_at = datetime.fromisoformat(progress.flush_started)
        report = self._store.save(
            union_by_name(dfs), started_at, f"{_FLUSH_LABEL}{flush_number}"
        )
        if report.history_error:
            raise OSError(
                f"flush {flush_number} did not reach history: {report.history_error}"
            )
        new_progress = _FlushProgress(
            delivery_id or progress.last_delivery, flush_number
        )
        self._keep(new_progress)
        return new_progress

    def _parked(self, delivery_id: str) -> StoragePath:
        return self._position / "waiting" / delivery_id

    def _load(self) -> _FlushProgress:
        return _FlushProgress(**(self._position.read_note(_PROGRESS_FILE) or {}))

    def _keep(self, progress: _FlushProgress) -> None:
        self._position.write_note(_PROGRESS_FILE, asdict(progress))
