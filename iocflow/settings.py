"""Tuning parameters. Each is a Spark setting that can be overridden with ``--conf``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with the config key ``name``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size of a table that may be broadcast or held entirely by a single task.
BROADCAST_THRESHOLD_BYTES = IntSetting("spark.iocflow.join.broadcastBytes", 64 << 20)

# A join key is salted across all shuffle partitions only if its row count exceeds this threshold.
HOT_KEY_THRESHOLD_ROWS = IntSetting("spark.iocflow.join.hotKeyRows", 100_000)

# Row limit for fitting a forest with Spark ML's trainer. Larger inputs are pre-aggregated for speed.
PER_ROW_FIT_THRESHOLD = IntSetting("spark.iocflow.model.singlyFittedRows", 10_000)

# Input limits per micro-batch, so that a backlog is processed incrementally.
MAX_BYTES_PER_TRIGGER = IntSetting("spark.iocflow.stream.maxBytesPerTrigger", 64 << 30)
MAX_OFFSETS_PER_TRIGGER = IntSetting(
    "spark.iocflow.stream.maxOffsetsPerTrigger", 100_000_000
)

# How long a stream tracks the names of landed files. Lower it only if no file ever lands with a
# modification time older than the new limit, because such a file would be skipped.
MAX_FILE_AGE_DAYS = IntSetting("spark.iocflow.stream.landedFileDays", 36_500)

# Built-in Spark setting that also determines the number of salts and slices.
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

# Streaming state that is never evicted would outgrow the heap, so store it in RocksDB.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set in the session."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
