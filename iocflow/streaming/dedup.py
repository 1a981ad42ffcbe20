"""Stream deduplication by key or message ID, with no limit on how late duplicates can arrive."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date, xxhash64

from iocflow.operators.skew import lookup_join
from iocflow.sources.files import StoragePath
from iocflow.sources.scratch import materialize

BatchHandler = Callable[[DataFrame, str], object]


def make_deduplicating_handler(
    handler: BatchHandler, seen_ids_dir: StoragePath
) -> BatchHandler:
    """Wrap ``handler`` to deduplicate messages within and across batches.

    Duplicates share ``message_id`` and ``sent_at``, so IDs are stored in ``seen_ids_dir``
    partitioned by send date, and each batch reads only the partitions for its own dates. The query
    itself is stateless. A replayed batch ignores the IDs it wrote, so it produces the same rows.
    """

    def handle_new_messages(batch_df: DataFrame, delivery_id: str) -> None:
        day = to_date("sent_at").alias("day")
        with seen_ids_dir.staging() as scratch_dir:
            messages_df = _deduplicate_messages(
                materialize(batch_df, scratch_dir), scratch_dir
            )
            ids_df = messages_df.select(
                "message_id", lit(delivery_id).alias("delivery"), day
            )
            ids_df.write.partitionBy("day").parquet((scratch_dir / "ids").path)
            partitions = (scratch_dir / "ids").children()
            if seen_paths := [
                (seen_ids_dir / p.name).path
                for p in partitions
                if (seen_ids_dir / p.name).exists()
            ]:
                reader = batch_df.sparkSession.read.schema(ids_df.drop("day").schema)
                seen_ids_df = reader.option("recursiveFileLookup", "true").parquet(
                    *seen_paths
                )
                seen_ids_df = seen_ids_df.where(col("delivery") != delivery_id)
                messages_df = messages_df.join(seen_ids_df, "message_id", "anti")
            handler(messages_df, delivery_id)
            for partition in partitions:
                (seen_ids_dir / partition.name / delivery_id).adopt(partition)

    return handle_new_messages


def _deduplicate_messages(
    materialized_df: DataFrame, scratch_dir: StoragePath
) -> DataFrame:
    """Keep one row per ``message_id``. Duplicates are rare, so only they shuffle as full rows."""
    # Use the hash as the join key so that null IDs also match.
    hashed_df = materialized_df.withColumn("_id_hash", xxhash64("message_id"))
    duplicate_keys_df = (
        hashed_df.groupBy("_id_hash").count().where(col("count") > 1).drop("count")
    )
    duplicate_keys_df = materialize(duplicate_keys_df, scratch_dir)
    duplicates_df = lookup_join(hashed_df, duplicate_keys_df, ["_id_hash"], "semi")
    deduplicated_df = materialize(
        duplicates_df.dropDuplicates(["message_id"]), scratch_dir
    )
    unique_df = lookup_join(hashed_df, duplicate_keys_df, ["_id_hash"], "anti")
    return unique_df.unionByName(deduplicated_df).drop("_id_hash")


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each key, tracking seen keys in the state store.

    Spark's streaming deduplication shuffles every row by key, so a hot key would overload a single
    task. To limit this skew, each input task first deduplicates within its own Arrow batches;
    Structured Streaming has no built-in way to do that without a shuffle.
    """
    keys = list(keys)

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_table = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = key_table.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(drop_local_duplicates, stream_df.schema).dropDuplicates(
        keys
    )
