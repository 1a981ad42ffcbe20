"""Run this library's functions on Python workers without requiring it to be installed there."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from iocflow.workers import distribute_library

Batches = Iterator[pa.RecordBatch]

# Spark's default lets a batch of documents grow to 64 MB, and each task holds several copies of it
# off-heap. This lower limit only applies if the session has not set its own value.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 8_000_000


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_values(
    column: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF."""

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return func(batch)

    _prepare_workers(SparkSession.active())
    return arrow_udf(apply_to_batch, result_type)(column)


def _prepare_workers(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, _DEFAULT_BATCH_BYTES)
    distribute_library(spark)
