"""Hot key detection and salted joins that avoid straggler tasks on skewed data."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
)

from iocflow.functions.numbers import null_to_zero
from iocflow.settings import (
    BROADCAST_THRESHOLD_BYTES,
    HOT_KEY_THRESHOLD_ROWS,
    SHUFFLE_PARTITIONS,
)

_MAX_HOT_KEYS = 1_000
# Sized for a sketch with 16,384 slots, whose error bound is 3.5 / 16,384.
_MAX_TRACKED_VALUES = 12_000
_SKETCH_MERGE_GROUPS = 256


def find_frequent_values(rows: DataFrame, column: str, count: int) -> DataFrame:
    """Return up to ``count`` of a column's most frequent non-null values in a single pass.

    Each value has an ``estimate`` of its row count and the exact ``total`` of non-null rows. The
    error is at most 0.022% of the total. Only fixed-size sketches are shuffled, and they are merged
    in two stages so that no task has to read the sketches of all input partitions.
    """
    sketches = (
        rows.where(col(column).isNotNull())
        .groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate({column}, {_MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {count})")
    return (
        # Group by a constant so that empty input yields no rows; combining zero sketches fails.
        sketches.groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
        .select(inline(top_k).alias(column, "estimate"), "total")
    )


def find_hot_keys(rows: DataFrame, key: str, max_rows: int | None = None) -> list[Any]:
    """Return up to 1,000 values of ``key`` that have too many rows for a single join task.

    Any key beyond that cap has under 0.1% of the rows and joins unsalted, with the same result.
    The scan is skipped if ``max_rows``, a known bound on the row count, is within the threshold.
    """
    threshold = HOT_KEY_THRESHOLD_ROWS.of(rows.sparkSession)
    if max_rows is not None and max_rows <= threshold:
        return []
    # Salting replicates a key's lookup row once per salt, so it only pays off for keys that have
    # more rows than salts and fill a significant fraction of an average partition.
    num_salts = _get_num_salts(rows)
    effective_threshold = greatest(
        lit(max(threshold, num_salts)), col("total") / num_salts
    )
    hot_keys = find_frequent_values(rows, key, _MAX_HOT_KEYS).where(
        col("estimate") > effective_threshold
    )
    return [row[key] for row in hot_keys.collect()]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    hot_keys: Sequence[Any],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per key (inner, left, semi or anti).

    Rows whose first join key is in ``hot_keys`` are salted by source partition id, which also
    spreads duplicate rows and is stable across task retries. The matching lookup rows are
    replicated once per salt. All other keys join as usual.
    """
    if not hot_keys:
        return rows.join(lookup, list(join_keys), how)
    num_salts = when(col(join_keys[0]).isin(*hot_keys), _get_num_salts(rows)).otherwise(
        1
    )
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def counted_join(
    rows: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to materialized ``groups`` (one row per key), using its ``size`` counts to salt hot keys."""
    return salted_join(rows, groups, [key], find_hot_keys_from_sizes(groups, key), how)


def find_hot_keys_from_sizes(groups: DataFrame, key: str) -> list[Any]:
    """Like ``find_hot_keys``, but use the precomputed row counts in the ``size`` column."""
    threshold = max(
        HOT_KEY_THRESHOLD_ROWS.of(groups.sparkSession), _get_num_salts(groups)
    )
    hot_keys = (
        groups.where(col("size") > threshold).orderBy(desc("size")).limit(_MAX_HOT_KEYS)
    )
    return [row[key] for row in hot_keys.select(key).collect()]


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size. Nested values count as 4x their JSON length."""
    row_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += null_to_zero(octet_length(name))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += 4 * null_to_zero(octet_length(to_json(name))).cast("bigint")
    return df.agg(null_to_zero(F.sum(row_bytes))).first()[0]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size is within the broadcast threshold."""
    return estimate_memory_bytes(df) <= BROADCAST_THRESHOLD_BYTES.of(df.sparkSession)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a materialized ``lookup`` if it fits, otherwise fall back to a salted join."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(join_keys), how)
    return salted_join(rows, lookup, join_keys, find_hot_keys(rows, join_keys[0]), how)


def _get_num_salts(rows: DataFrame) -> int:
    return 4 * SHUFFLE_PARTITIONS.of(rows.sparkSession)
