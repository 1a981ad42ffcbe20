"""Row numbering, running aggregates and as-of joins without a global window.

Rows are range-partitioned into *slices* of roughly equal size. Windows run within each slice, and
state is carried across slices through a summary table with one row per slice.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    last,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from iocflow.functions.json_text import JSON_OPTIONS
from iocflow.functions.numbers import null_to_zero
from iocflow.operators.keyed import union_by_name
from iocflow.settings import SHUFFLE_PARTITIONS
from iocflow.sources.scratch import materialize

# Caps the size of per-slice summary tables, and therefore of this module's broadcasts.
MAX_SLICES = 32_000

_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 16
_BLOCK_IN_COUNTS = 32


@dataclass(frozen=True)
class Slices:
    """Range boundaries that divide ordered rows into slices of roughly equal size.

    The boundaries are literals, so a row's slice depends only on its values and is deterministic
    across task retries. Sampling affects only the balance between slices, never the results.
    """

    place_type: StructType
    cuts: list[dict[str, Any]]

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str]) -> "Slices":
        """Sample ascending boundaries on the ``order_by`` columns, which should be a unique key."""
        num_partitions = SHUFFLE_PARTITIONS.of(df.sparkSession)
        sample_size = (
            min(num_partitions * _SLICES_PER_PARTITION, MAX_SLICES // 2)
            * _SAMPLES_PER_SLICE
        )
        sort_keys = df.select(*order_by)
        sample = sort_keys.sample(
            min(1.0, sample_size / max(df.count(), 1)), seed=0
        ).limit(2 * sample_size)
        sorted_sample = sort_array(collect_list(struct(*order_by)))
        boundaries = F.filter(
            sorted_sample, lambda _, index: index % _SAMPLES_PER_SLICE == 1
        )
        (boundaries_json,) = sample.agg(to_json(boundaries, JSON_OPTIONS)).first()
        # Fall back to one all-null boundary: a constant slice id would cause a nested loop join.
        return cls(sort_keys.schema, json.loads(boundaries_json) or [{}])

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the slice id as ``output_col``: the number of boundaries at or before the row.

        The binary search uses one projection per step to stay within codegen. Each step includes
        only the boundaries it can reach and references the previous step only twice; with
        thousands of boundaries, anything more takes minutes to optimize.
        """
        sort_key = struct(*self.place_type.names)
        branch = col(output_col)
        df = df.withColumn(output_col, lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self._constant(self.cuts[(1 << bit) - 1 :: 2 << bit])
            in_upper_half = (get(midpoints, branch) <= sort_key).eqNullSafe(True)
            df = df.withColumn(output_col, 2 * branch + in_upper_half.cast("int"))
        return df

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per boundary."""
        return spark.range(1, numPartitions=1).select(inline(self._constant(self.cuts)))

    def _constant(self, boundaries: list[dict[str, Any]]) -> Column:
        return from_json(
            lit(json.dumps(boundaries)), ArrayType(self.place_type), JSON_OPTIONS
        )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, weight: str | None = None
) -> DataFrame:
    """Add a global row number: 1 plus the count (or total ``weight``) of the preceding rows.

    The input is scanned several times, so pass a stored or materialized table.
    """
    increment = col(weight) if weight else lit(1)
    row_number = (
        null_to_zero("_in_earlier_slices") + null_to_zero("_earlier_in_slice") + 1
    )
    return _with_prefix_aggregates(df, order_by, F.sum, increment).select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_max(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running maximum of ``value_col``. Pass a materialized table."""
    running_max = greatest("_in_earlier_slices", "_earlier_in_slice", value_col).alias(
        output_col
    )
    return _with_prefix_aggregates(df, order_by, F.max, col(value_col)).select(
        *df.columns, running_max
    )


def with_prior_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace the given columns with their sum, minimum or maximum over the key's preceding rows.

    A hot key is spread over many slices. Only keys that span a boundary carry state across
    slices, which bounds the broadcast size. Pass a materialized table.
    """
    df = df.withColumn("_key", xxhash64(key))
    slices = Slices.of(df, ["_key", *order_by])
    sliced = slices.assign(df, "_slice")
    agg_specs = (
        (sums, F.sum, lambda a, b: null_to_zero(a) + null_to_zero(b)),
        (minima, F.min, least),
        (maxima, F.max, greatest),
    )
    aggs = [
        (name, agg_fn, merge_fn)
        for names, agg_fn, merge_fn in agg_specs
        for name in names
    ]
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_slices = preceding_rows.partitionBy(key).orderBy("_slice")
    boundary_keys = broadcast(slices.table(df.sparkSession).select("_key"))
    slice_prefixes = (
        sliced.join(boundary_keys, "_key", "semi")
        .groupBy(key, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn, _ in aggs))
        .select(
            key,
            "_slice",
            *(
                agg_fn(name).over(preceding_slices).alias(f"_{name}")
                for name, agg_fn, _ in aggs
            ),
        )
    )
    window = preceding_rows.partitionBy(key, "_slice").orderBy(*order_by)
    merged_aggs = {
        name: merge_fn(f"_{name}", agg_fn(name).over(window))
        for name, agg_fn, merge_fn in aggs
    }
    joined = sliced.join(broadcast(slice_prefixes), [key, "_slice"], "left")
    return joined.withColumns(merged_aggs).select(*df.columns).drop("_key")


def with_preceding_values(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    count: int,
    output_col: str,
) -> DataFrame:
    """Add an array of the ``value_col`` values from up to ``count`` preceding rows of the same key.

    Rows are numbered and split into overlapping blocks, each with a copy of the rows just before
    it, so no window spans a whole key. Pass a materialized table.
    """
    block_size = _BLOCK_IN_COUNTS * count
    current_block, last_block = (
        expr(f"(_no + {offset}) DIV {block_size}") for offset in (0, count)
    )
    preceding_rows = (
        Window.partitionBy(key, "_block").orderBy("_no").rowsBetween(-count, -1)
    )
    return (
        with_row_number(df, [key, *order_by], "_no")
        .withColumn("_block", explode(sequence(current_block, last_block)))
        .withColumn(output_col, collect_list(value_col).over(preceding_rows))
        .where(col("_block") == current_block)
        .select(*df.columns, output_col)
    )


def with_unique_ids(df: DataFrame, output_col: str, lowest: int) -> DataFrame:
    """Assign unique ids starting at ``lowest`` to rows about to be written, without a shuffle.

    Ids are interleaved across partitions, so their range is close to the row count. Spark's own ids
    skip billions per partition, which would exhaust a bigint after a few thousand large tables.
    """
    num_partitions = max(
        len(df.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    index_in_partition = monotonically_increasing_id() % (1 << 33)
    ids = index_in_partition * num_partitions + spark_partition_id() + lowest
    return df.coalesce(num_partitions).withColumn(output_col, ids)


def asof_join_forward(
    left: DataFrame, right: DataFrame, time_col: str, row_id: str
) -> DataFrame:
    """As-of join each left row to the earliest right row at or after it; the lowest id breaks ties.

    Both inputs have the columns ``time_col`` and ``row_id``. The result has those of the left row
    plus ``next``, a struct with those of the right row, or null if there is no match.
    """
    timeline = materialize(
        union_by_name(
            df.select(time_col, row_id, lit(is_right).alias("_is_mark"))
            for df, is_right in ((left, False), (right, True))
        )
    )
    order_by = [time_col, "_is_mark", row_id]
    sliced = Slices.of(timeline, order_by).assign(timeline, "_slice")
    sliced = sliced.withColumn("_mark", when(col("_is_mark"), struct(time_col, row_id)))
    following_slices = Window.orderBy(desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_slice_matches = (
        sliced.groupBy("_slice")
        .agg(F.min("_mark").alias("_mark"))
        .select("_slice", F.min("_mark").over(following_slices).alias("_beyond"))
    )
    following_rows = (
        Window.partitionBy("_slice")
        .orderBy(*map(desc, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.withColumn(
            "_within", last("_mark", ignorenulls=True).over(following_rows)
        )
        .where(~col("_is_mark"))
        .join(broadcast(cross_slice_matches), "_slice")
        .select(time_col, row_id, coalesce("_within", "_beyond").alias("next"))
    )


def top(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``count`` rows with a 1-based rank in ``place``, without a full sort."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def get_last_rows(df: DataFrame, count: int, sequence_col: str) -> DataFrame:
    """Return the ``count`` rows with the highest ``sequence_col``, which must be unique.

    Only that column is scanned in full. The resulting threshold is pushed down to the Parquet
    reader, which skips the wide columns of all older row groups.
    """
    sort_order = desc(sequence_col)
    threshold = (
        df.select(sequence_col)
        .orderBy(sort_order)
        .limit(count)
        .agg(F.min(sequence_col))
    )
    return (
        df.where(col(sequence_col) >= threshold.scalar())
        .orderBy(sort_order)
        .limit(count)
    )


def _with_prefix_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    agg_fn: Callable[[Column | str], Column],
    value: Column,
) -> DataFrame:
    """Aggregate ``value`` over all preceding rows into two partial results, each null if empty:
    ``_in_earlier_slices`` and ``_earlier_in_slice``."""
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    sliced = Slices.of(df, order_by).assign(df, "_slice")
    cross_slice_agg = agg_fn("_whole").over(preceding_rows.orderBy("_slice"))
    slice_prefixes = (
        sliced.groupBy("_slice")
        .agg(agg_fn(value).alias("_whole"))
        .select("_slice", cross_slice_agg.alias("_in_earlier_slices"))
    )
    local_agg = agg_fn(value).over(
        preceding_rows.partitionBy("_slice").orderBy(*order_by)
    )
    return sliced.withColumn("_earlier_in_slice", local_agg).join(
        broadcast(slice_prefixes), "_slice"
    )
