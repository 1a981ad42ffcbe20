"""Skew-tolerant run-length encoding of each key's ordered rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from iocflow.functions.numbers import null_to_zero
from iocflow.operators.ordering import Slices
from iocflow.sources.scratch import materialize


def find_streaks(
    df: DataFrame, keys: Sequence[str], time_col: str, row_id: str, value_col: str
) -> DataFrame:
    """Return one row per run of equal ``value_col`` values within a key, ordered by time and id.

    The result has the keys, ``value_col``, ``streak_no`` (1-based within the key), ``length`` in
    rows, ``started``, ``ended`` (the next streak's start, null for the last) and ``previous``
    (the previous streak's value, null for the first). Keys and values must not be null.

    Streaks are computed within range-partitioned slices, so a hot key is spread over many tasks.
    Only keys that span a slice boundary need merging, and there is at most one per boundary. This
    bounds the size of both broadcast tables.
    """
    # Keys may be kilobytes long, so slice boundaries store their hashes instead.
    key_hash = xxhash64(*keys).alias("key_hash")
    df = df.select(*keys, time_col, row_id, value_col, key_hash)
    slices = Slices.of(df, ["key_hash", time_col, row_id])
    boundary_keys = broadcast(slices.table(df.sparkSession).select("key_hash"))
    partial_streaks = materialize(
        _find_partial_streaks(
            slices.assign(df, "slice"), keys, time_col, row_id, value_col
        )
    )
    boundaries = _get_slice_boundaries(
        partial_streaks.select("*", key_hash).join(boundary_keys, "key_hash", "semi"),
        keys,
        value_col,
    )
    is_head = col("piece_no") == 1
    is_tail = col("ended").isNull()
    return (
        partial_streaks.join(broadcast(boundaries), [*keys, "slice"], "left")
        .where(~(is_head & col(value_col).eqNullSafe(col("value_before"))))
        .select(
            *keys,
            value_col,
            (col("piece_no") + null_to_zero("streak_offset")).alias("streak_no"),
            (col("length") + null_to_zero(when(is_tail, col("overhang")))).alias(
                "length"
            ),
            "started",
            coalesce("ended", "next_start").alias("ended"),
            coalesce("previous", "value_before").alias("previous"),
        )
    )


def _find_partial_streaks(
    sliced: DataFrame, keys: Sequence[str], time_col: str, row_id: str, value_col: str
) -> DataFrame:
    """Find each key's streaks within each slice, ignoring all other slices."""
    window = Window.partitionBy(*keys, "slice").orderBy(time_col, row_id)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    streak_starts = sliced.withColumns(
        {
            "previous": lag(value_col).over(window),
            "row_no": row_number().over(window),
            "rows": count("*").over(unbounded_window),
        }
    ).where(~col(value_col).eqNullSafe(col("previous")))
    next_row_no = coalesce(lead("row_no").over(window), col("rows") + 1)
    return streak_starts.select(
        *keys,
        "slice",
        value_col,
        "previous",
        row_number().over(window).alias("piece_no"),
        (next_row_no - col("row_no")).alias("length"),
        col(time_col).alias("started"),
        lead(time_col).over(window).alias("ended"),
    )


def _get_slice_boundaries(
    partial_streaks: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the state needed to merge streaks across slices: at most two rows per boundary.

    ``value_before`` is the previous slice's last value; a first partial streak with that value is a
    continuation. ``streak_offset`` converts ``piece_no`` to ``streak_no``. The slice's last streak
    continues for ``overhang`` more rows, until ``next_start``.
    """
    slice_summary = partial_streaks.groupBy(*keys, "slice").agg(
        min_by(struct(value_col, "length", "started", "ended"), "piece_no").alias(
            "head"
        ),
        max_by(value_col, "piece_no").alias("last_value"),
        count("*").alias("pieces"),
        F.sum("length").alias("rows"),
    )
    key_window = Window.partitionBy(*keys)
    running_window = key_window.orderBy("slice")
    following_slices = key_window.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    head = col("head")
    cumulative_rows = col("rows_through")
    is_continuation = head[value_col].eqNullSafe(col("value_before"))
    cumulative_streaks = F.sum(col("pieces") - is_continuation.cast("int")).over(
        running_window
    )
    first_start = when(is_continuation, head["ended"]).otherwise(head["started"])
    start_offset = (
        cumulative_rows - col("rows") + head["length"] * is_continuation.cast("int")
    )
    first_streak = when(
        first_start.isNotNull(),
        struct(start_offset.alias("rows_before"), first_start.alias("started")),
    )
    return (
        slice_summary.withColumns(
            {
                "value_before": lag("last_value").over(running_window),
                "rows_through": F.sum("rows").over(running_window),
                "key_rows": F.sum("rows").over(key_window),
            }
        )
        .withColumn("next_streak", F.min(first_streak).over(following_slices))
        .select(
            *keys,
            "slice",
            "value_before",
            (cumulative_streaks - col("pieces")).alias("streak_offset"),
            (coalesce("next_streak.rows_before", "key_rows") - cumulative_rows).alias(
                "overhang"
            ),
            col("next_streak.started").alias("next_start"),
        )
    )
