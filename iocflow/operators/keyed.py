"""Union DataFrames and deduplicate rows by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return each key's first row in ``order_by`` order, with optional aggregates of all its rows.

    This uses an aggregation instead of a window: partial aggregation keeps one candidate per key
    in each task before the shuffle, so a hot key costs no more than any other.
    """
    return _select_row_per_key(min_by, df, keys, order_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but return each key's last row."""
    return _select_row_per_key(max_by, df, keys, order_by, aggs)


def _select_row_per_key(
    select_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys and name not in aggs]
    selected_row = select_fn(struct(*value_cols), struct(*order_by)).alias("_chosen")
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "_chosen.*", *aggs)
    )
