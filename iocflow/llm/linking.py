"""Cluster buckets of similar rows into duplicate groups without materializing candidate pairs.

Each bucket is split into bands of bounded size, and each pair of bands forms one *tile*. This
spreads the all-pairs comparison of an arbitrarily large bucket across many tasks. Each tile emits
only a spanning forest of its edges.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from iocflow.llm.batches import find_run_starts
from iocflow.llm.shipping import Batches, map_batches
from iocflow.operators.graph import component_roots
from iocflow.operators.skew import counted_join
from iocflow.sources.scratch import materialize

_TILE_KEY_COLUMNS = ("bucket", "low_band", "high_band")


class Tiles(NamedTuple):
    """A batch of complete tiles, stored consecutively in ``rows``.

    For tile ``i``, compare ``rows[starts[i]:middles[i]]`` with ``rows[middles[i]:ends[i]]``. If the
    second range is empty, compare the rows of the first range with each other.
    """

    rows: pa.RecordBatch
    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets from distinct (``bucket``, ``node``) rows and add ``size``."""
    bucket_sizes_df = (
        members.groupBy("bucket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    return counted_join(members, materialize(bucket_sizes_df), "bucket")


def map_tiles(
    members: DataFrame, compare: Callable[[Tiles], Batches], schema: str, band_rows: int
) -> DataFrame:
    """Apply ``compare`` to tiles that cover every pair within each bucket exactly once.

    ``members`` is the output of ``drop_singleton_buckets``.
    """
    num_bands = ceil(col("size") / band_rows)
    tiled_df = (
        members.withColumn("band", pmod(xxhash64("node"), num_bands))
        .withColumn("other", explode(sequence(lit(0), num_bands - 1)))
        .withColumn("low_band", least("band", "other"))
        .withColumn("high_band", greatest("band", "other"))
        .drop("other", "size")
    )

    def compare_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            yield from compare(_build_tiles(batch))

    sorted_df = tiled_df.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "band"
    )
    return map_batches(sorted_df, compare_partition, schema)


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's component ``root`` and ``component_id`` (the component's lowest ``first_id``).

    ``nodes`` holds materialized ``node`` and ``first_id`` rows; ``edges`` has ``node`` and ``other``.
    """
    roots_df = component_roots(edges, "node", "other")
    linked_df = materialize(nodes.select("node", "first_id").join(roots_df, "node"))
    components_df = linked_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("size")
    )
    labeled_df = counted_join(linked_df, materialize(components_df), "root")
    return nodes.join(
        labeled_df.select("node", "root", "component_id"), "node", "left"
    ).withColumns(
        {
            "root": coalesce("root", "node"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_starts(*(batch[name].to_numpy() for name in _TILE_KEY_COLUMNS))


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()[0]
        )
        last_tile_start = int(_find_tile_starts(combined)[-1])
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _build_tiles(batch: pa.RecordBatch) -> Tiles:
    band, low_band, high_band = (
        batch[name].to_numpy() for name in ("band", "low_band", "high_band")
    )
    starts = _find_tile_starts(batch)
    middles = starts + np.add.reduceat(band == low_band, starts, dtype=np.int64)
    ends = np.append(starts[1:], len(batch))
    has_pairs = (low_band == high_band)[starts] | (
        (starts < middles) & (middles < ends)
    )
    return Tiles(batch, starts[has_pairs], middles[has_pairs], ends[has_pairs])
