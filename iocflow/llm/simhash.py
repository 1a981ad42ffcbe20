"""Near-duplicate document detection using SimHash and bit-sliced Hamming distance.

Identical fingerprints are deduplicated first. Two fingerprints within the Hamming radius match on
at least two of ``radius + 2`` bit fields, so bucketing by every pair of fields misses no matches.
Within a bucket, each fingerprint is compared with 64 others at a time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from iocflow.llm.batches import map_text, slice_by_size, expand_ragged_indices
from iocflow.llm.columns import temp_column_name, text_digest
from iocflow.llm.linking import (
    Tiles,
    find_component_roots,
    map_tiles,
    drop_singleton_buckets,
    with_connected_components,
)
from iocflow.operators.skew import counted_join
from iocflow.sources.scratch import materialize

_BITS = _LANES = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_BLOCK_BATCH_SIZE = 1 << 14
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the SimHash of a text as a signed 64-bit integer, or 0 if the text has no words.

    A bit is 1 if it is set in more than half of the XXH64 hashes of the text's shingles. Text is
    ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(raw, shingle_words)
            for raw in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return map_text(text, fingerprint_batch, "bigint")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, band_rows: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    minimum ``doc_id`` in the connected component.

    Null and empty texts have fingerprint 0 and are matched like any other text. Rows with a null id
    are matched too, but ``component_id`` is null only if every id in the component is null.
    Duplicate rows are preserved. ``band_rows`` limits the work per task without affecting results.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    components_df = _cluster_fingerprints(fingerprints_df, radius, band_rows)
    return counted_join(fingerprints_df, materialize(components_df), "node").select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, band_rows: int = 2048
) -> DataFrame:
    """Keep only the row with the lowest id in each ``find_near_duplicates`` component.

    A row with a null id is kept only if every id in its component is null. Duplicate rows are
    kept at most once.
    """
    row_key = struct(
        col("doc_id").isNull().alias("is_nameless"),
        "doc_id",
        text_digest().alias("digest"),
    )
    fingerprints_df = docs.select(
        row_key.alias("doc_id"), fingerprint("text", shingle_words).alias("node")
    )
    components_df = _cluster_fingerprints(fingerprints_df, radius, band_rows)
    # A plain string key lets the deduplication and the join share one shuffle of the texts.
    join_key = temp_column_name()
    retained_keys_df = components_df.where(col("node") == col("root")).select(
        to_json("component_id").alias(join_key)
    )
    deduplicated_df = docs.withColumn(join_key, to_json(row_key)).dropDuplicates(
        [join_key]
    )
    return deduplicated_df.join(retained_keys_df, join_key, "semi").drop(join_key)


def find_pairs_within_radius(
    fingerprints: np.ndarray,
    query_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of fingerprints that differ in at most ``radius`` bits.

    The fingerprint at ``query_indices[i]`` is compared with ``fingerprints[starts[i]:ends[i]]``.
    """
    planes = _to_bit_planes(fingerprints)
    block_counts = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for chunk in slice_by_size(block_counts, _BLOCK_BATCH_SIZE):
        parent_idx, block_offset = expand_ragged_indices(block_counts[chunk])
        query_idx, start, end = (
            query_indices[chunk][parent_idx],
            starts[chunk][parent_idx],
            ends[chunk][parent_idx],
        )
        block = start // _LANES + block_offset
        low, high = (
            np.clip(bound - block * _LANES, 0, _LANES) for bound in (start, end)
        )
        lane_masks = _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]
        match_idx, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[query_idx], block, lane_masks, radius
        )
        row, lane = np.nonzero(_unpack_bits(lane_masks))
        yield query_idx[match_idx[row]], block[match_idx[row]] * _LANES + lane


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += _unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def _cluster_fingerprints(
    fingerprints_df: DataFrame, radius: int, band_rows: int
) -> DataFrame:
    """Return each distinct fingerprint (``node``) with its row count (``size``) and component."""
    if not 0 <= radius <= _BITS - 2:
        raise ValueError(f"the radius must be from 0 to {_BITS - 2}")
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("size")
        )
    )
    field_bounds = [_BITS * field // (radius + 2) for field in range(radius + 3)]
    fields = [
        shiftrightunsigned("node", low).bitwiseAND((1 << high - low) - 1)
        for low, high in pairwise(field_bounds)
    ]
    bucket_keys = [
        xxhash64(lit(pair_idx), *pair)
        for pair_idx, pair in enumerate(combinations(fields, 2))
    ]
    candidates_df = drop_singleton_buckets(
        nodes_df.select("node", explode(array(*bucket_keys)).alias("bucket"))
    )
    edges_df = map_tiles(
        candidates_df,
        partial(_build_spanning_forest, radius),
        "node bigint, other bigint",
        band_rows,
    )
    return with_connected_components(nodes_df, edges_df)


def _build_spanning_forest(radius: int, tiles: Tiles) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest over the matching pairs within the tiles."""
    fingerprints = tiles.rows["node"].to_numpy()
    tile_idx, row_offset = expand_ragged_indices(tiles.middles - tiles.starts)
    query_indices = tiles.starts[tile_idx] + row_offset
    middles = tiles.middles[tile_idx]
    ends = tiles.ends[tile_idx]
    starts = np.where(middles < ends, middles, query_indices + 1)

    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for src, dst in find_pairs_within_radius(
        fingerprints.view(np.uint64), query_indices, starts, ends, radius
    ):
        roots = find_component_roots(
            len(nodes), roots[node_indices[src]], roots[node_indices[dst]]
        )[roots]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots][is_non_root]}
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, _BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Lane ``l`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + l``.
    """
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the lanes of its block selected by ``lane_masks``.

    Return the indices of the comparisons with a match within the radius, and their matching lanes
    as bitmasks.

    The 64 Hamming distances of a comparison are held in a vertical counter, one word per binary
    digit. The counter is initialized to overflow at distance ``radius + 1``, and a block is pruned
    once all of its lanes have overflowed.
    """
    num_digits = max(radius.bit_length(), 1)
    initial_count = (1 << num_digits) - 1 - radius
    counter = np.zeros((num_digits, len(lane_masks)), np.uint64)
    counter[[digit for digit in range(num_digits) if initial_count >> digit & 1]] = (
        _LOW_LANE_MASKS[-1]
    )
    active_idx = np.arange(len(lane_masks))
    for bit in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[b, blocks[active_idx]] ^ -(queries[active_idx] >> b & 1)
            for b in (bit, bit + 1)
        )
        # Use a carry-save adder to add two difference planes to the lowest digit in one step.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for digit in counter[1:]:
            digit ^= carry
            carry &= ~digit
        lane_masks = lane_masks & ~carry
        nonzero_idx = np.flatnonzero(lane_masks)
        if len(nonzero_idx) < len(lane_masks):
            active_idx, lane_masks, counter = (
                active_idx[nonzero_idx],
                lane_masks[nonzero_idx],
                counter[:, nonzero_idx],
            )
        if not len(active_idx):
            break
    return active_idx, lane_masks
