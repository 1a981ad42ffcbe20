"""Filter out hashes that occur only once in a corpus before they are shuffled as rows.

Most k-mers are unique. Four bytes of each hash are packed and sent to the task that owns its
*range* (hash partition), which sets a bit for every repeated hash. The bits form a Bloom filter of
bounded size. It passes all repeated hashes and some false positives, so an exact check must follow.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from iocflow.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    find_run_starts,
    struct_array,
)
from iocflow.llm.shipping import Batches, map_batches
from iocflow.settings import BROADCAST_THRESHOLD_BYTES
from iocflow.sources.files import StoragePath
from iocflow.sources.scratch import materialize

# Occurrence roles: a known duplicate of one that is already counted (REPEATS), a match candidate
# (OFFERS), or a candidate that also probes for matches (SEEKS).
REPEATS, OFFERS, SEEKS = np.arange(3, dtype=np.uint8)

# Batches of unsigned 64-bit hashes and the role of each occurrence.
HashBatches = Iterator[tuple[np.ndarray, np.ndarray]]

_HASH_BATCH_SIZE = 1 << 20
_HASH_BLOCK_SCHEMA = "range bigint, once binary, counted binary"
_RANGE_SCHEMA = "range bigint, bits binary, count bigint, large array<struct<bucket bigint, size bigint>>"


@dataclass(frozen=True)
class HashFilter:
    """Broadcast Bloom filter with one row of ``bits`` per hash range."""

    bits: Broadcast

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return True for hashes with a ``SEEKS`` occurrence and another ``OFFERS`` or ``SEEKS``
        occurrence. False positives are possible.
        """
        bits = self.bits.value
        bit_indices = (hashes.astype(np.uint32) >> 2).astype(np.int64) * (
            8 * bits.shape[1]
        ) >> 30
        row_offsets = _get_range_ids(hashes, len(bits)).view(np.int64) * bits.shape[1]
        return (
            bits.take(row_offsets + (bit_indices >> 3))
            >> (bit_indices.astype(np.uint8) & 7)
            & 1
            == 1
        )

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket ID under which the occurrences of each hash were counted."""
        return _get_bucket_ids(hashes, len(self.bits.value)).view(np.int64)


class RepeatedHashes(NamedTuple):
    """The filter for repeated hashes (``sieve``), their total occurrence ``count``, and a DataFrame
    with the ``bucket`` ID and ``size`` of each ``large`` bucket.
    """

    sieve: HashFilter
    count: int
    large: DataFrame


def find_repeated_hashes(
    df: DataFrame,
    extract_hashes: Callable[[Batches], HashBatches],
    estimated_count: int,
    scratch_dir: StoragePath,
    large_bucket_threshold: int = _HASH_BATCH_SIZE,
) -> RepeatedHashes:
    """Find the repeated hashes in ``df``, which holds about ``estimated_count`` hashes in total.

    The result is valid as long as ``scratch_dir`` exists.
    """
    spark = df.sparkSession
    num_ranges = estimated_count // _HASH_BATCH_SIZE + 1
    bytes_per_range = max(
        min(estimated_count // 8, BROADCAST_THRESHOLD_BYTES.of(spark)) // num_ranges, 1
    )

    def build_range_filter(blocks: pa.Table) -> pa.Table:
        codes, sizes = _count_matched_codes(blocks)
        is_set = np.zeros(8 * bytes_per_range, bool)
        is_set[codes * len(is_set) >> 30] = True
        range_id = blocks["range"][0].as_py()
        is_large = sizes >= large_bucket_threshold
        large_buckets = struct_array(
            bucket=range_id << 30 | codes[is_large], size=sizes[is_large]
        )
        return pa.table(
            {
                "range": [range_id],
                "bits": [np.packbits(is_set, bitorder="little").tobytes()],
                "count": [sizes.sum()],
                "large": list_array(large_buckets, np.array([0, len(large_buckets)])),
            }
        )

    blocks_df = map_batches(
        df,
        lambda batches: _partition_hashes(extract_hashes(batches), num_ranges),
        _HASH_BLOCK_SCHEMA,
    )
    ranges_df = materialize(
        blocks_df.groupBy("range").applyInArrow(build_range_filter, _RANGE_SCHEMA),
        scratch_dir,
    )
    bits = np.zeros((num_ranges, bytes_per_range), np.uint8)
    total = 0
    for range_id, range_bits, occurrences in ranges_df.drop("large").collect():
        bits[range_id] = np.frombuffer(range_bits, np.uint8)
        total += occurrences
    hash_filter = HashFilter(spark.sparkContext.broadcast(bits))
    return RepeatedHashes(hash_filter, total, ranges_df.select(inline("large")))


def _get_range_ids(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    return (hashes >> 32) % num_ranges


def _get_bucket_ids(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    return _get_range_ids(hashes, num_ranges) << 30 | hashes.astype(np.uint32) >> 2


def _partition_hashes(hash_batches: HashBatches, num_ranges: int) -> Batches:
    """Partition hashes by ``range``, encoding each as a 30-bit code plus two bits for the role."""
    keys, count = [], 0
    for hashes, roles in hash_batches:
        keys.append(_get_bucket_ids(hashes, num_ranges) << 2 | roles)
        count += len(hashes)
        if count >= _HASH_BATCH_SIZE:
            yield _packed(np.concatenate(keys))
            keys, count = [], 0
    if count:
        yield _packed(np.concatenate(keys))


def _packed(keys: np.ndarray) -> pa.RecordBatch:
    """Pack keys into one row per range, pre-aggregating duplicates into ``counted`` to limit skew."""
    keys.sort()
    starts = find_run_starts(keys)
    keys, counts = keys[starts], np.diff(starts, append=len(keys)).view(np.uint64)
    offsets = np.append(find_run_starts(keys >> 32), len(keys))
    singletons = np.flatnonzero(counts == 1)
    duplicates = np.flatnonzero(counts > 1)
    return pa.record_batch(
        {
            "range": (keys[offsets[:-1]] >> 32).view(np.int64),
            "once": binary_array(
                keys[singletons].astype(np.uint32), np.searchsorted(singletons, offsets)
            ),
            "counted": binary_array(
                keys[duplicates] << 32 | counts[duplicates],
                np.searchsorted(duplicates, offsets),
            ),
        }
    )


def _count_matched_codes(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes in a range that have both a probe and another candidate, and their counts."""
    singletons, counted = (
        flatten_bytes(blocks[name].combine_chunks())[0] for name in ("once", "counted")
    )
    entries = np.append(
        singletons.view(np.uint32).astype(np.uint64) << 32 | 1, counted.view(np.uint64)
    )
    entries.sort()
    same_code_as_next = entries[1:] ^ entries[:-1] < 1 << 34
    has_duplicate = np.append(same_code_as_next, False) | np.append(
        False, same_code_as_next
    )
    entries = entries[has_duplicate | (entries.astype(np.uint32) > 1)]
    codes = (entries >> 34).view(np.int64)
    roles = entries >> 32 & 3
    starts = find_run_starts(codes)
    counts = entries.astype(np.uint32).astype(np.int64)
    is_matched = np.maximum.reduceat(roles, starts) == SEEKS
    is_matched &= np.add.reduceat(counts * (roles != REPEATS), starts) > 1
    return codes[starts][is_matched], np.add.reduceat(counts, starts)[is_matched]
