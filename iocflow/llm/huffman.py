"""A canonical, length-limited Huffman code over token ids, encoded and decoded with NumPy."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from iocflow.llm.batches import sizes_to_offsets, find_run_starts

# A codeword must fit in a 32-bit window that starts up to seven bits before it.
MAX_CODE_LENGTH = 24


@dataclass(frozen=True)
class HuffmanCode:
    """A Huffman code where id ``i`` takes ``lengths[i]`` bits, or has no codeword if that is 0.

    The code is canonical: codewords are assigned by length and then id, so the lengths define it.
    """

    lengths: np.ndarray

    @classmethod
    def for_counts(cls, counts: np.ndarray, max_bits: int) -> "HuffmanCode":
        """Build the optimal code for the given id counts, with codewords of at most ``max_bits``.

        Uses package-merge (Larmore and Hirschberg, 1990): each level merges the ids with packages
        (pairs) from the level below, and an id gets one bit for each level where it is selected.
        """
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
            raise ValueError(
                f"{len(used_ids)} ids can't be coded with a limit of {max_bits} bits"
            )
        ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
        levels, packages = [], counts[:0]
        for _ in range(max_bits):
            weights = np.concatenate([counts[ids_by_count], packages])
            order = np.argsort(weights, kind="stable")
            levels.append(order < len(used_ids))
            packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

        lengths = np.zeros(len(counts), np.uint8)
        num_selected = max(2 * len(used_ids) - 2, len(used_ids))
        for is_leaf in reversed(levels):
            num_leaves = np.count_nonzero(is_leaf[:num_selected])
            lengths[ids_by_count[:num_leaves]] += 1
            num_selected = 2 * (num_selected - num_leaves)
        return cls(lengths)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids. Return the bitstream (most significant bit first) and
        the checkpoints: the bit offset of each block of ``block_size`` ids.
        """
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code word")
        bounds = sizes_to_offsets(lengths)
        offsets = bounds[:-1]
        # Shift each codeword into a 64-bit window aligned to the 32-bit cell where it starts.
        shifted = self._words.take(ids) >> (offsets & 31).view(np.uint64)
        cells = np.bitwise_or.reduceat(shifted, find_run_starts(offsets >> 5))
        stream = np.zeros(len(cells) + 1, np.uint32)
        stream[:-1] = cells >> 32
        stream[1:] |= cells.astype(np.uint32)
        return (
            stream.astype(">u4").tobytes()[: (bounds[-1] + 7) // 8],
            offsets[::block_size],
        )

    def decode(
        self, bits: bytes, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of ``block_size`` ids per checkpoint; ids past the end are padding.

        Blocks are independent, so they are decoded in lockstep, with one table lookup per id.
        """
        table_ids, table_lengths = self._table
        unused_bits = 32 - int(self.lengths.max())
        windows = np.ndarray(len(bits), ">u4", bits + bytes(3), strides=1).astype(
            np.int64
        )
        offsets = checkpoints.astype(np.int64)
        ids = np.empty((block_size, len(offsets)), np.int32)
        for row in ids:
            window = windows.take(offsets >> 3, mode="clip") << (offsets & 7)
            table_idx = (window & 0xFFFFFFFF) >> unused_bits
            row[:] = table_ids.take(table_idx)
            offsets += table_lengths.take(table_idx)
        return ids.T

    @cached_property
    def _in_code_order(self) -> np.ndarray:
        used_ids = np.flatnonzero(self.lengths)
        return used_ids[np.argsort(self.lengths[used_ids], kind="stable")]

    @cached_property
    def _words(self) -> np.ndarray:
        """The codeword for each id, left-aligned in 64 bits."""
        increments = np.uint64(1) << (64 - self.lengths[self._in_code_order]).astype(
            np.uint64
        )
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._in_code_order] = np.cumsum(increments) - increments
        return codewords

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup table from each maximum-length bit pattern to its first id and codeword length."""
        padding_bits = self.lengths.max() - self.lengths[self._in_code_order].astype(
            np.int64
        )
        ids = np.repeat(self._in_code_order.astype(np.int32), 1 << padding_bits)
        return ids, self.lengths[ids]
