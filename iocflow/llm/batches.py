"""Helpers for processing Arrow batches with NumPy in slices, to bound memory usage."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from iocflow.llm.columns import to_valid_utf8
from iocflow.llm.shipping import Batches, map_values

SLICE_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices that exceed ``limit`` by less than the size of their first item."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return [
        slice(*endpoints)
        for endpoints in pairwise([0, *split_points.tolist(), len(sizes)])
        if len(sizes)
    ]


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split a string array into slices of about ``limit`` bytes, keeping each string intact."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 16, limit)


def split_batches(batches: Batches, limit: int = SLICE_BYTES) -> Batches:
    """Split record batches so that each holds about ``limit`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], limit):
            yield batch[row_slice]


def map_text(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column one slice at a time. ``func`` never receives null values."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_texts(texts, limit)]
        )

    return map_values(to_valid_utf8(text), apply_in_slices, result_type)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``, split at the element offsets in ``bounds``."""
    offsets = pa.py_buffer((bounds * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array from ``values``, split at the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def expand_ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and in-row position for a ragged array of these row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return row_indices, np.arange(len(row_indices)) - np.repeat(
        sizes_to_offsets(sizes)[:-1], sizes
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)
