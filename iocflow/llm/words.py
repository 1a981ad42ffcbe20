"""Vectorized tokenization and hashing of text batches, without a Python object per token."""

import sys
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np
import pandas as pd

from iocflow.llm.batches import sizes_to_offsets, find_run_starts

# The golden ratio constant and a SplitMix64 multiplier. Both are odd, so invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_NUM_CACHED_POWERS = 1 << 19


class SpanHasher:
    """Computes a 64-bit polynomial hash of any span of a numeric sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(
            _get_powers(_HASH_BASE, len(values) + 1)[1:], values, out=self._sums[1:]
        )
        np.cumsum(self._sums, out=self._sums)
        self._shifts = _get_powers(pow(_HASH_BASE, -1, 1 << 64), len(values) + 1)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        hashes ^= hashes >> 31
        hashes *= _MIX_MULTIPLIER
        return hashes ^ (hashes >> 29)

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``length`` values."""
        return self(slice(None, -length), slice(length, None))


class TokenizedTexts:
    """Lowercased tokens of a batch of texts. A token is a run of characters of one nonzero class.

    ``char_classes`` maps each code point to its class. The texts are concatenated into one buffer
    with a space around each; ``starts``, ``ends`` and the texts' ``origins`` are code point offsets
    into that buffer. Text ``i`` has the tokens from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[str], char_classes: np.ndarray):
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        class_ids = char_classes.take(code_points)
        run_starts = find_run_starts(class_ids)
        is_token = class_ids[run_starts[:-1]] != 0
        self.starts = run_starts[:-1][is_token]
        self.ends = run_starts[1:][is_token]
        self.classes = class_ids[self.starts]
        self.origins = (
            sizes_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        self._points = _build_lowercase_table().take(code_points)
        np.putmask(self._points, class_ids == 0, ord(" "))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hash_characters(self) -> SpanHasher:
        """A span hasher over the buffer, in which all non-token characters are spaces."""
        return SpanHasher(self._points)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each token."""
        return self.hash_characters(self.starts, self.ends)

    def followed_by(self, count: int) -> np.ndarray:
        """Return the indices of tokens followed by at least ``count`` more in the same text."""
        text_ids = self.owners
        return np.flatnonzero(
            text_ids[: max(len(text_ids) - count, 0)] == text_ids[count:]
        )

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        """Decode the given spans of the buffer to strings."""
        decoded = self._points.tobytes().decode("utf-32-le")
        return [
            decoded[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize hashes, returning each element's code and one representative index per code."""
    codes, uniques = pd.factorize(hashes)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(hashes))
    return codes, indices


@cache
def letters() -> np.ndarray:
    """Return a character class table in which a token is a run of letters."""
    return np.char.isalpha(_characters()).view(np.uint8)


@cache
def letters_and_digits() -> np.ndarray:
    """Return a character class table in which a token is a run of letters and digits."""
    return np.char.isalnum(_characters()).view(np.uint8)


@cache
def all_but_space() -> np.ndarray:
    """Return a character class table in which tokens are delimited by whitespace."""
    return (~np.char.isspace(_characters())).view(np.uint8)


def _get_powers(base: int, count: int) -> np.ndarray:
    return (
        _get_cached_powers(base)[:count]
        if count <= _NUM_CACHED_POWERS
        else _compute_powers(base, count)
    )


@cache
def _get_cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, _NUM_CACHED_POWERS)


def _compute_powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)


def _characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def _build_lowercase_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(np.char.istitle(_characters()))
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return code_points
