"""Apply a Hugging Face ``tokenizers`` tokenizer to Arrow arrays, caching repeated segments.

The library takes about 20 microseconds per word, and words repeat throughout a corpus. Texts are
therefore split at positions where the pre-tokenizer is guaranteed to split, and each Python worker
caches the token ids of the segments it has seen. The output is identical to encoding whole texts.
"""

import hashlib
import json
import os
import re
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from iocflow.llm.batches import binary_array, flatten_bytes

# Pre-tokenizer patterns of the two public tokenizer families with known split points: one attaches
# a space to the following word, the other drops whitespace.
SPACE_KEEPING_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPACE_DROPPING_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
)

# Normalizers that never depend on context across a split point.
_LOWERCASE = {"type": "Lowercase"}
_LOCAL_NORMALIZERS = (
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# A run of UTF-8 encoded ASCII and Latin-1 letters, which both patterns treat as a single match.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]+|\xc3[^\x97\xb7])++")

_MEMO_BYTES = 56 << 20
_BYTES_PER_ENTRY = 110
_OVERFLOWS_BEFORE_RESET = 16

# This Python worker's most recently used tokenizer, keyed by the digest of its definition.
_tokenizer_cache: dict[str, "_Memo"] = {}


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def bytes_to_unicode() -> list[str]:
    """Return the byte-to-character table used by byte-level tokenizers.

    Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100 up.
    """
    replacement_chars = map(chr, range(0x100, 0x200))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte) if is_visible[byte] else next(replacement_chars)
        for byte in range(256)
    ]


class Encoder:
    """Tokenizer for Spark tasks. Its JSON definition is broadcast, so executors need no local file.

    Special tokens are not added, and any that appear in the input are encoded as ordinary text.
    Tokenizers with unknown split points fall back to encoding whole texts, which is slower.
    """

    def __init__(self, spark: SparkSession, definition: str):
        self._digest = hashlib.sha256(definition.encode()).hexdigest()
        self._definition = spark.sparkContext.broadcast(definition)
        self._family = _Family.of(json.loads(definition))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path) -> "Encoder":
        """Load an encoder from a ``tokenizers`` JSON file."""
        return cls(spark, Path(path).read_text(encoding="utf-8"))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        if self._family:
            data = self._family.simplified(data)
            is_split_point = _find_safe_split_points(data, text_offsets)
        else:
            is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        segments = binary_array(data, split_points).dictionary_encode()
        packed_ids = list(
            map(self._memo().__getitem__, segments.dictionary.to_numpy(False))
        )
        id_bytes, id_offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(segments.indices)
        )
        return (
            id_bytes.view(np.int32),
            id_offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _memo(self) -> "_Memo":
        if self._digest not in _tokenizer_cache:
            _tokenizer_cache.clear()
            _tokenizer_cache[self._digest] = _Memo(self._definition.value, self._family)
        return _tokenizer_cache[self._digest]


@dataclass(frozen=True)
class _Family:
    """Preprocessing settings of a byte-level tokenizer with known split points."""

    drops_space: bool
    lowers: bool

    @classmethod
    def of(cls, definition: dict) -> "_Family | None":
        def get_steps(component: str, sequence_key: str) -> list[dict]:
            return (
                definition[component].get(sequence_key, [definition[component]])
                if definition.get(component)
                else []
            )

        match get_steps("pre_tokenizer", "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                pattern = SPACE_KEEPING_PATTERN
            case [
                {"type": "Split", "behavior": "Removed", "invert": True} as split,
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                pattern = split["pattern"].get("Regex")
            case _:
                return None
        normalizers = get_steps("normalizer", "normalizers")
        allowed_normalizers = {
            SPACE_KEEPING_PATTERN: (),
            SPACE_DROPPING_PATTERN: _LOCAL_NORMALIZERS,
        }
        if (
            pattern not in allowed_normalizers
            or any(step not in allowed_normalizers[pattern] for step in normalizers)
            or any(not token["special"] for token in definition["added_tokens"])
        ):
            return None
        return cls(pattern == SPACE_DROPPING_PATTERN, _LOWERCASE in normalizers)

    def simplified(self, data: np.ndarray) -> np.ndarray:
        """Lowercase ASCII and Latin-1 letters if the tokenizer lowercases its input.

        This reduces the number of distinct segments without changing the token ids.
        """
        if not self.lowers:
            return data
        is_uppercase = data - np.uint8(ord("A")) < 26
        is_uppercase[1:] |= (data[:-1] == 0xC3) & (data[1:] < 0x9F) & (data[1:] != 0x97)
        return data | is_uppercase.view(np.uint8) << 5


class _Memo(dict):
    """Lazily populated cache from text segments to token ids, packed as 32-bit integers.

    Frequent segments tend to appear early, so the cache stops accepting entries once it is full.
    It resets after many rejected entries, in case the input distribution has changed.
    """

    def __init__(self, definition: str, family: _Family | None):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._characters = bytes_to_unicode()
        self._family = family
        self._bytes_offered = 0

    def __missing__(self, segment: bytes) -> bytes:
        packed_ids = array("i", self._encode(segment)).tobytes()
        self._bytes_offered += len(segment) + len(packed_ids) + _BYTES_PER_ENTRY
        if self._bytes_offered <= _MEMO_BYTES:
            self[segment] = packed_ids
        elif self._bytes_offered > _OVERFLOWS_BEFORE_RESET * _MEMO_BYTES:
            self.clear()
            self._bytes_offered = 0
        return packed_ids

    def _encode(self, segment: bytes) -> list[int]:
        if not (self._family and _PLAIN_WORD.fullmatch(segment)):
            return self._tokenizer.encode(
                segment.decode(), add_special_tokens=False
            ).ids
        # Plain words can skip normalization and splitting, which take 4x as long as merging.
        word = (segment.lstrip() if self._family.drops_space else segment).decode(
            "latin-1"
        )
        return [token.id for token in self._merge(word.translate(self._characters))]


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including the end, where both known patterns split.

    Both split between a letter and an ASCII non-letter. When whitespace is followed by more text,
    they split before the last whitespace character, and also after it unless it is a space. Only
    ASCII and Latin-1 letters are recognized. Non-ASCII whitespace has lead byte C2, E1, E2 or E3.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_control_whitespace = data - np.uint8(ord("\t")) < 5
    is_non_whitespace = np.append(
        (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) >= 3), False
    )
    is_non_whitespace[text_offsets] = False
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split_point[:-1] |= (is_control_whitespace | (data == 0x20)) & is_non_whitespace[
        1:
    ]
    is_split_point[1:] |= is_control_whitespace & is_non_whitespace[1:]
    return is_split_point
