"""Byte-level BPE: encode text to token ids and offsets, and decode ids to bytes and text.

The ``tokenizers`` library merges characters, so each byte is mapped to one printable character.
Decoding inverts that mapping. A token may end in the middle of a UTF-8 character, so the bytes of
all tokens in a row are concatenated before they are decoded as text.
"""

import base64
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from iocflow.llm.batches import (
    SLICE_BYTES,
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    slice_by_size,
    split_batches,
)
from iocflow.llm.columns import to_valid_utf8
from iocflow.llm.shipping import Batches, map_batches
from iocflow.llm.tokenizing import SPACE_KEEPING_PATTERN, Encoder, bytes_to_unicode

_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def build_tokenizer_json(
    ranks: dict[bytes, int], pattern: str = SPACE_KEEPING_PATTERN
) -> str:
    """Build the ``tokenizers`` JSON for a BPE tokenizer that merges the lowest-ranked adjacent
    pair first, within each match of ``pattern``. A token's id is its rank.
    """
    byte_to_char = bytes_to_unicode()
    token_strings = {
        token: token.decode("latin-1").translate(byte_to_char) for token in ranks
    }
    merges = [
        (token_strings[token[:split]], token_strings[token[split:]])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    vocabulary = {token_strings[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


class ByteBpe:
    """A byte-level BPE tokenizer built from JSON. Neither encoding nor decoding shuffles."""

    def __init__(self, spark: SparkSession, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if config.get("normalizer") or config["model"].get("end_of_word_suffix"):
            raise ValueError(
                "this tokenizer changes texts, so its ids don't decode to them"
            )
        char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        vocabulary = config["model"]["vocab"]
        # The extra entry is the fallback for out-of-vocabulary ids.
        tokens = [_REPLACEMENT_CHAR_BYTES] * (max(vocabulary.values()) + 2)
        for token_string, token_id in vocabulary.items():
            tokens[token_id] = token_string.translate(char_to_byte).encode("latin-1")
        self._encoder = Encoder(spark, tokenizer_json)
        self._tokens = spark.sparkContext.broadcast(pa.array(tokens, pa.large_binary()))

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | Path, pattern: str = SPACE_KEEPING_PATTERN
    ) -> "ByteBpe":
        """Load a ``tokenizers`` ``.json`` file, or a file with a Base64 token and rank per line."""
        content = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix == ".json":
            return cls(spark, content)
        lines = (line.split() for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(spark, build_tokenizer_json(ranks, pattern))

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Tokenize each row into ``doc_id``, token ``ids``, and ``starts`` and ``ends`` offsets.

        Offsets are in code points and end-exclusive; tokens that share a character each cover it.
        Null or empty text yields no ids. With ``round_trip``, the same task also decodes the ids
        into the binary column ``decoded``.
        """

        def encode_partition(batches: Batches) -> Batches:
            for batch in split_batches(batches, 2 * SLICE_BYTES):
                ids, row_offsets = self._encoder(batch["text"])
                data, token_offsets = self._spell(ids)
                starts, ends = _compute_character_offsets(
                    data, token_offsets, row_offsets
                )
                columns = {"doc_id": batch["doc_id"]}
                for name, values in (("ids", ids), ("starts", starts), ("ends", ends)):
                    columns[name] = list_array(values, row_offsets)
                if round_trip:
                    columns["decoded"] = binary_array(data, token_offsets[row_offsets])
                yield pa.record_batch(columns)

        schema = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"
        texts = docs.select(col("doc_id").cast("bigint"), to_valid_utf8().alias("text"))
        return map_batches(
            texts, encode_partition, schema + ", decoded binary" * round_trip
        )

    def decode(self, tokens: DataFrame) -> DataFrame:
        """Decode rows of ``doc_id`` and ``ids`` into ``doc_id``, ``decoded`` bytes and ``text``.

        Null arrays are treated as empty. A null or unknown id decodes to U+FFFD. If an array was
        truncated mid-character, ``decoded`` keeps the partial bytes and ``text`` shows U+FFFD.
        """

        def decode_partition(batches: Batches) -> Batches:
            for batch in batches:
                counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
                for chunk in slice_by_size(counts, SLICE_BYTES):
                    ids = batch["ids"][chunk].flatten().fill_null(-1).to_numpy()
                    data, token_offsets = self._spell(ids)
                    decoded = binary_array(
                        data, token_offsets[sizes_to_offsets(counts[chunk])]
                    )
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][chunk], "decoded": decoded}
                    )

        token_ids = tokens.select(col("doc_id").cast("bigint"), "ids")
        decoded = map_batches(
            token_ids, decode_partition, "doc_id bigint, decoded binary"
        )
        return decoded.withColumn("text", to_valid_utf8("decoded"))

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the tokens and each token's offset into them."""
        tokens = self._tokens.value
        unk_id = len(tokens) - 1
        return flatten_bytes(
            tokens.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )


def _compute_character_offsets(
    data: np.ndarray, token_offsets: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end character offsets of each token within its text."""
    is_char_start = data & 0xC0 != 0x80
    char_counts = np.zeros(len(data) + 1, np.int32)
    np.cumsum(is_char_start, out=char_counts[1:])
    char_offsets = char_counts[token_offsets]
    row_starts = np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
    starts_mid_char = ~is_char_start[token_offsets[:-1]]
    return (
        char_offsets[:-1] - starts_mid_char - row_starts,
        char_offsets[1:] - row_starts,
    )
