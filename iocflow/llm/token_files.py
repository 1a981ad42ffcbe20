"""Read and write a corpus as a Huffman-coded stream of token ids, sorted by ascending ``doc_id``.

A token file directory contains:

* ``frames/shard=N/``: the Nth ``doc_id`` range, stored as *frames* of whole documents. Each frame
  holds its ``doc_ids`` and ``lengths``, the encoded ``bits``, a bit offset per block
  (``checkpoints``), and the ``offset`` of its first token within the shard. Parquet is used only as
  a container, so that Spark commits the files on any file system, even when tasks are retried.
* ``manifest.json``: the code length of each token id, the number of ids per block, and the token
  count per shard. It is written last, so its presence marks the directory as complete.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, substring

from iocflow.llm.batches import (
    SLICE_BYTES,
    binary_array,
    sizes_to_offsets,
    list_array,
    split_batches,
    struct_array,
)
from iocflow.llm.columns import to_valid_utf8
from iocflow.llm.huffman import HuffmanCode
from iocflow.llm.shipping import Batches, map_batches
from iocflow.llm.tokenizing import Encoder
from iocflow.schema import to_ddl
from iocflow.sources.files import StoragePath

_FRAME_BASE_FIELDS = {
    "shard": "int",
    "offset": "bigint",
    "doc_ids": "array<bigint>",
    "lengths": "array<bigint>",
}
FRAME_FIELDS = _FRAME_BASE_FIELDS | {"checkpoints": "array<bigint>", "bits": "binary"}
_UNENCODED_FRAME_FIELDS = _FRAME_BASE_FIELDS | {
    "counts": "array<struct<id bigint, count bigint>>",
    "ids": "binary",
}

_MANIFEST_FILE = "manifest.json"
_FRAME_TEXT_BYTES = 4 * SLICE_BYTES
# Frames are large, so limit row groups to a few rows to keep reader memory usage low.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.compression.codec.zstd.level": "1",
}


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    end_id: int,
    max_code_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new directory.

    The Huffman code requires global token counts, so token ids are first written to a hidden
    staging directory. A null or empty text produces only ``end_id``. Null document ids sort first,
    ties are broken by text, and duplicate rows are preserved.
    """
    output_dir = StoragePath(docs.sparkSession, path)
    if (output_dir / "frames").exists():
        raise FileExistsError(f"{path} already holds token files")
    sorted_df = (
        docs.select(col("doc_id").cast("bigint"), "text")
        # The second partition key spreads rows with a duplicate or null id across shards.
        .repartitionByRange("doc_id", substring("text", 1, 64))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", to_valid_utf8())
    )
    with output_dir.staging() as staging_dir:
        unencoded_df = map_batches(
            sorted_df,
            partial(_tokenize_shard, encoder, end_id),
            to_ddl(_UNENCODED_FRAME_FIELDS),
        )
        unencoded_df.write.options(**_PARQUET_OPTIONS).parquet(
            staging_dir.path, compression="zstd"
        )
        unencoded_df = staging_dir.read_parquet(_UNENCODED_FRAME_FIELDS)

        token_counts = _sum_by_index(
            unencoded_df.select(inline("counts")), "id", "count"
        )
        code = HuffmanCode.for_counts(token_counts, max_code_bits)
        frames_df = map_batches(
            unencoded_df.drop("counts"),
            partial(_encode_frames, code, block_ids),
            to_ddl(FRAME_FIELDS),
        )
        writer = frames_df.sortWithinPartitions("shard", "offset").write.options(
            **_PARQUET_OPTIONS
        )
        writer.parquet(
            (output_dir / "frames").path, partitionBy="shard", compression="none"
        )

    written_df = (output_dir / "frames").read_parquet(FRAME_FIELDS)
    lengths_df = written_df.select("shard", explode("lengths").alias("length"))
    manifest = {
        "block_ids": block_ids,
        "end_id": end_id,
        "shard_tokens": _sum_by_index(lengths_df, "shard", "length").tolist(),
        "code_lengths": code.lengths.tolist(),
    }
    output_dir.write_note(_MANIFEST_FILE, manifest)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` for each document.

    ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is true.
    Frames are decoded within their input partitions, without a shuffle.
    """
    input_dir = StoragePath(spark, path)
    manifest = input_dir.read_note(_MANIFEST_FILE)
    if manifest is None:
        raise FileNotFoundError(f"no complete token files at {path}")
    code = HuffmanCode(np.array(manifest["code_lengths"], np.uint8))
    shard_starts = sizes_to_offsets(np.array(manifest["shard_tokens"], np.int64))
    block_ids = manifest["block_ids"]

    def decode_partition(batches: Batches) -> Batches:
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            checkpoints = frame["checkpoints"].values.to_numpy()
            token_ids = code.decode(
                frame["bits"].as_py(), checkpoints, block_ids
            ).ravel()
            doc_offsets = sizes_to_offsets(frame["lengths"].values.to_numpy())
            frame_start = shard_starts[frame["shard"].as_py()] + frame["offset"].as_py()
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": frame_start + doc_offsets[:-1],
                    "n_tokens": frame["lengths"].values,
                    "ids": (binary_array if packed else list_array)(
                        token_ids, doc_offsets
                    ),
                }
            )

    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return map_batches(
        (input_dir / "frames").read_parquet(FRAME_FIELDS), decode_partition, schema
    )


def _tokenize_shard(encoder: Encoder, end_id: int, batches: Batches) -> Batches:
    """Tokenize a shard into frames with token ``counts`` and ``ids`` in the smallest dtype."""
    shard, offset = TaskContext.get().partitionId(), 0
    for batch in split_batches(batches, _FRAME_TEXT_BYTES):
        token_ids, doc_offsets = encoder(batch["text"])
        token_ids = token_ids.astype(np.min_scalar_type(token_ids.max(initial=end_id)))
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
        token_counts = np.bincount(token_ids)
        distinct_ids = np.flatnonzero(token_counts)
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "offset": [offset],
                "doc_ids": _to_single_list_array(batch["doc_id"]),
                "lengths": _to_single_list_array(np.diff(doc_offsets) + 1),
                "counts": _to_single_list_array(
                    struct_array(id=distinct_ids, count=token_counts[distinct_ids])
                ),
                "ids": [token_ids.tobytes()],
            }
        )
        offset += len(token_ids)


def _encode_frames(code: HuffmanCode, block_ids: int, batches: Batches) -> Batches:
    for frame in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        id_buffer = frame["ids"][0].as_buffer()
        bytes_per_id = len(id_buffer) // frame["lengths"].flatten().to_numpy().sum()
        bits, checkpoints = code.encode(
            np.frombuffer(id_buffer, f"u{bytes_per_id}"), block_ids
        )
        base_columns = {name: frame[name] for name in _FRAME_BASE_FIELDS}
        yield pa.record_batch(
            base_columns
            | {"checkpoints": _to_single_list_array(checkpoints), "bits": [bits]}
        )


def _to_single_list_array(items: np.ndarray | pa.Array) -> pa.Array:
    return list_array(items, np.array([0, len(items)]))


def _sum_by_index(df: DataFrame, index_col: str, value_col: str) -> np.ndarray:
    """Sum ``value_col`` by ``index_col`` and return the totals as a dense array.

    The index is a token id or shard number, so the result is small enough to collect.
    """
    sums = df.groupBy(index_col).agg(F.sum(value_col).alias(value_col)).toArrow()
    indices = sums[index_col].to_numpy()
    totals = np.zeros(indices.max(initial=-1) + 1, np.int64)
    totals[indices] = sums[value_col].to_numpy()
    return totals
