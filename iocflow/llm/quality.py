"""Text quality classifier: a small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks. A chunk's bytes are embedded, convolved and max-pooled,
and a hidden layer maps the pooled features to a logit. The text's probability is the sigmoid of its
mean chunk logit. The model needs no tokenizer, so it works with any language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from iocflow.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    map_text,
    expand_ragged_indices,
)
from iocflow.llm.columns import bounded_sample, get_valid_labels
from iocflow.llm.fitting import Weights, optimize_adam, prior_logit, sigmoid
from iocflow.sources.scratch import materialize

CHUNK_BYTES, OVERLAP_BYTES = 128, 16

_EMBEDDING = 8
_FILTER_BYTES = 4
_FILTERS = 32
_HIDDEN = 32
# This byte never occurs in valid UTF-8, so it is safe for padding the last chunk.
_PAD_BYTE = 0xFF
_CHUNK_BATCH_SIZE = 64
_BATCH_TEXTS, _BATCH_CHUNKS = 32, 4


@dataclass(frozen=True)
class QualityModel:
    """Byte-level CNN quality classifier with about 16 kB of weights."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 8_000,
        steps: int = 800,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on the documents that have a ``label`` of 0 or 1 in ``labels``.

        Training uses a seeded sample of at most ``max_training_rows`` documents. Their full texts
        are collected to the driver, and each step samples from all of their chunks. If the sample
        has fewer than two classes, every text is scored with the smoothed prior of label 1.
        """
        labelled = get_valid_labels(labels).join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        sample = bounded_sample(
            materialize(labelled), "doc_id", max_training_rows, seed
        )

        def pack_chunks(texts: pa.Array) -> pa.Array:
            chunks, counts = chunk_texts(texts)
            return binary_array(chunks.ravel(), sizes_to_offsets(counts) * CHUNK_BYTES)

        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .select(
                "doc_id",
                "label",
                map_text("text", pack_chunks, "binary").alias("chunks"),
            )
            .groupBy("doc_id", "label")
            .agg(F.min("chunks").alias("chunks"))
            .toArrow()
            .sort_by("doc_id")
        )
        data, offsets = flatten_bytes(examples["chunks"].combine_chunks())
        targets = examples["label"].to_numpy()
        rng = np.random.default_rng(seed)
        model = cls(_init_weights(rng))
        if len(np.unique(targets)) == 2:
            chunks = data.reshape(-1, CHUNK_BYTES)
            model._train(chunks, offsets // CHUNK_BYTES, targets, steps, rng)
        model.weights["bias"] += prior_logit(targets)
        return model

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Null or empty text is scored as one chunk of padding."""
        return map_text(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = chunk_texts(texts)
        batches = np.split(
            chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE)
        )
        _, logits = self._judge(
            np.concatenate([self._convolve(b).max(axis=0) for b in batches])
        )
        return sigmoid(
            np.add.reduceat(logits, sizes_to_offsets(counts)[:-1], dtype=np.float64)
            / counts
        )

    def gradients(self, chunks: np.ndarray, targets: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss, given the same number of chunks per target."""
        w = self.weights
        activations = self._convolve(chunks)
        pooled = activations.max(axis=0)
        max_indices = activations.argmax(axis=0)
        hidden, logits = self._judge(pooled)
        errors = sigmoid(logits.reshape(len(targets), -1).mean(axis=1)) - targets
        d_logits = np.repeat(errors, len(chunks) // len(targets)) / len(chunks)
        d_hidden = np.outer(d_logits, w["output"]) * (hidden > 0)
        d_pooled = d_hidden @ w["hidden"].T

        # Max pooling backpropagates only through the window with each filter's highest activation.
        kernel_offsets = np.arange(_FILTER_BYTES)[:, None]
        window_bytes = chunks[
            np.arange(len(chunks))[:, None, None], max_indices[:, None] + kernel_offsets
        ]
        grad_by_byte = np.zeros((256, _FILTER_BYTES, _FILTERS))
        np.add.at(
            grad_by_byte,
            (window_bytes, kernel_offsets, np.arange(_FILTERS)),
            d_pooled[:, None],
        )
        return {
            "embedding": np.tensordot(
                grad_by_byte, w["filters"], axes=([1, 2], [0, 2])
            ),
            "filters": np.tensordot(w["embedding"], grad_by_byte, axes=(0, 0)).swapaxes(
                0, 1
            ),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden,
            "bias": d_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations with shape (position, chunk, filter)."""
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, _FILTER_BYTES * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        return windows.swapaxes(0, 1) @ self.weights["filters"].reshape(-1, _FILTERS)

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden-layer activations and the logit of each chunk."""
        hidden = np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return hidden, hidden @ self.weights["output"] + self.weights["bias"]

    def _train(
        self,
        chunks: np.ndarray,
        offsets: np.ndarray,
        targets: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train on class-balanced mini-batches so that the minority class is also learned."""
        indices_by_label = [np.flatnonzero(targets == label) for label in (0, 1)]

        def compute_batch_gradients() -> Weights:
            text_idx = np.concatenate(
                [rng.choice(rows, _BATCH_TEXTS // 2) for rows in indices_by_label]
            )
            chunk_idx = rng.integers(
                offsets[text_idx], offsets[text_idx + 1], (_BATCH_CHUNKS, len(text_idx))
            )
            return self.gradients(chunks[chunk_idx.T.ravel()], targets[text_idx])

        optimize_adam(self.weights, compute_batch_gradients, steps, rate=0.01)


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks, returning one byte row per chunk and the count per text."""
    data, offsets = flatten_bytes(texts)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    counts = np.maximum(-((OVERLAP_BYTES - np.diff(offsets)) // stride), 1)
    text_idx, chunk_idx = expand_ragged_indices(counts)
    starts = offsets[text_idx] + chunk_idx * stride
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= (offsets[text_idx + 1] - starts)[:, None]] = (
        _PAD_BYTE
    )
    return chunks, counts


def _init_weights(rng: np.random.Generator) -> Weights:
    def init_normal(fan_in: int, *shape: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    return {
        "embedding": init_normal(_EMBEDDING, 256, _EMBEDDING),
        "filters": init_normal(
            _FILTER_BYTES * _EMBEDDING, _FILTER_BYTES, _EMBEDDING, _FILTERS
        ),
        "hidden": init_normal(_FILTERS, _FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN, np.float32),
        "output": np.zeros(_HIDDEN, np.float32),
        "bias": np.zeros(1, np.float32),
    }
