"""Vectorized batch inference with a random forest persisted in Spark ML's format."""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassificationSummary,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence

from iocflow.sources.files import StoragePath
from iocflow.workers import distribute_library

# Number of (tree, row) pairs traversed at once, sized to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 1 << 13
# A task clears its prediction cache above this many distinct rows to bound memory usage.
_PREDICTION_CACHE_SIZE = 1 << 18
_PREDICTION_TYPE = pa.struct([("label", pa.int32()), ("probability", pa.float64())])


class StoredForest:
    """A forest saved in ``folder``, with its weighted example counts if it was just fitted.

    Other public attributes are delegated to the Spark ML model. That model is loaded lazily because
    it allocates several objects per node, on the driver and again in every task that applies it.
    """

    def __init__(self, folder: StoragePath, counts_df: DataFrame | None = None):
        self._folder, self._tally = folder, counts_df
        distribute_library(folder.spark)
        self._nodes = folder.spark.sparkContext.broadcast(_Nodes.read(folder))

    def __getattr__(self, name: str) -> Any:
        if name.startswith("_"):
            raise AttributeError(name)
        return getattr(self._model, name)

    @property
    def summary(self) -> RandomForestClassificationSummary:
        """Spark ML's evaluation summary of the forest on its weighted training rows."""
        if self._tally is None:
            raise RuntimeError("a loaded forest has no training summary")
        training_df = self._tally.withColumn(
            "rows", explode(sequence(lit(1), "rows"))
        ).drop("rows")
        return self._model.evaluate(
            training_df.withColumn("label", col("label").cast("double"))
        )

    def save(self, path: str) -> None:
        """Copy the forest to a new directory that Spark ML can load it from."""
        spark = self._folder.spark
        for name, file_format in (
            ("data", "parquet"),
            ("treesMetadata", "parquet"),
            ("metadata", "text"),
        ):
            df = spark.read.load((self._folder / name).path, file_format)
            df.write.save((StoragePath(spark, path) / name).path, file_format)

    def importances(self, num_features: int) -> list[float]:
        """Return each feature's impurity decrease, normalized per tree and averaged over trees."""
        nodes = self._nodes.value
        tree_ids = (
            np.searchsorted(nodes.roots, np.arange(len(nodes.gains)), "right") - 1
        )
        gains = np.zeros((len(nodes.roots), num_features))
        np.add.at(gains, (tree_ids, nodes.features), nodes.gains)
        return _normalize_rows(_normalize_rows(gains).sum(axis=0)).tolist()

    def vote(
        self, values: Column, unpack: Callable[[np.ndarray], np.ndarray] = np.asarray
    ) -> Column:
        """Predict the most likely ``label`` and its ``probability`` from an array of doubles.

        The array holds either the features or packed values that ``unpack`` converts to features.
        Each task caches its predictions so that duplicate rows traverse the trees only once.
        """
        broadcast_nodes = self._nodes

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache: dict[bytes, tuple[int, float]] = {}
            for batch in batches:
                if len(cache) > _PREDICTION_CACHE_SIZE:
                    cache.clear()
                flat_values = batch.flatten().to_numpy()
                key_type = pa.binary(flat_values.nbytes // len(batch))
                row_keys = pa.Array.from_buffers(
                    key_type, len(batch), [None, pa.py_buffer(flat_values)]
                )
                encoded = row_keys.dictionary_encode()
                distinct_keys = encoded.dictionary.to_numpy(zero_copy_only=False)
                if uncached_keys := [key for key in distinct_keys if key not in cache]:
                    features = unpack(
                        np.frombuffer(b"".join(uncached_keys)).reshape(
                            len(uncached_keys), -1
                        )
                    )
                    votes = broadcast_nodes.value.votes(features)
                    labels = votes.argmax(axis=1)
                    probs = votes.max(axis=1) / votes.sum(axis=1)
                    cache.update(
                        zip(uncached_keys, zip(labels.tolist(), probs.tolist()))
                    )
                yield pa.array(
                    [cache[key] for key in distinct_keys], _PREDICTION_TYPE
                ).take(encoded.indices)

        return arrow_udf(predict_batches, "label int, probability double")(values)

    @cached_property
    def _model(self) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self._folder.path)


class _Nodes(NamedTuple):
    """The nodes of all trees as flat arrays. Both ``children`` of a leaf point to that leaf."""

    roots: np.ndarray
    children: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    shares: np.ndarray
    gains: np.ndarray

    @classmethod
    def read(cls, folder: StoragePath) -> "_Nodes":
        nodes_df = folder.spark.read.parquet((folder / "data").path).select(
            "treeID", "nodeData.*"
        )
        nodes_table = nodes_df.selectExpr(
            *(
                "treeID",
                "id",
                "leftChild",
                "rightChild",
                "greatest(split.featureIndex, 0)",
            ),
            *(
                "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
                "greatest(gain, 0D)",
            ),
            "impurityStats",
        ).toArrow()
        _, *columns, stats = nodes_table.sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        ).columns
        ids, left, right, features, thresholds, gains = (
            column.to_numpy() for column in columns
        )
        tree_offsets = np.arange(len(ids)) - ids
        children = [
            tree_offsets + np.where(child < 0, ids, child) for child in (left, right)
        ]
        weighted_counts = (
            stats.combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        roots = tree_offsets[ids == 0]
        class_probs = _normalize_rows(weighted_counts)
        gains = gains * weighted_counts.sum(axis=1)
        return cls(
            roots, np.column_stack(children), features, thresholds, class_probs, gains
        )

    def votes(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature row's leaf class probabilities, summed in tree order."""
        votes = np.zeros((len(rows), self.shares.shape[1]))
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        trees_per_batch = _TRAVERSAL_BATCH_SIZE // len(rows) + 1
        for start in range(0, len(self.roots), trees_per_batch):
            prev_nodes = None
            nodes = self.roots[start : start + trees_per_batch, None].repeat(
                len(rows), axis=1
            )
            while not np.array_equal(prev_nodes, nodes):
                values = rows.take(row_offsets + self.features.take(nodes))
                go_right = values > self.thresholds.take(nodes)
                prev_nodes = nodes
                nodes = self.children.take(2 * nodes + go_right)
            for leaves in nodes:
                votes += self.shares.take(leaves, axis=0)
        return votes


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / np.maximum(values.sum(axis=-1, keepdims=True), np.finfo(float).tiny)
