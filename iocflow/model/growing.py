"""Random forest training on pre-aggregated examples, saved in a format that Spark ML can load.

Spark ML's trainer scans every row for every tree and level because it has no frequency weights:
its bootstrap sampling and minimum leaf size ignore weights. Here rows are binned and aggregated
into cells (a row count per distinct bins and label), and both the bootstrap and the minimum leaf
size use those counts. The algorithm otherwise matches Spark ML's.

Cells are hash-partitioned into blocks of bounded size, and each task processes one block for a
subset of the trees. At each level, the blocks' histograms are shuffled by tree and merged; a single
block needs no such shuffle.
"""

import json
import pickle
import uuid
from collections.abc import Iterator, Sequence
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from iocflow.clock import utc_now
from iocflow.model.stored import StoredForest
from iocflow.model.trees import (
    MAX_BINS,
    BootstrapSample,
    Histogram,
    Patterns,
    ForestParams,
    Tree,
    make_cell_dtype,
)
from iocflow.settings import BROADCAST_THRESHOLD_BYTES
from iocflow.sources.files import StoragePath
from iocflow.sources.scratch import materialize, create_scratch_dir
from iocflow.workers import distribute_library

_Batches = Iterator[pa.RecordBatch]

# Task memory per cell, including the working arrays used while training a tree.
_CELL_BYTES = 128
# Maximum number of values sampled per feature to choose its bins. Spark ML samples as many rows.
_BINNING_SAMPLE_SIZE = MAX_BINS**2
_NODE_SCHEMA = """
    treeID int, id int, prediction double, impurity double, impurityStats array<double>,
    rawCount bigint, gain double, leftChild int, rightChild int, featureIndex int, threshold double
"""


def train_forest(
    counts_df: DataFrame, class_weights: Sequence[float], params: ForestParams
) -> StoredForest:
    """Train on a materialized table of ``features``, ``label`` and their count in ``rows``.

    Each row has weight ``class_weights[label]``. The result is independent of input partitioning.
    """
    spark = counts_df.sparkSession
    distribute_library(spark)
    values_df = counts_df.select(
        vector_to_array("features").alias("values"), "label", "rows"
    )
    thresholds = _compute_bin_thresholds(values_df, class_weights, params.seed)
    num_features = len(thresholds)
    cells_df = materialize(_aggregate_binned_cells(values_df, thresholds))
    num_blocks = -(
        -cells_df.count() // max(BROADCAST_THRESHOLD_BYTES.of(spark) // _CELL_BYTES, 1)
    )
    tasks_df = _build_task_partitions(cells_df, num_features, num_blocks, params.trees)

    def train_trees(batches: _Batches) -> _Batches:
        for tree_id, block_id, cells, patterns in _iter_tree_blocks(
            batches, num_features
        ):
            tree = Tree(tree_id, params, num_features, class_weights)
            sample = BootstrapSample(tree, block_id, cells, patterns)
            while len(tree.open):
                tree.split(sample.histogram())
            yield _nodes(tree, thresholds)

    if num_blocks == 1:
        nodes_df = tasks_df.mapInArrow(train_trees, _NODE_SCHEMA)
    else:
        trees = [
            Tree(tree_id, params, num_features, class_weights)
            for tree_id in range(params.trees)
        ]
        tasks_df = materialize(tasks_df)
        while any(len(tree.open) for tree in trees):
            trees = _grow_next_level(trees, tasks_df)
        nodes_table = pa.Table.from_batches(_nodes(tree, thresholds) for tree in trees)
        nodes_df = spark.createDataFrame(nodes_table, _NODE_SCHEMA)
    weighted_df = counts_df.withColumn("weight", get(lit(list(class_weights)), "label"))
    return StoredForest(
        _write(nodes_df, params, num_features, len(class_weights)), weighted_df
    )


def _compute_bin_thresholds(
    counts_df: DataFrame, class_weights: Sequence[float], seed: int
) -> np.ndarray:
    """Compute each feature's upper bin edges: one bin per value, or weighted quantile bins."""
    weight = F.sum("rows") * get(lit(list(class_weights)), "label")
    uniform_hash = xxhash64(lit(seed), "value") / 2.0**64 + 0.5
    sampled_values = (
        counts_df.select(
            posexplode("values").alias("feature", "value"), "label", "rows"
        )
        .groupBy("feature", "value", "label")
        # Sum as decimals because, unlike with doubles, the result doesn't depend on row order.
        .agg(weight.cast("decimal(28, 9)").alias("weight"))
        .groupBy("feature", "value")
        .agg(F.sum("weight").cast("double").alias("weight"))
        .withColumn("turn", uniform_hash / col("weight"))
        .withColumn(
            "place", expr("row_number() OVER (PARTITION BY feature ORDER BY turn)")
        )
        .where(col("place") <= _BINNING_SAMPLE_SIZE)
        .toArrow()
        .sort_by("value")
        .to_pandas()
    )
    if sampled_values.empty:
        raise ValueError("a forest needs at least one example")
    thresholds = np.full((sampled_values["feature"].max() + 1, MAX_BINS), np.inf)
    for feature, group in sampled_values.groupby("feature"):
        halves = group["value"].to_numpy() / 2
        midpoints = halves[:-1] + halves[1:]
        if len(midpoints) >= MAX_BINS:
            # Priority sampling: raise low weights to account for the values that weren't sampled.
            min_weight = (
                1 / group["turn"].max() if len(group) == _BINNING_SAMPLE_SIZE else 0
            )
            midpoints = midpoints[
                _find_equal_weight_splits(
                    np.maximum(group["weight"].to_numpy(), min_weight)
                )
            ]
        thresholds[feature, : len(midpoints)] = midpoints
    return thresholds


def _find_equal_weight_splits(weights: np.ndarray) -> list[int]:
    """Return the index of each bin's last value, greedily chosen nearest its target quantile."""
    cumulative_weights = np.cumsum(weights)
    splits = []
    for index, midpoint in enumerate(
        (cumulative_weights[:-1] + cumulative_weights[1:]) / 2
    ):
        if midpoint > (len(splits) + 1) * cumulative_weights[-1] / MAX_BINS:
            splits.append(index)
    return splits


def _aggregate_binned_cells(counts_df: DataFrame, thresholds: np.ndarray) -> DataFrame:
    """Sum ``rows`` by ``bins`` and ``label``, since no tree can separate rows with equal bins."""

    def bin_features(batches: _Batches) -> _Batches:
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(-1, len(thresholds))
            bins = np.column_stack(
                [*map(np.searchsorted, thresholds, values.T)]
            ).astype(np.uint8)
            buffers = [None, pa.py_buffer(bins.tobytes())]
            bin_keys = pa.Array.from_buffers(
                pa.binary(len(thresholds)), len(bins), buffers
            )
            columns = [bin_keys.cast(pa.binary()), batch["label"], batch["rows"]]
            yield pa.record_batch(columns, ["bins", "label", "rows"])

    return (
        counts_df.mapInArrow(bin_features, "bins binary, label int, rows bigint")
        .groupBy("bins", "label")
        .agg(F.sum("rows").alias("rows"))
    )


def _build_task_partitions(
    cells_df: DataFrame, num_features: int, num_blocks: int, num_trees: int
) -> DataFrame:
    """Build one partition per task with a ``block``'s packed ``cells`` and assigned ``trees``."""

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bins", "ascending"), ("label", "ascending")])
        packed = np.empty(len(table), make_cell_dtype(num_features))
        bins = b"".join(table["bins"].to_pylist())
        packed["bins"] = np.frombuffer(bins, np.uint8).reshape(-1, num_features)
        packed["label"], packed["rows"] = (
            table["label"].to_numpy(),
            table["rows"].to_numpy(),
        )
        return pa.table({"block": table["block"][:1], "cells": [packed.tobytes()]})

    num_tree_groups = min(
        -(-cells_df.sparkSession.sparkContext.defaultParallelism // num_blocks),
        num_trees,
    )
    tree_ids = sequence("grove", lit(num_trees - 1), lit(num_tree_groups))
    return (
        cells_df.withColumn(
            "block", pmod(xxhash64("bins", "label"), lit(num_blocks)).cast("int")
        )
        .groupBy("block")
        .applyInArrow(pack_block, "block int, cells binary")
        .withColumn("grove", explode(lit(list(range(num_tree_groups)))))
        .repartitionById(
            num_blocks * num_tree_groups, col("block") * num_tree_groups + col("grove")
        )
        .select("block", "cells", tree_ids.alias("trees"))
    )


def _iter_tree_blocks(
    batches: _Batches, num_features: int
) -> Iterator[tuple[int, int, np.ndarray, Patterns]]:
    """Yield ``(tree_id, block_id, cells, patterns)`` for each tree assigned to each block."""
    for batch in batches:
        for task in batch.to_pylist():
            cells = np.frombuffer(task["cells"], make_cell_dtype(num_features))
            patterns = Patterns.of(cells)
            for tree_id in task["trees"]:
                yield tree_id, task["block"], cells, patterns


def _grow_next_level(trees: list[Tree], tasks_df: DataFrame) -> list[Tree]:
    """Compute per-block histograms for all open nodes, merge them by tree, and split the nodes."""
    num_features = trees[0].width
    broadcast_trees = tasks_df.sparkSession.sparkContext.broadcast(trees)

    def compute_histograms(batches: _Batches) -> _Batches:
        for tree_id, block_id, cells, patterns in _iter_tree_blocks(
            batches, num_features
        ):
            if len((tree := broadcast_trees.value[tree_id]).open):
                histogram = pickle.dumps(
                    BootstrapSample(tree, block_id, cells, patterns).histogram()
                )
                yield pa.record_batch({"tree": [tree_id], "histogram": [histogram]})

    def split_nodes(partials: pa.Table) -> pa.Table:
        # Copy before mutating: a worker reuses the broadcast value in later tasks, including retries.
        tree = deepcopy(broadcast_trees.value[partials["tree"][0].as_py()])
        tree.split(
            Histogram.sum_of(
                [pickle.loads(pickled.as_py()) for pickled in partials["histogram"]]
            )
        )
        return pa.table({"tree": [tree.number], "grown": [pickle.dumps(tree)]})

    histograms_df = tasks_df.mapInArrow(
        compute_histograms, "tree bigint, histogram binary"
    )
    updated_df = histograms_df.groupBy("tree").applyInArrow(
        split_nodes, "tree bigint, grown binary"
    )
    updated_trees = {
        tree_id: pickle.loads(pickled) for tree_id, pickled in updated_df.collect()
    }
    broadcast_trees.destroy()
    return [updated_trees.get(tree.number, tree) for tree in trees]


def _nodes(tree: Tree, thresholds: np.ndarray) -> pa.RecordBatch:
    """Return the pruned tree's nodes, using the field names of Spark ML's saved model format."""
    node_ids, is_leaf = tree.pruned()
    weighted_counts = tree.rows[node_ids] * tree.weights
    left_child = np.searchsorted(node_ids, tree.left[node_ids])
    class_probs = weighted_counts / np.maximum(
        weighted_counts.sum(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return pa.record_batch(
        {
            "treeID": np.full(len(node_ids), tree.number, np.int32),
            "id": np.arange(len(node_ids), dtype=np.int32),
            "prediction": weighted_counts.argmax(axis=1).astype(float),
            "impurity": (class_probs * (1 - class_probs)).sum(axis=1),
            "impurityStats": weighted_counts.tolist(),
            "rawCount": tree.rows[node_ids].sum(axis=1),
            "gain": np.where(is_leaf, -1, tree.gain[node_ids]),
            "leftChild": np.where(is_leaf, -1, left_child).astype(np.int32),
            "rightChild": np.where(is_leaf, -1, left_child + 1).astype(np.int32),
            "featureIndex": np.where(is_leaf, -1, tree.feature[node_ids]).astype(
                np.int32
            ),
            "threshold": thresholds[
                tree.feature[node_ids], np.where(is_leaf, 0, tree.bin[node_ids])
            ],
        }
    )


def _write(
    nodes_df: DataFrame, params: ForestParams, num_features: int, num_classes: int
) -> StoragePath:
    """Write the nodes to a new scratch directory in Spark ML's random forest format."""
    spark = nodes_df.sparkSession
    model_dir = create_scratch_dir(spark)

    def build_metadata_json(model_type: str, param_map: dict, **dimensions: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "timestamp": int(utc_now().timestamp() * 1_000),
            "sparkVersion": spark.version,
            "uid": f"{model_type}Classifier_{uuid.uuid4().hex[:12]}",
        }
        return json.dumps(
            header | {"paramMap": param_map, "defaultParamMap": {}} | dimensions
        )

    split = struct(
        "featureIndex",
        expr("if(leftChild < 0, array(), array(threshold))").alias(
            "leftCategoriesOrThreshold"
        ),
        lit(-1).alias("numCategories"),
    )
    node = struct(*nodes_df.columns[1:-2], split.alias("split"))
    nodes_df.select("treeID", node.alias("nodeData")).write.parquet(
        (model_dir / "data").path
    )
    spark.range(params.trees, numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(build_metadata_json("DecisionTree", params.of_tree)).alias("metadata"),
        lit(1.0).alias("weights"),
    ).write.parquet((model_dir / "treesMetadata").path)
    dimensions = {
        "numFeatures": num_features,
        "numClasses": num_classes,
        "numTrees": params.trees,
    }
    metadata = build_metadata_json("RandomForest", params.of_forest, **dimensions)
    (model_dir / "metadata").write_file("part-00000", metadata.encode())
    return model_dir
