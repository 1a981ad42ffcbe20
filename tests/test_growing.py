"""Tests for random forest training on aggregated rows, compared with Spark ML on expanded rows."""

import random
import statistics
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, explode, get, lit, sequence
from iocflow.model.growing import train_forest
from iocflow.model.trees import (
    MAX_BINS,
    BootstrapSample,
    ForestParams,
    Tree,
    make_cell_dtype,
)
from iocflow.settings import BROADCAST_THRESHOLD_BYTES
from iocflow.sources.scratch import materialize

FOREST_PARAMS = ForestParams(
    trees=200, max_depth=15, min_leaf_rows=2, features_one_in=3, seed=42
)
SINGLE_TREE_PARAMS = replace(
    FOREST_PARAMS, trees=1, max_depth=4, features_one_in=1, bootstrap=False
)
WEIGHTS = [0.7, 1.3, 2.9]


def _tally(spark, examples):
    rows = [
        (Vectors.dense(features), label, count) for features, label, count in examples
    ]
    counts_df = spark.createDataFrame(rows, ["features", "label", "rows"])
    return materialize(
        counts_df.withColumn("label", col("label").cast("int")).coalesce(2)
    )


def _predict_probabilities(model, df):
    return np.array([row.probability for row in model.transform(df).collect()])


@pytest.mark.parametrize("block_bytes", [BROADCAST_THRESHOLD_BYTES.default, 30_000])
def test_tree_matches_spark_ml_trained_on_expanded_rows(spark, configure, block_bytes):
    configure(BROADCAST_THRESHOLD_BYTES.name, str(block_bytes))
    rng, examples = random.Random(0), []
    for _ in range(700):
        features = [rng.random(), rng.randrange(2), rng.randrange(9), 1.0]
        label = int(2 * features[0] + features[1] * features[2] / 4 + rng.random()) % 3
        examples.append((features, label, rng.choice([1, 1, 2, 9])))
    counts_df = _tally(spark, examples)
    expanded_df = counts_df.withColumn("copy", explode(sequence(lit(1), "rows")))
    estimator = DecisionTreeClassifier(
        maxDepth=4, minInstancesPerNode=20, maxBins=256, weightCol="w"
    )
    expected = estimator.fit(expanded_df.withColumn("w", get(lit(WEIGHTS), "label")))

    actual = train_forest(
        counts_df, WEIGHTS, replace(SINGLE_TREE_PARAMS, min_leaf_rows=20)
    )
    assert actual.totalNumNodes == expected.numNodes > 15
    assert _predict_probabilities(actual, counts_df) == pytest.approx(
        _predict_probabilities(expected, counts_df)
    )
    importances, expected_importances = (
        model.featureImportances.toArray() for model in (actual, expected)
    )
    assert importances == pytest.approx(expected_importances)


def test_bootstrap_samples_rows_not_aggregated_cells():
    cells = np.array([([0], 0, 1), ([1], 1, 10_000)], make_cell_dtype(1))
    samples = [
        BootstrapSample(Tree(tree_id, FOREST_PARAMS, 1, WEIGHTS), 0, cells)
        for tree_id in range(2_000)
    ]
    minority_counts, majority_counts, _ = np.array(
        [sample.histogram().rows.sum(axis=0) for sample in samples]
    ).T.tolist()
    assert minority_counts.count(0) / len(minority_counts) == pytest.approx(
        np.exp(-1), abs=0.03
    )
    assert statistics.fmean(majority_counts) == pytest.approx(10_000, rel=0.001)
    assert statistics.variance(majority_counts) == pytest.approx(10_000, rel=0.1)


@pytest.mark.parametrize(("rows", "nodes"), [(1, 1), (2, 3)])
def test_min_leaf_size_counts_rows_not_aggregated_cells(rows, nodes):
    tree = Tree(0, SINGLE_TREE_PARAMS, 1, WEIGHTS)
    tree.split(
        BootstrapSample(
            tree, 0, np.array([([0], 0, 50), ([1], 1, rows)], make_cell_dtype(1))
        ).histogram()
    )
    assert len(tree.left) == nodes


def test_training_cost_is_independent_of_duplicate_count(spark):
    counts_df = _tally(
        spark, [([1.0], 0, 3 * 10**12), ([1.0], 1, 10**12), ([2.0], 2, 10**12)]
    )
    forest = train_forest(counts_df, [1.0, 1.0, 1.0], FOREST_PARAMS)
    probabilities = forest.predictProbability(Vectors.dense([1.0])).toArray()
    assert probabilities == pytest.approx([0.75, 0.25, 0], abs=1e-5)


def test_binary_feature_histograms_are_exact_without_scanning_every_cell(monkeypatch):
    rng = np.random.default_rng(0)
    cells = np.zeros(5_000, make_cell_dtype(20))
    cells["bins"] = rng.integers(2, size=(8, 20))[rng.integers(8, size=len(cells))]
    cells["bins"][:, 7] = rng.integers(MAX_BINS, size=len(cells))
    cells["label"], cells["rows"] = rng.integers([[0], [1]], 3, size=(2, len(cells)))
    tree = Tree(0, SINGLE_TREE_PARAMS, 20, WEIGHTS)
    scan_sizes = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: scan_sizes.append(len(args[0])) or original_bincount(*args),
    )
    sample = BootstrapSample(tree, 0, cells)
    node_ids = np.zeros(len(cells), int)
    while len(tree.open):
        expected = defaultdict(lambda: [0, 0, 0])
        for node_pos, node_id in enumerate(tree.open):
            for bins, label, row_count in cells[node_ids == node_id].tolist():
                for feature_pos, bin_index in enumerate(
                    bins[tree.drawn[:, node_pos]].tolist()
                ):
                    expected[
                        (feature_pos * len(tree.open) + node_pos) * MAX_BINS + bin_index
                    ][label] += row_count
        histogram = sample.histogram()
        assert list(zip(histogram.keys.tolist(), histogram.rows.tolist())) == sorted(
            expected.items()
        )
        tree.split(histogram)
        bins = cells["bins"][np.arange(len(cells)), tree.feature[node_ids]]
        node_ids = tree.left[node_ids] + (bins > tree.bin[node_ids])
    assert tree.depth == 4
    assert sum(scan_sizes) < 3 * tree.depth * len(cells)
