"""Task-level decision tree training: build a histogram per block and split nodes level by level.

A *cell* aggregates all rows that have the same label and the same bin in every feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_BINS = 256

# A split that preserves the parent's label distribution can show a tiny gain from rounding error.
_MIN_INFO_GAIN = 1e-14


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. Each node samples ``1 / features_one_in`` of the features."""

    trees: int
    max_depth: int
    min_leaf_rows: int
    features_one_in: int
    seed: int
    bootstrap: bool = True

    @property
    def of_tree(self) -> dict:
        """Per-tree parameters, keyed by their Spark ML names."""
        return {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
            "impurity": "gini",
            "maxBins": MAX_BINS,
        }

    @property
    def of_forest(self) -> dict:
        """Forest parameters, keyed by their Spark ML names."""
        return self.of_tree | {
            "numTrees": self.trees,
            "featureSubsetStrategy": str(1 / self.features_one_in),
            "bootstrap": self.bootstrap,
            "weightCol": "weight",
        }


def make_cell_dtype(num_features: int) -> np.dtype:
    """Return the structured dtype of a cell with ``num_features`` features."""
    return np.dtype(
        [("bins", np.uint8, (num_features,)), ("label", np.uint8), ("rows", np.int64)]
    )


class Histogram(NamedTuple):
    """Per-label row counts by sorted ``keys``, which encode (sampled feature, open node, bin)."""

    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def sum_of(cls, histograms: Sequence["Histogram"]) -> "Histogram":
        """Merge per-block histograms by summing their counts."""
        keys = np.unique(np.concatenate([histogram.keys for histogram in histograms]))
        counts = np.zeros((len(keys), histograms[0].rows.shape[1]), np.int64)
        for histogram in histograms:
            counts[np.searchsorted(keys, histogram.keys)] += histogram.rows
        return cls(keys, counts)


class Tree:
    """A decision tree grown level by level using class-weighted Gini impurity.

    A row goes to node ``left``, or ``left + 1`` if its ``feature`` exceeds ``bin``. A leaf points
    to itself. Each ``open`` leaf may still split on one of its sampled features (``drawn``).
    """

    def __init__(
        self,
        number: int,
        params: ForestParams,
        num_features: int,
        weights: Sequence[float],
    ):
        self.number = number
        self.recipe = params
        self.width = num_features
        self.depth = 0
        self.weights = np.array(weights)
        self.left, self.feature, self.bin = (np.zeros(0, np.int32) for _ in range(3))
        self.gain = np.zeros(0)
        self.rows = np.zeros((0, len(weights)), np.int64)
        self._open(self._add_leaves(np.zeros((1, len(weights)), np.int64)))

    def split(self, histogram: Histogram) -> None:
        """Apply the best split to each open node, or close the node if no split has any gain."""
        pair_keys, bins = np.divmod(histogram.keys, MAX_BINS)
        slots, node_idx = np.divmod(pair_keys, len(self.open))
        _, pair_starts, pair_idx = np.unique(
            pair_keys, return_index=True, return_inverse=True
        )
        prefix_sums = np.pad(histogram.rows.cumsum(axis=0), ((1, 0), (0, 0)))
        totals = np.diff(prefix_sums[np.append(pair_starts, len(pair_keys))], axis=0)
        self.rows[self.open[node_idx[pair_starts]]] = totals
        left_counts = prefix_sums[1:] - prefix_sums.take(pair_starts[pair_idx], axis=0)
        right_counts = totals.take(pair_idx, axis=0) - left_counts

        min_child_rows = np.minimum(sum(left_counts.T), sum(right_counts.T))
        valid = np.flatnonzero(min_child_rows >= self.recipe.min_leaf_rows)
        gains = np.zeros(len(pair_keys))
        weighted = (
            side.take(valid, axis=0) * self.weights
            for side in (left_counts, right_counts)
        )
        gains[valid] = _compute_gini_gains(*weighted)
        max_gains = np.full(len(self.open), _MIN_INFO_GAIN)
        np.maximum.at(max_gains, node_idx, gains)
        best = np.flatnonzero(gains == max_gains[node_idx])
        best = best[np.unique(node_idx[best], return_index=True)[1]]

        parents = self.open[node_idx[best]]
        child_counts = np.stack(
            [left_counts[best], right_counts[best]], axis=1
        ).reshape(-1, len(self.weights))
        children = self._add_leaves(child_counts)
        self.left[parents], self.gain[parents] = children[::2], gains[best]
        self.feature[parents], self.bin[parents] = (
            self.drawn[slots[best], node_idx[best]],
            bins[best],
        )
        self.depth += 1
        is_impure = np.count_nonzero(child_counts, axis=1) > 1
        self._open(children[is_impure & (self.depth < self.recipe.max_depth)])

    def pruned(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the node ids and leaf mask after merging sibling leaves with equal predictions."""
        is_leaf = self.left == np.arange(len(self.left))
        is_retained = np.ones_like(is_leaf)
        labels = (self.rows * self.weights).argmax(axis=1)
        for _ in range(self.depth):
            parents = np.flatnonzero(~is_leaf)
            left = self.left[parents]
            can_merge = (
                is_leaf[left] & is_leaf[left + 1] & (labels[left] == labels[left + 1])
            )
            is_leaf[parents[can_merge]] = True
            is_retained[left[can_merge]] = is_retained[left[can_merge] + 1] = False
        return np.flatnonzero(is_retained), is_leaf[is_retained]

    def _add_leaves(self, label_counts: np.ndarray) -> np.ndarray:
        leaves = np.arange(
            len(self.left), len(self.left) + len(label_counts), dtype=np.int32
        )
        self.left = np.append(self.left, leaves)
        self.feature = np.append(self.feature, np.zeros_like(leaves))
        self.bin = np.append(self.bin, np.full_like(leaves, MAX_BINS))
        self.gain = np.append(self.gain, np.zeros(len(leaves)))
        self.rows = np.concatenate([self.rows, label_counts])
        return leaves

    def _open(self, leaves: np.ndarray) -> None:
        rng = np.random.default_rng([self.recipe.seed, self.number, self.depth, 1])
        permutations = rng.random((self.width, len(leaves))).argsort(axis=0)
        self.open = leaves
        self.drawn = permutations[
            : -(-self.width // self.recipe.features_one_in)
        ].astype(np.int16)


class Patterns(NamedTuple):
    """The distinct combinations of label and binary features (*flags*) in a block.

    ``numbers`` maps each cell to a pattern id; ``examples`` maps each id to a representative cell.
    """

    is_flag: np.ndarray
    examples: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray) -> "Patterns":
        """Compute a block's patterns, which can be shared by all trees."""
        is_flag = cells["bins"].max(axis=0) <= 1
        keys = np.column_stack(
            [np.packbits(cells["bins"][:, is_flag], axis=1), cells["label"]]
        )
        keys = np.ascontiguousarray(keys).view(f"V{keys.shape[1]}").ravel()
        return cls(
            is_flag, *np.unique(keys, return_index=True, return_inverse=True)[1:]
        )


class BootstrapSample:
    """A tree's training sample from one block of cells.

    The bootstrap samples each row Poisson(1) times. The sum over a cell of n rows is Poisson(n),
    so one draw per cell gives the same distribution.

    Cells with the same pattern and node form a *group*, and flags are counted once per group.
    """

    def __init__(
        self,
        tree: Tree,
        block: int,
        cells: np.ndarray,
        patterns: Patterns | None = None,
    ):
        rng = np.random.default_rng([tree.recipe.seed, tree.number, block, 2])
        counts = rng.poisson(cells["rows"]) if tree.recipe.bootstrap else cells["rows"]
        sampled = np.flatnonzero(counts > 0)
        self._is_flag, examples, pattern_ids = patterns or Patterns.of(cells)
        self._tree = tree
        self._depth = 0
        self._bytes = cells.view(np.uint8)
        self._starts = sampled * cells.itemsize
        self._rows = counts[sampled].astype(float)
        self._groups = pattern_ids[sampled]
        # The next three arrays are indexed by group.
        self._examples = examples * cells.itemsize
        self._nodes = np.zeros_like(examples)
        self._labels = cells["label"][examples]

    def histogram(self) -> Histogram:
        """Count the rows in each open node by sampled feature, bin and label."""
        node_idx = self._descend()
        histograms = [
            self._count_cells(feature, node_idx)
            for feature in np.flatnonzero(~self._is_flag)
        ]
        keys, counts = map(
            np.concatenate, zip(self._count_flags(node_idx), *histograms)
        )
        order = keys.argsort(kind="stable")
        return Histogram(keys[order], counts.take(order, axis=0).astype(np.int64))

    def _count_flags(self, node_idx: np.ndarray) -> Histogram:
        candidates = self._tree.drawn
        num_labels = len(self._tree.weights)
        group_sizes = np.bincount(self._groups, self._rows, len(node_idx))
        counts = np.zeros((*candidates.shape, 2 * num_labels))
        offsets = 2 * num_labels * node_idx + self._labels
        for features, slot_counts in zip(
            candidates, counts.reshape(len(candidates), -1)
        ):
            is_set = self._bytes.take(self._examples + features.take(node_idx)) > 0
            slot_counts += np.bincount(
                offsets + num_labels * is_set, group_sizes, len(slot_counts)
            )
        counts[~self._is_flag[candidates]] = 0
        counts = counts.reshape(-1, num_labels)
        nonempty = np.flatnonzero(sum(counts.T))
        return Histogram(
            nonempty // 2 * MAX_BINS + nonempty % 2, counts.take(nonempty, axis=0)
        )

    def _count_cells(self, feature: int, node_idx: np.ndarray) -> Histogram:
        tree = self._tree
        num_labels = len(self._tree.weights)
        pair_keys = np.flatnonzero(tree.drawn == feature)
        offsets = np.full(len(tree.open), -1)
        offsets[pair_keys % len(tree.open)] = np.arange(len(pair_keys)) * MAX_BINS
        offsets = offsets.take(node_idx)
        cell_idx = np.flatnonzero((offsets >= 0).take(self._groups))
        groups = self._groups.take(cell_idx)
        bin_idx = offsets.take(groups) + self._bytes[feature:].take(
            self._starts.take(cell_idx)
        )
        has_rows = np.zeros(len(pair_keys) * MAX_BINS, bool)
        bin_offsets = np.empty(len(pair_keys) * MAX_BINS, np.int64)
        has_rows[bin_idx] = True
        nonempty = np.flatnonzero(has_rows)
        bin_offsets[nonempty] = np.arange(len(nonempty)) * num_labels
        count_idx = bin_offsets.take(bin_idx) + self._labels.take(groups)
        counts = np.bincount(
            count_idx, self._rows.take(cell_idx), len(nonempty) * num_labels
        )
        return Histogram(
            pair_keys[nonempty // MAX_BINS] * MAX_BINS + nonempty % MAX_BINS,
            counts.reshape(-1, num_labels),
        )

    def _descend(self) -> np.ndarray:
        """Route groups down the tree, drop those in closed leaves and return open-node indices."""
        tree = self._tree
        node_idx = np.full(len(tree.left), -1)
        node_idx[tree.open] = np.arange(len(tree.open))
        is_active = (node_idx >= 0) | (tree.left != np.arange(len(tree.left)))
        for _ in range(self._depth, tree.depth):
            features = tree.feature.take(self._nodes)
            thresholds = tree.bin.take(self._nodes)
            bins = self._bytes.take(self._starts + features.take(self._groups))
            child_groups = 2 * self._groups + (bins > thresholds.take(self._groups))
            has_rows = np.zeros(2 * len(self._nodes), bool)
            has_rows[child_groups] = True
            nonempty = np.flatnonzero(has_rows)
            nodes = tree.left.take(self._nodes.take(nonempty // 2)) + nonempty % 2
            nonempty, self._nodes = nonempty[is_active[nodes]], nodes[is_active[nodes]]
            self._examples, self._labels = (
                self._examples[nonempty // 2],
                self._labels[nonempty // 2],
            )
            group_ids = np.full(len(has_rows), -1)
            group_ids[nonempty] = np.arange(len(nonempty))
            active_idx = np.flatnonzero((group_ids >= 0).take(child_groups))
            self._groups = group_ids.take(child_groups.take(active_idx))
            self._starts, self._rows = self._starts.take(active_idx), self._rows.take(
                active_idx
            )
        self._depth = tree.depth
        return node_idx.take(self._nodes)


def _compute_gini_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each split's decrease in Gini impurity, given its children's weighted label counts."""
    left_total = sum(left.T)
    right_total = sum(right.T)
    distances = sum(
        np.square(a / left_total - b / right_total) for a, b in zip(left.T, right.T)
    )
    return distances * (left_total * right_total) / np.square(left_total + right_total)
