"""Generative label model that infers a binary label from noisy labeling functions (LFs).

Given the label, each LF fires with a probability that depends on at most one other LF: its parent
in a forest of the strongest dependencies (Chow and Liu, 1968). This avoids double-counting
correlated LFs. The forest and probabilities are estimated by expectation maximisation (EM) from
the frequency of each vote pattern. Rows with a known label are clamped to that label.
"""

from dataclasses import dataclass

import numpy as np

from iocflow.llm.fitting import sigmoid

_NUM_ITERATIONS = 25
# Weaker dependencies are pruned, or they would absorb signal that the label should explain.
_MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """Chow-Liu forest over labeling functions, conditioned on a binary label.

    ``joint[y, i, j, a, b]`` is the probability of label y with votes a and b from LFs i and j.
    ``parents`` holds each LF's parent; a root is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit to rows of 0/1 ``votes``, their document counts and their labels (NaN if unknown)."""
        is_labeled = ~np.isnan(labels)
        # Initialise so that every vote raises the probability of label 1.
        posteriors = 1 - 0.5 ** votes.sum(axis=1)
        for _ in range(_NUM_ITERATIONS):
            posteriors = np.where(is_labeled, labels, posteriors)
            model = cls._estimate(
                votes, counts * np.stack([1 - posteriors, posteriors])
            )
            posteriors = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        lf_indices = np.arange(len(self.parents))
        parent_joint = self.joint[:, lf_indices, self.parents]
        conditionals = parent_joint / parent_joint.sum(axis=2, keepdims=True)
        priors = parent_joint[:, 0].sum(axis=(1, 2))
        is_root = lf_indices == self.parents
        conditionals[:, is_root] = (
            parent_joint[:, is_root] / priors[:, None, None, None]
        )
        log_likelihoods = np.log(conditionals)[
            :, lf_indices, votes, votes[:, self.parents]
        ].sum(axis=2)
        return sigmoid(
            log_likelihoods[1] - log_likelihoods[0] + np.log(priors[1] / priors[0])
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Per-LF probability of label 1 given that the LF fires."""
        fire_probs = np.einsum("yii->yi", self.joint[..., 1, 1])
        return fire_probs[1] / fire_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LF votes after conditioning on the label."""
        marginal_i = self.joint[..., 1, :].sum(axis=-1)
        marginal_j = self.joint[..., 1].sum(axis=-1)
        expected = marginal_i * marginal_j / self.joint.sum(axis=(3, 4))
        covariances = (self.joint[..., 1, 1] - expected).sum(axis=0)
        variances = np.einsum("yii->i", marginal_i - expected)
        return covariances / np.sqrt(np.outer(variances, variances))

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Run the M-step. ``weights[y]`` is each row's expected document count for label y."""
        num_lfs = votes.shape[1]
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * num_lfs)
        pair_counts = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
        # Smooth in proportion to the class priors so that an unseen pattern favours neither label.
        priors = (weights.sum(axis=1) + 0.5) / (weights.sum() + 1)
        pair_counts += 0.25 * priors[:, None, None]
        joint = pair_counts.reshape(2, num_lfs, 2, num_lfs, 2).swapaxes(2, 3) / (
            weights.sum() + 1
        )

        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        lift = joint * joint.sum(axis=(3, 4), keepdims=True) / marginal_product
        tree = cls(
            joint, _build_max_spanning_tree((joint * np.log(lift)).sum(axis=(0, 3, 4)))
        )
        lf_indices = np.arange(num_lfs)
        is_strong = (
            np.abs(tree.correlations[lf_indices, tree.parents]) >= _MIN_CORRELATION
        )
        return cls(joint, np.where(is_strong, tree.parents, lf_indices))


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
