"""Spherical locality-sensitive filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if it lies in the spherical cap around it. Similar
vectors tend to pass a common filter. Filters far outnumber vectors, so testing each is infeasible.
Instead they form *product codes*: a direction concatenates one random codeword per block of
coordinates, and all directions near a vector are list-decoded from the per-block scores alone.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

_BLOCKS, _BLOCK_WIDTH = 3, 32
_CODE_DIMENSIONS = _BLOCKS * _BLOCK_WIDTH
# Expected number of filters a vector passes per code, and of unrelated vectors per filter.
_FILTERS_PER_CODE, _VECTORS_PER_FILTER = 3.0, 0.02
_TRIAL_PAIRS = 2_000
_SCORE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class CapFilters:
    """Independent ``codes`` with ``words`` codewords per block and cosine threshold ``height``.

    Codewords derive from the seed, so every task generates the same ones and nothing large is sent
    to the executors.
    """

    codes: int
    words: int
    height: float
    seed: int

    @classmethod
    def plan(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> "CapFilters":
        """Size the filters for ``num_vectors`` so that a pair at exactly ``min_cosine`` shares a
        filter with probability ``recall``. The probability is higher for more similar pairs.
        """
        if not (0 < min_cosine <= 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        num_filters = max(num_vectors, 1_000) * _FILTERS_PER_CODE / _VECTORS_PER_FILTER
        words = math.ceil(num_filters ** (1 / _BLOCKS))
        single_code = cls(
            1, words, _compute_cap_height(_FILTERS_PER_CODE / words**_BLOCKS), seed
        )

        # The recall of a single code depends only on the angle, so estimate it from random pairs.
        left, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, _CODE_DIMENSIONS)
        )
        left = _l2_normalize(left)
        orthogonal = _l2_normalize(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
        hits = [set(zip(*single_code.decode(side))) for side in (left, right)]
        hit_rate = len({pair for pair, _ in hits[0] & hits[1]}) / _TRIAL_PAIRS
        min_hit_rate = min(
            max(hit_rate - 2 * math.sqrt(hit_rate / _TRIAL_PAIRS), 0.001), 0.9
        )
        return replace(
            single_code,
            codes=math.ceil(math.log1p(-recall) / math.log1p(-min_hit_rate)),
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter a vector passes, sorted by row.

        Each vector is also assigned its nearest filter in each code, so it always has at least one.
        """
        rows, filter_ids = [], []
        batch_size = max(_SCORE_BATCH_SIZE // (_BLOCKS * self.words), 1)
        for start in range(0, len(vectors), batch_size):
            for code in range(self.codes):
                scores = self.scores(vectors[start : start + batch_size], code)
                batch_rows, local_ids = _list_decode(scores, self.height)
                rows.append(start + batch_rows)
                filter_ids.append(code * self.words**_BLOCKS + local_ids)
        rows = np.concatenate(rows)
        filter_ids = np.concatenate(filter_ids)
        order = np.argsort(rows, kind="stable")
        return rows[order], filter_ids[order]

    def scores(self, vectors: np.ndarray, code: int) -> np.ndarray:
        """Return each codeword's contribution to the cosine, indexed by (block, vector, word)."""
        rotation, codewords = _sample_random_code(
            self.seed, code, vectors.shape[1], self.words
        )
        blocks = _l2_normalize(vectors @ rotation).reshape(-1, _BLOCKS, _BLOCK_WIDTH)
        return blocks.swapaxes(0, 1) @ codewords


def _list_decode(scores: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate the combinations of one codeword per block whose total score reaches ``height``.

    A prefix is pruned unless the best codewords of the remaining blocks would reach the threshold.
    Every surviving prefix thus yields a filter, so cost scales with output size, not code size.
    """
    score_gaps = scores.max(axis=2, keepdims=True) - scores
    slack = np.maximum(scores.max(axis=2).sum(axis=0) - height, 0)
    rows = np.arange(len(slack))
    filter_ids = np.zeros(len(slack), np.int64)
    for block_gaps in score_gaps:
        prefix_idx, word_idx = np.nonzero(block_gaps[rows] <= slack[:, None])
        rows = rows[prefix_idx]
        filter_ids = filter_ids[prefix_idx] * block_gaps.shape[1] + word_idx
        slack = slack[prefix_idx] - block_gaps[rows, word_idx]
    return rows, filter_ids


@lru_cache(maxsize=64)
def _sample_random_code(
    seed: int, code: int, dimensions: int, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample an orthogonal projection from the input space to the code space, and the codewords."""
    rng = np.random.default_rng([seed, code, dimensions])
    basis, _ = np.linalg.qr(
        rng.normal(size=sorted((dimensions, _CODE_DIMENSIONS), reverse=True))
    )
    codewords = _l2_normalize(
        rng.normal(size=(_BLOCKS, words, _BLOCK_WIDTH))
    ) / math.sqrt(_BLOCKS)
    return basis if dimensions >= _CODE_DIMENSIONS else basis.T, codewords.swapaxes(
        1, 2
    )


def _compute_cap_height(area_fraction: float) -> float:
    """Return the cosine threshold of a cap that covers ``area_fraction`` of the sphere."""
    heights = np.linspace(1, -1, 20_001)
    areas = np.cumsum((1 - heights**2) ** ((_CODE_DIMENSIONS - 3) / 2))
    return float(heights[np.searchsorted(areas, area_fraction * areas[-1])])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
