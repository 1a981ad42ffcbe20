"""Test spherical cap filters and near-duplicate vector detection against brute force."""

import math

import numpy as np
import pytest

from iocflow.llm.cap_filters import CapFilters
from iocflow.llm.embeddings import find_near_duplicate_vectors
from tests.support import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def _normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotate_to_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = _normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_matches_brute_force():
    filters = CapFilters(codes=1, words=12, height=0.27, seed=0)
    vectors = np.random.default_rng(0).normal(size=(200, 20))
    first, second, third = filters.scores(vectors, 0)
    cosines = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    )
    cosines = cosines.reshape(200, -1)
    passes_filter = (cosines >= 0.27) | (cosines == cosines.max(axis=1, keepdims=True))
    assert passes_filter.sum() > 600
    assert sorted(zip(*filters.decode(vectors))) == list(
        zip(*np.nonzero(passes_filter))
    )


@pytest.mark.parametrize(
    ("dimensions", "rows"), [(2, 10), (64, 10**4), (64, 10**6), (768, 10**4)]
)
def test_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    dimensions, rows
):
    rng = np.random.default_rng(1)
    filters = CapFilters.plan(rows, 0.95, 0.9999)
    vectors = _normalize(rng.normal(size=(1_000, dimensions)))
    assignments = set(zip(*filters.decode(vectors)))

    def compute_collision_rate(other_vectors):
        return (
            len(
                {
                    row
                    for row, _ in assignments.intersection(
                        zip(*filters.decode(other_vectors))
                    )
                }
            )
            / 1_000
        )

    assert compute_collision_rate(_rotate_to_cosine(vectors, 0.95, rng)) >= 0.998
    assert compute_collision_rate(_rotate_to_cosine(vectors, 0.0, rng)) <= 0.002


def test_neighbor_counts_and_connected_components_match_brute_force(table, as_if_large):
    rng = np.random.default_rng(2)
    base_vectors = _normalize(rng.normal(size=(150, 32)))
    random_walk = [base_vectors[:1]]
    for _ in range(25):
        random_walk.append(_rotate_to_cosine(random_walk[-1], 0.96, rng))
    cluster = _rotate_to_cosine(base_vectors[[1] * 80], 0.975, rng)
    near_threshold = [
        _rotate_to_cosine(base_vectors[2:30], cosine, rng)
        for cosine in (0.950001, 0.949999)
    ]
    vectors = np.concatenate(
        [base_vectors, *random_walk, cluster, cluster[[0] * 40], *near_threshold]
    )
    vectors = rng.permutation(vectors)

    adjacency = vectors @ vectors.T >= 0.95
    reachability = adjacency
    for _ in range(6):
        reachability = reachability.astype(float) @ reachability > 0
    expected = zip(
        range(len(vectors)), adjacency.sum(axis=1) - 1, reachability.argmax(axis=1)
    )
    scaled = vectors * np.where(np.arange(len(vectors)) % 9, 1, 1e200)[:, None]
    result_df = find_near_duplicate_vectors(
        table(enumerate(scaled.tolist()), VECTOR_SCHEMA), band_rows=16
    )
    assert_same_rows(result_df.collect(), expected)


def test_invalid_vectors_have_no_near_duplicates(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [2.0, 0.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (22, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
        (None, None),
    ]
    singletons = [(vec_id, 0, vec_id) for vec_id in (*range(12), 21, 22, None, None)]
    result_df = find_near_duplicate_vectors(
        table(rows, VECTOR_SCHEMA.replace("double", "float"))
    )
    assert_same_rows(
        result_df.collect(), [*singletons, (20, 2, 20), (20, 2, 20), (None, 2, 20)]
    )


def test_empty_table_returns_no_rows(table):
    assert collect_rows(find_near_duplicate_vectors(table([], VECTOR_SCHEMA))) == []
