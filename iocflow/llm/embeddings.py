"""Find near-duplicate embeddings by joining on spherical-cap filters and verifying the candidates.

Identical vectors are deduplicated first. Only ids go through the join, and a vector is shuffled
only to the filters it shares with another. Each pair is counted only at the first filter that both
vectors pass, so it is counted once and pairs are never materialized.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    explode_outer,
    first,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from iocflow.functions.numbers import null_to_zero
from iocflow.llm.batches import list_array
from iocflow.llm.cap_filters import CapFilters
from iocflow.llm.linking import (
    Tiles,
    find_component_roots,
    map_tiles,
    drop_singleton_buckets,
    with_connected_components,
)
from iocflow.llm.shipping import Batches, map_values
from iocflow.operators.skew import find_hot_keys_from_sizes, salted_join
from iocflow.sources.scratch import materialize

_LINKS_SCHEMA = "node bigint, other bigint, links bigint"
# Cosine is undefined across different dimensions, so a bucket id's high bits hold the dimension.
_LENGTH_SHIFT = 47


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.9999,
    band_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """For each row of ``vec_id`` and ``embedding``, return the id, ``n_links`` (the number of other
    rows with cosine similarity of at least ``min_cosine``) and ``component_id`` (the lowest id in
    its connected component).

    Cosines are computed in double precision, so there are no false positives. A link exactly at the
    threshold is found with probability ``recall``, closer pairs with higher probability, and
    identical vectors always link. Vectors that are null, empty or zero, or contain a null or
    non-finite element, have no links, and vectors of different dimensions never link. A row with a
    null id still links but never supplies a ``component_id``. Duplicate rows link to each other.
    ``band_rows`` does not affect the result.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: (F.abs(x) < float("inf")).eqNullSafe(True))
    is_valid = (is_finite & exists(vector, lambda x: x != 0)).eqNullSafe(True)
    keys = {name: xxhash64(lit(name), vector) for name in ("key", "second_key")}
    df = embeddings.select("vec_id", "embedding")
    valid_df = df.where(is_valid).withColumns(keys)
    nodes = materialize(
        valid_df.groupBy(*keys)
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("size"),
            first(vector).alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    filters = CapFilters.plan(nodes.count(), min_cosine, recall, seed)
    links = materialize(_build_similarity_links(nodes, filters, min_cosine, band_rows))

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_connected_components(nodes, links).join(degrees, "node", "left")
    linked_df = salted_join(
        valid_df, components, list(keys), find_hot_keys_from_sizes(nodes, "key")
    ).select(
        "vec_id",
        (null_to_zero("links") + col("size") - 1).alias("n_links"),
        "component_id",
    )
    return linked_df.union(df.where(~is_valid).select("vec_id", lit(0), "vec_id"))


def _build_similarity_links(
    nodes: DataFrame, filters: CapFilters, min_cosine: float, band_rows: int
) -> DataFrame:
    """Return edges from ``node`` to ``other`` in its component, with partial ``links`` counts."""
    buckets = map_values(
        "embedding", partial(_assign_buckets, filters), "array<bigint>"
    ).alias("buckets")
    node_buckets = materialize(
        nodes.select("node", buckets).select("node", explode_outer("buckets"))
    )
    shared_buckets = drop_singleton_buckets(node_buckets.toDF("node", "bucket"))
    members = (
        shared_buckets.groupBy("node")
        .agg(sort_array(collect_list(struct("bucket", "size"))).alias("shared"))
        .join(nodes.select("node", "embedding", col("size").alias("copies")), "node")
        .withColumn("buckets", col("shared.bucket"))
        .select("node", "embedding", "copies", "buckets", inline("shared"))
    )
    return map_tiles(
        members, partial(_verify_candidate_pairs, min_cosine), _LINKS_SCHEMA, band_rows
    )


def _assign_buckets(filters: CapFilters, vectors: pa.Array) -> pa.Array:
    dims = vectors.value_lengths().to_numpy()
    rows, buckets = [], []
    for dim in np.unique(dims).tolist():
        group_idx = np.flatnonzero(dims == dim)
        local_rows, filter_ids = filters.decode(
            _l2_normalize_rows(vectors.take(group_idx))
        )
        rows.append(group_idx[local_rows])
        buckets.append(filter_ids + (dim % (1 << 63 - _LENGTH_SHIFT) << _LENGTH_SHIFT))
    rows = np.concatenate(rows)
    buckets = np.concatenate(buckets)
    order = np.argsort(rows, kind="stable")
    return list_array(
        buckets[order], np.searchsorted(rows[order], np.arange(len(vectors) + 1))
    )


def _l2_normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Scale vectors of the same dimension to unit norm, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _verify_candidate_pairs(min_cosine: float, tiles: Tiles) -> Batches:
    """Verify the pairs in each tile, yielding per-node link counts and a spanning forest."""
    copies = tiles.rows["copies"].to_numpy()
    nodes, node_idx = np.unique(tiles.rows["node"].to_numpy(), return_inverse=True)
    link_counts = np.zeros(len(nodes), np.int64)
    forest = [np.zeros((2, 0), np.int64)]
    vectors = tiles.rows["embedding"]
    buckets = tiles.rows["buckets"]
    bucket_ids = tiles.rows["bucket"].to_numpy()
    for start, middle, end in zip(*(bounds.tolist() for bounds in tiles[1:])):
        unit_vectors = _l2_normalize_rows(vectors[start:end])
        left_end = middle - start
        right_start = left_end if middle < end else 0
        is_link = unit_vectors[:left_end] @ unit_vectors[right_start:].T >= min_cosine
        if not right_start:
            is_link = np.triu(is_link, 1)
        if not is_link.any():
            continue
        prior_buckets = _build_prior_bucket_matrix(
            buckets[start:end], bucket_ids[start]
        )
        left, right = np.nonzero(
            is_link & (prior_buckets[:left_end] @ prior_buckets[right_start:].T == 0)
        )
        right += right_start
        tile_nodes = node_idx[start:end]
        np.add.at(link_counts, tile_nodes[left], copies[start + right])
        np.add.at(link_counts, tile_nodes[right], copies[start + left])
        forest.append(
            np.stack(
                [
                    tile_nodes,
                    tile_nodes[find_component_roots(len(tile_nodes), left, right)],
                ]
            )
        )
    roots = find_component_roots(len(nodes), *np.concatenate(forest, axis=1))
    yield pa.record_batch(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _build_prior_bucket_matrix(buckets: pa.Array, current_bucket: int) -> np.ndarray:
    """Build a 0/1 row-by-bucket membership matrix for the bucket ids below ``current_bucket``."""
    bucket_ids = buckets.flatten().to_numpy()
    rows = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy())
    prior_ids, columns = np.unique(
        bucket_ids[bucket_ids < current_bucket], return_inverse=True
    )
    memberships = np.zeros((len(buckets), len(prior_ids)), np.float32)
    memberships[rows[bucket_ids < current_bucket], columns] = 1
    return memberships
