"""Connected components and nearest-seed search, implemented with joins and aggregations.

Both take *memberships*: distinct (``node``, ``group``) rows, where all nodes in a group are
neighbours. Pairwise edges within a group are never generated, so the cost stays linear.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from iocflow.operators.skew import find_hot_keys, salted_join
from iocflow.sources.scratch import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node id) and the component's counts
    of ``nodes`` and ``groups``. The input is scanned several times, so pass a materialized table.
    """
    row_count = memberships.count()
    leaders = materialize(
        memberships.groupBy("group").agg(
            F.min("node").alias("leader"), count("*").alias("size")
        )
    )
    shared_groups = leaders.where(col("size") > 1)
    edges = salted_join(
        memberships,
        shared_groups,
        ["group"],
        find_hot_keys(memberships, "group", row_count),
    )
    roots = component_roots(edges, "node", "leader")

    # Attribute each group to its leader (minimum node) so it is counted only once.
    group_counts = (
        memberships.select("node", lit(0).alias("groups"))
        .union(leaders.select("leader", lit(1)))
        .groupBy("node")
        .agg(F.sum("groups").alias("groups"))
    )
    members = materialize(
        group_counts.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    components = members.groupBy("root").agg(
        F.min("node").alias("component"),
        count("*").alias("nodes"),
        F.sum("groups").alias("groups"),
    )
    hot_roots = find_hot_keys(members, "root", row_count)
    return salted_join(members.drop("groups"), components, ["root"], hot_roots).drop(
        "root"
    )


def component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-isolated ``node`` to a ``root``, the representative node of its component.
    Edges connect ``src_col`` and ``dst_col`` and are scanned once.
    """
    return _contract_graph(_build_undirected_edges(edges, src_col, dst_col))


def find_nearest_seeds(
    memberships: DataFrame, seeds: DataFrame, max_hops: int
) -> DataFrame:
    """Return the nearest ``seed`` and its distance in ``hops`` for each ``node`` within ``max_hops``.

    Ties go to the lowest seed. ``seeds`` has a ``node`` column; seeds without a membership are
    ignored. The search is breadth-first: each hop expands only newly visited nodes.
    """
    row_count = memberships.count()
    hot_nodes, hot_groups = (
        find_hot_keys(memberships, key, row_count) for key in ("node", "group")
    )
    seed_nodes = memberships.select("node").distinct().join(seeds, "node", "semi")
    visited = frontier = materialize(
        seed_nodes.selectExpr("node", "0 AS hops", "node AS seed")
    )
    min_seed = F.min("seed").alias("seed")
    for hops in range(1, max_hops + 1):
        frontier_memberships = salted_join(memberships, frontier, ["node"], hot_nodes)
        groups = frontier_memberships.groupBy("group").agg(min_seed)
        neighbours = salted_join(memberships, groups, ["group"], hot_groups)
        nearest = neighbours.groupBy("node").agg(lit(hops).alias("hops"), min_seed)
        frontier = materialize(nearest.join(visited, "node", "anti"))
        visited = visited.union(frontier)
    return visited


def _build_undirected_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the distinct undirected edges between two columns, excluding self-loops."""
    endpoints = least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias(
        "high"
    )
    return materialize(
        pairs.where(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )


def _contract_graph(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return the ``node`` and ``root`` of every edge endpoint using recursive graph contraction.

    Each node maps to the first in priority order among itself and its neighbours, and the resulting
    graph is contracted again until no edges remain. With a fresh random order, each step removes a
    constant fraction of the nodes in expectation regardless of topology, so even a long chain takes
    O(log n) steps (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edge_count = edges.count()
    if edge_count == 0:
        return edges.toDF("node", "root").limit(0)
    min_endpoint = least(_node_priority("low", depth), _node_priority("high", depth))
    endpoints = edges.select(
        explode(array("low", "high")).alias("node"), min_endpoint.alias("first")
    )
    node_map = materialize(
        endpoints.groupBy("node").agg(F.min("first")["node"].alias("target"))
    )
    hot_nodes = find_hot_keys(endpoints, "node", 2 * edge_count)

    remapped = edges
    for endpoint in ("low", "high"):
        remapped = salted_join(
            remapped,
            node_map.toDF(endpoint, f"moved_{endpoint}"),
            [endpoint],
            hot_nodes,
        )
    roots = _contract_graph(
        _build_undirected_edges(remapped, "moved_low", "moved_high"), depth + 1
    )
    joined = salted_join(
        node_map, roots.toDF("target", "root"), ["target"], hot_nodes, "left"
    )
    return joined.select("node", coalesce("root", "target").alias("root"))


def _node_priority(node_col: str, depth: int) -> Column:
    """Return a node's sort key for the contraction step at ``depth``.

    A step leaves star subgraphs around the first-ranked nodes, so each order is used twice to
    collapse them. The first order is by node id, as inputs are mostly stars around the minimum id.
    """
    priority = xxhash64(lit(depth // 2), node_col) if depth >= 2 else lit(0)
    return struct(priority.alias("draw"), col(node_col).alias("node"))
