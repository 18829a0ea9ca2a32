"""Connected components, for records that are transitively linked by shared ids.

Implements the randomised contraction of Bögeholz, Brand and Todor, "In-database connected component
analysis" (2020). In each iteration every node merges into its first neighbour in a random order,
and only the edges between the resulting groups are kept. The graph shrinks by a constant factor
regardless of its shape, so all iterations together cost little more than the first. Before each
iteration, every task also merges its own partition's edges locally, which saves most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from seasonlake.operators.joins import join_lookup
from seasonlake.session import truncate_lineage

EDGES_PER_MERGE = 2_000_000
"""Number of edges a task holds in memory at a time."""


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given ``edges`` as two bigint columns.

    The root is the smallest node id in the component and has no row of its own.
    """
    contractions: list[DataFrame] = []
    while True:
        seed = len(contractions)
        star_edges = truncate_lineage(
            _merge_within_partitions(edges, seed, edges_per_merge)
        )
        if _has_converged(star_edges):
            return (
                _expand_contractions(star_edges, contractions)
                if contractions
                else star_edges
            )
        contractions.append(truncate_lineage(_choose_leaders(star_edges, seed)))
        edges = _contract_edges(star_edges, contractions[-1])


def local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable node over a task's edges. Nodes are numbered from 0."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def _node_priority(column_name: str, seed: int) -> Column:
    """Return a node's unique sort key for one iteration.

    The first iteration orders by id, which resolves most components. Later ones order by a hash,
    so that no arrangement of ids can slow convergence.
    """
    return xxhash64(lit(seed), col(column_name)) if seed else col(column_name)


def _expand_contractions(
    star_edges: DataFrame, contractions: list[DataFrame]
) -> DataFrame:
    """Map each original node through its leaders to a component, rooted at its smallest node."""
    members = star_edges
    for leaders in reversed(contractions):
        joined_df = join_lookup(leaders, members.toDF("leader", "star"), ["leader"])
        members = joined_df.select("node", coalesce("star", "leader").alias("star"))
    members = truncate_lineage(members)
    roots = members.groupBy("star").agg(F.min("node").alias("root"))
    return (
        join_lookup(members, roots, ["star"])
        .filter("node != root")
        .select("node", "root")
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the first in sort order among itself and its neighbours."""
    candidates = edges.selectExpr(
        "stack(4, node, root, root, node, node, node, root, root) AS (node, candidate)"
    )
    leader = min_by("candidate", _node_priority("candidate", seed))
    return candidates.groupBy("node").agg(leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.transform(join_lookup, leaders.toDF("node", "a"), ["node"])
        .transform(join_lookup, leaders.toDF("root", "b"), ["root"])
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every component is a star graph: no node has two roots and no root has a root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        bool_or("points").alias("points"), count("*").alias("n")
    )
    return degrees.filter(col("points") & (col("n") > 1)).isEmpty()


def _merge_within_partitions(
    edges: DataFrame, seed: int, edges_per_merge: int
) -> DataFrame:
    """Reduce each bounded chunk of edges to star graphs, rooted at the nodes that sort first."""

    def merge_chunk(chunk: pa.Table) -> pa.RecordBatch:
        def concat_endpoints(prefix: str) -> np.ndarray:
            return np.concatenate(
                [chunk[prefix + endpoint].to_numpy() for endpoint in "ab"]
            )

        _, first_indices, inverse_indices = np.unique(
            concat_endpoints("rank_"), return_index=True, return_inverse=True
        )
        nodes, (left, right) = concat_endpoints("")[first_indices], np.split(
            inverse_indices, 2
        )
        root = local_roots(len(nodes), left, right)
        is_leaf = nodes != nodes[root]
        return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root][is_leaf]})

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in batches:
            pending_edges = pa.Table.from_batches([*buffered_batches, batch])
            while len(pending_edges) > edges_per_merge:
                yield merge_chunk(pending_edges[:edges_per_merge])
                pending_edges = pending_edges[edges_per_merge:]
            buffered_batches = pending_edges.to_batches()
        if buffered_batches:
            yield merge_chunk(pa.Table.from_batches(buffered_batches))

    non_loop_edges = (
        edges.toDF("a", "b").selectExpr("bigint(a)", "bigint(b)").filter("a != b")
    )
    ranked_edges = non_loop_edges.hint("rebalance", "b").withColumns(
        {f"rank_{e}": _node_priority(e, seed) for e in "ab"}
    )
    return ranked_edges.mapInArrow(merge_partition, "node bigint, root bigint")
