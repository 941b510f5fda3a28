"""Connected components by iterative graph contraction.

Each iteration maps every node to the minimum-hash node reachable within its task, then contracts the
graph to the edges between those groups. Reseeding the hash shrinks even a long chain by a constant
factor, so the number of iterations is logarithmic (Boegeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from tallyhouse.operators.joins import skew_join
from tallyhouse.session import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _propose_roots(
    edges_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find local roots in bounded chunks of a task's edges. Later iterations merge components split across chunks."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= edges_at_once:
            yield _find_local_roots(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _find_local_roots(pa.Table.from_batches(buffer))


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the minimum-hash node of its component within the given edges."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = np.concatenate([edges["hash_a"].to_numpy(), edges["hash_b"].to_numpy()])
    nodes, first_index, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_index], kind="stable")
    nodes = nodes[hash_order]
    hashes = hashes[first_index][hash_order]
    a, b = np.split(np.argsort(hash_order)[inverse], 2)

    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.record_batch(
        {"node": nodes, "leader": nodes[parent], "hash": hashes[parent]}
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = skew_join(df, roots.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def connected_components(edges: DataFrame, edges_at_once: int = 1 << 20) -> DataFrame:
    """Return a `component` label for each `node` in an edge list with bigint columns `a` and `b`.

    The label is one of the component's nodes. Nodes with only self-loops are omitted.
    Each task buffers about `edges_at_once` edges in memory, regardless of partition size.
    """
    root_mappings = []
    propose_roots = partial(_propose_roots, edges_at_once)
    for seed in count():
        undirected = edges.filter("a <> b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(undirected.distinct())
        if edges.isEmpty():
            break
        # Rebalancing co-locates a node's edges while bounding partition size and splitting high-degree nodes.
        bidirectional = edges.union(edges.select("b", "a")).hint("rebalance", "a")
        hashed = bidirectional.withColumns(
            {
                f"hash_{endpoint}": xxhash64(lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        candidate_roots = hashed.mapInArrow(
            propose_roots, "node bigint, leader bigint, hash bigint"
        )
        roots = materialize(
            candidate_roots.groupBy("node").agg(
                min_by("leader", "hash").alias("component")
            )
        )
        edges = _relabel(_relabel(edges, "a", roots), "b", roots)
        root_mappings.append(roots)

    labels = root_mappings.pop() if root_mappings else edges.toDF("node", "component")
    for roots in reversed(root_mappings):
        labels = _relabel(roots, "component", labels)
    return labels
