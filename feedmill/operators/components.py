"""Distributed connected components for graphs of any size.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), whose iteration count is logarithmic in component size. After each iteration, every
task also collapses its local subgraph, which eliminates most of those iterations. A node's
neighbours are only aggregated to their minimum, never collected or paired, so the algorithm
tolerates heavy skew, such as one node with a third of all edges.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.joins import salted_join
from feedmill.storage.scratch import materialize, materialize_step

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the minimum node id in their connected component.

    ``edges`` must have two columns of non-null 64-bit node ids. Returns one ``node, root`` row for
    every node except the roots themselves. Only the final result is retained in scratch storage.
    """
    oriented_edges = _orient_edges(edges.toDF("a", "b"))
    return materialize_step(
        edges.sparkSession,
        lambda: _iterate_to_convergence(oriented_edges),
        "components",
    )


def _iterate_to_convergence(edges: DataFrame) -> DataFrame:
    while True:
        # Larger partitions let each task collapse more of the graph locally.
        checkpoint = materialize(edges, "components")
        coalesced = checkpoint.coalesce(checkpoint.count() // _MAX_EDGES_IN_MEMORY + 1)
        edges = materialize(
            coalesced.mapInArrow(_collapse_partition, checkpoint.schema), "components"
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    a = F.col("a").cast("bigint")
    b = F.col("b").cast("bigint")
    return edges.filter(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.array(
        F.struct(F.col("node"), F.col("root").alias("other")),
        F.struct(F.col("root").alias("node"), F.col("node").alias("other")),
    )
    return edges.select(F.inline(both_directions))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every non-root node has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("other").alias("least"))
    )
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("links") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = salted_join(edges, min_neighbours, "root", "node", "left")
    return materialize(
        joined.select("node", F.coalesce("least", "root").alias("root")).distinct(),
        "components",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(edges, min_neighbours, "node", "node")
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _collapse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= _MAX_EDGES_IN_MEMORY:
            yield _collapse_to_stars(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _collapse_to_stars(pa.Table.from_batches(buffer))


def _collapse_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Collapse a subgraph into stars, preserving connectivity without increasing the edge count."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
