"""Graph algorithms on edge tables with integer node IDs. Every iteration ends with a reliable checkpoint."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from lastro.operators.joins import SizedCheckpoint, lookup
from lastro.session import coalesce_to_cores, pickle_by_value
from lastro.storage.workspace import checkpoint

# Number of edges a task buffers in memory before contracting them.
_CONTRACTION_EDGES = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable over undirected edges (`node`, `peer`).

    The smallest node of each component is omitted from the output. Large-star and small-star steps (Kiveris et
    al., "Connected Components in MapReduce and Beyond") flatten chains in a logarithmic number of iterations.
    Each task also contracts its own partition locally, which saves iterations and never increases the edge count.
    """
    edges = checkpoint(_contract_edges(edges.select("node", "peer")))
    while not _is_star_forest(edges):
        edges = checkpoint(
            _contract_edges(coalesce_to_cores(_small_star(_large_star(edges))))
        )
    return edges.withColumnRenamed("peer", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one. Here and below, edges satisfy `node` > `peer`."""
    min_peers = edges.groupBy(col("node").alias("via")).agg(
        F.min("peer").alias("smallest")
    )
    joined_df = lookup(edges.withColumnRenamed("peer", "via"), min_peers, "via")
    return joined_df.select(
        "node", coalesce("smallest", "via").alias("peer")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other smaller neighbours to its smallest neighbour."""
    min_peers = edges.groupBy("node").agg(F.min("peer").alias("smallest"))
    source = when(col("peer") == col("smallest"), col("node")).otherwise(col("peer"))
    return (
        lookup(edges, min_peers, "node")
        .select(source.alias("node"), col("smallest").alias("peer"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether the edges form a star forest, where every source node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "peer")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.where("side = 0 AND edges > 1").count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(pickle_by_value(_contract_batches), "node long, peer long")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += batch.num_rows
        if num_edges >= _CONTRACTION_EDGES:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x n edge array to a star forest that links each node to the smallest node in its component."""
    nodes, inverse = np.unique(edges.astype(np.int64).ravel(), return_inverse=True)
    root = united(np.arange(len(nodes)), *inverse.reshape(edges.shape))
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_leaf], nodes[root[is_leaf]]], names=["node", "peer"]
    )


def united(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets containing `left[i]` and `right[i]` with a vectorized union-find.

    Returns the updated `root`, which maps each index to the smallest index in its set.
    """
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, max_hops: int
) -> DataFrame:
    """Run a multi-source breadth-first search from `origins` (`node`) along directed edges (`node`, `target`).

    Returns each `node` within `max_hops`, its shortest distance in `hops` and the smallest `origin` at that
    distance. The edges are not shuffled as long as the frontier is small enough to broadcast.
    """
    edges = checkpoint(edges)
    frontier = SizedCheckpoint.of(
        origins.selectExpr("node", "node AS origin", "0L AS hops")
    )
    visited = frontier.frame
    for hops in range(1, max_hops + 1):
        if frontier.rows == 0:
            break
        neighbours = lookup(edges, frontier.for_join(), "node", how="inner").selectExpr(
            "target", "origin", "hops + 1"
        )
        # Visited nodes keep their lower hop count in the aggregation and are filtered out, avoiding an anti-join.
        frontier = SizedCheckpoint.of(
            visited.union(neighbours)
            .groupBy("node")
            .agg(F.min("origin").alias("origin"), F.min("hops").alias("hops"))
            .where(f"hops = {hops}")
        )
        visited = visited.union(frontier.frame)
    return visited
