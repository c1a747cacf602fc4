"""Distributed connected components, computed without collecting the graph to the driver.

Large-star and small-star steps (Kiveris et al., 2014) move every edge towards the smallest node in
its component. Between rounds, each task contracts about a million edges locally, which eliminates
most iterations.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.groups import salted_join, aggregate_by_key
from shelfcast.llm.runtime import configure_workers, checkpoint_to_parquet

LINK_DDL = "node bigint, root bigint"
CONTRACTION_CHUNK_EDGES = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Nodes that are their own root are omitted.
    """
    configure_workers(edges.sparkSession)
    edges = edges.toDF("node", "root").where("node != root")
    while True:
        edges = checkpoint_to_parquet(edges.distinct(), "links")
        coalesced = edges.coalesce(
            max(1, math.ceil(edges.count() / CONTRACTION_CHUNK_EDGES))
        )
        edges = checkpoint_to_parquet(
            coalesced.mapInArrow(_contract_in_chunks, LINK_DDL), "components"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint_to_parquet(_large_star(edges), "large-star"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return node_stats.where("is_leaf = 1 and degree > 1").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = aggregate_by_key(
        edges, "node", least=F.min(F.least("node", "root"))
    )
    return salted_join(edges, min_neighbours, "node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).where("root > node")
    return larger_neighbours.selectExpr("root as node", "least as root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node_expr = "if(root = least, node, root) as node"
    return _with_min_neighbour(edges).selectExpr(node_expr, "least as root")


def _contract_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += batch.num_rows
        if n_edges >= CONTRACTION_CHUNK_EDGES:
            yield _contract_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Contract edges so that each non-root node points to its local component's smallest node."""
    ids, endpoints = np.unique(edges.astype(np.int64), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = ids[parent] != ids
    return pa.record_batch({"node": ids[is_non_root], "root": ids[parent][is_non_root]})
