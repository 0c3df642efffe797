"""Algorithms on undirected graphs with 64-bit node ids.

Each iteration is materialized to shared storage, so a lost executor costs at most one iteration.
"""

import math
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from cinetally.operators.joins import broadcast_if_small, skew_join, union_by_name
from cinetally.sources.scratch import ScratchTables, materialize
from cinetally.sources.tables import create_empty_table

# A task runs a local union-find over this many Arrow batches of edges at a time.
BATCHES_PER_CHUNK = 100

# Coalesce small partitions up to this many edges, since longer local paths mean fewer iterations.
EDGES_PER_TASK = 500_000


def bipartite_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the nodes in the k-core of a bipartite graph, with their `degree` within the core.

    `edges` is a materialized table of distinct edges with two id columns. A node is identified by
    its `side` (column index) and its id `node`. Each iteration removes the nodes with degree below
    `k` and decrements their neighbours' degrees, until no such node remains. Edges are scanned only
    for a side that loses nodes, and are compacted whenever most of them have lost an endpoint.
    """
    spark = edges.sparkSession
    is_below_k = col("degree") < k
    side = col("side")
    edges, endpoints = edges.toDF("end_0", "end_1"), ("end_0", "end_1")
    stored_edge_count = edges.count()

    def get_incident_edges(
        df: DataFrame, index: int, nodes: DataFrame, node_count: int
    ) -> DataFrame:
        ids = nodes.filter(side == index).select(col("node").alias(endpoints[index]))
        return skew_join(
            df, broadcast_if_small(ids, node_count), endpoints[index], "left_semi"
        )

    degrees = union_by_name(
        edges.groupBy(endpoint)
        .agg(F.count("*"), lit(index))
        .toDF("node", "degree", "side")
        for index, endpoint in enumerate(endpoints)
    )
    with ScratchTables(spark) as degree_scratch, ScratchTables(spark) as edge_scratch:
        while True:
            degrees = degree_scratch.replace(degrees, "degrees")
            *prune_counts, node_count, degree_sum = degrees.agg(
                *(count_if(is_below_k & (side == index)) for index in (0, 1)),
                F.count("*"),
                F.sum("degree"),
            ).first()
            if not any(prune_counts):
                return materialize(degrees, "core")
            if degree_sum < stored_edge_count:
                for index in (0, 1):
                    edges = get_incident_edges(edges, index, degrees, node_count)
                edges, stored_edge_count = (
                    edge_scratch.replace(edges, "edges"),
                    degree_sum // 2,
                )
            updates = [degrees.filter(~is_below_k)]
            for index, prune_count in enumerate(prune_counts):
                if prune_count:
                    pruned = get_incident_edges(
                        edges, index, degrees.filter(is_below_k), prune_count
                    )
                    decrements = pruned.select(
                        endpoints[1 - index], lit(-1), lit(1 - index)
                    )
                    updates.append(decrements.toDF("node", "degree", "side"))
            # Removed nodes may still receive decrements, but have no row with a positive degree.
            degrees = (
                union_by_name(updates)
                .groupBy("side", "node")
                .agg(
                    F.sum("degree").alias("degree"),
                    (F.max("degree") > 0).alias("stays"),
                )
                .filter("stays")
                .drop("stays")
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node in (node, neighbour) edges with its `component` representative.

    Each iteration contracts every node into the nearby node with the lowest random priority. That
    removes a constant fraction of the nodes, so iterations get cheaper and their number is
    logarithmic even for long paths (Bögeholz, Brand and Todor, "In-database connected
    component analysis").
    """
    merges = []
    with ScratchTables(edges.sparkSession) as edge_scratch:
        for seed in count():
            edges = edge_scratch.replace(_simplify_edges(edges), "edges")
            if not (edge_count := edges.count()):
                break
            coalesced = edges.coalesce(math.ceil(edge_count / EDGES_PER_TASK))
            targets = (
                _find_merge_targets(coalesced, seed)
                .groupBy("node")
                .agg(min_by("target", "draw"))
            )
            merges.append(materialize(targets.toDF("node", "component"), "merges"))
            for endpoint in ("node", "neighbour"):
                edges = _relabel(edges, endpoint, merges[-1])

    if not merges:
        return create_empty_table(edges.sparkSession, "node bigint, component bigint")
    components = merges.pop()
    while merges:
        components = _relabel(merges.pop(), "component", components)
    return components


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's reachable `target` with the lowest priority (`draw`), per chunk of edges.

    Searching beyond direct neighbours needs no shuffle and saves most iterations.
    """

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            ids = np.concatenate([table["node"], table["neighbour"]])
            priorities = np.concatenate([table["node_draw"], table["neighbour_draw"]])
            _, first_idx, inverse_idx = np.unique(
                ids, return_index=True, return_inverse=True
            )
            order = np.argsort(priorities[first_idx])
            endpoints = np.argsort(order)[inverse_idx].reshape(2, -1)

            # Union-find on nodes numbered by priority: attach each edge's higher root to its lower
            # one and compress paths, until both endpoints of every edge have the same root.
            parent = np.arange(len(first_idx))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            ids = ids[first_idx[order]]
            priorities = priorities[first_idx[order]]
            yield pa.record_batch(
                {"node": ids, "target": ids[parent], "draw": priorities[parent]}
            )

    priority_cols = {
        f"{name}_draw": xxhash64(lit(seed), name) for name in edges.columns
    }
    return edges.withColumns(priority_cols).mapInArrow(
        find_local_roots, "node long, target long, draw long"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    endpoints = ("node", "neighbour")
    ordered = edges.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
    )
    return ordered.filter(col("node") != col("neighbour")).distinct()


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node that it was merged into, if any."""
    joined = skew_join(df, merges.toDF(column, "_target"), column, "left")
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
