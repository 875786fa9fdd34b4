"""Connected components for graphs of any size, using the alternating large-star/small-star algorithm (Kiveris et al.).

Each operation is a per-node minimum, partially aggregated before the shuffle, and a join, where adaptive query
execution splits partitions skewed by high-degree nodes. Before each round, every task contracts its edges locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.joins import join_dimension
from sensorloom.sources.scratch import materialize


def label_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each zero-based node with the smallest node in its component. Each column of ``edges`` is one edge."""
    roots = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the given edges with one edge from each non-root node to the smallest node in its local component."""
    ids, edges = np.unique(
        np.array([column.to_numpy() for column in pa.concat_batches(batches)]),
        return_inverse=True,
    )
    roots = label_components(len(ids), edges)
    is_leaf = roots != np.arange(len(ids))
    return pa.record_batch({"high": ids[is_leaf], "low": ids[roots[is_leaf]]})


def _contract_edges(materialized_edges: DataFrame, links_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= links_per_task:
                yield _to_star_edges(pending)
                pending = []
        if pending:
            yield _to_star_edges(pending)

    num_tasks = 1 + materialized_edges.count() // links_per_task
    return materialize(
        materialized_edges.coalesce(num_tasks).mapInArrow(
            contract_partition, "high bigint, low bigint"
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: a node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return node_degrees.filter("is_high = 1 AND links > 1").count() == 0


def _run_star_round(edges: DataFrame) -> DataFrame:
    def with_min_neighbour(join_key: str, graph: DataFrame) -> DataFrame:
        return join_dimension(
            graph,
            graph.groupBy("high").agg(F.min("low").alias("least")),
            {join_key: "high"},
        )

    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    small_star = with_min_neighbour("high", edges).select(
        new_high.alias("high"), F.col("least").alias("low")
    )
    return (
        with_min_neighbour("low", small_star)
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def connected_components(
    edges: DataFrame, *, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for every node except each component's smallest.

    ``edges`` must have two non-null id columns. Edge direction, duplicates and self-loops do not affect the result.
    """
    graph = edges.toDF("high", "low")
    while not _has_converged(
        graph := _contract_edges(materialize(graph), links_per_task)
    ):
        graph = _run_star_round(graph)
    return graph.toDF("id", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str = "id"
) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``. Nodes missing from ``components`` default to their own id."""
    return join_dimension(df, components, {node_col: "id"}).withColumn(
        "component", F.coalesce("component", node_col)
    )
