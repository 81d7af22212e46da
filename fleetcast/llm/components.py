"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.hot_keys import salted_join
from fleetcast.session import materialize, materialize_with_count

EDGES_PER_TASK = 250_000

_EDGES = "high long, low long"


def _normalize_edges(edges: DataFrame) -> DataFrame:
    src_col, dst_col, *extra_cols = edges.columns
    ordered = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
        *extra_cols,
    )
    return ordered.filter("high != low")


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each connected component within a partition to a star graph rooted at its minimum node."""
    edge_arrays = [np.column_stack([batch["high"], batch["low"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_leaf = nodes != nodes[roots]
    yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]})


def _hook_to_min_neighbour(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Link each node to its grandparent and rewire its other edges to their endpoints' parents (minimum neighbours)."""
    parents = materialize(edges.groupBy("high").agg(F.min("low")))
    joined = edges.join(parents.toDF("high", "parent"), "high")
    edge_counts = edges.groupBy("low").count()
    joined = salted_join(
        joined,
        parents.toDF("low", "above"),
        edge_counts,
        "high",
        "left",
        edges_per_task,
    )
    is_parent_edge = F.col("low") == F.col("parent")
    rewired_edges = joined.select(
        F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")).alias("one"),
        F.coalesce("above", "low").alias("other"),
        (~is_parent_edge | F.col("above").isNotNull()).alias("moved"),
    )
    return (
        _normalize_edges(rewired_edges)
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for every node except the component roots.

    ``edges`` has two long columns. Each iteration contracts edges within partitions of bounded size, then joins across
    partitions (Liu and Tarjan 2019), which at least halves every path. One node's edges may span many partitions.
    """
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    while edge_count > edges_per_task:
        partitioned_edges = edges.repartitionByRange(
            edge_count // edges_per_task + 1, "low", "high"
        )
        star_edges = materialize(
            partitioned_edges.mapInArrow(_contract_local_components, _EDGES)
        )
        edges, moved_count = materialize_with_count(
            _hook_to_min_neighbour(star_edges, edges_per_task), F.col("moved")
        )
        edges, edge_count = edges.drop("moved"), edges.count()
        if not moved_count:
            return edges.toDF("id", "component")
    return materialize(
        edges.coalesce(1).mapInArrow(_contract_local_components, _EDGES)
    ).toDF("id", "component")
