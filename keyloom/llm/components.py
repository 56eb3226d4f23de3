"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.scratch import ScratchSpace
from keyloom.operators.joins import splittable_join

_EDGES_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, edges_per_task: int = 1 << 18
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    Each input edge points from a ``node`` to a smaller ``root``. Before every step, each task
    contracts about ``edges_per_task`` edges locally, which saves many iterations. A node's
    neighbours are aggregated to their minimum and never collected into a list, so the work for a
    high-degree node is spread across many tasks.
    """
    n_tasks = edges.count() // edges_per_task + 1
    while True:
        partitioned = edges.repartitionById(n_tasks, F.hash("node", "root"))
        edges = scratch.table(
            partitioned.mapInArrow(_contract_edges, _EDGES_SCHEMA).distinct(), "edges"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph indexed from 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with a star forest that has the same components."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), *node_indices.reshape(endpoints.shape))]
    yield pa.record_batch({"node": nodes, "root": roots}).filter(roots < nodes)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("root").alias("node"), F.col("node").alias("root"))
    return edges.select(F.inline(F.array(F.struct("node", "root"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    nodes = nodes.agg(F.min("root").alias("least"), F.count("*").alias("degree"))
    return nodes.where("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    joined = splittable_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = splittable_join(edges, min_neighbours, ["node"])
    return joined.select(source_node.alias("node"), F.col("least").alias("root"))
