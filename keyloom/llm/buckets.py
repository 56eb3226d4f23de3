"""Cluster sets that share a bucket by exact similarity, without enumerating candidate pairs.

Sets are compared in tiles of bounded size, so even a very large bucket is distributed across tasks.

1. Sets are grouped by the smallest leader of their buckets, and each group is split into tiles and
   compared within them. A group that spans several tiles is tiled in two different ways, which is
   enough to connect almost all of a cluster of near-duplicates.
2. A bucket is resolved if its members are now connected or have all shared a tile. In each
   unresolved bucket, members outside the largest component are compared with all other members,
   tile by tile. No candidate pair is missed, and the cost is quadratic only among sets that keep
   sharing buckets without being linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import arrays
from keyloom.llm.blocks import get_block_count
from keyloom.llm.components import connected_components, find_local_roots
from keyloom.llm.scratch import ScratchSpace
from keyloom.operators.joins import splittable_join

# A set with more shingles than this occupies multiple slots in a tile.
_SHINGLES_PER_SLOT = 512
_MATRIX_CELLS = 1 << 22
_BLOCKS_PER_TASK = 16
_EDGES_SCHEMA = "node bigint, root bigint"


@dataclass(frozen=True)
class BucketJoin:
    """Links candidate pairs whose Jaccard similarity meets the threshold ``least``.

    ``members`` has one row per (``bucket``, ``node``), with the node's ``n_shingles`` and the
    bucket's minimum node as ``leader``. ``sets`` holds each node's distinct 64-bit ``shingles``.
    """

    members: DataFrame
    sets: DataFrame
    least: Fraction
    tile_sets: int
    scratch: ScratchSpace

    def roots(self) -> DataFrame:
        """Map each ``node`` to its component's minimum node as ``root``. Root nodes are omitted."""
        n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("room")
        node_leaders = self.members.groupBy("node", n_slots).agg(
            F.min("leader").alias("home")
        )
        nodes = self.scratch.table(self._tiled(node_leaders, F.col("home")), "tiles")
        # The second tiling uses negative tile numbers to avoid collisions with the first.
        second_tile = F.col("tile").withField(
            "number", -1 - F.pmod(F.hash("node"), "n_tiles")
        )
        tiles = F.array_compact(
            F.array("tile", F.when(F.col("n_tiles") > 1, second_tile))
        )
        assignments = nodes.select("node", "room", F.explode(tiles).alias("tile"))
        roots = self._connected(assignments.withColumn("other", F.col("tile")))

        assignments = self.scratch.table(self._remaining_visits(nodes, roots), "visits")
        return roots if assignments.isEmpty() else self._connected(assignments, roots)

    def _tiled(self, nodes: DataFrame, group_key: Column) -> DataFrame:
        """Assign each node a ``tile`` by hashing it into the ``n_tiles`` that its group needs."""
        nodes = nodes.drop("n_tiles", "tile").withColumn("crowd", group_key)
        n_tiles = F.ceil(F.sum("room") / self.tile_sets).alias("n_tiles")
        group_stats = nodes.groupBy("crowd").agg(F.min("node").alias("first"), n_tiles)
        tile = F.struct("first", F.pmod(F.xxhash64("node"), "n_tiles").alias("number"))
        tiled = splittable_join(nodes, group_stats, ["crowd"]).withColumn("tile", tile)
        return tiled.drop("crowd", "first")

    def _remaining_visits(self, nodes: DataFrame, roots: DataFrame) -> DataFrame:
        """Pair each ``node`` and its ``tile`` with every ``other`` tile of unresolved candidates."""
        nodes = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        component_weights = nodes.groupBy("root").agg(F.sum("room").alias("weight"))
        nodes = splittable_join(nodes, component_weights, ["root"]).withColumn(
            "met_in", F.col("tile")
        )
        # Tile large components separately, so that the few remaining sets span only a few tiles.
        is_large = 2 * F.col("weight") >= self.tile_sets
        nodes = self._tiled(
            nodes, F.when(is_large, -1 - F.col("root")).otherwise(F.col("home"))
        )
        members = self.members.select("bucket", "node").join(
            nodes.drop("home", "n_tiles"), "node"
        )
        members = self.scratch.table(members, "members")

        def has_multiple(column: str) -> Column:
            return F.min(column) < F.max(column)

        is_unresolved = has_multiple("root") & (
            has_multiple("met_in.first") | has_multiple("met_in.number")
        )
        main_root = F.max_by("root", F.struct("weight", "root"))
        buckets = members.groupBy("bucket").agg(
            main_root.alias("main"), is_unresolved.alias("is_open")
        )
        members = splittable_join(members, buckets.where("is_open"), ["bucket"])
        members = self.scratch.table(members, "open-members")
        main_members = members.where("root = main")
        other_members = members.where("root <> main")

        def join_candidate_tiles(
            source_members: DataFrame, candidates: DataFrame
        ) -> DataFrame:
            tiles = candidates.select("bucket", F.col("tile").alias("other")).distinct()
            return splittable_join(source_members, tiles, ["bucket"])

        assignments = join_candidate_tiles(members, other_members).union(
            join_candidate_tiles(other_members, main_members)
        )
        return assignments.select("node", "room", "tile", "other").distinct()

    def _connected(
        self, assignments: DataFrame, existing_edges: DataFrame | None = None
    ) -> DataFrame:
        """Compute connected components from matches in each tile pair and ``existing_edges``."""
        spark = assignments.sparkSession
        threshold = self.least

        def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                star_edges = [
                    _find_star_edges(candidates.values, threshold)
                    for candidates in batch["sets"]
                ]
                yield pa.record_batch(list(np.hstack(star_edges)), ["node", "root"])

        n_bytes = (
            8 * _SHINGLES_PER_SLOT * (assignments.agg(F.sum("room")).first()[0] or 0)
        )
        n_tasks = get_block_count(spark, n_bytes / _BLOCKS_PER_TASK)
        tile_pair = F.struct(
            F.least("tile", "other"), F.greatest("tile", "other")
        ).alias("tiles")
        edges = (
            splittable_join(assignments, self.sets, ["node"])
            .select(tile_pair, F.struct("node", "shingles").alias("set"))
            .repartition(max(n_tasks, spark.sparkContext.defaultParallelism), "tiles")
            .groupBy("tiles")
            .agg(F.collect_list("set").alias("sets"))
            .where(F.size("sets") > 1)
            .mapInArrow(compare_sets, _EDGES_SCHEMA)
        )
        edges = self.scratch.table(edges, "links")
        return connected_components(
            edges if existing_edges is None else edges.union(existing_edges),
            self.scratch,
        )


def overlap_matrix(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute exact intersection sizes between different sets by multiplying incidence matrices."""
    n_sets = len(offsets) - 1
    columns = arrays.factorize(shingles)
    is_shared = np.bincount(columns) > 1
    rows = np.repeat(np.arange(n_sets), np.diff(offsets))[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    n_columns = np.count_nonzero(is_shared)
    # Per-chunk counts are small enough to be exact in float32.
    chunk_width = max(min(_MATRIX_CELLS // n_sets, n_columns), 1)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((n_sets, chunk_width), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_star_edges(sets: pa.StructArray, threshold: Fraction) -> np.ndarray:
    """Cluster similar sets and return an edge from each non-root node to its component's minimum.

    The result is a 2 x N array, with nodes in the first row and their roots in the second.
    """
    nodes, (data, offsets) = sets.field("node").to_numpy(), arrays.flatten_text_bytes(
        sets.field("shingles")
    )
    shingles = data.copy().view(np.uint64)
    offsets = offsets // 8
    overlaps = overlap_matrix(shingles, offsets)
    sizes = np.diff(offsets)
    is_similar = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    roots = arrays.group_minimum(
        find_local_roots(len(nodes), *np.nonzero(np.triu(is_similar, 1))), nodes
    )
    return np.stack((nodes, roots))[:, roots < nodes]
