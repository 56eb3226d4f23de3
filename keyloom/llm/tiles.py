"""Tiled set similarity join: find pairs of sets whose Jaccard similarity meets a threshold.

Sets are partitioned into tiles of bounded size, each within one band of set sizes. For each pair of
tiles, hashed bitmap signatures give an upper bound on each overlap (Sandes et al., 2020), and exact
intersections are computed only for the remaining candidates.

Comparing all tiles in adjacent bands would be quadratic in the corpus size. Prefix filtering avoids
this: under a global shingle order, matching sets must share a prefix shingle (Chaudhuri et al.,
2006). Each band is split into groups of similar sets, and groups are paired only if they share a
prefix shingle and have compatible sizes. Grouping affects only performance, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import arrays
from keyloom.llm.components import connected_components, find_local_roots
from keyloom.llm.scratch import ScratchSpace
from keyloom.operators.joins import splittable_join

# A set with more shingles than this occupies multiple slots in a tile.
_SHINGLES_PER_SLOT = 512
_MEMBER_COLUMNS = ("node", "n_copies", "n_shingles", "shared")
_LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"


@dataclass(frozen=True)
class TileJoin:
    """Self-join of ``sets`` that links pairs whose similarity meets the threshold ``least``.

    Each set has a ``node`` id, ``n_copies``, its size ``n_shingles``, its ``prefix``, and
    ``shared``, the sorted 64-bit hashes of its shingles that may also appear in another set.
    """

    sets: DataFrame
    least: Fraction
    tile_sets: int
    scratch: ScratchSpace

    def roots_and_links(self) -> tuple[DataFrame, DataFrame]:
        """Return the `roots` and, per linked ``node``, its ``n_links`` to copies of other sets."""
        links = self._links(self._grouped(self._homes()), _all_tile_pairs)
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        return connected_components(_edges(links), self.scratch), link_counts

    def roots(self) -> DataFrame:
        """Compute connected components, avoiding all-pairs comparison within large components.

        The first pass compares each tile of a multi-tile group with only a few others, which
        connects almost all near-duplicates. The second pass runs the remaining comparisons,
        skipping sets that are already in the same large component.
        """
        members = self._grouped(self._homes())
        roots = connected_components(
            _edges(self._links(members, _sparse_tile_pairs)), self.scratch
        )
        multi_tile = members.where("group.n_tiles > 1")
        if multi_tile.isEmpty():
            return roots
        multi_tile = multi_tile.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        large_components = multi_tile.groupBy("root").agg(F.sum(_room()).alias("room"))
        large_components = large_components.where(2 * F.col("room") >= self.tile_sets)
        large_components = large_components.select(
            "root", F.col("root").alias("component")
        )
        assignments = splittable_join(multi_tile, large_components, ["root"], "left")
        assignments = assignments.select(
            "node", "n_shingles", F.col("group.id").alias("home"), "component"
        )
        extra_edges = _edges(self._links(self._grouped(assignments), _all_tile_pairs))
        return connected_components(roots.union(extra_edges), self.scratch)

    def _homes(self) -> DataFrame:
        """Assign each set with shared prefix shingles a ``home``: the lowest node containing one."""
        postings = self.sets.select(
            "node", "n_shingles", F.explode("prefix").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("node").alias("home"), F.count("*")
        )
        shingle_stats = shingle_stats.toDF("shingle", "home", "n_holders").where(
            "n_holders > 1"
        )
        by_node = splittable_join(postings, shingle_stats, ["shingle"]).groupBy(
            "node", "n_shingles"
        )
        return by_node.agg(
            F.min("home").alias("home"), F.lit(None).cast("long").alias("component")
        )

    def _grouped(self, assignments: DataFrame) -> DataFrame:
        """Assign each set a ``group`` (by ``home``, size band and any component) and a ``tile``."""
        size = F.col("n_shingles")
        band = F.floor(F.log(max(float(1 / self.least), 1.05), size))
        keyed = assignments.withColumn(
            "key", F.struct("home", band.alias("band"), "component")
        )
        group = F.struct(
            F.min("node").alias("id"),
            F.ceil(F.sum(_room()) / self.tile_sets).alias("n_tiles"),
            F.min(size).alias("smallest"),
            F.max(size).alias("largest"),
            F.min("component").alias("component"),
        )
        members = splittable_join(
            keyed, keyed.groupBy("key").agg(group.alias("group")), ["key"]
        )
        tile = _select_tile("group", F.xxhash64("node")).alias("tile")
        return self.scratch.table(
            members.select("node", "n_shingles", "group", tile), "tiles"
        )

    def _group_pairs(self, members: DataFrame) -> DataFrame:
        """Return group pairs ``left <= right`` with a shared prefix shingle and compatible sizes."""
        postings = members.select(
            F.explode("prefix").alias("shingle"), "group"
        ).distinct()
        left = F.col("left")
        right = F.col("right")
        threshold = self.least

        def passes_size_filter(group: Column, other: Column) -> Column:
            return (
                group["largest"] * threshold.denominator
                >= other["smallest"] * threshold.numerator
            )

        sides = (postings.toDF("shingle", side) for side in ("left", "right"))
        pairs = splittable_join(*sides, ["shingle"]).select("left", "right")
        can_link = passes_size_filter(left, right) & passes_size_filter(right, left)
        return pairs.where((left["id"] <= right["id"]) & can_link).distinct()

    def _links(
        self, members: DataFrame, pair_tiles: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return one row per tile pair and linked set, with its local ``root`` and ``n_links``."""
        schema = arrays.arrow_schema(_LINKS_SCHEMA)
        threshold = self.least

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(*batch.columns)
                results = [
                    _compare_tiles(left.values, right.values, threshold)
                    for left, right in pairs
                ]
                columns = dict(zip(schema.names, map(np.concatenate, zip(*results))))
                yield from arrays.table_of(columns, schema).to_batches()

        members = self.sets.join(members.drop("n_shingles"), "node")
        tiles = members.groupBy("tile").agg(F.collect_list(F.struct(*_MEMBER_COLUMNS)))
        same_component = (
            F.col("left.component") == F.col("right.component")
        ).eqNullSafe(True)
        pairs = pair_tiles(self._group_pairs(members).where(~same_component))
        for side in ("left", "right"):
            pairs = splittable_join(pairs, tiles.toDF(side, f"{side}_sets"), [side])
        right_sets = F.when(F.col("left") != F.col("right"), F.col("right_sets"))
        pairs = pairs.select("left_sets", right_sets.alias("right_sets"))
        return self.scratch.table(
            pairs.mapInArrow(compare_batches, _LINKS_SCHEMA), "links"
        )


def _room() -> Column:
    return F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)


def _edges(links: DataFrame) -> DataFrame:
    return links.where("root < node").select("node", "root")


def _select_tile(group_col: str, index: Column) -> Column:
    """Return the group's tile at ``index`` modulo its tile count."""
    return F.struct(
        f"{group_col}.id", F.pmod(index, f"{group_col}.n_tiles").alias("number")
    ).alias(group_col)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _all_tile_pairs(groups: DataFrame) -> DataFrame:
    return (
        groups.withColumn("one", _explode_range(F.col("left.n_tiles")))
        .withColumn("other", _explode_range(F.col("right.n_tiles")))
        .where("left.id < right.id OR one <= other")
        .select(
            _select_tile("left", F.col("one")), _select_tile("right", F.col("other"))
        )
    )


def _sparse_tile_pairs(groups: DataFrame) -> DataFrame:
    """Return pairs covering every tile of both groups; exhaustive if either has a single tile.

    Within a group, each tile is also paired with its parent in a binary tree over the tiles.
    """
    index = F.col("other")
    parent = F.when(F.col("left.id") == F.col("right.id"), F.shiftright(index, 1))
    return (
        groups.withColumn(
            "other", _explode_range(F.greatest("left.n_tiles", "right.n_tiles"))
        )
        .withColumn(
            "one", F.explode(F.array_distinct(F.array(index, parent.otherwise(index))))
        )
        .select(_select_tile("left", F.col("one")), _select_tile("right", index))
    )


def _compare_tiles(
    left: pa.StructArray, right: pa.StructArray | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join two tiles, or self-join one, and aggregate the links into one row per linked set."""
    members = left if right is None else pa.concat_arrays([left, right])
    nodes, n_copies, sizes = (
        members.field(name).to_numpy() for name in _MEMBER_COLUMNS[:3]
    )
    data, offsets = arrays.flatten_text_bytes(members.field("shared"))
    shingles = data.copy().view(np.uint64)
    offsets = offsets // 8

    if right is None:
        left_idx, right_idx = np.triu_indices(len(left), 1)
    else:
        left_idx, right_idx = np.divmod(np.arange(len(left) * len(right)), len(right))
        right_idx += len(left)
    total_size = sizes[left_idx] + sizes[right_idx]
    min_overlap = -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
    can_link = overlap_bounds(shingles, offsets, left_idx, right_idx) >= min_overlap
    left_idx = left_idx[can_link]
    right_idx = right_idx[can_link]
    min_overlap = min_overlap[can_link]
    is_linked = compute_overlaps(shingles, offsets, left_idx, right_idx) >= min_overlap
    left_idx = left_idx[is_linked]
    right_idx = right_idx[is_linked]

    src = np.append(left_idx, right_idx)
    dst = np.append(right_idx, left_idx)
    n_links = np.bincount(src, n_copies[dst], len(nodes)).astype(np.int64)
    roots = arrays.group_minimum(
        find_local_roots(len(nodes), left_idx, right_idx), nodes
    )
    return nodes[n_links > 0], roots[n_links > 0], n_links[n_links > 0]


def overlap_bounds(
    shingles: np.ndarray,
    offsets: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on the overlap of each pair of sets from their bitmap signatures.

    Every shingle flips one bit, so each bit that differs between two signatures implies at least
    one shingle in the sets' symmetric difference.
    """
    sizes = np.diff(offsets)
    n_words = int(sizes.mean()) // 32 + 1
    bits = shingles % np.uint64(64 * n_words)
    word_idx = np.repeat(np.arange(len(sizes)) * n_words, sizes) + (bits >> 6).view(
        np.int64
    )
    signatures = np.zeros(len(sizes) * n_words, np.uint64)
    np.bitwise_xor.at(signatures, word_idx, np.uint64(1) << (bits & 63))
    signatures = signatures.reshape(-1, n_words)

    hamming_distances = np.empty(len(left_idx), np.int64)
    run_bounds = arrays.run_offsets(left_idx)
    for start, end in zip(run_bounds, run_bounds[1:]):
        diff_bits = signatures[left_idx[start]] ^ signatures[right_idx[start:end]]
        hamming_distances[start:end] = np.bitwise_count(diff_bits).sum(axis=1)
    bitmap_bounds = (sizes[left_idx] + sizes[right_idx] - hamming_distances) // 2
    return np.minimum(bitmap_bounds, np.minimum(sizes[left_idx], sizes[right_idx]))


def compute_overlaps(
    shingles: np.ndarray,
    offsets: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Compute the exact overlap of each pair of non-empty sorted sets.

    The sets are merged once into a sorted vocabulary. Each set is then intersected with all its
    candidates in one pass, by building a membership mask and counting each candidate's hits.
    """
    counts = np.empty(len(left_idx), np.int64)
    if not len(left_idx):
        return counts
    vocab, codes = np.unique(shingles, return_inverse=True)
    codes_by_set = np.split(codes, offsets[1:-1])
    sizes = np.diff(offsets)
    run_bounds = arrays.run_offsets(left_idx)
    for start, end in zip(run_bounds, run_bounds[1:]):
        mask = np.zeros(len(vocab), np.uint8)
        mask[codes_by_set[left_idx[start]]] = 1
        candidates = right_idx[start:end]
        hits = mask.take(
            np.concatenate(
                [codes_by_set[candidate] for candidate in candidates.tolist()]
            )
        )
        hit_offsets = arrays.lengths_to_offsets(sizes[candidates])[:-1]
        counts[start:end] = np.add.reduceat(hits, hit_offsets, dtype=np.int32)
    return counts
