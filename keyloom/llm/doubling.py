"""Distributed prefix doubling: rank suffixes by progressively longer prefixes.

At depth ``d``, two positions have the same rank if and only if the ``d`` bytes starting at each are
equal. Each round pairs the rank at a position with the rank at a fixed offset after it, sorts the
pairs in Spark, and assigns equal pairs the same new rank, increasing the depth by that offset. Once
a suffix has a unique rank it stays unique, so it is excluded from later rounds.

The rank of a group of equal prefixes is its minimum position. Within a repeated passage the rank
therefore increases by one per byte, which allows run-length encoding: each row represents
``length`` consecutive positions starting at ``position``, with consecutive ranks from ``rank``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import (
    arrow_schema,
    group_minimum,
    numbers,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    table_of,
)
from keyloom.llm.blocks import get_task_count
from keyloom.llm.scratch import ScratchSpace
from keyloom.llm.texts import group_by_position_block
from keyloom.operators.joins import splittable_join

RUNS_SCHEMA = "position bigint, length bigint, rank bigint"
# A pair's second rank is stored as a delta from the first, which is constant within a run.
_PAIR_RUNS_SCHEMA = f"{RUNS_SCHEMA}, gap bigint"
_PAIR_KEY = ["gap", "rank", "length"]
_RERANKED_SCHEMA = (
    "gap bigint, rank bigint, length bigint, "
    "parts array<struct<skip: bigint, length: bigint, rank: bigint>>"
)
# Runs are split at ranks that are multiples of this size, so equal pairs share a stripe and a gap,
# and the number of distinct runs per stripe and gap is bounded.
_STRIPE_SIZE = 256


def double_prefixes(
    runs: DataFrame, depth: int, target_depth: int, n_blocks: int, scratch: ScratchSpace
) -> DataFrame:
    """Given runs of suffixes tied at ``depth``, return those still tied at ``target_depth``."""
    while depth < target_depth:
        offset = min(depth, target_depth - depth)
        pairs = scratch.table(_build_rank_pairs(runs, offset, n_blocks), "rank-pairs")
        if pairs.isEmpty():
            return pairs.drop("gap")
        runs = _rerank(pairs, n_blocks)
        depth = depth + offset
    return runs


def merge_adjacent_runs(
    positions: np.ndarray, lengths: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs whose positions and ranks are both contiguous."""
    offsets = lengths_to_offsets(lengths)
    boundaries = run_offsets(positions - offsets[:-1], positions - ranks)
    return (
        positions[boundaries[:-1]],
        np.diff(offsets[boundaries]),
        ranks[boundaries[:-1]],
    )


def _build_rank_pairs(runs: DataFrame, offset: int, n_blocks: int) -> DataFrame:
    """Build runs of rank pairs where both ``position`` and ``position + offset`` have tied ranks."""
    schema = arrow_schema(_PAIR_RUNS_SCHEMA)

    def build_block_pairs(block_runs: pa.Table) -> pa.Table:
        sorted_runs = numbers(
            block_runs.sort_by("position"), "position", "length", "rank"
        )
        starts, lengths, ranks = merge_adjacent_runs(*sorted_runs)
        ends, shifts = starts + lengths, ranks - starts

        first_overlaps = np.searchsorted(ends, starts + offset, side="right")
        n_overlaps = np.searchsorted(starts, ends + offset) - first_overlaps
        left = np.repeat(np.arange(len(starts)), n_overlaps)
        right = concat_ranges(first_overlaps, n_overlaps)
        low = np.maximum(starts[left], starts[right] - offset) + shifts[left]
        high = np.minimum(ends[left], ends[right] - offset) + shifts[left]

        n_stripes = (high - 1) // _STRIPE_SIZE - low // _STRIPE_SIZE + 1
        pair_ids = np.repeat(np.arange(len(low)), n_stripes)
        stripe_starts = concat_ranges(low // _STRIPE_SIZE, n_stripes) * _STRIPE_SIZE
        low = np.maximum(low[pair_ids], stripe_starts)
        high = np.minimum(high[pair_ids], stripe_starts + _STRIPE_SIZE)
        shift = shifts[left][pair_ids]
        gap = (shifts[right] + offset - shifts[left])[pair_ids]
        pairs = {"position": low - shift, "length": high - low, "rank": low, "gap": gap}
        return table_of(pairs, schema)

    return group_by_position_block(runs, n_blocks).applyInArrow(
        build_block_pairs, _PAIR_RUNS_SCHEMA
    )


def _rerank(pairs: DataFrame, n_blocks: int) -> DataFrame:
    """Sort the pairs and assign each duplicated pair its minimum position as the new rank.

    Identical runs are deduplicated before the sort, so a passage costs the same to sort regardless
    of how many documents contain it.
    """
    schema = arrow_schema(_RERANKED_SCHEMA)

    def rerank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripes in _rebatch_by_stripe(batches):
            yield from table_of(_compute_new_ranks(stripes), schema).to_batches()

    reranked = (
        pairs.groupBy(*_PAIR_KEY)
        .agg(F.min("position").alias("position"), F.count("*").alias("n_runs"))
        .withColumn("stripe", F.expr(f"rank div {_STRIPE_SIZE}"))
        .repartition(get_task_count(pairs.sparkSession, n_blocks), "gap", "stripe")
        .sortWithinPartitions("gap", "rank")
        .mapInArrow(rerank_partition, _RERANKED_SCHEMA)
    )
    parts = splittable_join(pairs, reranked, _PAIR_KEY).select(
        "position", F.inline("parts")
    )
    return parts.select(
        (F.col("position") + F.col("skip")).alias("position"), "length", "rank"
    )


def _rebatch_by_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no (gap, stripe) group spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_group_start = run_offsets(*numbers(rows, "gap", "stripe"))[-2]
        buffered = [rows.slice(last_group_start)]
        if last_group_start:
            yield rows.slice(0, last_group_start)
    yield from buffered


def _compute_new_ranks(runs: pa.RecordBatch) -> dict:
    """Return the parts of each run whose pairs occur more than once, with their new ranks."""
    ranks, lengths, positions, n_runs = numbers(
        runs, "rank", "length", "position", "n_runs"
    )
    group_sizes = np.diff(run_offsets(*numbers(runs, "gap", "stripe")))
    # Map the stripes onto one axis where equal pairs coincide, and split it at every run boundary.
    starts = (
        np.repeat(np.arange(len(group_sizes)), group_sizes) * _STRIPE_SIZE
        + ranks % _STRIPE_SIZE
    )
    boundaries = np.union1d(starts, starts + lengths)
    first_segments = np.searchsorted(boundaries, starts)
    n_segments = np.searchsorted(boundaries, starts + lengths) - first_segments
    run_ids, segment_ids = np.repeat(np.arange(len(runs)), n_segments), concat_ranges(
        first_segments, n_segments
    )

    is_tied = np.bincount(segment_ids, n_runs[run_ids])[segment_ids] > 1
    run_ids, segment_ids = run_ids[is_tied], segment_ids[is_tied]
    skips = boundaries[segment_ids] - starts[run_ids]
    new_ranks = group_minimum(segment_ids, positions[run_ids] + skips)

    packed = run_ids * 2 * _STRIPE_SIZE + skips
    packed, part_lengths, new_ranks = merge_adjacent_runs(
        packed, np.diff(boundaries)[segment_ids], new_ranks
    )
    run_ids, skips = np.divmod(packed, 2 * _STRIPE_SIZE)
    offsets = run_offsets(run_ids)
    parts = pa.StructArray.from_arrays(
        [skips, part_lengths, new_ranks], ["skip", "length", "rank"]
    )
    keys = {name: runs[name].take(run_ids[offsets[:-1]]) for name in _PAIR_KEY}
    return {**keys, "parts": pa.LargeListArray.from_arrays(offsets, parts)}
