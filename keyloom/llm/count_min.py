"""A distributed count-min sketch that scales with the corpus.

The width is fixed up front from the corpus size. Each block builds a local sketch of that width
from its own keys and shuffles the non-zero counters. These are summed per slice, and each block
receives the totals of the counters it updated. Collisions can only increase a counter, so the
minimum of a key's counters never underestimates its true count. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from keyloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    numbers,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from keyloom.llm.blocks import Blocks, Records, block_bytes, get_block_count

# With these settings, about 0.1% of keys that occur once are falsely reported as duplicates.
_DEPTH = 2
_WIDTH_PER_KEY = 32
# Summing one key's counters takes about as much memory as this many bytes of a block.
_KEY_WEIGHT = 4


@dataclass(frozen=True)
class CountMin:
    """A sketch of 64-bit hashes with ``width`` counters per row, split into one slice per task."""

    width: int
    n_slices: int

    @classmethod
    def for_blocks(cls, blocks: Blocks, bytes_per_key: float) -> CountMin:
        """Size a sketch for one key per ``bytes_per_key`` bytes. A poor estimate only costs accuracy."""
        spark = blocks.parcels.sparkSession
        n_keys = math.ceil(blocks.count * block_bytes(spark) / bytes_per_key)
        return cls(
            _WIDTH_PER_KEY * n_keys, get_block_count(spark, _KEY_WEIGHT * n_keys)
        )

    def filled(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build a sparse sketch of ``keys``: the indices of the non-zero counters and their counts."""
        counters = np.sort(np.concatenate(list(self._counters(keys))))
        offsets = run_offsets(counters)
        return counters[offsets[:-1]], np.diff(offsets).astype(np.int32)

    def repeats(
        self,
        blocks: Blocks,
        extract_keys: Callable[[pa.Table], np.ndarray],
        n_tags: int = 0,
    ) -> Blocks:
        """Merge the local sketches and send each block its ``counter``s with a ``total`` above 1.

        If ``n_tags`` is set, first-row counters also get a ``tag`` below ``n_tags``, used by `tags`.
        """
        slice_size = math.ceil(_DEPTH * self.width / self.n_slices)

        def sketch_block(
            block_id: int, records: pa.Table
        ) -> tuple[Records, np.ndarray]:
            counters, counts = self.filled(extract_keys(records))
            senders = np.full(len(counters), block_id, np.int32)
            return {
                "counter": counters,
                "count": counts,
                "sender": senders,
            }, counters // slice_size

        def merge_slice(
            slice_id: int, partial_counts: pa.Table
        ) -> tuple[Records, np.ndarray]:
            merged, senders = _sum_sketch_slice(slice_id, partial_counts)
            if not n_tags:
                return merged, senders
            counters = merged["counter"]
            tags = np.zeros(len(senders), np.int32)
            in_first_row = counters < self.width
            tags[in_first_row] = _hash_counter_senders(
                counters[in_first_row], senders[in_first_row], n_tags
            )
            return {**merged, "tag": tags}, senders

        return blocks.send(sketch_block, self.n_slices).send(merge_slice, blocks.count)

    def estimates(self, keys: np.ndarray, repeats: pa.Table | None) -> np.ndarray:
        """Estimate the count of each key in a block, given that block's output from `repeats`."""
        if repeats is None:
            return np.ones(len(keys), np.int64)
        counter_index = pd.Index(repeats["counter"].to_numpy())
        totals = np.append(repeats["total"], 1)
        return np.min(
            [totals[counter_index.get_indexer(row)] for row in self._counters(keys)],
            axis=0,
        )

    def tags(self, keys: np.ndarray, repeats: pa.Table | None) -> np.ndarray:
        """For each repeated key in a block, return a hash of the set of blocks that contain it.

        A key has the same tag in every block. Keys found in the same blocks usually share a tag.
        """
        if repeats is None:
            return np.zeros(len(keys), np.int64)
        counter_index = pd.Index(repeats["counter"].to_numpy())
        tags = np.append(repeats["tag"], 0)
        return tags[counter_index.get_indexer(next(self._counters(keys)))].astype(
            np.int64
        )

    def _counters(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the counter index of every key, one array per sketch row."""
        for row in range(_DEPTH):
            keys = mix64(keys + GOLDEN_GAMMA)
            yield (keys % np.uint64(self.width)).view(np.int64) + row * self.width


def _sum_sketch_slice(
    slice_id: int, partial_counts: pa.Table
) -> tuple[Records, np.ndarray]:
    counters, counts, senders = numbers(partial_counts, "counter", "count", "sender")
    # Packing the row index into the low bits and sorting is several times faster than an argsort.
    n_bits = len(counters).bit_length()
    packed = np.sort(counters - counters.min() << n_bits | np.arange(len(counters)))
    order = packed & (1 << n_bits) - 1
    offsets = run_offsets(packed >> n_bits)
    totals = np.diff(lengths_to_offsets(counts[order])[offsets])
    sizes = np.diff(offsets)
    repeated = np.flatnonzero(totals > 1)
    row_indices = order[concat_ranges(offsets[repeated], sizes[repeated])]
    totals = np.repeat(totals[repeated], sizes[repeated])
    return {"counter": counters[row_indices], "total": totals}, senders[row_indices]


def _hash_counter_senders(
    counters: np.ndarray, senders: np.ndarray, n_tags: int
) -> np.ndarray:
    """For each row, return a hash of all senders of its counter. ``counters`` must be sorted."""
    offsets = run_offsets(counters)
    hash_sums = np.add.reduceat(
        mix64(senders.astype(np.uint64) + GOLDEN_GAMMA), offsets[:-1]
    )
    return np.repeat(hash_sums % np.uint64(n_tags), np.diff(offsets))
