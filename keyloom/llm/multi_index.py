"""Multi-index hashing: binary code segments and per-task partitions of their hash tables."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pandas as pd

from keyloom.llm import arrays

# Number of probes or candidates processed per chunk.
_CHUNK_SIZE = 1 << 19

Arrays = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class Segment:
    """A field of ``width`` bits, starting at bit ``shift``, in one 64-bit word of a code."""

    word: int
    shift: int
    width: int

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Extract this segment's value from each row of a matrix of 64-bit words."""
        return codes[:, self.word] >> self.shift & (1 << self.width) - 1


def plan_segments(n_rows: int, n_words: int) -> list[Segment]:
    """Split codes into segments of about ``log2(n_rows)`` bits, giving about one row per value."""
    segments_per_word = min(max(round(64 / max(n_rows.bit_length(), 1)), 2), 6)
    bit_offsets = [64 * i // segments_per_word for i in range(segments_per_word + 1)]
    return [
        Segment(word, a, b - a)
        for word in range(n_words)
        for a, b in pairwise(bit_offsets)
    ]


class Postings:
    """Posting lists for rows whose values in one segment differ only in the lowest ``n_bits``."""

    def __init__(
        self,
        segments: list[Segment],
        segment_idx: int,
        n_bits: int,
        ids: np.ndarray,
        codes: np.ndarray,
    ) -> None:
        self._segments = segments
        self._number = segment_idx
        self._n_bits = n_bits
        values = segments[segment_idx].of(codes)
        order = np.argsort(values)
        self._ids, self._codes = ids[order], codes[order]
        self._offsets = arrays.run_offsets(values[order])
        self._values = pd.Index(values[order][self._offsets[:-1]])

    def search(
        self, queries: np.ndarray, max_distances: np.ndarray, radius: int, k: int
    ) -> Iterator[Arrays]:
        """Yield query indices, row ids and Hamming distances for matches at ``radius``.

        Includes only rows that the search reaches first through this segment, that are within
        the query's maximum distance, and that could be in its top ``k``.
        """
        for query_idx, row_idx in self._candidates(
            self._segments[self._number].of(queries), radius
        ):
            diff_bits = self._codes.take(row_idx, axis=0) ^ queries.take(
                query_idx, axis=0
            )
            distances = np.bitwise_count(diff_bits.view(np.uint64)).sum(
                axis=1, dtype=np.int32
            )
            matches = np.flatnonzero(distances <= max_distances[query_idx])
            radii = [
                np.bitwise_count(segment.of(diff_bits[matches]))
                for segment in self._segments
            ]
            matches = matches[np.argmin(radii, axis=0) == self._number]
            matches = matches[
                np.lexsort(
                    (
                        self._ids[row_idx[matches]],
                        distances[matches],
                        query_idx[matches],
                    )
                )
            ]
            offsets = arrays.run_offsets(query_idx[matches])
            top_k = matches[
                arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
            ]
            yield query_idx[top_k], self._ids[row_idx[top_k]], distances[top_k]

    def _candidates(self, query_values: np.ndarray, radius: int) -> Iterator[Arrays]:
        """Yield chunks of query and row indices whose segments differ in exactly ``radius`` bits."""
        for query_idx, value_idx in self._probes(query_values, radius):
            starts = self._offsets[value_idx]
            sizes = self._offsets[value_idx + 1] - self._offsets[value_idx]
            for start, end in pairwise(
                arrays.run_offsets(np.cumsum(sizes) // _CHUNK_SIZE)
            ):
                chunk = slice(start, end)
                yield np.repeat(query_idx[chunk], sizes[chunk]), arrays.concat_ranges(
                    starts[chunk], sizes[chunk]
                )

    def _probes(self, query_values: np.ndarray, radius: int) -> Iterator[Arrays]:
        """Yield query indices and the indices of segment values at Hamming distance ``radius``.

        Falls back to a linear scan when there would be at least as many probes as stored values.
        """
        values = self._values.to_numpy()
        high_bit_diffs = (query_values ^ values[0]) >> self._n_bits << self._n_bits
        remaining_flips = radius - np.bitwise_count(high_bit_diffs).astype(np.int64)
        for n_flips in np.unique(
            remaining_flips[remaining_flips <= self._n_bits]
        ).tolist():
            n_probes = min(math.comb(self._n_bits, n_flips), len(values))
            flip_masks = (
                _bit_flip_masks(self._n_bits, n_flips)
                if n_probes < len(values)
                else None
            )
            active_queries = np.flatnonzero(remaining_flips == n_flips)
            for chunk in np.array_split(
                active_queries, math.ceil(len(active_queries) * n_probes / _CHUNK_SIZE)
            ):
                if flip_masks is None:
                    distances = np.bitwise_count(query_values[chunk, None] ^ values)
                    query_idx, value_idx = np.nonzero(distances == radius)
                else:
                    probes = (query_values ^ high_bit_diffs)[chunk, None] ^ flip_masks
                    value_idx = self._values.get_indexer(probes.ravel())
                    query_idx = np.flatnonzero(value_idx >= 0) // n_probes
                    value_idx = value_idx[value_idx >= 0]
                yield chunk[query_idx], value_idx


def _bit_flip_masks(n_bits: int, n_flips: int) -> np.ndarray:
    """Return all masks of width ``n_bits`` with exactly ``n_flips`` bits set."""
    bits = [1 << position for position in range(n_bits)]
    return np.fromiter(map(sum, combinations(bits, n_flips)), np.int64)
