"""Count frequent prefixes of suffixes using multikey quicksort (Bentley and Sedgewick, 1997).

Suffix pointers are three-way partitioned around a pivot key at the current depth. The less-than and
greater-than partitions stay at that depth. The equal partition shares one more key, so its size is
the count of that prefix, and it advances to the next depth. Partitions too small to hold a frequent
prefix are pruned without sorting. Each step is vectorized across all partitions at the same depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from keyloom.llm.arrays import lengths_to_offsets


def frequent_prefixes(
    keys: np.ndarray,
    pointers: np.ndarray,
    weights: np.ndarray,
    exempt_lengths: np.ndarray,
    min_count: int,
    max_depth: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pointers and counts of frequent prefixes for each length, starting at 1.

    Suffix ``i`` is ``keys[pointers[i]:]``, terminated by a negative key, with weight ``weights[i]``.
    Its prefixes of up to ``exempt_lengths[i]`` keys are exempt from ``min_count`` pruning.
    """
    suffixes = np.arange(len(pointers), dtype=np.int32)
    sizes = np.array([len(pointers)])
    for depth in range(max_depth):
        support = np.where(
            exempt_lengths > depth, min_count, np.minimum(weights, min_count)
        )
        suffix_data = np.stack(
            (suffixes, keys[pointers[suffixes] + depth], support[suffixes])
        )
        suffixes, sizes = _partition_by_key(
            suffix_data.astype(np.int32), sizes[sizes > 0], min_count
        )
        starts = lengths_to_offsets(sizes)[:-1]
        yield pointers[suffixes[starts]], np.add.reduceat(
            weights[suffixes], starts, dtype=np.int64
        )


def _partition_by_key(
    suffix_data: np.ndarray, sizes: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split contiguous partitions into frequent equal-key groups; return suffixes and sizes."""
    suffixes, keys, support = suffix_data
    rng = np.random.default_rng(0)
    group_suffixes = [suffixes[:0]]
    group_sizes = [sizes[:0]]
    while len(sizes):
        starts = lengths_to_offsets(sizes)[:-1]
        pivots = np.sort(
            keys[starts + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )[1]
        pivot_diffs = keys - np.repeat(pivots, sizes)

        def select_frequent(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            indices = np.flatnonzero(mask)
            offsets = np.searchsorted(indices, np.append(starts, len(mask)))
            is_frequent = (
                np.diff(lengths_to_offsets(support[indices])[offsets]) >= min_count
            )
            return (
                indices[np.repeat(is_frequent, np.diff(offsets))],
                np.diff(offsets)[is_frequent],
            )

        equal_idx, equal_sizes = select_frequent((pivot_diffs == 0) & (keys >= 0))
        group_suffixes.append(suffixes[equal_idx])
        group_sizes.append(equal_sizes)
        pending_idx, sizes = map(
            np.concatenate,
            zip(select_frequent(pivot_diffs < 0), select_frequent(pivot_diffs > 0)),
        )
        suffixes, keys, support = (
            suffixes[pending_idx],
            keys[pending_idx],
            support[pending_idx],
        )
    return np.concatenate(group_suffixes), np.concatenate(group_sizes)
