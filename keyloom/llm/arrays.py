"""NumPy and Arrow helpers used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive slices, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` values starting at each ``starts[i]``."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def factorize(values: np.ndarray | pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    if isinstance(values, np.ndarray):
        # For numeric values, pandas' hash table uses much less memory than Arrow's.
        return pd.factorize(values, size_hint=len(values))[0]
    return pc.dictionary_encode(to_contiguous_array(values)).indices.to_numpy()


def group_minimum(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum int64 value in each row's group, given integer group ids."""
    minimums = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums[groups]


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the values as a single contiguous array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def numbers(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def flatten_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the texts' offsets into that buffer."""
    texts = to_contiguous_array(texts.cast(pa.large_binary()))
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with about ``size`` bytes or elements in a text or list column."""
    buffered, remaining = [], size
    for batch in batches:
        is_list = pa.types.is_nested(batch[column].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1)
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            buffered.append(batch[start:end])
            start, remaining = end, remaining - (offsets[end] - offsets[start])
            if remaining <= 0:
                yield pa.Table.from_batches(buffered).combine_chunks()
                buffered, remaining = [], size
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by slicing ``data`` at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def table_of(columns: Mapping[str, Any] | pa.Table, schema: pa.Schema) -> pa.Table:
    """Build a table from a step's output columns, ordered and cast to match ``schema``."""
    # Arrow's pool would otherwise retain this step's memory, which NumPy cannot reuse in the next.
    pa.default_memory_pool().release_unused()
    return pa.table(columns).select(schema.names).cast(schema)
