"""Helpers for Python-side operator code that processes Arrow batches sorted by group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], start_col: str
) -> Iterator[pa.Table]:
    """Rebatch rows so that no group is split. ``start_col`` flags the first row of each group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.flatnonzero(batch[start_col].to_numpy(zero_copy_only=False))
        if len(group_starts) and (pending or group_starts[-1]):
            yield pa.Table.from_batches([*pending, batch[: group_starts[-1]]])
            pending, batch = [], batch[group_starts[-1] :]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def find_run_boundaries(keys: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each run of equal rows, plus the end offset of the last run."""
    is_boundary = np.zeros(len(keys) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in keys.columns:
        is_boundary[1:-1] |= (
            np.diff(pc.dictionary_encode(column, "encode").indices) != 0
        )
    return np.flatnonzero(is_boundary)


def to_indexed_pandas(
    rows: pa.Table | pa.RecordBatch, key: Sequence[str]
) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed by ``key``, using nullable ints to keep precision."""

    def to_nullable_dtype(arrow_type: pa.DataType) -> Any:
        return (
            pd.api.types.pandas_dtype(str(arrow_type).title())
            if pa.types.is_integer(arrow_type)
            else None
        )

    return rows.to_pandas(types_mapper=to_nullable_dtype).set_index(list(key))
