"""Mergeable measures of a span, for :func:`keyloom.operators.aggregates.aggregate_spans`."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class Coverage:
    """Measure a span's coverage of epoch-aligned periods, using its last key column as the time.

    Returns ``n_rows``, the number of non-empty periods as ``n_periods``, the ``longest_run`` of
    consecutive non-empty periods, and the ``longest_gap`` between runs. The aggregation state
    stores the runs, so its size depends on the number of runs rather than rows.
    """

    period: timedelta
    schema = "n_rows bigint, n_periods bigint, longest_run bigint, longest_gap bigint"

    def summarize(self, rows: pd.DataFrame) -> tuple:
        """Return the row count and the start and end periods of each run."""
        timestamps = (
            rows.index.get_level_values(-1).to_numpy("datetime64[us]").view(np.int64)
        )
        periods = timestamps // (self.period // timedelta(microseconds=1))
        return len(rows), *_merge_intervals(periods, periods + 1)

    def merge(self, left: tuple, right: tuple) -> tuple:
        """Sum the row counts and merge adjacent or overlapping runs."""
        return left[0] + right[0], *_merge_intervals(
            *map(np.append, left[1:], right[1:])
        )

    def finish(self, state: tuple) -> dict[str, Any]:
        """Compute the coverage metrics from the final state."""
        n_rows, starts, ends = state
        return {
            "n_rows": n_rows,
            "n_periods": (ends - starts).sum(),
            "longest_run": (ends - starts).max(),
            "longest_gap": (starts[1:] - ends[:-1]).max(initial=0),
        }


@dataclass(frozen=True)
class Spread:
    """Compute the ``mean`` and sample ``stddev`` of an integer column, ignoring nulls.

    The sums are exact, so large values with small differences lose no precision, identical values
    have zero variance, and the result is bit-for-bit the same however the span is partitioned.
    """

    column: str
    schema = "mean double, stddev double"

    def summarize(self, rows: pd.DataFrame) -> tuple:
        """Return the count, sum and sum of squares of the non-null values."""
        values = rows[self.column].array.dropna().to_numpy(object)
        return len(values), values.sum(), (values * values).sum()

    def merge(self, left: tuple, right: tuple) -> tuple:
        """Add the two states element-wise."""
        return tuple(map(sum, zip(left, right)))

    def finish(self, state: tuple) -> dict[str, Any]:
        """Return ``mean`` (null with no values) and ``stddev`` (null with fewer than two)."""
        n, total, sum_squares = state
        stddev = (
            math.sqrt((n * sum_squares - total * total) / (n * n - n))
            if n > 1
            else None
        )
        return {"mean": total / n if n else None, "stddev": stddev}


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
