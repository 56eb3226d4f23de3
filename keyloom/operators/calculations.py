"""Calculations over whole series, to run with :func:`keyloom.operators.folds.fold_spans`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.typing import DataFrameGroupBy


@dataclass(frozen=True)
class Smoothing:
    """Compute each value's position, first difference and exponential moving average (EMA).

    Values must be non-null. A summary is ``(n_rows, first value, last value, weighted sum)``. An
    EMA of ``s`` before a batch becomes ``s * (1 - weight) ** n_rows + weighted sum`` after it, so
    summaries can be merged exactly.
    """

    column: str
    weight: float
    schema = "pos bigint, gain bigint, smooth double"

    def apply(
        self, pdf: pd.DataFrame, before: tuple | None, after: Any
    ) -> dict[str, Any]:
        """Compute ``pos``, ``gain`` and ``smooth`` for one batch."""
        values = pdf[self.column].to_numpy(np.int64)
        offset, first, last, weighted_sum = before or (0, values[0], values[0], 0.0)
        positions = np.arange(offset, offset + len(values))
        return {
            "pos": positions,
            "gain": pa.array(
                values - np.append(last, values[:-1]), mask=positions == 0
            ),
            "smooth": self._averages(
                first * self._decay(offset) + weighted_sum, values
            ),
        }

    def apply_to_many(self, spans: DataFrameGroupBy) -> dict[str, Any]:
        """Compute ``pos``, ``gain`` and ``smooth`` for multiple complete spans."""
        values = spans[self.column]
        ema = values.ewm(alpha=self.weight, adjust=False).mean()
        return {"pos": values.cumcount(), "gain": values.diff(), "smooth": ema}

    def summarize(self, pdf: pd.DataFrame) -> tuple:
        """Summarize a single batch."""
        values = pdf[self.column].to_numpy(np.int64)
        return len(values), values[0], values[-1], self._averages(0.0, values)[-1]

    def merge(self, left: tuple, right: tuple) -> tuple:
        """Merge the summaries of two consecutive batches."""
        (n_left, first, _, left_sum), (n_right, _, last, right_sum) = left, right
        return (
            n_left + n_right,
            first,
            last,
            left_sum * self._decay(n_right) + right_sum,
        )

    def _averages(self, initial_ema: float, values: np.ndarray) -> np.ndarray:
        series = pd.Series(np.append(initial_ema, values))
        return series.ewm(alpha=self.weight, adjust=False).mean().to_numpy()[1:]

    def _decay(self, n_rows: int) -> float:
        return (1 - self.weight) ** n_rows


@dataclass(frozen=True)
class Interpolation:
    """Fill missing values by linear interpolation over time between the nearest known values.

    ``columns`` maps input columns to output columns. Null, NaN and infinite values count as missing
    and yield null unless there is a known value on both sides. ``n_filled`` counts the values
    filled per row. A summary holds the time and value of each column's first and last known point.
    """

    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The output schema as a DDL string."""
        return ", ".join(
            [*(f"{name} double" for name in self.columns.values()), "n_filled int"]
        )

    def apply(
        self, pdf: pd.DataFrame, before: dict | None, after: dict | None
    ) -> dict[str, Any]:
        """Compute the interpolated columns for one batch."""
        times = self._times(pdf)
        results = {"n_filled": np.zeros(len(pdf), np.int32)}
        for input_col, output_col in self.columns.items():
            values = pdf[input_col].to_numpy(float, copy=True, na_value=np.nan)
            is_missing = ~np.isfinite(values)
            if is_missing.any():
                known_points = times[~is_missing], values[~is_missing]
                parts = filter(
                    None,
                    [
                        before and before[input_col],
                        known_points,
                        after and after[input_col],
                    ],
                )
                values[is_missing] = self._line(
                    times[is_missing], *map(np.concatenate, zip(*parts))
                )
                results["n_filled"] += is_missing & ~np.isnan(values)
            results[output_col] = pa.array(values, from_pandas=True)
        return results

    def summarize(self, pdf: pd.DataFrame) -> dict:
        """Summarize a single batch."""
        times, summary = self._times(pdf), {}
        for name in self.columns:
            values = pdf[name].to_numpy(float, na_value=np.nan)
            summary[name] = _endpoints(times[np.isfinite(values)]), _endpoints(
                values[np.isfinite(values)]
            )
        return summary

    def merge(self, left: dict, right: dict) -> dict:
        """Merge the summaries of two consecutive batches."""
        return {
            name: tuple(
                _endpoints(np.append(*pair)) for pair in zip(left[name], right[name])
            )
            for name in self.columns
        }

    @staticmethod
    def _times(pdf: pd.DataFrame) -> np.ndarray:
        return pdf.index.get_level_values(-1).to_numpy("datetime64[us]").view(np.int64)

    @staticmethod
    def _line(
        target_times: np.ndarray, times: np.ndarray, values: np.ndarray
    ) -> np.ndarray | float:
        if not len(times):
            return np.nan
        # Use relative times: as doubles, nearby epoch timestamps could become indistinguishable.
        return np.interp(
            target_times - times[0], times - times[0], values, left=np.nan, right=np.nan
        )


def _endpoints(values: np.ndarray) -> np.ndarray:
    return values[[0, -1]] if len(values) > 2 else values
