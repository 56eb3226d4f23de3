"""Apply a user-defined, order-dependent pandas calculation to spans of any size.

A span is passed to the calculation as consecutive pandas DataFrames indexed by the key. Most spans
fit in one frame. An oversized span is processed by multiple tasks in parallel: each task summarises
its own frame, and the summaries are merged so that every frame receives a prefix summary of all
preceding rows and a suffix summary of all following rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate, pairwise
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.keys import ColumnNames
from keyloom.operators.batches import to_indexed_pandas, rebatch_by_group
from keyloom.operators.blocks import BLOCK, SPLIT_KEY
from keyloom.operators.series import Series
from keyloom.operators.slots import apply_limit
from keyloom.operators.spans import with_key_columns
from keyloom.table import KeyedTable

_IS_BLOCK_START = "_opens_block"
_SUMMARY = "_summary"


class SpanCalculation(Protocol):
    """A calculation that returns one output row for each row of a span.

    Input frames are never empty. They are sorted in clustering order, indexed by the key, and
    contain the other selected columns. Integers use pandas' nullable dtypes to preserve precision.

    Each frame adds a fraction of a millisecond of overhead regardless of its size. To avoid this,
    implement the optional ``apply_to_many(spans)`` method, which may receive multiple complete
    spans as one grouped frame and must return the same columns as ``apply``.
    """

    schema: str

    def apply(
        self, rows: pd.DataFrame, before: Any, after: Any
    ) -> Mapping[str, ArrayLike]:
        """Compute the output columns for ``rows``, given prefix and suffix summaries (or None)."""

    def summarize(self, rows: pd.DataFrame) -> Any:
        """Return the summary of ``rows`` needed by the rest of the span. It may be of any size."""

    def merge(self, earlier: Any, later: Any) -> Any:
        """Merge the summaries of two adjacent frames."""


def fold_spans(
    table: KeyedTable, calculation: SpanCalculation, by: ColumnNames | None = None
) -> DataFrame:
    """Apply ``calculation`` to each span and return every row's key and calculated columns."""
    prefix = table.key.span_prefix(by)
    key = list(table.key.columns)
    input_df = with_key_columns(table, apply_limit(table, prefix))
    series = Series.of(input_df, prefix, table.key.after(prefix))
    columns = input_df.columns
    iter_frames = partial(_iter_block_frames, key, columns)

    rows = series.rows.withColumn(_SUMMARY, F.lit(None).cast("binary"))
    if series.is_cut:
        # Add each block's summaries as an extra row. Its null keys sort it first in the block.
        rows = rows.unionByName(
            _compute_prefix_suffix_summaries(series, calculation, iter_frames), True
        )
    result_schema = StructType.fromDDL(calculation.schema)
    arrow_schema = to_arrow_schema(result_schema)

    def compute_results(blocks: pa.Table) -> list[Mapping[str, ArrayLike]]:
        summaries = blocks[_SUMMARY].filter(blocks[_IS_BLOCK_START]).to_pylist()
        if hasattr(calculation, "apply_to_many") and not any(summaries):
            span_ids = np.cumsum(blocks[_IS_BLOCK_START].to_numpy())
            spans = to_indexed_pandas(blocks.select(columns), key).groupby(span_ids)
            return [calculation.apply_to_many(spans)]
        summary_pairs = (
            pickle.loads(blob) if blob else (None, None) for blob in summaries
        )
        return [
            calculation.apply(frame, *next(summary_pairs))
            for frame in iter_frames(blocks)
        ]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for blocks in rebatch_by_group(batches, _IS_BLOCK_START):
            results = compute_results(blocks)
            output = blocks.filter(blocks[_SUMMARY].is_null()).select(key)
            for field in arrow_schema:
                values = [
                    pa.array(result[field.name], field.type) for result in results
                ]
                output = output.append_column(field, pa.concat_arrays(values))
            yield from output.combine_chunks().to_batches()

    output_schema = StructType(
        [*input_df.select(*key).schema.toNullable(), *result_schema]
    )
    return _partition_by_block(rows, series).mapInArrow(
        process_partition, output_schema
    )


def _partition_by_block(df: DataFrame, series: Series) -> DataFrame:
    flagged_df = df.withColumn(
        _IS_BLOCK_START, F.row_number().over(series.in_block()) == 1
    )
    return flagged_df.sortWithinPartitions(*series.block_columns, *series.order)


def _compute_prefix_suffix_summaries(
    series: Series, calculation: SpanCalculation, iter_frames: partial
) -> DataFrame:
    """Summarise the rows before and after each block of a split span."""
    block_cols = list(series.block_columns)
    rows = series.rows.where(F.isnotnull(SPLIT_KEY)).withColumn(
        _SUMMARY, F.lit(None).cast("binary")
    )
    schema = rows.select(*block_cols, _SUMMARY).schema.toNullable()

    def with_summaries(blocks: pa.Table, summaries: Iterable[Any]) -> pa.Table:
        pickled = pa.array(map(cloudpickle.dumps, summaries), pa.binary())
        return pa.table(
            [*blocks.select(block_cols).columns, pickled], [*block_cols, _SUMMARY]
        )

    def summarize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in rebatch_by_group(batches, _IS_BLOCK_START):
            summaries = map(calculation.summarize, iter_frames(blocks))
            yield from with_summaries(
                blocks.filter(blocks[_IS_BLOCK_START]), summaries
            ).to_batches()

    def accumulate_summaries(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by(BLOCK)
        partials = list(map(pickle.loads, blocks[_SUMMARY].to_pylist()))
        prefixes = [None, *accumulate(partials[:-1], calculation.merge)]
        suffixes = [
            None,
            *accumulate(partials[:0:-1], lambda acc, x: calculation.merge(x, acc)),
        ]
        return with_summaries(blocks, zip(prefixes, reversed(suffixes)))

    summaries_df = _partition_by_block(rows, series).mapInArrow(
        summarize_blocks, schema
    )
    return summaries_df.groupBy(SPLIT_KEY).applyInArrow(accumulate_summaries, schema)


def _iter_block_frames(
    key: list[str], columns: list[str], blocks: pa.Table
) -> Iterator[pd.DataFrame]:
    """Yield one pandas DataFrame per block, excluding summary rows."""
    is_data_row = blocks[_SUMMARY].is_null().to_numpy()
    rows = to_indexed_pandas(blocks.filter(is_data_row).select(columns), key)
    offsets = (np.cumsum(is_data_row) - is_data_row)[blocks[_IS_BLOCK_START].to_numpy()]
    return (
        rows.iloc[start:end] for start, end in pairwise([*offsets.tolist(), len(rows)])
    )
