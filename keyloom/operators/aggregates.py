"""Reduce each span to one row using user-defined, mergeable aggregates.

A task that reads many rows of a span combines them into a partial state before the shuffle. Small
groups are shuffled as raw rows, which are smaller than a state and cheaper to aggregate together.
If the table has more tasks than ``fan_in``, states are merged by tree aggregation. Regardless of
span size, no task has to hold an entire span or merge states from every other task.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.functions.tokens import token
from keyloom.keys import ColumnNames
from keyloom.operators.batches import to_indexed_pandas, find_run_boundaries
from keyloom.operators.estimates import estimate_task_count
from keyloom.operators.slots import apply_limit
from keyloom.operators.spans import with_key_columns
from keyloom.session import materialize
from keyloom.table import KeyedTable

# Null for raw rows. Otherwise holds the partial states of a piece of a span, on its first row.
_STATES = "_states"


class SpanAggregate(Protocol):
    """A mergeable aggregate that produces one row per span, however the span is split into pieces.

    A piece is a non-empty pandas DataFrame with a subset of the span's rows, not necessarily
    contiguous. It is sorted in clustering order, indexed by the key, and contains the other
    selected columns. Integers use pandas' nullable dtypes. A state can be any picklable object.
    """

    schema: str

    def summarize(self, rows: pd.DataFrame) -> Any:
        """Compute the partial state for one piece."""

    def merge(self, left: Any, right: Any) -> Any:
        """Merge two partial states. They can arrive in any order, and ``left`` may be reused."""

    def finish(self, state: Any) -> Mapping[str, Any]:
        """Compute the result columns from the span's fully merged state."""


def aggregate_spans(
    table: KeyedTable,
    *aggregates: SpanAggregate,
    by: ColumnNames | None = None,
    state: str | None = None,
    earlier: DataFrame | None = None,
    piece_rows: int = 64,
    fan_in: int = 256,
) -> DataFrame:
    """Return exactly one row per span: its key prefix, followed by each aggregate's columns.

    Args:
        state: Name of an optional binary output column for each span's merged states.
        earlier: A previous result with states, covering other rows of the table. It is merged in,
            so a stored summary can be updated incrementally from new rows alone. States are
            pickled, so this must come from a trusted source.
        piece_rows: Minimum number of rows of a span in one task to trigger a map-side combine.
            Does not affect the result.
        fan_in: Approximate number of states per span that one task merges. Does not affect the
            result.
    """
    if not aggregates or piece_rows < 1 or fan_in < 2:
        raise ValueError(
            "Give an aggregate, pieces of a row or more, and a fan-in of two or more"
        )
    if earlier is not None and state is None:
        raise ValueError("Name the column that holds the earlier states")
    prefix = table.key.span_prefix(by)
    key = table.key.columns
    result_schema = StructType.fromDDL(
        ", ".join(aggregate.schema for aggregate in aggregates)
    )
    reducer = _Reducer(aggregates, prefix, key, to_arrow_schema(result_schema))

    def pre_aggregate(rows: DataFrame, min_rows: int) -> DataFrame:
        combine = partial(reducer.combine, min_rows)
        return rows.sortWithinPartitions(*key).mapInArrow(combine, rows.schema)

    rows = with_key_columns(table, apply_limit(table, prefix))
    rows = pre_aggregate(
        rows.withColumn(_STATES, F.lit(None).cast("binary")), piece_rows
    )
    if estimate_task_count(table.rows) > fan_in:
        rows = materialize(rows, "pieces")
        states = rows.where(F.isnotnull(_STATES))
        state_counts = states.groupBy(*prefix).agg(F.count("*").alias("_n_states"))
        n_branches = state_counts.agg(F.max("_n_states")).first()[0] or 0
        while (n_branches := math.ceil(n_branches / fan_in)) > 1:
            branch = F.pmod(token(*key), F.lit(n_branches))
            states = pre_aggregate(states.repartition(*prefix, branch), min_rows=2)
        rows = rows.where(F.isnull(_STATES)).union(states)
    if earlier is not None:
        rows = rows.unionByName(
            earlier.select(*prefix, F.col(state).alias(_STATES)), True
        )
    *key_fields, state_field = rows.select(*prefix, _STATES).schema.toNullable()
    schema = StructType([*key_fields, *result_schema, state_field])
    spans = (
        rows.repartition(*prefix)
        .sortWithinPartitions(*key)
        .mapInArrow(reducer.finish, schema)
    )
    return (
        spans.drop(_STATES)
        if state is None
        else spans.withColumnRenamed(_STATES, state)
    )


@dataclass(frozen=True)
class _Reducer:
    """Per-partition aggregation over batches sorted by key."""

    aggregates: tuple[SpanAggregate, ...]
    prefix: tuple[str, ...]
    key: tuple[str, ...]
    results: pa.Schema

    def combine(
        self, min_rows: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace every ``min_rows`` or more rows and states of a span by one row of states."""
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            boundaries = find_run_boundaries(rows.select(self.prefix))
            is_long = np.diff(boundaries) >= min_rows
            yield rows.filter(np.repeat(~is_long, np.diff(boundaries)))
            combined = self._state_rows(
                rows, boundaries[:-1][is_long], boundaries[1:][is_long]
            )
            # Carry over the last span, which may continue in the next batch.
            yield combined[:-1]
            pending = [combined[-1:]]
        yield from pending

    def finish(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The result of each span, all of whose rows and states are in this task."""
        for spans in filter(len, self.combine(1, batches)):
            records = [
                self._result(pickle.loads(pickled))
                for pickled in spans[_STATES].to_pylist()
            ]
            results = pa.RecordBatch.from_pylist(records, self.results)
            columns = [
                *spans.select(self.prefix).columns,
                *results.columns,
                spans[_STATES],
            ]
            yield pa.record_batch(columns, [*self.prefix, *self.results.names, _STATES])

    def _state_rows(
        self, rows: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
    ) -> pa.RecordBatch:
        if not len(starts):
            return rows[:0]
        is_raw = rows[_STATES].is_null().to_numpy(zero_copy_only=False)
        raw_pdf = to_indexed_pandas(rows.filter(is_raw).drop_columns(_STATES), self.key)
        raw_offsets = np.append(0, np.cumsum(is_raw))
        pickled = rows[_STATES].to_pylist()

        def aggregate_range(start: int, end: int) -> bytes:
            partial_states = list(map(pickle.loads, filter(None, pickled[start:end])))
            if raw_offsets[start] < raw_offsets[end]:
                piece = raw_pdf.iloc[raw_offsets[start] : raw_offsets[end]]
                partial_states.append(
                    [aggregate.summarize(piece) for aggregate in self.aggregates]
                )
            return cloudpickle.dumps(reduce(self._merged, partial_states))

        states = pa.array(map(aggregate_range, starts, ends), rows[_STATES].type)
        return pa.record_batch([*rows.take(starts).columns[:-1], states], rows.schema)

    def _merged(self, left_states: list, right_states: list) -> list:
        return [
            agg.merge(left, right)
            for agg, left, right in zip(self.aggregates, left_states, right_states)
        ]

    def _result(self, states: list) -> dict[str, Any]:
        results = (
            aggregate.finish(state) for aggregate, state in zip(self.aggregates, states)
        )
        return {name: value for result in results for name, value in result.items()}
