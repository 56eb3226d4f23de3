"""Incremental updates: increment a counter, append to a list, or modify set and map entries.

``CounterAdd``, ``ListAppend``, ``SetChange`` and ``MapPut`` each define how a feed of deltas
updates one column. Each change ignores deltas whose operand is null, so one feed can mix all four.
:func:`accumulate` applies any number of changes with a single join to the stored table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from keyloom.functions.columns import ColumnOrName, as_column, null_to_zero
from keyloom.functions.nested import as_set, null_to_empty
from keyloom.operators.slots import collect_in_order
from keyloom.operators.upserts import STORED, overwrite_columns, join_changes
from keyloom.table import KeyedTable

_SEQUENCE = "_sequence"
_OPERAND = "_operand"
_EFFECT = "_effect"


@dataclass(frozen=True, eq=False)
class _DeltaFeed:
    table: KeyedTable
    deltas: DataFrame
    sequence: str

    def distinct(self, operand: Column) -> DataFrame:
        """Return the deltas with a non-null operand, deduplicated by key and sequence number."""
        return self._operands(operand).dropDuplicates([*self._key, _SEQUENCE])

    def last_effects(self, operand: Column, effect: Column) -> DataFrame:
        """Return the effect of the latest delta for each key and operand."""
        grouped = self._operands(operand, effect.alias(_EFFECT)).groupBy(
            *self._key, _OPERAND
        )
        return grouped.agg(F.max_by(_EFFECT, _SEQUENCE).alias(_EFFECT))

    def per_key(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Group by key and return the key columns followed by a struct of the aggregates."""
        net_change = F.struct(
            *[value.alias(name) for name, value in aggregates.items()]
        )
        return df.groupBy(*self._key).agg(net_change)

    @property
    def _key(self) -> tuple[str, ...]:
        return self.table.key.columns

    def _operands(self, operand: Column, *extra_cols: Column) -> DataFrame:
        key_cols = [self.table.stored_form(name).alias(name) for name in self._key]
        sequence = F.col(self.sequence).alias(_SEQUENCE)
        operands_df = self.deltas.select(
            *key_cols, sequence, operand.alias(_OPERAND), *extra_cols
        )
        return operands_df.where(F.isnotnull(_OPERAND))


class Change(ABC):
    """Base class for applying deltas to ``column``, whose type is passed as ``data_type``."""

    column: str
    in_front = False

    @abstractmethod
    def net(self, feed: _DeltaFeed, data_type: DataType) -> DataFrame:
        """Compute the net change per key."""

    @abstractmethod
    def applied(
        self, stored: Column, net_change: Column, data_type: DataType
    ) -> Column:
        """Apply a net change to a stored value, which may be null."""

    def untouched(
        self, stored: Column, net_change: Column, data_type: DataType
    ) -> Column:
        """Return the stored elements that the net change neither removes nor overwrites."""
        return stored

    def makes_row(self, net_change: Column) -> Column:
        """Return whether the change inserts a row when the key does not exist."""
        return net_change.isNotNull()


@dataclass(frozen=True, eq=False)
class CounterAdd(Change):
    """Add ``amount`` to a counter, treating a null or missing counter as 0."""

    column: str
    amount: ColumnOrName

    def net(self, feed: _DeltaFeed, data_type: DataType) -> DataFrame:
        amounts_df = feed.distinct(as_column(self.amount).cast(data_type))
        return feed.per_key(amounts_df, amount=F.sum(_OPERAND))

    def applied(
        self, stored: Column, net_change: Column, data_type: DataType
    ) -> Column:
        return (null_to_zero(stored) + net_change["amount"]).cast(data_type)


@dataclass(frozen=True, eq=False)
class ListAppend(Change):
    """Append the ``elements`` array to a list, or prepend it if ``in_front``, in sequence order."""

    column: str
    elements: ColumnOrName
    in_front: bool = False

    def net(self, feed: _DeltaFeed, data_type: DataType) -> DataFrame:
        elements = as_column(self.elements).cast(data_type)
        appends_df = feed.distinct(F.when(F.size(elements) > 0, elements))
        arrays = collect_in_order(appends_df, F.col(_OPERAND), [_SEQUENCE])
        added = F.flatten(F.reverse(arrays) if self.in_front else arrays)
        return feed.per_key(appends_df, added=added)

    def applied(
        self, stored: Column, net_change: Column, data_type: DataType
    ) -> Column:
        stored = null_to_empty(stored, data_type)
        added = net_change["added"]
        return F.concat(added, stored) if self.in_front else F.concat(stored, added)


@dataclass(frozen=True, eq=False)
class SetChange(Change):
    """Add ``element`` to a set if ``is_added``, else remove it. Its latest delta wins."""

    column: str
    element: ColumnOrName
    is_added: Column

    def net(self, feed: _DeltaFeed, data_type: DataType) -> DataFrame:
        latest_df = feed.last_effects(
            as_column(self.element).cast(data_type.elementType), self.is_added
        )
        return feed.per_key(
            latest_df,
            added=F.collect_list(F.when(F.col(_EFFECT), F.col(_OPERAND))),
            removed=F.collect_list(F.when(~F.col(_EFFECT), F.col(_OPERAND))),
        )

    def applied(
        self, stored: Column, net_change: Column, data_type: DataType
    ) -> Column:
        merged = as_set(
            F.concat(null_to_empty(stored, data_type), net_change["added"]), data_type
        )
        return F.array_except(merged, net_change["removed"])

    def untouched(
        self, stored: Column, net_change: Column, data_type: DataType
    ) -> Column:
        return F.array_except(
            as_set(stored, data_type),
            F.concat(net_change["added"], net_change["removed"]),
        )

    def makes_row(self, net_change: Column) -> Column:
        return F.size(net_change["added"]) > 0


@dataclass(frozen=True, eq=False)
class MapPut(Change):
    """Upsert a map entry, or remove it if ``value`` is null. The latest delta per entry wins."""

    column: str
    key: ColumnOrName
    value: ColumnOrName

    def net(self, feed: _DeltaFeed, data_type: DataType) -> DataFrame:
        entry = as_column(self.key).cast(data_type.keyType), as_column(self.value).cast(
            data_type.valueType
        )
        # Wrap the value in a struct to distinguish a removal from an entry with no delta.
        wrapped_entry = F.struct(_OPERAND, F.struct(_EFFECT))
        puts = F.map_from_entries(F.collect_list(wrapped_entry))
        return feed.per_key(
            feed.last_effects(*entry), puts=puts, n_values=F.count(_EFFECT)
        )

    def applied(
        self, stored: Column, net_change: Column, data_type: DataType
    ) -> Column:
        upserts = F.transform_values(
            net_change["puts"], lambda _, wrapper: wrapper[_EFFECT]
        )
        upserts = F.map_filter(upserts, lambda _, value: value.isNotNull())
        return F.map_concat(
            self.untouched(null_to_empty(stored, data_type), net_change, data_type),
            upserts,
        )

    def untouched(
        self, stored: Column, net_change: Column, data_type: DataType
    ) -> Column:
        def wrap_if_unchanged(_: Column, value: Column, update: Column) -> Column:
            return F.when(update.isNull(), F.struct(value.alias(_EFFECT)))

        wrapped_map = F.map_zip_with(stored, net_change["puts"], wrap_if_unchanged)
        unchanged = F.map_filter(wrapped_map, lambda _, wrapper: wrapper.isNotNull())
        return F.transform_values(unchanged, lambda _, wrapper: wrapper[_EFFECT])

    def makes_row(self, net_change: Column) -> Column:
        return net_change["n_values"] > 0


def accumulate(
    table: KeyedTable, deltas: DataFrame, *changes: Change, sequence: str
) -> DataFrame:
    """Return the rows of ``table`` after applying ``changes``, each to a different column.

    ``deltas`` must contain the table's key columns, with no nulls. Its ``sequence`` column orders
    the deltas, and rows with the same sequence number are duplicates of one delta.
    """
    net_df, net_cols = compute_net_changes(table, deltas, changes, sequence)
    values, row_exists = {}, F.col(STORED)
    for change in changes:
        stored = F.col(change.column)
        net_change = net_cols[change.column]
        updated = change.applied(stored, net_change, table.column_type(change.column))
        values[change.column] = F.when(net_change.isNull(), stored).otherwise(updated)
        row_exists |= change.makes_row(net_change)
    return overwrite_columns(
        table, join_changes(table, net_df).where(row_exists), values
    )


def compute_net_changes(
    table: KeyedTable, deltas: DataFrame, changes: Sequence[Change], sequence: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return one row per key with deltas, and a map from target column to net change column."""
    net_names = {change.column: f"_net_{change.column}" for change in changes}
    if len(net_names) != len(changes) or not changes:
        raise ValueError("Give one or more changes, each to a different column")
    feed = _DeltaFeed(table, deltas, sequence)
    key_cols = table.key.columns
    net_dfs = [
        change.net(feed, table.column_type(change.column)).toDF(
            *key_cols, net_names[change.column]
        )
        for change in changes
    ]
    return combine_by_key(net_dfs, key_cols), {
        column: F.col(name) for column, name in net_names.items()
    }


def combine_by_key(dfs: Sequence[DataFrame], key_cols: Sequence[str]) -> DataFrame:
    """Combine DataFrames by key. Each must have one row per key and share no non-key columns."""
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    if len(dfs) == 1:
        return union_df
    agg_exprs = [
        F.first(name, True).alias(name)
        for name in union_df.columns
        if name not in key_cols
    ]
    return union_df.groupBy(*key_cols).agg(*agg_exprs)
