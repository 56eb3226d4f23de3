"""Bulk deletes of rows, key prefixes, clustering ranges and individual cells."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.clock import MAX_TIMESTAMP_MICROS, Instant, instant_micros
from keyloom.functions.columns import ColumnOrName, as_column
from keyloom.keys import ColumnNames
from keyloom.operators.joins import splittable_join
from keyloom.operators.lookup import lookup
from keyloom.operators.ranges import max_over_covering_ranges
from keyloom.operators.upserts import is_column_listed, overwrite_columns, join_changes
from keyloom.table import KeyedTable

DELETED_AT = "_deleted_at"


@dataclass(frozen=True, eq=False)
class Deletes:
    """A batch of delete statements with the same predicate structure, one per row of ``rows``.

    Attributes:
        rows: Must contain the ``on`` columns, with the same names as in the table.
        on: The key prefix to match by equality. Defaults to the full key.
        between: Inclusive lower and upper bounds on the key column that follows ``on``.
        at: The delete timestamp. Rows written later are retained. If omitted, the delete applies
            to everything written so far.
    """

    rows: DataFrame
    on: ColumnNames | None = None
    between: tuple[ColumnOrName, ColumnOrName] | None = None
    at: Instant | None = None

    def scope(self, table: KeyedTable) -> tuple[tuple[str, ...], str | None]:
        """Return the key prefix matched by equality and the range column, if any."""
        prefix = table.key.join_prefix(self.on)
        if self.between is None:
            return prefix, None
        if not table.key.after(prefix):
            raise ValueError(
                f"No key column follows {list(prefix)} for the range to apply to"
            )
        return prefix, table.key.after(prefix)[0]

    def bound_to(self, table: KeyedTable) -> DataFrame:
        """Select the prefix, ``DELETED_AT`` and any ``_low``/``_high``, using the table's types."""
        prefix, range_col = self.scope(table)
        columns = [table.stored_form(name).alias(name) for name in prefix]
        delete_ts = MAX_TIMESTAMP_MICROS if self.at is None else self.at
        columns.append(instant_micros(self.rows, delete_ts).alias(DELETED_AT))
        for bound, name in zip(self.between or (), ("_low", "_high")):
            columns.append(
                as_column(bound).cast(table.column_type(range_col)).alias(name)
            )
        return self.rows.select(*columns)


def delete_rows(
    table: KeyedTable, *deletes: Deletes, write_ts: str | None = None
) -> DataFrame:
    """Return rows that match no delete, or whose ``write_ts`` is after their latest delete."""
    if not deletes:
        return table.rows
    joined_df = join_changes(table, latest_deletes(table, deletes), "left")
    return joined_df.where(_is_live(table, F.col(DELETED_AT), write_ts)).select(
        *table.rows.columns
    )


def delete_if(table: KeyedTable, statements: DataFrame, condition: Column) -> DataFrame:
    """Delete rows for which a statement satisfies ``condition`` and return the remaining rows.

    The condition can reference the statement's columns and a ``stored`` struct containing the
    table's selected columns.
    """
    return delete_rows(
        table, Deletes(lookup(statements, table, into="stored").where(condition))
    )


def delete_cells(
    table: KeyedTable,
    statements: DataFrame,
    *,
    columns: Sequence[str] | None = None,
    named: str | None = None,
    at: Instant = MAX_TIMESTAMP_MICROS,
    write_ts: str | None = None,
) -> DataFrame:
    """Set cells to null in rows whose key is in ``statements``. No rows are added or removed.

    Args:
        columns: The columns to clear. Defaults to all except the key and ``write_ts``.
        named: An array column listing which of ``columns`` each statement clears.
        at: The delete timestamp. Rows with a later ``write_ts`` are left unchanged.
    """
    if columns is None:
        columns = [name for name in table.value_columns if name != write_ts]
    if not columns or not set(columns) <= set(table.value_columns):
        raise ValueError(f"{list(columns)} are not value columns of table {table.name}")
    delete_ts = instant_micros(statements, at)
    cleared_at = [
        F.max(F.when(is_column_listed(named, c), delete_ts)).alias(f"_at_{c}")
        for c in columns
    ]
    key_cols = [table.stored_form(name).alias(name) for name in table.key.columns]
    changes_df = statements.groupBy(*key_cols).agg(*cleared_at)
    values = {
        c: F.when(_is_live(table, F.col(f"_at_{c}"), write_ts), F.col(c))
        for c in columns
    }
    return overwrite_columns(table, join_changes(table, changes_df, "left"), values)


def latest_deletes(table: KeyedTable, deletes: Sequence[Deletes]) -> DataFrame:
    """Return each key matched by ``deletes``, with its latest delete timestamp as ``DELETED_AT``.

    This reads only the table's key columns, so its value columns are shuffled at most once.
    """
    keys_df = table.rows.select(*table.key.columns)
    latest_ts = F.max(DELETED_AT).alias(DELETED_AT)
    matched_dfs = []
    for batch in deletes:
        prefix, range_col = batch.scope(table)
        statements = batch.bound_to(table)
        if range_col:
            matched_dfs.append(
                max_over_covering_ranges(
                    keys_df, statements, prefix, range_col, DELETED_AT
                )
            )
        elif table.key.after(prefix):
            matched_dfs.append(
                splittable_join(
                    keys_df, statements.groupBy(*prefix).agg(latest_ts), prefix
                )
            )
        else:
            matched_dfs.append(statements)
    return (
        reduce(DataFrame.unionByName, matched_dfs)
        .groupBy(*table.key.columns)
        .agg(latest_ts)
    )


def _is_live(table: KeyedTable, deleted_at: Column, write_ts: str | None) -> Column:
    if write_ts is None:
        return deleted_at.isNull()
    return deleted_at.isNull() | (instant_micros(table.rows, write_ts) > deleted_at)
