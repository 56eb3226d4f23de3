"""Unversioned inserts and updates, where incoming values overwrite stored values.

Each operation returns the table's new contents. Changes are first reduced to one row per key, with
partial aggregation before the shuffle, so a hot key does not overload a single task. Their key
columns must not be null; :mod:`keyloom.plans.saving` quarantines rows with null keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import quoted
from keyloom.functions.nested import comparable_sql
from keyloom.operators.joins import full_join
from keyloom.operators.lookup import lookup
from keyloom.session import materialize
from keyloom.table import KeyedTable

# Flag column added by `join_changes`: true for existing keys, null for new keys.
STORED = "_stored"

_APPLIES = "_applies"


@dataclass(frozen=True, eq=False)
class Writes:
    """Rows to write, with column names that match the target table.

    Attributes:
        rows: The key columns, the value columns, and any columns referenced by the attributes below.
        columns: The value columns to write; a null clears the stored value. Defaults to every
            column of ``rows`` that has no other role.
        order: The column that orders writes to the same key; the highest value wins. It must not be
            null, and tied rows must be duplicates. If omitted, conflicts are resolved per column:
            null takes precedence, then the greatest value.
        named: An array column listing which of ``columns`` each row writes.
    """

    rows: DataFrame
    columns: Sequence[str] | None = None
    order: str | None = None
    named: str | None = None

    def value_columns(self, table: KeyedTable) -> list[str]:
        """Validate the column names against ``table`` and return the value columns to write."""
        table.key.require_in(self.rows.columns)
        table_cols = table.rows.columns
        columns = self.columns
        if columns is None:
            columns = [
                c for c in self.rows.columns if c in table_cols or c not in self._roles
            ]
        unknown_cols = [name for name in columns if name not in table_cols]
        if unknown_cols:
            raise ValueError(f"Table {table.name} has no columns {unknown_cols}")
        return [name for name in columns if name not in table.key.columns]

    def bound_to(self, table: KeyedTable) -> DataFrame:
        """Return the rows with keys and values converted to their stored form in ``table``."""
        names = [*table.key.columns, *self.value_columns(table)]
        return self.rows.withColumns({name: table.stored_form(name) for name in names})

    def names(self, column: str) -> Column:
        """Return whether a row writes ``column``."""
        return is_column_listed(self.named, column)

    @property
    def _roles(self) -> tuple[str | None, ...]:
        return self.order, self.named


def is_column_listed(array_col: str | None, column: str) -> Column:
    """Return whether ``array_col`` contains ``column``. Always true if ``array_col`` is None."""
    return (
        F.array_contains(array_col, column).eqNullSafe(True)
        if array_col
        else F.lit(True)
    )


def upsert(table: KeyedTable, writes: Writes) -> DataFrame:
    """Insert new keys and update existing ones. Columns that are not written keep their values."""
    changes = _get_latest_writes(table, writes, writes.bound_to(table))
    return overwrite_columns(
        table, join_changes(table, changes), _new_values(table, writes)
    )


def update(table: KeyedTable, writes: Writes) -> DataFrame:
    """Update columns by key. Unlike an insert, this adds a key only if it gets a non-null value."""
    values = _new_values(table, writes)
    changes = _get_latest_writes(table, writes, writes.bound_to(table))
    exists = F.coalesce(
        STORED, *[F.when(value.isNotNull(), True) for value in values.values()]
    )
    return overwrite_columns(table, join_changes(table, changes).where(exists), values)


def insert_if_absent(table: KeyedTable, writes: Writes) -> DataFrame:
    """Insert rows whose key did not exist before this batch, and ignore the rest."""
    changes = _get_latest_writes(table, writes, writes.bound_to(table))
    values = {
        name: F.when(F.isnull(STORED), value).otherwise(F.col(name))
        for name, value in _new_values(table, writes).items()
    }
    return overwrite_columns(table, join_changes(table, changes), values)


def update_if(table: KeyedTable, writes: Writes, condition: Column) -> DataFrame:
    """Apply the updates that match an existing key and satisfy ``condition``; no keys are added.

    The condition can reference the update's own columns and the ``stored`` struct, which holds the
    pre-batch values of the table's selected columns.
    """
    joined_df = lookup(writes.bound_to(table), table, into="stored")
    changes = _get_latest_writes(table, writes, joined_df.where(condition))
    return overwrite_columns(
        table, join_changes(table, changes, "left"), _new_values(table, writes)
    )


def outcomes(table: KeyedTable, writes: Writes, condition: Column) -> DataFrame:
    """Count the writes per key that pass (``n_applied``) and fail (``n_refused``) ``condition``.

    The condition works as in :func:`update_if`, with ``stored`` null for keys not in the table.
    """
    return _count_outcomes(table, writes, _evaluate_condition(table, writes, condition))


def evaluate_updates(
    table: KeyedTable, writes: Writes, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the per-key changes (see :func:`is_written`) and outcome counts of :func:`update_if`.

    Both come from one eagerly materialized join with the table. Updates to missing keys are rejected.
    """
    evaluated_df = materialize(
        _evaluate_condition(table, writes, F.when(F.isnotnull("stored"), condition)),
        "judged",
    )
    return _get_latest_writes(
        table, writes, evaluated_df.where(_APPLIES)
    ), _count_outcomes(table, writes, evaluated_df)


def is_written(column: str) -> Column:
    """Return whether ``column`` is written, after writes are reduced to one row per key."""
    return F.col(f"_has_{column}")


def written_value(column: str) -> Column:
    """Return the resolved value of ``column``, after writes are reduced to one row per key."""
    return F.col(f"_new_{column}")


def merge_rows(df: DataFrame, merge_rule: Mapping[str, str]) -> DataFrame:
    """Aggregate each column in ``merge_rule`` with its SQL expression, grouping by all others."""
    aggregates = [
        F.expr(sql).cast(df.schema[c].dataType).alias(c)
        for c, sql in merge_rule.items()
    ]
    group_cols = [name for name in df.columns if name not in merge_rule]
    return df.groupBy(*group_cols).agg(*aggregates).select(*df.columns)


def join_changes(table: KeyedTable, changes: DataFrame, how: str = "full") -> DataFrame:
    """Flag existing rows as ``STORED`` and join them to ``changes``, which has one row per key."""
    stored_df = table.rows.withColumn(STORED, F.lit(True))
    key_cols = list(table.key.columns)
    return (
        full_join(stored_df, changes, key_cols)
        if how == "full"
        else stored_df.join(changes, key_cols, how)
    )


def overwrite_columns(
    table: KeyedTable, joined_df: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Select the table's columns from ``joined_df``, replacing those given in ``values``."""
    return joined_df.select(
        *[values.get(c, F.col(c)).alias(c) for c in table.rows.columns]
    )


def _evaluate_condition(
    table: KeyedTable, writes: Writes, condition: Column
) -> DataFrame:
    """Return each write with a flag for whether it satisfies ``condition``."""
    joined_df = lookup(writes.bound_to(table), table, how="left", into="stored")
    required_cols = (
        *table.key.columns,
        *writes.value_columns(table),
        writes.order,
        writes.named,
    )
    applies = condition.eqNullSafe(True).alias(_APPLIES)
    return joined_df.select(*dict.fromkeys(filter(None, required_cols)), applies)


def _count_outcomes(
    table: KeyedTable, writes: Writes, evaluated_df: DataFrame
) -> DataFrame:
    key_cols = table.key.columns
    applies = F.col(_APPLIES)
    if writes.order:
        evaluated_df = evaluated_df.select(*key_cols, writes.order, _APPLIES).distinct()
    counts = F.count_if(applies).alias("n_applied"), F.count_if(~applies).alias(
        "n_refused"
    )
    return evaluated_df.groupBy(*key_cols).agg(*counts)


def _get_latest_writes(table: KeyedTable, writes: Writes, df: DataFrame) -> DataFrame:
    """Reduce writes to one row per key, with a flag ``_has_C`` and value ``_new_C`` per column C."""
    aggregates = []
    for name in writes.value_columns(table):
        has_write = writes.names(name)
        if writes.order:
            new_value = F.max_by(name, F.when(has_write, F.col(writes.order)))
        else:
            sort_key = F.expr(comparable_sql(quoted(name), table.column_type(name)))
            is_cleared = F.bool_or(has_write & F.isnull(name))
            new_value = F.when(~is_cleared, F.max_by(name, F.when(has_write, sort_key)))
        aggregates += [
            F.bool_or(has_write).alias(f"_has_{name}"),
            new_value.alias(f"_new_{name}"),
        ]
    if not aggregates:
        return df.select(*table.key.columns).distinct()
    return df.groupBy(*table.key.columns).agg(*aggregates)


def _new_values(table: KeyedTable, writes: Writes) -> dict[str, Column]:
    return {
        name: F.when(is_written(name), written_value(name)).otherwise(F.col(name))
        for name in writes.value_columns(table)
    }
