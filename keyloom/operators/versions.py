"""Tables with a write timestamp and expiry per cell, so changes can arrive out of order.

Conflict resolution rules:

1. For each cell, the latest write timestamp wins. Ties go to null, then the greater value, then
   the later expiry. Columns omitted from a write are unchanged.
2. A delete shadows every write in its scope with the same or an earlier timestamp.
3. Conflicts are resolved before expiry is applied, so an older value never reappears.
4. An inserted row stays live even if all its values are null. A row created only by updates
   disappears once it has no live values.

Each value column holds a struct whose sort order implements rule 1, and deletes are stored as
tombstone rows alongside the cells. Merging is therefore a plain ``max`` per key: it is unaffected by
order, duplicates and batching, and mostly runs before the shuffle. Tombstones are applied during the
merge, so reading a merged table is a plain scan; they are retained only to filter late writes.

A partially updated collection stores its elements in ``parts``, each with its own expiry.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, StructType

from keyloom.functions import clock
from keyloom.functions.clock import (
    MAX_TIMESTAMP_MICROS,
    Duration,
    Instant,
    duration_micros,
    instant_micros,
)
from keyloom.functions.columns import quoted
from keyloom.functions.nested import as_set, comparable_sql, contains_map
from keyloom.operators.deletes import DELETED_AT, Deletes, latest_deletes
from keyloom.operators.upserts import (
    Writes,
    merge_rows,
    overwrite_columns,
    join_changes,
)
from keyloom.session import materialize
from keyloom.table import KeyedTable

# Row marker: the cell that an insert writes to keep its row live.
_MARKER = "_marker"
# Length of the key prefix that an entry matches exactly. A partial key marks a multi-row tombstone.
_DEPTH = "_depth"


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A view over ``entries``, a merged table of cells and tombstones. Create one with ``from_rows``.

    ``written`` and ``deleted`` convert statements to entries, ``merged`` merges them into the table,
    and ``visible_at`` returns a snapshot as plain rows.
    """

    entries: KeyedTable

    @classmethod
    def from_rows(cls, table: KeyedTable, write_ts: Instant) -> VersionedTable:
        """Treat the selected columns of each row as an insert at ``write_ts`` with no TTL."""
        shape = replace(table.select(), rows=table.to_df())
        timestamp = instant_micros(table.rows, write_ts)
        df = table.rows.select(*table.selection, timestamp.alias("_write_ts"))
        cell_times = F.col("_write_ts"), F.lit(MAX_TIMESTAMP_MICROS)
        cells = {
            c: new_cell(F.col(c), shape.column_type(c), *cell_times)
            for c in shape.value_columns
        }
        cells[_MARKER] = new_cell(F.lit(True), BooleanType(), *cell_times)
        return cls(replace(shape, rows=_as_entries(shape, df, cells)))

    @staticmethod
    def describes(schema: StructType) -> bool:
        """Return whether ``schema`` describes versioned entries rather than plain rows."""
        return _MARKER in schema.names

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns exposed to readers and writers."""
        return self.shape.value_columns

    def written(
        self,
        writes: Writes,
        *,
        timestamp: Instant | None = None,
        ttl: Duration | None = None,
        written_at: Instant | None = None,
        is_insert: Column | bool = True,
    ) -> DataFrame:
        """Build the entries for inserts and updates.

        If set, ``writes.order`` breaks ties between writes to a cell with the same timestamp.

        Args:
            timestamp: The write timestamp for conflict resolution; ``written_at`` if omitted or null.
            ttl: The time to live, counted from ``written_at``. Null, zero or negative means no expiry.
            written_at: When the write occurred. Defaults to the current time.
        """
        df = writes.bound_to(self.shape)
        now = instant_micros(df, clock.now() if written_at is None else written_at)
        write_ts = (
            now if timestamp is None else F.coalesce(instant_micros(df, timestamp), now)
        )
        df = df.withColumns(
            {"_write_ts": write_ts, "_expires_at": expiry(df, now, ttl)}
        )
        cell_times = F.col("_write_ts"), F.col("_expires_at")
        cells = {
            c: F.when(
                writes.names(c),
                new_cell(F.col(c), self.shape.column_type(c), *cell_times),
            )
            for c in writes.value_columns(self.shape)
        }
        cells[_MARKER] = F.when(
            F.lit(is_insert), new_cell(F.lit(True), BooleanType(), *cell_times)
        )
        if writes.order:
            sort_key = F.struct("_write_ts", writes.order)
            latest_cells = [
                F.max_by(cell, F.when(cell.isNotNull(), sort_key))
                for cell in cells.values()
            ]
            key_cols = self.entries.key.columns
            df = df.groupBy(*key_cols).agg(*latest_cells).toDF(*key_cols, *cells)
            cells = {name: F.col(name) for name in cells}
        return _as_entries(self.shape, df, cells)

    def deleted(self, deletes: Deletes) -> DataFrame:
        """Build tombstones for ``deletes``. They are retained so late writes cannot resurrect rows."""
        if deletes.at is None:
            deletes = replace(deletes, at=clock.now())
        prefix, range_col = deletes.scope(self.shape)
        exprs = {name: F.lit(None) for name in self.shape.key.after(prefix)}
        exprs.update({_DEPTH: F.lit(len(prefix)), DELETED_AT: F.col(DELETED_AT)})
        if range_col:
            exprs.update(
                {
                    range_col: F.col("_low"),
                    _upper_bound_column(range_col): F.col("_high"),
                }
            )
        return _as_entries(self.shape, deletes.bound_to(self.shape), exprs)

    def merged(self, *entries: DataFrame) -> VersionedTable:
        """Return this table with ``entries`` merged in and cells shadowed by tombstones removed."""
        df = reduce(DataFrame.unionByName, entries, self.entries.rows)
        df = reduce(DataFrame.unionByName, self._row_deletes(df), df)
        return self._less_deleted(merge_rows(df, self.merge_rule))

    def overwritten(
        self, changes: DataFrame, cells: Mapping[str, Column]
    ) -> VersionedTable:
        """Return this table with ``cells`` overwritten, evaluated on its join with ``changes``.

        ``changes`` has at most one row per key, existing or new. A null cell keeps the stored cell.
        """
        key_cols = self.entries.key.columns
        joined_df = join_changes(
            self.entries.where(F.col(_DEPTH) == len(key_cols)), changes
        )
        values = {name: F.coalesce(cell, name) for name, cell in cells.items()}
        df = overwrite_columns(
            self.entries, joined_df, {**values, _DEPTH: F.lit(len(key_cols))}
        )
        multi_row_tombstones = self.entries.rows.where(F.col(_DEPTH) < len(key_cols))
        updated = self._less_deleted(df)
        return (
            updated
            if multi_row_tombstones.isEmpty()
            else updated.merged(multi_row_tombstones)
        )

    @property
    def merge_rule(self) -> dict[str, str]:
        """The SQL aggregate that merges each column when grouping by the remaining columns."""
        rule = {}
        for name in (*self._cell_columns, DELETED_AT):
            dtype = self.entries.column_type(name)
            column = quoted(name)
            max_by_sql = f"max_by({column}, {comparable_sql(column, dtype)})"
            rule[name] = max_by_sql if contains_map(dtype) else f"max({column})"
        return rule

    def only(self, *columns: str) -> VersionedTable:
        """Project to ``columns`` for reading. Other value columns no longer keep a row live."""
        dropped_cols = [name for name in self.value_columns if name not in columns]
        return VersionedTable(
            replace(self.entries, rows=self.entries.rows.drop(*dropped_cols))
        )

    def visible_at(self, as_of: Instant) -> KeyedTable:
        """Return a snapshot of the plain rows visible at ``as_of``."""
        values = {name: F.col(name)["value"] for name in self.value_columns}
        return replace(self.shape, rows=self.cells_at(as_of).withColumns(values))

    def cells_at(self, as_of: Instant) -> DataFrame:
        """Return the rows that are live at ``as_of``, with each value column as its resolved cell.

        A cell has the fields ``value``, ``write_ts`` and ``expires_at``, with times in microseconds.
        It is null if the column was never written, or if its latest write is deleted or expired.
        """
        df = self.entries.rows.where(F.col(_DEPTH) == len(self.entries.key.columns))
        now = instant_micros(df, as_of)
        df = df.withColumns(
            {name: self._live_cell(name, now) for name in self._cell_columns}
        )
        is_live = _any(
            [F.col(name)["value"].isNotNull() for name in self._cell_columns]
        )
        return df.where(is_live).select(*self.shape.rows.columns)

    @cached_property
    def shape(self) -> KeyedTable:
        """A table with the logical schema exposed to readers and writers."""
        key = self.entries.key
        internal_cols = {
            _MARKER,
            _DEPTH,
            DELETED_AT,
            *map(_upper_bound_column, key.clustering),
        }
        names = [
            name for name in self.entries.value_columns if name not in internal_cols
        ]
        values = [F.col(name)["value"].alias(name) for name in names]
        return replace(
            self.entries, rows=self.entries.rows.select(*key.columns, *values)
        )

    @property
    def _cell_columns(self) -> list[str]:
        return [*self.value_columns, _MARKER]

    def _live_cell(self, name: str, now: Column) -> Column:
        """Return the cell, or null if expired. Collections are rebuilt from their live parts."""
        cell = F.col(name)
        dtype = self.entries.column_type(name)["value"].dataType
        if is_collection(dtype):
            live_parts = F.filter(cell["parts"], lambda part: part["expires_at"] > now)[
                "value"
            ]
            if isinstance(dtype, MapType):
                combined = F.map_from_entries(
                    F.flatten(F.transform(live_parts, lambda m: F.map_entries(m)))
                )
            elif name in self.entries.sets:
                combined = as_set(F.flatten(live_parts), dtype)
            else:
                combined = F.flatten(live_parts)
            cell = cell.withField("value", F.coalesce(cell["value"], combined))
        return F.when(F.col(name)["expires_at"] > now, cell)

    def _less_deleted(self, df: DataFrame) -> VersionedTable:
        deleted_at = F.col(DELETED_AT)
        cells = {
            name: F.when(
                deleted_at.isNull() | (F.col(name).write_ts > deleted_at), F.col(name)
            )
            for name in self._cell_columns
        }
        return VersionedTable(replace(self.entries, rows=df.withColumns(cells)))

    def _row_deletes(self, entries: DataFrame) -> list[DataFrame]:
        """Expand multi-row tombstones into one tombstone for each row they cover."""
        key = self.entries.key
        if not key.clustering:
            return []
        bounds = list(map(_upper_bound_column, key.clustering))
        is_multi_row = F.col(_DEPTH) < len(key.columns)
        is_range = _any(list(map(F.isnotnull, bounds)))
        # Safe to collect: there are at most two scope types (prefix and range) per key column.
        scope_types = (
            entries.where(is_multi_row).select(_DEPTH, is_range).distinct().collect()
        )
        if not scope_types:
            return []
        # Materialize this narrow projection because the joins below read it several times.
        scopes = materialize(
            entries.select(*key.columns, *bounds, _DEPTH, DELETED_AT), "scopes"
        )
        deletes = []
        for depth, has_range in scope_types:
            tombstones = scopes.where(
                (F.col(_DEPTH) == depth) & (is_range == has_range)
            )
            range_col = key.columns[depth]
            between = (range_col, _upper_bound_column(range_col)) if has_range else None
            deletes.append(
                Deletes(tombstones, key.columns[:depth], between, at=DELETED_AT)
            )
        matched_df = latest_deletes(
            replace(self.entries, rows=scopes.where(~is_multi_row)), deletes
        )
        return [self.deleted(Deletes(matched_df, at=DELETED_AT))]


def value_at(cells: DataFrame, name: str, as_of: Instant) -> Column:
    """Return the value of a ``cells_at`` column at the later time ``as_of``, or null if expired."""
    return F.when(
        F.col(name)["expires_at"] > instant_micros(cells, as_of), F.col(name)["value"]
    )


def expiry(df: DataFrame, written_at: Column, ttl: Duration | None) -> Column:
    """Return the expiry timestamp of a write, in microseconds."""
    ttl_micros = F.lit(0) if ttl is None else duration_micros(df, ttl)
    return F.coalesce(
        F.when(ttl_micros > 0, F.try_add(written_at, ttl_micros)),
        F.lit(MAX_TIMESTAMP_MICROS),
    )


def is_collection(dtype: DataType) -> bool:
    """Return whether ``dtype`` is an array or map, the types that support partial updates."""
    return isinstance(dtype, (ArrayType, MapType))


def new_part(elements: Column, expires_at: Column) -> Column:
    """Build a struct of collection elements that share an expiry time."""
    return F.struct(elements.alias("value"), expires_at.alias("expires_at"))


def new_cell(
    value: Column, dtype: DataType, write_ts: Column, expires_at: Column
) -> Column:
    """Build the cell for a write that replaces the entire value."""
    null_parts = [F.lit(None)] if is_collection(dtype) else []
    return F.struct(write_ts, value.isNull(), value, expires_at, *null_parts).cast(
        _cell_type(dtype)
    )


def _cell_type(dtype: DataType) -> StructType:
    part_type = StructType().add("value", dtype).add("expires_at", "long")
    cell_type = StructType(
        [*StructType().add("write_ts", "long").add("cleared", "boolean"), *part_type]
    )
    return (
        cell_type.add("parts", ArrayType(part_type))
        if is_collection(dtype)
        else cell_type
    )


def _upper_bound_column(clustering_column: str) -> str:
    return f"_until_{clustering_column}"


def _as_entries(
    shape: KeyedTable, df: DataFrame, exprs: dict[str, Column]
) -> DataFrame:
    """Project ``df`` to the entry schema using ``exprs`` and the key, with other columns null."""
    key = shape.key
    types = {name: shape.column_type(name) for name in key.columns}
    types.update({_upper_bound_column(name): types[name] for name in key.clustering})
    types.update({_DEPTH: "int", DELETED_AT: "long"})
    key_defaults = {name: F.col(name) for name in key.columns} | {
        _DEPTH: F.lit(len(key.columns))
    }
    exprs = key_defaults | exprs
    columns = [
        exprs.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in types.items()
    ]

    value_types = {name: shape.column_type(name) for name in shape.value_columns}
    for name, dtype in {**value_types, _MARKER: BooleanType()}.items():
        cell = exprs[name] if name in exprs else F.lit(None).cast(_cell_type(dtype))
        columns.append(cell.alias(name))
    return df.select(*columns)


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions)
