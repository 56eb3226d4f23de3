"""Co-scans: co-group multiple tables on a shared key, with one slot (output column) per table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.keys import ColumnNames
from keyloom.operators.slots import Side, Summary, coalesce_slot, table_of, to_slots
from keyloom.table import KeyedTable

Keys = str | Sequence[ColumnNames] | None


@dataclass(frozen=True, eq=False)
class CoScan:
    """Tables to co-group and the key prefix each is joined on. Create one with :func:`coscan`."""

    sides: tuple[Side, ...]
    prefixes: tuple[tuple[str, ...], ...]

    def __post_init__(self) -> None:
        if len(self.sides) < 2:
            raise ValueError("A co-scan needs at least two tables")
        if len({len(prefix) for prefix in self.prefixes}) > 1:
            raise ValueError(
                f"The keys of a co-scan must be of equal length: {self.prefixes}"
            )
        names = [*self.prefixes[0], *self.slot_names]
        if len(set(names)) != len(names):
            raise ValueError(f"Key columns and tables need distinct names, not {names}")

    @property
    def slot_names(self) -> list[str]:
        """The slot column names, which match the table names."""
        return [table_of(side).name for side in self.sides]

    def add(self, *tables: Side | str, keys: Keys = None) -> CoScan:
        """Add tables to the co-scan. ``keys`` applies only to the new tables."""
        sides, prefixes = _resolve_sides_and_keys(self.sides[0], tables, keys)
        return CoScan(self.sides + sides, self.prefixes + prefixes)

    def select(self, slot: str, *selectors: Column | str) -> CoScan:
        """Select the columns of one slot, for example for a table added by name."""
        return self._changing(slot, lambda table: table.select(*selectors))

    def summarize(self, slot: str, /, **aggregates: Column) -> CoScan:
        """Replace one slot's rows with aggregates."""
        return self._changing(slot, lambda table: Summary(table, **aggregates))

    def to_df(self) -> DataFrame:
        """Return one row of slots per key in any table, using the first table's key names."""
        join_keys = list(self.prefixes[0])
        slot_dfs = [
            to_slots(side, prefix).toDF(*join_keys, name)
            for side, prefix, name in zip(self.sides, self.prefixes, self.slot_names)
        ]
        joined_df = (
            slot_dfs[0].join(slot_dfs[1], join_keys, "full")
            if len(slot_dfs) == 2
            else self._stack(slot_dfs)
        )
        return joined_df.select(
            *join_keys, *[coalesce_slot(joined_df, name) for name in self.slot_names]
        )

    def _changing(self, slot: str, transform: Callable[[KeyedTable], Side]) -> CoScan:
        if slot not in self.slot_names:
            raise ValueError(f"There is no slot {slot!r} among {self.slot_names}")
        sides = list(self.sides)
        index = self.slot_names.index(slot)
        sides[index] = transform(table_of(sides[index]))
        return CoScan(tuple(sides), self.prefixes)

    def _stack(self, slot_dfs: list[DataFrame]) -> DataFrame:
        """Combine slots by union and group-by, since each extra full join would reshuffle them all.

        Spark preserves partitioning through a union of co-partitioned inputs. Grouped sides are
        already partitioned by key and the rest are repartitioned, so each table is shuffled once.
        """
        join_keys = self.prefixes[0]
        partitioned_dfs = [
            (
                df
                if isinstance(side, Summary) or side.key.after(prefix)
                else df.repartition(*join_keys)
            )
            for df, side, prefix in zip(slot_dfs, self.sides, self.prefixes)
        ]
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partitioned_dfs
        )
        agg_exprs = [
            F.first(name, ignorenulls=True).alias(name) for name in self.slot_names
        ]
        return union_df.groupBy(*join_keys).agg(*agg_exprs)


def coscan(first: Side, *others: Side | str, keys: Keys = None) -> CoScan:
    """Co-group tables. Key columns are matched by position, and each side keeps its own filter.

    A table joined on its full key produces a struct slot, null for missing keys. A table joined on
    a shorter prefix produces an array in clustering order, empty for missing keys.

    Args:
        others: Scans, or names of tables in the same warehouse or catalog as ``first``, given as
            ``'table'`` or ``'keyspace.table'``.
        keys: One key prefix per table, or a single column name for all tables. Defaults to each
            table's full key.
    """
    return CoScan(*_resolve_sides_and_keys(first, (first, *others), keys))


def _resolve_sides_and_keys(
    first: Side, tables: Sequence[Side | str], keys: Keys
) -> tuple[tuple[Side, ...], tuple[tuple[str, ...], ...]]:
    open_table = table_of(first).sibling
    if open_table is None and any(isinstance(table, str) for table in tables):
        raise ValueError(
            "Tables can be given by name only if the first was opened by name"
        )
    sides = tuple(
        open_table(table) if isinstance(table, str) else table for table in tables
    )
    table_keys = [keys] * len(sides) if keys is None or isinstance(keys, str) else keys
    if len(table_keys) != len(sides):
        raise ValueError(f"Give one key for each of the {len(sides)} tables, or none")
    return sides, tuple(
        table_of(side).key.join_prefix(key) for side, key in zip(sides, table_keys)
    )
