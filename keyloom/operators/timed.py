"""Conditional updates and deltas on a table whose cells have write timestamps and expiry times.

These statements depend on the stored state, so unlike plain writes they are order-dependent. They
run in a batch, which reads a snapshot at a single point in time and writes cells that are newer
than the ones they replace.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.clock import Duration, Instant, instant_micros
from keyloom.functions.columns import total
from keyloom.operators import upserts
from keyloom.operators.deltas import Change, compute_net_changes, combine_by_key
from keyloom.operators.versions import (
    VersionedTable,
    expiry,
    is_collection,
    new_cell,
    new_part,
)


@dataclass(frozen=True, eq=False)
class TimedBatch:
    """A batch of statements run against ``table`` at time ``at``, with an optional write ``ttl``.

    Data that the batch does not write keeps its expiry, including individual collection elements.
    """

    table: VersionedTable
    at: Instant
    ttl: Duration | None = None
    changes: tuple[DataFrame, ...] = ()
    cells: Mapping[str, Column] = field(default_factory=dict)
    outcomes: tuple[DataFrame, ...] = ()

    def update_if(
        self, writes: upserts.Writes, condition: Column, reading: Sequence[str] = ()
    ) -> TimedBatch:
        """Add the updates that :func:`keyloom.operators.upserts.update_if` would apply.

        The condition sees the columns ``reading``, by default all, as they are before the batch.
        """
        snapshot = self.table.visible_at(self.at).select(*reading)
        updates, outcomes = upserts.evaluate_updates(snapshot, writes, condition)
        cells = {
            name: F.when(
                upserts.is_written(name), self._whole(name, upserts.written_value(name))
            )
            for name in writes.value_columns(self.table.shape)
        }
        return replace(
            self._adding(updates, cells), outcomes=(*self.outcomes, outcomes)
        )

    def accumulate(
        self, deltas: DataFrame, *changes: Change, sequence: str
    ) -> TimedBatch:
        """Add the changes that :func:`keyloom.operators.deltas.accumulate` would make."""
        net_df, net_cols = compute_net_changes(
            self.table.shape, deltas, changes, sequence
        )
        cells = {
            change.column: self._changed(change, net_cols[change.column])
            for change in changes
        }
        return self._adding(net_df, cells)

    def counts(self) -> dict[str, int]:
        """Return the ``n_applied`` and ``n_refused`` totals for the conditional updates, if any."""
        if not self.outcomes:
            return {}
        totals = [total(name).alias(name) for name in ("n_applied", "n_refused")]
        return reduce(DataFrame.union, self.outcomes).agg(*totals).first().asDict()

    def applied(self) -> VersionedTable:
        """Apply all statements in a single join with the table and return the updated table."""
        if not self.changes:
            return self.table
        changes = combine_by_key(self.changes, self.table.entries.key.columns)
        return self.table.overwritten(changes, self.cells)

    @property
    def _now(self) -> Column:
        return instant_micros(self.table.entries.rows, self.at)

    @property
    def _expires_at(self) -> Column:
        return expiry(self.table.entries.rows, self._now, self.ttl)

    def _adding(self, changes: DataFrame, cells: Mapping[str, Column]) -> TimedBatch:
        if conflicts := sorted(self.cells.keys() & cells.keys()):
            raise ValueError(
                f"A batch can change the columns {conflicts} in only one way"
            )
        return replace(
            self, changes=(*self.changes, changes), cells={**self.cells, **cells}
        )

    def _whole(self, name: str, value: Column) -> Column:
        write_ts = F.greatest(self._now, F.try_add(F.col(name)["write_ts"], F.lit(1)))
        return new_cell(
            value, self.table.shape.column_type(name), write_ts, self._expires_at
        )

    def _changed(self, change: Change, net_delta: Column) -> Column:
        name = change.column
        dtype = self.table.shape.column_type(change.column)
        stored = F.col(name)
        null_value = F.lit(None).cast(dtype)
        if not is_collection(dtype):
            live_value = F.when(stored["expires_at"] > self._now, stored["value"])
            return F.when(
                net_delta.isNotNull(),
                self._whole(name, change.applied(live_value, net_delta, dtype)),
            )

        def keep_unchanged(part: Column) -> Column:
            return new_part(
                change.untouched(part["value"], net_delta, dtype), part["expires_at"]
            )

        def has_live_elements(part: Column) -> Column:
            return (part["expires_at"] > self._now) & (F.size(part["value"]) > 0)

        single_part = F.array(new_part(stored["value"], stored["expires_at"]))
        stored_parts = F.coalesce(stored["parts"], single_part)
        added_part = new_part(
            change.applied(null_value, net_delta, dtype), self._expires_at
        )
        extend = F.array_prepend if change.in_front else F.array_append
        parts = F.filter(
            extend(F.transform(stored_parts, keep_unchanged), added_part),
            has_live_elements,
        )
        max_expiry = F.coalesce(F.array_max(parts["expires_at"]), self._now)
        cell = self._whole(name, null_value).withField("cleared", F.lit(False))
        cell = cell.withField("expires_at", max_expiry).withField("parts", parts)
        return F.when(net_delta.isNotNull(), cell)
