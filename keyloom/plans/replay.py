"""Apply a change log of inserts, updates and deletes to a versioned table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.clock import instant_micros
from keyloom.keys import Key
from keyloom.operators.deletes import Deletes
from keyloom.operators.screening import ValidatedRows, check_not_null, screen
from keyloom.operators.upserts import Writes
from keyloom.operators.versions import VersionedTable
from keyloom.sources.stored import StoredTable


@dataclass(frozen=True)
class LogFormat:
    """The column and operation names used by a change log.

    Key and value columns have the same names as in the target table.

    Attributes:
        op: The operation type column, containing one of the six operations below.
        named: The array column listing the value columns that a write or cell delete affects.
        until: The inclusive upper bound of a range delete. The last key column is the lower bound.
        write_ts: The write timestamp that resolves conflicts. Falls back to ``written_at`` if null.
        written_at: The time the statement was received, from which ``ttl`` is measured.
        ttl: The time to live, in seconds.
    """

    op: str = "op"
    named: str = "cols"
    until: str = "until"
    write_ts: str = "write_ts"
    written_at: str = "written_at"
    ttl: str = "ttl_s"

    insert: str = "insert"
    update: str = "update"
    delete_cells: str = "delete_cells"
    delete_row: str = "delete_row"
    delete_range: str = "delete_range"
    delete_partition: str = "delete_partition"

    @property
    def cell_ops(self) -> tuple[str, ...]:
        """The operations that write cells."""
        return self.insert, self.update, self.delete_cells

    @property
    def delete_ops(self) -> tuple[str, ...]:
        """The operations that delete whole rows."""
        return self.delete_row, self.delete_range, self.delete_partition

    def is_op(self, *ops: str) -> Column:
        """Return a predicate matching statements whose operation is in ``ops``."""
        return F.col(self.op).isin(*ops)

    def time_of(self, log_df: DataFrame) -> Column:
        """Return the write timestamp of each statement, in microseconds."""
        return F.coalesce(
            instant_micros(log_df, self.write_ts),
            instant_micros(log_df, self.written_at),
        )

    def screen(self, log_df: DataFrame, key: Key) -> ValidatedRows:
        """Reject statements with an unknown operation or a null required key, bound or time."""
        valid_ops = [*self.cell_ops, *self.delete_ops]
        checks = [
            check_not_null(*key.partition, self.written_at),
            F.when(~self.is_op(self.delete_partition), check_not_null(*key.clustering)),
        ]
        if key.clustering:
            checks.append(
                F.when(self.is_op(self.delete_range), check_not_null(self.until))
            )
        else:
            valid_ops.remove(self.delete_range)
        return screen(
            log_df,
            F.when(~self.is_op(*valid_ops).eqNullSafe(True), "unknown op"),
            *checks,
        )

    def deletes(self, log_df: DataFrame, key: Key) -> list[Deletes]:
        """Extract the row, partition and range deletes from valid statements."""
        write_ts = self.time_of(log_df)
        deletes = [
            Deletes(log_df.where(self.is_op(self.delete_row)), at=write_ts),
            Deletes(
                log_df.where(self.is_op(self.delete_partition)),
                key.partition,
                at=write_ts,
            ),
        ]
        if key.clustering:
            *key_prefix, range_column = key.columns
            range_deletes_df = log_df.where(self.is_op(self.delete_range))
            deletes.append(
                Deletes(
                    range_deletes_df,
                    key_prefix,
                    between=(range_column, self.until),
                    at=write_ts,
                )
            )
        return deletes

    def entries(self, log_df: DataFrame, table: VersionedTable) -> DataFrame:
        """Convert valid statements to entries of ``table``, writing only the columns they share."""
        columns = [name for name in table.value_columns if name in log_df.columns]
        values = {
            name: F.when(~self.is_op(self.delete_cells), F.col(name))
            for name in columns
        }
        writes_df = log_df.where(self.is_op(*self.cell_ops)).withColumns(values)
        cell_entries_df = table.written(
            Writes(writes_df, columns, named=self.named),
            timestamp=self.write_ts,
            ttl=self.ttl,
            written_at=self.written_at,
            is_insert=self.is_op(self.insert),
        )
        tombstone_dfs = map(table.deleted, self.deletes(log_df, table.entries.key))
        return reduce(DataFrame.unionByName, tombstone_dfs, cell_entries_df)


def replay(
    target: StoredTable,
    log_df: DataFrame,
    log_format: LogFormat,
    stored_ts: str | None = None,
    rewrite: bool = True,
) -> StoredTable:
    """Merge a statement log into ``target``, which keeps versions from then on.

    The log may come in any order and in any batches, and replaying it again changes nothing. Read
    the outcome at any time with ``scan(as_of)``.

    Args:
        stored_ts: The column with the stored rows' write time, if the table has no versions yet.
        rewrite: Without it, a table that has versions already is only appended to. That suits a
            small log, and leaves the merging to readers until the table is consolidated.
    """
    versioned_table = target.versions(stored_ts)
    validated = log_format.screen(log_df, target.key).computed_once()
    entries_df = log_format.entries(validated.accepted, versioned_table)
    if target.is_versioned and not rewrite:
        return target.merging_by(versioned_table.merge_rule).append(
            entries_df, validated
        )
    return target.replace_versions(versioned_table.merged(entries_df), validated)
