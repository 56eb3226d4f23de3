"""Upsert rows and apply mutations to stored tables.

Every job quarantines input rows with a null key, and returns the new table version with its report.
Readers see the previous version until the new one is committed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.clock import Duration, Instant, instant_micros, now
from keyloom.keys import Key
from keyloom.operators.screening import ValidatedRows, check_not_null, screen
from keyloom.operators.timed import TimedBatch
from keyloom.operators.upserts import Writes, upsert
from keyloom.session import run_concurrently, kept, scratch_folder
from keyloom.sources.catalog import finish_save, replace_catalog_rows, scan_catalog
from keyloom.sources.stored import SaveReport, StoredTable
from keyloom.table import KeyedTable

log = logging.getLogger(__name__)


def save(
    target: StoredTable,
    rows: DataFrame | ValidatedRows,
    columns: Sequence[str] | None = None,
    *,
    positional: bool = False,
    order: str | None = None,
    named: str | None = None,
    timestamp: Instant | None = None,
    ttl: Duration | None = None,
    written_at: Instant | None = None,
    stored_ts: str | None = None,
) -> StoredTable:
    """Upsert ``rows`` into ``target``. Columns that are not written keep their values.

    Passing ``timestamp``, ``ttl`` or ``written_at`` permanently converts the target to a versioned
    table, where write timestamps resolve conflicts; see :mod:`keyloom.operators.versions`.

    Args:
        columns: The columns to write, including the key. Defaults to the columns of ``rows``.
        positional: Map the columns of ``rows`` by position to ``columns``, or to the table's
            columns if ``columns`` is omitted.
        order: The tiebreaker column for rows with the same key and write timestamp. The highest
            value wins.
        named: An array column listing which of ``columns`` each row writes.
        timestamp: The write timestamp, as microseconds, a date or a datetime. Defaults to
            ``written_at``.
        ttl: The time to live, as seconds or a duration, measured from ``written_at``.
        written_at: The time of the save. Defaults to now. Like ``timestamp`` and ``ttl``, it can
            be a column of per-row values.
        stored_ts: The write timestamp column of existing rows, if the table is not yet versioned.
    """
    if columns is not None:
        target.key.require_in(columns)
    if positional:
        rows = rows.toDF(*(columns or target.to_df().columns))
    validated = _validate_keys(target, rows).computed_once()
    validated = screen(validated, check_not_null(order)) if order else validated
    if (
        not target.is_versioned
        and timestamp is None
        and ttl is None
        and written_at is None
    ):
        writes = Writes(validated.accepted, columns, order, named)
        return target.replace(upsert(target.scan(), writes), validated)

    if written_at is not None:
        is_write_time_null = instant_micros(validated.rows, written_at).isNull()
        validated = screen(validated, F.when(is_write_time_null, "null write time"))
    versioned_table = target.versions(stored_ts)
    if columns is None:
        time_columns = {
            name for name in (timestamp, ttl, written_at) if isinstance(name, str)
        }
        metadata_columns = {order, named, *time_columns} - {
            *target.key.columns,
            *versioned_table.value_columns,
        }
        columns = [
            name for name in validated.accepted.columns if name not in metadata_columns
        ]
    writes = Writes(validated.accepted, columns, order, named)
    entries_df = versioned_table.written(
        writes, timestamp=timestamp, ttl=ttl, written_at=written_at
    )
    return target.replace_versions(versioned_table.merged(entries_df), validated)


def save_to_many(
    targets: Sequence[StoredTable], rows: DataFrame, order: str | None = None
) -> list[StoredTable]:
    """Read ``rows`` once and upsert the matching columns into each target.

    Saves are idempotent, so retrying after a failure completes all targets.
    """
    columns_per_target = [
        [c for c in target.to_df().columns if c in rows.columns] for target in targets
    ]
    required_columns = {
        order,
        *(name for columns in columns_per_target for name in columns),
    }
    with kept(
        rows.select(*[name for name in rows.columns if name in required_columns])
    ) as cached_df:
        save_actions = [
            partial(save, target, cached_df, columns, order=order)
            for target, columns in zip(targets, columns_per_target)
        ]
        return run_concurrently(rows.sparkSession, save_actions)


def save_to_catalog(
    rows: DataFrame | ValidatedRows,
    name: str,
    key: Key | str | None = None,
    columns: Sequence[str] | None = None,
    *,
    order: str | None = None,
    to_rows: Callable[[DataFrame], DataFrame] | None = None,
    quarantine: str | None = None,
) -> SaveReport:
    """Like :func:`save`, but upsert into an existing Spark catalog table that others read by name.

    An interrupted save loses no existing rows, and retrying the call completes it.

    Args:
        key: The table's key. Required unless the table has a declared key.
        to_rows: Transforms the valid rows before saving, for example by aggregating them.
        quarantine: The directory for rejected rows. Defaults to a new path in the shared directory.
    """
    spark = screen(rows).rows.sparkSession
    finish_save(spark, name)
    table = scan_catalog(spark, name, key)
    table.key.require_in(columns or table.key.columns)
    validated = _validate_keys(table, rows).computed_once()
    validated = screen(validated, check_not_null(order)) if order else validated
    updates_df = to_rows(validated.accepted) if to_rows else validated.accepted
    merged_df = upsert(table, Writes(updates_df, columns, order))
    n_accepted, n_rejected = validated.counts
    if n_rejected:
        quarantine = quarantine or scratch_folder(spark, "rejected")
        validated.rejected.write.parquet(quarantine, mode="append")
    n_saved = updates_df.count() if to_rows else n_accepted
    report = SaveReport(n_saved, n_rejected, replace_catalog_rows(name, merged_df))
    log.info("Saved %s: %s, quarantine %s", name, report, quarantine)
    return report


def mutate(
    target: StoredTable,
    statements: DataFrame | ValidatedRows,
    apply: Callable[[KeyedTable, DataFrame], DataFrame],
    *,
    once: str | None = None,
) -> StoredTable:
    """Apply one mutation per row of ``statements`` to an unversioned table.

    Args:
        statements: Rows that must each contain the full key, or rows validated by the caller.
        apply: Computes the new table contents from its scan and the valid statements, usually with
            an operator from ``upserts``, ``deltas`` or ``deletes``.
        once: An idempotency key. The batch is skipped if it has already been applied to the table,
            which makes retries safe for non-idempotent statements such as counter increments.
    """
    if target.is_versioned:
        raise ValueError(
            f"Table {target.name} keeps versions; change it with mutate_at"
        )
    if _is_batch_applied(target, once):
        return target
    validated = _validate_statements(target, statements)
    return target.replace(
        apply(target.scan(), validated.accepted), validated, _batch_progress(once)
    )


def mutate_at(
    target: StoredTable,
    statements: DataFrame | ValidatedRows,
    apply: Callable[[TimedBatch, DataFrame], TimedBatch],
    at: Instant | None = None,
    *,
    ttl: Duration | None = None,
    once: str | None = None,
) -> StoredTable:
    """Like :func:`mutate`, for a table that keeps versions or is to keep them from now on.

    How many conditional updates were applied and refused is kept in the table's progress.

    Args:
        apply: Adds the accepted statements to a :class:`keyloom.operators.timed.Batch`.
        at: The one moment at which all the statements run; by default now.
        ttl: How long what they write lives; by default for ever.
    """
    if _is_batch_applied(target, once):
        return target
    validated = _validate_statements(target, statements)
    batch = apply(
        TimedBatch(target.versions(), now() if at is None else at, ttl),
        validated.accepted,
    )
    return target.replace_versions(
        batch.applied(), validated, _batch_progress(once) | batch.counts()
    )


def _batch_progress(batch_id: str | None) -> dict[str, bool]:
    return {f"batch:{batch_id}": True} if batch_id else {}


def _is_batch_applied(target: StoredTable, batch_id: str | None) -> bool:
    return any(entry in target.state.progress for entry in _batch_progress(batch_id))


def _validate_statements(
    target: StoredTable, statements: DataFrame | ValidatedRows
) -> ValidatedRows:
    validated = (
        statements
        if isinstance(statements, ValidatedRows)
        else _validate_keys(target, statements)
    )
    return validated.computed_once()


def _validate_keys(
    target: StoredTable | KeyedTable, rows: DataFrame | ValidatedRows
) -> ValidatedRows:
    target.key.require_in(
        (rows.rows if isinstance(rows, ValidatedRows) else rows).columns
    )
    return screen(rows, check_not_null(*target.key.columns))
