"""Copy or re-key a table, migrate it in resumable batches, or build an index from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.keys import Key
from keyloom.operators.screening import check_not_null, screen
from keyloom.plans.saving import save
from keyloom.sources.layouts import IN_KEY_ORDER, UNGROUPED, Layout
from keyloom.sources.stored import StoredTable
from keyloom.sources.warehouse import Warehouse
from keyloom.table import KeyedTable

_MIGRATION = "migration"


def copy_table(
    warehouse: Warehouse,
    source: str | KeyedTable,
    target: str,
    *,
    key: Key | str | None = None,
    order: str | None = None,
    layout: Layout = UNGROUPED,
) -> StoredTable:
    """Upsert a table or table scan into ``target``, creating the target if it does not exist.

    Args:
        key: The target's key. Defaults to the source's. Rows with a null key column are
            quarantined.
        order: The column used to deduplicate rows that share the new key. The highest value wins.
    """
    scan = warehouse.scan(source) if isinstance(source, str) else source
    source_df = scan.to_df()
    set_columns = [name for name in scan.sets if name in source_df.columns]
    target_table = warehouse.create_table(
        target, source_df.schema, key or scan.key, sets=set_columns, layout=layout
    )

    is_empty_with_same_schema = (
        not target_table.state.folders
        and target_table.state.schema == source_df.schema.toNullable()
    )
    if not (
        is_empty_with_same_schema
        and set(scan.key.columns) <= set(target_table.key.columns) & scan.plain_columns
    ):
        return save(target_table, source_df, order=order)
    # The target key includes the source key, so rows stay unique and no merge is needed.
    added_key_columns = [
        name for name in target_table.key.columns if name not in scan.key.columns
    ]
    if not added_key_columns:
        return target_table.replace(source_df)
    validated = screen(source_df, check_not_null(*added_key_columns)).computed_once()
    return target_table.replace(validated.accepted, validated)


def build_index(
    warehouse: Warehouse,
    source: str,
    target: str,
    collection: str,
    element: str,
    columns: Sequence[str] = (),
) -> StoredTable:
    """Build an inverted index on an array column, keyed by ``element`` and then the source key.

    Each source row yields one index row per distinct non-null element of ``collection``, with
    ``columns`` included. Any existing index is overwritten, which removes stale entries.
    """
    scan = warehouse.scan(source)
    elements = F.explode(F.array_distinct(collection)).alias(element)
    index_df = scan.rows.select(elements, *scan.key.columns, *columns).where(
        F.isnotnull(element)
    )
    key = Key((element,), scan.key.columns)
    return warehouse.create_table(
        target, index_df.schema, key, layout=IN_KEY_ORDER
    ).replace(index_df)


def migrate(
    warehouse: Warehouse,
    source: str,
    target: str,
    key: Key | str,
    derived: Mapping[str, Column],
    *,
    layout: Layout = UNGROUPED,
    files_per_step: int = 10_000,
) -> StoredTable:
    """Copy a table in batches of files, with an extended key that may use ``derived`` columns.

    Each batch is committed together with its checkpoint, so a retry resumes after the last
    completed batch without rereading its files. The final report covers all batches.
    """
    source_table, key = warehouse.table(source), Key.of(key)
    if not set(source_table.key.columns) <= set(key.columns) - set(derived):
        raise ValueError(
            f"Key ({key}) must keep all of ({source_table.key}); else use copy_table"
        )
    is_merge_on_read = (
        source_table.is_versioned or source_table.state.merge_rule is not None
    )
    if is_merge_on_read or source_table.state.layout.folder_column:
        raise ValueError(
            f"The files of {source} cannot be read one by one; use copy_table"
        )
    source_df = source_table.to_df()
    files = sorted(map(unquote, source_df.inputFiles()))
    schema = source_df.withColumns(dict(derived)).schema
    target_table = warehouse.create_table(
        target, schema, key, sets=source_table.state.sets, layout=layout
    )

    initial_checkpoint = {
        "source": [source, source_table.version, len(files)],
        "files": 0,
    }
    checkpoint = target_table.state.progress.get(_MIGRATION, initial_checkpoint)
    if checkpoint["source"] != initial_checkpoint["source"] or (
        checkpoint is initial_checkpoint and target_table.state.folders
    ):
        raise ValueError(
            f"Table {target} holds rows that are not from {source} as it is now"
        )
    added_key_columns = [
        name for name in key.columns if name not in source_table.key.columns
    ]
    for start in range(checkpoint["files"], len(files), files_per_step):
        batch_files = files[start : start + files_per_step]
        batch_df = (
            warehouse.spark.read.schema(source_df.schema)
            .parquet(*batch_files)
            .withColumns(dict(derived))
        )
        validated = screen(batch_df, check_not_null(*added_key_columns))
        progress = {_MIGRATION: {**checkpoint, "files": start + len(batch_files)}}
        target_table = target_table.append(validated.accepted, validated, progress)
    return target_table
