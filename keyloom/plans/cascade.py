"""Cascade a delete from parent rows to their descendants and to their rows in child tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import null_to_zero
from keyloom.operators.joins import splittable_join
from keyloom.operators.lineage import trace_roots
from keyloom.operators.lookup import lookup
from keyloom.operators.screening import screen
from keyloom.operators.slots import Summary
from keyloom.plans.saving import mutate
from keyloom.session import run_concurrently
from keyloom.sources.stored import StoredTable
from keyloom.sources.warehouse import Warehouse
from keyloom.table import KeyedTable


def cascade_delete(
    warehouse: Warehouse,
    parent: str,
    children: Sequence[str],
    *,
    condition: Column,
    derived_from: str,
    audit: str,
) -> StoredTable:
    """Delete parent rows matching ``condition``, their descendants, and the related child rows.

    The ``audit`` table is written first and returned. It contains the key of each deleted parent
    row, ``hops`` (the distance to the nearest matching row), and ``n_T`` (its row count in each
    child table T). The parent table is written last, so a retry after a failure can reuse the
    audit table and finish the remaining deletes.

    Args:
        children: Tables whose partition key is the parent's key.
        derived_from: The self-referencing column that links a parent row to its direct ancestor.
    """
    parent_table = warehouse.table(parent)
    child_tables = [warehouse.table(name) for name in children]
    batch_id = f"cascade from {parent} at version {parent_table.version}"
    audit_table = warehouse.find(audit)
    if audit_table is None or audit_table.state.progress.get("lists") != batch_id:
        audit_df = _build_delete_audit(
            parent_table.scan(),
            [t.scan() for t in child_tables],
            condition,
            derived_from,
        )
        audit_table = warehouse.create_table(audit, audit_df.schema, parent_table.key)
        audit_table = audit_table.replace(audit_df, progress={"lists": batch_id})

    keys_to_delete = screen(audit_table.to_df().select(*parent_table.key.columns))
    delete = partial(
        mutate, statements=keys_to_delete, apply=_exclude_keys, once=batch_id
    )
    run_concurrently(
        warehouse.spark, [partial(delete, table) for table in child_tables]
    )
    delete(parent_table)
    return audit_table


def _build_delete_audit(
    parent: KeyedTable,
    children: Sequence[KeyedTable],
    condition: Column,
    derived_from: str,
) -> DataFrame:
    # Null out the ancestor link of matching rows so they become the roots of the trees to delete.
    is_match = condition.eqNullSafe(True)
    lineage_df = trace_roots(parent, F.when(~is_match, F.col(derived_from)))
    audit_df = lookup(lineage_df, parent.where(condition), key="root_id")
    audit_df = audit_df.select(*parent.key.columns, F.col("depth").alias("hops"))
    for child in children:
        row_counts = Summary(child, n=F.count("*"))
        joined_df = lookup(
            audit_df,
            row_counts,
            on=child.key.partition,
            key=parent.key.columns,
            how="left",
        )
        audit_df = joined_df.select(
            *audit_df.columns, null_to_zero("found.n").alias(f"n_{child.name}")
        )
    return audit_df


def _exclude_keys(table: KeyedTable, keys: DataFrame) -> DataFrame:
    partition_columns = table.key.partition
    remaining_df = splittable_join(
        table.rows, keys.toDF(*partition_columns), partition_columns, "left_anti"
    )
    return remaining_df.select(*table.rows.columns)
