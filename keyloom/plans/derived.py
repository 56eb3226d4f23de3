"""Incrementally maintain derived tables, at a cost that scales with the source changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.clock import Instant
from keyloom.functions.columns import literal
from keyloom.operators.lookup import filter_by_keys
from keyloom.plans.saving import save
from keyloom.session import materialize
from keyloom.sources.stored import StoredTable
from keyloom.table import KeyedTable


@dataclass(frozen=True, eq=False)
class IndexUpdate:
    """The updated index and its ``changes``, where ``is_added`` separates inserts from deletes."""

    index: StoredTable
    changes: DataFrame
    n_added: int
    n_deleted: int


def refresh_summary(
    source: KeyedTable,
    summary: StoredTable,
    since: Instant,
    summarize: Callable[[KeyedTable], DataFrame],
) -> StoredTable:
    """Recompute the summary for partitions of ``source`` that have a row at or after ``since``.

    The last key column is used as the row timestamp. ``summarize`` receives all rows of the
    affected partitions only. Its output is upserted into ``summary`` and reported as ``n_saved``.
    """
    recent_df = source.rows.where(F.col(source.key.columns[-1]) >= literal(since))
    changed_keys_df = materialize(
        recent_df.select(*source.key.partition).distinct(), "touched"
    )
    return save(
        summary,
        summarize(filter_by_keys(source, changed_keys_df, source.key.partition)),
    )


def update_index(
    index: StoredTable,
    source: KeyedTable,
    changed_df: DataFrame,
    build_entries: Callable[[DataFrame], DataFrame],
) -> IndexUpdate:
    """Synchronize ``index`` with the rows of ``source`` whose keys are in ``changed_df``.

    Index rows contain only key columns, including the source key. ``build_entries`` maps source
    rows to index rows. Previous entries are read from the index itself, so this also repairs an
    index left stale by an interrupted job. The counts are stored in the index's progress metadata.
    """
    index_key = list(index.key.columns)
    source_key = list(source.key.columns)
    changed_keys_df = materialize(changed_df.select(*source_key).distinct(), "touched")
    index_df = index.to_df()
    old_df = index_df.join(changed_keys_df, source_key, "left_semi").withColumn(
        "is_added", F.lit(False)
    )
    new_df = build_entries(filter_by_keys(source, changed_keys_df).rows).withColumn(
        "is_added", F.lit(True)
    )
    diff_flags = F.bool_and("is_added").alias("is_added"), F.bool_or("is_added").alias(
        "_is_wanted"
    )
    diff_df = (
        old_df.unionByName(new_df)
        .groupBy(*index_key)
        .agg(*diff_flags)
        .where("is_added = _is_wanted")
    )
    diff_df = materialize(diff_df.drop("_is_wanted"), "index-changes")

    added_df, deleted_df = (
        diff_df.where(predicate).select(*index_key)
        for predicate in ("is_added", "NOT is_added")
    )
    n_added, n_changes = diff_df.agg(F.count_if("is_added"), F.count("*")).first()
    counts = {"n_added": n_added, "n_deleted": n_changes - n_added}
    updated_index = index.replace(
        index_df.join(deleted_df, index_key, "left_anti").union(added_df),
        progress=counts,
    )
    return IndexUpdate(updated_index, diff_df, **counts)
