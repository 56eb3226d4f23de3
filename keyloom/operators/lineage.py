"""Resolve the root of each row in a self-referencing table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keyloom.functions.columns import ColumnOrName, as_column, null_to_zero
from keyloom.operators.joins import splittable_join
from keyloom.session import materialize
from keyloom.table import KeyedTable

_JUMPS_PER_PASS = 3


def trace_roots(table: KeyedTable, parent: ColumnOrName) -> DataFrame:
    """Return each row's key with its ``root_id``, ``depth`` and ``in_loop`` flag.

    A root is a row whose ``parent`` is null or references a missing row. Rows that are part of a
    cycle or lead into one have a null root and depth.
    """
    if len(table.key.columns) != 1:
        raise ValueError(f"Only a one-column key can be referred to, not ({table.key})")
    (key,) = table.key.columns
    refs_df = table.rows.select(
        F.col(key).alias("_id"), as_column(parent).alias("_target")
    )
    ids_df = table.rows.select(F.col(key).alias("_target"))
    edges = splittable_join(
        refs_df.where(F.isnotnull("_target")), ids_df, ["_target"], "left_semi"
    )
    roots_df = _resolve_roots(edges).withColumnRenamed("_id", key)

    in_loop = F.col("_arrived").eqNullSafe(False)
    return (
        table.rows.select(key)
        .join(roots_df, key, "left")
        .select(
            key,
            F.when(~in_loop, F.coalesce("_target", key)).alias("root_id"),
            F.when(~in_loop, null_to_zero("_steps")).cast("int").alias("depth"),
            in_loop.alias("in_loop"),
        )
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Find roots by pointer jumping, extending each unresolved path with its target's path.

    Three jumps quadruple the path length, so a chain of length n takes about log4(n) passes. Each
    pass materializes only the paths that were still unresolved. Depths are contiguous, so if a pass
    resolves no paths, all remaining ones lead into cycles.
    """
    pending_df = edges.withColumns(
        {"_steps": F.lit(1).cast("long"), "_arrived": F.lit(False)}
    )
    pending_df = materialize(pending_df, "walks")
    resolved_dfs: list[DataFrame] = []
    while True:
        pointers_df = reduce(DataFrame.unionByName, resolved_dfs, pending_df).select(
            F.col("_id").alias("_target"),
            F.struct("_target", "_steps", "_arrived").alias("onward"),
        )
        extended_df = reduce(
            _jump_pointers, [pointers_df] * _JUMPS_PER_PASS, pending_df
        )
        progress = Observation()
        counts = F.count("*").alias("walks"), F.count_if("_arrived").alias("arrived")
        extended_df = materialize(extended_df.observe(progress, *counts), "walks")
        if progress.get["arrived"] in (0, progress.get["walks"]):
            return reduce(DataFrame.unionByName, resolved_dfs, extended_df)
        resolved_dfs.append(extended_df.where("_arrived"))
        pending_df = extended_df.where(~F.col("_arrived"))


def _jump_pointers(walks: DataFrame, onward: DataFrame) -> DataFrame:
    """Extend each path with its target's path. A target with no entry in ``onward`` is a root."""
    return splittable_join(walks, onward, ["_target"], "left").select(
        "_id",
        F.coalesce("onward._target", "_target").alias("_target"),
        (F.col("_steps") + null_to_zero("onward._steps")).alias("_steps"),
        F.coalesce("onward._arrived", F.lit(True)).alias("_arrived"),
    )
