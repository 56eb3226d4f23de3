"""Query plan inspection and size estimates for choosing between equivalent execution strategies."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame

# Below this size ratio, avoiding a shuffle of the larger side is not worth a second scan.
_SIZE_RATIO_THRESHOLD = 16
_SCAN_PLAN_NODES = {
    "Filter",
    "InMemoryRelation",
    "LocalRelation",
    "LogicalRelation",
    "Project",
    "Range",
    "Union",
}


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return int(_get_optimized_plan(rows).stats().sizeInBytes())


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks used to read the DataFrame."""
    spark = rows.sparkSession
    n_partitions = estimated_bytes(rows) // spark._jconf.filesMaxPartitionBytes()
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def freeze_plan(rows: DataFrame) -> DataFrame:
    """Pin the optimized plan under the current settings and return the same DataFrame."""
    _get_optimized_plan(rows)
    return rows


def is_cached(rows: DataFrame) -> bool:
    """Return whether the DataFrame would currently be read from the executors' cache."""
    return "InMemoryRelation" in _steps(_get_optimized_plan(rows.select("*")))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the auto-broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_much_larger(large_df: DataFrame, small_df: DataFrame) -> bool:
    """Return whether it is worth rescanning ``small_df`` to shuffle less of ``large_df``."""
    return (
        estimated_bytes(small_df) < estimated_bytes(large_df) // _SIZE_RATIO_THRESHOLD
    )


def dwarfs(large_df: DataFrame, small_df: DataFrame) -> bool:
    """Return whether ``small_df`` can be broadcast and ``large_df`` is much larger."""
    return fits_broadcast(small_df) and is_much_larger(large_df, small_df)


def is_deterministic(rows: DataFrame) -> bool:
    """Return whether rereading is safe: a deterministic batch plan with no limit or sample."""
    if rows.isStreaming or not _get_optimized_plan(rows).deterministic():
        return False
    return not {"GlobalLimit", "Sample"} & set(_steps(_get_optimized_plan(rows)))


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a simple deterministic scan that is cheap and safe to repeat."""
    return (
        is_deterministic(rows)
        and set(_steps(_get_optimized_plan(rows))) <= _SCAN_PLAN_NODES
    )


def needs_shuffle(rows: DataFrame) -> bool:
    """Return whether the plan contains a join, aggregate or window."""
    return bool(
        {"Aggregate", "Join", "Window"} & set(_steps(_get_optimized_plan(rows)))
    )


def is_bucketed(rows: DataFrame) -> bool:
    """Return whether the DataFrame reads a bucketed source and is still hash-partitioned."""
    if rows.isStreaming:
        return False
    plan = rows._jdf.queryExecution().sparkPlan()
    partitionings = (
        plan.outputPartitioning(),
        plan.collectLeaves().head().outputPartitioning(),
    )
    return all(
        "hashpartitioning" in partitioning.toString() for partitioning in partitionings
    )


def _get_optimized_plan(rows: DataFrame) -> Any:
    return rows._jdf.queryExecution().optimizedPlan()


def _steps(plan: Any) -> Iterator[str]:
    yield plan.nodeName()
    children = plan.children()
    for index in range(children.size()):
        yield from _steps(children.apply(index))
