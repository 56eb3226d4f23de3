"""Bucket related tables identically so lookups, spans and co-scans between them avoid a shuffle.

Each bucket is read by a single task, so this suits tables without heavily skewed partition keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import SparkSession

from keyloom.plans.copying import copy_table
from keyloom.session import run_concurrently, configured
from keyloom.sources.layouts import Layout, choose_bucket_count
from keyloom.sources.stored import StoredTable
from keyloom.sources.warehouse import Warehouse
from keyloom.table import KeyedTable

_COLOCATED_JOIN_CONF = {
    # By default, Spark shuffles bucketed tables when the join keys include non-bucket columns.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def colocate(
    warehouse: Warehouse, tables: Sequence[KeyedTable], keyspace: str
) -> list[StoredTable]:
    """Copy tables into a keyspace, using a common bucket count based on their sizes."""
    partition_key_types = {
        tuple(map(table.column_type, table.key.partition)) for table in tables
    }
    if len(partition_key_types) != 1:
        raise ValueError(
            "Tables can be placed alike only with partition keys of the same types"
        )
    layout = Layout(
        "bucket", n_buckets=choose_bucket_count(*[table.to_df() for table in tables])
    )
    copy_bucketed = partial(copy_table, warehouse, layout=layout)
    copy_actions = [
        partial(copy_bucketed, table, f"{keyspace}.{table.name}") for table in tables
    ]
    return run_concurrently(warehouse.spark, copy_actions)


def colocated_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which actions use bucketed joins for colocated tables."""
    return configured(spark, _COLOCATED_JOIN_CONF)
