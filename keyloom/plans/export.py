"""Export related tables in shards that keep every partition key whole across the tables."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import null_to_zero, quoted, total
from keyloom.functions.nested import comparable_sql
from keyloom.functions.sizes import row_bytes
from keyloom.operators.sizing import BYTES_PER_MB, ShardBounds, Sharding
from keyloom.session import run_concurrently
from keyloom.sources.layouts import Layout
from keyloom.sources.stored import StoredTable
from keyloom.sources.warehouse import Warehouse
from keyloom.table import KeyedTable

SHARD = "shard"

_KEYSPACE = "shards"
_SOURCE_FILE = "_source.json"
_SHARDS_DONE = "shards"
# Each batch rescans its table, so large exports use bigger batches instead of more batches.
_MAX_STEPS = 8
_LAYOUT = Layout("folder", folder_column=SHARD)


@dataclass(frozen=True)
class Export:
    """The exported tables, each partitioned into subdirectories by its ``SHARD`` column."""

    n_shards: int
    tables: list[StoredTable]


def export_tables(
    tables: Sequence[KeyedTable],
    folder: str,
    bounds: ShardBounds = ShardBounds(),
    step_shards: int = 4096,
) -> Export:
    """Write each table under ``folder``, with the shard count determined by ``bounds``.

    The output directory is a standalone warehouse with a single keyspace, ``shards``. Each table is
    written in batches of at least ``step_shards`` shards, with one task per shard. A retry skips
    completed batches. Raises ``ValueError`` if the directory already contains an export of
    different data or with different bounds.
    """
    names = [table.name for table in tables]
    if len(set(names)) != len(names) or any(
        SHARD in table.rows.columns for table in tables
    ):
        raise ValueError(
            f"Tables {names} need distinct names, and none a column {SHARD!r}"
        )
    spark = tables[0].rows.sparkSession
    warehouse = Warehouse(spark, folder)
    table_stats = {
        row.name: row
        for row in reduce(
            DataFrame.union, map(_compute_size_and_fingerprint, tables)
        ).collect()
    }
    manifest = json.dumps(
        {"bounds": asdict(bounds), "tables": table_stats}, sort_keys=True
    )
    if not warehouse.root.exists(_SOURCE_FILE):
        warehouse.root.publish_text(_SOURCE_FILE, manifest)
    elif warehouse.root.read_text(_SOURCE_FILE) != manifest:
        raise ValueError(f"{folder} holds an export of other rows or with other bounds")
    n_keys, n_bytes = (
        sum(row[name] for row in table_stats.values()) for name in ("n_keys", "n_bytes")
    )
    sharding = Sharding(tables, bounds.shards_for(n_keys, n_bytes))
    batch_size = max(step_shards, -(-sharding.n_shards // _MAX_STEPS))

    def export_table(table: KeyedTable) -> StoredTable:
        sharded_df = table.to_df().withColumn(SHARD, sharding.shard_of(table))
        name = f"{_KEYSPACE}.{table.name}"
        target_table = warehouse.create_table(
            name, sharded_df.schema, table.key, layout=_LAYOUT
        )
        has_skewed_key = (
            table_stats[table.name].max_key_bytes > bounds.max_mb * BYTES_PER_MB
        )
        for start in range(
            target_table.state.progress.get(_SHARDS_DONE, 0),
            sharding.n_shards,
            batch_size,
        ):
            end = min(start + batch_size, sharding.n_shards)
            batch_df = sharded_df.where(F.col(SHARD).between(start, end - 1))
            if has_skewed_key:
                # Range partitioning adds a sampling pass, but spreads a skewed key across tasks.
                batch_df = batch_df.repartitionByRange(
                    end - start, SHARD, *table.key.columns
                )
            else:
                batch_df = batch_df.repartitionById(end - start, F.col(SHARD) - start)
            target_table = target_table.append(batch_df, progress={_SHARDS_DONE: end})
        return target_table

    export_actions = [partial(export_table, table) for table in tables]
    return Export(sharding.n_shards, run_concurrently(spark, export_actions))


def _compute_size_and_fingerprint(table: KeyedTable) -> DataFrame:
    """Return a single row with the table's size statistics, schema, key and content checksum."""
    df = table.to_df()
    values = [
        F.expr(comparable_sql(quoted(field.name), field.dataType))
        for field in df.schema
    ]
    row_hash = F.xxhash64(*values, *[value.isNull() for value in values])
    key_stats_df = df.groupBy(*table.key.partition).agg(
        F.sum(row_bytes(df.schema)).alias("_bytes"), F.bit_xor(row_hash).alias("_hash")
    )
    return key_stats_df.agg(
        F.lit(table.name).alias("name"),
        F.lit(f"{df.schema.simpleString()} ({table.key})").alias("declaration"),
        F.count("*").alias("n_keys"),
        total("_bytes").alias("n_bytes"),
        null_to_zero(F.max("_bytes")).alias("max_key_bytes"),
        F.bit_xor("_hash").alias("checksum"),
    )
