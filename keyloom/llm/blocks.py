"""Shuffle many small records by batching them into a few compressed rows.

Deduplication processes every word or byte of a corpus. As Spark rows, those records would take many
times the space of the text. Instead, records are stored in numbered blocks of a few megabytes, and
all records going from one block to another are shuffled as a single row, called a parcel.

A block is never partitioned into more than ``fan_out`` parcels. If there are more destination
blocks than that, records are routed to groups of destinations, which later shuffle stages
subdivide. This keeps parcels large regardless of corpus size.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.arrays import arrow_schema, rebatch_by_size, run_offsets, table_of
from keyloom.llm.scratch import ScratchSpace

BLOCK_BYTES_SETTING = "spark.keyloom.corpus.blockBytes"
FAN_OUT_SETTING = "spark.keyloom.corpus.fanOut"

PARCEL_SCHEMA = "block int, n_rows bigint, n_bytes bigint, payload binary"
_PARCEL_ARROW_SCHEMA = pa.schema(
    {"block": "int32", "n_rows": "int64", "n_bytes": "int64", "payload": "binary"}
)
_RECEIVER_COLUMN = "_receiver"
_MAX_TASK_BLOCKS = 256

# For tables with large, incompressible rows: limit each row group to a few megabytes.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

Records = Mapping[str, Any] | pa.Table


def block_bytes(spark: SparkSession) -> int:
    """Return the average text bytes per block. A task needs about forty times this in memory."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(4 << 20)))


def get_block_count(spark: SparkSession, n_bytes: float) -> int:
    """Return the number of blocks needed to hold ``n_bytes``."""
    return max(1, math.ceil(n_bytes / block_bytes(spark)))


def get_task_count(spark: SparkSession, count: int) -> int:
    """Return the number of tasks for ``count`` blocks.

    The result scales with the block count and can exceed the session's shuffle partitions.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(count, shuffle_partitions), math.ceil(count / _MAX_TASK_BLOCKS))


def by_block(rows: DataFrame, count: int) -> GroupedData:
    """Group rows by ``block``, distributing the ``count`` blocks evenly across tasks.

    Hash partitioning would leave some tasks idle and give others several blocks.
    """
    return rows.repartitionById(
        get_task_count(rows.sparkSession, count), "block"
    ).groupBy("block")


@dataclass(frozen=True)
class Blocks:
    """Records partitioned into ``count`` blocks. If ``gathered``, each block is a single parcel.

    The methods call ``work`` with the id and records of each non-empty block. If ``other`` is
    given, it is cogrouped by block id and ``work`` also receives its records, or None if it has
    none for that block.
    """

    parcels: DataFrame
    count: int
    gathered: bool = False

    def rows(
        self, work: Callable[..., Records], ddl: str, other: Blocks | None = None
    ) -> DataFrame:
        """Apply ``work`` to each block and return the results as a DataFrame with schema ``ddl``."""
        schema = arrow_schema(ddl)

        def apply_to_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, block_id in enumerate(batch["block"].to_pylist()):
                    records = work(block_id, _opened(batch.slice(row_index, 1)))
                    yield from table_of(records, schema).to_batches()

        def apply_to_group(key: tuple, parcels: pa.Table) -> pa.Table:
            return table_of(work(key[0].as_py(), _opened(parcels)), schema)

        def apply_to_cogroup(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
            return table_of(work(key[0].as_py(), _opened(left), _opened(right)), schema)

        if other is None and self.gathered:
            return self.parcels.mapInArrow(apply_to_partition, ddl)
        grouped = by_block(self.parcels, self.count)
        if other is None:
            return grouped.applyInArrow(apply_to_group, ddl)
        return grouped.cogroup(by_block(other.parcels, self.count)).applyInArrow(
            apply_to_cogroup, ddl
        )

    def map(self, work: Callable[..., Records], other: Blocks | None = None) -> Blocks:
        """Transform each block's records with ``work``."""

        def apply_and_pack(block_id: int, *records: pa.Table) -> pa.Table:
            return pack_parcels({block_id: pa.table(work(block_id, *records))})

        return Blocks(
            self.rows(apply_and_pack, PARCEL_SCHEMA, other), self.count, gathered=True
        )

    def send(
        self,
        work: Callable[..., tuple[Records, np.ndarray]],
        count: int,
        other: Blocks | None = None,
    ) -> Blocks:
        """Repartition into ``count`` blocks. ``work`` returns records and their destination ids."""
        group_size, *remaining_sizes = _group_sizes(self.parcels.sparkSession, count)

        def apply_and_partition(block_id: int, *records: pa.Table) -> pa.Table:
            output, destinations = work(block_id, *records)
            return _partition_records(
                pa.table(output), destinations.astype(np.int64), block_id, group_size
            )

        return _shuffle_in_stages(
            self.rows(apply_and_partition, PARCEL_SCHEMA, other), count, remaining_sizes
        )

    def saved(self, scratch: ScratchSpace, label: str) -> Blocks:
        """Materialize the blocks to a scratch table and return blocks that read from it."""
        return replace(
            self, parcels=scratch.table(self.parcels, label, **LARGE_ROW_WRITE_OPTIONS)
        )

    def total(self, measure: str) -> int:
        """Sum ``n_rows`` or the uncompressed ``n_bytes`` across all blocks."""
        return self.parcels.agg(F.sum(measure)).first()[0] or 0


def send_from_texts(
    rows: DataFrame,
    work: Callable[[int, pa.Table], tuple[Records, np.ndarray]],
    count: int,
) -> Blocks:
    """Like `Blocks.send`, but apply ``work`` map-side to block-sized batches of ``text``."""
    spark = rows.sparkSession
    block_size, (group_size, *remaining_sizes) = block_bytes(spark), _group_sizes(
        spark, count
    )

    def apply_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = random.Random(TaskContext.get().partitionId())
        for texts in rebatch_by_size(batches, "text", block_size):
            sender = rng.randrange(2**31)
            output, destinations = work(sender, texts)
            parcels = _partition_records(
                pa.table(output), destinations.astype(np.int64), sender, group_size
            )
            yield from table_of(parcels, _PARCEL_ARROW_SCHEMA).to_batches()

    return _shuffle_in_stages(
        rows.mapInArrow(apply_and_partition, PARCEL_SCHEMA), count, remaining_sizes
    )


def pack_parcels(records_by_block: Mapping[int, pa.Table]) -> pa.Table:
    """Serialize each non-empty block into one parcel."""
    parcels = [
        {
            "block": block_id,
            "n_rows": len(rows),
            "n_bytes": rows.nbytes,
            "payload": _serialize_records(rows),
        }
        for block_id, rows in records_by_block.items()
        if len(rows)
    ]
    return pa.Table.from_pylist(parcels, _PARCEL_ARROW_SCHEMA)


def _partition_records(
    records: pa.Table, destinations: np.ndarray, sender: int, group_size: int
) -> pa.Table:
    """Partition records into one parcel per ``group_size`` consecutive destination blocks.

    ``sender`` determines which block in each group receives the parcel.
    """
    if group_size > 1:
        records = records.append_column(_RECEIVER_COLUMN, pa.array(destinations))
    groups = destinations // group_size
    # Group ids are few and consecutive, and NumPy sorts 16-bit keys in linear time.
    order = np.argsort(groups.astype(np.uint16), kind="stable")
    records, groups = records.take(order), groups[order]
    offsets = run_offsets(groups)
    targets = groups[offsets[:-1]] * group_size + sender % group_size
    return pack_parcels(
        {
            target: records[start:end]
            for target, start, end in zip(targets.tolist(), offsets, offsets[1:])
        }
    )


def _group_sizes(spark: SparkSession, count: int) -> list[int]:
    """Return how many of ``count`` destinations share a parcel per shuffle stage, ending with 1."""
    fan_out = int(spark.conf.get(FAN_OUT_SETTING, "512"))
    sizes = [1]
    while sizes[0] * fan_out < count:
        sizes.insert(0, sizes[0] * fan_out)
    return sizes


def _shuffle_in_stages(parcels: DataFrame, count: int, groups: list[int]) -> Blocks:
    for group_size in groups:
        parcels = Blocks(parcels, count).rows(_make_relay(group_size), PARCEL_SCHEMA)
    return Blocks(parcels, count)


def _make_relay(group_size: int) -> Callable[[int, pa.Table], pa.Table]:
    def relay(block_id: int, records: pa.Table) -> pa.Table:
        return _partition_records(
            records.drop_columns(_RECEIVER_COLUMN),
            records[_RECEIVER_COLUMN].to_numpy(),
            block_id,
            group_size,
        )

    return relay


def _serialize_records(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        records,
        sink,
        column_encoding={
            name: _choose_encoding(records[name]) for name in records.column_names
        },
        compression="zstd",
        store_schema=False,
        use_dictionary=False,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _choose_encoding(column: pa.ChunkedArray) -> str:
    """Choose a Parquet encoding based on whether integers are sorted, mostly runs, or neither."""
    if not pa.types.is_integer(column.type):
        return "PLAIN"
    deltas = np.diff(column.to_numpy())
    if (deltas >= 0).all():
        return "DELTA_BINARY_PACKED"
    return (
        "PLAIN" if 2 * np.count_nonzero(deltas) < len(deltas) else "BYTE_STREAM_SPLIT"
    )


def _opened(parcels: pa.Table | pa.RecordBatch) -> pa.Table | None:
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
        for payload in parcels["payload"]
    )
    tables = [file.read(use_threads=False) for file in files]
    return pa.concat_tables(tables).combine_chunks() if tables else None
