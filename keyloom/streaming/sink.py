"""Write each micro-batch of a stream to a warehouse table exactly once.

Each batch is reduced by the table's merge rule and appended, so write cost scales with the batch
size rather than the table size. The rows are visible immediately through merge-on-read. The batch
ID is committed together with the rows, so a batch replayed after a restart is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyloom.operators.screening import ValidatedRows, screen
from keyloom.session import compute, configured
from keyloom.sources.stored import StoredTable

# Compact the table after this many batches to limit the number of folders that readers must merge.
MAX_FOLDERS = 100

# Reject reason for quarantined late-arriving rows.
LATE = "late"

# Use RocksDB so that state can outgrow the heap, unless the session config overrides it.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class BatchSink:
    """A table sink that tracks the last batch committed by the stream called ``name``."""

    def __init__(self, target: StoredTable, name: str = "feed") -> None:
        self.table = target.warehouse.table(target.name)
        self.checkpoint = target.path_to(f"streams/{name}")
        self._entry = f"stream:{name}"

    @property
    def last_batch(self) -> int | None:
        """The ID of the last committed batch, or None before the first commit."""
        return self.table.state.progress.get(self._entry)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is already committed and is being replayed after a restart."""
        return batch_id == self.last_batch

    def add(self, batch_id: int, rows: DataFrame, validated: ValidatedRows) -> None:
        """Append a batch's output rows and quarantine its rejected rows."""
        self.table = self.table.append(rows, validated, {self._entry: batch_id})
        if len(self.table.state.folders) > MAX_FOLDERS:
            self.table = self.table.consolidate()

    def replace(
        self, batch_id: int, rows: DataFrame, progress: Mapping[str, Any]
    ) -> None:
        """Overwrite the table with ``rows`` and record the batch as committed."""
        self.table = self.table.replace(
            rows, progress={**progress, self._entry: batch_id}
        )

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        *,
        interval: str | None = None,
        n_partitions: int | None = None,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start calling ``process_batch`` on each batch, from the checkpoint in the table's folder.

        Args:
            interval: Trigger interval, such as ``'1 minute'``. If omitted, the query processes the
                available data and stops.
            n_partitions: Number of state partitions, which is fixed on the stream's first run.
                Defaults to the session's number of shuffle partitions.
            settings: Spark config overrides for this query only.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        spark = stream.sparkSession
        conf = {
            key: spark.conf.get(key, None) or default
            for key, default in _ROCKSDB_STATE_CONF.items()
        }
        if n_partitions:
            conf["spark.sql.shuffle.partitions"] = str(n_partitions)
        # A query copies the session config when it starts.
        with configured(spark, {**conf, **(settings or {})}):
            return writer.option("checkpointLocation", self.checkpoint).start()


def start_merge_stream(
    target: StoredTable,
    stream: DataFrame | ValidatedRows,
    to_rows: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    *,
    name: str = "feed",
    **options: Any,
) -> StreamingQuery:
    """Start merging ``stream`` into ``target``, resuming from its checkpoint if there is one.

    Args:
        stream: The input stream. If it is validated, rejected rows go to the table's quarantine.
        to_rows: Transforms a batch's accepted rows into rows of the target table.
        name: Identifies this stream's checkpoint and progress entry.
        options: Passed to `BatchSink.start`.
    """
    sink = BatchSink(target, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sink.has(batch_id):
            # The batch is already in the table, but the streaming state may not have been committed.
            compute(batch_df)
        else:
            with ValidatedRows(batch_df).kept() as validated:
                sink.add(batch_id, to_rows(validated.accepted), validated)

    return sink.start(screen(stream).rows, process_batch, **options)
