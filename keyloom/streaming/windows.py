"""Count rows in tumbling event-time windows, writing each window once and quarantining late rows.

Spark's windowed aggregation holds open windows in state, then emits and evicts each one when the
watermark passes its end. It also silently drops late rows. To capture them, the same query unions
the raw rows with the aggregates, and the sink quarantines those that are late by the batch's
watermark. Closed windows and late rows are committed together, so after any restart every row is
in exactly one place: an open window, a closed window or the quarantine.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.clock import (
    Instant,
    epoch_micros,
    from_epoch_micros,
    instant_micros,
)
from keyloom.functions.columns import total
from keyloom.keys import Key
from keyloom.operators.screening import (
    REJECT_REASON,
    ValidatedRows,
    check_not_null,
    screen,
)
from keyloom.session import compute, kept
from keyloom.sources.files import Folder
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.sink import LATE, BatchSink

START = "window_start"

_N_ROWS = "_n_rows"
_MICROSECOND = timedelta(microseconds=1)
# By default Spark filters late rows by the previous batch's watermark, to support chained stateful
# operators. With chaining disabled, a window stops accepting rows as soon as it closes.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


@dataclass(frozen=True)
class WindowCounts:
    """Maintains the table ``target`` of ``n_rows`` per closed window, grouped by the ``by`` columns.

    Windows are ``size`` long and aligned to the Unix epoch in UTC. A window closes after the batch
    containing an event at least ``delay`` past its end. Both durations must be whole milliseconds.
    """

    warehouse: Warehouse
    target: str
    size: timedelta
    delay: timedelta
    by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        zero = timedelta(0)
        one_ms = timedelta(milliseconds=1)
        if (
            self.size <= zero
            or self.delay < zero
            or self.size % one_ms
            or self.delay % one_ms
        ):
            raise ValueError(
                "A window's size and delay are whole milliseconds, and it has a size"
            )

    def follow(self, stream: DataFrame, at: Instant, **options: Any) -> StreamingQuery:
        """Start counting ``stream`` by the event time ``at``, resuming from any existing checkpoint.

        Rows are not deduplicated. Late rows and rows with a null event time or key go to the
        table's quarantine with all their columns. ``options`` are passed to `BatchSink.start`.
        """
        micros = instant_micros(stream, at)
        size = self.size // _MICROSECOND
        events = stream.withColumn(
            START, from_epoch_micros(micros - F.pmod(micros, F.lit(size)))
        )
        validated = screen(events, check_not_null(*self.by, START))
        closed_df = (
            validated.accepted.select(
                *self.by, F.timestamp_micros(micros + self._lead).alias("_at")
            )
            .withWatermark("_at", f"{self.delay // _MICROSECOND} microseconds")
            .groupBy(*self.by, F.window("_at", f"{size} microseconds"))
            .agg(F.count("*").alias(_N_ROWS))
            .select(*self.by, self._start("window"), _N_ROWS)
        )
        key = Key(self.by, (START,)) if self.by else Key((START,))
        output_df = closed_df.withColumnRenamed(_N_ROWS, "n_rows")
        sink = BatchSink(
            self.warehouse.create_table(self.target, output_df.schema, key)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if sink.has(batch_id):
                return compute(batch_df)
            is_event = F.isnull(_N_ROWS)
            is_late = is_event & (
                epoch_micros(START) + size <= self._watermark(sink, batch_id)
            )
            flagged_df = screen(ValidatedRows(batch_df), F.when(is_late, LATE)).rows
            with kept(
                flagged_df.where(~is_event | F.isnotnull(REJECT_REASON))
            ) as cached_df:
                windows = (
                    cached_df.where(~is_event)
                    .select(*closed_df.columns)
                    .toDF(*output_df.columns)
                )
                sink.add(batch_id, windows, ValidatedRows(cached_df.drop(_N_ROWS)))

        combined_df = validated.rows.unionByName(closed_df, allowMissingColumns=True)
        return sink.start(
            combined_df, process_batch, settings=_SINGLE_WATERMARK_CONF, **options
        )

    def open_windows(self) -> DataFrame:
        """Read the non-empty windows that are still open from the checkpointed state store.

        Spark's state reader cannot open paths with characters that need URI escaping, like spaces.
        """
        sink = BatchSink(self.warehouse.table(self.target))
        if sink.last_batch is None:
            return sink.table.to_df()
        if not Folder(self.warehouse.spark, sink.checkpoint).exists(
            f"commits/{sink.last_batch}"
        ):
            raise RuntimeError(
                f"The stream of {self.target} must first finish its last batch"
            )
        reader = self.warehouse.spark.read.format("statestore").option(
            "batchId", sink.last_batch
        )
        state = reader.load(sink.checkpoint).select(
            "key.*", F.col("value.count").alias("n_rows")
        )
        return state.select(*self.by, self._start("window"), "n_rows")

    def late_rows(self) -> DataFrame | None:
        """Return the rows that arrived after their window closed, or None if nothing is quarantined."""
        rejected = self.warehouse.table(self.target).quarantined()
        return (
            None
            if rejected is None
            else rejected.where(F.col(REJECT_REASON) == LATE).drop(REJECT_REASON)
        )

    def report(self) -> DataFrame:
        """Return ``n_on_time``, ``n_late`` and a ``closed`` flag for each non-empty window."""
        closed = F.lit(True).alias("closed")
        dfs = [
            self.warehouse.table(self.target)
            .to_df()
            .select("*", F.lit(0).alias("n_late"), closed),
            self.open_windows().select("*", F.lit(0), F.lit(False)),
        ]
        if (late_df := self.late_rows()) is not None:
            dfs.append(late_df.select(*self.by, START, F.lit(0), F.lit(1), closed))
        counts = total("n_rows").alias("n_on_time"), total("n_late").alias("n_late")
        windows = reduce(DataFrame.union, dfs).groupBy(*self.by, START)
        return windows.agg(*counts, F.max("closed").alias("closed"))

    @property
    def _lead(self) -> int:
        """The microsecond offset added to event times, since Spark treats pre-1970 events as late."""
        n_windows = (datetime(1970, 1, 1) - datetime.min) // self.size + 1
        return n_windows * (self.size // _MICROSECOND)

    def _start(self, window_col: str) -> Column:
        return from_epoch_micros(
            F.unix_micros(f"{window_col}.start") - self._lead
        ).alias(START)

    def _watermark(self, sink: BatchSink, batch_id: int) -> int:
        """Read the watermark that Spark logged before running a batch and reuses on replay."""
        offset_log = Folder(self.warehouse.spark, sink.checkpoint).read_text(
            f"offsets/{batch_id}"
        )
        return (
            json.loads(offset_log.splitlines()[1])["batchWatermarkMs"] * 1000
            - self._lead
        )
