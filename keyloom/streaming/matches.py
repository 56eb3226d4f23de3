"""Join two streams on a key and a time range, buffering rows only while they can still match.

Spark's built-in stream-stream join would emit every pair and compare all buffered rows for a key in
one task. Instead, each batch runs :func:`keyloom.operators.intervals.lookup_recent` over the new
and buffered rows, which avoids generating pairs and splits hot keys. The buffer is stored in a
table alongside the result, together with each stream's watermark.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.clock import (
    MAX_TIMESTAMP_MICROS,
    duration_micros,
    instant_micros,
)
from keyloom.functions.columns import quoted
from keyloom.keys import ColumnNames, as_column_names
from keyloom.operators.intervals import Events, lookup_recent
from keyloom.operators.screening import (
    REJECT_REASON,
    ValidatedRows,
    check_not_null,
    screen,
)
from keyloom.session import empty_frame, kept
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.sink import LATE, BatchSink

PROBE, EVENT = "probe", "event"

# Buffer table progress key for each stream's watermark: the earliest event time still accepted.
_FLOORS = "floors"


def buffer_table_name(target: str) -> str:
    """Return the name of the table that stores buffered rows for ``target``."""
    return f"{target}_held"


def stream_recent_matches(
    warehouse: Warehouse,
    target: str,
    probes: Events,
    events: Events,
    *,
    on: ColumnNames,
    within: timedelta,
    latest: Mapping[str, str],
    count: str = "n_recent",
    delay: timedelta = timedelta(0),
    **options: Any,
) -> StreamingQuery:
    """Maintain ``target`` as the result of `lookup_recent` over all rows received on both streams.

    Either stream may run arbitrarily far ahead, and rows are deduplicated by ID. A probe is written
    as soon as it matches an event and updated as more matches arrive. Rows more than ``delay``
    behind earlier batches of the same stream are quarantined, as are rows with a null join key, ID
    or event time. ``options`` are forwarded to `BatchSink.start`.
    """
    on, sides = as_column_names(on), {PROBE: probes, EVENT: events}
    combined_df = _tag_side(PROBE, probes, on).unionByName(
        _tag_side(EVENT, events, on), True
    )
    buffer_schema = combined_df.drop(REJECT_REASON).schema
    buffer = BatchSink(
        warehouse.create_table(buffer_table_name(target), buffer_schema, "side, id")
    )

    def find_matches(df: DataFrame) -> DataFrame:
        side_dfs = (
            df.where(F.col("side") == name).select(f"{name}.*") for name in sides
        )
        feeds = [
            side._replace(rows=side_df)
            for side, side_df in zip(sides.values(), side_dfs)
        ]
        return lookup_recent(*feeds, on, within, latest, count)

    schema = find_matches(empty_frame(warehouse.spark, buffer_schema)).schema
    merge_rule = {
        c: f"max_by({quoted(c)}, {quoted(count)})"
        for c in schema.names
        if c != probes.id
    }
    sink = BatchSink(
        warehouse.create_table(target, schema, probes.id).merging_by(merge_rule)
    )

    def merge_with_buffer(batch: ValidatedRows) -> DataFrame:
        return (
            buffer.table.to_df()
            .unionByName(batch.accepted)
            .dropDuplicates(["side", "id"])
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if buffer.has(batch_id):
            return
        watermarks = buffer.table.state.progress.get(
            _FLOORS, dict.fromkeys(sides, -MAX_TIMESTAMP_MICROS)
        )
        is_late = F.col("at") < _choose_by_side(watermarks[PROBE], watermarks[EVENT])
        with (
            _persist_batch(
                screen(ValidatedRows(batch), F.when(is_late, LATE))
            ) as validated,
            kept(merge_with_buffer(validated)) as df,
        ):
            if not sink.has(batch_id):
                sink.add(batch_id, find_matches(df), validated)
            new_watermarks = (
                df.groupBy("side")
                .agg(F.max("at") - duration_micros(df, delay))
                .collect()
            )
            watermarks = watermarks | {
                side: max(ts, watermarks[side]) for side, ts in new_watermarks
            }
            # Retain probes for events up to their timestamp, and events for new or buffered probes.
            expires_at = F.col("at") + _choose_by_side(0, duration_micros(df, within))
            can_match = expires_at >= _choose_by_side(
                watermarks[EVENT], min(watermarks.values())
            )
            buffer.replace(batch_id, df.where(can_match), {_FLOORS: watermarks})

    return sink.start(combined_df, process_batch, **options)


@contextmanager
def _persist_batch(batch: ValidatedRows) -> Iterator[ValidatedRows]:
    """Persist a batch so that matching, counting and quarantining read the feeds only once.

    Disk-only storage leaves executor memory free for the rows being matched.
    """
    batch.rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield ValidatedRows(batch.rows.select("*"))
    finally:
        batch.rows.unpersist()


def _tag_side(side: str, feed: Events, on: tuple[str, ...]) -> DataFrame:
    return feed.rows.select(
        F.lit(side).alias("side"),
        F.col(feed.id).cast("string").alias("id"),
        instant_micros(feed.rows, feed.at).alias("at"),
        F.struct("*").alias(side),
        check_not_null(feed.id, feed.at, *on).alias(REJECT_REASON),
    )


def _choose_by_side(probe_value: Column | int, event_value: Column | int) -> Column:
    return F.when(F.col("side") == PROBE, probe_value).otherwise(event_value)
