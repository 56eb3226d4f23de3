"""Emit an alert when a key in a stream becomes inactive, and close it when the key resumes.

Each key has one small record in Spark's state store, with an event-time timeout. A time bucket as
long as the allowed gap cannot contain a session boundary, so every task first pre-aggregates its
rows into one partial session per key and bucket. This handles skew: a hot key with a third of all
rows reaches the stateful operator as just a few rows per task.

Transferring a state store entry to Python costs far more than updating a record, so a group of keys
can share one entry, which times out at the earliest of their deadlines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from operator import attrgetter
from typing import Any, NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyloom.functions.clock import (
    MAX_TIMESTAMP_MICROS,
    MICROS_PER_SECOND,
    Instant,
    from_epoch_micros,
    instant_micros,
)
from keyloom.functions.columns import integer_divide
from keyloom.keys import Key, ColumnNames, as_column_names
from keyloom.operators.screening import check_not_null, screen
from keyloom.session import small_frame
from keyloom.sources.stored import StoredTable
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.sink import start_merge_stream

_STATE_SCHEMA = (
    "records array<struct<key string, alerted boolean, "
    "first long, last long, due long, n_rows long, valued long, value string>>"
)
_ALERT_SCHEMA = (
    "key string, last_at long, resumed_at long, n_rows long, last_value string"
)
_ALERT_MERGE_RULE = {
    "resumed_at": "max(resumed_at)",
    "n_rows": "max(n_rows)",
    "last_value": "max_by(last_value, n_rows)",
}
# Keys are serialized as JSON, which by default truncates timestamps to milliseconds.
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
# Entry in the table's progress metadata: the number of state groups set on the stream's first run.
_N_GROUPS = "state_groups"
_KEYS_PER_GROUP = 32
_GROUP_PER_KEY = 2**62
_MAX_HELD_ROWS = 1 << 18
# Up to this timestamp (in the year 2223), epoch microseconds times 1000 still fit in 64 bits.
_MAX_EXACT_MICROS = 8 * 10**15

_last = attrgetter("last")
_valued = attrgetter("valued")


class _Session(NamedTuple):
    """A run of one key's rows with no inactivity gap. Expires once the watermark passes ``due``.

    ``valued`` is the event time of the latest non-null value. The value is stored as a string to
    avoid losing precision.
    """

    first: int
    last: int
    due: int
    n_rows: int
    valued: int
    value: str | None

    def joined(self, other: _Session) -> _Session:
        later = max(self, other, key=_last)
        by_value = max(self, other, key=_valued)
        n_rows = self.n_rows + other.n_rows
        first = min(self.first, other.first)
        return _Session(
            first, later.last, later.due, n_rows, by_value.valued, by_value.value
        )


def stream_inactivity_alerts(
    warehouse: Warehouse,
    target: str,
    stream: DataFrame,
    *,
    by: ColumnNames,
    at: Instant,
    gap: timedelta,
    value: str,
    expected_keys: int | None = None,
    **options: Any,
) -> StreamingQuery:
    """Maintain a table of alerts for periods in which a key had no rows for longer than ``gap``.

    An alert is written as soon as a row for any key advances event time more than ``gap`` past
    ``last_at``. ``resumed_at`` is null until the key's next row arrives. ``n_rows`` counts the rows
    since the previous gap, and ``last_value`` is the latest non-null ``value`` among them. The
    ``value`` column must be numeric, temporal or a string.

    Rows may arrive in any order within a batch, but batches should advance in event time. A late
    row never retracts an alert: it either counts towards its key's current session or ends the
    inactivity period. Rows with a null key or event time are ignored. ``options`` are passed to
    `start_merge_stream`.

    If ``expected_keys`` (an estimate of the total key cardinality) is given, a few dozen keys share
    each state entry, which is much faster when batches touch most keys. It never affects the
    alerts, and only the value from the stream's first run is used.
    """
    by, gap_micros = as_column_names(by), gap // timedelta(microseconds=1)
    if gap_micros < 1:
        raise ValueError("A silence lasts some time")
    events = screen(stream, check_not_null(*by)).accepted
    events = events.select(
        F.to_json(F.struct(*by), _MICROSECOND_FORMAT_OPTIONS),
        instant_micros(stream, at),
        value,
    )
    sessions = _build_partial_sessions(
        events.toDF("key", "at", "value").dropna(subset="at"), gap_micros
    )

    def decode_alerts(alerts: DataFrame) -> DataFrame:
        key = F.from_json("key", stream.select(*by).schema, _MICROSECOND_FORMAT_OPTIONS)
        return alerts.select(
            *[key[name].alias(name) for name in by],
            from_epoch_micros("last_at").alias("last_at"),
            from_epoch_micros("resumed_at").alias("resumed_at"),
            "n_rows",
            F.col("last_value").cast(stream.schema[value].dataType),
        )

    schema = decode_alerts(small_frame(warehouse.spark, [], _ALERT_SCHEMA)).schema
    table = warehouse.create_table(target, schema, Key(by, ("last_at",))).merging_by(
        _ALERT_MERGE_RULE
    )
    table = _pin_group_count(table, expected_keys)
    group = F.pmod(F.xxhash64("key"), F.lit(table.state.progress[_N_GROUPS])).alias(
        "group"
    )
    grouped = sessions.select(group, "*").groupBy("group")
    alerts = grouped.applyInPandasWithState(
        partial(_update_group_state, gap_micros),
        _ALERT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return start_merge_stream(table, decode_alerts(alerts), **options)


def _pin_group_count(table: StoredTable, expected_keys: int | None) -> StoredTable:
    """Persist the group count once, since changing it would hash keys away from their state."""
    if _N_GROUPS in table.state.progress:
        return table
    n_groups = (
        _GROUP_PER_KEY
        if expected_keys is None
        else expected_keys // _KEYS_PER_GROUP + 1
    )
    return table.publish(progress={**table.state.progress, _N_GROUPS: max(n_groups, 1)})


def _to_clock_ticks(micros: Column) -> Column:
    """Convert epoch microseconds to watermark ticks, which Spark treats as positive milliseconds.

    Ticks have microsecond resolution from 1970 to 2223, so timeouts are exact in that range, and
    one-second resolution outside it.
    """
    clamped = F.least(F.greatest(micros, F.lit(0)), F.lit(_MAX_EXACT_MICROS))
    return (
        clamped
        + integer_divide(micros, MICROS_PER_SECOND)
        + MAX_TIMESTAMP_MICROS // MICROS_PER_SECOND
    )


def _build_partial_sessions(df: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate each task's rows by key and ``period``, and add a watermark that drops no rows."""
    at = F.col("at")
    value_at = F.when(F.isnull("value"), -MAX_TIMESTAMP_MICROS).otherwise(at)
    n_rows = F.lit(1).cast("long")
    value_str = F.col("value").cast("string")
    session_cols = _Session(
        at, at, _to_clock_ticks(at + gap), n_rows, value_at, value_str
    )
    df = df.select("key", at - F.pmod(at, F.lit(gap)), *session_cols)
    df = df.toDF("key", "period", *_Session._fields)
    merged_df = df.mapInArrow(
        partial(_merge_periods, ["key", "period"]), df.schema.toNullable()
    )
    clock_df = merged_df.select(
        F.timestamp_millis(_to_clock_ticks(F.col("last"))).alias("clock"), "*"
    )
    clock_df = clock_df.withWatermark("clock", "0 seconds")
    # Timeouts require the watermarked column. Null its values so that Spark does not drop late rows.
    null_clock = (
        F.lit(None)
        .cast("timestamp")
        .alias("clock", metadata=clock_df.schema["clock"].metadata)
    )
    return clock_df.select(null_clock, *merged_df.columns)


def _merge_periods(
    by: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    aggregations = list(
        zip(_Session._fields, ("min", "max", "max", "sum", "max", "last"))
    )

    def aggregate_batches(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = (
            pa.Table.from_batches(buffer)
            .sort_by("valued")
            .group_by(by, use_threads=False)
        )
        sessions = grouped.aggregate(aggregations).rename_columns(
            buffer[0].schema.names
        )
        return sessions.cast(buffer[0].schema).to_batches()

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > _MAX_HELD_ROWS:
            buffer = aggregate_batches(buffer)
            if 2 * sum(map(len, buffer)) > _MAX_HELD_ROWS:
                yield from buffer
                buffer = []
    if buffer:
        yield from aggregate_batches(buffer)


def _update_group_state(
    gap: int, group: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Process a group's new partial sessions or its timeout, and yield new and closed alerts."""
    records = state.get[0] if state.exists else []
    sessions = {key: _Session(*fields) for key, _, *fields in records}
    alerted_keys = {key for key, is_alerted, *_ in records if is_alerted}
    ended_sessions = []
    for key, incoming in [] if state.hasTimedOut else _merge_partial_sessions(frames):
        current = sessions.get(key)
        is_newer = current and incoming.last > current.last
        if is_newer and (key in alerted_keys or incoming.first - current.last > gap):
            ended_sessions.append((key, current, max(incoming.first, current.last)))
            alerted_keys.discard(key)
            current = None
        sessions[key] = current.joined(incoming) if current else incoming

    watermark = state.getCurrentWatermarkMs()
    deadlines = []
    for key in sessions.keys() - alerted_keys:
        if sessions[key].due < watermark:
            ended_sessions.append((key, sessions[key], None))
            alerted_keys.add(key)
        else:
            deadlines.append(sessions[key].due)
    state.update(
        ([(key, key in alerted_keys, *session) for key, session in sessions.items()],)
    )
    if deadlines:
        state.setTimeoutTimestamp(min(deadlines))
    if ended_sessions:
        alerts = [
            (key, s.last, resumed_at, s.n_rows, s.value)
            for key, s, resumed_at in ended_sessions
        ]
        yield pd.DataFrame(
            alerts, columns=["key", "last_at", *_ALERT_MERGE_RULE], dtype=object
        )


def _merge_partial_sessions(
    frames: Iterable[pd.DataFrame],
) -> list[tuple[str, _Session]]:
    """Merge all tasks' partial sessions by key and period into sorted ``(key, session)`` pairs."""
    sessions: dict[tuple[str, int], _Session] = {}
    for pdf in frames:
        rows = pdf.to_numpy(object)[:, -2 - len(_Session._fields) :]
        for key, period, *fields in rows.tolist():
            incoming = _Session(*fields)
            existing = sessions.get((key, period))
            sessions[key, period] = incoming.joined(existing) if existing else incoming
    return [(key, sessions[key, period]) for key, period in sorted(sessions)]
