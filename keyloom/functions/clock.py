"""Conversions to and from Unix epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DayTimeIntervalType,
    TimestampNTZType,
    TimestampType,
)

from keyloom.functions.columns import ColumnOrName, as_column, literal, type_of

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MAX_TIMESTAMP_MICROS = 2**63 - 1

# Either a constant or a column of per-row values. Integers are interpreted as epoch microseconds
# for an Instant and as seconds for a Duration.
Instant = int | date | datetime | ColumnOrName
Duration = int | timedelta | ColumnOrName

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def now() -> datetime:
    """Return the current UTC time. Call once on the driver so all tasks see the same value."""
    return datetime.now(timezone.utc)


def epoch_micros(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds.

    Avoids casting to ``timestamp``, which would apply the session time zone and its DST gaps.
    """
    return _interval_micros(as_column(timestamp_ntz) - literal(_EPOCH))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return literal(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * as_column(micros)


def floor_time(timestamp_ntz: ColumnOrName, interval: timedelta) -> Column:
    """Round a ``timestamp_ntz`` down to a multiple of ``interval`` since the epoch."""
    micros = epoch_micros(timestamp_ntz)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(interval // _MICROSECOND)))


def instant_micros(df: DataFrame, instant: Instant) -> Column:
    """Convert ``instant`` to epoch microseconds. Dates map to midnight; naive times are UTC."""
    if not isinstance(instant, (Column, str)):
        return F.lit(_constant_micros(instant)).cast("long")
    column = as_column(instant)
    data_type = type_of(df, instant)
    if isinstance(data_type, TimestampType):
        return F.unix_micros(column)
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return epoch_micros(column.cast("timestamp_ntz"))
    return column.cast("long")


def duration_micros(df: DataFrame, duration: Duration) -> Column:
    """Convert ``duration`` to microseconds, resolving its type against ``df``."""
    if isinstance(duration, timedelta):
        return F.lit(duration // _MICROSECOND).cast("long")
    column = F.lit(duration) if isinstance(duration, int) else as_column(duration)
    if isinstance(type_of(df, column), DayTimeIntervalType):
        return _interval_micros(column.cast(DayTimeIntervalType()))
    return column.cast("long") * MICROS_PER_SECOND


def _interval_micros(interval: Column) -> Column:
    return (interval.cast("decimal(20,6)") * MICROS_PER_SECOND).cast("long")


def _constant_micros(instant: int | date | datetime) -> int:
    if isinstance(instant, int):
        return instant
    if not isinstance(instant, datetime):
        instant = datetime.combine(instant, time())
    if instant.tzinfo is not None:
        instant = instant.astimezone(timezone.utc).replace(tzinfo=None)
    return (instant - _EPOCH) // _MICROSECOND
