"""Temporal joins: interval overlaps, overlap totals between consecutive rows, and recent events.

For a range condition, Spark would compare every pair of rows with the same key in a single task.
These operators scale with the number of rows, or of overlaps when those are the output, and split
hot keys by time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.clock import (
    MAX_TIMESTAMP_MICROS,
    Instant,
    duration_micros,
    instant_micros,
)
from keyloom.keys import ColumnNames, as_column_names
from keyloom.operators.joins import splittable_join
from keyloom.operators.screening import check_not_null
from keyloom.operators.series import Series
from keyloom.session import materialize
from keyloom.table import KeyedTable

# Comparing a row with this many others is cheaper than replicating and shuffling it into bins.
_HOT_KEY_ROW_THRESHOLD = 32
# A bin is 2^shift microseconds wide. On each side, the width grows by a factor of 2^3 per level.
_BITS_PER_LEVEL = 3
_MAX_SHIFT = 63
# Sentinel shift for a key whose rows all go into a single bin.
_UNBINNED_SHIFT = -1
# Sort order at equal timestamps. Each value is also the amount subtracted from the running count.
_ENTER, _PROBE, _LEAVE = -1, 0, 1


class Intervals(NamedTuple):
    """Rows representing half-open intervals from ``start`` (inclusive) to ``end`` (exclusive).

    An interval with a null bound or a non-positive length overlaps nothing. The DataFrame is
    evaluated more than once, so it must be deterministic.
    """

    rows: DataFrame
    start: Instant
    end: Instant

    def in_micros(self, by: Sequence[str]) -> DataFrame:
        """Return ``by``, ``_start``, ``_end`` and the original ``_row`` of each valid interval."""
        bounds = [instant_micros(self.rows, bound) for bound in (self.start, self.end)]
        rows = self.rows.select(*by, *bounds, F.struct("*")).toDF(
            *by, "_start", "_end", "_row"
        )
        return _drop_null_keys(rows, by).where("_start < _end")


class Events(NamedTuple):
    """Point-in-time events with a unique ``id`` column and a timestamp column ``at``."""

    rows: DataFrame
    id: str
    at: str


def overlap_join(
    left: Intervals, right: Intervals, on: ColumnNames, into: str = "found"
) -> DataFrame:
    """Join each left row to every right row with the same ``on`` key and an overlapping interval.

    Adds the right row as the struct ``into``, and the overlap in microseconds as ``overlap_us``.

    Keys with few rows on either side are joined directly, without replication. For hot keys, two
    intervals are matched in bins about as wide as the longer one, so their lengths may differ by
    any factor. To avoid duplicates, a pair is emitted only in the bin where its overlap starts.
    """
    on = as_column_names(on)
    left_df, right_df = (
        side.in_micros(on).select(*on, F.struct("_start", "_end", "_row").alias(name))
        for name, side in (("_left", left), ("_right", right))
    )
    start = F.greatest("_left._start", "_right._start")
    end = F.least("_left._end", "_right._end")
    hot_keys_df = materialize(_find_hot_keys(left_df, right_df, on), "crowded")
    if hot_keys_df.isEmpty():
        pairs = splittable_join(left_df, right_df, on)
    else:
        binned_dfs = (
            _explode_to_bins(df, hot_keys_df, on) for df in (left_df, right_df)
        )
        pairs = splittable_join(*binned_dfs, [*on, "_shift", "_bin"])
        pairs = pairs.where(F.col("_bin") == _bin_index(start))
    right_row = F.col("_right._row").alias(into)
    return pairs.where(start < end).select(
        "_left._row.*", right_row, (end - start).alias("overlap_us")
    )


def overlaps_between_rows(table: KeyedTable, intervals: Intervals) -> DataFrame:
    """Measure how much ``intervals`` overlap the gap between consecutive rows of each span.

    The table's last key column is the timestamp, and ``intervals`` must have the other key columns.
    Returns those other key columns, the two rows' selected columns as ``earlier`` and ``later``,
    ``n_overlaps`` and ``overlap_us``.

    Uses a sweep line instead of enumerating overlaps. Starts, ends and rows are sorted together,
    and running sums track the intervals started, the intervals ended and their cumulative duration
    as of each row.
    """
    by = table.key.span_prefix()
    time_col = table.key.columns[-1]
    rows = table.rows.select(
        *by, instant_micros(table.rows, time_col), F.struct(*table.selection)
    )
    rows = rows.toDF(*by, "_at", "_row").withColumn("_step", F.lit(0))
    bounds = (
        F.struct(F.col(bound).alias("_at"), F.lit(step).alias("_step"))
        for bound, step in (("_start", 1), ("_end", -1))
    )
    # Aggregate identical bounds so that a hot timestamp cannot prevent a key from being split.
    bounds_df = intervals.in_micros(by).select(*by, F.inline(F.array(*bounds)))
    counts_df = bounds_df.groupBy(*by, "_at", "_step").agg(F.count("*").alias("_n"))
    timeline, raw_timeline = (
        rows.unionByName(df, allowMissingColumns=True) for df in (counts_df, bounds_df)
    )

    ts = F.col("_at").cast("decimal(19,0)")
    step = F.col("_step")
    n_intervals = F.col("_n")
    sums = {
        "_started": F.when(step > 0, n_intervals),
        "_ended": F.when(step < 0, n_intervals),
        "_bounds": ts * (step * n_intervals).cast("decimal(18,0)"),
    }
    # At equal timestamps, ends sort first and starts last, so adjacent intervals do not overlap.
    series = Series.of(timeline, by, ["_at", "_step"], like=raw_timeline)
    series = series.running_sums(sums).where(step == 0)
    cumulative_us = ts * (F.col("_started") - F.col("_ended")) - F.col("_bounds")
    running_state = F.struct("_row", "_ended", cumulative_us.alias("covered"))
    gaps_df = (
        series.shifted(running_state, {"_before": -1})
        .to_df()
        .where("_before IS NOT NULL")
    )
    return gaps_df.select(
        *by,
        F.col("_before._row").alias("earlier"),
        F.col("_row").alias("later"),
        (F.col("_started") - F.col("_before._ended")).alias("n_overlaps"),
        (cumulative_us - F.col("_before.covered")).cast("long").alias("overlap_us"),
    )


def lookup_recent(
    probes: Events,
    events: Events,
    on: ColumnNames,
    within: timedelta,
    latest: Mapping[str, str],
    count: str = "n_recent",
) -> DataFrame:
    """Return the probes that have an event with the same ``on`` key in their lookback window.

    The window has length ``within`` and ends at the probe's timestamp, with both bounds inclusive.
    The ``count`` column holds the number of matching events. ``latest`` maps additional output
    names to columns of the latest match, with ties broken by the highest id. Null keys and null
    timestamps never match.

    Avoids a pairwise join: each event increments a running count at its timestamp and decrements
    it ``within`` later.
    """
    on = as_column_names(on)

    def to_timeline(side: Events, **extra_cols: Column) -> DataFrame:
        rows = side.rows.select(
            *on, instant_micros(side.rows, side.at), *extra_cols.values()
        )
        return _drop_null_keys(rows.toDF(*on, "_at", *extra_cols), [*on, "_at"])

    event = F.struct(
        *[F.col(column).alias(name) for name, column in latest.items()], F.lit(True)
    )
    is_enter = F.col("_turn") == _ENTER
    offset = F.when(is_enter, 0).otherwise(duration_micros(events.rows, within))
    probe_df = to_timeline(
        probes, _turn=F.lit(_PROBE), _probe_id=F.col(probes.id), _probe=F.struct("*")
    )
    timeline = (
        to_timeline(events, _event_id=F.col(events.id), _event=event)
        .withColumn("_turn", F.explode(F.lit([_ENTER, _LEAVE])))
        .withColumns(
            {"_at": F.col("_at") + offset, "_event": F.when(is_enter, F.col("_event"))}
        )
        .unionByName(probe_df, True)
    )
    series = Series.of(timeline, on, ["_at", "_turn", "_event_id", "_probe_id"])
    filled_df = (
        series.filled_forward("_latest", "_event")
        .running_sum(count, -F.col("_turn"))
        .to_df()
    )
    matched_df = filled_df.where((F.col("_turn") == _PROBE) & (F.col(count) > 0))
    latest_cols = [F.col("_latest")[name].alias(name) for name in latest]
    return matched_df.select("_probe.*", count, *latest_cols)


def _find_hot_keys(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return keys with many rows on both sides and, for each side, the other side's bin shifts."""

    def shift_mask(side: str) -> Column:
        # Aggregate into a bitmask, because collecting sets would make Spark sort all the rows.
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bin_shift(side))
        return F.bit_or(F.when(F.isnotnull(side), bit)).alias(side)

    def decode_mask(side: str) -> Column:
        return F.filter(
            F.sequence(F.lit(0), F.lit(_MAX_SHIFT)), lambda n: F.bit_get(side, n) == 1
        )

    grouped = left_df.unionByName(right_df, allowMissingColumns=True).groupBy(*on)
    min_count = F.least(F.count("_left"), F.count("_right")).alias("_fewest")
    hot_keys_df = grouped.agg(
        min_count, shift_mask("_left"), shift_mask("_right")
    ).where(F.col("_fewest") > _HOT_KEY_ROW_THRESHOLD)
    other_shifts = F.struct(
        decode_mask("_right").alias("_left"), decode_mask("_left").alias("_right")
    )
    return hot_keys_df.select(*on, other_shifts.alias("_met"))


def _explode_to_bins(
    df: DataFrame, hot_keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Replicate each interval to every ``_shift`` and ``_bin`` where the other side may match."""
    side = df.columns[-1]
    pair_shifts = F.transform(
        F.col("_met")[side], lambda shift: F.greatest(shift, _bin_shift(side))
    )
    shifts = F.coalesce(F.array_distinct(pair_shifts), F.array(F.lit(_UNBINNED_SHIFT)))
    bins = F.sequence(
        _bin_index(F.col(side)["_start"]), _bin_index(F.col(side)["_end"] - 1)
    )
    # A generator drops its input column by position, so put it before columns that pruning splits.
    df = splittable_join(df, hot_keys_df, on, "left").select(
        shifts.alias("_shift"), *on, side
    )
    return df.withColumn("_shift", F.explode("_shift")).withColumn(
        "_bin", F.explode(bins)
    )


def _bin_shift(side: str) -> Column:
    """Return this side's smallest shift whose bins are at least as wide as the interval.

    The two sides never use the same shift, so no bin holds intervals much shorter than its width
    from both sides.
    """
    interval = F.col(side)
    offset = int(side == "_right")
    length = F.coalesce(
        F.try_subtract(interval["_end"], interval["_start"]),
        F.lit(MAX_TIMESTAMP_MICROS),
    )
    level = F.ceil((F.log2(length) + offset) / _BITS_PER_LEVEL).cast("int")
    return F.least(level * _BITS_PER_LEVEL, F.lit(_MAX_SHIFT)) - offset


def _bin_index(ts: Column) -> Column:
    shift = F.col("_shift")
    return F.when(shift == _UNBINNED_SHIFT, 0).otherwise(
        F.call_function("shiftright", ts, shift)
    )


def _drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(check_not_null(*columns).isNull())
