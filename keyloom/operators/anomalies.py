"""Detect and classify anomalies in time series of cumulative counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.clock import instant_micros
from keyloom.operators.series import Series
from keyloom.table import KeyedTable

GLITCHES = ("dropout", "spike")

# Temporary columns with the count and time of a point and its lag/lead neighbours, by row offset.
_OFFSET_COLUMNS = {
    -3: "_back_3",
    -2: "_back_2",
    -1: "_back_1",
    0: "_here",
    1: "_ahead_1",
    2: "_ahead_2",
}

# All distances are measured on the ln(1 + count) scale.
_LOG_2 = math.log(2)
_USUAL_STEPS = 4
_COUNTING_DEVIATIONS = 1.5
_BURST_RATE_RATIO = 3


def flag_anomalies(table: KeyedTable, value: str) -> DataFrame:
    """Return each span's anomalies, with ``expected``, ``score``, ``verdict`` and ``is_glitch``.

    The last key column is the timestamp. A span's baseline growth is its mean step on a log scale,
    clipped so that glitches do not inflate it. A point is an outlier if it deviates by more than
    both a factor of two and a few baseline steps, with extra tolerance for small counts. ``score``
    is the deviation relative to that threshold. The verdicts are:

    * ``dropout`` or ``spike`` (glitches): the count is an outlier relative to the points on both
      sides, or dropped to zero and immediately recovered, with no lasting effect on the series;
    * ``burst``: the count jumped far faster than its previous growth rate and stayed high;
    * ``moderation``: the count decreased, either within tolerance or permanently;
    * ``unconfirmed``: the count jumped at the last point, so classifying it needs another point.
    """
    rows = table.where(F.col(value) >= 0).rows
    time = instant_micros(rows, table.key.columns[-1])
    point = F.struct(F.col(value).alias("count"), time.alias("time")).alias(
        _OFFSET_COLUMNS[0]
    )
    series = Series.of_spans(
        KeyedTable(rows.select(*table.key.columns, point), table.key)
    )
    series = series.shifted(
        _OFFSET_COLUMNS[0],
        {name: offset for offset, name in _OFFSET_COLUMNS.items() if offset},
    )
    step = _log_distance(_count_at(0), _count_at(-1))
    clipped_step = F.when(step > _LOG_2, _LOG_2).otherwise(step)
    rows = (
        series.mean("_usual_step", clipped_step)
        .to_df()
        .withColumn("_in_line", _in_line())
    )
    # Most points are monotonic with a small increase. Prefiltering is much cheaper than scoring.
    is_normal = (_count_at(0) == F.col("_in_line")) & (
        _count_at(0) - _count_at(-1)
    ).between(0, _count_at(-1))
    return (
        rows.where(~is_normal.eqNullSafe(True))
        .withColumns(_build_verdict_columns())
        .where(F.isnotnull("verdict"))
        .select(
            *table.key.columns,
            _count_at(0).alias(value),
            "expected",
            _anomaly_score(_count_at(0), F.col("expected")).alias("score"),
            "verdict",
            F.col("verdict").isin(*GLITCHES).alias("is_glitch"),
        )
    )


def _build_verdict_columns() -> dict[str, Column]:
    count = _count_at(0)
    prev_count = _count_at(-1)
    next_count = _count_at(1)
    median = F.col("_in_line")
    is_transient_zero = (count == 0) & (prev_count > 1) & (next_count >= prev_count)
    is_glitch = is_transient_zero | (_anomaly_score(count, median) > 1)
    # Two consecutive dropouts can be detected, so a jump must exceed the previous three points.
    recent_max = F.greatest(prev_count, _count_at(-2), _count_at(-3))
    is_accelerating = _growth_rate(0) > _BURST_RATE_RATIO * _growth_rate(-1)
    is_jump = (
        (count > recent_max) & (_anomaly_score(count, recent_max) > 1) & is_accelerating
    )
    is_decrease = (count < prev_count) & (
        _anomaly_score(prev_count, _count_at(-2)) <= 1
    )
    return {
        "expected": F.when(is_glitch, median)
        .when(is_jump, recent_max)
        .otherwise(prev_count),
        "verdict": (
            F.when(is_glitch, F.when(count > median, "spike").otherwise("dropout"))
            .when(
                is_jump, F.when(next_count.isNull(), "unconfirmed").otherwise("burst")
            )
            .when(is_decrease, "moderation")
        ),
    }


def _count_at(offset: int) -> Column:
    return F.col(_OFFSET_COLUMNS[offset])["count"]


def _growth_rate(offset: int) -> Column:
    """Return a point's growth rate since the previous point, with the increase floored at one."""
    time, prev_time = (F.col(_OFFSET_COLUMNS[i])["time"] for i in (offset, offset - 1))
    return F.greatest(_count_at(offset) - _count_at(offset - 1), F.lit(1)) / (
        time - prev_time
    )


def _in_line() -> Column:
    """Return the centred five-point rolling median, which equals the point in a rising series.

    The first point can only be flagged as too high for the following points, and the last as too
    low for the preceding ones. Any other deviation could be real growth.
    """
    count = _count_at(0)
    lags = [_count_at(-1), _count_at(-2)]
    leads = [_count_at(1), _count_at(2)]
    lows = [F.least(*lags), F.least(*leads)]
    highs = [F.greatest(*lags), F.greatest(*leads)]
    middle_two = F.greatest(*lows), F.least(*highs)
    return (
        F.when(lags[0].isNull(), F.least(count, highs[1]))
        .when(leads[0].isNull(), F.greatest(count, lows[0]))
        .otherwise(
            F.least(F.greatest(count, F.least(*middle_two)), F.greatest(*middle_two))
        )
    )


def _log_distance(count: Column, other: Column) -> Column:
    return F.abs(F.log1p(count) - F.log1p(other))


def _anomaly_score(count: Column, expected: Column) -> Column:
    """Return the deviation of ``count`` from ``expected``, scaled so the outlier threshold is 1."""
    base_threshold = F.greatest(_USUAL_STEPS * F.col("_usual_step"), F.lit(_LOG_2))
    counting_noise = _COUNTING_DEVIATIONS / F.sqrt(1.0 + F.greatest(count, expected))
    return _log_distance(count, expected) / (base_threshold + counting_noise)
