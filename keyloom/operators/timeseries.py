"""Resampling and sessionization for tables that are clustered by time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from keyloom.functions.columns import last_non_null
from keyloom.keys import ColumnNames
from keyloom.operators.intervals import Events
from keyloom.operators.series import Series
from keyloom.table import KeyedTable


def daily_closing_values(table: KeyedTable, value_col: str) -> DataFrame:
    """Resample each span to one row per day, forward-filling gaps between its first and last dates.

    The last key column is the timestamp. In the result, ``day`` is the date, ``n_rows`` is its row
    count, ``closing`` is the latest non-null ``value_col`` on or before it, and ``gain`` is the
    day-over-day change.
    """
    by = table.key.span_prefix()
    time_col = table.key.columns[-1]
    closing = F.col("closing")
    widened = (
        closing.cast("long")
        if isinstance(table.column_type(value_col), IntegralType)
        else closing
    )
    # The window has one row per date, so the date range bounds its size even for a hot key.
    day_window = Window.partitionBy(*by).orderBy("day")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    days_covered = F.coalesce(
        F.datediff(F.lead("day").over(day_window), "day"), F.lit(1)
    )
    is_observed = F.col("_offset") == 0
    return (
        table.rows.groupBy(*by, F.col(time_col).cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            last_non_null(value_col, time_col).alias("closing"),
        )
        .withColumns(
            {
                "closing": F.last(closing, True).over(running_window),
                "_days": days_covered,
            }
        )
        .withColumn("gain", widened - F.lag(widened).over(day_window))
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
        .select(
            *by,
            F.date_add("day", "_offset").alias("day"),
            F.when(is_observed, F.col("n_rows")).otherwise(0).alias("n_rows"),
            closing,
            F.when(is_observed, F.col("gain"))
            .when(closing.isNotNull(), 0)
            .alias("gain"),
        )
    )


def sessionize(
    events: DataFrame, by: ColumnNames, time_col: str, id_col: str, gap: timedelta
) -> DataFrame:
    """Deduplicate events and add ``session_no``, numbered from 1 for each key.

    A new session starts after inactivity longer than ``gap``. Rows with the same ``id_col`` must be
    exact duplicates, and ``time_col`` must not be null.
    """
    series = Series.of(events.distinct(), by, [time_col, id_col], like=events)
    is_start = ~(F.col(time_col) - F.col("_before") <= F.lit(gap)).eqNullSafe(True)
    sessions = series.shifted(time_col, {"_before": -1}).running_sum(
        "session_no", is_start.cast("long")
    )
    return sessions.to_df().drop("_before")


def moves(
    events: Events, by: ColumnNames, item_col: str, gap: timedelta, into: str = "next"
) -> DataFrame:
    """Return events whose next event for the same key is within ``gap`` and has a different item.

    The next event's ``item_col`` is added as column ``into``. Rows with the same id must be exact
    duplicates and are deduplicated. Timestamps must not be null.
    """
    df = events.rows
    time_col = events.at
    next_event = F.col("_next")
    series = Series.of(df.distinct(), by, [time_col, events.id], like=df)
    pairs_df = series.shifted(F.struct(time_col, item_col), {"_next": 1}).to_df()
    is_transition = (next_event[item_col] != F.col(item_col)) & (
        next_event[time_col] - F.col(time_col) <= F.lit(gap)
    )
    return pairs_df.where(is_transition).select(
        *df.columns, next_event[item_col].alias(into)
    )
