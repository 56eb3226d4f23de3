"""Streaming jobs over the tracker's feeds.

Each ``follow_`` function starts or resumes a streaming query that maintains one warehouse table.
The matching ``stream_`` job runs that query over an archived feed and returns the final table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keyloom.functions.clock import epoch_micros, floor_time
from keyloom.functions.columns import is_finite, null_to_zero, nan_to_null
from keyloom.operators.intervals import Events
from keyloom.operators.lookup import lookup, narrowed_to
from keyloom.session import empty_frame
from keyloom.sources.lines import parse_positional
from keyloom.sources.stored import StoredTable
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.feeds import (
    find_period_boundaries,
    choose_partition_count,
    replay_feed,
    replay_in_order,
)
from keyloom.streaming.jobs import stream_aggregates, stream_statements, stream_upserts
from keyloom.streaming.matches import stream_recent_matches
from keyloom.streaming.silences import stream_inactivity_alerts
from keyloom.streaming.windows import START, WindowCounts
from keyloom.table import KeyedTable
from keyloom.tracker.metrics import errors, timer_field
from keyloom.tracker.tables import (
    KEYS,
    READ_TIME,
    SCHEMAS,
    SEGMENT_KEY,
    SEGMENT_LOG_FORMAT,
    SILENCE_THRESHOLD,
    get_table_path,
    read,
    create_warehouse,
)

LIVE_SEGMENTS = "live.segments"
LATEST_READINGS = "live.latest_readings"
ENRICHED_PLAYS = "live.enriched_plays"
DAILY_PLAYS = "live.daily_plays"
HOURLY_METRICS = "live.hourly_metrics"
HOURLY_WRITES = "live.hourly_writes"
SILENT_VIDEOS = "live.silent_videos"
FRESH_PLAYS = "live.fresh_plays"

_HOUR = timedelta(hours=1)
_REPLAY_BATCHES = 3
_TEN_DAY_CUTOFFS = [
    date(2024, 3, 1) + timedelta(days=days) for days in range(10, 60, 10)
]


def follow_writes(
    warehouse: Warehouse, statements: DataFrame, **options: Any
) -> StreamingQuery:
    """Apply a stream of write statements to a versioned table of captions and watch times."""
    schema = statements.select(*SEGMENT_KEY, "caption", "watch_ns").schema
    segments = warehouse.create_table(LIVE_SEGMENTS, schema, KEYS["segments"])
    return stream_statements(segments, statements, SEGMENT_LOG_FORMAT, **options)


def stream_replay_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the statement log into an empty table and return the rows visible at ``READ_TIME``."""
    # Compact once at the end so that deletes do not have to be applied on every read.
    return _replay_feed(spark, data_dir, LIVE_SEGMENTS).consolidate().to_df(READ_TIME)


def follow_lines(
    warehouse: Warehouse, lines: DataFrame, **options: Any
) -> StreamingQuery:
    """Upsert each video's latest valid reading from the crawler's stream of CSV lines."""
    empty_df = empty_frame(warehouse.spark, StructType.fromDDL(SCHEMAS["readings"]))
    fields = ["video_id", "read_at", "n_comments"]
    csv_lines = lines.where("fmt = 'csv'").select("line_id", "body")
    return stream_upserts(
        warehouse,
        LATEST_READINGS,
        "video_id",
        parse_positional(csv_lines, KeyedTable(empty_df, KEYS["readings"]), fields),
        order=["read_at", "line_id"],
        to_rows=lambda parsed: parsed.select(*fields, "line_id"),
        **options,
    )


def stream_load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the crawler feed and return the latest reading for each video."""
    return _replay_feed(spark, data_dir, LATEST_READINGS).to_df()


def follow_plays(
    warehouse: Warehouse, plays: DataFrame, **options: Any
) -> StreamingQuery:
    """Enrich a stream of plays with video and segment attributes and upsert by play ID."""

    # Join per micro-batch, where Spark knows the batch size and can split skewed keys.
    def enrich(batch: DataFrame) -> DataFrame:
        videos = warehouse.scan("tracker.videos").select("channel_id", "title")
        segments = warehouse.scan("tracker.segments").select("caption")
        with_video = lookup(batch, videos, how="left", into="video")
        # Spark cannot estimate the join's output size, so prune segments using the original batch.
        return lookup(
            with_video, narrowed_to(segments, batch), how="left", into="segment"
        ).select(
            "play_id",
            "played_at",
            F.isnotnull("video").alias("has_video"),
            "video.*",
            F.isnotnull("segment").alias("has_segment"),
            "segment.*",
        )

    return stream_upserts(
        warehouse,
        ENRICHED_PLAYS,
        "play_id",
        plays,
        order=["play_id"],
        to_rows=enrich,
        **options,
    )


def stream_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays feed and return the enriched plays."""
    return _replay_feed(spark, data_dir, ENRICHED_PLAYS, "videos", "segments").to_df()


def follow_counters(
    warehouse: Warehouse, plays: DataFrame, **options: Any
) -> StreamingQuery:
    """Deduplicate a stream of plays and aggregate play count and watch time per video and day."""
    play_day = F.col("played_at").cast("date").alias("play_day")
    return stream_aggregates(
        warehouse,
        DAILY_PLAYS,
        "video_id; play_day",
        plays.select("play_id", "played_at", "video_id", play_day, "watch_ms"),
        event_id="play_id",
        sums={
            "n_plays": F.lit(1).cast("long"),
            "watch_ms": null_to_zero("watch_ms").cast("long"),
        },
        **options,
    )


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays feed and return the daily counters."""
    return _replay_feed(spark, data_dir, DAILY_PLAYS).to_df()


def follow_metrics(
    warehouse: Warehouse, reports: DataFrame, **options: Any
) -> StreamingQuery:
    """Deduplicate a stream of worker reports and aggregate them by cluster and hour."""
    # Key columns cannot be null, so wrap the nullable cluster name in a struct.
    key_cols = {
        "cluster": F.struct("cluster_name"),
        "hour_start": floor_time("taken_at", _HOUR),
    }
    n_timed = F.when(
        (timer_field("n") > 0) & is_finite(timer_field("mean_s")), timer_field("n")
    )
    return stream_aggregates(
        warehouse,
        HOURLY_METRICS,
        "cluster; hour_start",
        reports.where("taken_at IS NOT NULL").withColumns(key_cols),
        event_id="report_id",
        sums={
            "n_reports": F.lit(1).cast("long"),
            "requests": null_to_zero(timer_field("n")),
            "errors": errors(),
            "timed_requests": n_timed,
            "timed_seconds": n_timed * timer_field("mean_s"),
        },
        maxima={"p99_max": nan_to_null(timer_field("p99_s"))},
        **options,
    )


def stream_metrics_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the worker reports and return hourly requests, errors and latency per cluster."""
    hourly = _replay_feed(spark, data_dir, HOURLY_METRICS).to_df()
    mean_latency = (F.col("timed_seconds") / F.col("timed_requests")).alias("mean_s")
    count_cols = "n_reports", "requests", "errors"
    return hourly.select(
        "cluster.cluster_name", "hour_start", *count_cols, mean_latency, "p99_max"
    )


def hourly_writes(warehouse: Warehouse) -> WindowCounts:
    """Return statement counts in hourly write-time windows, each emitted 24 hours after it ends."""
    return WindowCounts(warehouse, HOURLY_WRITES, size=_HOUR, delay=timedelta(hours=24))


def follow_write_hours(
    warehouse: Warehouse, log: DataFrame, **options: Any
) -> StreamingQuery:
    """Count statements by write time, falling back to arrival time if the write time is invalid."""
    write_ts = F.col("write_ts")
    arrival_ts = epoch_micros("written_at")
    event_time = F.when(write_ts.between(0, arrival_ts), write_ts).otherwise(arrival_ts)
    return hourly_writes(warehouse).follow(log, event_time, **options)


def stream_late_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in ten-day batches and return hourly on-time and late statement counts."""
    log = read(spark, data_dir, "segment_writes")
    batches = replay_in_order(log, "written_at", _TEN_DAY_CUTOFFS)
    warehouse = _run_with_restarts(
        spark, data_dir, follow_write_hours, log.count(), batches
    )
    return hourly_writes(warehouse).report().withColumnRenamed(START, "hour_start")


def follow_silences(
    warehouse: Warehouse, readings: DataFrame, **options: Any
) -> StreamingQuery:
    """Emit an alert when a video has no readings for over 72 hours, and record when they resume."""
    alert_config = {
        "by": "video_id",
        "at": "read_at",
        "gap": SILENCE_THRESHOLD,
        "value": "n_views",
    }
    return stream_inactivity_alerts(
        warehouse, SILENT_VIDEOS, readings, **alert_config, **options
    )


def stream_silent_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings in event-time order and return the inactivity alerts."""
    readings = read(spark, data_dir, "readings")
    n_rows, n_videos = readings.agg(
        F.count("*"), F.approx_count_distinct("video_id")
    ).first()
    start_query = partial(follow_silences, expected_keys=n_videos)
    batches = _split_into_even_batches(readings, "read_at")
    warehouse = _run_with_restarts(spark, data_dir, start_query, n_rows, batches)
    alerts = warehouse.table(SILENT_VIDEOS).to_df()
    return alerts.withColumnsRenamed(
        {"n_rows": "n_readings", "last_value": "last_views"}
    )


def follow_fresh_plays(
    warehouse: Warehouse, plays: DataFrame, statements: DataFrame, **options: Any
) -> StreamingQuery:
    """Save plays whose segment was inserted or updated within the preceding hour."""
    writes = statements.where("op IN ('insert', 'update')")
    return stream_recent_matches(
        warehouse,
        FRESH_PLAYS,
        Events(
            plays.select("play_id", *SEGMENT_KEY, "played_at"), "play_id", "played_at"
        ),
        Events(
            writes.select("write_id", *SEGMENT_KEY, "written_at"),
            "write_id",
            "written_at",
        ),
        on=SEGMENT_KEY,
        within=_HOUR,
        latest={"last_write_id": "write_id", "last_written_at": "written_at"},
        count="n_writes",
        **options,
    )


def stream_plays_after_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the play and write feeds together and return plays of recently written segments."""
    plays = read(spark, data_dir, "plays")
    log = read(spark, data_dir, "segment_writes")
    batches = _split_into_even_batches(plays, "played_at"), _split_into_even_batches(
        log, "written_at"
    )
    warehouse = _run_with_restarts(
        spark, data_dir, follow_fresh_plays, plays.count(), *batches
    )
    return warehouse.table(FRESH_PLAYS).to_df()


# Maps each live table to its source feeds and the function that starts its streaming query.
STREAM_CONSUMERS = {
    LIVE_SEGMENTS: ("segment_writes", follow_writes),
    LATEST_READINGS: ("crawl_lines", follow_lines),
    ENRICHED_PLAYS: ("plays", follow_plays),
    DAILY_PLAYS: ("plays", follow_counters),
    HOURLY_METRICS: ("worker_metrics", follow_metrics),
    HOURLY_WRITES: ("segment_writes", follow_write_hours),
    SILENT_VIDEOS: ("readings", follow_silences),
    FRESH_PLAYS: ("plays", "segment_writes", follow_fresh_plays),
}


def _split_into_even_batches(archive: DataFrame, at: str) -> Iterable[DataFrame]:
    return replay_in_order(
        archive, at, find_period_boundaries(archive, at, _REPLAY_BATCHES)
    )


def _run_with_restarts(
    spark: SparkSession,
    data_dir: str,
    follow: Callable[..., StreamingQuery],
    n_rows: int,
    *deliveries: Iterable[DataFrame],
) -> Warehouse:
    """Create a warehouse and run ``follow`` once per input batch, resuming from its checkpoint."""
    warehouse = create_warehouse(spark, data_dir)
    for streams in zip(*deliveries, strict=True):
        follow(
            warehouse, *streams, n_partitions=choose_partition_count(spark, n_rows)
        ).awaitTermination()
    return warehouse


def _replay_feed(
    spark: SparkSession, data_dir: str, live_table: str, *stored: str
) -> StoredTable:
    """Replay the full archived feed into ``live_table``, with the ``stored`` tables attached."""
    feed, start_query = STREAM_CONSUMERS[live_table]
    warehouse = create_warehouse(spark, data_dir, *stored)
    replay = replay_feed(
        spark, get_table_path(data_dir, feed), SCHEMAS[feed], _REPLAY_BATCHES
    )
    start_query(
        warehouse, replay.stream, n_partitions=replay.n_partitions
    ).awaitTermination()
    return warehouse.table(live_table)
