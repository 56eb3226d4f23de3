"""Viewing analytics jobs: watch time between readings, view milestones and watch-next rankings."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.clock import epoch_micros
from keyloom.operators.intervals import (
    Events,
    Intervals,
    overlap_join,
    overlaps_between_rows,
)
from keyloom.operators.lookup import lookup
from keyloom.operators.slots import top_per_group
from keyloom.operators.table_functions import register_table_function, with_history
from keyloom.operators.timeseries import moves
from keyloom.plans.copying import copy_table
from keyloom.session import materialize
from keyloom.sources.stored import StoredTable
from keyloom.table import KeyedTable
from keyloom.tracker.tables import SILENCE_THRESHOLD, read, scan, create_warehouse

WATCH_NEXT_SCHEMA = (
    "video_id string, rank_no int, next_id string, n_viewers bigint, n_moves bigint"
)
MILESTONES = np.array(
    [digit * 10**power for power in range(2, 19) for digit in (1, 2, 5)]
)


def watch_between_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the play count, watch time and view delta between consecutive readings of a video."""
    readings = scan(spark, data_dir, "readings").select("read_at", "n_views")
    intervals = overlaps_between_rows(
        readings, _get_play_intervals(spark, data_dir)
    ).select(
        "video_id",
        F.col("earlier.read_at").alias("from_at"),
        F.col("later.read_at").alias("to_at"),
        F.col("n_overlaps").alias("n_plays"),
        F.col("overlap_us").alias("watch_us"),
        (F.col("later.n_views") - F.col("earlier.n_views")).alias("views_gain"),
    )
    table = KeyedTable(intervals, "video_id; from_at")
    return copy_table(
        create_warehouse(spark, data_dir), table, "tracker.watch_intervals"
    ).to_df()


def find_plays_in_crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays that overlap a gap of more than 72 hours between readings of their video."""
    readings = with_history(
        scan(spark, data_dir, "readings").select("read_at"), previous="read_at"
    )
    gaps = readings.where(
        F.col("read_at") - F.col("previous_read_at") > F.lit(SILENCE_THRESHOLD)
    )
    gap_intervals = Intervals(
        materialize(gaps, "silences"), "previous_read_at", "read_at"
    )
    return overlap_join(
        _get_play_intervals(spark, data_dir), gap_intervals, "video_id", into="silence"
    ).select(
        "play_id",
        "video_id",
        F.col("silence.previous_read_at").alias("last_at"),
        F.col("silence.read_at").alias("resumed_at"),
        F.col("overlap_us").alias("watch_us"),
    )


def view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each video first reached 100, 200, 500, ... views, using a SQL table function."""
    schema = (
        "video_id string, milestone bigint, reached_at timestamp_ntz, n_views bigint, "
        "before_at timestamp_ntz"
    )
    register_table_function(spark, "milestones_passed", milestones_passed, schema)
    views = (
        scan(spark, data_dir, "readings").where("n_views IS NOT NULL").select("n_views")
    )
    history = with_history(views, previous="read_at", highest="n_views")
    return spark.sql(
        "SELECT * FROM milestones_passed(TABLE({history}))", history=history
    )


def milestones_passed(readings: pa.RecordBatch) -> pa.RecordBatch:
    """Expand each reading into one row per milestone that it is the first to reach."""
    n_before, n_after = (
        np.searchsorted(MILESTONES, readings[name].fill_null(0), side="right")
        for name in ("highest_n_views", "n_views")
    )
    n_new = np.maximum(n_after - n_before, 0)
    row_idx = np.repeat(np.arange(len(readings)), n_new)
    milestone_idx = np.arange(len(row_idx)) + (n_after - np.cumsum(n_new))[row_idx]
    result = readings.take(row_idx).append_column(
        "milestone", pa.array(MILESTONES[milestone_idx])
    )
    return result.rename_columns(
        {"read_at": "reached_at", "previous_read_at": "before_at"}
    )


def rank_watch_next(
    plays: DataFrame,
    videos: KeyedTable,
    target: StoredTable,
    gap: timedelta = timedelta(minutes=30),
    n_best: int = 5,
) -> StoredTable:
    """Write to ``target`` the public videos that the most viewers play next after each video.

    A transition is two consecutive plays of different videos by one viewer, at most ``gap`` apart.
    Any existing ranking is overwritten in full. The table's report has the number of rows written.
    """
    plays = plays.select("play_id", "viewer_id", "played_at", "video_id").dropna()
    transitions = moves(
        Events(plays, "play_id", "played_at"), "viewer_id", "video_id", gap, "next_id"
    )
    agg_exprs = F.count_distinct("viewer_id").alias("n_viewers"), F.count("*").alias(
        "n_moves"
    )
    # Aggregate before the join so that each distinct video pair is looked up only once.
    pair_counts = materialize(
        transitions.groupBy("video_id", "next_id").agg(*agg_exprs), "moves"
    )
    public_videos = videos.where("visibility = ?", "public").select("video_id")
    candidates = lookup(pair_counts, public_videos, key="next_id").drop("found")
    order_by = [F.desc("n_viewers"), F.desc("n_moves"), "next_id"]
    return target.replace(top_per_group(candidates, ["video_id"], order_by, n_best))


def build_watch_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five public videos that viewers most often play after each video."""
    warehouse = create_warehouse(spark, data_dir, "videos")
    target = warehouse.create_table(
        "tracker.watch_next", WATCH_NEXT_SCHEMA, "video_id; rank_no"
    )
    plays = read(spark, data_dir, "plays")
    videos = warehouse.scan("tracker.videos")
    return rank_watch_next(plays, videos, target).to_df()


def _get_play_intervals(spark: SparkSession, data_dir: str) -> Intervals:
    """Return deduplicated plays as intervals spanning their watch time."""
    plays = read(spark, data_dir, "plays").select(
        "play_id", "video_id", "played_at", "watch_ms"
    )
    end_us = epoch_micros("played_at") + F.col("watch_ms").cast("long") * 1000
    return Intervals(materialize(plays.distinct(), "plays"), "played_at", end_us)
