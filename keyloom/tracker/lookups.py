"""Jobs that enrich plays, chart entries and videos from the stored tables."""

from __future__ import annotations

import re
import string

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.columns import total
from keyloom.operators.lineage import trace_roots
from keyloom.operators.lookup import lookup, lookup_as_of, lookup_by_code, narrowed_to
from keyloom.operators.slots import Summary
from keyloom.session import materialize
from keyloom.table import KeyedTable
from keyloom.tracker.tables import SEGMENT_KEY, read, scan

_SEGMENT_LINK = re.compile(r"\A/v/([A-Za-z0-9_-]+)/([0-9]{1,9})(?:\?|\Z)")


def lookup_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join plays to their stored segments to add the segment values."""
    segments = scan(spark, data_dir, "segments").select(
        "caption", "marks", "edited_at", "watch_ns"
    )
    joined_df = lookup(read(spark, data_dir, "plays"), segments)
    return joined_df.select("play_id", *SEGMENT_KEY, "watch_ms", "found.*")


def lookup_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each video to its full channel row, which is null for a null or unknown channel."""
    videos = read(spark, data_dir, "videos").select("video_id", "channel_id")
    return lookup(videos, scan(spark, data_dir, "channels"), how="left", into="channel")


def lookup_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join chart entries to videos, adding only the video's title and duration."""
    videos = scan(spark, data_dir, "videos").select("title", "duration_s")
    joined_df = lookup(read(spark, data_dir, "charts"), videos)
    return joined_df.select("site", "chart_day", "topic", "place", "found.*")


def lookup_left_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join two segment columns onto plays, distinguishing no match from matched null values."""
    plays = read(spark, data_dir, "plays").select("play_id", *SEGMENT_KEY)
    segments = scan(spark, data_dir, "segments").select("caption", "watch_ns")
    return lookup(plays, segments, how="left")


def lookup_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with an array of all its video's segments, dropping plays with none."""
    plays = read(spark, data_dir, "plays").select("play_id", "video_id")
    segments = scan(spark, data_dir, "segments").select("seg_no", "watch_ns")
    return lookup(plays, segments, on="video_id")


def lookup_prefix_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each play to its site's overall chart for that day, with empty arrays if none."""
    joined_df = lookup(
        read(spark, data_dir, "plays"),
        scan(spark, data_dir, "charts")
        .where("topic = 'all'")
        .select("place", "video_id"),
        on=["site", "chart_day", "topic"],
        key=["site", F.col("played_at").cast("date"), F.lit("all")],
        how="left",
    )
    return joined_df.select("play_id", "found.place", "found.video_id").toDF(
        "play_id", "places", "video_ids"
    )


def lookup_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to its site's top video from the previous day, by normalised site name."""
    normalised_site = F.translate(
        F.trim("site"), string.ascii_uppercase, string.ascii_lowercase
    )
    plays = read(spark, data_dir, "plays").select(
        "play_id",
        normalised_site.alias("site_key"),
        F.date_sub(F.col("played_at").cast("date"), 1).alias("chart_day"),
    )
    charts = scan(spark, data_dir, "charts").select("video_id AS top_video", "score")
    joined_df = lookup(
        plays, charts, key=["site_key", "chart_day", F.lit("all"), F.lit(1)]
    )
    return joined_df.select(*plays.columns, "found.*")


def lookup_by_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each play to its referring segment, parsing the join key from a link in Python."""
    plays = read(spark, data_dir, "plays")
    segments = scan(spark, data_dir, "segments").select("caption")
    joined_df = lookup_by_code(plays, segments, parse_links, ["came_from"], how="left")
    return joined_df.select(
        "play_id",
        F.col("lookup_key.video_id").alias("from_video"),
        F.col("lookup_key.seg_no").alias("from_seg"),
        F.isnotnull("found").alias("hit"),
        "found.caption",
    )


def parse_links(plays: pd.DataFrame) -> pd.DataFrame:
    """Extract the segment key from links like ``/v/<video_id>/<seg_no>?...``; null for other links."""
    return (
        plays["came_from"]
        .astype("string")
        .str.extract(_SEGMENT_LINK)
        .astype({1: "Int32"})
    )


def lookup_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to the three earliest readings of its video."""
    plays = read(spark, data_dir, "plays").select("play_id", "video_id")
    readings = (
        scan(spark, data_dir, "readings").select("read_at", "n_comments").limit(3)
    )
    return lookup(plays, readings, on="video_id")


def lookup_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each removed video's latest reading, without aggregating other videos' readings."""
    removed_videos = (
        read(spark, data_dir, "videos")
        .where("visibility = 'removed'")
        .select("video_id")
    )
    readings = narrowed_to(scan(spark, data_dir, "readings"), removed_videos)
    latest = Summary(
        readings, read_at=F.max("read_at"), n_views=F.max_by("n_views", "read_at")
    )
    return lookup(removed_videos, latest, on="video_id").select("video_id", "found.*")


def lookup_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's plays, and how many match segments by full key and by video ID prefix."""
    plays = read(spark, data_dir, "plays")
    segments = scan(spark, data_dir, "segments")
    plays = lookup(plays, segments.select("seg_no"), how="left", into="row")
    plays = lookup(
        plays, Summary(segments, n=F.count("*")), on="video_id", how="left", into="rows"
    )
    return plays.groupBy("site").agg(
        F.count("*").alias("n_plays"),
        F.count("row").alias("n_row_hits"),
        F.count("rows").alias("n_prefix_hits"),
        total("rows.n").alias("n_rows_attached"),
    )


def lookup_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with its video, channel and source video, and materialize the result."""
    videos = scan(spark, data_dir, "videos")
    channels = scan(spark, data_dir, "channels")
    # The channel and source lookups depend only on the video, so run them per video, not per play.
    details_df = lookup(
        videos.rows, channels.select("handle", "country"), into="channel"
    )
    details_df = lookup(
        details_df, videos.select("title"), key="source_id", how="left", into="source"
    )
    video_details = KeyedTable(details_df, videos.key).select(
        "title",
        "channel_id",
        "channel.handle",
        "channel.country",
        "source IS NOT NULL AS has_source",
        "source.title AS source_title",
    )
    enriched_df = lookup(read(spark, data_dir, "plays"), video_details)
    return materialize(
        enriched_df.select("play_id", "video_id", "found.*"), "enriched-plays"
    )


def reading_at_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each play to its video's reading at play time, returning one row per play ID."""
    plays = read(spark, data_dir, "plays").select("play_id", "video_id", "played_at")
    readings = scan(spark, data_dir, "readings").select(
        "read_at", "n_comments", "n_views"
    )
    joined_df = lookup_as_of(plays, readings, "played_at", once_by="play_id")
    return joined_df.select("play_id", "found.*")


def source_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each video's lineage to its root video, following ``source_id`` to any depth."""
    return trace_roots(scan(spark, data_dir, "videos"), "source_id")
