"""Jobs over ordered rows per key: charts by day, readings by video and plays by viewer."""

from __future__ import annotations

import json
import logging
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.columns import total
from keyloom.operators import spans
from keyloom.operators.aggregates import aggregate_spans
from keyloom.operators.anomalies import flag_anomalies
from keyloom.operators.calculations import Interpolation, Smoothing
from keyloom.operators.folds import fold_spans
from keyloom.operators.lookup import lookup
from keyloom.operators.measures import Coverage, Spread
from keyloom.operators.shapes import SHARES, cluster_shapes
from keyloom.operators.slots import top_per_group
from keyloom.operators.timeseries import daily_closing_values, sessionize
from keyloom.operators.trends import fit_trends, forecast_last
from keyloom.plans.copying import copy_table
from keyloom.plans.derived import refresh_summary
from keyloom.session import scratch_folder
from keyloom.sources.files import Folder
from keyloom.table import KeyedTable
from keyloom.tracker.tables import read, scan, create_warehouse

log = logging.getLogger(__name__)

_SESSION_GAP = timedelta(minutes=30)


def group_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect chart positions and video IDs into ordered arrays per site, day and topic."""
    charts = scan(spark, data_dir, "charts").select("place", "video_id")
    array_cols = F.col("rows.place").alias("places"), F.col("rows.video_id").alias(
        "video_ids"
    )
    return spans.spans(charts).select("site", "chart_day", "topic", *array_cols)


def span_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group chart entries by site and day, ordered by topic and position."""
    charts = scan(spark, data_dir, "charts").select("topic", "place", "video_id")
    daily_entries = spans.spans(charts, ["site", "chart_day"], into="entries")
    n_rows = F.size("entries").cast("long").alias("n_rows")
    return daily_entries.select("site", "chart_day", n_rows, "entries")


def span_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each video's view history into 500-reading pages so long histories can be served."""
    readings = scan(spark, data_dir, "readings").select("read_at", "n_views")
    return spans.span_pages(readings, page_rows=500).select(
        "video_id",
        "page_no",
        F.get("rows.read_at", 0).alias("first_at"),
        F.col("rows.n_views").alias("views"),
    )


def summarize_video_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count, non-null counts, and first and last values for each video."""
    readings = create_warehouse(spark, data_dir, "readings").scan("tracker.readings")
    return spans.describe_spans(readings).select(
        "video_id",
        "n_rows",
        F.col("n_comments_filled").alias("comments_filled"),
        F.col("n_views_filled").alias("views_filled"),
        "rating_filled",
        F.col("first_read_at").alias("first_at"),
        F.col("last_read_at").alias("last_at"),
        F.col("first_n_comments").alias("first_comments"),
        F.col("last_n_comments").alias("last_comments"),
    )


def span_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view deltas and exponentially smoothed views over each video's full series."""
    views = (
        scan(spark, data_dir, "readings").where("n_views IS NOT NULL").select("n_views")
    )
    return fold_spans(views, Smoothing("n_views", weight=0.3))


def span_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each reading's missing values from neighbouring readings of the same video."""
    output_names = {
        "n_comments": "comments_est",
        "n_views": "views_est",
        "rating": "rating_est",
    }
    return fold_spans(scan(spark, data_dir, "readings"), Interpolation(output_names))


def span_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly crawl coverage and view count statistics for each video."""
    views = scan(spark, data_dir, "readings").select("n_views")
    stats = aggregate_spans(views, Coverage(timedelta(hours=1)), Spread("n_views"))
    renames = {"n_periods": "n_hours", "mean": "mean_views", "stddev": "stddev_views"}
    return stats.withColumnsRenamed(renames)


def refresh_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each video's readings before 29 April, then refresh videos with newer readings."""

    def summarize(readings: KeyedTable, refreshed: bool) -> DataFrame:
        medians = spans.span_medians(readings, "n_comments")
        stats = spans.describe_spans(readings).join(medians, "video_id", "left")
        return stats.select(
            "video_id",
            F.lit(refreshed).alias("refreshed"),
            "n_rows",
            F.col("last_read_at").alias("last_at"),
            F.col("median").alias("median_comments"),
        )

    readings = scan(spark, data_dir, "readings")
    cutoff = datetime(2024, 4, 29)
    initial = KeyedTable(
        summarize(readings.where("read_at < ?", cutoff), False), "video_id"
    )
    summary = copy_table(
        create_warehouse(spark, data_dir), initial, "tracker.video_summaries"
    )
    return refresh_summary(
        readings, summary, cutoff, partial(summarize, refreshed=True)
    ).to_df()


def downsample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each video's comment count as a gap-filled daily series."""
    daily = daily_closing_values(scan(spark, data_dir, "readings"), "n_comments")
    daily = daily.toDF("video_id", "read_day", "n_readings", "closing_comments", "gain")
    series = KeyedTable(daily, "video_id; read_day")
    return copy_table(
        create_warehouse(spark, data_dir), series, "tracker.daily_comments"
    ).to_df()


def rank_channels_by_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels per country by comment growth across their videos."""
    readings = scan(spark, data_dir, "readings").where("n_comments IS NOT NULL")
    gain = F.col("last_n_comments").cast("long") - F.col("first_n_comments")
    gains = spans.describe_spans(readings).select("video_id", gain.alias("gain"))
    per_channel = (
        lookup(gains, scan(spark, data_dir, "videos").select("channel_id"))
        .groupBy("found.channel_id")
        .agg(F.count("*").alias("n_videos"), F.sum("gain").alias("gain"))
    )
    channels = lookup(
        per_channel, scan(spark, data_dir, "channels").select("country", "handle")
    )
    channels = channels.select(*per_channel.columns, "found.*")
    top_channels = top_per_group(
        channels, ["country"], [F.desc("gain"), "channel_id"], 10
    )
    return top_channels.select(
        "country", "rank_no", "channel_id", "handle", "n_videos", "gain"
    )


def viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each known viewer's plays into sessions, split at gaps of over 30 minutes."""
    plays = read(spark, data_dir, "plays").dropna(subset=["viewer_id", "played_at"])
    plays = plays.select("play_id", "viewer_id", "played_at", "video_id", "watch_ms")
    return (
        sessionize(plays, "viewer_id", "played_at", "play_id", _SESSION_GAP)
        .groupBy("viewer_id", "session_no")
        .agg(
            F.min("played_at").alias("started_at"),
            F.max("played_at").alias("ended_at"),
            F.count("*").alias("n_plays"),
            F.count_distinct("video_id").alias("n_videos"),
            total("watch_ms").alias("watch_ms"),
        )
    )


def fit_comment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend, in comments per day, for each video."""
    trends = fit_trends(scan(spark, data_dir, "readings"), "n_comments")
    return trends.withColumnRenamed("mean", "mean_comments")


def forecast_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each video's held-out last view count and report model and naive baseline errors."""
    forecast = forecast_last(scan(spark, data_dir, "readings"), "n_views")
    errors = {
        "held_out_error": forecast.error,
        "previous_value_error": forecast.baseline_error,
    }
    _save_model_report(spark, "forecast", weights=forecast.weights, **errors)
    return forecast.predictions


def cluster_growth_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos by view growth curve (late, steady or early) and report the centroids."""
    clusters = cluster_shapes(scan(spark, data_dir, "readings"), "n_views")
    _save_model_report(
        spark,
        "shapes",
        centres=[dict(zip(SHARES, centroid)) for centroid in clusters.centres],
    )
    return clusters.members


def detect_comment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous comment counts, distinguishing crawler glitches from bursts and moderation."""
    return flag_anomalies(scan(spark, data_dir, "readings"), "n_comments")


def _save_model_report(spark: SparkSession, model: str, **figures: Any) -> None:
    """Write model parameters and metrics as JSON to the shared scratch directory and log them."""
    folder = Folder(spark, scratch_folder(spark, model))
    folder.publish_text("report.json", json.dumps(figures, indent=1))
    log.info("Saved %s: %s", folder.path_to("report.json"), figures)
