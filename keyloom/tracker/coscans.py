"""Jobs that cogroup tables by key: parents with children, and segments with their mirror."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.columns import is_finite, null_to_zero
from keyloom.functions.nested import sorted_entries
from keyloom.operators.coscan import coscan
from keyloom.operators.lookup import lookup
from keyloom.operators.mirrors import reconcile, repair
from keyloom.operators.slots import Summary
from keyloom.plans.colocation import colocate, colocated_joins
from keyloom.session import materialize
from keyloom.table import KeyedTable
from keyloom.tracker.tables import SEGMENT_KEY, scan, create_warehouse


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, order total in cents and highest order key."""
    customers = scan(spark, data_dir, "customer").select("c_name")
    orders = scan(spark, data_dir, "orders").where("o_custkey IS NOT NULL")
    cents = F.when(
        is_finite("o_totalprice"), F.round(F.col("o_totalprice") * 100).cast("long")
    )
    order_summary = Summary(
        orders.rekeyed("o_custkey; o_orderkey"),
        n=F.count("*"),
        cents=F.sum(cents),
        last=F.max("o_orderkey"),
    )
    joined_df = coscan(
        customers, order_summary, keys=["c_custkey", "o_custkey"]
    ).to_df()
    return joined_df.select(
        F.col("c_custkey").alias("custkey"),
        "customer.c_name",
        null_to_zero("orders.n").alias("n_orders"),
        null_to_zero("orders.cents").alias("total_cents"),
        F.col("orders.last").alias("last_orderkey"),
    )


def coscan_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the main site's segments with the mirror's on the primary key."""
    main = scan(spark, data_dir, "segments").named("main_row")
    mirror = scan(spark, data_dir, "segment_mirror").named("mirror_row")
    return coscan(
        main.select("caption", "watch_ns"), mirror.select("caption", "watch_ns")
    ).to_df()


def coscan_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel with its five latest videos, oldest first."""
    channels = scan(spark, data_dir, "channels").select("handle")
    latest_videos = (
        scan(spark, data_dir, "videos")
        .where("channel_id IS NOT NULL AND published_at IS NOT NULL")
        .rekeyed("channel_id; published_at, video_id")
        .select("video_id")
        .limit(5, last=True)
    )
    joined_df = coscan(channels, latest_videos, keys="channel_id").to_df()
    return joined_df.select(
        "channel_id",
        F.isnotnull("channels").alias("has_channel"),
        "channels.handle",
        F.col("videos.video_id").alias("newest"),
    )


def coscan_parent_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video with its mirrored segments in order, including orphaned segments."""
    videos = scan(spark, data_dir, "videos").select("title")
    children = (
        scan(spark, data_dir, "segment_mirror")
        .select("seg", "caption")
        .named("children")
    )
    joined_df = coscan(videos, children, keys=["video_id", "vid"]).to_df()
    return joined_df.select(
        "video_id",
        F.isnotnull("videos").alias("has_parent"),
        "videos.title",
        F.col("children.seg").alias("segs"),
        F.col("children.caption").alias("captions"),
    )


def coscan_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup four tables by video ID, extending the co-scan one table at a time."""
    warehouse = create_warehouse(
        spark, data_dir, "videos", "segments", "segment_mirror", "readings"
    )
    chain = (
        coscan(
            warehouse.scan("tracker.videos").select("title"),
            "segments",
            keys="video_id",
        )
        .add("segment_mirror", keys="vid")
        .add("tracker.readings", keys="video_id")
        .select("segments", "seg_no")
        .select("segment_mirror", "seg")
        .summarize("readings", n=F.count("*"), views=F.max_by("n_views", "read_at"))
    )
    return chain.to_df().select(
        "video_id",
        F.isnotnull("videos").alias("has_video"),
        "videos.title",
        F.col("segments.seg_no").alias("seg_nos"),
        F.col("segment_mirror.seg").alias("mirror_segs"),
        null_to_zero("readings.n").alias("n_readings"),
        F.col("readings.views").alias("last_views"),
    )


def coscan_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup public videos with recently edited segments; each filter affects only its own side."""
    public_videos = (
        scan(spark, data_dir, "videos")
        .where("visibility = ?", "public")
        .select("title")
    )
    recent_segments = scan(spark, data_dir, "segments").where(
        "edited_at >= ?", datetime(2024, 2, 15)
    )
    joined_df = coscan(
        public_videos, recent_segments.select("seg_no"), keys="video_id"
    ).to_df()
    return joined_df.select(
        "video_id",
        F.isnotnull("videos").alias("has_video"),
        "videos.title",
        F.col("segments.seg_no").alias("seg_nos"),
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video IDs with orphaned child rows, and videos with neither readings nor segments."""
    chart_entries = scan(spark, data_dir, "charts").where("video_id IS NOT NULL")
    children = {
        "n_readings": scan(spark, data_dir, "readings"),
        "n_segments": scan(spark, data_dir, "segments"),
        "n_chart_rows": chart_entries.rekeyed(
            "video_id; site, chart_day, topic, place"
        ),
    }
    summaries = [Summary(table, n=F.count("*")) for table in children.values()]
    joined = coscan(
        scan(spark, data_dir, "videos").select("true"), *summaries, keys="video_id"
    )
    problem = F.when(F.isnull("videos"), "no_parent")
    problem = problem.when(F.isnull("readings") & F.isnull("segments"), "no_children")
    counts = [
        null_to_zero(f"{table.name}.n").alias(name) for name, table in children.items()
    ]
    audit_df = joined.to_df().select("video_id", problem.alias("problem"), *counts)
    return audit_df.where(F.isnotnull("problem"))


def colocated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colocate videos, segments and their mirror, then build the mirror report without a shuffle."""
    warehouse = create_warehouse(spark, data_dir)
    names = ("videos", "segments", "segment_mirror")
    colocate(warehouse, [scan(spark, data_dir, name) for name in names], "placed")
    with colocated_joins(spark):
        report_df = mirror_report(*[warehouse.scan(f"placed.{name}") for name in names])
        return materialize(report_df, "mirror-report")


def mirror_report(
    videos: KeyedTable, segments: KeyedTable, mirror: KeyedTable
) -> DataFrame:
    """Return each video with its ordered segments, and those missing or stale in the mirror."""
    enriched_df = lookup(
        segments.rows, mirror.select("write_ts"), key=SEGMENT_KEY, how="left"
    )
    segment_status = KeyedTable(enriched_df, segments.key, "segments").select(
        "seg_no",
        "caption",
        "found IS NULL AS is_missing",
        "found.write_ts < write_ts AS is_stale",
    )

    def get_flagged_seg_nos(flag: str) -> Column:
        return F.filter("segments", lambda segment: segment[flag])["seg_no"]

    joined_df = coscan(
        videos.select("title").named("videos"), segment_status, keys="video_id"
    ).to_df()
    return joined_df.select(
        "video_id",
        F.isnotnull("videos").alias("has_video"),
        "videos.title",
        F.col("segments.seg_no").alias("seg_nos"),
        F.col("segments.caption").alias("captions"),
        get_flagged_seg_nos("is_missing").alias("missing_segs"),
        get_flagged_seg_nos("is_stale").alias("stale_segs"),
    )


def reconcile_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments that are missing, extra or different in the mirror."""
    return reconcile(
        scan(spark, data_dir, "segments"), scan(spark, data_dir, "segment_mirror")
    )


def repair_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reconciled segments table that both the main site and its mirror should hold."""
    segments = create_warehouse(spark, data_dir, "segments").table("tracker.segments")
    repaired = segments.replace(
        repair(segments.scan(), scan(spark, data_dir, "segment_mirror"))
    )
    return repaired.to_df().withColumn("attrs", sorted_entries("attrs"))
