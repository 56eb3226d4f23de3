"""Jobs that create, copy, load and save tables. Each reads back and returns the result."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.clock import (
    MAX_TIMESTAMP_MICROS,
    MICROS_PER_SECOND,
    from_epoch_micros,
    instant_micros,
)
from keyloom.functions.columns import quote_sql_string, integer_divide, total
from keyloom.functions.nested import sorted_entries
from keyloom.keys import Key
from keyloom.operators.series import add_partition_position
from keyloom.operators.versions import value_at
from keyloom.plans import copying, saving
from keyloom.plans.export import SHARD, export_tables
from keyloom.plans.loading import load_delimited_lines, load_json_lines
from keyloom.plans.saving import save, save_to_many
from keyloom.session import run_concurrently, scratch_folder
from keyloom.sources.layouts import (
    IN_KEY_ORDER,
    SORTED_FILES,
    Layout,
    choose_bucket_count,
)
from keyloom.tracker.tables import (
    KEYS,
    READ_TIME,
    SEGMENT_KEY,
    SEGMENT_VALUE_COLUMNS,
    read,
    scan,
    working_segments,
    create_warehouse,
)

_ROWS_PER_FILE = 100_000
_PLAY_TABLE_KEYS = {
    "by_video": Key.of("video_id; play_id"),
    "by_viewer": Key.of("viewer_id; play_id"),
    "by_site": Key.of("site; played_at, play_id"),
}


def create_and_truncate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a table's state after each step: create, load, create again, truncate and reload."""
    warehouse = create_warehouse(spark, data_dir)
    charts = read(spark, data_dir, "charts")
    create_table = partial(
        warehouse.create_table, "editorial.charts", charts.schema, KEYS["charts"]
    )
    created = create_table()
    loaded = save(created, charts)
    created_again = create_table()
    truncated = created_again.truncate()
    reloaded = save(truncated, charts.where("topic = 'all'"))
    stage_summaries = [
        table.to_df().agg(
            F.lit(stage_no).alias("stage_no"),
            F.count("*").alias("n_rows"),
            F.lit(len(table.state.schema)).alias("n_columns"),
            F.lit(",".join(table.key.columns)).alias("key_columns"),
        )
        for stage_no, table in enumerate(
            [created, loaded, created_again, truncated, reloaded], 1
        )
    ]
    return reduce(DataFrame.union, stage_summaries)


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the segments table unchanged into a second keyspace."""
    warehouse = create_warehouse(spark, data_dir, "segments")
    copy = copying.copy_table(warehouse, "tracker.segments", "archive.segments")
    return copy.to_df().withColumn("attrs", sorted_entries("attrs"))


def copy_with_new_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy videos into a table keyed by channel and publish time, and number rows per channel."""
    videos = scan(spark, data_dir, "videos")
    copy = copying.copy_table(
        create_warehouse(spark, data_dir),
        videos.select("channel_id", "published_at", "video_id", "title", "duration_s"),
        "tracker.videos_by_channel",
        key="channel_id; published_at, video_id",
        layout=IN_KEY_ORDER,
    )
    return add_partition_position(copy.scan())


def copy_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy readings into a table keyed by ``video_id``, keeping the latest reading per video."""
    warehouse = create_warehouse(spark, data_dir, "readings")
    return copying.copy_table(
        warehouse,
        "tracker.readings",
        "tracker.latest_readings",
        key="video_id",
        order="read_at",
    ).to_df()


def build_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from tags to videos, and number the rows within each tag."""
    warehouse = create_warehouse(spark, data_dir, "videos")
    index = copying.build_index(
        warehouse,
        "tracker.videos",
        "tracker.videos_by_tag",
        "tags",
        "tag",
        ["published_at"],
    )
    return add_partition_position(index.scan())


def rebucket_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings' oversized partitions by day, and summarize the new partitions."""
    by_day = copying.migrate(
        create_warehouse(spark, data_dir, "readings"),
        "tracker.readings",
        "tracker.readings_by_day",
        "video_id, read_day; read_at",
        {"read_day": F.col("read_at").cast("date")},
        layout=SORTED_FILES,
    )
    return (
        by_day.to_df()
        .groupBy(*by_day.key.partition)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("read_at").alias("first_at"),
            F.max("read_at").alias("last_at"),
            total("n_comments").alias("comments_sum"),
        )
    )


def load_named_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawler's JSON lines into readings; omitted counts keep their stored values."""
    readings = create_warehouse(spark, data_dir, "readings").table("tracker.readings")
    lines = (
        read(spark, data_dir, "crawl_lines")
        .where("fmt = 'json'")
        .select("line_id", "body")
    )
    columns = ["video_id", "read_at", "n_comments", "n_views"]
    return load_json_lines(readings, lines, columns, order="line_id").to_df()


def load_positional_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load comment counts from the crawler's CSV lines into readings."""
    readings = create_warehouse(spark, data_dir, "readings").table("tracker.readings")
    lines = (
        read(spark, data_dir, "crawl_lines")
        .where("fmt = 'csv'")
        .select("line_id", "body")
    )
    columns = ["video_id", "read_at", "n_comments"]
    return load_delimited_lines(readings, lines, columns, order="line_id").to_df()


def save_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logged inserts into segments as full rows; the highest ``write_id`` per key wins."""
    inserts = read(spark, data_dir, "segment_writes").where("op = 'insert'")
    columns = [*SEGMENT_KEY, *SEGMENT_VALUE_COLUMNS]
    saved = save(working_segments(spark, data_dir), inserts, columns, order="write_id")
    return saved.to_df().withColumn("attrs", sorted_entries("attrs")).drop("write_ts")


def save_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the mirror's captions and edit times into segments, preserving other columns."""
    columns = [*SEGMENT_KEY, "caption", "edited_at"]
    saved = save(
        working_segments(spark, data_dir),
        _read_segment_mirror(spark, data_dir),
        columns,
    )
    return saved.to_df().withColumn("attrs", sorted_entries("attrs")).drop("write_ts")


def save_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the mirror's watch times, matching columns by position because their names differ."""
    segments = working_segments(spark, data_dir)
    mirror = read(spark, data_dir, "segment_mirror").select("vid", "seg", "watch_ns")
    saved = save(segments, mirror, [*SEGMENT_KEY, "watch_ns"], positional=True)
    return saved.to_df().select(*SEGMENT_KEY, "caption", "watch_ns")


def save_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute segment watch time from plays and upsert it into a session catalog table."""

    def aggregate_watch_time(plays: DataFrame) -> DataFrame:
        valid_plays = plays.where("watch_ms >= 0").select(
            "play_id", *SEGMENT_KEY, "watch_ms"
        )
        watch_ns = F.sum("watch_ms").cast("decimal(19,0)") * 1_000_000
        return (
            valid_plays.distinct().groupBy(*SEGMENT_KEY).agg(watch_ns.alias("watch_ns"))
        )

    namespace = f"tracker_{uuid.uuid4().hex}"
    location = scratch_folder(spark, "catalog")
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION {quote_sql_string(location)}")
    table_name = f"{namespace}.segments"
    columns = [*SEGMENT_KEY, "watch_ns"]
    read(spark, data_dir, "segments").write.saveAsTable(table_name, "parquet")
    plays = read(spark, data_dir, "plays")
    saving.save_to_catalog(
        plays, table_name, KEYS["segments"], columns, to_rows=aggregate_watch_time
    )
    return spark.table(table_name).withColumn("attrs", sorted_entries("attrs"))


def save_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge out-of-order inserts by write time and return the latest values with timestamps."""
    saved = save(
        working_segments(spark, data_dir),
        read(spark, data_dir, "segment_writes").where("op = 'insert'"),
        [*SEGMENT_KEY, "caption", "watch_ns"],
        named="cols",
        timestamp="write_ts",
        written_at="written_at",
        stored_ts="write_ts",
    )
    cells = saved.versions().cells_at(READ_TIME)
    return cells.select(
        *SEGMENT_KEY,
        F.col("caption.value").alias("caption"),
        F.col("caption.write_ts").alias("caption_ts"),
        F.col("watch_ns.value").alias("watch_ns"),
        F.col("watch_ns.write_ts").alias("watch_ts"),
    )


def save_with_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a resume point per viewer and video with a 14-day TTL, and return unexpired points."""
    plays = read(spark, data_dir, "plays")
    columns = ["viewer_id", "video_id", "seg_no"]
    resume_points = create_warehouse(spark, data_dir).create_table(
        "tracker.resume_points", plays.select(*columns).schema, "viewer_id; video_id"
    )
    resume_points = save(
        resume_points, plays, columns, ttl=timedelta(days=14), written_at="played_at"
    )
    cells = resume_points.versions().cells_at(READ_TIME)
    remaining_ttl_micros = F.col("seg_no.expires_at") - instant_micros(cells, READ_TIME)
    return cells.select(
        *resume_points.key.columns,
        F.col("seg_no.value").alias("seg_no"),
        from_epoch_micros("seg_no.expires_at").alias("expires_at"),
        integer_divide(remaining_ttl_micros, MICROS_PER_SECOND).alias("ttl_left_s"),
    )


def backfill_at_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill captions from the mirror as of 1 March, and read them before and after they expire.

    Captions written since that date are not overwritten.
    """
    saved = save(
        working_segments(spark, data_dir),
        _read_segment_mirror(spark, data_dir),
        [*SEGMENT_KEY, "caption"],
        timestamp=date(2024, 3, 1),
        ttl=timedelta(days=30),
        written_at=datetime(2024, 4, 1),
        stored_ts="write_ts",
    )
    cells = saved.versions().cells_at(READ_TIME)
    return cells.select(
        *SEGMENT_KEY,
        (F.col("caption.expires_at") != MAX_TIMESTAMP_MICROS).alias("backfilled"),
        F.col("caption.value").alias("caption_before"),
        value_at(cells, "caption", datetime(2024, 5, 1)).alias("caption_after"),
    )


def save_with_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all plays keyed by segment, and report input, rejected, saved and final row counts."""
    plays = read(spark, data_dir, "plays").select(*SEGMENT_KEY, "watch_ms")
    warehouse = create_warehouse(spark, data_dir)
    saved = save(
        warehouse.create_table("tracker.watched", plays.schema, KEYS["segments"]), plays
    )
    return saved.to_df().agg(
        F.lit(saved.report.n_input).cast("long").alias("n_input"),
        F.lit(saved.report.n_rejected).cast("long").alias("n_rejected"),
        F.lit(saved.report.n_saved).cast("long").alias("n_saved"),
        F.count("*").alias("n_table_rows"),
    )


def save_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out plays to three tables, partitioned by video, viewer and site respectively."""
    warehouse = create_warehouse(spark, data_dir)
    plays = read(spark, data_dir, "plays")
    targets = []
    for name, key in _PLAY_TABLE_KEYS.items():
        schema = plays.select(
            *dict.fromkeys([*key.columns, "played_at", "watch_ms"])
        ).schema
        targets.append(
            warehouse.create_table(f"plays.{name}", schema, key, layout=SORTED_FILES)
        )
    saved_dfs = [
        table.to_df().select(
            F.lit(name).alias("target"),
            "play_id",
            F.col(table.key.partition[0]).cast("string").alias("partition_value"),
            "played_at",
            "watch_ms",
        )
        for name, table in zip(
            _PLAY_TABLE_KEYS, save_to_many(targets, plays, order="play_id")
        )
    ]
    return reduce(DataFrame.union, saved_dfs)


def save_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings in three layouts, and report how many files each video spans per layout."""
    warehouse = create_warehouse(spark, data_dir, "readings")
    layouts = (
        Layout("none", _ROWS_PER_FILE),
        Layout("partition_key", _ROWS_PER_FILE),
        Layout(
            "bucket",
            _ROWS_PER_FILE,
            choose_bucket_count(read(spark, data_dir, "readings")),
        ),
    )

    def write_and_read_back(layout: Layout) -> DataFrame:
        target = f"layouts.{layout.grouping}"
        copy = copying.copy_table(warehouse, "tracker.readings", target, layout=layout)
        saved_df = spark.read.schema(copy.state.schema).parquet(*copy.paths)
        return saved_df.select(
            F.lit(layout.grouping).alias("layout"), "*", "_metadata.file_name"
        )

    saved_dfs = run_concurrently(
        spark, [partial(write_and_read_back, layout) for layout in layouts]
    )
    return (
        reduce(DataFrame.union, saved_dfs)
        .groupBy("layout", "video_id")
        .agg(
            F.count("*").alias("n_rows"),
            total("n_comments").alias("comments_sum"),
            F.max("read_at").alias("last_at"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


def export_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export videos, readings and segments to shared shards; count rows per video and shard."""
    table_names = ("videos", "readings", "segments")
    tables = [scan(spark, data_dir, name) for name in table_names]
    export = export_tables(tables, scratch_folder(spark, "export"))
    exported_dfs = [
        table.to_df().select("video_id", SHARD, F.lit(name).alias("origin"))
        for name, table in zip(table_names, export.tables)
    ]
    count_aggs = [
        F.count_if(F.col("origin") == name).alias(f"n_{name}") for name in table_names
    ]
    by_video = reduce(DataFrame.union, exported_dfs).groupBy("video_id", SHARD)
    return by_video.agg(F.lit(export.n_shards).alias("n_shards"), *count_aggs)


def _read_segment_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    mirror = read(spark, data_dir, "segment_mirror")
    return mirror.withColumnsRenamed({"vid": "video_id", "seg": "seg_no"})
