"""Jobs that scan one table at a time: selecting, filtering, counting, sorting and reshaping."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.clock import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from keyloom.functions.columns import null_to_zero, total
from keyloom.functions.tokens import slice_number, token
from keyloom.operators.profiles import partition_sizes, row_counts
from keyloom.operators.series import add_global_position
from keyloom.session import run_concurrently, small_frame
from keyloom.sources.pushdown import PUSH_DOWN
from keyloom.tracker.tables import (
    KEYS,
    KEYSPACE,
    SCHEMAS,
    get_table_path,
    read,
    scan,
    create_warehouse,
)

_N_SLICES = 16
_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the full videos table, resolved by keyspace and table name."""
    return create_warehouse(spark, data_dir, "videos").scan("tracker.videos").to_df()


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the five main tables' columns and key roles, using the schemas in their files."""
    warehouse = create_warehouse(spark, data_dir)
    attach_tasks = [
        partial(
            warehouse.attach,
            f"{KEYSPACE}.{name}",
            get_table_path(data_dir, name),
            KEYS[name],
        )
        for name in ("channels", "videos", "readings", "segments", "charts")
    ]
    return warehouse.describe(
        *[table.name for table in run_concurrently(spark, attach_tasks)]
    )


def count_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawler readings per hour, filling missing hours with 0 so outages are visible."""
    hour = F.floor(epoch_micros("read_at") / _MICROS_PER_HOUR).alias("id")
    hours = read(spark, data_dir, "readings").select(hour)
    min_hour, max_hour = hours.agg(F.min("id"), F.max("id")).first()
    hour_range = (
        spark.range(0) if min_hour is None else spark.range(min_hour, max_hour + 1)
    )
    return hour_range.join(hours.groupBy("id").count(), "id", "left").select(
        from_epoch_micros(F.col("id") * _MICROS_PER_HOUR).alias("hour_start"),
        null_to_zero("count").alias("n_readings"),
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List videos, pruning columns to avoid reading the long descriptions."""
    return (
        scan(spark, data_dir, "videos")
        .select("title", "duration_s", "video_id")
        .to_df()
    )


def select_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive columns from each segment's text, list, map, counter and write time."""
    select_exprs = (
        "video_id",
        "seg_no",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * write_ts AS written",
        "char_length(caption) AS caption_chars",
        "array_size(marks) AS n_marks",
        "try_element_at(attrs, 'codec') AS codec",
        "CAST((watch_ns - watch_ns % 1000000000) / 1000000000 AS DECIMAL(38,0)) AS watch_s",
    )
    return scan(spark, data_dir, "segments").select(*select_exprs).to_df()


def scan_as_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart rows as tuples, with fields in the selected column order."""
    charts = scan(spark, data_dir, "charts")
    return (
        charts.select("place", "topic", "site", "chart_day", "video_id")
        .as_tuples()
        .to_df()
    )


def scan_as_dicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel as a record mapping column names to values."""
    return scan(spark, data_dir, "channels").to_records()


def scan_indexed_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip comment counts through pandas-on-Spark and add the index level names."""
    readings = scan(spark, data_dir, "readings").select(
        "n_comments", "read_at", "video_id"
    )
    psdf = readings.to_indexed()
    index_names = list(psdf.index.names)
    return psdf.to_spark(index_col=index_names).withColumn(
        "index_names", F.lit(",".join(index_names))
    )


def scan_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings, distinct videos and distinct days from a single cached scan."""
    with scan(spark, data_dir, "readings").cached() as readings:
        queries = {
            "rows": readings.to_df(),
            "videos": readings.select("video_id").to_df().distinct(),
            "days": readings.select("date(read_at)").to_df().distinct(),
        }
        counts = run_concurrently(spark, [df.count for df in queries.values()])
    records = [{"measure": measure, "n": n} for measure, n in zip(queries, counts)]
    return small_frame(spark, records, "measure string, n bigint")


def filter_with_bound_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view counts for late-March readings with 50+ comments, using bound parameters."""
    predicate = "read_at >= ? and read_at < ? and n_comments >= ?"
    readings = scan(spark, data_dir, "readings").select(
        "n_views", "video_id", "read_at"
    )
    return readings.where(
        predicate, datetime(2024, 3, 10, 2, 30), datetime(2024, 4, 1), 50
    ).to_df()


def filter_collection_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments that use codec vq2, have a height attribute and were played at speed 1.5."""
    return (
        scan(spark, data_dir, "segments")
        .where("array_contains(speeds, ?)", 1.5)
        .where("map_contains_key(attrs, ?)", "height")
        .where("try_element_at(attrs, ?) = ?", "codec", "vq2")
        .select("video_id", "seg_no", "caption", "marks")
        .to_df()
    )


def summarize_token_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings' partitions and row counts in each of 16 token slices, in one pass.

    Slice i can be read on its own with ``in_token_range(token_slice(i, 16))``.
    """
    return partition_sizes(scan(spark, data_dir, "readings")).select(
        "video_id",
        token("video_id").alias("token"),
        slice_number(token("video_id"), _N_SLICES).alias("slice_no"),
        "n_rows",
    )


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each play to a segment key and seconds watched, for use in a lookup or save."""
    return read(spark, data_dir, "plays").select(
        "play_id",
        F.struct("video_id", "seg_no").alias("lookup_key"),
        (F.col("watch_ms") / 1000).alias("watch_s"),
    )


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's bookmark count and longest increasing run length with NumPy."""
    segments = scan(spark, data_dir, "segments").select("video_id", "seg_no", "marks")
    schema = "video_id string, seg_no int, n_marks int, longest_rise int"
    return segments.map_batches(measure_marks, schema)


def measure_marks(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace ``marks`` with its length and the length of its longest strictly increasing run."""
    mark_lists = batch["marks"]
    lengths = pc.list_value_length(mark_lists).cast(pa.int32())
    row_indices = np.repeat(np.arange(len(mark_lists)), lengths.fill_null(0).to_numpy())
    # Null elements become NaN, which compares false with its neighbours and so breaks the run.
    marks = mark_lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)

    extends_run = np.zeros(len(marks), dtype=bool)
    extends_run[1:] = (marks[1:] > marks[:-1]) & (row_indices[1:] == row_indices[:-1])
    positions = np.arange(len(marks))
    run_lengths = (
        positions - np.maximum.accumulate(np.where(extends_run, 0, positions)) + 1
    )
    max_run_lengths = np.zeros(len(mark_lists), dtype=np.int64)
    np.maximum.at(
        max_run_lengths, row_indices, np.where(np.isnan(marks), 0, run_lengths)
    )

    max_run_col = pa.array(
        max_run_lengths,
        pa.int32(),
        mask=mark_lists.is_null().to_numpy(zero_copy_only=False),
    )
    result = batch.drop_columns("marks").append_column("n_marks", lengths)
    return result.append_column("longest_rise", max_run_col)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the three largest tables, plus readings with at least 50 comments."""
    tables = [
        scan(spark, data_dir, name) for name in ("readings", "segments", "charts")
    ]
    high_comment_readings = (
        tables[0].where("n_comments >= ?", 50).named("readings_busy")
    )
    return row_counts([*tables, high_comment_readings]).withColumnRenamed(
        "table_name", "scan_name"
    )


def count_pushdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in full, projected, filtered and cached scans, with and without pushdown."""
    segments = scan(spark, data_dir, "segments")
    with scan(spark, data_dir, "charts").cached() as charts:
        scans = {
            "readings": scan(spark, data_dir, "readings"),
            "captions": segments.select("caption"),
            "segments_far": segments.where("seg_no >= ?", 50),
            "charts_kept": charts,
        }
        count_plans = {
            (name, mode): scans[name].plan_count(mode)
            for name in scans
            for mode in PUSH_DOWN
        }
        counts = run_concurrently(spark, [plan.run for plan in count_plans.values()])
    records = [
        {"scan_name": name, "push_down": mode, "pushed": plan.pushed, "n_rows": n_rows}
        for ((name, mode), plan), n_rows in zip(count_plans.items(), counts)
    ]
    schema = "scan_name string, push_down string, pushed boolean, n_rows bigint"
    return small_frame(spark, records, schema)


def sum_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sums of segment watch time (which exceeds 64 bits) and bookmark values."""
    marks_sum = F.aggregate(
        "marks", F.lit(0).cast("long"), lambda acc, mark: acc + null_to_zero(mark)
    )
    return read(spark, data_dir, "segments").agg(
        total("watch_ns").alias("total_watch_ns"),
        F.count("watch_ns").alias("n_values"),
        total(marks_sum).alias("total_marks"),
    )


def scan_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 top-three chart entries in key order; the result is deterministic."""
    top_entries = scan(spark, data_dir, "charts").where("place <= ?", 3).limit(100)
    return top_entries.select("site", "chart_day", "topic", "place", "video_id").to_df()


def take_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three arbitrary readings, scanning only the start of one file."""
    rows = scan(spark, data_dir, "readings").take(3)
    records = [{"pos": pos, **row.asDict()} for pos, row in enumerate(rows)]
    return small_frame(spark, records, f"pos int, {SCHEMAS['readings']}")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all readings globally by view count, descending with nulls last."""
    readings = read(spark, data_dir, "readings").select(
        "video_id", "read_at", "n_views"
    )
    ranked = add_global_position(
        readings, [F.desc_nulls_last("n_views"), "video_id", "read_at"]
    )
    return ranked.select("pos", *readings.columns)
