"""Jobs that apply mutation feeds to stored tables. Each reads back and returns the result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.columns import literal, null_to_zero
from keyloom.functions.nested import as_set, null_to_empty, sorted_entries
from keyloom.operators import deletes, upserts
from keyloom.operators.deletes import Deletes
from keyloom.operators.deltas import (
    Change,
    CounterAdd,
    ListAppend,
    MapPut,
    SetChange,
    accumulate,
)
from keyloom.operators.screening import check_not_null, screen
from keyloom.operators.timed import TimedBatch
from keyloom.operators.upserts import Writes
from keyloom.plans import cascade
from keyloom.plans.claiming import claim_keys
from keyloom.plans.copying import copy_table
from keyloom.plans.derived import update_index
from keyloom.plans.replay import replay
from keyloom.plans.saving import mutate, mutate_at, save
from keyloom.table import KeyedTable
from keyloom.tracker.tables import (
    READ_TIME,
    SEGMENT_KEY,
    SEGMENT_LOG_FORMAT,
    SEGMENT_VALUE_COLUMNS,
    read,
    scan,
    working_segments,
    create_warehouse,
)

_SCALARS = ("caption", "edited_at", "watch_ns")
_COLLECTIONS = ("marks", "speeds", "attrs")
_SET_OPS = ("set_add", "set_remove")
_COLLECTION_OPS = ("append", *_SET_OPS, "put")


def mutate_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged updates to the segments' scalar columns in ``write_id`` order."""

    def apply_updates(segments: KeyedTable, updates: DataFrame) -> DataFrame:
        return upserts.update(segments, _to_ordered_writes(updates, _SCALARS))

    updates = _read_feed(spark, data_dir, "segment_writes", "update")
    updated = mutate(working_segments(spark, data_dir), updates, apply_updates)
    return updated.to_df().select(*SEGMENT_KEY, *_SCALARS)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged inserts only if the segment does not exist, and count outcomes per key."""

    def apply_inserts(segments: KeyedTable, inserts: DataFrame) -> DataFrame:
        return upserts.insert_if_absent(segments, _to_ordered_writes(inserts))

    original = working_segments(spark, data_dir)
    inserts = _read_feed(spark, data_dir, "segment_writes", "insert")
    counts = upserts.outcomes(
        original.scan().select("true"), _to_ordered_writes(inserts), F.isnull("stored")
    )
    return _with_counts(
        mutate(original, inserts, apply_inserts).to_df(),
        ["caption", "watch_ns"],
        counts,
    )


def update_if_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged updates only if the stored caption equals ``if_caption``, and count outcomes."""

    def compare_and_set(segments: KeyedTable, updates: DataFrame) -> DataFrame:
        return upserts.update_if(
            segments.select("caption"),
            _to_ordered_writes(updates),
            _caption_matches_expected(),
        )

    original = working_segments(spark, data_dir)
    updates = _read_feed(spark, data_dir, "segment_writes", "update").where(
        "if_caption IS NOT NULL"
    )
    counts = upserts.outcomes(
        original.scan().select("caption"),
        _to_ordered_writes(updates),
        _caption_matches_expected(),
    )
    updated = mutate(original, updates, compare_and_set)
    return _with_counts(updated.to_df(), ["caption", "watch_ns"], counts)


def mutate_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each segment's watch time to its highest logged update, never decreasing it."""

    def update_if_greater(segments: KeyedTable, updates: DataFrame) -> DataFrame:
        writes = Writes(updates, ["watch_ns"], named="cols")
        is_greater = F.col("watch_ns") > F.col("stored.watch_ns")
        return upserts.update_if(segments.select("watch_ns"), writes, is_greater)

    updates = _read_feed(spark, data_dir, "segment_writes", "update")
    updated = mutate(working_segments(spark, data_dir), updates, update_if_greater)
    return updated.to_df().select(*SEGMENT_KEY, "watch_ns")


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged row, range and partition deletes, preserving rows written after the delete."""

    def apply_deletes(segments: KeyedTable, statements: DataFrame) -> DataFrame:
        delete_specs = SEGMENT_LOG_FORMAT.deletes(statements, segments.key)
        return deletes.delete_rows(segments, *delete_specs, write_ts="write_ts")

    segments = working_segments(spark, data_dir)
    delete_log = _read_feed(
        spark, data_dir, "segment_writes", *SEGMENT_LOG_FORMAT.delete_ops
    )
    remaining = mutate(
        segments, SEGMENT_LOG_FORMAT.screen(delete_log, segments.key), apply_deletes
    )
    return remaining.to_df().select(*SEGMENT_KEY, "caption", "watch_ns", "write_ts")


def delete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged cell deletes, skipping rows written after the delete."""

    def apply_cell_deletes(segments: KeyedTable, statements: DataFrame) -> DataFrame:
        delete_ts = SEGMENT_LOG_FORMAT.time_of(statements)
        return deletes.delete_cells(
            segments, statements, named="cols", at=delete_ts, write_ts="write_ts"
        )

    segments = working_segments(spark, data_dir)
    updated = mutate(
        segments,
        _read_feed(spark, data_dir, "segment_writes", "delete_cells"),
        apply_cell_deletes,
    )
    return updated.to_df().withColumn("attrs", sorted_entries("attrs")).drop("write_ts")


def mutate_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce retention by deleting unlisted videos' readings from publication up to 1 April."""

    def delete_ranges(readings: KeyedTable, videos: DataFrame) -> DataFrame:
        time_range = "published_at", literal(datetime(2024, 4, 1))
        return deletes.delete_rows(
            readings, Deletes(videos, on="video_id", between=time_range)
        )

    videos = read(spark, data_dir, "videos").where("visibility = 'unlisted'")
    statements = screen(
        videos.select("video_id", "published_at"), check_not_null("published_at")
    )
    readings = create_warehouse(spark, data_dir, "readings").table("tracker.readings")
    return mutate(readings, statements, delete_ranges).to_df()


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete removed videos, their derived videos and dependent rows; return the audit table."""
    return cascade.cascade_delete(
        create_warehouse(spark, data_dir, "videos", "readings", "segments"),
        "tracker.videos",
        ["tracker.readings", "tracker.segments"],
        condition=F.col("visibility") == "removed",
        derived_from="source_id",
        audit="tracker.deleted_videos",
    ).to_df()


def counter_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment the segments' watch time by the feed's amounts, applying each delta once."""
    updated = _apply_deltas(spark, data_dir, ["add"], CounterAdd("watch_ns", "amount"))
    deltas = _read_feed(spark, data_dir, "segment_deltas", "add").where(
        "amount IS NOT NULL"
    )
    counts = deltas.groupBy(*SEGMENT_KEY).agg(
        F.count_distinct("delta_id").alias("n_applied")
    )
    return _with_counts(updated, ["watch_ns"], counts)


def list_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's bookmarks to the segments' lists in ``delta_id`` order."""
    updated = _apply_deltas(spark, data_dir, ["append"], ListAppend("marks", "marks"))
    return updated.select(*SEGMENT_KEY, "marks")


def set_add_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and remove playback speeds in ``delta_id`` order, and return each segment's set."""
    change = SetChange("speeds", "speed", is_added=F.col("op") == "set_add")
    return _collections_to_arrays(
        _apply_deltas(spark, data_dir, _SET_OPS, change)
    ).select(*SEGMENT_KEY, "speeds")


def map_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put and remove attributes in ``delta_id`` order, and return each segment's map entries."""
    updated = _apply_deltas(
        spark, data_dir, ["put"], MapPut("attrs", "attr_key", "attr_value")
    )
    return _collections_to_arrays(updated).select(*SEGMENT_KEY, "attrs")


def mutate_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all counter, list, set and map deltas in a single rewrite of the segments table."""
    changes = *_collection_changes(), CounterAdd("watch_ns", _operand("amount", "add"))
    updated = _apply_deltas(spark, data_dir, ["add", *_COLLECTION_OPS], *changes)
    updated = updated.withColumn("attrs", sorted_entries("attrs"))
    return updated.select(*SEGMENT_KEY, *_COLLECTIONS, "watch_ns")


def replay_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the write log on the segments' scalar columns and return them as of ``READ_TIME``."""
    statements = read(spark, data_dir, "segment_writes").drop(*_COLLECTIONS)
    replayed = replay(
        working_segments(spark, data_dir), statements, SEGMENT_LOG_FORMAT, "write_ts"
    )
    return replayed.versions().only(*_SCALARS).visible_at(READ_TIME).rows


def mutate_after_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save segments with a 60-day TTL, edit them on 15 April, and read them as of 30 April.

    The edits are conditional caption updates and collection element changes. They never expire.
    """
    segments = scan(spark, data_dir, "segments")
    edited_at = datetime(2024, 4, 15)
    empty_table = create_warehouse(spark, data_dir).create_table(
        "tracker.segments", segments.rows.schema, segments.key, sets=segments.sets
    )
    saved = save(
        empty_table, segments.rows, ttl=timedelta(days=60), written_at="write_ts"
    )
    updates = _read_feed(spark, data_dir, "segment_writes", "update")
    updates = updates.where(F.array_contains("cols", "caption")).drop(*_COLLECTIONS)
    deltas = _read_feed(spark, data_dir, "segment_deltas", *_COLLECTION_OPS)

    def apply_edits(batch: TimedBatch, statements: DataFrame) -> TimedBatch:
        caption_writes = _to_ordered_writes(
            statements.where("op = 'update'"), ["caption"]
        )
        batch = batch.update_if(
            caption_writes, _caption_matches_expected(), reading=["caption"]
        )
        return batch.accumulate(statements, *_collection_changes(), sequence="delta_id")

    updated = mutate_at(
        saved, updates.unionByName(deltas, True), apply_edits, edited_at, once="edits"
    )
    return _collections_to_arrays(updated.to_df(READ_TIME)).drop("write_ts")


def sync_attr_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply attribute puts, sync the index, and label each index row kept, added or deleted."""

    def explode_attrs(segments: DataFrame) -> DataFrame:
        entry = F.explode("attrs").alias("attr_key", "attr_value")
        return segments.select(entry, *SEGMENT_KEY).where("attr_value IS NOT NULL")

    def apply_puts(segments: KeyedTable, puts: DataFrame) -> DataFrame:
        change = MapPut("attrs", "attr_key", "attr_value")
        return accumulate(segments, puts, change, sequence="delta_id")

    segments = working_segments(spark, data_dir)
    entries = KeyedTable(
        explode_attrs(segments.to_df()), "attr_key, attr_value; video_id, seg_no"
    )
    index = copy_table(segments.warehouse, entries, "tracker.segments_by_attr")
    puts = _read_feed(spark, data_dir, "segment_deltas", "put").where(
        "attr_key IS NOT NULL"
    )
    index_update = update_index(
        index, mutate(segments, puts, apply_puts).scan(), puts, explode_attrs
    )
    outcome = F.when(F.isnull("is_added"), "kept").when(F.col("is_added"), "added")
    joined = index_update.index.to_df().join(
        index_update.changes, list(index.key.columns), "full"
    )
    return joined.select(
        *index.key.columns, outcome.otherwise("deleted").alias("outcome")
    )


def claim_with_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the plays that count as views, deduplicating by viewer and video with a 30-minute TTL."""
    claims = claim_keys(
        create_warehouse(spark, data_dir),
        "tracker.counted_views",
        read(spark, data_dir, "plays"),
        "viewer_id; video_id",
        timedelta(minutes=30),
        attempt_id="play_id",
        at="played_at",
    )
    return claims.outcomes.select("play_id", "applied", "holder_id", "expires_at")


def _apply_deltas(
    spark: SparkSession, data_dir: str, ops: Sequence[str], *changes: Change
) -> DataFrame:
    def apply_changes(segments: KeyedTable, deltas: DataFrame) -> DataFrame:
        return accumulate(segments, deltas, *changes, sequence="delta_id")

    deltas = _read_feed(spark, data_dir, "segment_deltas", *ops)
    return mutate(working_segments(spark, data_dir), deltas, apply_changes).to_df()


def _collection_changes() -> tuple[Change, ...]:
    return (
        ListAppend("marks", _operand("marks", "append")),
        SetChange(
            "speeds", _operand("speed", *_SET_OPS), is_added=F.col("op") == "set_add"
        ),
        MapPut("attrs", _operand("attr_key", "put"), "attr_value"),
    )


def _operand(name: str, *ops: str) -> Column:
    return F.when(F.col("op").isin(*ops), F.col(name))


def _read_feed(spark: SparkSession, data_dir: str, name: str, *ops: str) -> DataFrame:
    return read(spark, data_dir, name).where(F.col("op").isin(*ops))


def _to_ordered_writes(
    statements: DataFrame, columns: Sequence[str] = SEGMENT_VALUE_COLUMNS
) -> Writes:
    return Writes(statements, columns, order="write_id", named="cols")


def _caption_matches_expected() -> Column:
    return F.col("stored.caption") == F.col("if_caption")


def _with_counts(
    segments: DataFrame, output_cols: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Return each segment's key, ``output_cols`` and statement counts, defaulting counts to 0."""
    count_cols = [
        null_to_zero(name).alias(name)
        for name in counts.columns
        if name not in SEGMENT_KEY
    ]
    return segments.join(counts, list(SEGMENT_KEY), "left").select(
        *SEGMENT_KEY, *output_cols, *count_cols
    )


def _collections_to_arrays(segments: DataFrame) -> DataFrame:
    """Convert collection columns to ordered arrays, replacing nulls with empty arrays."""
    dtypes = {name: segments.schema[name].dataType for name in _COLLECTIONS}
    filled = segments.withColumns(
        {name: null_to_empty(name, dtype) for name, dtype in dtypes.items()}
    )
    sorted_cols = {
        "speeds": as_set("speeds", dtypes["speeds"]),
        "attrs": sorted_entries("attrs"),
    }
    return filled.withColumns(sorted_cols)
