"""Tests for file-source streams, including recovery from failures before and after a commit."""

from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from keyloom import StoredTable, lookup, save
from keyloom.plans.replay import LogFormat
from keyloom.streaming import sink
from keyloom.streaming.feeds import read_feed, replay_feed
from keyloom.streaming.jobs import stream_aggregates, stream_statements, stream_upserts
from tests.support import assert_rows, create_df, stop_before_publishing
from tests.test_versions import LOG_SCHEMA, TABLE_SCHEMA

EVENTS_SCHEMA = "id int, k string, amount int"


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that appends one file per batch to the feed and returns its stream."""
    feed_dir = str(tmp_path / "feed")

    def append_batches(schema, *batches):
        for rows in batches:
            create_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
                feed_dir
            )
        return read_feed(spark, feed_dir, schema, files_per_batch=1)

    return append_batches


def count_events(warehouse, stream):
    measures = {"sums": {"total": F.col("amount")}, "maxima": {"top": F.col("amount")}}
    query = stream_aggregates(
        warehouse, "a.sums", "k", stream, event_id="id", **measures
    )
    query.awaitTermination()
    return warehouse.table("a.sums")


def test_aggregates_deduplicate_events_and_recover_from_failure_before_commit(
    warehouse, arrive
):
    max_int = 2**31 - 1
    first_batch = [(1, "a", max_int), (1, "a", max_int), (2, None, 9)]
    second_batch = [(3, "a", max_int), (1, "a", max_int)]
    with stop_before_publishing("a.sums", after=1):
        count_events(warehouse, arrive(EVENTS_SCHEMA, first_batch, second_batch))
    assert_rows(warehouse.scan("a.sums").to_df(), [("a", max_int, max_int)])

    table = count_events(
        warehouse, arrive(EVENTS_SCHEMA, [(3, "a", max_int), (4, "b", -1)])
    )
    assert_rows(table.to_df(), [("a", 2 * max_int, max_int), ("b", -1, -1)])
    assert_rows(table.quarantined(), [(2, None, 9, "null k")])


def test_committed_batch_is_not_reapplied_after_restart(warehouse, arrive):
    stream = arrive(EVENTS_SCHEMA, [(1, "a", 5)], [(2, "a", 7)])
    failure_patch = mock.patch.object(
        StoredTable, "consolidate", side_effect=OSError("stopped")
    )
    with mock.patch.object(sink, "MAX_FOLDERS", 1):
        with failure_patch, pytest.raises(Exception, match="stopped"):
            count_events(warehouse, stream)
        table = count_events(
            warehouse, arrive(EVENTS_SCHEMA, [(2, "a", 7), (3, "a", 1)])
        )
    assert_rows(table.to_df(), [("a", 13, 7)])
    assert len(table.paths) == 1


def test_watermark_bounds_deduplication_state(warehouse, arrive):
    batches = [[(n, "a", 1, datetime(2024, 3, 5 * n))] * 2 for n in (1, 2)]
    stream = arrive(f"{EVENTS_SCHEMA}, at timestamp", *batches).withWatermark(
        "at", "1 day"
    )
    query = stream_aggregates(
        warehouse, "a.n", "k", stream, event_id="id", sums={"n": F.lit(1)}
    )
    query.awaitTermination()
    assert_rows(warehouse.scan("a.n").to_df(), [("a", 2)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_late_upsert_does_not_overwrite_newer_row(warehouse, arrive):
    stream = arrive(
        EVENTS_SCHEMA, [(5, "a", None), (4, "a", 1)], [(1, "a", 9), (2, "b", 2)]
    )
    stream_upserts(warehouse, "a.latest", "k", stream, order=["id"]).awaitTermination()
    assert_rows(warehouse.scan("a.latest").to_df(), [(5, "a", None), (2, "b", 2)])


def test_lookup_supports_stream_static_join(warehouse, arrive, numbers):
    stream = arrive(EVENTS_SCHEMA, [(12, "2", 0), (12, "3", 0)])
    joined_stream = lookup(
        stream, numbers.select("square"), key=["k", "id"], how="left"
    )
    stream_upserts(
        warehouse, "a.found", "k", joined_stream, order=["id"]
    ).awaitTermination()
    assert_rows(
        warehouse.scan("a.found").rows.select("k", "found"),
        [("2", (144,)), ("3", None)],
    )


def test_write_older_than_tombstone_does_not_restore_deleted_row(
    spark, warehouse, arrive
):
    def apply_statements(*statements):
        stream = arrive(LOG_SCHEMA, statements)
        stream_statements(
            warehouse.table("a.cells"), stream, LogFormat()
        ).awaitTermination()
        return warehouse.scan("a.cells").select("n", "v").to_df()

    initial_df = create_df(
        spark, TABLE_SCHEMA, [("k", 1, 0, "stored"), ("k", 9, 0, "stored")]
    )
    save(warehouse.create_table("a.cells", TABLE_SCHEMA, "k; n"), initial_df)
    assert_rows(
        apply_statements(("delete_range", "k", 0, 5, None, None, None, 20, 0, None)),
        [(9, "stored")],
    )
    late_inserts = [
        ("insert", "k", n, None, ["v"], None, "late", 18 + n, 0, None) for n in (2, 3)
    ]
    assert_rows(apply_statements(*late_inserts), [(3, "late"), (9, "stored")])


@pytest.mark.parametrize("n_files", [1, 6])
def test_archive_is_replayed_in_multiple_micro_batches(
    spark, warehouse, numbers, tmp_path, n_files
):
    archive_dir = str(tmp_path / "archive")
    numbers.rows.repartition(n_files).write.parquet(archive_dir)
    stream = replay_feed(spark, archive_dir, numbers.rows.schema, n_batches=3).stream
    query = stream_upserts(warehouse, "a.numbers", numbers.key, stream, order=["n"])
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert warehouse.table("a.numbers").report.n_saved == 100
