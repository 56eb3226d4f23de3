"""Event-time windows, inactivity alerts and stream-stream joins across batches and restarts."""

import random
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F

from keyloom import Events, Warehouse
from keyloom.sources.stored import SaveReport
from keyloom.streaming.feeds import read_feed, replay_in_order
from keyloom.streaming.matches import buffer_table_name, stream_recent_matches
from keyloom.streaming.silences import stream_inactivity_alerts
from keyloom.streaming.sink import BatchSink
from keyloom.streaming.windows import WindowCounts
from tests.support import (
    assert_rows,
    create_df,
    collect_sorted_rows,
    stop_before_publishing,
)
from tests.test_intervals import brute_force_recent_matches

EVENTS_SCHEMA = "id bigint, k string, at timestamp_ntz"
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
# Daylight saving time starts in New York on this date, skipping an hour.
BASE_TIME = datetime(2024, 3, 10)


def hour(n):
    return BASE_TIME + n * HOUR


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes one file per batch to a feed and returns the feed's stream."""

    def append_batches(*batches, feed="feed"):
        (tmp_path / feed).mkdir(exist_ok=True)
        for rows in batches:
            create_df(spark, EVENTS_SCHEMA, rows).coalesce(1).write.mode(
                "append"
            ).parquet(str(tmp_path / feed))
        return read_feed(spark, str(tmp_path / feed), EVENTS_SCHEMA, files_per_batch=1)

    return append_batches


@contextmanager
def stop_after_publishing():
    """Fail the enclosed stream after the sink writes a batch but before Spark commits it."""
    original_add = BatchSink.add

    def add_then_fail(*args):
        original_add(*args)
        raise OSError("stopped for the test")

    with mock.patch.object(BatchSink, "add", add_then_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def test_windows_close_once_and_late_rows_are_quarantined(warehouse, arrive):
    counts = WindowCounts(warehouse, "a.hours", HOUR, delay=2 * HOUR, by=("k",))
    pre_epoch = datetime(1969, 12, 31, 22)
    batch_1 = [
        (1, "a", hour(0)),
        (1, "a", hour(0)),
        (2, "b", pre_epoch + TICK),
        (3, "a", hour(3) - TICK),
    ]
    batch_2 = [
        (4, "a", hour(1) - TICK),
        (5, "a", hour(3)),
        (6, None, hour(9)),
        (7, "a", None),
    ]
    batch_3 = [(8, "a", hour(1) - TICK)] * 2 + [(9, "b", hour(0)), (10, "a", hour(1))]
    query = counts.follow(arrive(batch_1, batch_2, batch_3), "at")
    query.awaitTermination()

    assert_rows(
        warehouse.scan("a.hours").to_df(), [("b", pre_epoch, 1), ("a", hour(0), 3)]
    )
    assert_rows(counts.open_windows(), [("a", hour(n), 1) for n in (1, 2, 3)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    assert_rows(counts.late_rows().drop("window_start"), batch_3[:3])
    quarantined_df = (
        warehouse.table("a.hours")
        .quarantined()
        .where("id < 8")
        .select("id", "reject_reason")
    )
    assert_rows(quarantined_df, [(6, "null k"), (7, "null window_start")])
    closed_windows = [
        ("b", pre_epoch, 1, 0, True),
        ("a", hour(0), 3, 2, True),
        ("b", hour(0), 0, 1, True),
    ]
    assert_rows(
        counts.report(),
        closed_windows + [("a", hour(n), 1, 0, False) for n in (1, 2, 3)],
    )


def test_window_totals_stay_consistent_across_restarts(warehouse, arrive):
    counts = WindowCounts(warehouse, "a.hours", HOUR, delay=timedelta(0))

    def run_stream(*hours):
        batches = [[(0, "a", hour(n)) for n in hours]] if hours else []
        counts.follow(arrive(*batches), "at").awaitTermination()

    def get_totals():
        return collect_sorted_rows(counts.report().groupBy().sum("n_on_time", "n_late"))

    run_stream(0, 1, 2)
    with stop_before_publishing("a.hours"):
        run_stream(1, 2, 4)
    assert get_totals() == [(3, 0)]
    with stop_after_publishing():
        run_stream()
    with pytest.raises(RuntimeError, match="finish its last batch"):
        get_totals()
    run_stream(3, 4)
    assert get_totals() == [(6, 2)]
    assert_rows(
        warehouse.scan("a.hours").to_df(), [(hour(0), 1), (hour(1), 1), (hour(2), 2)]
    )


def run_silence_monitor(warehouse, stream, **options):
    options = {"by": "k", "at": "at", "value": "id", **options}
    query = stream_inactivity_alerts(
        warehouse, "a.alerts", stream, gap=3 * HOUR, **options
    )
    query.awaitTermination()
    return query


@pytest.mark.parametrize("n_keys", [None, 3], ids=["apart", "grouped"])
def test_alert_fires_on_event_time_and_closes_when_activity_resumes(
    warehouse, arrive, n_keys
):
    def run_and_collect_alerts(*rows):
        run_silence_monitor(warehouse, arrive(rows), expected_keys=n_keys)
        return collect_sorted_rows(warehouse.scan("a.alerts").to_df())

    large_id = 2**53 + 1
    assert (
        run_and_collect_alerts(
            (None, "a", hour(1)), (large_id, "a", hour(0)), (0, "b", hour(4))
        )
        == []
    )
    assert run_and_collect_alerts((1, "b", hour(4) + TICK)) == [
        ("a", hour(1), None, 2, large_id)
    ]
    with stop_after_publishing():
        run_and_collect_alerts((2, "a", hour(4) + TICK), (3, "b", hour(7) + TICK))
    assert run_and_collect_alerts(
        (4, "c", datetime(9999, 1, 1)), (5, "b", hour(5)), (6, None, hour(8))
    ) == [
        ("a", hour(1), hour(4) + TICK, 2, large_id),
        ("a", hour(4) + TICK, None, 1, 2),
        ("b", hour(7) + TICK, None, 4, 3),
    ]


def test_grouped_keys_preserve_values_and_group_across_restart(warehouse, arrive):
    def run_stream(n_keys, *rows):
        since_expr = f"TIMESTAMP_NTZ '{hour(2.5) + TICK}' AS since"
        stream = arrive(rows).selectExpr("*", "binary(k) AS raw", since_expr)
        return run_silence_monitor(
            warehouse, stream, by=["k", "id", "raw", "since"], expected_keys=n_keys
        )

    large_id, special_key = 2**53, '"\\é\n'
    run_stream(
        3,
        (large_id, special_key, hour(0)),
        (large_id + 1, special_key, hour(1)),
        (large_id, "", hour(2)),
    )
    query = run_stream(10**6, (large_id, special_key, hour(5)))
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    key_suffix = special_key.encode(), hour(2.5) + TICK
    assert_rows(
        warehouse.scan("a.alerts").to_df().drop("n_rows", "last_value"),
        [
            (special_key, large_id, *key_suffix, hour(0), hour(5)),
            (special_key, large_id + 1, *key_suffix, hour(1), None),
        ],
    )


def test_inactivity_alerts_match_batch_result_with_one_state_row_per_key(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("keyloom.streaming.silences._MAX_HELD_ROWS", 50)
    rng = random.Random(6)
    start = datetime(1969, 12, 30)
    minutes_by_key = {key: rng.sample(range(0, 6000, 60), 25) for key in "abcde"}
    minutes_by_key["hot"] = [n for n in range(6000) if n % 1000 < 800]
    rows = [
        (rng.choice([None, n]), key, start + timedelta(minutes=n))
        for key, minutes in minutes_by_key.items()
        for n in sorted(minutes)
    ]
    expected, session_values, max_ts = [], [], max(ts for *_, ts in rows)
    for (value, key, ts), next_row in pairwise([*rows, (None, None, None)]):
        session_values.append(value)
        resumed_at = next_row[2] if next_row[1] == key else None
        if is_inactive := (resumed_at or max_ts) - ts > 3 * HOUR:
            candidates = [
                None,
                *(value for value in session_values if value is not None),
            ]
            expected.append((key, ts, resumed_at, len(session_values), candidates[-1]))
        if is_inactive or not resumed_at:
            session_values = []

    history_df = create_df(spark, EVENTS_SCHEMA, rows).repartition(3)
    for stream in replay_in_order(
        history_df, "at", [start + n * HOUR for n in (14, 50.5, 50.5, 77)]
    ):
        progress = run_silence_monitor(warehouse, stream).lastProgress
    assert_rows(warehouse.scan("a.alerts").to_df(), expected)
    assert progress.stateOperators[0].numRowsTotal == len(minutes_by_key)


def run_stream_match(warehouse, probes, events, **options):
    stream_recent_matches(
        warehouse,
        "a.matched",
        Events(probes, "id", "at"),
        Events(events, "id", "at"),
        on="k",
        within=HOUR,
        latest={"last_id": "id", "last_at": "at"},
        **options,
    ).awaitTermination()
    return warehouse.table("a.matched")


@pytest.mark.parametrize("ahead", ["probes", "events"])
def test_stream_join_matches_batch_result_with_either_side_ahead(
    warehouse, arrive, ahead
):
    rng, feeds = random.Random(7), {}
    for name in ("probes", "events"):
        rows = [
            (n, rng.choice([*"aab", None]), hour(rng.randrange(24) / 2))
            for n in range(60)
        ]
        # Batches are split by row count, so tied timestamps and duplicates cross batch boundaries.
        feeds[name] = sorted(rows * 2, key=lambda row: row[2])
    for name in sorted(feeds, key=lambda name: name != ahead):
        arrive(
            *(feeds[name][offset : offset + 41] for offset in range(0, 120, 41)),
            feed=name,
        )
        table = run_stream_match(
            warehouse, arrive(feed="probes"), arrive(feed="events")
        )
    assert_rows(table.to_df(), list(brute_force_recent_matches(*feeds.values(), HOUR)))
    buffered_df = (
        warehouse.scan(buffer_table_name("a.matched"))
        .select("coalesce(probe.at, event.at)")
        .to_df()
    )
    assert min(buffered_df.collect())[0] >= hour(10)


def test_buffered_rows_survive_restarts_and_are_evicted_when_expired(warehouse, arrive):
    def run_streams(probe_batches, event_batches):
        streams = arrive(*probe_batches, feed="probes"), arrive(
            *event_batches, feed="events"
        )
        return run_stream_match(warehouse, *streams, delay=HOUR / 2)

    def get_buffered_rows():
        return collect_sorted_rows(
            warehouse.scan(buffer_table_name("a.matched")).select("side", "id").to_df()
        )

    table = run_streams([[(1, "a", hour(2))]], [[(7, "a", hour(1))]])
    assert_rows(table.to_df(), [(1, "a", hour(2), 1, 7, hour(1))])
    with stop_before_publishing(buffer_table_name("a.matched")):
        run_streams([[(2, "a", hour(2.5))]], [[(8, "a", hour(2)), (9, "b", hour(2.5))]])
    run_streams([], [])
    assert get_buffered_rows() == [
        *(("event", n) for n in "789"),
        ("probe", "1"),
        ("probe", "2"),
    ]

    expected = [(1, "a", hour(2), 3, 8, hour(2)), (2, "a", hour(2.5), 2, 8, hour(2))]
    late_probe = (3, "a", hour(2) - TICK)
    table = run_streams(
        [[late_probe, (4, "b", hour(9))]], [[(6, "a", hour(2)), (5, "a", hour(9))]]
    )
    assert_rows(table.to_df(), expected)
    assert_rows(
        table.quarantined().select("probe", "reject_reason"), [(late_probe, "late")]
    )
    assert get_buffered_rows() == [("event", "5"), ("probe", "4")]


def test_batch_is_read_once_for_join_metrics_and_quarantine(spark, warehouse, arrive):
    n_read = spark.sparkContext.accumulator(0)

    def count_read(key):
        n_read.add(1)
        return key

    invalid_rows = [(None, "a", hour(2)), (3, None, hour(2)), (4, "a", None)] * 2
    probes = arrive([(1, "a", hour(2))] * 2 + invalid_rows, feed="probes")
    probes = probes.withColumn(
        "k", F.udf(count_read, "string").asNondeterministic()("k")
    )
    table = run_stream_match(
        warehouse, probes, arrive([(7, "a", hour(1))] * 2, feed="events")
    )
    assert_rows(table.to_df(), [(1, "a", hour(2), 1, 7, hour(1))])
    assert_rows(table.quarantined().select("probe.*"), invalid_rows)
    assert table.report == SaveReport(n_saved=4, n_rejected=6, n_written=1)
    assert n_read.value == 8
