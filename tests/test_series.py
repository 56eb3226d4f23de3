import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyloom import KeyedTable
from keyloom.operators.blocks import BLOCK, find_split_points
from keyloom.operators.series import Series, add_global_position
from keyloom.operators.timeseries import daily_closing_values, sessionize
from keyloom.session import configured
from tests.support import assert_rows, create_df, count_shuffles, collect_sorted_rows


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(1)
    keys = ["hot"] * 4 + [None, None, "a", "b"]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, "", "x", "y"]),
            n,
            rng.choice([None] * 5 + [-3, 1, 8]),
        )
        for n in range(150)
    ]
    return create_df(
        spark, "key string, tier string, n int, value int", [*rows, ("lone", "", 0, 1)]
    )


@pytest.mark.parametrize("block_rows", [1, 9, 1000])
def test_blockwise_windows_match_native_windows(points, block_rows):
    series = Series.of(points, "key", ["tier", "n"], block_rows)
    assert series.is_cut == (block_rows < 1000)
    window = Window.partitionBy("key").orderBy("tier", "n")
    offsets = {"far_back": -3, "back": -1, "ahead": 2}
    cases = [
        (series.numbered("x"), {"x": F.row_number().over(window) - 1}),
        (
            series.running_sum("x", "value"),
            {"x": F.ifnull(F.sum("value").over(window), F.lit(0))},
        ),
        (
            series.filled_forward("x", "value"),
            {"x": F.last("value", True).over(window)},
        ),
        (
            series.mean("x", "value"),
            {"x": F.avg("value").over(Window.partitionBy("key"))},
        ),
        (
            series.shifted("value", offsets),
            {
                name: F.lead("value", offset).over(window)
                for name, offset in offsets.items()
            },
        ),
    ]
    for actual, expected_columns in cases:
        assert_rows(
            actual.to_df(), collect_sorted_rows(points.withColumns(expected_columns))
        )


def test_split_points_from_unrelated_data_do_not_affect_results(points):
    unrelated_df = points.selectExpr("key", "n * 7 % 40 AS n").where("key <> 'a'")
    numbered = Series.of(
        points, "key", ["n"], block_rows=3, like=unrelated_df
    ).numbered("pos")
    position = F.row_number().over(Window.partitionBy("key").orderBy("n")) - 1
    assert_rows(
        numbered.to_df(), collect_sorted_rows(points.withColumn("pos", position))
    )


def test_planning_scales_to_thousands_of_split_points_per_key(spark):
    df = spark.range(5000).selectExpr("id < 0 AS key", "id")
    numbered_df = Series.of(df, "key", ["id"], block_rows=1).numbered("pos").to_df()
    assert numbered_df.where("pos = id").count() == 5000


def test_global_positions_are_consecutive_across_range_partitions(spark, points):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked_df = add_global_position(points, [F.desc("value"), "key", "n"])
    position = F.row_number().over(Window.orderBy(F.desc("value"), "key", "n")) - 1
    assert_rows(ranked_df, collect_sorted_rows(points.withColumn("pos", position)))


def test_hot_key_is_split_evenly(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id % 5000) AS key", "id")
    sizes_df = (
        find_split_points(df, ["key"], ["id"], 1000)
        .assign(df)
        .groupBy("key", BLOCK)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 2000
    assert_rows(sizes_df.where(F.col(BLOCK) > 0).select("key").distinct(), [(-1,)])


def test_chained_operations_share_one_shuffle_without_hot_keys(points):
    series = (
        Series.of(points, "key", ["n"]).shifted("value", {"before": -1}).numbered("pos")
    )
    assert count_shuffles(series.filled_forward("latest", "value").to_df()) == 1


def test_daily_closing_values_forward_fill_gaps(spark):
    readings = [
        (1, 9, None),
        (2, 8, 5),
        (2, 9, 7),
        (2, 10, None),
        (4, 0, 6),
        (5, 0, None),
    ]
    rows = [("v", datetime(2024, 3, day, hour), total) for day, hour, total in readings]
    table = KeyedTable(
        create_df(spark, "id string, at timestamp_ntz, total int", rows), "id; at"
    )
    days = [(1, None, None), (3, 7, None), (0, 7, 0), (1, 6, -1), (1, 6, 0)]
    expected = [
        ("v", date(2024, 3, day), *metrics) for day, metrics in enumerate(days, start=1)
    ]
    assert_rows(daily_closing_values(table, "total"), expected)


def test_sessions_cross_blocks_and_end_only_when_gap_is_exceeded(spark, small_blocks):
    gap = timedelta(minutes=30)
    event_time = datetime(2024, 3, 10)
    session_id = 1
    expected = []
    intervals = [timedelta(), gap, gap, timedelta(), gap + timedelta(microseconds=1)]
    for event_id, interval in enumerate(intervals * 8):
        event_time = event_time + interval
        session_id = session_id + (interval > gap)
        expected.append((1, event_time, event_id, session_id))
    events_df = create_df(
        spark, "user int, at timestamp_ntz, event int", expected + expected[::3]
    )
    assert_rows(sessionize(events_df, "user", "at", "event", gap), expected)


def test_sessionize_deduplicates_heavily_repeated_event(spark, small_blocks):
    expected = [
        (1, datetime(2024, 3, 1) + timedelta(hours=n), n, n + 1) for n in range(100)
    ]
    events_df = create_df(
        spark, "user int, at timestamp_ntz, event int", expected + [expected[40]] * 50
    )
    assert_rows(
        sessionize(events_df, "user", "at", "event", timedelta(minutes=30)), expected
    )
