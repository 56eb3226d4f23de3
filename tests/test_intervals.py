"""Tests for temporal joins, checked against nested-loop implementations."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest

from keyloom import (
    Events,
    Intervals,
    KeyedTable,
    lookup_recent,
    overlap_join,
    overlaps_between_rows,
)
from keyloom.operators.blocks import BLOCK_ROWS_SETTING, SPLIT_KEY
from keyloom.session import configured
from tests.support import (
    assert_rows,
    create_df,
    get_operator_row_counts,
    get_physical_plan,
)

INTERVALS_SCHEMA = "id int, k string, since bigint, until bigint"
KEYS = ["hot"] * 6 + ["HOT", "", None]


def generate_intervals(seed, n_rows):
    """Generate tied, adjacent, empty, reversed and very long intervals around the Unix epoch."""
    rng = random.Random(seed)
    lengths = [-3, 0, 1, 1, 2, 7, 8, 9, 64, 500, 2**55]
    starts = [rng.randrange(-70, 70) for _ in range(n_rows)]
    rows = [
        (n, rng.choice(KEYS), ts, ts + rng.choice(lengths))
        for n, ts in enumerate(starts)
    ]
    return [*rows, rows[0], (-1, "hot", None, 5), (-2, "hot", 5, None)]


def shared(left, right):
    (left_key, *left_bounds), (right_key, *right_bounds) = left, right
    if (
        left_key is None
        or left_key != right_key
        or None in (*left_bounds, *right_bounds)
    ):
        return 0
    return max(
        min(left_bounds[1], right_bounds[1]) - max(left_bounds[0], right_bounds[0]), 0
    )


def brute_force_recent_matches(probes, events, lookback):
    """Yield each matched probe with its event count and the latest event's ID and timestamp.

    Both inputs contain (id, key, timestamp) rows.
    """
    for probe_id, key, probe_ts in set(probes):
        key_events = [
            (t, n)
            for n, k, t in set(events)
            if None not in (k, t, probe_ts) and k == key
        ]
        if matches := [
            (t, n) for t, n in key_events if probe_ts - lookback <= t <= probe_ts
        ]:
            yield probe_id, key, probe_ts, len(matches), *max(matches)[::-1]


def test_overlap_join_returns_each_overlap_once(spark, no_broadcast):
    left_rows = generate_intervals(1, 90)
    right_rows = [*generate_intervals(2, 70), (-3, "hot", -(2**63), 2**63 - 1)]
    inputs = (
        Intervals(create_df(spark, INTERVALS_SCHEMA, rows), "since", "until")
        for rows in (left_rows, right_rows)
    )
    pairs = [
        (*left, right, shared(left[1:], right[1:]))
        for left in left_rows
        for right in right_rows
    ]
    assert_rows(overlap_join(*inputs, on="k"), [pair for pair in pairs if pair[-1]])


def test_overlap_join_with_empty_input_returns_no_rows(spark):
    dfs = (
        create_df(spark, INTERVALS_SCHEMA, rows)
        for rows in ([], generate_intervals(1, 9))
    )
    inputs = (Intervals(df, "since", "until") for df in dfs)
    assert_rows(overlap_join(*inputs, on="k"), [])


def test_overlap_join_avoids_cross_product_on_hot_key(spark, no_broadcast):
    df = spark.range(200_000).selectExpr(
        "0 AS k", "id * 100 AS since", "id * 100 + 150 AS until"
    )
    intervals = Intervals(df, "since", "until")
    assert overlap_join(intervals, intervals, on="k").count() == 3 * 200_000 - 2


def test_overlap_join_handles_mixed_hot_and_sparse_keys(spark):
    boundary_rows = [
        (-4, key, ts, ts + 9)
        for key in ("hot", "rare")
        for ts in (-(2**63), 2**63 - 10)
    ]
    left_rows = [
        *generate_intervals(5, 200),
        *boundary_rows,
        (-3, "hot", -(2**63), 2**63 - 1),
    ]
    right_rows = [
        *generate_intervals(6, 150),
        *boundary_rows,
        (-3, "hot", 0, 2**63 - 1),
    ]
    inputs = (
        Intervals(create_df(spark, INTERVALS_SCHEMA, rows), "since", "until")
        for rows in (left_rows, right_rows)
    )
    pairs = [
        (*left, right, shared(left[1:], right[1:]))
        for left in left_rows
        for right in right_rows
    ]
    result_df = overlap_join(*inputs, on="k")
    expected = [pair for pair in pairs if pair[-1]]
    assert_rows(result_df, expected)
    assert_rows(
        result_df.select("id", "found.until"),
        [(pair[0], pair[4][3]) for pair in expected],
    )


@pytest.mark.parametrize(("n_keys", "most_copies"), [(600, 1), (1, 2)])
def test_overlap_join_limits_shuffle_replication_for_mixed_lengths(
    spark, no_broadcast, n_keys, most_copies
):
    df = spark.range(3000).selectExpr(
        f"id % {n_keys} AS k", "id", "id * 1000000000 AS since"
    )
    short_intervals, long_intervals = (
        Intervals(df.selectExpr("*", f"since + {length} AS until"), "since", "until")
        for length in ("shiftleft(7, id % 7 * 3)", "900000000")
    )
    totals_df = overlap_join(short_intervals, long_intervals, on="k").selectExpr(
        "count(*)", "sum(overlap_us)"
    )
    assert max(get_operator_row_counts(totals_df, "Exchange")) <= most_copies * 3000
    assert_rows(totals_df, [(3000, sum(7 << n % 7 * 3 for n in range(3000)))])


def test_overlap_join_does_not_pair_short_intervals_in_coarse_bins(spark, no_broadcast):
    until_expr = "if(id = 0, 20000000, id * 100 + 50) AS until"
    df = spark.range(200_000).selectExpr("0 AS k", "id * 100 AS since", until_expr)
    intervals = Intervals(df, "since", "until")
    assert overlap_join(intervals, intervals, on="k").count() == 3 * 200_000 - 2


@pytest.mark.parametrize("block_rows", [10_000, 6])
def test_overlaps_between_rows_matches_brute_force(spark, block_rows):
    rng = random.Random(4)
    intervals = generate_intervals(3, 150)
    times_by_key = {"": [-9, 2**56], "HOT": [3], "idle": [1, 2]}
    times_by_key["hot"] = sorted(rng.sample(range(-80, 80), 40))
    df = create_df(
        spark,
        "k string, t bigint",
        [(key, t) for key, times in times_by_key.items() for t in times],
    )
    with configured(spark, {BLOCK_ROWS_SETTING: block_rows}):
        table = KeyedTable(df, "k; t").select("t")
        intervals_df = create_df(spark, INTERVALS_SCHEMA, intervals)
        result_df = overlaps_between_rows(
            table, Intervals(intervals_df, "since", "until")
        )
    expected = []
    for key, times in times_by_key.items():
        for start, end in pairwise(times):
            lengths = [
                shared((key, start, end), interval[1:]) for interval in intervals
            ]
            expected.append(
                (key, (start,), (end,), sum(map(bool, lengths)), sum(lengths))
            )
    assert_rows(result_df, expected)
    assert (SPLIT_KEY in get_physical_plan(result_df)) == (block_rows == 6)


def test_hot_key_overlaps_are_counted_without_materializing_pairs(spark):
    readings = KeyedTable(
        spark.range(100_001).selectExpr("0 AS k", "id * 10 AS t"), "k; t"
    )
    intervals_df = spark.range(100_000).selectExpr(
        "0 AS k", "-id AS since", "1000000 AS until"
    )
    result_df = overlaps_between_rows(
        readings, Intervals(intervals_df, "since", "until")
    )
    totals_df = result_df.groupBy("n_overlaps", "overlap_us").count()
    assert max(
        get_operator_row_counts(totals_df, "Exchange")
    ) < 250_000 and SPLIT_KEY in get_physical_plan(totals_df)
    assert_rows(totals_df, [(100_000, 1_000_000, 100_000)])


@pytest.mark.parametrize(("block_rows", "within"), [(10_000, 0), (10_000, 5), (4, 5)])
def test_lookup_recent_uses_inclusive_window_bounds(spark, block_rows, within):
    rng = random.Random(within)
    times = [None, *range(-20, 20)]
    datasets = [
        [(n, rng.choice(KEYS), rng.choice(times)) for n in range(120)] for _ in range(2)
    ]
    inputs = (
        Events(create_df(spark, "id int, k string, t bigint", rows), "id", "t")
        for rows in datasets
    )
    with configured(spark, {BLOCK_ROWS_SETTING: block_rows}):
        latest_columns = {"last_id": "id", "last_t": "t"}
        result_df = lookup_recent(
            *inputs, "k", timedelta(microseconds=within), latest_columns
        )
    assert_rows(result_df, list(brute_force_recent_matches(*datasets, within)))


def test_lookup_recent_scans_events_once_for_window_entry_and_exit(spark):
    inputs = (
        Events(spark.range(n).selectExpr("id", "0 AS k"), "id", "id") for n in (3, 2)
    )
    result_df = lookup_recent(
        *inputs, "k", timedelta(microseconds=1), {"last_id": "id"}
    )
    assert sorted(get_operator_row_counts(result_df, "Range")) == [2, 3]
    assert_rows(result_df, [(0, 0, 1, 0), (1, 0, 2, 1), (2, 0, 1, 1)])
