"""Upserts, conditional writes, relative updates and deletes on unversioned tables."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom import Deletes, KeyedTable, Writes
from keyloom.operators.deletes import delete_cells, delete_if, delete_rows
from keyloom.operators.deltas import (
    CounterAdd,
    ListAppend,
    MapPut,
    SetChange,
    accumulate,
)
from keyloom.operators.ranges import max_over_covering_ranges
from keyloom.operators.upserts import (
    insert_if_absent,
    outcomes,
    update,
    update_if,
    upsert,
)
from tests.support import (
    assert_rows,
    get_final_plan,
    create_df,
    roundtrip_parquet,
    get_operator_row_counts,
)

NAN = float("nan")
STATEMENTS_SCHEMA = "id int, k string, u int, v string, cols array<string>"


@pytest.fixture(scope="module")
def table(spark):
    df = create_df(
        spark, "k string, u int, v string", [("a", 1, "x"), ("b", None, None)]
    )
    return KeyedTable(df, "k")


def make_writes(spark, rows):
    return Writes(
        create_df(spark, STATEMENTS_SCHEMA, rows + rows[:1]), order="id", named="cols"
    )


def test_upsert_preserves_omitted_columns_and_writes_explicit_nulls(spark, table):
    writes = Writes(create_df(spark, "k string, v string", [("a", None), ("c", "new")]))
    assert_rows(
        upsert(table, writes), [("a", 1, None), ("b", None, None), ("c", None, "new")]
    )


def test_upsert_uses_last_write_wins_per_column(spark, table):
    rows = [
        (3, "a", 9, "stray", ["u"]),
        (2, "a", 5, "y", ["u", "v"]),
        (1, "c", 7, "z", None),
    ]
    expected = [("a", 9, "y"), ("b", None, None), ("c", None, None)]
    assert_rows(upsert(table, make_writes(spark, rows)), expected)


def test_unordered_upsert_prefers_null_then_max_value(spark, table):
    df = create_df(
        spark,
        "k string, u int, v string",
        [("a", 2, "z"), ("a", 3, None), ("a", 1, "y")],
    )
    assert_rows(upsert(table, Writes(df)).where("k = 'a'"), [("a", 3, None)])


def test_upsert_inserts_key_only_rows(spark, table):
    merged_df = upsert(
        table, Writes(create_df(spark, "k string", [("a",), ("c",), ("c",)]))
    )
    assert_rows(merged_df, [("a", 1, "x"), ("b", None, None), ("c", None, None)])


def test_update_inserts_new_key_only_with_non_null_value(spark, table):
    rows = [
        (1, "a", None, None, ["u", "v"]),
        (2, "c", 1, None, ["u"]),
        (3, "c", None, "", ["u"]),
    ]
    updated_df = update(table, make_writes(spark, [*rows, (4, "d", 4, None, ["u"])]))
    assert_rows(updated_df, [("a", None, None), ("b", None, None), ("d", 4, None)])


def test_insert_if_absent_checks_pre_batch_state(spark, table):
    rows = [
        (1, "b", 5, "no", ["u"]),
        (2, "c", 6, "p", ["u", "v"]),
        (3, "c", 7, "q", ["u"]),
    ]
    writes = make_writes(spark, rows)
    assert_rows(
        insert_if_absent(table, writes),
        [("a", 1, "x"), ("b", None, None), ("c", 7, "p")],
    )
    assert_rows(outcomes(table, writes, F.isnull("stored")), [("b", 0, 1), ("c", 2, 0)])


def test_conditional_updates_check_pre_batch_state(spark, table):
    rows = [
        (1, "a", 2, "p", ["u", "v"]),
        (2, "a", 3, "q", ["u"]),
        (3, "a", 2, None, ["v"]),
    ]
    rows += [(4, "b", 1, "r", ["v"]), (5, "c", 1, "s", ["v"])]
    is_next = F.col("u") == F.col("stored.u") + 1
    writes = make_writes(spark, rows)
    assert_rows(update_if(table, writes, is_next), [("a", 2, None), ("b", None, None)])
    assert_rows(
        outcomes(table, writes, is_next), [("a", 2, 1), ("b", 0, 1), ("c", 0, 1)]
    )


def test_small_upsert_does_not_shuffle_large_table(spark, tmp_path):
    target_df = roundtrip_parquet(
        spark.range(20_000).selectExpr("id", "id AS v"), tmp_path / "large"
    )
    writes = Writes(create_df(spark, "id bigint, v bigint", [(5, -1), (-9, -2)]))
    merged_df = upsert(KeyedTable(target_df, "id"), writes)
    assert "SortMergeJoin" not in get_final_plan(merged_df)
    assert merged_df.count() == 20_001
    assert_rows(merged_df.where("id <> v"), [(5, -1), (-9, -2)])


def changed(spark, column_type, stored_rows, operand_schema, deltas, change):
    table = KeyedTable(create_df(spark, f"k string, c {column_type}", stored_rows), "k")
    delta_rows = [(seq, *delta) for seq, delta in enumerate(deltas)]
    deltas_df = create_df(
        spark, f"id int, k string, {operand_schema}", delta_rows[::-1] + delta_rows
    )
    return accumulate(table, deltas_df, change, sequence="id")


def test_counters_deduplicate_deltas_and_sum_exactly(spark):
    max_long = 2**63 - 1
    deltas = [
        ("a", max_long),
        ("a", max_long),
        ("b", None),
        ("new", -1),
        ("none", None),
    ]
    stored_rows = [("a", Decimal(1)), ("b", None)]
    result_df = changed(
        spark, "decimal(38,0)", stored_rows, "x bigint", deltas, CounterAdd("c", "x")
    )
    assert_rows(
        result_df, [("a", Decimal(2 * max_long + 1)), ("b", None), ("new", Decimal(-1))]
    )


@pytest.mark.parametrize(
    ("in_front", "grown"), [(False, [1, 2, None, 3]), (True, [3, 2, None, 1])]
)
def test_list_deltas_apply_in_sequence_order(spark, in_front, grown):
    deltas = [("a", [2, None]), ("a", [3]), ("b", []), ("new", [5, 5]), ("none", [])]
    stored_rows = [("a", [1]), ("b", None)]
    change = ListAppend("c", "x", in_front)
    result_df = changed(
        spark, "array<int>", stored_rows, "x array<int>", deltas, change
    )
    assert_rows(result_df, [("a", grown), ("b", None), ("new", [5, 5])])


def test_latest_delta_determines_set_membership(spark):
    deltas = [("a", -0.0, False), ("a", NAN, True), ("a", 3.0, False), ("a", 3.0, True)]
    deltas += [("b", NAN, False), ("none", 1.0, True), ("none", 1.0, False)]
    stored_rows = [("a", [0.0, 9.0, NAN]), ("b", [NAN])]
    change = SetChange("c", "x", F.col("adds"))
    result_df = changed(
        spark, "array<double>", stored_rows, "x double, adds boolean", deltas, change
    )
    assert_rows(result_df, [("a", [3.0, 9.0, NAN]), ("b", [])])


def test_null_map_put_removes_entry_and_preserves_existing_nulls(spark):
    deltas = [("a", "gone", None), ("a", "X", "1"), ("a", "X", ""), ("none", "x", None)]
    stored_rows = [("a", {"x": "kept", "gone": "1", "unset": None})]
    change = MapPut("c", "x", "y")
    result_df = changed(
        spark, "map<string,string>", stored_rows, "x string, y string", deltas, change
    )
    assert_rows(result_df, [("a", {"x": "kept", "X": "", "unset": None})])


def test_deletes_by_key_prefix_full_key_and_range(spark, grid):
    def make_statements(extra_schema, *rows):
        return create_df(spark, f"site string, day int{extra_schema}", rows)

    remaining_df = delete_rows(
        grid,
        Deletes(make_statements("", ("a", 1)), on=["site", "day"]),
        Deletes(make_statements(", hour int", ("a", 2, 1)), on=["site", "day", "hour"]),
        Deletes(make_statements(", hour int, seq int", ("a", 2, 2, 1))),
        Deletes(
            make_statements(
                ", low int, high int", ("b", 1, 0, 9), ("b", 2, 2, 2), ("b", 2, 1, 0)
            ),
            on=["site", "day"],
            between=("low", "high"),
        ),
    )
    assert_rows(remaining_df, [("a", 2, 2, 2), ("b", 2, 1, 1), ("b", 2, 1, 2)])


def test_conditional_delete_applies_only_when_condition_is_true(spark, table):
    deletes_df = create_df(
        spark, "k string, expected int", [("a", 0), ("a", 1), ("b", 1), ("c", 1)]
    )
    remaining_df = delete_if(table, deletes_df, F.col("stored.u") == F.col("expected"))
    assert_rows(remaining_df, [("b", None, None)])


def test_deletes_preserve_newer_writes(spark):
    rows = [("k", n, "x", "y", n) for n in (9, 10, 11)]
    table = KeyedTable(
        create_df(spark, "k string, n int, a string, b string, ts long", rows), "k; n"
    )
    partition_delete = Deletes(create_df(spark, "k string", [("k",)]), on="k", at=10)
    assert_rows(delete_rows(table, partition_delete, write_ts="ts"), rows[2:])
    deletes_df = table.rows.select(
        "k", "n", F.lit(["a", "ts", "unknown"]).alias("cols")
    )
    cleared_df = delete_cells(table, deletes_df, named="cols", at=10, write_ts="ts")
    assert_rows(cleared_df, [("k", 9, None, "y", 9), ("k", 10, None, "y", 10), rows[2]])


AXIS_STRATEGIES = {
    "bigint": st.one_of(
        st.integers(-300, 300),
        st.sampled_from([-(2**63), -(2**60), 2**60 - 1, 2**60, 2**63 - 1]),
        st.integers(-(2**63), 2**63 - 1),
    ),
    "string": st.text("abé", max_size=3),
    "timestamp_ntz": st.integers(-50, 50).map(
        lambda n: datetime(1970, 1, 1) + n * timedelta(0.5)
    ),
}


@pytest.mark.parametrize("kind", AXIS_STRATEGIES)
@given(data=st.data())
def test_max_over_covering_ranges_matches_brute_force(spark, kind, data):
    key = st.integers(0, 1)
    axis = AXIS_STRATEGIES[kind]
    points = data.draw(
        st.lists(st.tuples(key, axis), min_size=30, max_size=60, unique=True)
    )
    ranges = data.draw(
        st.lists(st.tuples(key, axis, axis, st.integers(0, 99)), min_size=20)
    )
    # Include a key with many ranges and one with few, as they take different code paths.
    ranges += [(0, *fields) for _, *fields in ranges] + [
        (2, *fields) for _, *fields in ranges[:9]
    ]
    points += [(2, point) for k, point in points if k == 0]
    expected = []
    for k, point in points:
        values = [
            value
            for range_key, low, high, value in ranges
            if range_key == k and low <= point <= high
        ]
        expected += [(k, point, max(values))] if values else []
    ranges_df = create_df(spark, f"k int, _low {kind}, _high {kind}, value int", ranges)
    points_df = create_df(spark, f"k int, at {kind}", points)
    assert_rows(
        max_over_covering_ranges(points_df, ranges_df, ["k"], "at", "value"), expected
    )


def test_wide_ranges_on_single_key_scale_linearly(spark):
    n = 100_000
    points_df = spark.range(n).selectExpr("id div 1000000 AS k", "id AS at")
    ranges_df = points_df.selectExpr(
        "k", "at AS _low", f"at + {n} AS _high", "at AS value"
    )
    result_df = max_over_covering_ranges(points_df, ranges_df, ["k"], "at", "value")
    assert result_df.where("at = value").count() == n


@pytest.mark.parametrize(("n_ranges", "n_levels"), [(1, 1), (50, 3)])
def test_points_explode_only_to_levels_required_by_key(spark, n_ranges, n_levels):
    points_df = spark.range(1000).selectExpr("id div 1000 AS k", "id AS at")
    ranges_df = spark.range(n_ranges).selectExpr(
        "0L k", "id _low", f"{2**62} _high", "id value"
    )
    result_df = max_over_covering_ranges(points_df, ranges_df, ["k"], "at", "value")
    assert max(get_operator_row_counts(result_df, "Generate")) == 1000 * n_levels
