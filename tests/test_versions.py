"""Test write timestamps, TTL and deletes against a pure Python reference implementation."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from keyloom import Deletes, Writes, mutate, mutate_at, save
from keyloom.operators.deltas import CounterAdd, ListAppend, MapPut, SetChange
from keyloom.operators.versions import VersionedTable
from keyloom.plans.replay import LogFormat, replay
from tests.support import assert_rows, get_final_plan, create_df

SECOND = 1_000_000
TABLE_SCHEMA = "k string, n int, u int, v string"
LOG_SCHEMA = (
    "op string, k string, n int, until int, cols array<string>, u int, v string, "
    "write_ts bigint, written_at bigint, ttl_s int"
)


def generate_random_log(seed: int, n_statements: int) -> list[tuple]:
    rng = random.Random(seed)
    ops = (
        ["insert"] * 8
        + ["update"] * 8
        + ["delete_cells", "delete_row", "delete_range"] * 2
    )
    log = []
    for _ in range(n_statements):
        n = rng.randrange(20)
        target = (
            rng.choice("abc"),
            n,
            n + rng.randrange(-1, 4),
            rng.sample("uv", rng.randrange(3)),
        )
        values = rng.choice([None, 1, 2]), rng.choice([None, "", "x"])
        times = (
            rng.choice([None, *range(12)]),
            rng.randrange(12),
            rng.choice([None, 0, -1, 1, 5]),
        )
        log.append((rng.choice(ops), *target, *values, *times))
    return [*log, ("delete_partition", "a", None, None, None, None, None, 6, 0, None)]


def compute_visible_rows(log: list[tuple], as_of: int) -> list[tuple]:
    cells, tombstones = {}, []
    for op, k, n, until, cols, u, v, write_ts, written_at, ttl in log:
        ts = written_at if write_ts is None else write_ts
        expiry = written_at + ttl * SECOND if ttl and ttl > 0 else float("inf")
        delete_ranges = {
            "delete_row": (n, n),
            "delete_range": (n, until),
            "delete_partition": (0, 99),
        }
        if op in delete_ranges:
            tombstones.append((k, *delete_ranges[op], ts))
            continue
        updates = {
            name: None if op == "delete_cells" else {"u": u, "v": v}[name]
            for name in cols
        }
        for name, value in {
            **updates,
            **({"marker": True} if op == "insert" else {}),
        }.items():
            cells.setdefault((k, n, name), []).append(
                (ts, value is None, value, expiry)
            )
    rows = {}
    for (k, n, name), writes in cells.items():
        delete_times = [
            ts for pk, low, high, ts in tombstones if pk == k and low <= n <= high
        ]
        candidates = [
            write for write in writes if all(write[0] > ts for ts in delete_times)
        ]
        if candidates and not max(candidates)[1] and max(candidates)[3] > as_of:
            rows.setdefault((k, n), {})[name] = max(candidates)[2]
    return [(*key, values.get("u"), values.get("v")) for key, values in rows.items()]


@pytest.fixture
def table(warehouse):
    return warehouse.create_table("test.cells", TABLE_SCHEMA, "k; n")


def test_replay_applies_last_write_wins_ttl_and_deletes(spark, table):
    def make_log_entry(op, k, ts, ttl=None, **values):
        return (
            op,
            k,
            0,
            None,
            list(values),
            values.get("u"),
            values.get("v"),
            ts,
            0,
            ttl,
        )

    log = [make_log_entry("insert", k, 10, u=1, v="x") for k in "abcef"] + [
        make_log_entry("insert", "a", 20, u=2),
        make_log_entry("insert", "a", 5, u=9, v="old"),
        make_log_entry("insert", "b", 20, v=None),
        make_log_entry("insert", "c", 20, ttl=50, u=2),
        make_log_entry("insert", "d", 10, ttl=100, u=1, v="x"),
        make_log_entry("delete_row", "e", 10),
        make_log_entry("delete_row", "f", 20),
        make_log_entry("insert", "f", 30, u=3),
        make_log_entry("insert", "g", 10, u=1, v="y"),
        make_log_entry("insert", "g", 10, u=2, v="x"),
        make_log_entry("update", "h", 10, u=1),
        make_log_entry("update", "h", 20, u=None),
        make_log_entry("insert", "i", 0),
    ]
    df = replay(table, create_df(spark, LOG_SCHEMA, log), LogFormat()).to_df(
        as_of=100 * SECOND
    )
    expected = [
        ("a", 2, "x"),
        ("b", 1, None),
        ("c", None, "x"),
        ("f", 3, None),
        ("g", 2, "y"),
    ]
    assert_rows(df.drop("n"), [*expected, ("i", None, None)])


@pytest.mark.parametrize("rewrite", [True, False])
def test_replay_handles_out_of_order_and_overlapping_batches(spark, table, rewrite):
    log = generate_random_log(seed=rewrite, n_statements=240)
    for batch in (log[160:], log[:90], log[60:170]):
        table = replay(
            table, create_df(spark, LOG_SCHEMA, batch), LogFormat(), rewrite=rewrite
        )
    assert len(table.paths) == (1 if rewrite else 3)
    assert_rows(table.to_df(as_of=2 * SECOND), compute_visible_rows(log, 2 * SECOND))


@pytest.mark.parametrize("rewrite", [True, False])
def test_compacted_table_uses_single_scan_and_retains_tombstones(spark, table, rewrite):
    log, late_log = generate_random_log(seed=5, n_statements=200), generate_random_log(
        seed=6, n_statements=100
    )
    late_log = [
        statement for statement in late_log if statement[0] in ("insert", "update")
    ]
    table = replay(table, create_df(spark, LOG_SCHEMA, log[:50]), LogFormat())
    table = replay(
        table, create_df(spark, LOG_SCHEMA, log[50:]), LogFormat(), rewrite=rewrite
    )
    table = table if rewrite else table.consolidate()
    plan = get_final_plan(table.to_df(as_of=2 * SECOND))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert_rows(table.to_df(as_of=2 * SECOND), compute_visible_rows(log, 2 * SECOND))
    df = replay(table, create_df(spark, LOG_SCHEMA, late_log), LogFormat()).to_df(
        as_of=3 * SECOND
    )
    assert_rows(df, compute_visible_rows(log + late_log, 3 * SECOND))


@pytest.mark.parametrize("ttl", [None, 3600])
def test_save_deduplicates_by_order_column_with_or_without_ttl(spark, table, ttl):
    df = create_df(
        spark,
        "k string, n int, v string, seq int",
        [("k", 1, "z", 1), ("k", 1, "a", 2)],
    )
    assert_rows(save(table, df, order="seq", ttl=ttl).to_df(), [("k", 1, None, "a")])


def test_describe_hides_version_metadata(spark, table):
    saved = save(table, create_df(spark, TABLE_SCHEMA, [("a", 1, 1, "x")]), ttl=5)
    assert saved.is_versioned and saved.describe() == table.describe()


def test_deltas_and_conditional_updates_preserve_per_element_ttl(spark, warehouse):
    def apply_mutations(batch, statements_df):
        batch = batch.update_if(
            Writes(statements_df, ["v"]), F.col("stored.v") == F.col("if_v")
        )
        return batch.accumulate(
            statements_df,
            ListAppend("list", "tail"),
            SetChange("bag", "element", F.col("adds")),
            MapPut("notes", "name", "note"),
            CounterAdd("total", "amount"),
            sequence="id",
        )

    def create_statements_df(*rows):
        operands = (
            "tail array<int>, element int, adds boolean, name string, note string"
        )
        schema = f"id int, k string, if_v string, v string, {operands}, amount int"
        return create_df(spark, schema, rows)

    collection_fields = "list array<int>, bag array<int>, notes map<string,string>"
    schema = f"k string, v string, {collection_fields}, total int"
    initial_rows = [
        (k, "old", [1], [1, 2, 3], {"x": "1", "y": "1", "z": "1"}, 10) for k in "ab"
    ]
    table = warehouse.create_table("test.parts", schema, "k", sets="bag")
    table = save(table, create_df(spark, schema, initial_rows), ttl=10, written_at=0)
    first_df = create_statements_df(
        (1, "a", "old", "new", [2], 1, True, "x", "1", 5),
        (2, "a", "new", "unmet", [3], 2, False, "y", None, None),
        (3, "c", None, "unmet", None, 9, True, None, None, None),
        (4, "d", None, None, None, 9, False, "x", None, None),
    )
    for _ in range(2):
        table = mutate_at(
            table, first_df, apply_mutations, 5 * SECOND, ttl=15, once="first"
        )
    assert (table.state.progress["n_applied"], table.state.progress["n_refused"]) == (
        1,
        3,
    )
    inserted_row = ("c", None, None, [9], None, None)
    updated_row = ("a", "new", [1, 2, 3], [1, 3], {"x": "1", "z": "1"}, 15)
    assert_rows(
        table.to_df(10 * SECOND - 1), [updated_row, initial_rows[1], inserted_row]
    )
    assert_rows(
        table.to_df(10 * SECOND),
        [("a", "new", [2, 3], [1], {"x": "1"}, 15), inserted_row],
    )

    # By now the value that the second condition expects has expired.
    second_df = create_statements_df(
        *[(n, k, "old", "unmet", [4], *[None] * 4, 1) for n, k in enumerate("ab")]
    )
    table = mutate_at(table, second_df, apply_mutations, 10 * SECOND)
    unexpired_rows = [("a", None, [4], None, None, 16), ("b", None, [4], None, None, 1)]
    assert_rows(table.to_df(20 * SECOND), unexpired_rows)


def test_update_if_rejects_missing_key_regardless_of_condition(spark, table):
    def update_if_null(batch, statements_df):
        return batch.update_if(Writes(statements_df, ["v"]), F.isnull("stored.v"))

    table = save(
        table,
        create_df(spark, TABLE_SCHEMA, [("a", 1, 1, None), ("b", 1, 1, "set")]),
        timestamp=0,
    )
    updates_df = create_df(
        spark, "k string, n int, v string", [(k, 1, "new") for k in "abc"]
    )
    table = mutate_at(table, updates_df, update_if_null, SECOND)
    assert_rows(table.to_df(), [("a", 1, 1, "new"), ("b", 1, 1, "set")])
    assert (table.state.progress["n_applied"], table.state.progress["n_refused"]) == (
        1,
        2,
    )


def test_mutation_does_not_resurrect_rows_under_range_tombstone(spark, table):
    def increment_counter(batch, deltas_df):
        return batch.accumulate(deltas_df, CounterAdd("u", F.lit(1)), sequence="n")

    range_delete = ("delete_range", "a", 0, 5, None, None, None, 100, 0, None)
    table = replay(table, create_df(spark, LOG_SCHEMA, [range_delete]), LogFormat())
    deltas_df = create_df(spark, "k string, n int", [("a", 5), ("a", 6)])
    assert_rows(
        mutate_at(table, deltas_df, increment_counter, 100).to_df(), [("a", 6, 1, None)]
    )


def test_invalid_statements_are_quarantined_with_reject_reason(spark, table):
    cases = [
        ("INSERT", "a", 1, None, "unknown op"),
        (None, "a", 1, None, "unknown op"),
        ("delete_partition", None, None, None, "null k"),
        ("update", "a", None, None, "null n"),
        ("delete_range", "a", 1, None, "null until"),
        ("delete_partition", "a", None, None, None),
    ]
    log_df = create_df(
        spark, LOG_SCHEMA, [(*case[:4], None, None, None, 1, 1, None) for case in cases]
    )
    replayed = replay(table, log_df, LogFormat())
    assert (replayed.report.n_saved, replayed.report.n_rejected) == (1, 5)
    assert_rows(
        replayed.quarantined().select("op", "k", "n", "until", "reject_reason"),
        cases[:5],
    )


def test_save_with_timestamp_and_ttl_enables_versioning(spark, table):
    table = save(
        table,
        create_df(spark, TABLE_SCHEMA, [("a", 1, 1, "plain"), ("b", 1, 1, "plain")]),
    )
    expiring_df = create_df(
        spark, "k string, n int, v string", [("a", 1, "fleeting"), ("c", 1, "new")]
    )
    table = save(
        table, expiring_df, timestamp=0, ttl=timedelta(seconds=2), written_at=SECOND
    )
    rows_before_expiry = [
        ("a", 1, 1, "fleeting"),
        ("b", 1, 1, "plain"),
        ("c", 1, None, "new"),
    ]
    assert_rows(table.to_df(as_of=3 * SECOND - 1), rows_before_expiry)
    assert_rows(
        table.to_df(as_of=3 * SECOND), [("a", 1, 1, None), rows_before_expiry[1]]
    )

    table = save(table, create_df(spark, TABLE_SCHEMA, [("a", 1, 2, "now")]))
    assert_rows(table.to_df(), [("a", 1, 2, "now"), rows_before_expiry[1]])
    with pytest.raises(ValueError, match="keeps versions"):
        mutate(table, expiring_df, lambda scan, _: scan.rows)


def test_save_supports_per_row_timestamp_and_ttl(spark, table):
    rows = [
        ("a", 1, "new", 9, None),
        ("a", 1, "old", 8, None),
        ("b", 1, "expired", 9, 1),
    ]
    df = create_df(spark, "k string, n int, v string, ts long, life int", rows)
    saved = save(table, df, timestamp="ts", ttl="life", written_at=0)
    assert_rows(saved.to_df(), [("a", 1, None, "new")])


def test_merge_breaks_timestamp_ties_by_map_entries(spark, numbers):
    versioned = VersionedTable.from_rows(numbers.where("n IN (2, 4)"), write_ts=7)
    rows = [("2", 2, {"z": "", "a": ""}), ("4", 4, {"z": ""})]
    writes = Writes(
        create_df(spark, "digit string, n int, notes map<string,string>", rows)
    )
    merged = versioned.merged(versioned.written(writes, timestamp=7))
    assert_rows(
        merged.visible_at(0).rows.select("n", "notes"),
        [(2, {"n": "2"}), (4, {"z": ""})],
    )


def test_merge_retains_deletes_on_inner_clustering_columns(spark, grid):
    versioned = VersionedTable.from_rows(grid.where("site = 'a'"), write_ts="seq")
    keys_df = create_df(
        spark, "site string, day int, hour int", [("a", 1, 1), ("a", 2, 2)]
    )
    by_prefix = Deletes(keys_df.where("day = 1"), on=["site", "day", "hour"])
    by_range = Deletes(
        keys_df.where("day = 2"), on=["site", "day"], between=("hour", "hour"), at=1
    )
    merged = versioned.merged(versioned.deleted(by_prefix), versioned.deleted(by_range))
    expected = [(1, 2, 1), (1, 2, 2), (2, 1, 1), (2, 1, 2), (2, 2, 2)]
    assert_rows(merged.visible_at(0).rows.drop("site"), expected)
