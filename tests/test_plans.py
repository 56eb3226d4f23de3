"""Tests for saves, copies, loads, exports and cascading deletes, including interrupted jobs."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from keyloom import (
    KeyedTable,
    UnknownName,
    Warehouse,
    copy_table,
    mutate,
    save,
    save_to_many,
)
from keyloom.operators import claims as claim_operator
from keyloom.operators.deltas import CounterAdd, accumulate
from keyloom.operators.sizing import ShardBounds
from keyloom.plans.cascade import cascade_delete
from keyloom.plans.claiming import claim_keys
from keyloom.plans.copying import build_index, migrate
from keyloom.plans.derived import refresh_summary, update_index
from keyloom.plans.export import SHARD, export_tables
from keyloom.plans.loading import load_delimited_lines, load_json_lines
from keyloom.sources.stored import SaveReport
from tests.support import (
    assert_rows,
    create_df,
    collect_sorted_rows,
    stop_before_publishing,
)

NOON = datetime(2024, 3, 1, 12)
NOON_TEXT = "2024-03-01 12:00:00.000"


@pytest.fixture
def things(warehouse):
    schema = "k string, list array<int>, bag array<double>, big decimal(38,0)"
    return warehouse.create_table("a.things", schema, "k", sets="bag")


def test_save_casts_normalizes_counts_and_quarantines_rows(spark, things):
    rows = [("a", [2, 1, 2], [2, None, 1, 2], 5)] * 2 + [(None, None, None, 6)]
    saved = save(
        things,
        create_df(spark, "k string, list array<int>, bag array<int>, big int", rows),
    )
    assert saved.report == SaveReport(n_saved=2, n_rejected=1, n_written=1)
    assert_rows(saved.to_df(), [("a", [2, 1, 2], [1.0, 2.0], Decimal(5))])
    assert_rows(saved.quarantined(), [(None, None, None, 6, "null k")])


def test_task_retry_does_not_double_count_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    df = spark.range(0, 40, 1, 2).mapInArrow(fail_first_attempt, "id long")
    table = KeyedTable(df.selectExpr("id", "nullif(id % 4, 0) AS part"), "id")
    copy = copy_table(warehouse, table, "a.retried", key="part; id")
    assert (copy.report, copy.scan().count()) == (SaveReport(30, 10, 30), 30)


def test_positional_save_ignores_column_names(spark, things):
    swapped_df = create_df(spark, "k int, big string", [(7, "a")])
    saved = save(things, swapped_df, ["big", "k"], positional=True)
    assert_rows(saved.to_df(), [("a", None, None, Decimal(7))])


def test_untyped_null_clears_column(spark, things):
    saved = save(things, create_df(spark, "k string, big int", [("a", 1)]))
    cleared = save(saved, saved.to_df().groupBy("k").agg(F.lit(None).alias("big")))
    assert_rows(cleared.to_df(), [("a", None, None, None)])


def test_empty_save_reports_zero_counts(spark, things):
    assert (
        save(things, create_df(spark, "k string, big int", [])).report == SaveReport()
    )


def test_save_rejects_unknown_columns_and_missing_key_columns(spark, things):
    df = create_df(spark, "k string, big int, other int", [("a", 1, 2)])
    with pytest.raises(ValueError, match=r"no columns \['other'\]"):
        save(things, df)
    with pytest.raises(ValueError, match="lack the key columns"):
        save(things, df, ["big"])


def test_interrupted_save_preserves_previous_version(spark, warehouse, things):
    save(things, create_df(spark, "k string, big int", [("a", 1)]))
    updates_df = create_df(spark, "k string, big int", [("a", 2), ("b", 3)])
    with stop_before_publishing("a.things"):
        save(warehouse.table("a.things"), updates_df)
    assert_rows(warehouse.scan("a.things").select("big").to_df(), [(1,)])
    assert_rows(
        save(warehouse.table("a.things"), updates_df).to_df().select("big"),
        [(2,), (3,)],
    )


def test_named_batch_is_applied_exactly_once(spark, things):
    def apply_deltas(table, deltas_df):
        return accumulate(table, deltas_df, CounterAdd("big", "amount"), sequence="id")

    deltas_df = create_df(spark, "id int, k string, amount int", [(1, "a", 5)])
    for batch_id in ("monday", "tuesday", "monday"):
        things = mutate(things, deltas_df, apply_deltas, once=batch_id)
    assert_rows(things.to_df().select("big"), [(10,)])


def test_save_to_many_reads_input_once_and_recovers_after_interruption(
    spark, warehouse
):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    def create_targets():
        return [
            warehouse.create_table(f"a.by_{c}", f"{c} int, id int", f"{c}; id")
            for c in "xy"
        ]

    df = create_df(spark, "id int, x int, y int", [(1, 1, None), (2, 1, 2), (2, 1, 2)])
    with stop_before_publishing("a.by_y"):
        save_to_many(create_targets(), df)
    by_x, by_y = save_to_many(create_targets(), df.mapInArrow(count_rows, df.schema))
    assert (by_x.report, by_y.report) == (SaveReport(3, 0, 2), SaveReport(2, 1, 1))
    assert n_rows_read.value == 3


def test_copy_table_is_idempotent(warehouse, numbers):
    copy_table(warehouse, numbers, "a.numbers")
    with stop_before_publishing("b.numbers"):
        copy_table(warehouse, "a.numbers", "b.numbers")
    for _ in range(2):
        copy = copy_table(warehouse, "a.numbers", "b.numbers")
        assert (copy.key, copy.report) == (numbers.key, SaveReport(100, 0, 100))
        assert_rows(copy.to_df(), collect_sorted_rows(numbers.rows))
    with pytest.raises(UnknownName):
        copy_table(warehouse, "a.number", "b.other")


def test_copy_table_with_new_key_deduplicates_and_quarantines(warehouse, numbers):
    latest = copy_table(warehouse, numbers, "a.latest", key="digit", order="n")
    assert latest.report == SaveReport(100, 0, 10)
    assert_rows(latest.to_df(), collect_sorted_rows(numbers.rows.where("n >= 90")))

    with_note = numbers.select("notes['n'] AS note", "digit", "n")
    by_note = copy_table(warehouse, with_note, "a.b", key="note; digit, n")
    assert by_note.report == SaveReport(50, 50, 50)
    with_duplicate_keys = numbers.select("digit", "n % 2 AS n")
    assert copy_table(warehouse, with_duplicate_keys, "a.c").report == SaveReport(
        100, 0, 10
    )


def test_index_rebuild_reflects_source_changes(spark, warehouse, things):
    for elements, expected in [
        ([1, None, 1, 2], [(1, "a"), (2, "a")]),
        ([3], [(3, "a")]),
    ]:
        things = save(
            things, create_df(spark, "k string, list array<int>", [("a", elements)])
        )
        assert_rows(
            build_index(warehouse, "a.things", "a.index", "list", "item").to_df(),
            expected,
        )


def test_migration_resumes_after_last_committed_step(warehouse, numbers):
    source = copy_table(
        warehouse, KeyedTable(numbers.rows.repartition(5), numbers.key), "a.from"
    )
    derived_columns = {"tens": F.expr("n div 10")}
    run_migration = partial(
        migrate,
        warehouse,
        "a.from",
        "a.to",
        "digit, tens; n",
        derived_columns,
        files_per_step=2,
    )
    with stop_before_publishing("a.to", after=1):
        run_migration()
    first_step_paths = warehouse.table("a.to").paths
    migrated = run_migration()
    assert (migrated.paths[:1], len(migrated.paths), migrated.report.n_saved) == (
        first_step_paths,
        3,
        100,
    )
    assert_rows(
        migrated.to_df(), collect_sorted_rows(numbers.rows.withColumns(derived_columns))
    )
    assert run_migration().version == migrated.version

    source.truncate()
    with pytest.raises(ValueError, match="as it is now"):
        run_migration()


@pytest.fixture
def readings(spark, warehouse):
    df = create_df(
        spark, "id string, at timestamp_ntz, a int, b bigint", [("v", NOON, 1, 2)]
    )
    return copy_table(warehouse, KeyedTable(df, "id; at"), "a.readings")


def numbered(spark, lines):
    return create_df(spark, "line_id int, body string", enumerate(lines))


def test_json_load_distinguishes_missing_from_null_and_reports_reject_reasons(
    spark, readings
):
    prefix = f'{{"id":"v","at":"{NOON_TEXT}"'
    valid = [prefix + ',"a":5,"B":9,"x":{"b":1,"b":2}}', f' {prefix},"a":null}} ']
    # Synthetic, deliberately malformed lines mapped to their expected reject reasons.
    invalid = {
        None: "no text",
        "null": "not one JSON object",
        prefix: "not one JSON object",
        prefix + "} x": "not one JSON object",
        prefix + '},{"_seal":"0"}]': "not one JSON object",
        prefix.replace('"', "'") + "}": "not one JSON object",
        prefix + ',"a":{"x":1,"x":2}}': "not one JSON object",
        prefix + ',"a":1.0}': "invalid a",
        prefix + ',"a":"1"}': "invalid a",
        prefix + ',"a":2147483648}': "invalid a",
        prefix.replace('"v"', "7") + "}": "invalid id",
        prefix.replace('"v"', '""') + "}": "empty id",
        '{"id":"v","at":"2024-03-01"}': "invalid at",
        '{"id":"v"}': "null at",
    }
    loaded = load_json_lines(
        readings, numbered(spark, [*valid, *invalid]), order="line_id"
    )
    assert loaded.report == SaveReport(len(valid), len(invalid), 1)
    assert_rows(loaded.to_df(), [("v", NOON, None, 2)])
    expected = [
        (line_id, *entry) for line_id, entry in enumerate(invalid.items(), len(valid))
    ]
    assert_rows(
        loaded.quarantined().select("line_id", "rejected_line", "reject_reason"),
        expected,
    )


def test_json_load_supports_collections_and_large_decimals(spark, things):
    line = '{"k":"a","list":[2,1],"bag":[2,1.5,2],"big":100000000000000000000}'
    loaded = load_json_lines(things, numbered(spark, [line]))
    assert_rows(loaded.to_df(), [("a", [2, 1], [1.5, 2.0], Decimal(10**20))])


def test_delimited_load_maps_fields_by_position(spark, readings):
    # The last two lines are deliberately malformed.
    lines = [
        f"{NOON_TEXT}|v|7",
        f"{NOON_TEXT}|v|",
        f"{NOON_TEXT}|w|-0",
        f"{NOON_TEXT}|v",
        "at|id|a",
    ]
    load = partial(
        load_delimited_lines, readings, numbered(spark, lines), order="line_id"
    )
    loaded = load(["at", "id", "a"], delimiter="|")
    assert_rows(loaded.to_df(), [("v", NOON, None, 2), ("w", NOON, 0, None)])
    assert_rows(
        loaded.quarantined().select("reject_reason"),
        [("not 3 fields",), ("invalid at",)],
    )
    with pytest.raises(ValueError, match="lack the key columns"):
        load(["id", "a"])


def test_export_colocates_rows_by_key_and_resumes_after_interruption(spark, tmp_path):
    parents = KeyedTable(spark.range(40).selectExpr("int(id) AS id"), "id", "parents")
    children_df = spark.range(300).selectExpr("id % 50 AS parent", "id AS n")
    children = KeyedTable(children_df, "parent; n", "children")
    run_export = partial(
        export_tables, [parents, children], str(tmp_path), ShardBounds(max_keys=8), 5
    )
    with stop_before_publishing("shards.children", after=1):
        run_export()
    first_step_paths = Warehouse(spark, str(tmp_path)).table("shards.children").paths
    export = run_export()

    assert export.n_shards == 12
    assert [table.version for table in export.tables] == [3, 3]
    assert export.tables[1].paths[:1] == first_step_paths
    assert_rows(export.tables[1].to_df().drop(SHARD), collect_sorted_rows(children_df))
    shard_by_parent = dict(
        export.tables[1].to_df().select("parent", SHARD).distinct().collect()
    )
    assert_rows(export.tables[0].to_df(), [(n, shard_by_parent[n]) for n in range(40)])


def test_export_rejects_existing_output_with_different_rows_or_bounds(spark, tmp_path):
    def run_export(df, **bounds):
        return export_tables(
            [KeyedTable(df, "id")], str(tmp_path), ShardBounds(**bounds)
        )

    run_export(spark.range(10))
    for n_rows, bounds in [(50, {}), (10, {"min_shards": 9})]:
        with pytest.raises(ValueError, match="other rows or with other bounds"):
            run_export(spark.range(n_rows), **bounds)
    with pytest.raises(ValueError, match="other rows"):
        run_export(spark.range(1, 11))
    assert run_export(spark.range(10)).tables[0].version == 1


def test_export_uses_one_task_per_shard_and_splits_hot_key(spark, tmp_path):
    def export_and_list_shard_tasks(key_expr, **bounds):
        df = spark.range(6000).selectExpr(
            f"{key_expr} AS k", "id", "repeat('x', 1000) AS text"
        )
        output_dir = tmp_path / str(len(bounds))
        export_tables([KeyedTable(df, "k; id")], str(output_dir), ShardBounds(**bounds))
        return [
            (file.parent.name, file.name.split("-")[1])
            for file in output_dir.rglob("*.parquet")
        ]

    assert (
        len({task for _, task in export_and_list_shard_tasks("id", min_shards=20)})
        == 20
    )
    shards = [
        shard
        for shard, _ in export_and_list_shard_tasks(
            "if(id % 3 = 0, -1, id)", min_shards=12, max_mb=1
        )
    ]
    assert max(map(shards.count, shards)) >= 4


def test_save_report_matches_written_rows_for_nondeterministic_input(spark, warehouse):
    def add_randomly_null_keys(batches):
        for batch in batches:
            null_mask = np.random.default_rng().random(len(batch)) < 0.5
            yield batch.add_column(
                0, "k", pa.array(batch["id"].to_numpy(), mask=null_mask)
            )

    df = spark.range(2000).mapInArrow(add_randomly_null_keys, "k long, id long")
    saved = save(warehouse.create_table("a.drawn", df.schema, "k"), df)
    assert saved.report.n_saved == saved.report.n_written == saved.scan().count()
    ids_df = saved.to_df().select("id").union(saved.quarantined().select("id"))
    assert_rows(ids_df, [(n,) for n in range(2000)])


def test_save_writes_range_to_empty_table_and_reports_counts(spark, things):
    saved = save(things, spark.range(1000).selectExpr("id AS k", "id AS big"))
    assert saved.report == SaveReport(n_saved=1000, n_written=1000)
    assert_rows(saved.to_df(), [(str(n), None, None, Decimal(n)) for n in range(1000)])


def test_refresh_summary_recomputes_only_affected_partitions(warehouse, numbers):
    def summarize(table):
        return table.rows.groupBy("digit").agg(F.sum("n").alias("total"))

    stale_summary = KeyedTable(summarize(numbers.where("n < 9")), "digit")
    summary = copy_table(warehouse, stale_summary, "a.totals")
    with stop_before_publishing("a.totals"):
        refresh_summary(numbers, summary, 98, summarize)
    refreshed = refresh_summary(numbers, warehouse.table("a.totals"), 98, summarize)
    assert refreshed.report.n_saved == 2
    assert_rows(
        refreshed.to_df(), [*((str(n), n) for n in range(8)), ("8", 530), ("9", 540)]
    )


def test_update_index_recovers_after_interruption(spark, warehouse, things):
    def get_index_entries(df):
        return df.select(F.explode("list").alias("item"), "k")

    schema = "k string, list array<int>"
    things = save(things, create_df(spark, schema, [("a", [1, 2]), ("b", [2])]))
    index = build_index(warehouse, "a.things", "a.index", "list", "item")
    updates_df = create_df(spark, schema, [("a", [2, 3]), ("c", [1])])
    source = save(things, updates_df).scan()
    with stop_before_publishing("a.index"):
        update_index(index, source, updates_df, get_index_entries)
    for expected_counts in [(2, 1), (0, 0)]:
        update = update_index(
            warehouse.table("a.index"), source, updates_df, get_index_entries
        )
        assert (update.n_added, update.n_deleted) == expected_counts
        assert_rows(
            update.index.to_df(), collect_sorted_rows(get_index_entries(source.rows))
        )


def test_claim_keys_matches_sequential_processing(spark, warehouse, small_blocks):
    rng = random.Random(4)
    attempts = [
        (n, rng.choice("aaaabc"), rng.randrange(150) * 10**6) for n in range(300)
    ]
    holders, expected = {}, []
    for n, key, ts in sorted(attempts, key=lambda attempt: (attempt[2], attempt[0])):
        now = datetime(1970, 1, 1) + timedelta(microseconds=ts)
        if key not in holders or holders[key][1] <= now:
            holders[key] = n, now + timedelta(seconds=6)
        expected.append((key, n, holders[key][0] == n, *holders[key]))

    invalid = [(-1, None, 0), (-2, "a", None)]
    attempts_df = create_df(spark, "id int, k string, at long", attempts * 2 + invalid)
    claims = claim_keys(
        warehouse, "a.holders", attempts_df, "k", 6, attempt_id="id", at="at"
    )
    assert_rows(claims.outcomes, expected)
    assert_rows(
        claims.holders.to_df(), [(key, *lease) for key, lease in holders.items()]
    )
    assert claims.n_applied == 300 - claims.n_refused == sum(row[2] for row in expected)
    assert claims.holders.quarantined().count() == 2


def test_claim_keys_looks_up_only_attempts_after_first_claim_expires(
    spark, warehouse, monkeypatch
):
    original_lookup_as_of = claim_operator.lookup_as_of
    row_counts = []

    def spy_lookup_as_of(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_lookup_as_of(df, *args, **kwargs)

    monkeypatch.setattr(claim_operator, "lookup_as_of", spy_lookup_as_of)
    pairs = [(n, "pairs", n // 2 * 100 + n % 2) for n in range(200)]
    chain = [(200 + n, "chain", 4 * n) for n in range(6)]
    attempts = [(n, key, seconds * 10**6) for n, key, seconds in pairs + chain]
    attempts_df = create_df(spark, "id int, k string, at long", attempts)
    claims = claim_keys(
        warehouse, "a.holders", attempts_df, "k", 6, attempt_id="id", at="at"
    )
    assert_rows(
        claims.outcomes.select("id", "holder_id"), [(n, n - n % 2) for n in range(206)]
    )
    assert max(row_counts) == 4


@pytest.mark.parametrize("n_usable", [0, 1])
def test_claim_keys_handles_null_and_duplicate_ids(spark, warehouse, n_usable):
    invalid = [(None, "a", 0), (5, None, 0), (6, "a", None)] * 2
    # Both rows with ID 1 acquire their key, but only one of them is reported.
    valid = [(1, "a", 0), (1, "b", 0), (2, "a", 0), (2, "a", 0), (3, "b", 1)] * n_usable
    attempts_df = create_df(spark, "id int, k string, at long", valid + invalid)
    claims = claim_keys(
        warehouse, "a.holders", attempts_df, "k", 6, attempt_id="id", at="at"
    )
    expected = [(1, True, 1), (2, False, 1), (3, False, 1)] * n_usable
    assert_rows(claims.outcomes.select("id", "applied", "holder_id"), expected)
    assert (claims.n_applied, claims.n_refused) == (n_usable, 2 * n_usable)
    assert_rows(claims.holders.quarantined().select("id", "k", "at"), invalid)


def test_cascade_delete_resumes_after_interruption_and_is_idempotent(spark, warehouse):
    clips = [("gone", "cut", True), ("cut", "gone", False), ("recut", "cut", None)]
    clips += [("loop", "loop", False), ("stray", "unknown", False)]
    parts = [("gone", 1), ("gone", 2), ("recut", 1), ("loop", 1), ("orphan", 1)]
    clips_df = create_df(spark, "id string, source string, removed boolean", clips)
    copy_table(warehouse, KeyedTable(clips_df, "id"), "a.clips")
    children = KeyedTable(create_df(spark, "clip string, n int", parts), "clip; n")
    for name in ("a.parts", "a.notes"):
        copy_table(warehouse, children, name)
    options = {
        "condition": F.col("removed"),
        "derived_from": "source",
        "audit": "a.audit",
    }
    run_delete = partial(
        cascade_delete, warehouse, "a.clips", ["a.parts", "a.notes"], **options
    )

    with stop_before_publishing("a.notes"):
        run_delete()
    assert_rows(
        run_delete().to_df(), [("gone", 0, 2, 2), ("cut", 1, 0, 0), ("recut", 2, 1, 1)]
    )
    assert_rows(warehouse.scan("a.clips").to_df(), clips[3:])
    for name in ("a.parts", "a.notes"):
        assert_rows(warehouse.scan(name).to_df(), parts[3:])
    assert run_delete().report.n_written == 0
