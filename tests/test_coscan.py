import pytest
from pyspark.sql import functions as F

from keyloom import KeyedTable, Layout, Summary, copy_table, coscan, lookup, spans
from keyloom.operators.mirrors import reconcile, repair
from keyloom.session import configured
from tests.support import (
    assert_rows,
    get_final_plan,
    create_df,
    count_shuffles,
    collect_sorted_rows,
)
from tests.test_lookup import SKEW_SETTINGS

NAN = float("nan")


@pytest.fixture(scope="module")
def parents(spark):
    df = create_df(spark, "pk string, val string", [("1", "one"), ("2", None)])
    return KeyedTable(df, "pk", "parents").select("val")


@pytest.fixture(scope="module")
def children(spark):
    df = create_df(
        spark, "key string, part string", [("2", "2"), ("2", "12"), ("0", "0")]
    )
    return KeyedTable(df, "key; part", "children").select("part")


def test_unmatched_keys_yield_null_struct_or_empty_array(parents, children):
    joined_df = coscan(parents, children, keys=["pk", "key"]).to_df()
    assert joined_df.columns == ["pk", "parents", "children"]
    expected = [
        ("0", None, [("0",)]),
        ("1", ("one",), []),
        ("2", (None,), [("12",), ("2",)]),
    ]
    assert_rows(joined_df, expected)


def test_full_keys_join_by_position_across_types(spark):
    tables = [
        KeyedTable(
            create_df(spark, f"{name}_id {dtype}", [(n,) for n in ids]),
            f"{name}_id",
            name,
        )
        for name, dtype, ids in [
            ("a", "int", [1, 2]),
            ("b", "bigint", [2, 3]),
            ("c", "int", [2, 4]),
        ]
    ]
    expected = [(1, (1,), None, None), (2, (2,), (2,), (2,))]
    expected += [(3, None, (3,), None), (4, None, None, (4,))]
    assert_rows(coscan(*tables).to_df(), expected)


def test_filtering_one_side_preserves_rows_from_the_other(parents, children):
    joined = coscan(
        parents.where("val = 'one'"), children.where("part = '2'"), keys=["pk", "key"]
    )
    assert_rows(joined.to_df(), [("1", ("one",), []), ("2", None, [("2",)])])


def test_adding_tables_by_name_preserves_existing_keys(
    warehouse, parents, children, numbers
):
    copy_table(warehouse, parents.select(), "home.parents")
    copy_table(warehouse, children.select(), "home.children")
    copy_table(warehouse, numbers.where("digit < '4'"), "away.numbers")
    joined = coscan(warehouse.scan("home.parents"), "children", keys=["pk", "key"])
    joined = joined.add("away.numbers", keys="digit").summarize(
        "numbers", top=F.max("n")
    )
    result_df = (
        joined.select("children", "part")
        .to_df()
        .select("pk", F.size("children"), "numbers.top")
    )
    assert_rows(result_df, [("0", 1, 90), ("1", 0, 91), ("2", 2, 92), ("3", 0, 93)])


def test_coscan_rejects_invalid_arguments(parents, children, grid):
    for expected_error, tables, keys in [
        ("at least two", [parents], None),
        ("equal length", [parents, children], None),
        ("equal length", [parents, grid], ["pk", ["site", "day"]]),
        ("one key for each", [parents, children], ["pk"]),
        ("ordered prefix", [parents, children], ["pk", "part"]),
        ("partition key", [parents, grid], ["pk", "site"]),
        ("distinct names", [parents, parents], None),
        ("opened by name", [parents, "children"], None),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            coscan(*tables, keys=keys)


def test_each_table_is_shuffled_at_most_once(parents, children, numbers):
    inputs = (
        parents,
        children,
        Summary(numbers, n=F.count("*")),
        children.named("again"),
    )
    assert count_shuffles(
        coscan(*inputs, keys=["pk", "key", "digit", "key"]).to_df()
    ) <= len(inputs)


def test_bucketed_tables_avoid_shuffle(warehouse, parents, numbers, no_broadcast):
    layout = Layout("bucket", n_buckets=4)
    bucketed_parents = copy_table(
        warehouse, parents.select(), "b.parents", layout=layout
    ).scan()
    bucketed_numbers = copy_table(warehouse, numbers, "b.numbers", layout=layout).scan()
    for result_df, n_rows in [
        (spans(bucketed_numbers), 10),
        (coscan(bucketed_parents, bucketed_numbers, keys=["pk", "digit"]).to_df(), 10),
        (lookup(bucketed_parents.to_df(), bucketed_numbers, on="digit", key="pk"), 2),
    ]:
        assert (count_shuffles(result_df), result_df.count()) == (0, n_rows)


def test_lookup_on_bucketed_table_supports_skew_join(spark, warehouse, no_broadcast):
    layout = Layout("bucket", n_buckets=4)
    table = copy_table(
        warehouse, KeyedTable(spark.range(2000), "id"), "b.ids", layout=layout
    )
    probes_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, id % 2000) k", "hash(id) h"
    )
    with configured(spark, SKEW_SETTINGS):
        assert "skew=true" in get_final_plan(lookup(probes_df, table.scan(), key="k"))


@pytest.fixture(scope="module")
def copies(spark):
    value_schema = "xs array<double>, m map<string,string>, write_ts bigint"
    main_rows = [
        (1, [NAN], {"a": "1", "b": "2"}, 5),
        (2, [], {}, 5),
        (3, [1.0], None, 9),
        (4, [1.0, None], {"a": "2"}, 5),
        (5, None, None, 1),
    ]
    mirror_rows = [
        (1, [NAN], {"b": "2", "a": "1"}, 6),
        (2, None, {}, 5),
        (3, [2.0], {"a": "1"}, 8),
        (4, [1.0, 0.0], {"a": "1", "b": "9"}, 5),
        (6, [], None, 1),
    ]
    return (
        KeyedTable(create_df(spark, f"id int, {value_schema}", main_rows), "id"),
        KeyedTable(
            create_df(spark, f"mirror_id int, {value_schema}", mirror_rows), "mirror_id"
        ),
    )


def test_reconcile_reports_only_changed_or_missing_rows(copies):
    expected = [
        (2, "changed", ["xs"], "tie"),
        (3, "changed", ["xs", "m"], "main"),
        (4, "changed", ["xs", "m"], "tie"),
        (5, "only_main", [], None),
        (6, "only_mirror", [], None),
    ]
    assert_rows(reconcile(*copies), expected)


def test_repair_is_symmetric_and_idempotent(copies):
    main, mirror = copies
    repaired_df = repair(main, mirror)
    expected = [(2, None, {}, 5), (3, [1.0], None, 9), (4, [1.0, 0.0], {"a": "2"}, 5)]
    assert_rows(repaired_df.where("id BETWEEN 2 AND 4"), expected)
    assert_rows(repair(mirror, main), collect_sorted_rows(repaired_df))
    assert_rows(
        repair(KeyedTable(repaired_df, "id"), mirror), collect_sorted_rows(repaired_df)
    )
