import random

import pytest
from pyspark.sql import functions as F

from keyloom import KeyedTable, Summary, lookup, lookup_as_of, lookup_by_code
from keyloom.operators.lookup import MAX_PUSHED_KEYS, narrowed_to
from keyloom.session import configured
from tests.support import (
    assert_rows,
    get_final_plan,
    create_df,
    roundtrip_parquet,
    get_operator_row_counts,
)

SKEW_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": 64,
}


@pytest.fixture(scope="module")
def requests(spark):
    return create_df(
        spark,
        "digit string, n int",
        [("1", 1), ("1", 1), ("1", 2), ("z", 0), (None, 0)],
    )


def test_full_key_lookup_drops_unmatched_rows_or_returns_null(requests, numbers):
    matched = [("1", 1, (1,))] * 2
    assert_rows(lookup(requests, numbers.select("square")), matched)
    unmatched = [("1", 2, None), ("z", 0, None), (None, 0, None)]
    assert_rows(
        lookup(requests, numbers.select("square"), how="left"), matched + unmatched
    )


def test_prefix_lookup_drops_unmatched_rows_or_returns_empty_array(requests, numbers):
    partition_rows = [(n,) for n in range(1, 100, 10)]
    matched = [
        ("1", 1, partition_rows),
        ("1", 1, partition_rows),
        ("1", 2, partition_rows),
    ]
    assert_rows(lookup(requests, numbers.select("n"), on="digit"), matched)
    result_df = lookup(requests, numbers.select("n"), on="digit", how="left")
    assert_rows(result_df, [*matched, ("z", 0, []), (None, 0, [])])


def test_lookup_keeps_matches_with_null_values(requests, numbers):
    assert_rows(lookup(requests, numbers.select("notes")), [("1", 1, (None,))] * 2)


@pytest.mark.parametrize("trimmed_by_spark", [1000, 1])
def test_limit_caps_matches_per_key(spark, numbers, trimmed_by_spark):
    probe_df = create_df(spark, "digit string", [("3",)])
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": trimmed_by_spark}
    ):
        for limited_table, expected in [
            (numbers.limit(2), [3, 13]),
            (numbers.limit(2, last=True), [83, 93]),
            (numbers.limit(0), []),
        ]:
            result_df = lookup(probe_df, limited_table, on="digit", how="left")
            assert_rows(result_df.select("found.n"), [(expected,)])


def test_limit_is_applied_before_shuffle(requests, numbers):
    plan = get_final_plan(lookup(requests, numbers.limit(2), on="digit"))
    assert "row_number(), 2, Partial" in plan


def test_chained_lookups_accept_key_expressions_of_different_types(spark, numbers):
    join_key = [(F.col("id") % 10).cast("string"), "id"]
    squares_df = lookup(spark.range(11), numbers, key=join_key, into="a")
    join_key = [(F.col("a.square") % 10).cast("string"), "a.square"]
    result_df = lookup(squares_df, numbers, key=join_key, into="b").select(
        "id", "b.square"
    )
    assert_rows(result_df, [(n, n**4) for n in range(10)])


def test_keys_requiring_lossy_cast_do_not_match(spark, numbers):
    probe_df = create_df(
        spark, "digit string, n double", [("1", 1.0), ("1", 1.5), ("1", 2.0**32 + 1)]
    )
    assert_rows(lookup(probe_df, numbers).select("n"), [(1.0,)])


def test_lookup_by_code_derives_join_key_with_python_function(spark, numbers):
    def parse_key(batch):
        return batch["code"].str.extract(r"(\d)-(\d+)").astype({1: "Int32"})

    codes_df = create_df(
        spark, "code string", [("2-12",), ("2-13",), ("bad",), (None,)]
    )
    result_df = lookup_by_code(
        codes_df, numbers.select("square"), parse_key, ["code"], how="left"
    )
    null_key = (None, None)
    expected = [("2-12", ("2", 12), (144,)), ("2-13", ("2", 13), None)]
    assert_rows(result_df, [*expected, ("bad", null_key, None), (None, null_key, None)])


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"on": "site"}, "partition key"),
        ({"on": ["day", "site"]}, "ordered prefix"),
        ({"key": "site"}, "need 4 values"),
        ({"how": "full"}, "one of"),
        ({"into": "seq"}, "already has"),
    ],
)
def test_lookup_rejects_invalid_options(grid, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        lookup(grid.rows, grid, **options)


def test_lookup_as_of_matches_brute_force(spark, small_blocks):
    rng = random.Random(3)
    records = {
        (rng.choice("aab"), rng.randrange(40)): rng.choice([None, 1, 2])
        for _ in range(25)
    }
    times = [None, 20, 20, 20, *range(-1, 42, 3)]
    probes = [(n, rng.choice([*"aaabc", None]), rng.choice(times)) for n in range(80)]
    expected = []
    for n, key, ts in probes:
        candidates = [
            (t, records[k, t])
            for k, t in records
            if k == key and ts is not None and t <= ts
        ]
        expected.append((n, key, ts, max(candidates, default=None)))

    df = create_df(
        spark,
        "k string, t int, v int",
        [(*key, value) for key, value in records.items()],
    )
    table = KeyedTable(df, "k; t").select("t", "v")
    duplicated_df = create_df(spark, "id int, k string, at int", probes * 2)
    assert_rows(lookup_as_of(duplicated_df, table, "at", once_by="id"), expected)
    assert_rows(
        lookup_as_of(duplicated_df, table, "at", how="inner"),
        [row for row in expected if row[-1]] * 2,
    )


def test_large_table_is_prefiltered_only_for_small_key_sets(spark, tmp_path):
    df = spark.range(100_000).selectExpr("id % 5000 AS k", "id AS n")
    table = KeyedTable(roundtrip_parquet(df, tmp_path / "rows"), "k; n")

    small_subset = narrowed_to(
        table, create_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    )
    assert "In(k, [1,2])" in get_final_plan(small_subset.to_df()).replace(
        "[2,1]", "[1,2]"
    )
    assert small_subset.count() == 2 * 20
    larger_subset = narrowed_to(table, spark.range(2 * MAX_PUSHED_KEYS), key="id")
    assert larger_subset.count() == 2 * MAX_PUSHED_KEYS * 20
    assert narrowed_to(table, spark.range(10**7), key="id") is table


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, no_broadcast):
    lookup_df = spark.range(4000).selectExpr("id % 2000 AS k", "id AS n")
    probe_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, id % 2000) k", "hash(id) h"
    )
    with configured(spark, SKEW_SETTINGS):
        result_df = lookup(
            probe_df, Summary(KeyedTable(lookup_df, "k; n"), n=F.count("*")), on="k"
        )
        assert "skew=true" in get_final_plan(
            result_df.groupBy("k").agg(F.sum("found.n"), F.sum("h"))
        )


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    df = spark.range(100_000).selectExpr(
        "id div 20 AS k", "id % 20 AS n", "xxhash64(id) AS v"
    )
    return KeyedTable(
        roundtrip_parquet(df, tmp_path_factory.mktemp("large") / "rows"), "k; n"
    )


def test_prefix_lookup_aggregates_only_requested_keys(spark, large, no_broadcast):
    result_df = lookup(
        spark.range(30_000).selectExpr("id % 3 AS k"), large.select("n"), on="k"
    )
    assert (
        max(
            get_operator_row_counts(
                result_df.select(F.size("found")), "ObjectHashAggregate"
            )
        )
        == 3
    )


def test_rows_with_null_join_key_are_not_shuffled(spark, large, no_broadcast):
    probe_df = spark.range(40_000).selectExpr(
        "if(id % 4 = 0, id div 8, NULL) AS k", "0L AS n"
    )
    result_df = lookup(probe_df, large.where("n = 0"), how="left")
    assert max(get_operator_row_counts(result_df, "Exchange")) == 10_000
    assert tuple(result_df.agg(F.count("*"), F.count("found")).first()) == (
        40_000,
        10_000,
    )


def test_join_keys_filter_scan_when_broadcast_is_disabled(spark, large, no_broadcast):
    result_df = lookup(
        spark.range(100).selectExpr("int(id) AS k", "id % 20 AS n"), large
    )
    assert max(get_operator_row_counts(result_df, "Exchange")) < 2 * 100 * 20
    assert result_df.count() == 100
