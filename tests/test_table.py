from datetime import datetime

import pytest
from pyspark.sql import functions as F

from keyloom import KeyedTable
from keyloom.functions.tokens import token_slice
from tests.support import (
    assert_rows,
    get_final_plan,
    create_df,
    roundtrip_parquet,
    collect_sorted_rows,
)


def test_missing_key_column_raises(numbers):
    with pytest.raises(ValueError, match="lack the key columns"):
        numbers.rekeyed("digit; missing")


def test_applies_filter_then_limit_then_projection_regardless_of_call_order(numbers):
    select_first = numbers.select("square").limit(3).where("n >= ?", 50)
    filter_first = numbers.where(F.col("n") >= 50).limit(3).select("n").select("square")
    assert (
        collect_sorted_rows(select_first.to_df())
        == collect_sorted_rows(filter_first.to_df())
        == [(2500,), (3600,), (4900,)]
    )


def test_count_respects_filters_and_limits(numbers):
    assert numbers.count() == 100
    assert numbers.where("n >= ?", 50).where("n < ?", 60).select("square").count() == 10
    assert (numbers.limit(0).count(), numbers.limit(500).count()) == (0, 100)


def test_limit_can_return_last_rows(numbers):
    assert_rows(numbers.limit(2, last=True).select("n").to_df(), [(89,), (99,)])


def test_bound_parameters_prevent_sql_injection(spark):
    # This sample SQL injection payload must be treated as a literal and match only itself.
    payload = "x' OR '1'='1 ${?}"
    table = KeyedTable(
        create_df(spark, "k string", [(payload,), ("?",), ("other",)]), "k"
    )
    assert_rows(
        table.where("k = ? OR k = '?' /* ? */", payload).to_df(), [(payload,), ("?",)]
    )


def test_mixed_type_parameters_bind_in_order(numbers):
    clause = "n > ? AND n < ? AND n <> ? AND array_contains(?, digit) AND hour(?) = ?"
    params = 10, 40, 21, {"1", "2"}, datetime(2024, 3, 10, 2, 30), 2
    result_df = numbers.where(clause, *params).select("n").to_df()
    assert_rows(result_df, [(11,), (12,), (22,), (31,), (32,)])


def test_parameter_count_mismatch_raises(numbers):
    with pytest.raises(ValueError, match="takes 2 values, but got 1"):
        numbers.where("n BETWEEN ? AND ?", 1)


def test_parameterized_scan_uses_predicate_pushdown_and_column_pruning(
    numbers, tmp_path
):
    parquet_table = KeyedTable(
        roundtrip_parquet(numbers.rows, tmp_path / "numbers"), numbers.key
    )
    plan = get_final_plan(parquet_table.select("square").where("n >= ?", 50).to_df())
    assert "GreaterThanOrEqual(n,50)" in plan
    assert "ReadSchema: struct<n:int,square:bigint>" in plan


def test_converts_rows_to_tuples_and_records(numbers):
    table = numbers.where("n = 3").select("square", "n + 1 AS next")
    assert table.as_tuples().first().asDict() == {"_1": 9, "_2": 4}
    record = {"digit": "3", "n": 3, "record": {"square": 9, "next": 4}}
    assert table.to_records().first().asDict(recursive=True) == record


def test_take_and_first(numbers):
    assert len({row.n for row in numbers.take(3)}) == 3
    assert numbers.take(0) == []
    assert numbers.where("false").first() is None


@pytest.mark.parametrize(
    ("selected", "levels"),
    [
        (["square"], [None]),
        (["square", "n"], ["n"]),
        (["n", "square", "digit"], ["digit", "n"]),
    ],
)
def test_selected_key_columns_become_the_index(numbers, selected, levels):
    indexed_df = numbers.select(*selected).to_indexed()
    assert (list(indexed_df.index.names), list(indexed_df.columns)) == (
        levels,
        ["square"],
    )
    assert len(indexed_df) == 100


def test_cached_scan_is_reused_and_unpersisted(numbers):
    with numbers.cached() as cached_table:
        assert "InMemoryTableScan" in get_final_plan(
            cached_table.where("n < ?", 5).to_df()
        )
        assert cached_table.count() == 100
    assert "InMemoryTableScan" not in get_final_plan(numbers.where("n < ?", 5).to_df())


def test_token_slices_are_disjoint_and_do_not_split_partitions(numbers):
    slices = [
        numbers.in_token_range(token_slice(n, 3)).to_df().collect() for n in range(3)
    ]
    assert sorted(row.n for rows in slices for row in rows) == list(range(100))
    assert sum(len({row.digit for row in rows}) for rows in slices) == 10
