"""Tests for theta sketch key overlap estimates, checked against sets and ranges of known size."""

import pytest
from pyspark.sql import functions as F

from keyloom.operators.sketches import key_overlaps, key_sketches, merge_sketches
from tests.support import assert_rows, create_df, roundtrip_parquet, collect_sorted_rows


def exact_overlap(left, right):
    return len(left & right), len(left - right), len(right - left), len(left | right)


def test_small_key_sets_are_counted_exactly_across_types(spark):
    key_dfs = {
        "b": create_df(
            spark, "name string, n int", [("", 1), ("a", 1), ("A", 1), ("a", None)] * 2
        ),
        "a": create_df(
            spark, "label string, m bigint", [("", 1), ("a", 1), ("a ", 1), ("a", 2)]
        ),
        "empty": create_df(spark, "name string, n int", []),
        "nulls": create_df(spark, "name string, n int", [(None, 1)]),
    }
    expected = [("a", "b", 2, 2, 1, 5), ("empty", "nulls", 0, 0, 0, 0)]
    for empty_set_name in ("empty", "nulls"):
        expected += [
            ("a", empty_set_name, 0, 4, 0, 4),
            ("b", empty_set_name, 0, 3, 0, 3),
        ]
    assert_rows(key_overlaps(key_sketches(key_dfs)), expected)


def test_high_cardinality_sketches_have_bounded_size_and_error(spark, tmp_path):
    bounds = {
        "a": (0, 3_000_000),
        "b": (2_000_000, 4_000_000),
        "c": (2_999_000, 3_001_000),
    }
    key_dfs = {
        name: spark.range(*key_range).selectExpr("string(id)")
        for name, key_range in bounds.items()
    }
    sketches_df = roundtrip_parquet(key_sketches(key_dfs), tmp_path / "sketches")
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 2.1e6
    for a, b, *estimates in key_overlaps(sketches_df).collect():
        (a_start, a_end), (b_start, b_end) = bounds[a], bounds[b]
        overlap = min(a_end, b_end) - max(a_start, b_start)
        expected = [overlap, a_end - a_start - overlap, b_end - b_start - overlap]
        assert estimates == pytest.approx(
            [*expected, sum(expected)], abs=sum(expected) / 100
        )


def test_incremental_sketch_merge_matches_full_recompute(spark):
    def build_sketches(start, end):
        return key_sketches(
            {"a": spark.range(start, end), "b": spark.range(start, end, 3)}, bits=8
        )

    merged_df = merge_sketches(
        build_sketches(0, 6000).union(build_sketches(3000, 9000)), bits=8
    )
    assert collect_sorted_rows(key_overlaps(merged_df, bits=8)) == collect_sorted_rows(
        key_overlaps(build_sketches(0, 9000), bits=8)
    )
