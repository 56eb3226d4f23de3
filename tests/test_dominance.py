"""Check counts of preceding rows with greater values against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom import KeyedTable, count_greater_before
from keyloom.operators import dominance
from keyloom.operators.blocks import BLOCK_ROWS_SETTING
from keyloom.session import configured
from tests.support import assert_rows, create_df


def brute_force_dominance_counts(values):
    return [
        sum(
            None not in (earlier, value) and earlier > value
            for earlier in values[:index]
        )
        for index, value in enumerate(values)
    ]


@settings(max_examples=100)
@given(st.integers(0, 70).flatmap(lambda n: st.permutations(range(n))))
def test_greater_before_matches_brute_force(ranks):
    assert dominance.greater_before(
        np.array(ranks, np.int64)
    ).tolist() == brute_force_dominance_counts(ranks)


@pytest.mark.parametrize(
    ("block_rows", "batch_rows"), [(10_000, 10_000), (25, 7), (2, 10_000)]
)
def test_counts_are_exact_across_block_and_batch_sizes(spark, block_rows, batch_rows):
    rng = random.Random(5)
    strings = [None, "", "10", "2", "Z", "a", "ｚ", "\U0001f600"]
    spans = {
        "tied": rng.choices(strings, k=300),
        "scattered": [str(rng.random()) for _ in range(200)],
        "rising": [f"{n:03d}" for n in range(90)],
        "falling": [f"{n:03d}" for n in reversed(range(90))],
        "flat": ["same"] * 90,
        "short": ["b", "a"],
    }
    rows = [
        (key, 3 * n - 50, value)
        for key, values in spans.items()
        for n, value in enumerate(values)
    ]
    rng.shuffle(rows)
    table = KeyedTable(create_df(spark, "k string, t int, v string", rows), "k; t")
    batch_size_conf = "spark.sql.execution.arrow.maxRecordsPerBatch"
    with configured(
        spark, {BLOCK_ROWS_SETTING: block_rows, batch_size_conf: batch_rows}
    ):
        expected = [
            (key, *counts)
            for key in spans
            for counts in enumerate(brute_force_dominance_counts(spans[key]))
        ]
        assert_rows(count_greater_before(table.select("k"), "v"), expected)


def test_large_span_is_sorted_in_bounded_blocks(spark, monkeypatch):
    original_greater_before = dominance.greater_before

    def bounded_greater_before(ranks):
        assert len(ranks) < 100_000
        return original_greater_before(ranks)

    monkeypatch.setattr(dominance, "greater_before", bounded_greater_before)
    # Values are constant within each group of 1,000 rows and decrease between groups.
    df = spark.range(400_000).selectExpr("0 AS k", "id", "-(id div 1000) AS v")
    counts_df = count_greater_before(KeyedTable(df, "k; id"), "v")
    assert (
        counts_df.where("n_earlier = id AND n_greater = -1000 * v").count() == 400_000
    )


def test_empty_table_returns_no_rows(numbers):
    assert_rows(count_greater_before(numbers.where("n < 0"), "square"), [])
