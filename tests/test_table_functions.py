"""Tests for user-defined table functions (UDTFs) called from SQL."""

import pyarrow as pa
import pytest

from keyloom import KeyedTable, register_table_function, with_history
from keyloom.operators.blocks import BLOCK_ROWS_SETTING
from keyloom.session import configured
from keyloom.tracker.viewing import milestones_passed
from tests.support import assert_rows, create_df, get_physical_plan


def test_udtf_receives_arrow_batches(spark):
    def count_rows(batch):
        return pa.record_batch({"unwanted": [0], "n_rows": [len(batch)]})

    register_table_function(spark, "batch_sizes", count_rows, "n_rows int")
    result_df = spark.sql(
        "SELECT * FROM batch_sizes(TABLE(SELECT id FROM range(0, 25000, 1, 1)))"
    )
    assert_rows(result_df, [(10_000,), (10_000,), (5000,)])
    assert "ArrowEvalPythonUDTF" in get_physical_plan(result_df)


@pytest.mark.parametrize("times", [0, 3])
def test_udtf_accepts_scalar_arguments_and_can_yield_multiple_batches(
    spark, numbers, times
):
    def repeat_batch(batch, n_copies, *, label):
        for copy in range(n_copies):
            yield batch.append_column("copy", pa.repeat(f"{label}{copy}", len(batch)))

    register_table_function(spark, "repeated", repeat_batch, "copy string, n bigint")
    sql = "SELECT * FROM repeated(TABLE(SELECT * FROM {t} WHERE n < {end}), {times}, label => 'c')"
    for end in (0, 2):
        result_df = spark.sql(sql, t=numbers.rows, end=end, times=times)
        assert_rows(
            result_df, [(f"c{copy}", n) for copy in range(times) for n in range(end)]
        )


@pytest.mark.parametrize("block_rows", [10_000, 4])
def test_with_history_crosses_block_boundaries(spark, block_rows):
    values = [None, 5, *[None] * 12, *(n * n % 31 for n in range(40))]
    span_rows = [(1, *row) for row in enumerate(values)]
    df = create_df(spark, "k int, t int, v int", [(2, 0, 99), *span_rows])
    with configured(spark, {BLOCK_ROWS_SETTING: block_rows}):
        result_df = with_history(KeyedTable(df, "k; t"), previous="v", highest="v")
    prior_maxima = [
        max(set(values[:t]) - {None}, default=None) for t in range(len(values))
    ]
    expected = [
        (1, t, *row) for t, row in enumerate(zip(values, [None, *values], prior_maxima))
    ]
    assert_rows(result_df, [*expected, (2, 0, 99, None, None)])


def test_reading_can_cross_zero_one_or_all_milestones():
    views = {
        "n_views": [99, 200, 500, 2**63 - 1],
        "highest_n_views": [None, 199, 1000, -5],
    }
    timestamps = dict.fromkeys(["read_at", "previous_read_at"], [0] * 4)
    result = milestones_passed(pa.record_batch(views | timestamps))
    milestones = result["milestone"].to_pylist()
    assert milestones[:4] == [200, 100, 200, 500] and milestones[51:] == [5 * 10**18]
