import random
import statistics
from datetime import datetime, timedelta

import pandas as pd
import pytest

from keyloom import (
    KeyedTable,
    apply_to_spans,
    describe_spans,
    fold_spans,
    span_pages,
    spans,
)
from keyloom.operators.blocks import BLOCK_ROWS_SETTING
from keyloom.operators.calculations import Interpolation, Smoothing
from keyloom.operators.spans import span_medians
from keyloom.session import configured
from tests.support import assert_rows, create_df


def test_spans_with_map_column_are_in_clustering_order(numbers):
    rows_by_digit = {row.digit: row.rows for row in spans(numbers).collect()}
    assert len(rows_by_digit) == 10
    assert [row.n for row in rows_by_digit["4"]] == list(range(4, 100, 10))
    assert rows_by_digit["4"][0].notes == {"n": "4"}


def test_spans_support_composite_keys(grid):
    assert [len(row.rows) for row in spans(grid).collect()] == [2] * 8
    by_site_df = spans(grid.select("day", "hour").where("seq = 1"), "site")
    assert_rows(by_site_df, [(site, [(1, 1), (1, 2), (2, 1), (2, 2)]) for site in "ab"])


def test_string_clustering_keys_sort_in_byte_order(spark):
    sorted_names = ["", "12", "2", "Z", "a", "ｚ", "\U0001f600"]
    df = create_df(
        spark, "k int, name string", [(1, name) for name in reversed(sorted_names)]
    )
    assert (
        spans(KeyedTable(df, "k; name")).select("rows.name").first()[0] == sorted_names
    )


def test_empty_table_has_no_spans(numbers):
    assert spans(numbers.where("false")).count() == 0


def test_pages_cover_entire_span_in_order(numbers, small_blocks):
    pages_df = span_pages(numbers.select("n"), page_rows=4).where("digit = '7'")
    expected = [(0, [7, 17, 27, 37]), (1, [47, 57, 67, 77]), (2, [87, 97])]
    assert_rows(pages_df.select("page_no", "rows.n"), expected)


def test_describe_spans_reports_first_and_last_non_missing_values(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, 9.0),
        ("a", 3, 4.0),
        ("a", 4, float("nan")),
        ("b", 1, None),
    ]
    report_df = describe_spans(
        KeyedTable(create_df(spark, "k string, t int, v double", rows), "k; t")
    )
    assert report_df.columns == [
        "k",
        "n_rows",
        "first_t",
        "last_t",
        "v_filled",
        "first_v",
        "last_v",
    ]
    assert_rows(report_df, [("a", 4, 1, 4, 2, 9.0, 4.0), ("b", 1, 1, 1, 0, None, None)])


def test_apply_to_spans_passes_sorted_indexed_dataframes(numbers):
    def get_last_diff(pdf: pd.DataFrame) -> pd.DataFrame:
        assert pdf.index.names == ["digit", "n"]
        return pdf.diff().tail(1).reset_index()

    diffs_df = apply_to_spans(
        numbers.select("square"), get_last_diff, "digit string, n int, square long"
    )
    assert_rows(
        diffs_df, [(str(n % 10), n, n * n - (n - 10) ** 2) for n in range(90, 100)]
    )


def test_apply_to_spans_does_not_split_large_span_by_default(spark):
    def count_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n_rows": [len(pdf)]})

    table = KeyedTable(spark.range(1_000_001).selectExpr("0 AS k", "id"), "k; id")
    assert_rows(apply_to_spans(table, count_rows, "n_rows long"), [(1_000_001,)])


def test_frame_rows_splits_span_into_consecutive_batches(numbers, small_blocks):
    def list_index_values(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"ns": [pdf.index.get_level_values("n").tolist()]})

    batches_df = apply_to_spans(
        numbers.select("square"), list_index_values, "ns array<int>", frame_rows=4
    )
    expected = [[3, 13, 23, 33], [43, 53, 63, 73], [83, 93]]
    assert_rows(batches_df.where("ns[0] % 10 = 3"), [(ns,) for ns in expected])


def test_span_medians_returns_lower_median(spark, small_blocks):
    series = {
        "hot": [n * n % 97 for n in range(150)],
        "even": [4, None, 1],
        "none": [None],
    }
    rows = [(k, t, v) for k, values in series.items() for t, v in enumerate(values)]
    medians_df = span_medians(
        KeyedTable(create_df(spark, "k string, t int, v int", rows), "k; t"), "v"
    )
    assert_rows(
        medians_df, [("hot", statistics.median_low(series["hot"])), ("even", 1)]
    )


@pytest.mark.parametrize(
    ("block_rows", "batch_rows"), [(10_000, 10_000), (10_000, 3), (11, 4)]
)
def test_fold_result_is_independent_of_block_and_batch_size(
    spark, block_rows, batch_rows
):
    rng, rows, expected = random.Random(2), [], []
    for key, length in {"hot": 120, "pair": 2, "lone": 1}.items():
        previous = smoothed = None
        for pos in range(length):
            value = rng.choice([0, -5, 2**53 + 1, rng.randrange(1000)])
            smoothed = float(value) if pos == 0 else 0.3 * value + 0.7 * smoothed
            rows.append((key, pos * 10, value))
            expected.append(
                (key, pos * 10, pos, None if pos == 0 else value - previous, smoothed)
            )
            previous = value
    rng.shuffle(rows)
    table = KeyedTable(
        create_df(spark, "k string, t int, v bigint", rows), "k; t"
    ).select("v")
    batch_setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    with configured(spark, {BLOCK_ROWS_SETTING: block_rows, batch_setting: batch_rows}):
        assert_rows(fold_spans(table, Smoothing("v", 0.3)), expected)


def test_fold_preserves_precision_of_nullable_integers(spark, small_blocks):
    class RunningTotal:
        schema = "so_far bigint"

        def apply(self, pdf, before, after):
            return {"so_far": pdf["v"].fillna(0).cumsum() + (before or 0)}

        def summarize(self, pdf):
            return int(pdf["v"].sum())

        def merge(self, earlier, later):
            return earlier + later

    large_int = 2**53 + 1
    df = create_df(
        spark,
        "k int, t int, v long",
        [(1, t, large_int if t % 2 else None) for t in range(30)],
    )
    totals_df = fold_spans(KeyedTable(df, "k; t"), RunningTotal())
    assert_rows(totals_df, [(1, t, (t + 1) // 2 * large_int) for t in range(30)])


@pytest.mark.parametrize("block_rows", [10_000, 7])
def test_fold_passes_indexed_batch_with_large_preceding_and_following_summaries(
    spark, block_rows
):
    class SpanConcatenation:
        schema = "whole string"

        def apply(self, pdf, before, after):
            assert pdf.index.names == ["k", "t"] and pdf.index.is_monotonic_increasing
            return {
                "whole": [(before or "") + self.summarize(pdf) + (after or "")]
                * len(pdf)
            }

        def summarize(self, pdf):
            return "".join(pdf["v"])

        def merge(self, earlier, later):
            return earlier + later

    rows = [(1, t, f"{t:0200d}") for t in range(60)]
    table = KeyedTable(create_df(spark, "k int, t int, v string", rows[::-1]), "k; t")
    with configured(spark, {BLOCK_ROWS_SETTING: block_rows}):
        result_df = fold_spans(table, SpanConcatenation())
    assert_rows(result_df, [(1, t, "".join(v for *_, v in rows)) for t in range(60)])


def test_interpolates_by_time_across_multiple_batches(spark, small_blocks):
    def make_timestamp(n):
        return datetime(2024, 3, 10) + timedelta(microseconds=n * n)

    observed = {2: 4.0, 30: float("inf"), 31: float("nan"), 70: 4900.0}
    points = [(1, make_timestamp(n), observed.get(n)) for n in range(80)]
    df = create_df(spark, "k int, at timestamp_ntz, v double", points)
    result_df = fold_spans(KeyedTable(df, "k; at"), Interpolation({"v": "v_est"}))
    in_range_rows = [
        (1, make_timestamp(n), float(n * n), int(2 < n < 70)) for n in range(2, 71)
    ]
    assert_rows(
        result_df,
        in_range_rows
        + [(1, make_timestamp(n), None, 0) for n in (0, 1, *range(71, 80))],
    )
