"""Custom aggregates return one row per span, regardless of how the span is split and merged."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark import TaskContext

from keyloom import KeyedTable, aggregate_spans
from keyloom.operators.measures import Coverage, Spread
from keyloom.session import configured
from tests.support import (
    assert_rows,
    create_df,
    roundtrip_parquet,
    get_operator_row_counts,
    collect_sorted_rows,
)

HOUR = timedelta(hours=1)
ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def make_tracing_aggregate():
    """Return an aggregate that reports the row count, max chunk size and max merges per task."""

    class TracingAggregate:
        schema = "n_rows bigint, largest_piece bigint, most_merges bigint"

        def summarize(self, rows):
            assert rows.index.is_monotonic_increasing and len(rows)
            return len(rows), len(rows), Counter()

        def merge(self, left, right):
            task_merges = Counter([TaskContext.get().taskAttemptId()])
            return (
                left[0] + right[0],
                max(left[1], right[1]),
                left[2] + right[2] + task_merges,
            )

        def finish(self, state):
            max_merges = max(state[2].values(), default=0)
            return {
                "n_rows": state[0],
                "largest_piece": state[1],
                "most_merges": max_merges,
            }

    return TracingAggregate()


def brute_force_summary(readings):
    hours = {(ts - datetime(1970, 1, 1)) // HOUR for ts in readings}
    coverage = (hour in hours for hour in range(min(hours), max(hours) + 1))
    runs = [(covered, len(list(group))) for covered, group in groupby(coverage)]
    longest_runs = [
        max((n for covered, n in runs if covered == flag), default=0)
        for flag in (True, False)
    ]
    values = [value for value in readings.values() if value is not None]
    mean = float(statistics.mean(values)) if values else None
    stddev = statistics.stdev(values) if values[1:] else None
    return len(readings), len(hours), *longest_runs, mean, stddev


@pytest.mark.parametrize(
    ("n_tasks", "batch_rows", "options"),
    [
        (1, 10_000, {}),
        (5, 7, {"piece_rows": 3}),
        (9, 50, {"piece_rows": 1, "fan_in": 2}),
    ],
    ids=["uncut", "rows and states", "tree"],
)
def test_measures_are_independent_of_partitioning(spark, n_tasks, batch_rows, options):
    rng = random.Random(3)
    start = datetime(1969, 12, 28)
    values_by_key = {
        "hot": [rng.choice([None, -7, 2**62, rng.randrange(99)]) for _ in range(400)],
        "close": [2**62 + n % 2 for n in range(30)],
        "equal": [2**53 + 1] * 20,
        "one": [None, 5],
        "none": [None],
    }
    spans = {
        key: dict(
            zip(
                (start + n * HOUR / 3 for n in rng.sample(range(900), len(values))),
                values,
            )
        )
        for key, values in values_by_key.items()
    }
    rows = [(key, *reading) for key, span in spans.items() for reading in span.items()]
    rows = create_df(spark, "k string, at timestamp_ntz, v bigint", rows).repartition(
        n_tasks
    )
    with configured(spark, {ARROW_BATCH_SIZE_CONF: batch_rows}):
        result_df = aggregate_spans(
            KeyedTable(rows, "k; at"), Coverage(HOUR), Spread("v"), **options
        )
        assert_rows(
            result_df,
            [(key, *brute_force_summary(span)) for key, span in spans.items()],
        )
        assert result_df.where("k = 'equal'").first().stddev == 0


def test_large_span_is_preaggregated_before_shuffle_and_returns_one_row(spark):
    df = spark.range(0, 1_200_001, numPartitions=6).selectExpr("'hot' AS k", "id")
    result_df = aggregate_spans(KeyedTable(df, "k; id"), make_tracing_aggregate())
    assert sum(get_operator_row_counts(result_df, "Exchange")) < 10
    assert_rows(result_df.drop("most_merges"), [("hot", 1_200_001, 10_000)])


def test_tree_aggregation_limits_merges_per_task(spark):
    table = KeyedTable(
        spark.range(0, 6400, numPartitions=64).selectExpr("0 AS k", "id"), "k; id"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        flat, tree = (
            aggregate_spans(table, make_tracing_aggregate(), fan_in=n).first()
            for n in (64, 3)
        )
    assert flat.n_rows == tree.n_rows == 6400
    assert tree.most_merges < 40 < flat.most_merges


def test_incremental_aggregation_matches_full_recompute(numbers, tmp_path):
    def aggregate_squares(condition, **options):
        squares = numbers.select("square").where(condition)
        return aggregate_spans(squares, Spread("square"), **options)

    summary_df = roundtrip_parquet(
        aggregate_squares("n < 7", state="state"), tmp_path / "summary"
    )
    for batch_filter in ("n BETWEEN 7 AND 60", "n IN (61, 62)"):
        summary_df = aggregate_squares(batch_filter, state="state", earlier=summary_df)
    assert collect_sorted_rows(summary_df.drop("state")) == collect_sorted_rows(
        aggregate_squares("n < 63")
    )


def test_handles_key_prefixes_limits_and_empty_tables(grid):
    def count_span_rows(table, **options):
        return aggregate_spans(table, make_tracing_aggregate(), **options).drop(
            "largest_piece", "most_merges"
        )

    assert_rows(
        count_span_rows(grid.where("site = 'a'"), by=["site", "day"]),
        [("a", 1, 4), ("a", 2, 4)],
    )
    assert_rows(count_span_rows(grid.limit(5), by="site"), [("a", 5), ("b", 5)])
    assert_rows(count_span_rows(grid.where("seq > 9")), [])
    with pytest.raises(ValueError, match="Give an aggregate"):
        aggregate_spans(grid)
