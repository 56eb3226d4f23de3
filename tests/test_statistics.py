"""Tests that compare size estimates, sketches and merged summaries with exact values."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.functions.tokens import token_slice
from keyloom.operators import profiles
from keyloom.operators.sizing import ShardBounds, estimate_sizes
from keyloom.operators.sketches import candidate_key_counts, hot_keys
from keyloom.operators.summaries import pooled_quantiles, roll_up
from tests.support import assert_rows, create_df


def test_profiles_handle_empty_table(grid):
    tables = [grid, grid.where("false").named("empty")]
    sizes = [
        ("empty", 0, 0, 0, 0, 0),
        ("grid", 16, 4, 208, 4, 52),
        ("total", 16, 4, 208, 4, 52),
    ]
    assert_rows(profiles.size_profile(tables), sizes)
    quantiles = [("empty", 500, 0, None), ("grid", 500, 4, 4)]
    assert_rows(profiles.partition_row_quantiles(tables, [500]), quantiles)
    estimates = [("empty", 1.0, 0, 0), ("grid", 1.0, 4, 16)]
    assert_rows(
        profiles.estimate_from_token_range(tables, token_slice(0, 1)), estimates
    )
    largest = [("grid", 1, "a|1", 4, 0.25), ("grid", 2, "a|2", 4, 0.25)]
    assert_rows(profiles.largest_partitions(tables, 2), largest)


def test_size_estimates_are_exact_beyond_double_precision(spark):
    n_partitions = 2**62 + 1
    range_width = 2**63 + 2**62 + 7
    ranges = [
        ("wide", str(-(2**63)), str(2**62 + 7), n_partitions, 1000),
        ("wide", "5", "-5", 9, 9),
        ("only", "x", "y", 3, 2**20),
        ("unusable", "+1", "2", 1, 1),
        ("unusable", "4", "4", 1, None),
    ]
    bounds_schema = "range_start string, range_end string"
    schema = (
        f"t string, {bounds_schema}, partitions_count long, mean_partition_size long"
    )
    expected = [
        (
            "wide",
            1,
            0.75,
            n_partitions * 2**64 // range_width,
            n_partitions * 1000 * 2**44 // range_width,
        ),
        ("only", 1, 1.0, 3, 3),
        ("unusable", 1, 0.0, 0, 0),
    ]
    assert_rows(estimate_sizes(create_df(spark, schema, ranges), ["t"]), expected)

    overflow_ranges = [("sliver", "0", "1", 1, 1), ("sliver", "1", "1", 0, 0)]
    with pytest.raises(Exception, match="exceeds a bigint for sliver"):
        estimate_sizes(create_df(spark, schema, ranges + overflow_ranges), ["t"]).agg(
            F.sum("est_keys")
        ).first()


def test_shard_counts_round_up(spark):
    cases = [(0, 0, 8), (900_000, 0, 9), (900_001, 0, 10), (1, 64 * 20 + 1, 21)]
    df = create_df(spark, "n_keys long, mb long", cases)
    assert_rows(df.select("*", ShardBounds().n_shards("n_keys", "mb")), cases)


def test_sketches_detect_hot_keys_and_estimate_cardinality(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 75 = 1 THEN -2 WHEN id % 10 > 0 THEN id END AS k"
    df = spark.range(0, 150_000, 1, 6).selectExpr(key_expr, "id % 2 AS parity")
    n_rows, n_keys = df.agg(F.count("k"), F.count_distinct("k")).first()

    estimates = {row.k: row for row in hot_keys(df, "k", 0.01).collect()}
    assert {key: row.total_rows for key, row in estimates.items()} == {
        -1: n_rows,
        -2: n_rows,
    }
    assert [estimates[-1].est_rows, estimates[-2].est_rows] == pytest.approx(
        [50_000, 2000], abs=n_rows / 1000
    )
    assert hot_keys(df.limit(0), "k", 0.01).count() == 0

    k_counts, parity_counts = candidate_key_counts(
        df, {"k": ["k"], "parity": ["parity"]}
    ).collect()
    assert tuple(k_counts) == ("k", n_rows, pytest.approx(n_keys, rel=0.03))
    assert tuple(parity_counts) == ("parity", 150_000, 2)


@pytest.mark.parametrize("centre", [0.0, 1e6])
def test_roll_up_matches_statistics_of_raw_values(spark, centre):
    rng = random.Random(5)
    samples = [
        [centre + rng.gauss(size, 2) for _ in range(size)] for size in (2, 3, 10, 40)
    ]
    rows = [(None, len(s), statistics.fmean(s), statistics.stdev(s)) for s in samples]
    rows += [
        (None, 0, 5.0, 1.0),
        (None, 9, math.nan, 1.0),
        ("one", 1, 2.0, 0.0),
        ("idle", 0, 0, 0),
    ]
    summaries_df = create_df(spark, "g string, n int, m double, s double", rows)
    pooled = [value for sample in samples for value in sample]
    expected = [(None, 6, statistics.fmean(pooled), statistics.stdev(pooled))]
    expected += [("one", 1, 2.0, None), ("idle", 1, None, None)]
    assert_rows(roll_up(summaries_df, ["g"], "n", "m", "s", F.count("*")), expected)


def test_constant_samples_have_zero_stddev(spark):
    summaries_df = create_df(
        spark, "g int, n long, m double", [(1, n, 0.1) for n in (3, 10**9, 7, 1)]
    )
    assert roll_up(summaries_df, ["g"], "n", "m", F.lit(0.0)).first().stddev == 0


def rank_bounds(
    value: float, samples: list[tuple], levels: list[float]
) -> tuple[float, float]:
    """Return the pooled CDF just below ``value`` and at ``value``, given ``(n, *knots)`` rows."""
    sizes = [size for size, *_ in samples]
    return tuple(
        np.average(
            [np.interp(x, knots, levels) for _, *knots in samples], weights=sizes
        )
        for x in (math.nextafter(value, -math.inf), value)
    )


def test_pooled_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(6)
    groups = {
        "varied": [
            (size, *sorted(rng.sample(range(99), 3))) for size in [1, 50, 10**7] * 20
        ],
        "identical": [(3, 0, 1, 100)] * 3000,
        "lumpy": [(10, 1, 1, 1), (7, 0, 1, 1e300), (5, 1e-300, 2e-300, 2)],
        None: [(1, 0, 5, 6)],
    }
    rows = [(group, *sample) for group, samples in groups.items() for sample in samples]
    rows += [
        ("unusable", 5, 2, 1, 3),
        ("unusable", 0, 1, 2, 3),
        ("lumpy", 99, 0, 1, math.inf),
    ]
    schema = "id int, g string, size long, low double, mid double, high double"
    summaries_df = create_df(
        spark, schema, [(row_id, *row) for row_id, row in enumerate(rows)]
    )
    knots = {0: "low", 0.5: "mid", 1: "high"}
    quantiles = pooled_quantiles(
        summaries_df, ["g"], "size", knots, [0.1, 0.5, 0.99]
    ).collect()
    assert len(quantiles) == 3 * len(groups)
    for row in quantiles:
        lower_rank, upper_rank = rank_bounds(row.value, groups[row.g], list(knots))
        assert lower_rank - 0.002 <= row.level <= upper_rank + 0.002
        assert row.n == sum(size for size, *_ in groups[row.g])


def test_small_sample_affects_quantile_when_pooled_with_large_sample(spark):
    rows = [(1, 10**9, 0.0, 1.0), (1, 2, 5.0, 6.0)]
    summaries_df = create_df(spark, "g int, size long, low double, high double", rows)
    median = pooled_quantiles(
        summaries_df, ["g"], "size", {0: "low", 1: "high"}, [0.5]
    ).first()
    assert median.value == pytest.approx(0.5 + 1e-9, abs=1e-12)
