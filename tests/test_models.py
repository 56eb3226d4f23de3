"""Tests for trends, forecasting, shape clustering and anomaly detection on synthetic series."""

import random
from datetime import datetime, timedelta

import pytest

from keyloom import KeyedTable
from keyloom.operators.anomalies import flag_anomalies
from keyloom.operators.shapes import cluster_shapes
from keyloom.operators.trends import fit_trends, forecast_last
from tests.support import assert_rows, create_df, collect_sorted_rows

START = datetime(2024, 3, 1)


def make_series_table(spark, series, step=timedelta(days=1)):
    rows = [
        (k, START + n * step, v)
        for k, values in series.items()
        for n, v in enumerate(values)
    ]
    return KeyedTable(
        create_df(spark, "k string, at timestamp_ntz, v bigint", rows), "k; at"
    )


def test_fit_trends_is_exact_at_microsecond_resolution(spark):
    series = {
        "line": [1, None, 3, 4],
        "flat": [7, 7, 7],
        "peak": [0, 3, 0],
        "short": [1, 2],
    }
    trends_df = fit_trends(
        make_series_table(spark, series, timedelta(microseconds=1)), "v"
    )
    expected = [("line", 3, 8 / 3, 864e8, 1.0), ("flat", 3, 7.0, 0.0, None)]
    assert_rows(trends_df.where("k <> 'peak'"), expected)
    assert trends_df.where("k = 'peak'").first().r2 == pytest.approx(0)


def test_forecast_beats_naive_baseline_without_holdout_leakage(spark):
    rng = random.Random(7)
    series = {
        f"s{n}": [int(90 * t ** (0.5 + n / 40)) for t in range(8)] for n in range(60)
    }
    series |= {
        "flat": [0] * 6,
        "falling": [9, 8, None, 7, -1, 6, 5],
        "short": [1, 2, 3, -4, 5],
    }
    forecast = forecast_last(make_series_table(spark, series), "v")
    # Training uses every point with three lagged values, except the last point of each series.
    assert forecast.n_examples == 60 * 4 + 2 + 1
    assert forecast.error < 0.3 * forecast.baseline_error
    assert (
        forecast.predictions.where("predicted BETWEEN 0 AND 1e6").count()
        == len(series) - 1
    )

    perturbed_series = {
        key: [*values[:-1], rng.randrange(10**9)] for key, values in series.items()
    }
    perturbed_predictions_df = forecast_last(
        make_series_table(spark, perturbed_series), "v"
    ).predictions
    assert_rows(
        perturbed_predictions_df.drop("actual"),
        collect_sorted_rows(forecast.predictions.drop("actual")),
    )


def test_cluster_shapes_separates_late_steady_and_early_growth(spark):
    exponents = {"late": 4, "steady": 1, "early": 0.2}
    series = {
        f"{shape} {n}": [
            int(1000 * (t / 12) ** (exponent * (1 + n / 50))) for t in range(13)
        ]
        for shape, exponent in exponents.items()
        for n in range(10)
    }
    clusters = cluster_shapes(
        make_series_table(spark, series | {"flat": [3] * 9, "short": [1, 2]}), "v"
    )
    expected = [(key, list(exponents).index(key.split()[0])) for key in series]
    assert_rows(clusters.members.select("k", "shape_no"), expected)
    assert clusters.centres[1] == pytest.approx((0.25, 0.5, 0.75), abs=0.05)


def test_cluster_shapes_handles_fewer_distinct_points_than_clusters(spark):
    series = {"a": range(9), "b": range(0, 18, 2), "c": [0] * 8 + [5]}
    clusters = cluster_shapes(make_series_table(spark, series), "v", n_starts=2)
    steady_growth = (0.25, 0.5, 0.75, 1)
    assert_rows(
        clusters.members,
        [("a", *steady_growth), ("b", *steady_growth), ("c", 0.0, 0.0, 0.0, 0)],
    )


def test_flag_anomalies_distinguishes_glitches_from_bursts_and_moderation(
    spark, small_blocks
):
    def make_linear_series(**overrides):
        return [overrides.get(f"at{t}", 100 + 3 * t) for t in range(20)]

    series = {
        "calm": make_linear_series(at4=None),
        "tiny": [0, 0, 0, 1, 1, 3, 3, 7, 8, 12],
        "lone": [5],
        "glitchy": make_linear_series(at1=0, at7=1210, at13=0, at14=0, at18=1540),
        "edges": make_linear_series(at0=1000, at19=0),
        "burst": [
            value * (1 if t < 10 else 5) for t, value in enumerate(make_linear_series())
        ],
        "moderated": [
            value - (0 if t < 10 else 25)
            for t, value in enumerate(make_linear_series())
        ],
        "purged": [
            value - (0 if t < 10 else 110)
            for t, value in enumerate(make_linear_series())
        ],
        "open": make_linear_series(at19=1570),
    }
    anomalies_df = flag_anomalies(make_series_table(spark, series), "v")
    glitches = [("glitchy", t, "dropout") for t in (1, 13, 14)] + [
        ("edges", 19, "dropout")
    ]
    glitches += [
        ("glitchy", 7, "spike"),
        ("glitchy", 18, "spike"),
        ("edges", 0, "spike"),
    ]
    non_glitches = [
        ("burst", 10, "burst"),
        ("moderated", 10, "moderation"),
        ("purged", 10, "moderation"),
    ]
    non_glitches += [("open", 19, "unconfirmed")]
    expected = [(*row, True) for row in glitches] + [
        (*row, False) for row in non_glitches
    ]
    assert_rows(
        anomalies_df.selectExpr("k", "day(at) - 1", "verdict", "is_glitch"), expected
    )
