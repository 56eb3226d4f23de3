"""Linear trends and one-step-ahead forecasts for tables whose last key column is a timestamp."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.clock import MICROS_PER_DAY, instant_micros
from keyloom.functions.columns import total
from keyloom.operators.series import Series
from keyloom.session import materialize
from keyloom.table import KeyedTable

# A forecast uses three lagged points. A span's last point is held out if at least four precede it.
_LOOK_BACK = 3
# Regularize toward linear extrapolation of the last step, the fallback without training data.
_PRIOR_WEIGHTS = np.array([1.0, 0.0, 0.0, 0.0])
_PRIOR_STRENGTH = 0.1
_NOISE_FLOOR = 0.01
_MAX_LOG_GROWTH = 5.0


@dataclass(frozen=True, eq=False)
class Forecast:
    """Forecasts of each span's held-out last point, with evaluation metrics.

    Attributes:
        predictions: The key of the held-out point, with ``previous``, ``actual`` and ``predicted``.
        weights: The fitted model weights.
        n_examples: The number of training examples.
        error: The mean absolute error of ``ln(1 + predicted)``, or None if there are no predictions.
        baseline_error: The same metric for a naive forecast that repeats ``previous``.
    """

    predictions: DataFrame
    weights: tuple[float, ...]
    n_examples: int
    error: float | None
    baseline_error: float | None


def fit_trends(table: KeyedTable, value_col: str, min_points: int = 3) -> DataFrame:
    """Fit a least-squares line per span, returning ``n_points``, ``mean``, ``slope_per_day``, ``r2``.

    A span with constant values has slope 0 and a null ``r2``.
    """
    by = table.key.span_prefix()
    df = table.rows.where(F.isnotnull(value_col))
    micros = instant_micros(df, table.key.columns[-1])
    # Center the timestamps: as doubles measured from the epoch, nearby times would lose precision.
    mean_micros = df.agg(F.avg(micros).cast("long")).scalar()
    points = df.select(
        *by, ((micros - mean_micros) / MICROS_PER_DAY).alias("_day"), value_col
    )
    has_variance = F.min(value_col) < F.max(value_col)
    fits = points.groupBy(*by).agg(
        F.count("*").alias("n_points"),
        F.avg(value_col).alias("mean"),
        F.when(has_variance, F.regr_slope(value_col, "_day"))
        .otherwise(0.0)
        .alias("slope_per_day"),
        F.when(has_variance, F.least(F.regr_r2(value_col, "_day"), F.lit(1.0))).alias(
            "r2"
        ),
    )
    return fits.where(F.col("n_points") >= min_points)


def forecast_last(table: KeyedTable, value_col: str) -> Forecast:
    """Hold out and forecast the last point of each cumulative series with at least five points.

    The model predicts log growth from two linear extrapolations, of the last step and of the last
    two steps, and from the forecast horizon. It is trained across all spans on every point with at
    least three predecessors and a successor, so held-out values never leak into a forecast. A
    forecast is at least the previous total, and ``1 + total`` grows by a factor of at most e^5.
    Negative values are ignored.
    """
    by = table.key.span_prefix()
    time_col = table.key.columns[-1]
    point = F.struct(
        instant_micros(table.rows, time_col).alias("micros"),
        F.col(value_col).alias("value"),
    )
    totals = table.rows.where(F.col(value_col) >= 0).select(
        *by, time_col, point.alias("_back_0")
    )
    offsets = {f"_back_{n}": -n for n in range(1, _LOOK_BACK + 2)} | {"_next": 1}
    points = Series.of(totals, by, time_col).shifted("_back_0", offsets).to_df()
    required_lag = F.when(F.isnull("_next"), _lag_column(_LOOK_BACK + 1)).otherwise(
        _lag_column(_LOOK_BACK)
    )
    examples = points.where(required_lag.isNotNull()).select(
        *by,
        time_col,
        _lag_column(1)["value"].alias("previous"),
        _lag_column(0)["value"].alias("actual"),
        F.array(*_features()).alias("_features"),
        F.isnull("_next").alias("_is_held_out"),
    )
    examples = materialize(examples, "examples")

    weights, n_examples = _fit_ridge(examples.where(~F.col("_is_held_out")))
    log_growth = sum(weight * F.get("_features", i) for i, weight in enumerate(weights))
    log_growth = F.least(F.greatest(log_growth, F.lit(0.0)), F.lit(_MAX_LOG_GROWTH))
    predicted = F.expm1(F.log1p("previous") + log_growth).alias("predicted")
    predictions = examples.where("_is_held_out").select(
        *by, time_col, "previous", "actual", predicted
    )
    errors = [
        F.avg(F.abs(F.log1p(c) - F.log1p("actual"))) for c in ("predicted", "previous")
    ]
    return Forecast(predictions, weights, n_examples, *predictions.agg(*errors).first())


def _lag_column(lag: int) -> Column:
    return F.col(f"_back_{lag}")


def _features() -> list[Column]:
    """Build a point's feature columns from its timestamp and the three preceding points."""
    previous = _lag_column(1)
    horizon = _lag_column(0)["micros"] - previous["micros"]

    def extrapolate_growth(start: Column) -> Column:
        rate = (previous["value"] - start["value"]) / (
            previous["micros"] - start["micros"]
        )
        return F.log1p(
            F.greatest(rate, F.lit(0.0)) * horizon / (1.0 + previous["value"])
        )

    short_term = extrapolate_growth(_lag_column(2))
    long_term = extrapolate_growth(_lag_column(3))
    horizon_ratio = horizon / (_lag_column(0)["micros"] - _lag_column(3)["micros"])
    return [
        short_term,
        long_term,
        short_term * horizon_ratio,
        long_term * horizon_ratio,
    ]


def _fit_ridge(examples: DataFrame) -> tuple[tuple[float, ...], int]:
    """Fit a weighted ridge regression: sum the normal equations in Spark, solve on the driver."""
    features = [F.get("_features", i) for i in range(len(_PRIOR_WEIGHTS))]
    log_growth = F.log1p("actual") - F.log1p("previous")
    # Errors increase with the expected growth, so down-weight fast-growing spans.
    weight = 1 / (_NOISE_FLOOR + features[0] + features[1])
    products = [
        total(weight * row * column)
        for row in features
        for column in [*features, log_growth]
    ]
    n_examples, *sums = examples.agg(F.count("*"), *products).first()
    equations = np.reshape(sums, (len(features), -1))
    gram = equations[:, :-1] + _PRIOR_STRENGTH * np.eye(len(features))
    moments = equations[:, -1] + _PRIOR_STRENGTH * _PRIOR_WEIGHTS
    return tuple(np.linalg.solve(gram, moments).tolist()), n_examples
