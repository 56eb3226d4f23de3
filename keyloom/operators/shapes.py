"""Cluster cumulative time series by the shape of their growth curves."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.clock import instant_micros
from keyloom.operators.joins import splittable_join
from keyloom.session import run_concurrently, materialize
from keyloom.table import KeyedTable

_PARTS = 4
SHARES = tuple(f"share_{part}" for part in range(1, _PARTS))

Centroid = tuple[float, ...]


@dataclass(frozen=True, eq=False)
class ShapeClusters:
    """Spans with their ``SHARES`` and ``shape_no``, plus the centroids indexed by ``shape_no``."""

    members: DataFrame
    centres: list[Centroid]


def growth_shares(table: KeyedTable, value_col: str, min_points: int) -> DataFrame:
    """Compute the fraction of total growth reached after each quarter of a span's duration.

    Spans with no net growth or fewer than ``min_points`` non-null values are excluded.
    """
    prefix = table.key.span_prefix()
    df = table.rows.where(F.isnotnull(value_col))
    points = df.select(
        *prefix, instant_micros(df, table.key.columns[-1]).alias("_time"), value_col
    )
    span_stats = (
        points.groupBy(*prefix)
        .agg(
            F.count("*").alias("_n_points"),
            F.min("_time").alias("_start"),
            F.max("_time").alias("_end"),
            F.min_by(value_col, "_time").alias("_first"),
            F.max_by(value_col, "_time").alias("_last"),
        )
        .where((F.col("_n_points") >= min_points) & (F.col("_last") > F.col("_first")))
    )
    elapsed = F.col("_time") - F.col("_start")
    duration = F.col("_end") - F.col("_start")
    first, last = F.max("_first"), F.max("_last")
    shares = []
    for part, name in enumerate(SHARES, start=1):
        cutoff_value = F.max_by(
            value_col, F.when(elapsed * _PARTS <= duration * part, elapsed)
        )
        shares.append(
            (_safe_subtract(cutoff_value, first) / _safe_subtract(last, first)).alias(
                name
            )
        )
    return splittable_join(points, span_stats, prefix).groupBy(*prefix).agg(*shares)


def cluster_shapes(
    table: KeyedTable,
    value_col: str,
    n_clusters: int = 3,
    min_points: int = 8,
    n_starts: int = 6,
) -> ShapeClusters:
    """Run k-means on the spans' :func:`growth_shares`, keeping the best of ``n_starts`` runs.

    Clusters are numbered from 0 by their mean share at the midpoint, so late growth comes first.
    """
    shares_df = materialize(growth_shares(table, value_col, min_points), "shares")
    if shares_df.isEmpty():
        return ShapeClusters(shares_df.withColumn("shape_no", F.lit(0)), [])
    features = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(
        shares_df
    )
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-3)
        for seed in range(n_starts)
    ]
    models = run_concurrently(
        shares_df.sparkSession, [partial(est.fit, features) for est in estimators]
    )
    best = min(models, key=lambda model: model.summary.trainingCost)

    clustered = shares_df.withColumn(
        "_group", _nearest_centroid([tuple(c) for c in best.clusterCenters()])
    )
    means = (
        clustered.groupBy("_group")
        .agg(*[F.avg(name).alias(name) for name in SHARES])
        .collect()
    )
    means.sort(key=lambda row: (row["share_2"], row[1:]))
    shape_no = F.array_position(F.lit([row[0] for row in means]), F.col("_group")) - 1
    members = clustered.withColumn("shape_no", shape_no.cast("int")).drop("_group")
    return ShapeClusters(members, [row[1:] for row in means])


def _safe_subtract(left: Column, right: Column) -> Column:
    """Subtract exactly and cast to double, falling back to double arithmetic on overflow."""
    return F.coalesce(
        F.try_subtract(left, right).cast("double"), left.cast("double") - right
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = [
        sum((F.col(name) - float(share)) ** 2 for name, share in zip(SHARES, centroid))
        for centroid in centroids
    ]
    return F.array_position(F.array(*distances), F.array_min(F.array(*distances)))
