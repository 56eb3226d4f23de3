"""Jobs that aggregate the store request metrics reported by workers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.columns import null_to_zero, total, nan_to_null
from keyloom.operators.summaries import pooled_quantiles, roll_up
from keyloom.tracker.tables import read

# Error counter and gauge columns in a worker report.
COUNTERS = (
    "connection_errors",
    "write_timeouts",
    "read_timeouts",
    "unavailables",
    "other_errors",
    "retries",
    "ignores",
)
GAUGES = ("known_hosts", "connected_to", "open_connections")

# Maps each latency quantile level to its field prefix in the request timer.
_QUANTILES = {
    0: "min",
    0.5: "median",
    0.75: "p75",
    0.95: "p95",
    0.98: "p98",
    0.99: "p99",
    0.999: "p999",
    1: "max",
}


def timer_field(field: str) -> Column:
    """Return a field of the ``request_timer`` column."""
    return F.col("request_timer")[field]


def errors() -> Column:
    """Return the sum of a report's error counters, treating nulls as zero."""
    return sum(null_to_zero(name) for name in COUNTERS)


def metrics_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counters, gauges, pooled latency and maximum percentiles per store cluster."""
    tail_percentiles = [name for level, name in _QUANTILES.items() if 0.5 < level < 1]
    count_aggs = {
        "n_reports": F.count("*"),
        **{name: total(name) for name in COUNTERS},
        "errors": total(errors()),
        **{name: total(name) for name in GAUGES},
        "requests": total(timer_field("n")),
    }
    min_max_aggs = {
        "min_s": F.min(nan_to_null(timer_field("min_s"))),
        "max_s": F.max(nan_to_null(timer_field("max_s"))),
        **{
            f"{name}_max": F.max(nan_to_null(timer_field(f"{name}_s")))
            for name in tail_percentiles
        },
    }
    summary = _roll_up_reports(
        _read_reports(spark, data_dir), "cluster_name", count_aggs | min_max_aggs
    )
    return summary.select(
        "cluster_name", *count_aggs, "mean_s", "stddev_s", *min_max_aggs
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, errors and pooled latency per day across all clusters."""
    reports = _read_reports(spark, data_dir).withColumn(
        "report_day", F.col("taken_at").cast("date")
    )
    count_aggs = {"requests": total(timer_field("n")), "errors": total(errors())}
    return _roll_up_reports(reports, "report_day", count_aggs)


def approx_pooled_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's p50, p95 and p99 request latency across all its workers."""
    quantile_cols = {
        level: timer_field(f"{name}_s") for level, name in _QUANTILES.items()
    }
    reports = _read_reports(spark, data_dir)
    target_levels = [0.5, 0.95, 0.99]
    pooled = pooled_quantiles(
        reports, ["cluster_name"], timer_field("n"), quantile_cols, target_levels
    )
    return pooled.select(
        "cluster_name",
        F.round(F.col("level") * 1000).cast("int").alias("per_mille"),
        F.col("n").alias("requests"),
        F.col("value").alias("latency_s"),
    )


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "worker_metrics").dropDuplicates(["report_id"])


def _roll_up_reports(
    reports: DataFrame, by: str, aggregations: dict[str, Column]
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    summary = roll_up(
        reports,
        [by],
        timer_field("n"),
        timer_field("mean_s"),
        timer_field("stddev_s"),
        *agg_exprs,
    )
    return summary.withColumnsRenamed({"mean": "mean_s", "stddev": "stddev_s"})
