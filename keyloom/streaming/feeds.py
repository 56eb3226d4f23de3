"""Read folders of Parquet files as streams."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.clock import MAX_TIMESTAMP_MICROS, Instant, instant_micros
from keyloom.session import scratch_folder
from keyloom.sources.files import Folder

FILES_PER_BATCH = 1000

_PARTITION_ROWS = 10_000_000


class Replay(NamedTuple):
    """A stream over an archived feed, with a recommended partition count for its size."""

    stream: DataFrame
    n_partitions: int


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_feed(
    spark: SparkSession, path: str, schema: StructType | str, n_batches: int
) -> Replay:
    """Stream the archived feed at ``path`` in about ``n_batches`` batches, or more if it is large.

    Batches consist of whole files, so an archive with too few is first split into a scratch folder.
    """
    reader = spark.read.schema(schema)
    archive = reader.parquet(path)
    n_rows = archive.count()
    n_files = len(archive.inputFiles())
    if n_files < max(n_batches, 2):
        path = scratch_folder(spark, "feed")
        archive.write.option(
            "maxRecordsPerFile", math.ceil(n_rows / n_batches)
        ).parquet(path)
        n_files = len(reader.parquet(path).inputFiles())
    files_per_batch = min(max(math.ceil(n_files / n_batches), 1), FILES_PER_BATCH)
    return Replay(
        read_feed(spark, path, schema, files_per_batch),
        choose_partition_count(spark, n_rows),
    )


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose the number of state partitions for a feed with ``n_rows`` rows."""
    return max(spark.sparkContext.defaultParallelism, n_rows // _PARTITION_ROWS)


def replay_in_order(
    archive: DataFrame, event_time: Instant, boundaries: Sequence[Instant]
) -> Iterator[DataFrame]:
    """Replay an archived feed one period at a time, yielding the stream after each delivery.

    Each boundary starts a new period, and rows with a null event time go in the first. A query run
    to completion after each delivery, like a scheduled job, processes one period per batch.
    """
    spark = archive.sparkSession
    event_micros = instant_micros(archive, event_time)
    starts = F.array(*[instant_micros(archive, ts) for ts in boundaries]).cast(
        "array<bigint>"
    )
    period = F.size(F.filter(starts, lambda start: start <= event_micros))
    folder = Folder(spark, scratch_folder(spark, "feed"))
    periods_df = archive.withColumn("_period", period)
    periods_df.write.parquet(folder.path_to("due"), partitionBy="_period")
    folder.make("delivered")
    reader = spark.readStream.schema(archive.schema).option("recursiveFileLookup", True)
    for period_index in range(len(boundaries) + 1):
        if folder.exists(f"due/_period={period_index}"):
            folder.move(f"due/_period={period_index}", f"delivered/{period_index}")
        yield reader.parquet(folder.path_to("delivered"))


def find_period_boundaries(
    archive: DataFrame, event_time: Instant, n_periods: int
) -> list[int]:
    """Return timestamps, in microseconds, that split a feed into periods of similar row count."""
    quantiles = [i / n_periods for i in range(n_periods)]
    [boundaries] = archive.agg(
        F.percentile_approx(instant_micros(archive, event_time), quantiles, 100)
    ).first()
    return (boundaries or [MAX_TIMESTAMP_MICROS] * n_periods)[1:]
