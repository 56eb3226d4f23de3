"""Physical layouts that control how a table's rows are distributed across Parquet files.

No layout forces all rows of a partition key into one task: a hot key is split across as many tasks
as its size requires.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.columns import quoted, quote_sql_string
from keyloom.keys import Key
from keyloom.operators.estimates import estimated_bytes

GROUPINGS = ("none", "sorted", "partition_key", "bucket", "folder")

_MAX_WRITE_TASKS = 100_000
_BUCKET_BYTES = 128 << 20


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table's files.

    Attributes:
        grouping: ``'none'`` writes rows as they are, and ``'sorted'`` sorts each file by key;
            neither shuffles. ``'partition_key'`` sorts the whole table by key, so key lookups skip
            most files. ``'bucket'`` sorts within ``n_buckets`` Spark buckets of the partition key,
            so spans and co-scans avoid a shuffle. ``'folder'`` writes sorted files partitioned
            into one subfolder per value of ``folder_column``, without a shuffle.
        file_rows: Maximum number of rows per file; 0 means no limit.
    """

    grouping: str = "none"
    file_rows: int = 0
    n_buckets: int = 0
    folder_column: str | None = None

    def __post_init__(self) -> None:
        if self.grouping not in GROUPINGS:
            raise ValueError(f"A grouping is one of {GROUPINGS}, not {self.grouping!r}")
        if (self.grouping == "bucket") != (self.n_buckets > 0):
            raise ValueError(
                "The grouping 'bucket', and no other, takes a number of buckets"
            )
        if (self.grouping == "folder") != (self.folder_column is not None):
            raise ValueError(
                "The grouping 'folder', and no other, takes a folder column"
            )

    def write(self, df: DataFrame, key: Key, path: str) -> int:
        """Write ``df`` to a new folder and return the number of rows written."""
        # Count in the write stage, where Spark includes only one attempt of each task.
        observation = Observation()
        df = self._arrange(df, key).observe(observation, F.count("*").alias("n_rows"))
        writer = df.write.format("parquet").option("maxRecordsPerFile", self.file_rows)
        if self.grouping == "bucket":
            writer = writer.bucketBy(self.n_buckets, *key.partition).sortBy(
                *key.columns
            )
            writer.saveAsTable(_catalog_name(path), path=path)
        else:
            writer.save(path, partitionBy=self.folder_column)
        return observation.get["n_rows"]

    def read(
        self, spark: SparkSession, schema: StructType, key: Key, path: str
    ) -> DataFrame:
        """Read a folder produced by ``write``."""
        if self.grouping != "bucket":
            df = spark.read.schema(schema).parquet(path)
            return df.select(*schema.names) if self.folder_column else df
        # Bucketing metadata lives only in the catalog, and a new session may not have the entry.
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_catalog_name(path)} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(map(quoted, key.partition))}) "
            f"SORTED BY ({', '.join(map(quoted, key.columns))}) "
            f"INTO {self.n_buckets} BUCKETS LOCATION {quote_sql_string(path)}"
        )
        return spark.table(_catalog_name(path))

    def _arrange(self, df: DataFrame, key: Key) -> DataFrame:
        if self.grouping == "none":
            return df
        if self.grouping in ("sorted", "folder"):
            return df.sortWithinPartitions(
                *filter(None, [self.folder_column, *key.columns])
            )
        sort_columns: list[Column] = [F.col(name) for name in key.columns]
        if self.grouping == "bucket":
            sort_columns.insert(
                0, F.pmod(F.hash(*key.partition), F.lit(self.n_buckets))
            )
        if self.file_rows:
            # Give each task at least one full file, or a large key would span many small files.
            n_tasks = [min(max(df.count() // self.file_rows, 1), _MAX_WRITE_TASKS)]
        else:
            n_tasks = [self.n_buckets] if self.n_buckets else []
        return df.repartitionByRange(*n_tasks, *sort_columns).sortWithinPartitions(
            *sort_columns
        )


def choose_bucket_count(*tables: DataFrame) -> int:
    """Choose a bucket count for tables that are read together, sizing each bucket for one task."""
    n_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    n_buckets_by_size = sum(map(estimated_bytes, tables)) // _BUCKET_BYTES + 1
    return min(max(n_buckets_by_size, n_cores), _MAX_WRITE_TASKS)


UNGROUPED = Layout()
SORTED_FILES = Layout("sorted")
IN_KEY_ORDER = Layout("partition_key")


def _catalog_name(path: str) -> str:
    return "keyloom_" + hashlib.sha256(path.encode()).hexdigest()[:24]
