"""Intermediate tables in the shared folder, used to truncate lineage and free shuffle space early."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.session import configured, scratch_folder

# A step's shuffle files are no longer needed once its result is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchSpace:
    """Context manager that tracks a job's temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error: object) -> None:
        for folder in self._folders:
            fs, path = hadoop_path(self._spark, folder)
            fs.delete(path, True)

    def table(self, rows: DataFrame, label: str, **options: str) -> DataFrame:
        """Write ``rows`` to a new folder with the given Parquet options and read them back."""
        folder = scratch_folder(self._spark, label)
        self._folders.append(folder)
        with configured(self._spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.options(**options).parquet(folder)
        return self._spark.read.schema(rows.schema).parquet(folder)


def materialize_table(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write an intermediate table that is not cleaned up, because the job's result still reads it."""
    return ScratchSpace(rows.sparkSession).table(rows, label, **options)


def hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
