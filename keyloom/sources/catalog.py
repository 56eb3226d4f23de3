"""Keyed tables of any format in the Spark catalog, with the key stored in table properties."""

from __future__ import annotations

import logging
import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.columns import quoted, quote_sql_string
from keyloom.keys import Key, ColumnNames, as_column_names
from keyloom.sources.files import Folder
from keyloom.sources.names import UnknownName, split_name
from keyloom.sources.pushdown import FORMATS, FileSource
from keyloom.table import KeyedTable

log = logging.getLogger(__name__)

_KEY = "keyloom.key"
_SETS = "keyloom.sets"
# While a save is being committed, this property identifies the fully written staging directory.
_STAGED = "keyloom.staged"
# Subdirectory that archives a table's previous files. Readers skip names with a leading underscore.
EARLIER_FILES = "_earlier"
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")
_PARTITION_INFO_HEADER = "# Partition Information"


def declare_key(
    spark: SparkSession, name: str, key: Key | str, set_columns: ColumnNames = ()
) -> KeyedTable:
    """Record the key of the catalog table ``'namespace.table'``, and return a scan of it."""
    identifier = _qualified_identifier(spark, name)
    key = Key.of(key)
    key.require_in(spark.table(identifier).columns)
    _set_properties(
        spark,
        identifier,
        {_KEY: str(key), _SETS: " ".join(as_column_names(set_columns))},
    )
    return scan_catalog(spark, name)


def scan_catalog(
    spark: SparkSession, name: str, key: Key | str | None = None
) -> KeyedTable:
    """Scan a catalog table using ``key``, which defaults to the table's declared key."""
    identifier = _qualified_identifier(spark, name)
    properties = _get_properties(spark, identifier)
    if _STAGED in properties:
        raise RuntimeError(
            f"A save into {name} is unfinished; run it again or call finish_save"
        )
    if key is None and _KEY not in properties:
        raise ValueError(f"Table {name} has no key; give it one with declare_key")
    key, (keyspace, table) = Key.of(key or properties[_KEY]), split_name(name)

    def resolve_table(other_name: str) -> KeyedTable:
        return scan_catalog(
            spark, other_name if "." in other_name else f"{keyspace}.{other_name}"
        )

    df = spark.table(identifier)
    set_columns = properties.get(_SETS, "").split()
    bucket_columns = {
        column.name
        for column in spark.catalog.listColumns(identifier)
        if column.isBucket
    }
    details = _describe_table(spark, identifier)
    source = None
    # Partitions can have custom locations and storage options can filter files, so only a table
    # with neither can be read directly from its directory.
    is_plain_directory = details.keys().isdisjoint(
        [_PARTITION_INFO_HEADER, "Storage Properties"]
    )
    if is_plain_directory and details.get("Provider", "").lower() in FORMATS:
        source = FileSource(df, [details["Location"]], details["Provider"])
    return KeyedTable(
        df,
        key,
        table,
        set_columns,
        resolve_table,
        bucket_columns == set(key.partition),
        source=source,
    )


def replace_catalog_rows(name: str, df: DataFrame) -> int:
    """Overwrite a catalog table with ``df``, which may read from it, and return the new row count.

    The data is written once to a sibling staging directory, using the table's format, partitioning
    and bucketing. That directory is then renamed to the table's path, so the table keeps its
    location and settings. No files are deleted: previous files are archived in the table's
    `EARLIER_FILES` subdirectory.
    """
    spark = df.sparkSession
    suffix = f"keyloom_{uuid.uuid4().hex}"
    identifier = _qualified_identifier(spark, name)
    staging_table = f"{quoted(split_name(name)[0])}.{suffix}"
    staging_path = f"{_get_table_folder(spark, identifier).path}.{suffix}"

    # An explicit location makes the staging table external, so dropping it preserves its files.
    spark.sql(
        f"CREATE TABLE {staging_table} LIKE {identifier} LOCATION {quote_sql_string(staging_path)}"
    )
    try:
        df.select(*spark.table(staging_table).columns).write.insertInto(staging_table)
    finally:
        spark.sql(f"DROP TABLE {staging_table}")
    _set_properties(spark, identifier, {_STAGED: suffix})
    finish_save(spark, name)
    return spark.table(identifier).count()


def finish_save(spark: SparkSession, name: str) -> None:
    """Commit a fully staged save, if any, by moving its files into place. Safe to retry."""
    identifier = _qualified_identifier(spark, name)
    suffix = _get_properties(spark, identifier).get(_STAGED)
    if suffix is None:
        return
    details = _describe_table(spark, identifier)
    table_dir = Folder(spark, details["Location"])
    staging_dir = Folder(spark, f"{table_dir.path}.{suffix}")
    if staging_dir.exists("."):
        if table_dir.exists(EARLIER_FILES):
            table_dir.move(EARLIER_FILES, staging_dir.path_to(EARLIER_FILES))
        if table_dir.exists("."):
            staging_dir.make(EARLIER_FILES)
            staging_dir.move(table_dir.path, f"{EARLIER_FILES}/{suffix}")
        staging_dir.move(staging_dir.path, table_dir.path)
    if _PARTITION_INFO_HEADER in details:
        spark.sql(f"REPAIR TABLE {identifier} SYNC PARTITIONS")
    spark.sql(f"ALTER TABLE {identifier} UNSET TBLPROPERTIES ('{_STAGED}')")
    spark.catalog.refreshTable(identifier)
    log.info(
        "The earlier files of %s are in %s", name, table_dir.path_to(EARLIER_FILES)
    )


def _get_table_folder(spark: SparkSession, identifier: str) -> Folder:
    """Return a table's directory, checking that the table is file-based with no data outside it."""
    details = _describe_table(spark, identifier)
    if details.get("Provider", "").lower() not in _FILE_FORMATS:
        raise ValueError(
            f"Table {identifier} is not in one of the formats {_FILE_FORMATS}"
        )
    table_dir = Folder(spark, details["Location"])
    if _PARTITION_INFO_HEADER in details:
        files = (
            unquote(urlsplit(file).path)
            for file in spark.table(identifier).inputFiles()
        )
        if not all(
            file.startswith(f"{urlsplit(table_dir.path).path}/") for file in files
        ):
            raise ValueError(
                f"Table {identifier} has partitions outside {table_dir.path}"
            )
    return table_dir


def _describe_table(spark: SparkSession, identifier: str) -> dict[str, str]:
    return {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {identifier}").collect()
    }


def _get_properties(spark: SparkSession, identifier: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect())


def _set_properties(
    spark: SparkSession, identifier: str, properties: dict[str, str]
) -> None:
    assignments = ", ".join(
        f"'{prop}' = {quote_sql_string(value)}" for prop, value in properties.items()
    )
    spark.sql(f"ALTER TABLE {identifier} SET TBLPROPERTIES ({assignments})")


def _qualified_identifier(spark: SparkSession, name: str) -> str:
    keyspace, table = split_name(name)
    catalog = spark.catalog
    namespace = quoted(keyspace)
    if not catalog.databaseExists(namespace):
        known_keyspaces = [database.name for database in catalog.listDatabases()]
        raise UnknownName(f"Keyspace {keyspace}", keyspace, known_keyspaces)
    if not catalog.tableExists(f"{namespace}.{quoted(table)}"):
        raise UnknownName(
            f"Table {name}", table, [t.name for t in catalog.listTables(namespace)]
        )
    return f"{namespace}.{quoted(table)}"
