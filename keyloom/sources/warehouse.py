"""A catalog of keyed tables stored under ``<root>/<keyspace>/<table>``. No metastore is needed."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyloom.functions.clock import Instant
from keyloom.keys import Key, ColumnNames, as_column_names
from keyloom.session import small_frame
from keyloom.sources.files import Folder
from keyloom.sources.layouts import UNGROUPED, Layout
from keyloom.sources.names import UnknownName, split_name
from keyloom.sources.stored import StoredTable, TableState
from keyloom.table import KeyedTable

_NAME_PATTERN = re.compile(r"[A-Za-z0-9]\w*", re.ASCII)
_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, column_no int, key_role string, key_no int, "
    "data_type string"
)


class Warehouse:
    """The keyspaces and tables under one root folder, which must be accessible to all executors.

    Tables are named ``'keyspace.table'``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    def keyspaces(self) -> list[str]:
        """List all keyspace names."""
        return self.root.names()

    def tables(self, keyspace: str) -> list[str]:
        """List the table names in a keyspace."""
        if not self.root.exists(_validate_name(keyspace)):
            raise UnknownName(f"Keyspace {keyspace}", keyspace, self.keyspaces())
        return self.root.names(keyspace)

    def folder_of(self, name: str) -> Folder:
        """Return the folder where a table is stored."""
        return self.root.subfolder("/".join(map(_validate_name, split_name(name))))

    def create_keyspace(self, keyspace: str) -> None:
        """Create a keyspace if it does not exist."""
        self.root.make(_validate_name(keyspace))

    def create_table(
        self,
        name: str,
        schema: StructType | str,
        key: Key | str,
        *,
        sets: ColumnNames = (),
        layout: Layout = UNGROUPED,
    ) -> StoredTable:
        """Create an empty table and its keyspace. Returns the existing table if its key matches."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self._create(
            name, TableState(schema, Key.of(key), as_column_names(sets), layout)
        )

    def attach(
        self,
        name: str,
        path: str,
        key: Key | str,
        *,
        sets: ColumnNames = (),
        schema: StructType | None = None,
    ) -> StoredTable:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        schema = schema or self.spark.read.parquet(path).schema
        folders = (Folder(self.spark, path).path,)
        return self._create(
            name,
            TableState(schema, Key.of(key), as_column_names(sets), folders=folders),
        )

    def find(self, name: str) -> StoredTable | None:
        """Return the latest version of a table, or None if it does not exist."""
        return StoredTable.open(self, name)

    def table(self, name: str) -> StoredTable:
        """Return the latest version of a table. Raises :class:`UnknownName` if not found."""
        stored_table = self.find(name)
        if stored_table is None:
            keyspace, table = split_name(name)
            raise UnknownName(f"Table {name}", table, self.tables(keyspace))
        return stored_table

    def scan(self, name: str, as_of: Instant | None = None) -> KeyedTable:
        """Return a full table scan; see :meth:`StoredTable.scan`."""
        return self.table(name).scan(as_of)

    def describe(self, *names: str) -> DataFrame:
        """Return one row per column of the given tables, with its type and key role."""
        records = [record for name in names for record in self.table(name).describe()]
        return small_frame(self.spark, records, _DESCRIPTION_SCHEMA)

    def _create(self, name: str, state: TableState) -> StoredTable:
        existing = self.find(name)
        if existing is None:
            state.key.require_in(state.schema.names)
            self.create_keyspace(split_name(name)[0])
            return StoredTable(self, name, -1, state).publish(
                schema=state.schema.toNullable()
            )
        if existing.key != state.key:
            raise ValueError(
                f"Table {name} exists with key ({existing.key}), not ({state.key})"
            )
        return existing


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(f"A name has only letters, digits and '_', unlike {name!r}")
    return name
