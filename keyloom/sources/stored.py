"""Read and write a keyed table stored as Parquet folders.

Parquet files are immutable, so every save writes a new folder and then commits it in a small JSON
state file, which also holds the table's key and schema. A job that fails midway therefore leaves
the previous version readable and is safe to rerun. A table supports one writer at a time. This
module never deletes data; ``unused_folders`` lists what can be cleaned up.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass, field
from functools import reduce
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.clock import MAX_TIMESTAMP_MICROS, Instant, now
from keyloom.keys import Key
from keyloom.operators.screening import ValidatedRows, screen
from keyloom.operators.upserts import merge_rows
from keyloom.operators.versions import VersionedTable
from keyloom.session import run_concurrently, empty_frame
from keyloom.sources.files import Folder
from keyloom.sources.layouts import UNGROUPED, Layout
from keyloom.sources.names import split_name
from keyloom.sources.pushdown import FileSource
from keyloom.table import KeyedTable

if TYPE_CHECKING:
    from keyloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SaveReport:
    """Save metrics. ``n_saved`` and ``n_rejected`` count input rows, including duplicates."""

    n_saved: int = 0
    n_rejected: int = 0
    n_written: int = 0

    @property
    def n_input(self) -> int:
        """The total number of input rows."""
        return self.n_saved + self.n_rejected

    def __add__(self, other: SaveReport) -> SaveReport:
        return SaveReport(*map(sum, zip(astuple(self), astuple(other))))


@dataclass(frozen=True)
class TableState:
    """Table metadata stored in the JSON state file.

    Attributes:
        merge_rule: SQL aggregate expressions by column name. If set, they are used to merge
            appended rows that match on all other columns.
        has_appends: Whether rows have been appended since the last full rewrite.
        progress: Progress of resumable jobs, committed together with the data.
    """

    schema: StructType
    key: Key
    sets: tuple[str, ...] = ()
    layout: Layout = UNGROUPED
    merge_rule: Mapping[str, str] | None = None
    folders: tuple[str, ...] = ()
    has_appends: bool = False
    quarantine: tuple[str, ...] = ()
    progress: Mapping[str, Any] = field(default_factory=dict)
    report: SaveReport = SaveReport()

    def to_json(self) -> str:
        """Serialize the state to JSON."""
        payload = {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "key": str(self.key),
        }
        return json.dumps(payload, default=asdict, indent=1)

    @classmethod
    def from_json(cls, text: str) -> TableState:
        """Deserialize a state produced by ``to_json``."""
        payload = {"has_appends": True, **json.loads(text)}
        payload.update(
            {name: tuple(payload[name]) for name in ("sets", "folders", "quarantine")}
        )
        payload.update(
            schema=StructType.fromJson(payload["schema"]), key=Key.of(payload["key"])
        )
        payload.update(
            layout=Layout(**payload["layout"]), report=SaveReport(**payload["report"])
        )
        return cls(**payload)


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A snapshot of a warehouse table at one version. Each change returns the next version."""

    warehouse: Warehouse
    name: str
    version: int
    state: TableState

    @classmethod
    def open(cls, warehouse: Warehouse, name: str) -> StoredTable | None:
        """Load the latest version of a table, or return None if no version exists."""
        table_folder = warehouse.folder_of(name)
        state_files = table_folder.names("state")
        if not state_files:
            return None
        state = TableState.from_json(table_folder.read_text(f"state/{state_files[-1]}"))
        return cls(warehouse, name, int(state_files[-1].removesuffix(".json")), state)

    @property
    def key(self) -> Key:
        """The declared primary key."""
        return self.state.key

    @property
    def report(self) -> SaveReport:
        """Row counts for the last full save and any subsequent appends."""
        return self.state.report

    @property
    def is_versioned(self) -> bool:
        """Whether the table stores a write timestamp and an expiry time with every value."""
        return VersionedTable.describes(self.state.schema)

    @property
    def paths(self) -> list[str]:
        """The full paths of the folders containing the table's Parquet files."""
        return [self.path_to(folder) for folder in self.state.folders]

    def path_to(self, folder: str) -> str:
        """Return the full path of one of this table's folders."""
        return self._home.path_to(folder)

    def scan(self, as_of: Instant | None = None) -> KeyedTable:
        """Return a full table scan, excluding data expired at ``as_of`` (default: now)."""
        if self.is_versioned:
            return self.versions().visible_at(now() if as_of is None else as_of)
        scan = self._keyed(self._read())
        if self.state.merge_rule is not None and len(self.state.folders) > 1:
            return scan
        return dataclasses.replace(scan, source=FileSource(scan.rows, self.paths))

    def to_df(self, as_of: Instant | None = None) -> DataFrame:
        """Return the result of ``scan`` as a DataFrame."""
        return self.scan(as_of).rows

    def versions(self, write_ts: str | None = None) -> VersionedTable:
        """Return the table's versioned cells and tombstones.

        Rows of an unversioned table are treated as inserts at the time in the ``write_ts`` column,
        or as older than any other write if no column is given.
        """
        if self.is_versioned:
            versions = VersionedTable(self._keyed(self._unmerged()))
            return versions.merged() if self.state.has_appends else versions
        scan = self.scan()
        values = scan.select(
            *[name for name in self.state.schema.names if name != write_ts]
        )
        return VersionedTable.from_rows(values, write_ts or -MAX_TIMESTAMP_MICROS)

    def quarantined(self) -> DataFrame | None:
        """Return rows rejected by the last full save and later appends, or None if none were."""
        paths = [self.path_to(folder) for folder in self.state.quarantine]
        return self.warehouse.spark.read.parquet(*paths) if paths else None

    def describe(self) -> list[dict[str, Any]]:
        """Return one record per user-visible column, with its position, type and key role."""
        roles = dict.fromkeys(self.key.partition, "partition")
        roles.update(dict.fromkeys(self.key.clustering, "clustering"))
        key_positions = {
            name: position for position, name in enumerate(self.key.columns)
        }
        return [
            {
                "table_name": split_name(self.name)[1],
                "column_name": column.name,
                "column_no": position,
                "key_role": roles.get(column.name, "regular"),
                "key_no": key_positions.get(column.name),
                "data_type": column.dataType.simpleString(),
            }
            for position, column in enumerate(self._emptied().to_df().schema)
        ]

    def replace(
        self,
        rows: DataFrame,
        validated: ValidatedRows | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Overwrite the table with ``rows``, which must have unique keys.

        The columns must match the table's exactly, so a save cannot accidentally add or drop one.

        Args:
            validated: The validated input that ``rows`` was derived from. It is counted for the
                report, and its rejected rows are written to the table's quarantine.
            progress: Entries to merge into the table's progress.
        """
        columns = self.state.schema.names
        if sorted(rows.columns) != sorted(columns):
            raise ValueError(
                f"Table {self.name} has the columns {columns}, not {rows.columns}"
            )
        return self._emptied()._add(self._in_own_types(rows), validated, progress)

    def replace_versions(
        self,
        versions: VersionedTable,
        validated: ValidatedRows | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Like ``replace``, with changed ``versions()``. The table keeps versions from then on."""
        entries = versions.entries.rows
        table = (
            self
            if self.is_versioned
            else self._with(schema=entries.schema.toNullable())
        )
        return table.replace(entries, validated, progress)

    def append(
        self,
        rows: DataFrame,
        validated: ValidatedRows | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Append rows without reading existing data. Without a merge rule, keys must be new."""
        if validated is None and self.state.merge_rule is not None:
            validated = screen(rows).computed_once()
            rows = validated.accepted
        new_rows = self._merge(self._in_own_types(rows))
        return self._with(has_appends=True)._add(new_rows, validated, progress)

    def merging_by(self, merge_rule: Mapping[str, str]) -> StoredTable:
        """Set the rule for merging appended rows with existing ones. A table can have only one."""
        if self.state.merge_rule is None:
            return self.publish(merge_rule=dict(merge_rule))
        if self.state.merge_rule != merge_rule:
            raise ValueError(
                f"Table {self.name} already merges by {self.state.merge_rule}"
            )
        return self

    def consolidate(self) -> StoredTable:
        """Compact the data and the quarantine into one folder each, e.g. after many appends."""
        data_folder = _new_folder("rows")
        quarantine_folders = self.state.quarantine
        rows = self.versions().entries.rows if self.is_versioned else self._read()
        self.state.layout.write(rows, self.key, self.path_to(data_folder))
        if len(quarantine_folders) > 1:
            quarantine_folders = (_new_folder("rejected"),)
            self.quarantined().write.parquet(self.path_to(*quarantine_folders))
        return self.publish(
            folders=(data_folder,), has_appends=False, quarantine=quarantine_folders
        )

    def truncate(self) -> StoredTable:
        """Remove all rows, keeping the table's schema, key and layout."""
        return self._emptied().publish(progress={})

    def unused_folders(self) -> list[str]:
        """List this table's unreferenced folders, left by earlier versions or interrupted jobs."""
        referenced = {*self.state.folders, *self.state.quarantine}
        prefixes = "rows", "rejected"
        folders = [
            f"{prefix}/{name}"
            for prefix in prefixes
            for name in self._home.names(prefix)
        ]
        return [self.path_to(folder) for folder in folders if folder not in referenced]

    def publish(self, **changes: Any) -> StoredTable:
        """Commit ``changes`` as the next version. Fails if another writer committed it first."""
        updated = dataclasses.replace(self._with(**changes), version=self.version + 1)
        self._home.publish_text(
            f"state/{updated.version:010d}.json", updated.state.to_json()
        )
        return updated

    @property
    def _home(self) -> Folder:
        return self.warehouse.folder_of(self.name)

    def _keyed(self, rows: DataFrame) -> KeyedTable:
        keyspace, table = split_name(self.name)

        def resolve_table(name: str) -> KeyedTable:
            return self.warehouse.scan(name if "." in name else f"{keyspace}.{name}")

        is_bucketed = self.state.layout.grouping == "bucket"
        return KeyedTable(
            rows, self.key, table, self.state.sets, resolve_table, is_bucketed
        )

    def _read(self) -> DataFrame:
        rows = self._unmerged()
        return self._merge(rows) if len(self.state.folders) > 1 else rows

    def _unmerged(self) -> DataFrame:
        spark, state = self.warehouse.spark, self.state
        dfs = [
            state.layout.read(spark, state.schema, state.key, path)
            for path in self.paths
        ]
        return reduce(DataFrame.union, dfs) if dfs else empty_frame(spark, state.schema)

    def _in_own_types(self, rows: DataFrame) -> DataFrame:
        if rows.schema.toNullable() == self.state.schema:
            return rows
        columns = [
            F.col(c.name).cast(c.dataType).alias(c.name) for c in self.state.schema
        ]
        return rows.select(*columns)

    def _emptied(self) -> StoredTable:
        return self._with(
            folders=(), has_appends=False, quarantine=(), report=SaveReport()
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self.state.merge_rule is None
            else merge_rows(rows, self.state.merge_rule)
        )

    def _with(self, **changes: Any) -> StoredTable:
        return dataclasses.replace(
            self, state=dataclasses.replace(self.state, **changes)
        )

    def _add(
        self,
        rows: DataFrame,
        validated: ValidatedRows | None,
        progress: Mapping[str, Any] | None,
    ) -> StoredTable:
        data_folder = _new_folder("rows")
        quarantine_folder = _new_folder("rejected")

        def write_rows() -> int:
            return self.state.layout.write(rows, self.key, self.path_to(data_folder))

        def count_and_quarantine() -> tuple[int, int] | None:
            counts = validated and validated.counts
            if counts and counts[1]:
                validated.rejected.write.parquet(self.path_to(quarantine_folder))
            return counts

        n_written, counts = run_concurrently(
            rows.sparkSession, [write_rows, count_and_quarantine]
        )
        report = SaveReport(*(counts or (n_written, 0)), n_written)
        committed = self.publish(
            folders=(*self.state.folders, data_folder),
            quarantine=self.state.quarantine
            + ((quarantine_folder,) if report.n_rejected else ()),
            progress={**self.state.progress, **(progress or {})},
            report=self.report + report,
        )
        log.info("Saved %s: %s %s", self.name, report, progress or "")
        return committed


def _new_folder(prefix: str) -> str:
    return f"{prefix}/{uuid.uuid4().hex}"
