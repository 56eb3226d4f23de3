"""Primary keys: the partition key that places a row and the clustering columns that order it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

ColumnNames = str | Iterable[str]


def as_column_names(columns: ColumnNames) -> tuple[str, ...]:
    """Normalize a column name or an iterable of names to a tuple."""
    return (columns,) if isinstance(columns, str) else tuple(columns)


@dataclass(frozen=True)
class Key:
    """A primary key that uniquely identifies a row. Key columns are never null."""

    partition: tuple[str, ...]
    clustering: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "partition", as_column_names(self.partition))
        object.__setattr__(self, "clustering", as_column_names(self.clustering))
        if not self.partition:
            raise ValueError("A key needs at least one partition column")
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(f"Key ({self}) names a column twice")

    @classmethod
    def of(cls, key: Key | str) -> Key:
        """Accept a key or its text form, such as ``'site, chart_day; topic, place'``."""
        if isinstance(key, Key):
            return key
        partition, _, clustering = key.replace(",", " ").partition(";")
        return cls(tuple(partition.split()), tuple(clustering.split()))

    def __str__(self) -> str:
        return "; ".join(
            ", ".join(part) for part in (self.partition, self.clustering) if part
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The partition columns followed by the clustering columns."""
        return self.partition + self.clustering

    def after(self, prefix: tuple[str, ...]) -> tuple[str, ...]:
        """Return the key columns after ``prefix``, which order the rows that share it."""
        return self.columns[len(prefix) :]

    def require_in(self, columns: Iterable[str]) -> None:
        """Raise ``ValueError`` if any key column is missing from ``columns``."""
        present = list(columns)
        missing = [name for name in self.columns if name not in present]
        if missing:
            raise ValueError(f"Columns {present} lack the key columns {missing}")

    def join_prefix(self, columns: ColumnNames | None = None) -> tuple[str, ...]:
        """Validate and return a key prefix to join on. Defaults to the full key."""
        prefix = self.columns if columns is None else as_column_names(columns)
        if prefix != self.columns[: len(prefix)]:
            raise ValueError(
                f"Columns {list(prefix)} are not an ordered prefix of key ({self})"
            )
        if len(prefix) < len(self.partition):
            raise ValueError(
                f"Columns {list(prefix)} do not cover the partition key of ({self})"
            )
        return prefix

    def span_prefix(self, columns: ColumnNames | None = None) -> tuple[str, ...]:
        """Validate and return a key prefix to group by. Defaults to all but the last key column."""
        prefix = self.columns[:-1] if columns is None else as_column_names(columns)
        if not prefix:
            raise ValueError(
                f"A span of key ({self}) needs at least one column to group by"
            )
        non_key_columns = [name for name in prefix if name not in self.columns]
        if non_key_columns:
            raise ValueError(f"Columns {non_key_columns} are outside key ({self})")
        if prefix != self.columns[:-1][: len(prefix)]:
            raise ValueError(
                f"Columns {list(prefix)} are not a strict, ordered prefix of key ({self})"
            )
        return prefix
