"""A scan of a keyed table: a DataFrame and its primary key, with filters, limit and projection."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from typing import TYPE_CHECKING, Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from keyloom.functions.columns import literal
from keyloom.functions.nested import as_set
from keyloom.functions.tokens import TokenRange, token
from keyloom.keys import Key, as_column_names
from keyloom.operators.estimates import is_cached
from keyloom.session import kept
from keyloom.sources.pushdown import PUSH_DOWN, PlannedCount, FileSource

if TYPE_CHECKING:
    import pyspark.pandas as ps

# Also matches string literals, quoted identifiers and comments, so a '?' inside them is skipped.
_PLACEHOLDER = re.compile(
    r"""'(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/ | (\?)""",
    re.VERBOSE | re.DOTALL,
)


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A scan over any Spark source, in which ``key`` is assumed to be unique and non-null.

    ``where``, ``limit`` and ``select`` each return a new scan. They are always applied in that
    order, regardless of call order, so filters and joins can use columns that are not selected.

    Attributes:
        rows: The filtered rows, with all columns.
        key: The primary key; its string form is accepted too.
        name: Names the table's slot in a co-scan and its row in a report.
        sets: The array columns that hold sets rather than lists.
        sibling: Opens another table by name, if this one was opened by name.
        source: The file source backing exactly these rows, if any. Used for count pushdown.
    """

    rows: DataFrame
    key: Key
    name: str = "table"
    sets: tuple[str, ...] = ()
    sibling: Callable[[str], KeyedTable] | None = None
    bucketed: bool = False
    selectors: tuple[Column | str, ...] = ()
    row_limit: int | None = None
    limit_from_end: bool = False
    source: FileSource | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "key", Key.of(self.key))
        object.__setattr__(self, "sets", as_column_names(self.sets))
        self.key.require_in(self.rows.columns)
        if self.source is not None and self.source.rows is not self.rows:
            object.__setattr__(self, "source", None)

    @property
    def value_columns(self) -> list[str]:
        """The table's non-key columns."""
        return [name for name in self.rows.columns if name not in self.key.columns]

    @property
    def selection(self) -> list[Column]:
        """The selected columns, as expressions over ``rows``."""
        names = self.rows.columns
        return [
            (
                item
                if isinstance(item, Column)
                else F.col(item) if item in names else F.expr(item)
            )
            for item in self.selectors or names
        ]

    @property
    def plain_columns(self) -> set[str]:
        """The columns selected by name, which are guaranteed to pass through unchanged."""
        names = self.rows.columns
        return {
            item
            for item in self.selectors or names
            if isinstance(item, str) and item in names
        }

    def column_type(self, name: str) -> DataType:
        """Return a column's data type, made nullable at every nesting level."""
        if name not in self.rows.columns:
            raise ValueError(f"Table {self.name} has no column {name!r}")
        return StructType([self.rows.schema[name]]).toNullable()[0].dataType

    def stored_form(self, name: str) -> Column:
        """Cast the incoming column ``name`` to its type in the table, normalising set columns."""
        data_type = self.column_type(name)
        value = F.col(name).cast(data_type)
        return as_set(value, data_type) if name in self.sets else value

    def named(self, name: str) -> KeyedTable:
        """Return the same scan with a different name."""
        return replace(self, name=name)

    def rekeyed(self, key: Key | str) -> KeyedTable:
        """Return the same rows with a different primary key, which must also be unique."""
        return replace(self, key=key, bucketed=False)

    def select(self, *selectors: Column | str) -> KeyedTable:
        """Replace the projection with these columns or SQL expressions. No arguments selects all."""
        return replace(self, selectors=selectors)

    def where(self, condition: Column | str, *values: Any) -> KeyedTable:
        """Filter rows by ``condition``, in addition to any earlier filters.

        Each ``?`` in a SQL condition is bound to the next of ``values``. Values are never
        interpolated into the SQL text, and the predicate is still pushed down to the file scan.
        """
        bindings = {
            f"_bound_{index}": literal(value) for index, value in enumerate(values)
        }
        n_placeholders = 0
        if isinstance(condition, str):
            condition, n_placeholders = _name_placeholders(condition)
        if n_placeholders != len(values):
            raise ValueError(
                f"The clause takes {n_placeholders} values, but got {len(values)}"
            )

        def apply_filter(df: DataFrame) -> DataFrame:
            return df.withColumns(bindings).where(condition).drop(*bindings)

        source = self.source and self.source.filtered(apply_filter)
        return replace(
            self, rows=source.rows if source else apply_filter(self.rows), source=source
        )

    def in_token_range(self, token_range: TokenRange) -> KeyedTable:
        """Keep the partition keys whose token lies in the range, each with all its rows."""
        return self.where(
            token(*self.key.partition).between(token_range.first, token_range.last)
        )

    def limit(self, n_rows: int, last: bool = False) -> KeyedTable:
        """Limit the scan, or each span or slot, to its first (or ``last``) rows in key order."""
        if n_rows < 0:
            raise ValueError(f"A limit cannot be negative, but is {n_rows}")
        return replace(self, row_limit=n_rows, limit_from_end=last)

    def limit_order(self, prefix: tuple[str, ...] = ()) -> list[Column]:
        """Return the sort order used to apply the limit within the key prefix ``prefix``."""
        return [
            F.desc(c) if self.limit_from_end else F.asc(c)
            for c in self.key.after(prefix)
        ]

    @contextmanager
    def cached(self) -> Iterator[KeyedTable]:
        """Cache the filtered rows on the executors for the duration of a ``with`` block."""
        with kept(self.rows):
            yield self

    def to_df(self) -> DataFrame:
        """Return the scan as a DataFrame, with the limit and projection applied."""
        df = self.rows
        if self.row_limit is not None:
            df = df.orderBy(*self.limit_order()).limit(self.row_limit)
        return df.select(*self.selection)

    def as_tuples(self) -> KeyedTable:
        """Alias the selected columns by position: ``_1``, ``_2`` and so on."""
        return self.select(
            *[c.alias(f"_{n}") for n, c in enumerate(self.selection, start=1)]
        )

    def to_records(self, into: str = "record") -> DataFrame:
        """Return the key columns plus a single struct of the selected columns."""
        return self.select(
            *self.key.columns, F.struct(*self.selection).alias(into)
        ).to_df()

    def to_indexed(self) -> ps.DataFrame:
        """Return a pandas-on-Spark DataFrame indexed by the selected key columns, in key order."""
        import pyspark.pandas as ps

        df = self.to_df()
        index_cols = [name for name in self.key.columns if name in df.columns]
        # The other default index types number the rows in one task or from an executor-local copy.
        with ps.option_context("compute.default_index_type", "distributed"):
            return df.pandas_api(index_col=index_cols or None)

    def map_batches(
        self, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each Arrow record batch of the scan."""
        return self.to_df().mapInArrow(lambda batches: map(func, batches), schema)

    def count(self, push_down: str = "auto") -> int:
        """Count the rows in the scan. The ``push_down`` mode never affects the result."""
        return self.plan_count(push_down).run()

    def plan_count(self, push_down: str = "auto") -> PlannedCount:
        """Choose between pushing the count down to the stored table and counting the DataFrame.

        ``'on'`` pushes it down, which reads no rows if there is no filter. ``'off'`` counts the
        DataFrame, using the cache if there is one. ``'auto'`` pushes down unless the scan is
        cached. Counts of rows not directly backed by files, such as generated or merged rows, are
        never pushed down.
        """
        if push_down not in PUSH_DOWN:
            raise ValueError(f"push_down is one of {PUSH_DOWN}, not {push_down!r}")
        use_pushdown = (
            not is_cached(self.rows) if push_down == "auto" else push_down == "on"
        )
        if use_pushdown and self.source is not None:
            # A filter with columns bound to this scan's DataFrame cannot be resolved against another.
            with suppress(AnalysisException):
                return PlannedCount(self.source.count_plan(), True, self.row_limit)
        return PlannedCount(self.rows.agg(F.count("*")), False, self.row_limit)

    def take(self, n_rows: int) -> list[Row]:
        """Return up to ``n_rows`` arbitrary rows. Reading stops once enough are found."""
        return self.to_df().take(n_rows)

    def first(self) -> Row | None:
        """Return an arbitrary row, or None if the scan is empty."""
        return self.to_df().first()


def _name_placeholders(clause: str) -> tuple[str, int]:
    """Replace each ``?`` with its bound column name; return the clause and placeholder count."""
    names: list[str] = []

    def replace_placeholder(match: re.Match[str]) -> str:
        if not match.group(1):
            return match.group()
        names.append(f" _bound_{len(names)} ")
        return names[-1]

    return _PLACEHOLDER.sub(replace_placeholder, clause), len(names)
