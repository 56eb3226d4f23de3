"""Push row counts down to a table's files instead of counting the scanned rows.

Parquet and ORC files store row counts in their footers. Spark uses them only with the DataSource V2
file reader, which is disabled by default, so a pushed-down count reloads the files. This also
bypasses any cached copy of the scan.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.estimates import freeze_plan
from keyloom.session import configured

PUSH_DOWN = ("on", "off", "auto")
FORMATS = ("parquet", "orc")

_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,text",
    **{f"spark.sql.{name}.aggregatePushdown": "true" for name in FORMATS},
}
# Threads overriding these settings concurrently would not both restore the original values.
_PLANNING_LOCK = threading.Lock()


class PlannedCount(NamedTuple):
    """A planned count query. ``pushed`` indicates whether it is pushed down to the stored table."""

    plan: DataFrame
    pushed: bool
    limit: int | None = None

    def run(self) -> int:
        """Execute the plan and return the row count, capped at ``limit`` if set."""
        # Any action other than collect would replan the count with the session's own settings.
        n_rows = sum(n_rows for (n_rows,) in self.plan.collect())
        return n_rows if self.limit is None else min(n_rows, self.limit)


@dataclass(frozen=True, eq=False)
class FileSource:
    """The source of a scan: ``rows`` is the data under ``paths`` with ``filters`` applied."""

    rows: DataFrame
    paths: Sequence[str]
    format: str = "parquet"
    filters: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def filtered(self, filter_fn: Callable[[DataFrame], DataFrame]) -> FileSource:
        """Return a copy of this source with an additional filter."""
        return replace(
            self, rows=filter_fn(self.rows), filters=(*self.filters, filter_fn)
        )

    def count_plan(self) -> DataFrame:
        """Plan a count per path, reading only footers or, if filtered, the required columns."""
        spark = self.rows.sparkSession

        def plan_path_count(path: str) -> DataFrame:
            df = spark.read.load(path, self.format, self.rows.schema)
            return reduce(DataFrame.transform, self.filters, df).agg(F.count("*"))

        with _PLANNING_LOCK, configured(spark, _AGGREGATE_PUSHDOWN_CONF):
            counts = [plan_path_count(path) for path in self.paths] or [spark.range(0)]
            return freeze_plan(reduce(DataFrame.union, counts))
