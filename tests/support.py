"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from keyloom import StoredTable, build_session
from keyloom.session import small_frame


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session that writes only under ``base_dir`` and retries failed tasks once."""
    session = build_session(
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            # Results must not depend on the time zone, so run tests in one with daylight saving.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return small_frame(spark, [dict(zip(column_names, row)) for row in rows], schema)


def roundtrip_parquet(df: DataFrame, path: Path) -> DataFrame:
    """Write the DataFrame to Parquet and read it back with the same schema."""
    df.write.parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


@contextmanager
def stop_before_publishing(name: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a publish failure for table ``name`` after ``after`` successful saves."""
    original_publish = StoredTable.publish
    save_counter = itertools.count()

    def publish_or_fail(table: StoredTable, **changes: Any) -> StoredTable:
        if (
            table.name == name
            and changes.get("folders")
            and next(save_counter) >= after
        ):
            raise OSError("stopped for the test")
        return original_publish(table, **changes)

    with mock.patch.object(StoredTable, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted((plain(row) for row in df.collect()), key=_row_sort_key)


def plain(value: Any) -> Any:
    """Recursively convert the Rows in ``value`` to plain tuples."""
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    return list(map(plain, value)) if isinstance(value, list) else value


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    _assert_rows_equal(collect_sorted_rows(df), expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        source = file / "*.parquet" if file.is_dir() else file
        connection.execute(f"CREATE VIEW {file.stem} AS FROM read_parquet('{source}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """The result has the columns, types and rows that DuckDB gives for ``sql``."""
    expected = pa.table(connect_duckdb(data_dir).sql(sql).arrow())
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    _assert_rows_equal(_arrow_to_tuples(df.toArrow()), _arrow_to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the final plan."""
    return len(re.findall(r"\bExchange ", get_final_plan(df)))


def get_operator_row_counts(df: DataFrame, operator: str) -> list[int]:
    """Execute the query and return the output or shuffle row count of each matching operator."""

    def walk(node: Any) -> Iterator[int]:
        if node.nodeName() == operator:
            metric = (
                "shuffleRecordsWritten" if operator == "Exchange" else "numOutputRows"
            )
            yield node.metrics().apply(metric).value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _is_close(mine: Any, theirs: Any) -> bool:
    if mine == theirs:
        return True
    if isinstance(mine, float) and isinstance(theirs, float):
        both_nan = math.isnan(mine) and math.isnan(theirs)
        return both_nan or math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(mine, dict) and isinstance(theirs, dict):
        return _is_close(sorted(mine.items()), sorted(theirs.items()))
    if isinstance(mine, (list, tuple)) and type(mine) is type(theirs):
        return len(mine) == len(theirs) and all(map(_is_close, mine, theirs))
    return False
