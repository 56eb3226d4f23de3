"""Shared pytest fixtures: a session-scoped SparkSession and common test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from keyloom import KeyedTable, Warehouse
from keyloom.operators.blocks import BLOCK_ROWS_SETTING
from keyloom.session import configured
from tests.support import create_df, start_session

# Each Hypothesis example runs several Spark jobs, so use a few large examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the tracker's sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def small_blocks(spark: SparkSession) -> Iterator[None]:
    """Lower the block size so that keys with more than a few rows are treated as oversized."""
    with configured(spark, {BLOCK_ROWS_SETTING: 7}):
        yield


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that Spark plans as if all tables were large."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="session")
def numbers(spark: SparkSession) -> KeyedTable:
    """Return the numbers 0 to 99 in descending order, with the last digit as partition key."""
    rows = [
        (str(n % 10), n, n * n, None if n % 2 else {"n": str(n)})
        for n in reversed(range(100))
    ]
    schema = "digit string, n int, square bigint, notes map<string,string>"
    return KeyedTable(create_df(spark, schema, rows), "digit; n", "numbers")


@pytest.fixture(scope="session")
def grid(spark: SparkSession) -> KeyedTable:
    """Sixteen rows under a composite partition key and two clustering columns."""
    rows = [(s, d, h, q) for s in "ba" for d in (2, 1) for h in (2, 1) for q in (2, 1)]
    schema = "site string, day int, hour int, seq int"
    return KeyedTable(create_df(spark, schema, rows), "site, day; hour, seq", "grid")
