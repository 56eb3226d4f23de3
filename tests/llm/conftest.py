"""Fixtures that exercise large-corpus code paths with a few small documents."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from keyloom.llm.blocks import BLOCK_BYTES_SETTING, FAN_OUT_SETTING
from keyloom.session import configured


@pytest.fixture
def many_blocks(spark: SparkSession) -> Iterator[None]:
    """Lower the block size and fan-out so that a small corpus needs a multi-stage shuffle."""
    with configured(spark, {BLOCK_BYTES_SETTING: 3000, FAN_OUT_SETTING: 6}):
        yield
