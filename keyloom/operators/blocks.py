"""Split the rows of skewed keys into contiguous blocks so no task processes an entire hot key.

This is order-preserving salting. Split points are sampled and affect only load balancing, never
the result. They are computed before the main job starts, so a task retried after an executor
failure assigns each row to the same block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The ID of a split key (null for unsplit keys) and the block index within that key.
SPLIT_KEY = "_cut_key"
BLOCK = "_block"

BLOCK_ROWS_SETTING = "spark.keyloom.blockRows"

# Caps the number of split points, since they are collected to the driver.
MAX_SPLITS = 2**17

_MIN_BLOCK_ROWS = 2**15
_MAX_BLOCK_ROWS = 2**21
_BLOCKS_PER_CORE = 4
_SAMPLES_PER_BLOCK = 64
_MAX_BROADCAST_BYTES = 32 << 20
_SPLIT_POINTS = "_cut_points"


@dataclass(frozen=True, eq=False)
class SplitPoints:
    """Block boundaries for skewed keys. ``points`` has one row per key, with a sorted array."""

    points: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    most_per_key: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SPLIT_KEY`` and ``BLOCK`` (the number of split points before a row) to ``df``."""
        key_aliases = {name: f"_cut_by_{name}" for name in self.by}
        join_condition = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
        ]
        passthrough_cols = [*df.columns, SPLIT_KEY]
        points_df = self.points.withColumnsRenamed(key_aliases)
        df = df.join(points_df, join_condition, "left").withColumn(BLOCK, F.lit(0))

        for bit in reversed(range(self.most_per_key.bit_length())):
            candidate_block = F.col(BLOCK) + 2**bit
            is_after = F.get(_SPLIT_POINTS, candidate_block - 1) < F.struct(*self.order)
            next_block = F.when(is_after, candidate_block).otherwise(F.col(BLOCK))
            # Binary search step. The optimizer would inline a plain column into every use in the
            # next step, growing the plan exponentially, but it cannot inline through a generator.
            # A generator drops its consumed columns by position, so select them first, where
            # nested column pruning cannot shift them.
            df = df.select(BLOCK, _SPLIT_POINTS, *passthrough_cols).withColumn(
                BLOCK, F.explode(F.array(next_block))
            )
        return df.select(*passthrough_cols, BLOCK)


def find_split_points(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    block_rows: int | None = None,
) -> SplitPoints | None:
    """Sample split points for keys larger than two blocks. Return None if there are none."""
    spark = df.sparkSession
    keys_df = df.select(*by, *order)
    n_rows = keys_df.count()
    block_rows = max(
        block_rows or _target_block_rows(spark, n_rows), 2 * n_rows // MAX_SPLITS
    )
    if n_rows <= 2 * block_rows:
        return None
    sampled_df = _cut_points(keys_df, by, order, block_rows)
    arrow_table = sampled_df.toArrow()
    if not arrow_table.num_rows:
        return None
    points_df = spark.createDataFrame(
        arrow_table.append_column(
            SPLIT_KEY, pa.array(range(arrow_table.num_rows), pa.int32())
        ),
        sampled_df.schema.toNullable().add(SPLIT_KEY, "integer"),
    )
    if arrow_table.nbytes <= _MAX_BROADCAST_BYTES:
        points_df = F.broadcast(points_df)
    return SplitPoints(
        points_df,
        by,
        order,
        pc.max(pc.list_value_length(arrow_table[_SPLIT_POINTS])).as_py(),
    )


def _target_block_rows(spark: SparkSession, n_rows: int) -> int:
    configured_rows = spark.conf.get(BLOCK_ROWS_SETTING, None)
    if configured_rows:
        return int(configured_rows)
    rows_per_block = n_rows // (
        _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return min(max(rows_per_block, _MIN_BLOCK_ROWS), _MAX_BLOCK_ROWS)


def _cut_points(
    keys_df: DataFrame, by: Sequence[str], order: Sequence[str], block_rows: int
) -> DataFrame:
    """Return one row per skewed key, with its split points.

    The window runs only over the sample, a fixed number of rows per block. Blocks are sized so the
    expected count is at most half of ``MAX_SPLITS``; hitting the limit only enlarges some blocks.
    """
    stride = min(_SAMPLES_PER_BLOCK, block_rows)
    return (
        keys_df.sample(stride / block_rows, seed=0)
        .withColumn(
            "_place", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
        .where(F.col("_place") % stride == 0)
        .limit(MAX_SPLITS)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias(_SPLIT_POINTS))
        .where(F.size(_SPLIT_POINTS) > 1)
    )
