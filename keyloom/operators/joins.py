"""Equi-joins that enable Spark's skew join optimization or avoid shuffling the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.tokens import token
from keyloom.operators.estimates import dwarfs
from keyloom.session import materialize

_TOKEN = "_join_token"


def splittable_join(
    many: DataFrame, few: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``many``, which may be heavily skewed, to ``few``, which has few rows per key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A group-by on the join key, before or
    after the join, silently disables this. Adding the key's token to the join keys gives the join
    its own partitioning. Spark still decides whether ``few`` is small enough to broadcast.
    """
    cast_keys = [F.col(name).try_cast(few.schema[name].dataType) for name in on]
    many = many.withColumn(_TOKEN, token(*cast_keys))
    few = few.withColumn(_TOKEN, token(*on))
    return many.join(few, [_TOKEN, *on], how).drop(_TOKEN)


def full_join(
    stored_df: DataFrame, changes_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a full outer join, without shuffling ``stored_df`` if ``changes_df`` is small.

    Spark cannot broadcast either side of a full join. If its size estimate for ``changes_df`` is
    within the broadcast threshold, the join is rewritten as a left join plus the unmatched changes.
    """
    on = list(on)
    if not dwarfs(stored_df, changes_df):
        return stored_df.join(changes_df, on, "full")
    # Materialize the changes so that all three reads below see the same rows.
    changes_df = materialize(changes_df, "changes")
    matched_keys_df = stored_df.select(*on).join(changes_df, on, "left_semi")
    unmatched_df = changes_df.join(matched_keys_df, on, "left_anti")
    return stored_df.join(changes_df, on, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
