"""Estimate table sizes from token range statistics and derive shard counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import (
    ColumnOrName,
    as_column,
    null_to_zero,
    integer_divide,
    total,
)
from keyloom.functions.parsing import parse_integer
from keyloom.functions.tokens import token
from keyloom.operators.profiles import size_profile
from keyloom.table import KeyedTable

BYTES_PER_MB = 2**20

_EXACT_DECIMAL = "decimal(38,0)"
_LONG_DECIMAL = "decimal(19,0)"


@dataclass(frozen=True)
class ShardBounds:
    """Upper limits on the average shard size, and the minimum shard count."""

    max_keys: int = 100_000
    max_mb: int = 64
    min_shards: int = 8

    def __post_init__(self) -> None:
        if min(self.max_keys, self.max_mb, self.min_shards) < 1:
            raise ValueError(f"All bounds must be at least 1: {self}")

    def n_shards(self, n_keys: ColumnOrName, size_mb: ColumnOrName) -> Column:
        """Return the smallest shard count that satisfies the bounds, as a column expression."""
        by_keys = _ceil_div(n_keys, self.max_keys)
        by_size = _ceil_div(size_mb, self.max_mb)
        return F.greatest(F.lit(self.min_shards), by_keys, by_size)

    def shards_for(self, n_keys: int, n_bytes: int) -> int:
        """Return the smallest shard count that satisfies the bounds for a known size."""
        by_size = -(-n_bytes // (self.max_mb * BYTES_PER_MB))
        return max(self.min_shards, -(-n_keys // self.max_keys), by_size)


@dataclass(frozen=True, eq=False)
class Sharding:
    """An assignment of partition keys to ``n_shards`` shards that all of ``tables`` share."""

    tables: Sequence[KeyedTable]
    n_shards: int

    def __post_init__(self) -> None:
        if len({len(table.key.partition) for table in self.tables}) != 1:
            raise ValueError(
                "Tables can share shards only with partition keys of equal length"
            )

    @classmethod
    def measured(cls, tables: Sequence[KeyedTable], bounds: ShardBounds) -> Sharding:
        """Create a sharding sized for the tables' combined key and byte counts."""
        n_keys, n_bytes = (
            size_profile(tables).agg(F.max("n_keys"), F.max("n_bytes")).first()
        )
        return cls(tables, bounds.shards_for(n_keys, n_bytes))

    def shard_of(self, table: KeyedTable) -> Column:
        """Return each row's shard. Keys are cast to a common type so equal keys hash the same."""
        keys_df = table.rows.select(*table.key.partition)
        for other in self.tables:
            keys_df = keys_df.union(other.rows.select(*other.key.partition))
        key_hash = token(
            *[F.col(field.name).cast(field.dataType) for field in keys_df.schema]
        )
        return F.pmod(key_hash, F.lit(self.n_shards)).cast("int")


def estimate_sizes(range_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Extrapolate each table's size from the fraction of the token space that its ranges cover.

    ``range_stats`` has the columns ``by``, which identify a table; ``range_start`` and
    ``range_end``, tokens as decimal strings; ``partitions_count`` and ``mean_partition_size``.
    Ranges that wrap around or fail to parse are skipped. If a table has only one range, it is
    treated as covering the whole table regardless of its bounds.

    Returns ``n_ranges``, ``covered``, ``est_keys`` and ``est_mb``. The estimates use exact
    arithmetic and are then truncated. If very low coverage makes one overflow a bigint, the job
    fails with an error that names the table.
    """
    start, end = (
        parse_integer(F.col(name), "long") for name in ("range_start", "range_end")
    )
    n_keys = null_to_zero("partitions_count").cast(_LONG_DECIMAL)
    width = F.col("_width")
    is_single_range = F.count("*") == 1
    token_space_size = F.lit(str(2**64)).cast(_EXACT_DECIMAL)
    overflow = F.raise_error(
        F.concat_ws(" ", F.lit("An estimate exceeds a bigint for"), *by)
    )

    def sum_valid_ranges(value: ColumnOrName) -> Column:
        valid_total = total(F.when(width.isNotNull(), as_column(value)))
        return F.when(is_single_range, F.sum(value)).otherwise(valid_total)

    return (
        range_stats.select(
            *by,
            F.when(
                start <= end, end.cast(_LONG_DECIMAL) - start.cast(_LONG_DECIMAL)
            ).alias("_width"),
            n_keys.alias("_keys"),
            (n_keys * null_to_zero("mean_partition_size").cast(_LONG_DECIMAL)).alias(
                "_bytes"
            ),
        )
        .groupBy(*by)
        .agg(
            sum_valid_ranges(F.lit(1)).alias("n_ranges"),
            sum_valid_ranges("_keys").alias("_keys"),
            sum_valid_ranges("_bytes").alias("_bytes"),
            F.when(is_single_range, token_space_size)
            .otherwise(total(width))
            .alias("_width"),
        )
        .select(
            *by,
            "n_ranges",
            (width.cast("double") / 2.0**64).alias("covered"),
            F.coalesce(
                _extrapolate_to_all_tokens(F.col("_keys") * BYTES_PER_MB, width),
                overflow,
            ).alias("est_keys"),
            F.coalesce(
                _extrapolate_to_all_tokens(F.col("_bytes"), width), overflow
            ).alias("est_mb"),
        )
    )


def _extrapolate_to_all_tokens(amount: Column, width: Column) -> Column:
    """Compute ``amount`` / 2^20 * 2^64 / ``width`` in two steps to stay within 38 digits."""
    factor = 2**64 // BYTES_PER_MB
    scaled = integer_divide(amount, width) * factor + integer_divide(
        amount % width * factor, width
    )
    fits_bigint = F.abs(amount.cast("double")) / width < 2.0**63 / factor
    return F.when(width == 0, 0).when(fits_bigint, scaled)


def _ceil_div(dividend: ColumnOrName, divisor: int) -> Column:
    return integer_divide(dividend, divisor) + (as_column(dividend) % divisor > 0).cast(
        "long"
    )
