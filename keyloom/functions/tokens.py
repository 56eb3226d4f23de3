"""Tokens: 64-bit hashes of the partition key, by which tables are sliced and sharded."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.columns import ColumnOrName

# Slice boundaries use only the upper 32 bits of a token to avoid 64-bit overflow.
_HALF_BITS = 32
_MIN_INT32 = -(2**31)


class TokenRange(NamedTuple):
    """An inclusive range of tokens from ``first`` to ``last``."""

    first: int
    last: int

    @property
    def fraction(self) -> float:
        """The fraction of the token space covered by this range."""
        return (self.last - self.first + 1) / 2**64


def token(*partition_key: ColumnOrName) -> Column:
    """The token of a partition key. Equal values of different types give different tokens."""
    return F.xxhash64(*partition_key)


def token_slice(slice_index: int, n_slices: int) -> TokenRange:
    """Return one of ``n_slices`` equal, non-overlapping ranges that cover the token space."""
    if not 0 <= slice_index < n_slices < 2**31:
        raise ValueError(f"There is no slice {slice_index} among {n_slices}")

    def get_start_token(index: int) -> int:
        rounded_up = -((-index << _HALF_BITS) // n_slices)
        return (rounded_up + _MIN_INT32) << _HALF_BITS

    return TokenRange(
        get_start_token(slice_index), get_start_token(slice_index + 1) - 1
    )


def slice_number(token_col: ColumnOrName, n_slices: int) -> Column:
    """Return the index of the :func:`token_slice` that contains each token."""
    high_bits = F.shiftright(token_col, _HALF_BITS) - _MIN_INT32
    return F.shiftright(high_bits * n_slices, _HALF_BITS).cast("int")
