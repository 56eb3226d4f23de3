"""Column expressions for documents, and a helper for joining results back to them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def id_or_max(col_name: str = "doc_id") -> Column:
    """Cast an id column to bigint, replacing nulls with `MAX_ID` for comparisons and joins."""
    return F.coalesce(F.col(col_name).cast("bigint"), F.lit(MAX_ID))


def split_words(text: Column) -> Column:
    """Split a text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression in a text."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer inlines a named column's expression into filters and array lambdas, where it
    would be re-evaluated for every element. Lambda arguments are never inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().int}"


def annotate(
    df: DataFrame,
    on: Mapping[str, Column],
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to ``df`` by left joining ``lookup_df``, which has at most one row per key.

    ``on`` maps the join keys of ``lookup_df`` to expressions over ``df``. ``build_columns``
    receives the matched row as a struct, or null if there is no match. Both sides of the join come
    directly from a shuffle, so Spark can split skewed keys.
    """
    match_col = temp_column_name()
    key_cols = {name: temp_column_name() for name in on}
    keyed = df.withColumns({key_cols[name]: value for name, value in on.items()})
    join_conditions = [F.col(key_cols[name]) == F.col(match_col)[name] for name in on]
    joined = keyed.join(
        lookup_df.select(F.struct("*").alias(match_col)), join_conditions, "left"
    )
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        match_col, *key_cols.values()
    )
