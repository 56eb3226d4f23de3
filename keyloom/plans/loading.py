"""Load raw lines into a table: parse them, quarantine invalid records, and upsert the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyloom.operators.screening import ValidatedRows
from keyloom.plans.saving import save
from keyloom.sources.lines import MEMBERS, parse_named, parse_positional
from keyloom.sources.stored import StoredTable


def load_json_lines(
    target: StoredTable,
    lines: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    text: str = "body",
    order: str | None = None,
) -> StoredTable:
    """Upsert one JSON object per line. Null fields clear a column; missing fields preserve it.

    Args:
        columns: The JSON fields to read, including the key. Defaults to all table columns.
        order: The column of ``lines`` that resolves duplicate keys. The highest value wins.
    """
    table = target.scan()
    columns = columns or table.rows.columns
    return _load(
        target, parse_named(lines, table, columns, text), columns, order, MEMBERS
    )


def load_delimited_lines(
    target: StoredTable,
    lines: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    text: str = "body",
    order: str | None = None,
    delimiter: str = ",",
) -> StoredTable:
    """Like :func:`load_json_lines`, but map delimited fields to ``columns`` by position."""
    table = target.scan()
    columns = columns or table.rows.columns
    return _load(
        target, parse_positional(lines, table, columns, text, delimiter), columns, order
    )


def _load(
    target: StoredTable,
    parsed: ValidatedRows,
    columns: Sequence[str],
    order: str | None,
    named: str | None = None,
) -> StoredTable:
    # Cache the parsed rows, since the merge, the counts and the quarantine all read them.
    with parsed.kept() as cached:
        return save(target, cached, columns, order=order, named=named)
