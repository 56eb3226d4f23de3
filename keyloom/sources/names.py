"""Table names of the form ``'keyspace.table'``."""

from __future__ import annotations

import difflib
from collections.abc import Iterable


class UnknownName(KeyError):
    """Raised when a keyspace or table is not found. Suggests up to two similar names."""

    def __init__(self, subject: str, name: str, known_names: Iterable[str]) -> None:
        suggestions = " or ".join(
            difflib.get_close_matches(name, list(known_names), n=2)
        )
        super().__init__(
            f"{subject} not found" + (suggestions and f", did you mean {suggestions}?")
        )

    def __str__(self) -> str:
        return self.args[0]


def split_name(name: str) -> tuple[str, str]:
    """Split a qualified name into its keyspace and table."""
    keyspace, dot, table = name.partition(".")
    if not dot:
        raise ValueError(f"A table is named 'keyspace.table', unlike {name!r}")
    return keyspace, table
