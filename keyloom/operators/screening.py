"""Validate input rows and separate those to write from those to quarantine."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.estimates import is_plain_scan
from keyloom.session import materialize

log = logging.getLogger(__name__)

REJECT_REASON = "reject_reason"


@dataclass(frozen=True, eq=False)
class ValidatedRows:
    """Input rows with an added ``REJECT_REASON`` column, which is null for accepted rows."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The rows that passed every check."""
        return self.rows.where(F.isnull(REJECT_REASON)).drop(REJECT_REASON)

    @property
    def rejected(self) -> DataFrame:
        """The rows that failed validation, each with the reason from its first failed check."""
        return self.rows.where(F.isnotnull(REJECT_REASON))

    @cached_property
    def counts(self) -> tuple[int, int]:
        """Accepted and rejected row counts. Unlike accumulators, they are unaffected by retries."""
        n_input, n_rejected = self.rows.agg(
            F.count("*"), F.count(REJECT_REASON)
        ).first()
        return n_input - n_rejected, n_rejected

    def computed_once(self) -> ValidatedRows:
        """Materialize the rows unless they are a plain scan.

        This ensures that separate merge, count and quarantine passes all see the same data.
        """
        return (
            self
            if is_plain_scan(self.rows)
            else ValidatedRows(materialize(self.rows, "input"))
        )

    @contextmanager
    def kept(self) -> Iterator[ValidatedRows]:
        """Persist the rows for the duration of a ``with`` block. The count populates the cache."""
        cached = ValidatedRows(self.rows.persist().select("*"))
        try:
            log.debug("Accepted %d rows and rejected %d", *cached.counts)
            yield cached
        finally:
            self.rows.unpersist()


def screen(rows: DataFrame | ValidatedRows, *checks: Column) -> ValidatedRows:
    """Validate rows against ``checks``. Each yields a reject reason, or null if the row passes."""
    if isinstance(rows, ValidatedRows):
        rows = rows.rows
        checks = (F.col(REJECT_REASON), *checks)
    return ValidatedRows(rows.withColumn(REJECT_REASON, _first_reject_reason(*checks)))


def check_not_null(*columns: str) -> Column:
    """Build a check that rejects rows with a null in any of ``columns``."""
    return _first_reject_reason(
        *[F.when(F.isnull(name), f"null {name}") for name in columns]
    )


def _first_reject_reason(*checks: Column) -> Column:
    return F.coalesce(*checks, F.lit(None).cast("string"))
