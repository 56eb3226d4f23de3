"""Process a feed of conditional inserts with a TTL, and store the final holder of each key."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keyloom.keys import Key
from keyloom.operators.claims import resolve_claims
from keyloom.operators.screening import check_not_null, screen
from keyloom.session import materialize
from keyloom.sources.stored import StoredTable
from keyloom.sources.warehouse import Warehouse


@dataclass(frozen=True, eq=False)
class Claims:
    """The ``holders`` table, the per-attempt ``outcomes``, and the applied and refused counts."""

    holders: StoredTable
    outcomes: DataFrame
    n_applied: int
    n_refused: int


def claim_keys(
    warehouse: Warehouse,
    target: str,
    feed: DataFrame,
    key: Key | str,
    ttl: int | timedelta,
    *,
    attempt_id: str,
    at: str,
) -> Claims:
    """Process each row of ``feed`` as an attempt to claim its key for ``ttl``.

    All keys start unclaimed. ``target`` is overwritten with the latest ``holder_id`` and
    ``expires_at`` for each key, and the counts are stored in its progress metadata. Rows with a
    null key, attempt ID or timestamp are quarantined.
    """
    key = Key.of(key)
    validated = screen(
        feed, check_not_null(*key.columns, attempt_id, at)
    ).computed_once()
    outcomes_df = resolve_claims(validated.accepted, key.columns, attempt_id, at, ttl)
    # Collect metrics in the write stage, where Spark counts only one attempt per task.
    observation = Observation()
    is_applied = F.col("applied")
    metrics = F.count_if(is_applied).alias("n_applied"), F.count_if(~is_applied).alias(
        "n_refused"
    )
    outcomes_df = materialize(outcomes_df.observe(observation, *metrics), "claims")
    counts = observation.get
    latest_holders_df = outcomes_df.groupBy(*key.columns).agg(
        F.max_by("holder_id", "expires_at").alias("holder_id"),
        F.max("expires_at").alias("expires_at"),
    )
    holders = warehouse.create_table(target, latest_holders_df.schema, key).replace(
        latest_holders_df, validated, counts
    )
    return Claims(holders, outcomes_df, **counts)
