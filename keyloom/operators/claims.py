"""Insert-if-not-exists claims that hold a key for a time to live (TTL).

Each attempt's outcome depends on all earlier attempts, but no key has to be processed by a single
task. An attempt after a gap of at least one TTL always succeeds and starts a burst. One ordered
pass resolves that attempt and those it blocks, leaving only the attempts after it expires. Among
those, each success links to the first attempt after its expiry, and the links are traversed by
pointer doubling.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.clock import duration_micros, from_epoch_micros, instant_micros
from keyloom.keys import Key
from keyloom.operators.joins import splittable_join
from keyloom.operators.lookup import lookup_as_of
from keyloom.operators.series import Series
from keyloom.session import materialize
from keyloom.table import KeyedTable


def resolve_claims(
    attempts_df: DataFrame,
    key: Sequence[str],
    attempt_id: str,
    at: str,
    ttl: int | timedelta,
) -> DataFrame:
    """Return one row per attempt with its key, ID, ``applied``, ``holder_id`` and ``expires_at``.

    Attempts are ordered by ``at`` and then by ID, both of which must be non-null. Rows with the
    same ID are duplicates. A key is available again exactly at its expiry time, and a rejected
    attempt does not extend the TTL.
    """
    if not ttl > type(ttl)():
        raise ValueError(f"A claim needs a time to live above zero, not {ttl}")
    ttl_micros = duration_micros(attempts_df, ttl)
    timed_df = attempts_df.select(
        *key, attempt_id, instant_micros(attempts_df, at).alias("_time")
    )
    bursts_df = materialize(
        _assign_bursts(timed_df, key, attempt_id, ttl_micros), "bursts"
    )
    time = F.col("_time")
    first_expiry = F.col("_opener._time") + ttl_micros
    resolved_df = bursts_df.where(time < first_expiry).select(
        *timed_df.columns, "_opener"
    )
    # The first attempt after the burst's initial claim expires is also guaranteed to succeed.
    is_guaranteed = (F.col("_prior") < first_expiry).alias("_certain")
    pending_df = bursts_df.where(time >= first_expiry).select(
        *timed_df.columns, "_prior", is_guaranteed
    )
    pending_df = materialize(pending_df, "attempts")

    # Among attempts with the same timestamp, only the first can succeed.
    candidates_df = pending_df.where(F.col("_prior") < time).withColumnRenamed(
        attempt_id, "holder_id"
    )
    successes_df = materialize(
        _find_successful_claims(candidates_df, list(key), ttl_micros), "holders"
    )
    holders = KeyedTable(successes_df, Key(tuple(key), ("_time",))).select(
        "_time", "holder_id"
    )
    matched_df = lookup_as_of(pending_df.select(*timed_df.columns), holders, "_time")
    matched_df = matched_df.unionByName(
        resolved_df.withColumnRenamed("_opener", "found")
    )
    outcomes_df = matched_df.select(
        *key,
        attempt_id,
        (F.col("found.holder_id") == F.col(attempt_id)).alias("applied"),
        "found.holder_id",
        from_epoch_micros(F.col("found._time") + ttl_micros).alias("expires_at"),
    )
    return outcomes_df.dropDuplicates([attempt_id])


def _assign_bursts(
    timed_df: DataFrame, key: Sequence[str], attempt_id: str, ttl_micros: Column
) -> DataFrame:
    """Add the previous attempt's time as ``_prior`` and the burst's first claim as ``_opener``."""
    time, prev_time = F.col("_time"), F.col("_prior")
    # Deduplicate first, since identical rows cannot be split across blocks.
    series = Series.of(timed_df.distinct(), key, ["_time", attempt_id], like=timed_df)
    claim = F.struct(time, F.col(attempt_id).alias("holder_id"))
    first_claim = F.when(prev_time.isNull() | (time >= prev_time + ttl_micros), claim)
    return (
        series.shifted(time, {"_prior": -1})
        .filled_forward("_opener", first_claim)
        .to_df()
    )


def _find_successful_claims(
    candidates_df: DataFrame, key: list[str], ttl_micros: Column
) -> DataFrame:
    """Return the candidates flagged ``_certain`` and all those reachable from them by links."""
    join_keys, time = [*key, "_time"], F.col("_time")

    # Only links to attempts that are not guaranteed to succeed matter, and those start within the
    # same burst. Negating time turns finding the first attempt after an expiry into an as-of lookup.
    unresolved_df = candidates_df.where(~F.col("_certain")).withColumn(
        "_reversed", -time
    )
    successors = KeyedTable(unresolved_df, Key(tuple(key), ("_reversed",))).select(
        "_time", "_prior"
    )
    sources_df = unresolved_df.select(*key, F.col("_prior").alias("_time"))
    links_df = lookup_as_of(sources_df, successors, -(time + ttl_micros), how="inner")
    links_df = links_df.where(F.col("found._prior") < time + ttl_micros)
    links_df = materialize(
        links_df.select(*join_keys, F.col("found._time").alias("_next")), "links"
    )

    reached_df = candidates_df.where("_certain").select(*join_keys)
    while not links_df.isEmpty():
        frontier_df = links_df.join(reached_df, join_keys, "left_semi").select(
            *key, "_next"
        )
        reached_df = reached_df.union(materialize(frontier_df, "successes"))
        # Any remaining success must be a link target. That set shrinks as chains merge.
        targets_df = links_df.select(*key, "_next").distinct()
        active_links_df = links_df.join(
            reached_df.union(targets_df), join_keys, "left_semi"
        )
        doubled_df = splittable_join(
            active_links_df.toDF(*key, "_from", "_time"), links_df, join_keys
        )
        links_df = materialize(
            doubled_df.select(*key, F.col("_from").alias("_time"), "_next"), "links"
        )
    return candidates_df.join(reached_df, join_keys, "left_semi").select(
        *join_keys, "holder_id"
    )
