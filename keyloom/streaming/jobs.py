"""Streaming jobs that upsert rows, maintain running aggregates, or replay statements.

Each job creates its table if it does not exist and forwards extra options to
:func:`keyloom.streaming.sink.start_merge_stream`. Late rows are never dropped unless the caller
sets a watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.columns import quoted
from keyloom.keys import Key
from keyloom.operators.screening import ValidatedRows, check_not_null, screen
from keyloom.plans.replay import LogFormat
from keyloom.session import empty_frame
from keyloom.sources.stored import StoredTable
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.sink import start_merge_stream


def stream_upserts(
    warehouse: Warehouse,
    target: str,
    key: Key | str,
    stream: DataFrame | ValidatedRows,
    *,
    order: Sequence[str],
    to_rows: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    **options: Any,
) -> StreamingQuery:
    """Upsert a stream into ``target``, keeping the row with the highest ``order`` values per key.

    ``to_rows`` transforms each batch, which must already have the key columns, into table rows.
    """
    key = Key.of(key)
    validated = screen(stream, check_not_null(*key.columns))
    schema = to_rows(empty_frame(warehouse.spark, validated.accepted.schema)).schema
    sort_key = f"struct({', '.join(map(quoted, order))})"
    merge_rule = {
        c: f"max_by({quoted(c)}, {sort_key})"
        for c in schema.names
        if c not in key.columns
    }
    table = warehouse.create_table(target, schema, key).merging_by(merge_rule)
    return start_merge_stream(table, validated, to_rows, **options)


def stream_aggregates(
    warehouse: Warehouse,
    target: str,
    key: Key | str,
    stream: DataFrame,
    *,
    event_id: str,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    **options: Any,
) -> StreamingQuery:
    """Maintain running ``sums`` and ``maxima`` per key, deduplicating events by ``event_id``.

    Seen IDs are kept in Spark's state store, partitioned by ID. If ``stream`` has a watermark, they
    expire after the watermark delay; otherwise duplicates are detected however late they arrive.
    """
    key, measures = Key.of(key), {**sums, **(maxima or {})}
    has_watermark = any(
        "spark.watermarkDelayMs" in field.metadata for field in stream.schema
    )
    deduplicate = (
        stream.dropDuplicatesWithinWatermark if has_watermark else stream.dropDuplicates
    )

    def select_measures(events: DataFrame) -> DataFrame:
        return events.select(
            *key.columns, *[value.alias(c) for c, value in measures.items()]
        )

    merge_rule = {c: f"{'sum' if c in sums else 'max'}({quoted(c)})" for c in measures}
    totals = (
        select_measures(stream)
        .groupBy(*key.columns)
        .agg(*[F.expr(merge_rule[c]).alias(c) for c in merge_rule])
    )
    table = warehouse.create_table(target, totals.schema, key).merging_by(merge_rule)
    validated = screen(deduplicate([event_id]), check_not_null(*key.columns))
    return start_merge_stream(table, validated, select_measures, **options)


def stream_statements(
    target: StoredTable,
    stream: DataFrame,
    log_format: LogFormat,
    stored_ts: str | None = None,
    **options: Any,
) -> StreamingQuery:
    """Replay a stream of statements, with the same result as :func:`keyloom.plans.replay.replay`."""
    versions = target.versions(stored_ts)
    if not target.state.folders:
        target = target.publish(schema=versions.entries.rows.schema.toNullable())
    elif not target.is_versioned:
        target = target.replace_versions(versions)
    return start_merge_stream(
        target.merging_by(versions.merge_rule),
        log_format.screen(stream, target.key),
        lambda statements: log_format.entries(statements, versions),
        **options,
    )
