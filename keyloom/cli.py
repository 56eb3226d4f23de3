"""Run jobs on the keyed tables of a warehouse. Tables are named keyspace.table."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.coscan import coscan
from keyloom.operators.dominance import count_greater_before
from keyloom.operators.lookup import JOIN_TYPES, lookup
from keyloom.operators.profiles import size_profile
from keyloom.operators.sizing import ShardBounds
from keyloom.operators.sketches import key_overlaps, key_sketches
from keyloom.operators.spans import describe_spans
from keyloom.plans.claiming import claim_keys
from keyloom.plans.colocation import colocate
from keyloom.plans.copying import copy_table, migrate
from keyloom.plans.export import export_tables
from keyloom.plans.loading import load_delimited_lines, load_json_lines
from keyloom.plans.replay import LogFormat, replay
from keyloom.plans.saving import save
from keyloom.session import build_session, scratch_folder, small_frame
from keyloom.sources.names import UnknownName
from keyloom.sources.pushdown import PUSH_DOWN
from keyloom.sources.stored import StoredTable
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.feeds import FILES_PER_BATCH, read_feed
from keyloom.tracker.streams import STREAM_CONSUMERS
from keyloom.tracker.tables import SCHEMAS

Options = argparse.Namespace
CommandResult = DataFrame | list[StoredTable]
Command = Callable[[Warehouse, Options], CommandResult]

_LOADERS = {"json": load_json_lines, "csv": load_delimited_lines}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Rows are shown or written, and each save is reported as a line of JSON."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("keyloom").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    warehouse = Warehouse(
        spark, options.warehouse or scratch_folder(spark, "warehouse")
    )
    try:
        outcome = options.command(warehouse, options)
    except (UnknownName, ValueError) as refusal:
        print(refusal, file=sys.stderr)
        return 2

    if not isinstance(outcome, DataFrame):
        for table in outcome:
            print(
                json.dumps(
                    {"table": table.name, **asdict(table.report), "paths": table.paths}
                )
            )
    elif options.output:
        outcome.write.parquet(options.output)
    else:
        outcome.show(options.show, truncate=60)
    return 0


def _attach(warehouse: Warehouse, options: Options) -> CommandResult:
    """Declare existing Parquet files as a table."""
    return [
        warehouse.attach(options.table, options.path, options.key, sets=options.sets)
    ]


def _create(warehouse: Warehouse, options: Options) -> CommandResult:
    """Create an empty table, unless it exists."""
    return [
        warehouse.create_table(
            options.table, options.schema, options.key, sets=options.sets
        )
    ]


def _truncate(warehouse: Warehouse, options: Options) -> CommandResult:
    """Empty a table, keeping its columns and key."""
    return [warehouse.table(options.table).truncate()]


def _describe(warehouse: Warehouse, options: Options) -> CommandResult:
    """List the columns of tables with their key roles."""
    return warehouse.describe(*options.tables)


def _profile(warehouse: Warehouse, options: Options) -> CommandResult:
    """Measure the rows, keys and bytes of tables."""
    return size_profile([warehouse.scan(name).named(name) for name in options.tables])


def _scan(warehouse: Warehouse, options: Options) -> CommandResult:
    """Read a table."""
    table = warehouse.scan(options.table, options.as_of).where(options.where)
    if options.limit is not None:
        table = table.limit(options.limit)
    return table.select(*options.select).to_df()


def _count(warehouse: Warehouse, options: Options) -> CommandResult:
    """Count a table's rows, from the statistics of its files where that is possible."""
    count = (
        warehouse.scan(options.table).where(options.where).plan_count(options.push_down)
    )
    record = {"n_rows": count.run(), "pushed": count.pushed}
    return small_frame(warehouse.spark, [record], "n_rows bigint, pushed boolean")


def _overlap(warehouse: Warehouse, options: Options) -> CommandResult:
    """Estimate how many partition keys each pair of tables has in common."""
    scans = {name: warehouse.scan(name) for name in options.tables}
    keys = {
        name: scan.select(*scan.key.partition).to_df() for name, scan in scans.items()
    }
    return key_overlaps(key_sketches(keys))


def _disorder(warehouse: Warehouse, options: Options) -> CommandResult:
    """Give each row the number of earlier rows in its span that are greater in a column."""
    table = warehouse.scan(options.table).select(*options.select)
    return count_greater_before(table, options.column)


def _spans(warehouse: Warehouse, options: Options) -> CommandResult:
    """Report on each span of a table."""
    return describe_spans(warehouse.scan(options.table), options.by)


def _lookup(warehouse: Warehouse, options: Options) -> CommandResult:
    """Look the rows of a dataset up in a table."""
    table = warehouse.scan(options.table).select(*options.select)
    rows = _input(warehouse, options)
    return lookup(rows, table, on=options.on, key=options.key, how=options.how)


def _coscan(warehouse: Warehouse, options: Options) -> CommandResult:
    """Line tables up on a shared key."""
    first, *others = options.tables
    keys = options.keys and [key.split(",") for key in options.keys]
    return coscan(warehouse.scan(first), *others, keys=keys).to_df()


def _save(warehouse: Warehouse, options: Options) -> CommandResult:
    """Upsert a dataset into a table."""
    target = warehouse.table(options.table)
    rows = _input(warehouse, options)
    times = {"timestamp": options.timestamp, "ttl": options.ttl}
    return [save(target, rows, options.columns, order=options.order, **times)]


def _load(warehouse: Warehouse, options: Options) -> CommandResult:
    """Parse a dataset of raw lines and upsert them into a table."""
    target = warehouse.table(options.table)
    lines = _input(warehouse, options)
    load = _LOADERS[options.format]
    return [
        load(target, lines, options.columns, text=options.text, order=options.order)
    ]


def _replay(warehouse: Warehouse, options: Options) -> CommandResult:
    """Apply a log of inserts, updates and deletes to a table, and read what is then visible."""
    log_format = LogFormat(
        until=options.until, delete_partition=options.delete_partition
    )
    log = _input(warehouse, options)
    replayed = replay(
        warehouse.table(options.table), log, log_format, options.stored_ts
    )
    return replayed.to_df(options.as_of)


def _copy(warehouse: Warehouse, options: Options) -> CommandResult:
    """Copy a table into another, which may have its own key."""
    source = warehouse.scan(options.table).select(*options.select)
    return [
        copy_table(
            warehouse, source, options.target, key=options.key, order=options.order
        )
    ]


def _migrate(warehouse: Warehouse, options: Options) -> CommandResult:
    """Copy a table under a wider key, in steps that a rerun resumes."""
    derived = {name: F.expr(sql) for name, sql in options.derive}
    return [migrate(warehouse, options.table, options.target, options.key, derived)]


def _export(warehouse: Warehouse, options: Options) -> CommandResult:
    """Export tables in shards that keep each partition key whole."""
    tables = [warehouse.scan(name) for name in options.tables]
    bounds = ShardBounds(options.max_keys, options.max_mb)
    return export_tables(tables, options.folder, bounds).tables


def _colocate(warehouse: Warehouse, options: Options) -> CommandResult:
    """Copy tables into a keyspace, placed alike so that reading them together needs no shuffle."""
    return colocate(
        warehouse, [warehouse.scan(name) for name in options.tables], options.keyspace
    )


def _claim(warehouse: Warehouse, options: Options) -> CommandResult:
    """Let each input row take its key if that is free, hold it for a time, and show who won."""
    feed = _input(warehouse, options)
    order = {"attempt_id": options.id, "at": options.at}
    return claim_keys(
        warehouse, options.table, feed, options.key, options.ttl, **order
    ).outcomes


def _tracker(warehouse: Warehouse, options: Options) -> CommandResult:
    """Run one of the video tracker's jobs on a folder of its Parquet files."""
    module, _, name = options.job.partition(".")
    try:
        job = getattr(importlib.import_module(f"keyloom.tracker.{module}"), name)
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(
            f"There is no job {options.job}; name it like scans.count_rows"
        ) from None
    return job(warehouse.spark, options.data_dir)


def _follow(warehouse: Warehouse, options: Options) -> CommandResult:
    """Keep one of the tracker's live tables current from folders of feed files, or resume that."""
    *feeds, follow = STREAM_CONSUMERS[options.table]
    if len(options.folders) != len(feeds):
        raise ValueError(f"Table {options.table} needs one folder for each of {feeds}")
    streams = [
        read_feed(warehouse.spark, folder, SCHEMAS[feed], options.files_per_batch)
        for folder, feed in zip(options.folders, feeds)
    ]
    follow(warehouse, *streams, interval=options.interval).awaitTermination()
    return [warehouse.table(options.table)]


def _input(warehouse: Warehouse, options: Options) -> DataFrame:
    return warehouse.spark.read.parquet(options.input).where(options.where)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keyloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--conf", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positional: str, gives_rows: bool = False) -> Callable:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=command, warehouse=None)
        if command is not _tracker:
            sub.add_argument("warehouse", help="the root folder of the warehouse")
        for argument in positional:
            sub.add_argument(
                argument, nargs="+" if argument in ("tables", "folders") else None
            )
        if "input" in positional:
            sub.add_argument(
                "--where", default="true", help="a SQL filter on the input files"
            )
        if gives_rows:
            sub.add_argument(
                "--output", help="a new folder to write the rows to, as Parquet"
            )
            sub.add_argument(
                "--show", type=int, default=20, help="rows to print without --output"
            )
        return sub.add_argument

    key = {"help": "a primary key, like 'site, day; place'"}
    sets = {"nargs": "+", "default": (), "help": "the array columns that hold sets"}
    select = {
        "nargs": "+",
        "default": (),
        "help": "the table's columns or SQL expressions to keep",
    }
    columns = {"nargs": "+", "help": "the columns to write, the key included"}
    order = {"help": "the column whose greatest value wins among rows for one key"}
    as_of = {
        "type": datetime.fromisoformat,
        "help": "hide the values that expire by this time",
    }

    for option in (add(_attach, "table", "path"), add(_create, "table", "schema")):
        option("--key", required=True, **key)
        option("--sets", **sets)
    add(_truncate, "table")
    add(_describe, "tables", gives_rows=True)
    add(_profile, "tables", gives_rows=True)

    option = add(_scan, "table", gives_rows=True)
    option("--select", **select)
    option("--where", default="true", help="a SQL filter")
    option("--limit", type=int, help="keep this many rows, the first in key order")
    option("--as-of", **as_of)

    option = add(_count, "table", gives_rows=True)
    option("--where", default="true", help="a SQL filter")
    option("--push-down", choices=PUSH_DOWN, default="auto")

    add(_overlap, "tables", gives_rows=True)
    add(_disorder, "table", "column", gives_rows=True)("--select", **select)
    add(_spans, "table", gives_rows=True)(
        "--by", nargs="+", help="the key prefix to group by"
    )

    option = add(_lookup, "table", "input", gives_rows=True)
    option("--on", nargs="+", help="the key prefix to match")
    option("--key", nargs="+", help="the input's columns with the values to look up")
    option("--how", choices=JOIN_TYPES, default="inner")
    option("--select", **select)

    option = add(_coscan, "tables", gives_rows=True)
    option(
        "--keys",
        nargs="+",
        help="one key prefix per table, its columns joined by commas",
    )

    option = add(_save, "table", "input")
    option("--columns", **columns)
    option("--order", **order)
    option("--timestamp", type=datetime.fromisoformat, help="the write time")
    option("--ttl", type=int, help="the seconds to live")

    option = add(_load, "table", "input")
    option("--format", choices=_LOADERS, required=True)
    option("--text", default="body", help="the input's column with the lines")
    option("--columns", **columns)
    option("--order", **order)

    option = add(_replay, "table", "input", gives_rows=True)
    option("--as-of", **as_of)
    option("--stored-ts", help="the column with the stored rows' write time")
    option(
        "--until",
        default=LogFormat.until,
        help="the log's column with the end of a range",
    )
    option(
        "--delete-partition",
        default=LogFormat.delete_partition,
        help="that operation's name",
    )

    option = add(_copy, "table", "target")
    option("--key", **key)
    option("--select", **select)
    option("--order", **order)

    option = add(_migrate, "table", "target")
    option("--key", required=True, **key)
    option("--derive", nargs=2, action="append", default=[], metavar=("COLUMN", "SQL"))

    option = add(_export, "folder", "tables")
    option("--max-keys", type=int, default=ShardBounds.max_keys, help="keys per shard")
    option("--max-mb", type=int, default=ShardBounds.max_mb, help="megabytes per shard")

    add(_colocate, "keyspace", "tables")

    option = add(_claim, "table", "input", gives_rows=True)
    option("--key", required=True, **key)
    option("--ttl", type=int, required=True, help="the seconds for which a key is held")
    option("--id", required=True, help="the input's column that identifies an attempt")
    option("--at", required=True, help="the input's column with the time of an attempt")

    add(_tracker, "job", "data_dir", gives_rows=True)

    option = add(_follow, "folders")
    option("table", choices=STREAM_CONSUMERS)
    option(
        "--interval", help="keep running and look for files this often, like '1 minute'"
    )
    option("--files-per-batch", type=int, default=FILES_PER_BATCH)
    return parser
