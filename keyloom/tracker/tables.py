"""Schemas, keys and readers for the tracker's tables and feeds."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyloom.plans.replay import LogFormat
from keyloom.session import scratch_folder
from keyloom.sources.pushdown import FileSource
from keyloom.sources.stored import StoredTable
from keyloom.sources.warehouse import Warehouse
from keyloom.table import KeyedTable

KEYSPACE = "tracker"

# End of the tracked period, used as the as-of time when reading values with a TTL.
READ_TIME = datetime(2024, 4, 30)
# A video with no readings for longer than this is considered inactive.
SILENCE_THRESHOLD = timedelta(hours=72)

SEGMENT_KEY = ("video_id", "seg_no")
SEGMENT_VALUE_COLUMNS = ("caption", "marks", "speeds", "attrs", "edited_at", "watch_ns")
SEGMENT_LOG_FORMAT = LogFormat(until="seg_to", delete_partition="delete_video")

_SEGMENT_TYPES = (
    "caption string, marks array<int>, speeds array<double>, attrs map<string,string>, "
    "edited_at timestamp_ntz, watch_ns decimal(38,0)"
)

SCHEMAS = {
    "channels": "channel_id bigint, handle string, country string, followers bigint",
    "videos": (
        "video_id string, channel_id bigint, title string, about string, tags array<string>, "
        "published_at timestamp_ntz, duration_s int, visibility string, source_id string"
    ),
    "readings": (
        "video_id string, read_at timestamp_ntz, n_comments int, n_views bigint, rating double"
    ),
    "segments": f"video_id string, seg_no int, {_SEGMENT_TYPES}, write_ts bigint",
    "segment_mirror": f"vid string, seg int, {_SEGMENT_TYPES}, write_ts bigint",
    "charts": "site string, chart_day date, topic string, place int, video_id string, score double",
    "size_estimates": (
        "keyspace_name string, table_name string, range_start string, range_end string, "
        "partitions_count bigint, mean_partition_size bigint"
    ),
    "customer": "c_custkey bigint, c_name string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "plays": (
        "play_id bigint, played_at timestamp_ntz, viewer_id bigint, site string, video_id string, "
        "seg_no int, watch_ms int, came_from string"
    ),
    "segment_writes": (
        "write_id bigint, written_at timestamp_ntz, op string, video_id string, seg_no int, "
        f"seg_to int, cols array<string>, {_SEGMENT_TYPES}, write_ts bigint, ttl_s int, "
        "if_caption string"
    ),
    "segment_deltas": (
        "delta_id bigint, op string, video_id string, seg_no int, amount bigint, marks array<int>, "
        "speed double, attr_key string, attr_value string"
    ),
    "crawl_lines": "line_id bigint, received_at timestamp_ntz, fmt string, body string",
    "worker_metrics": (
        "report_id bigint, cluster_name string, taken_at timestamp_ntz, request_timer struct<"
        "n: bigint, min_s: double, max_s: double, mean_s: double, stddev_s: double, "
        "median_s: double, p75_s: double, p95_s: double, p98_s: double, p99_s: double, "
        "p999_s: double>, connection_errors bigint, write_timeouts bigint, read_timeouts bigint, "
        "unavailables bigint, other_errors bigint, retries bigint, ignores bigint, "
        "known_hosts int, connected_to int, open_connections int"
    ),
}

# Primary keys of the stored tables. The other schemas are feeds, with late and duplicate rows.
KEYS = {
    "channels": "channel_id",
    "videos": "video_id",
    "readings": "video_id; read_at",
    "segments": "video_id; seg_no",
    "segment_mirror": "vid; seg",
    "charts": "site, chart_day; topic, place",
    "size_estimates": "keyspace_name; table_name, range_start, range_end",
    "customer": "c_custkey",
    "orders": "o_orderkey",
}

SET_COLUMNS = {
    "videos": ("tags",),
    "segments": ("speeds",),
    "segment_mirror": ("speeds",),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table or feed."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table or feed as a DataFrame using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def scan(spark: SparkSession, data_dir: str, name: str) -> KeyedTable:
    """Scan a stored table as a ``KeyedTable``."""
    source = FileSource(read(spark, data_dir, name), [get_table_path(data_dir, name)])
    return KeyedTable(
        source.rows, KEYS[name], name, SET_COLUMNS.get(name, ()), source=source
    )


def create_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse with the given tables attached to the ``tracker`` keyspace."""
    warehouse = Warehouse(spark, scratch_folder(spark, KEYSPACE))
    for name in table_names:
        warehouse.attach(
            f"{KEYSPACE}.{name}",
            get_table_path(data_dir, name),
            KEYS[name],
            sets=SET_COLUMNS.get(name, ()),
            schema=StructType.fromDDL(SCHEMAS[name]),
        )
    return warehouse


def working_segments(spark: SparkSession, data_dir: str) -> StoredTable:
    """Return a writable segments table, with all columns, in a new warehouse."""
    return create_warehouse(spark, data_dir, "segments").table(f"{KEYSPACE}.segments")
