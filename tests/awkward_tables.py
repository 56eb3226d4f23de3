"""Small synthetic tracker tables for edge-case tests, with many ties, nulls and extreme values."""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.keys import Key
from keyloom.tracker.metrics import COUNTERS, GAUGES
from keyloom.tracker.tables import KEYS, SCHEMAS, SEGMENT_VALUE_COLUMNS

NAN, INF = float("nan"), float("inf")
MAX_INT, MAX_LONG = 2**31 - 1, 2**63 - 1
MARCH_FIRST_MICROS = 1_709_251_200_000_000

IDS = ["hot"] * 12 + ["HOT", " hot", "10", "2", "\uff5a", "\U0001f600"]
IDS += [f"v{n}" for n in range(18)]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "\u00e9",
    "e\u0301",
    "\uff5a",
    "\U0001f600",
    "it's, ?",
]
INTS = [None, -MAX_INT - 1, -1, 0, 1, 2, 50, 51, MAX_INT]
SEG_NOS = [-MAX_INT - 1, -17, -1, 0, 1, 2, 3, 15, 16, 17, 255, 256, MAX_INT]
DOUBLES = [None, NAN, INF, -INF, 0.0, 0.5, 1.5, 2.0]
WRITE_TIMES = [
    -5,
    0,
    MARCH_FIRST_MICROS - 1,
    MARCH_FIRST_MICROS,
    MARCH_FIRST_MICROS,
    MARCH_FIRST_MICROS + 1,
]
# Timestamps around New York's DST gap, the jobs' cutoff dates and their as-of read time.
TIMES = [
    base_time + timedelta(minutes=minutes)
    for base_time in (
        datetime(2024, 2, 15),
        datetime(2024, 3, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 4, 1),
        datetime(2024, 4, 16),
        datetime(2024, 4, 30),
    )
    for minutes in (-30, -1, 0, 0.00002, 30, 61)
]
TIME_TEXTS = (
    ["2024-03-10 02:30:00.000"] * 4
    + ["2024-03-01 00:00:00.250"] * 4
    + [
        "2024-02-30 00:00:00.000",
        "2024-03-01 24:00:00.000",
        "2024-03-01T00:00:00.000",
        "2024-03-01 00:00:00.000\n",
    ]
)
NUMBER_TEXTS = [
    "1",
    "2",
    "-3",
    "7",
    "-0",
    "null",
    "null",
    "",
    "2147483648",
    "-2147483648",
] + [
    "1.0",
    "1e2",
    '"4"',
    "+5",
    "007",
    "\u0663",
    "9223372036854775808",
]
LINKS = [
    None,
    "",
    "/v/hot/1",
    "/v/hot/002?a\nb",
    "/v/hot/1\n",
    "/v/hot/1234567890",
    "/v/\u00e9/1",
]
TOKEN_BOUNDS = [
    str(n) for n in (-MAX_LONG - 1, -(2**62), 0, 2**61, MAX_LONG, MAX_LONG + 1)
] + ["+1", "x"]


def write_tables(output_dir: Path, n_rows: int, seed: int = 0) -> str:
    """Write every table and feed as Parquet, with up to ``n_rows`` distinct rows each."""
    rng = random.Random(seed)
    for name, make_row in _build_row_generators(rng).items():
        rows = [make_row(row_id) for row_id in range(n_rows)]
        if name in KEYS:
            key_cols = Key.of(KEYS[name]).columns
            rows = list(
                {
                    tuple(row[column] for column in key_cols): row for row in rows
                }.values()
            )
        else:
            rows += rng.sample(rows, n_rows // 4)
        rng.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _build_row_generators(rng: random.Random) -> dict[str, Callable[[int], dict]]:
    def sample_row(**choices: list) -> dict:
        return {name: rng.choice(values) for name, values in choices.items()}

    def make_arrays(values: list) -> list:
        return [None, [], *[rng.choices(values, k=size) for size in (1, 1, 2, 3, 5)]]

    def make_segment_values() -> dict:
        attr_keys = rng.sample(["codec", "Codec", "height", ""], rng.randrange(5))
        return sample_row(
            caption=TEXTS,
            marks=make_arrays(INTS),
            speeds=make_arrays(DOUBLES),
            attrs=[
                None,
                *[[(key, rng.choice([None, "", "vq2", "vq2"])) for key in attr_keys]]
                * 4,
            ],
            edited_at=[None, *TIMES[:4]],
            watch_ns=[None, Decimal(0), Decimal(-1_999_999_999), Decimal(10**33 - 1)],
        )

    def make_crawl_line(row_id: int) -> dict:
        video_id = rng.choice([*IDS, ""])
        read_at = rng.choice(TIME_TEXTS)
        json_fields = [
            f'"video_id":{json.dumps(video_id)}',
            f'"read_at":{json.dumps(read_at)}',
        ]
        count_fields = rng.sample(
            ["n_comments", "n_views", "N_Views"], rng.randrange(3)
        )
        json_fields += [f'"{name}":{rng.choice(NUMBER_TEXTS)}' for name in count_fields]
        bodies = {
            "json": "{" + ",".join(json_fields) + "}",
            "csv": f"{video_id},{read_at},{rng.choice(NUMBER_TEXTS)}",
        }
        fmt = rng.choice(list(bodies))
        body = bodies[fmt]
        malformed = [None, body[:-2], body + ",", body + " ", body + body, f"[{body}]"]
        return sample_row(
            line_id=[row_id], received_at=TIMES, fmt=[fmt], body=[body] * 20 + malformed
        )

    def make_worker_report(row_id: int) -> dict:
        fields = ["min", "median", "p75", "p95", "p98", "p99", "p999", "max"]
        quantiles = sorted(rng.choice([0.0, 0.25, rng.random(), 1e6]) for _ in fields)
        timer = {f"{field}_s": quantile for field, quantile in zip(fields, quantiles)}
        timer.update(
            sample_row(n=[None, -1, 0, 1, 7, 10**6], mean_s=DOUBLES, stddev_s=DOUBLES)
        )
        corrupt_timer = {**timer, **sample_row(min_s=DOUBLES, p99_s=DOUBLES)}
        return sample_row(
            report_id=[row_id],
            cluster_name=TEXTS,
            taken_at=[None, datetime(1969, 12, 31, 23, 30), *TIMES[10:18]],
            request_timer=[None, corrupt_timer, timer, timer, timer],
            **dict.fromkeys((*COUNTERS, *GAUGES), INTS),
        )

    nullable_key_choices = {"video_id": [None, *IDS], "seg_no": [None, *SEG_NOS]}
    ops = ["insert", "update", "delete_cells"] * 4 + ["delete_row", "delete_range"] * 2
    return {
        "channels": lambda n: sample_row(
            channel_id=[n % 14], handle=TEXTS, country=TEXTS[:2], followers=INTS
        ),
        "videos": lambda n: sample_row(
            video_id=[*IDS[:-3], "childless"],
            channel_id=[None, 99, *[1] * 8, *range(14)],
            title=TEXTS,
            about=TEXTS,
            tags=make_arrays(TEXTS),
            published_at=[None, *TIMES[12:16]],
            duration_s=INTS,
            visibility=[
                None,
                "public",
                "public",
                "unlisted",
                "unlisted",
                "removed",
                "Removed",
            ],
            source_id=[None] * 6 + IDS[10:],
        ),
        "readings": lambda n: sample_row(
            video_id=IDS,
            read_at=TIMES,
            n_comments=INTS,
            n_views=[*INTS, 2**53 + 1],
            rating=DOUBLES,
        ),
        "segments": lambda n: sample_row(
            video_id=IDS, seg_no=SEG_NOS, write_ts=WRITE_TIMES
        )
        | make_segment_values(),
        "segment_mirror": lambda n: sample_row(
            vid=IDS, seg=SEG_NOS, write_ts=WRITE_TIMES
        )
        | make_segment_values(),
        "charts": lambda n: sample_row(
            site=["a", "A", "\u00e9", "edge-10", "edge-2"],
            chart_day=[date(2024, 2, 29), date(2024, 3, 9), date(2024, 3, 10)],
            topic=["all"] * 6 + TEXTS[1:],
            place=[-1, 1, 1, 2, 3, 10],
            video_id=[None, "unknown", *IDS],
            score=DOUBLES,
        ),
        "size_estimates": lambda n: sample_row(
            keyspace_name=TEXTS[1:],
            table_name=TEXTS[1:],
            range_start=TOKEN_BOUNDS,
            range_end=TOKEN_BOUNDS,
            partitions_count=[None, 0, 7, 10**12 + 1],
            mean_partition_size=[None, 0, 3, 10**9 + 7],
        ),
        "customer": lambda n: sample_row(c_custkey=[n % 20], c_name=TEXTS),
        "orders": lambda n: sample_row(
            o_orderkey=[n],
            o_custkey=INTS,
            o_totalprice=[*DOUBLES, 0.125, -0.125, 1.005],
        ),
        "plays": lambda n: sample_row(
            play_id=[n],
            played_at=[None, *TIMES],
            viewer_id=[None, 1, 1, 1, 2, 3],
            site=[*TEXTS, " A ", "\u00c9", "a\t"],
            watch_ms=INTS,
            came_from=LINKS,
            **nullable_key_choices,
        ),
        "segment_writes": lambda n: make_segment_values()
        | sample_row(
            write_id=[n],
            written_at=TIMES,
            op=[*ops, "delete_video", "INSERT", None],
            seg_to=[None, *SEG_NOS],
            cols=make_arrays(
                [*SEGMENT_VALUE_COLUMNS, "caption", "watch_ns", "write_ts", None]
            ),
            write_ts=[None, *WRITE_TIMES * 2],
            ttl_s=[None, -1, 0, 60, 1800, MAX_INT],
            if_caption=TEXTS,
            **nullable_key_choices,
        ),
        "segment_deltas": lambda n: sample_row(
            delta_id=[n],
            op=[None, "add", "append", "set_add", "set_remove", "put", "put"],
            video_id=[None, *IDS[:16]],
            seg_no=[None, 0, 1, 2, 4, 5],
            amount=[None, -1, 0, MAX_LONG, MAX_LONG],
            marks=make_arrays(INTS),
            speed=[*DOUBLES, -0.0],
            attr_key=[None, "codec", "Codec", ""],
            attr_value=TEXTS[:4],
        ),
        "crawl_lines": make_crawl_line,
        "worker_metrics": make_worker_report,
    }
