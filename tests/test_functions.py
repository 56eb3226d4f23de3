from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from keyloom.functions import clock
from keyloom.functions.nested import as_set, comparable_sql
from keyloom.functions.parsing import parse_text
from keyloom.functions.sizes import row_bytes
from keyloom.functions.tokens import slice_number, token_slice
from tests.support import assert_rows, create_df

NAN = float("nan")


def test_timestamps_round_trip_through_epoch_micros(spark):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    timestamps = [
        new_york_dst_gap,
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 1, 1),
    ]
    df = create_df(spark, "at timestamp_ntz", [(ts,) for ts in timestamps])
    micros = clock.epoch_micros("at")
    hour_start = clock.floor_time("at", timedelta(hours=1))
    expected = [
        (
            (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            ts,
            ts.replace(minute=0, second=0, microsecond=0),
        )
        for ts in timestamps
    ]
    assert_rows(
        df.select(micros, clock.from_epoch_micros(micros), hour_start), expected
    )


def test_instant_and_duration_types_convert_to_same_micros(spark):
    df = spark.range(1)
    instants = [
        clock.MICROS_PER_DAY,
        date(1970, 1, 2),
        datetime(1970, 1, 2),
        datetime(1970, 1, 2, 1, tzinfo=timezone(timedelta(hours=1))),
        F.expr("DATE '1970-01-02'"),
        F.expr("TIMESTAMP '1970-01-02 00:00:00Z'"),
    ]
    durations = [86_400, timedelta(days=1), F.lit(86_400), F.expr("INTERVAL '1' DAY")]
    columns = [clock.instant_micros(df, instant) for instant in instants]
    columns += [clock.duration_micros(df, duration) for duration in durations]
    assert set(df.select(*columns).first()) == {clock.MICROS_PER_DAY}


@pytest.mark.parametrize("n_slices", [1, 3, 16])
def test_slices_cover_token_range_without_overlap(spark, n_slices):
    slices = [token_slice(index, n_slices) for index in range(n_slices)]
    assert (slices[0].first, slices[-1].last) == (-(2**63), 2**63 - 1)
    assert all(left.last + 1 == right.first for left, right in pairwise(slices))
    boundaries = [
        (token, index)
        for index, token_range in enumerate(slices)
        for token in token_range
    ]
    df = create_df(spark, "token bigint, slice int", boundaries)
    assert_rows(df.select("token", slice_number("token", n_slices)), boundaries)


def test_as_set_sorts_and_deduplicates(spark):
    df = create_df(
        spark, "a array<double>", [([NAN, 2.0, None, -0.0, 0.0, NAN],), ([],), (None,)]
    )
    normalised_df = df.select(as_set("a", df.schema["a"].dataType))
    assert_rows(normalised_df, [([0.0, 2.0, NAN],), ([],), (None,)])


def test_nested_maps_compare_by_their_entries(spark):
    df = spark.range(1).selectExpr(
        "array(struct(map('k', map(1, 2, 3, 4)) AS m)) AS a",
        "array(struct(map('k', map(3, 4, 1, 2)) AS m)) AS b",
        "array(struct(map('k', map(3, 5, 1, 2)) AS m)) AS c",
    )
    a, b, c = (
        F.expr(comparable_sql(field.name, field.dataType)) for field in df.schema
    )
    assert_rows(df.select(a == b, a < c), [(True, True)])


def test_row_bytes_sums_value_sizes(spark):
    schema = "s string, a array<int>, m map<string,string>, d decimal(38,0), r struct<x:double>"
    df = create_df(
        spark, schema, [("é", [1, None], {"ab": None}, 1, {"x": 1.0}), (None,) * 5]
    )
    assert_rows(df.select(row_bytes(df.schema)), [(2 + 4 + 2 + 16 + 8,), (0,)])


@pytest.mark.parametrize(
    ("kind", "text", "value", "refused"),
    [
        ("int", "-007", -7, [" 1", "+1", "1.0", "1\n", "2147483648", "٣", ""]),
        ("double", "1.5e3", 1500.0, ["1d", "NaN", ".5"]),
        ("decimal(4,1)", "12.5", Decimal("12.5"), ["1.25", "1000"]),
        ("boolean", "true", True, ["yes", "TRUE"]),
        (
            "date",
            "2024-02-29",
            date(2024, 2, 29),
            ["2023-02-29", "2024-2-9", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            "2024-03-10 02:30:00.250",
            datetime(2024, 3, 10, 2, 30, 0, 250_000),
            ["2024-03-10", "2024-03-10 02:30:00", "2024-03-10 23:59:60.000"],
        ),
    ],
)
def test_parsing_is_strict(spark, kind, text, value, refused):
    df = create_df(spark, "text string", [(item,) for item in (text, *refused)])
    parsed_df = df.select("text", parse_text(F.col("text"), DataType.fromDDL(kind)))
    assert_rows(parsed_df, [(text, value), *[(item, None) for item in refused]])
