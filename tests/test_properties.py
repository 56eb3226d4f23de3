"""Property-based tests that check table operations against a dictionary reference model."""

from hypothesis import given
from hypothesis import strategies as st

from keyloom import KeyedTable, Writes, coscan, lookup
from keyloom.operators.upserts import upsert
from tests.support import assert_rows, create_df

NAMES = st.text("aA é", max_size=2)
KEYS = st.tuples(NAMES, st.integers(-2, 2))
VALUES = st.none() | st.integers(0, 9)
TABLES = st.dictionaries(KEYS, VALUES, min_size=15)


def table_of(spark, records, name="table"):
    df = create_df(
        spark,
        "k string, n int, v int",
        [(*key, value) for key, value in records.items()],
    )
    return KeyedTable(df, "k; n", name)


def get_partition_rows(records, partition_key):
    return [(n, records[k, n]) for k, n in sorted(records) if k == partition_key]


@given(stored=TABLES, changes=st.lists(st.tuples(KEYS, VALUES), min_size=40))
def test_upsert_matches_dict_update_and_is_idempotent(spark, stored, changes):
    rows = [(write_id, *key, value) for write_id, (key, value) in enumerate(changes)]
    writes = Writes(
        create_df(spark, "id int, k string, n int, v int", rows[::-1]), order="id"
    )
    upserted_df = upsert(table_of(spark, stored), writes)
    expected = [(*key, value) for key, value in (stored | dict(changes)).items()]
    assert_rows(upserted_df, expected)
    assert_rows(upsert(KeyedTable(upserted_df, "k; n"), writes), expected)


@given(stored=TABLES, names=st.lists(st.none() | NAMES, min_size=30))
def test_left_lookup_returns_each_input_row_once(spark, stored, names):
    probe_df = create_df(spark, "k string", [(name,) for name in names])
    result_df = lookup(
        probe_df, table_of(spark, stored).select("n", "v"), on="k", how="left"
    )
    assert_rows(result_df, [(name, get_partition_rows(stored, name)) for name in names])


@given(tables=st.lists(TABLES, min_size=2, max_size=4))
def test_coscan_returns_union_of_keys_and_each_row_once(spark, tables):
    scans = [
        table_of(spark, records, f"t{n}").select("n", "v")
        for n, records in enumerate(tables)
    ]
    partition_keys = {key for records in tables for key, _ in records}
    expected = [
        (key, *[get_partition_rows(records, key) for records in tables])
        for key in partition_keys
    ]
    assert_rows(coscan(*scans, keys="k").to_df(), expected)
