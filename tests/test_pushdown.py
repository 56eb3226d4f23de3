"""Tests for count pushdown with file statistics, filters and cached scans."""

from datetime import timedelta

import pytest

from keyloom import KeyedTable, Layout, copy_table, declare_key, narrowed_to, save
from keyloom.sources.pushdown import PUSH_DOWN
from tests.support import get_final_plan, create_df


def counts(table):
    """Return the pushdown flags for 'on', 'off' and 'auto', then the count they must agree on."""
    count_plans = [table.plan_count(mode) for mode in PUSH_DOWN]
    (row_count,) = {plan.run() for plan in count_plans}
    return *[plan.pushed for plan in count_plans], row_count


@pytest.fixture
def stored(warehouse, numbers):
    return copy_table(warehouse, numbers, "a.numbers").scan()


def test_full_table_count_uses_footers_and_preserves_session_config(spark, stored):
    original_conf = spark.conf.getAll
    assert "PushedAggregation: [COUNT(*)]" in get_final_plan(
        stored.select("notes").plan_count().plan
    )
    assert "PushedAggregation" not in get_final_plan(stored.plan_count("off").plan)
    assert counts(stored.select("notes")) == (True, False, True, 100)
    assert spark.conf.getAll == original_conf


def test_count_pushdown_does_not_read_row_data(warehouse, numbers, tmp_path):
    numbers.rows.coalesce(1).write.parquet(str(tmp_path / "sound"))
    content = next((tmp_path / "sound").glob("*.parquet")).read_bytes()
    # Deliberately corrupt the file by overwriting everything except the footer.
    footer_offset = len(content) - int.from_bytes(content[-8:-4], "little") - 8
    (tmp_path / "damaged.parquet").write_bytes(
        b"\xff" * footer_offset + content[footer_offset:]
    )
    table = warehouse.attach(
        "a.damaged", str(tmp_path / "damaged.parquet"), numbers.key
    ).scan()
    assert table.count() == 100
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.where("n > 5").count()


def test_count_respects_filters_and_limits(stored):
    filtered = stored.select("digit").where("n >= ?", 50).where("notes IS NULL")
    assert counts(filtered) == (True, False, True, 25)
    assert "GreaterThanOrEqual(n,50)" in get_final_plan(filtered.plan_count().plan)
    assert counts(filtered.limit(7)) == (True, False, True, 7)
    assert counts(stored.where("n < 0")) == (True, False, True, 0)
    assert counts(stored.where(stored.rows["n"] < 3)) == (False, False, False, 3)


def test_count_uses_cache_unless_pushdown_is_forced(stored):
    with stored.where("n < 30").cached() as cached_table:
        assert counts(cached_table) == (True, False, False, 30)
        plans = [
            get_final_plan(cached_table.plan_count(mode).plan) for mode in PUSH_DOWN
        ]
        assert ["InMemoryTableScan" in plan for plan in plans] == [False, True, True]
    assert counts(cached_table) == (True, False, True, 30)


@pytest.mark.parametrize(
    "layout",
    [Layout(), Layout("bucket", n_buckets=2), Layout("folder", folder_column="digit")],
)
def test_count_includes_all_table_directories(warehouse, numbers, layout):
    table = warehouse.create_table(
        "a.numbers", numbers.rows.schema, numbers.key, layout=layout
    )
    assert counts(table.scan()) == (True, False, True, 0)
    table = table.append(numbers.rows.where("n < 30")).append(
        numbers.rows.where("n >= 90")
    )
    assert counts(table.scan()) == (True, False, True, 40)
    assert counts(table.scan().where("digit = '3'")) == (True, False, True, 4)


@pytest.mark.parametrize("kind", ["parquet", "orc", "json"])
def test_catalog_table_count_is_pushed_down_if_format_has_statistics(
    spark, numbers, kind
):
    numbers.rows.write.saveAsTable(f"counted_{kind}", kind)
    table = declare_key(spark, f"default.counted_{kind}", numbers.key)
    assert counts(table) == (kind != "json", False, kind != "json", 100)
    assert ("[COUNT(*)]" in get_final_plan(table.plan_count().plan)) == (kind != "json")


def test_count_is_not_pushed_down_when_logical_rows_differ_from_files(
    spark, warehouse, stored, monkeypatch
):
    df = create_df(spark, "k int, n bigint", [(1, 1), (2, 1)])
    merge_on_read_table = warehouse.create_table("a.sums", df.schema, "k").merging_by(
        {"n": "sum(n)"}
    )
    ttl_table = warehouse.create_table("a.expiring", df.schema, "k")
    monkeypatch.setattr("keyloom.operators.lookup.dwarfs", lambda large, small: True)
    for table, n_rows in [
        (merge_on_read_table.append(df).append(df).scan(), 2),
        (save(ttl_table, df, ttl=timedelta(days=1), written_at=0).scan(), 0),
        (narrowed_to(stored, create_df(spark, "digit string", [("3",)])), 10),
        (KeyedTable(spark.range(5), "id"), 5),
    ]:
        assert counts(table) == (False, False, False, n_rows)
    with pytest.raises(ValueError, match="push_down is one of"):
        stored.count("maybe")
