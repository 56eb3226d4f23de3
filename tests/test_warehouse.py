from collections import Counter, defaultdict
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from keyloom import (
    Key,
    KeyedTable,
    Layout,
    UnknownName,
    Warehouse,
    copy_table,
    coscan,
    save,
)
from keyloom.operators.screening import check_not_null, screen
from keyloom.plans.saving import save_to_catalog
from keyloom.sources.catalog import EARLIER_FILES, declare_key, scan_catalog
from keyloom.sources.files import Folder
from keyloom.sources.stored import SaveReport
from tests.support import assert_rows, create_df, roundtrip_parquet, collect_sorted_rows


def test_unknown_names_raise_with_suggestions(warehouse):
    for name in ("readings", "reading", "videos"):
        warehouse.create_table(f"tracker.{name}", "id int", "id")
    for name, message in {
        "trackerx.readings": "Keyspace trackerx not found, did you mean tracker?",
        "tracker.readingsx": "Table tracker.readingsx not found, did you mean readings or reading?",
        "tracker.zzz": "Table tracker.zzz not found",
    }.items():
        with pytest.raises(UnknownName) as exc_info:
            warehouse.scan(name)
        assert str(exc_info.value) == message
        assert isinstance(exc_info.value, KeyError)


@pytest.mark.parametrize("name", ["table", "a.b.c", "a./etc", "...", "a._hidden"])
def test_create_table_rejects_malformed_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.create_table(name, "id int", "id")


def test_catalog_key_is_persisted_in_table_properties(spark, numbers):
    spark.sql("CREATE NAMESPACE shop")
    numbers.rows.write.saveAsTable("shop.numbers", format="orc")
    numbers.rows.where("n < 3").write.saveAsTable("shop.digits")
    with pytest.raises(ValueError, match="has no key"):
        scan_catalog(spark, "shop.numbers")
    declare_key(spark, "shop.numbers", numbers.key)
    declare_key(spark, "shop.digits", "digit")

    reopened = scan_catalog(spark.newSession(), "shop.numbers")
    assert reopened.key == numbers.key
    assert coscan(reopened, "digits", keys="digit").to_df().dropna().count() == 3
    for typo, suggestion in {
        "shopx.numbers": "shop",
        "shop.numbersx": "numbers",
    }.items():
        with pytest.raises(UnknownName, match=f"did you mean {suggestion}"):
            scan_catalog(spark, typo)


@pytest.mark.parametrize("n_moves", [0, 1, 2, 3])
def test_managed_table_upserts_in_place_and_recovers_from_interruption(
    spark, tmp_path, n_moves
):
    def get_table_metadata():
        location = (
            spark.sql("DESCRIBE EXTENDED stock")
            .where("col_name = 'Location'")
            .first()[1]
        )
        return (
            location,
            spark.catalog.listColumns("stock"),
            spark.catalog.getTable("stock"),
        )

    unchanged_rows = [(2, "too", "b:/ =%"), (4, "too", None)]
    initial_df = create_df(
        spark, "id int, note string, shelf string", [(1, "kept", "a"), *unchanged_rows]
    )
    initial_df.write.partitionBy("shelf").bucketBy(2, "id").saveAsTable(
        "stock", format="orc"
    )
    original_metadata = get_table_metadata()
    save_to_catalog(initial_df, "default.stock", "id")
    updates_df = create_df(
        spark, "id long, shelf string", [(1, "c"), (3, "c"), (None, "c")]
    )
    run_save = partial(
        save_to_catalog, updates_df, "default.stock", "id", quarantine=str(tmp_path)
    )
    original_move, completed_moves = Folder.move, []

    def fail_after_n_moves(*args):
        if len(completed_moves) < n_moves:
            completed_moves.append(original_move(*args))
        if len(completed_moves) == n_moves:
            raise OSError("stopped for the test")

    with mock.patch.object(Folder, "move", fail_after_n_moves), pytest.raises(
        OSError, match="stopped"
    ):
        run_save()
    with pytest.raises(RuntimeError, match="unfinished"):
        scan_catalog(spark, "default.stock", "id")
    assert_rows(spark.read.parquet(str(tmp_path)), [(None, "c", "null id")])
    assert run_save() == SaveReport(n_saved=2, n_rejected=1, n_written=4)
    assert_rows(
        spark.newSession().table("stock"),
        [(1, "kept", "c"), (3, None, "c"), *unchanged_rows],
    )
    assert get_table_metadata() == original_metadata
    assert scan_catalog(spark, "default.stock", "id").bucketed

    table_dir = Path(original_metadata[0].removeprefix("file:"))
    spark.sql("DROP TABLE stock")
    assert not list(table_dir.parent.glob("stock*"))
    initial_df.write.saveAsTable("stock")
    spark.sql("DROP TABLE stock")


def test_catalog_save_rejects_unknown_names_and_external_partitions(spark, tmp_path):
    df = create_df(spark, "id int, shelf string", [(1, "a")])
    df.write.partitionBy("shelf").saveAsTable("scattered")
    with pytest.raises(ValueError, match=r"no columns \['other'\]"):
        save_to_catalog(df, "default.scattered", "id", ["id", "other"])
    with pytest.raises(UnknownName):
        save_to_catalog(df, "default.scatter", "id")
    create_df(spark, "id int", [(2,)]).write.parquet(str(tmp_path / "far"))
    spark.sql(
        f"ALTER TABLE scattered ADD PARTITION (shelf = 'b') LOCATION '{tmp_path}/far'"
    )
    with pytest.raises(ValueError, match="partitions outside"):
        save_to_catalog(df, "default.scattered", "id")


def test_catalog_save_archives_old_files_and_hides_partial_writes(spark, tmp_path):
    table_dir = str(tmp_path / "first folder")
    spark.range(3).selectExpr("id", "1 AS n").write.saveAsTable(
        "counts", path=table_dir
    )
    updates_df = spark.range(2, 4).selectExpr("id", "2 AS n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        save_to_catalog(
            updates_df.selectExpr("id", "'no' || id AS n"), "default.counts", "id"
        )
    assert_rows(spark.table("counts"), [(0, 1), (1, 1), (2, 1)])
    for _ in range(2):
        save_to_catalog(updates_df, "default.counts", "id")
        assert_rows(spark.table("counts"), [(0, 1), (1, 1), (2, 2), (3, 2)])
    assert (
        spark.read.parquet(table_dir).count()
        == scan_catalog(spark, "default.counts", "id").count()
    )
    archive_dirs = Path(table_dir, EARLIER_FILES).iterdir()
    assert sorted(spark.read.parquet(str(path)).count() for path in archive_dirs) == [
        3,
        4,
    ]


def test_replace_rejects_mismatched_columns(warehouse, numbers):
    table = copy_table(warehouse, numbers, "a.numbers")
    for df in (numbers.rows.drop("notes"), numbers.rows.selectExpr("*", "1 AS tally")):
        with pytest.raises(ValueError, match="has the columns"):
            table.replace(df)


def test_keys_and_rows_persist_across_sessions(spark, warehouse, grid):
    copy_table(
        warehouse, grid.select("seq", "site", "day", "hour", "1.5D AS x"), "a.grid"
    )
    reopened = Warehouse(spark.newSession(), warehouse.root.path)
    assert (reopened.keyspaces(), reopened.tables("a")) == (["a"], ["grid"])
    assert reopened.scan("a.grid").count() == 16
    expected = [
        ("seq", 0, "clustering", 3, "int"),
        ("site", 1, "partition", 0, "string"),
        ("day", 2, "partition", 1, "int"),
        ("hour", 3, "clustering", 2, "int"),
        ("x", 4, "regular", None, "double"),
    ]
    assert_rows(reopened.describe("a.grid").drop("table_name"), expected)


def test_create_table_is_idempotent_and_truncate_preserves_schema_and_key(
    warehouse, grid
):
    save(warehouse.create_table("a.grid", grid.rows.schema, grid.key), grid.rows)
    existing_table = warehouse.create_table("a.grid", grid.rows.schema, grid.key)
    assert existing_table.scan().count() == 16
    with pytest.raises(ValueError, match="exists with key"):
        warehouse.create_table("a.grid", grid.rows.schema, "site")
    existing_table.truncate()
    truncated = warehouse.scan("a.grid")
    assert (truncated.count(), truncated.key, truncated.rows.schema) == (
        0,
        grid.key,
        grid.rows.schema,
    )


def test_writes_preserve_attached_files_and_previous_versions(
    warehouse, grid, tmp_path
):
    original_df = roundtrip_parquet(grid.rows, tmp_path / "grid")
    attached = warehouse.attach("a.grid", str(tmp_path / "grid"), grid.key)
    filtered = attached.replace(attached.to_df().where("site = 'a'"))
    truncated = filtered.truncate()
    assert (original_df.count(), filtered.scan().count(), truncated.scan().count()) == (
        16,
        8,
        0,
    )
    assert truncated.unused_folders() == filtered.paths


def test_save_rejects_stale_table_version(warehouse, grid):
    stale_table = warehouse.create_table("a.grid", grid.rows.schema, grid.key)
    save(stale_table, grid.rows)
    with pytest.raises(FileExistsError):
        save(stale_table, grid.rows.limit(1))
    assert warehouse.scan("a.grid").count() == 16


def test_appends_merge_on_read_and_on_compaction(spark, warehouse):
    table = warehouse.create_table("a.sums", "k bigint, n bigint", "k").merging_by(
        {"n": "sum(n)"}
    )
    table = table.append(spark.range(5000).selectExpr("id AS k", "1 AS n"))
    for _ in range(3):
        batch = screen(
            create_df(spark, "n int, k int", [(10, 0), (10, 0), (1, None)]),
            check_not_null("k"),
        )
        table = table.append(batch.accepted, batch)
    compacted = table.consolidate()
    assert (len(table.paths), len(compacted.paths)) == (4, 1)
    assert compacted.report.n_saved == table.report.n_saved == 5006
    for version in (table, compacted):
        assert_rows(version.to_df().where("k < 2"), [(0, 61), (1, 1)])
        assert_rows(version.quarantined(), [(1, None, "null k")] * 3)


@pytest.mark.parametrize(
    ("grouping", "n_buckets"),
    [("none", 0), ("sorted", 0), ("partition_key", 0), ("bucket", 4)],
)
def test_layouts_limit_rows_per_file_and_colocate_keys(
    spark, warehouse, grouping, n_buckets
):
    layout = Layout(grouping, file_rows=500, n_buckets=n_buckets)
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, -1, id % 50) AS k", "xxhash64(id) AS n"
    )
    table = copy_table(
        warehouse, KeyedTable(skewed_df, Key.of("k; n")), "a.rows", layout=layout
    )
    assert_rows(table.to_df(), collect_sorted_rows(skewed_df))

    row_counts = Counter()
    files_by_key = defaultdict(list)
    for file in Path(table.paths[0].removeprefix("file:")).glob("*.parquet"):
        rows = [(row["k"], row["n"]) for row in pq.read_table(file).to_pylist()]
        assert len(rows) <= 500
        assert layout.grouping == "none" or rows == sorted(rows)
        row_counts.update(key for key, _ in rows)
        for key in {key for key, _ in rows}:
            files_by_key[key].append(file.name)
    assert (
        len({name.split("-")[1] for name in files_by_key[-1]}) > 1
    ), "one task wrote the hot key"
    if grouping in ("partition_key", "bucket"):
        assert all(
            len(files_by_key[key]) <= 3 + n_rows / 250
            for key, n_rows in row_counts.items()
        )
