"""Tests of tracker jobs against reference SQL, or exact statistics where results may vary."""

import inspect
import math
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from keyloom import declare_key, tracker
from keyloom.operators.blocks import BLOCK_ROWS_SETTING, SPLIT_KEY
from keyloom.plans.colocation import colocate, colocated_joins
from keyloom.session import configured
from keyloom.tracker import (
    coscans,
    lookups,
    metrics,
    mutations,
    profiles,
    saves,
    scans,
    series,
    streams,
    viewing,
)
from keyloom.tracker.tables import (
    READ_TIME,
    SEGMENT_KEY,
    SEGMENT_VALUE_COLUMNS,
    scan,
    working_segments,
)
from tests.awkward_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    get_final_plan,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.test_overlaps import exact_overlap
from tests.test_statistics import rank_bounds

MODULES = (
    coscans,
    lookups,
    metrics,
    mutations,
    profiles,
    saves,
    scans,
    series,
    streams,
    viewing,
)
JOBS = {
    name: job
    for module in MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
}
SQL = tracker.expected_sql()
PYTHON_UDF_JOBS = {
    "lookup_by_udf",
    "map_batches",
    "overtaken_writes",
    "span_aggregate",
    "span_apply",
    "span_interpolate",
    "view_milestones",
}
WRITTEN_COLUMNS = {
    **dict.fromkeys(
        ["save_upsert", "update_if_equal", "delete_cells"], SEGMENT_VALUE_COLUMNS
    ),
    **dict.fromkeys(
        ["mutate_update", "replay_writes"], ("caption", "edited_at", "watch_ns")
    ),
    **dict.fromkeys(
        ["save_positional", "mutate_conditional", "counter_add"], ("watch_ns",)
    ),
    **dict.fromkeys(["map_put", "sync_attr_index"], ("attrs",)),
    "backfill_at_timestamp": ("caption",),
    "insert_if_absent": (),
    "list_append": ("marks",),
    "mutate_accumulate": ("marks", "speeds", "attrs", "watch_ns"),
    "save_columns": ("caption", "edited_at"),
    "save_timestamp": ("caption", "watch_ns"),
    "set_add_remove": ("speeds",),
}
PARTITION_KEYS = {
    "readings": "video_id",
    "segments": "video_id",
    "charts": "site, chart_day",
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), n_rows=400)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def fetch(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def get_partition_row_counts(data_dir, name):
    return np.array(
        fetch(data_dir, f"SELECT count(*) FROM {name} GROUP BY {PARTITION_KEYS[name]}")
    )


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(spark, tables, name):
    result_df = JOBS[name](spark, tables)
    assert_matches_sql(result_df, SQL[name], tables)
    plan = get_physical_plan(result_df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert bool(re.search("Arrow|Pandas", plan)) == (name in PYTHON_UDF_JOBS)


@pytest.mark.parametrize(
    "name",
    [
        "build_tag_index",
        "overtaken_writes",
        "reading_at_play",
        "span_apply",
        "span_interpolate",
        "span_pages",
        "view_milestones",
        "viewer_sessions",
    ],
)
def test_job_matches_reference_sql_with_hot_key_splitting(spark, awkward_dir, name):
    with configured(spark, {BLOCK_ROWS_SETTING: 2}):
        result_df = JOBS[name](spark, awkward_dir)
    assert SPLIT_KEY in get_physical_plan(result_df)
    assert_matches_sql(result_df, SQL[name], awkward_dir)


@pytest.mark.parametrize(
    "name", ["build_watch_next", "stream_plays_after_writes", "watch_between_readings"]
)
def test_saved_rows_match_reference_sql_with_hot_key_splitting(
    spark, awkward_dir, name
):
    with configured(spark, {BLOCK_ROWS_SETTING: 2}):
        assert_matches_sql(JOBS[name](spark, awkward_dir), SQL[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "insert_if_absent",
        "load_named_rows",
        "lookup_sparse",
        "mutate_accumulate",
        "mutate_update",
        "save_upsert",
        "stream_lookup",
    ],
)
def test_job_matches_reference_sql_with_large_table_plan(
    spark, awkward_dir, monkeypatch, name
):
    for module in ("joins", "lookup"):
        monkeypatch.setattr(
            f"keyloom.operators.{module}.dwarfs", lambda large, small: True
        )
    assert_matches_sql(JOBS[name](spark, awkward_dir), SQL[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["lookup_and_count", "lookup_by_udf", "lookup_prefix_left", "update_if_equal"],
)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, awkward_dir, no_broadcast, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), SQL[name], awkward_dir)


@pytest.mark.parametrize("name", WRITTEN_COLUMNS)
def test_write_preserves_non_target_columns(spark, awkward_dir, monkeypatch, name):
    segments = working_segments(spark, awkward_dir)
    monkeypatch.setattr(
        f"{JOBS[name].__module__}.working_segments", lambda *_: segments
    )
    JOBS[name](spark, awkward_dir)
    monkeypatch.undo()

    updated_table = segments.warehouse.table("tracker.segments")
    before_df = segments.to_df()
    after_df = updated_table.to_df(READ_TIME)
    if updated_table.is_versioned:
        # The row-level write timestamp is now stored on each cell.
        before_df = before_df.drop("write_ts")
    assert (
        updated_table.version > segments.version and after_df.dtypes == before_df.dtypes
    )
    if name == "replay_writes":
        before_df = before_df.join(
            mutations.delete_rows(spark, awkward_dir), list(SEGMENT_KEY), "semi"
        )
    after_df = after_df.join(before_df, list(SEGMENT_KEY), "semi")
    assert_rows(
        after_df.drop(*WRITTEN_COLUMNS[name]),
        collect_sorted_rows(before_df.drop(*WRITTEN_COLUMNS[name])),
    )


@pytest.mark.parametrize("in_catalog", [False, True])
def test_report_on_colocated_tables_avoids_shuffle(
    spark, awkward_dir, warehouse, in_catalog
):
    tables = [
        scan(spark, awkward_dir, name)
        for name in ("videos", "segments", "segment_mirror")
    ]
    if in_catalog:
        for table in tables:
            table.rows.write.bucketBy(3, *table.key.partition).saveAsTable(
                f"placed_{table.name}"
            )
        colocated = [
            declare_key(spark, f"default.placed_{t.name}", t.key) for t in tables
        ]
    else:
        colocated = [
            warehouse.scan(copy.name) for copy in colocate(warehouse, tables, "placed")
        ]
    with colocated_joins(spark):
        report_df = coscans.mirror_report(*colocated)
        assert "Exchange" not in get_final_plan(report_df)
        assert_matches_sql(report_df, SQL["colocated_report"], awkward_dir)


def test_describe_table(spark, data_dir):
    metadata_df = scans.describe_table(spark, data_dir)
    assert metadata_df.count() == 33
    roles = [("partition", 0), ("partition", 1), ("clustering", 2), ("clustering", 3)]
    expected = [
        (position, *role)
        for position, role in enumerate(roles + [("regular", None)] * 2)
    ]
    charts_df = metadata_df.where("table_name = 'charts'")
    assert_rows(charts_df.select("column_no", "key_role", "key_no"), expected)


def test_take_first(spark, tables):
    rows = collect_sorted_rows(scans.take_first(spark, tables))
    assert [row[0] for row in rows] == [0, 1, 2]
    source_rows = set(map(repr, fetch(tables, "FROM readings")))
    assert len({repr(row[1:]) for row in rows} & source_rows) == 3


def test_summarize_token_slices(spark, tables):
    slices_df = scans.summarize_token_slices(spark, tables)
    sql = "SELECT video_id, count(*) AS n_rows FROM readings GROUP BY 1"
    assert_matches_sql(slices_df.select("video_id", "n_rows"), sql, tables)
    rows = slices_df.collect()
    assert all(row.slice_no == (row.token + 2**63) // 2**60 for row in rows)
    key_counts = np.bincount([row.slice_no for row in rows], minlength=16)
    assert abs(key_counts - key_counts.mean()).max() <= 5 + 5 * math.sqrt(
        key_counts.mean()
    )


def test_save_clustered(spark, tables):
    written_df = saves.save_clustered(spark, tables)
    sql = """
        SELECT unnest(['none', 'partition_key', 'bucket']) AS layout, video_id, count(*) AS n_rows,
               coalesce(sum(n_comments), 0)::BIGINT AS comments_sum, max(read_at) AS last_at
        FROM readings GROUP BY video_id
    """
    assert_matches_sql(written_df.drop("n_files"), sql, tables)
    assert written_df.where(
        "layout <> 'none' AND n_files > 3 + n_rows / 50000"
    ).isEmpty()


def test_export_shards_matches_dry_run(spark, tables):
    exported_df = saves.export_shards(spark, tables)
    sql = """
        SELECT video_id, count(v) AS n_videos, count(read_at) AS n_readings,
               count(seg_no) AS n_segments
        FROM (SELECT video_id, 1 AS v FROM videos
              UNION ALL BY NAME FROM readings UNION ALL BY NAME FROM segments)
        GROUP BY video_id
    """
    assert_matches_sql(exported_df.drop("shard", "n_shards"), sql, tables)
    assert exported_df.where("n_shards <> 8 OR shard NOT BETWEEN 0 AND 7").isEmpty()
    planned_df = profiles.plan_export_shards(spark, tables).where(
        "table_name = 'readings'"
    )
    actual_df = exported_df.where("n_readings > 0").groupBy("shard").sum("n_readings")
    assert_rows(planned_df.select("shard", "n_rows"), collect_sorted_rows(actual_df))


def test_estimate_size_from_token_sample(spark, tables):
    estimates = profiles.estimate_size_from_token_sample(spark, tables).collect()
    assert {row[:2] for row in estimates} == {(name, 0.25) for name in PARTITION_KEYS}
    for row in estimates:
        exact_counts = get_partition_row_counts(tables, row.table_name)
        assert abs(row.est_keys - exact_counts.size) <= 5 * math.sqrt(
            3 * exact_counts.size
        )
        assert abs(row.est_rows - exact_counts.sum()) <= 5 * math.sqrt(
            3 * (exact_counts**2).sum()
        )


def test_approx_partition_quantiles(spark, tables):
    quantiles = profiles.approx_partition_quantiles(spark, tables).collect()
    assert len(quantiles) == 18
    for row in quantiles:
        exact_counts = get_partition_row_counts(tables, row.table_name)
        level = row.per_mille / 1000
        assert row.n_keys == exact_counts.size and row.width in exact_counts
        assert (exact_counts < row.width).sum() <= (
            level + 0.001
        ) * exact_counts.size + 1
        assert (exact_counts <= row.width).sum() >= (
            level - 0.001
        ) * exact_counts.size - 1


def test_approx_key_counts(spark, tables):
    keys = {
        "video": "video_id",
        "viewer": "viewer_id",
        "site_day": "site || played_at::DATE",
        "viewer_video": "viewer_id || '|' || video_id",
    }
    counts = {
        row.candidate: row
        for row in profiles.approx_key_counts(spark, tables).collect()
    }
    for name, key in keys.items():
        [(n_rows, n_keys)] = fetch(
            tables, f"SELECT count({key}), count(DISTINCT {key}) FROM plays"
        )
        assert counts[name][1:] == (n_rows, pytest.approx(n_keys, rel=0.05))


def test_approx_key_overlap(spark, tables):
    names = "plays", "readings", "segments", "videos"
    ids = {
        name: set(fetch(tables, f"SELECT video_id FROM {name}")) - {(None,)}
        for name in names
    }
    overlaps_df = profiles.approx_key_overlap(spark, tables)
    assert_rows(
        overlaps_df,
        [(a, b, *exact_overlap(ids[a], ids[b])) for a, b in combinations(ids, 2)],
    )
    assert get_final_plan(overlaps_df).count("FileScan") == 4


def test_approx_hot_keys(spark, tables):
    exact_counts = dict(
        fetch(tables, "SELECT video_id, count(video_id) FROM plays GROUP BY 1")
    )
    n_lookups = sum(exact_counts.values())
    hot_keys = {
        row.video_id: row for row in profiles.approx_hot_keys(spark, tables).collect()
    }
    assert {
        video_id for video_id, n in exact_counts.items() if n >= 0.01 * n_lookups
    } <= set(hot_keys)
    for video_id, row in hot_keys.items():
        assert exact_counts[video_id] >= 0.005 * n_lookups
        assert row[1:] == (
            pytest.approx(exact_counts[video_id], abs=0.0025 * n_lookups),
            n_lookups,
        )


def test_approx_pooled_latency(spark, tables):
    sql = """
        SELECT cluster_name, n, min_s, median_s, p75_s, p95_s, p98_s, p99_s, p999_s, max_s
        FROM (SELECT DISTINCT report_id, cluster_name, request_timer.* FROM worker_metrics)
        WHERE n > 0
    """
    samples = defaultdict(list)
    for cluster, n, *knots in fetch(tables, sql):
        if None not in knots and np.isfinite(knots).all() and knots == sorted(knots):
            samples[cluster].append((n, *knots))
    quantiles = metrics.approx_pooled_latency(spark, tables).collect()
    assert len(quantiles) == 3 * len(samples)
    for row in quantiles:
        cluster_samples, levels = samples[row.cluster_name], [
            0,
            0.5,
            0.75,
            0.95,
            0.98,
            0.99,
            0.999,
            1,
        ]
        lower_rank, upper_rank = rank_bounds(row.latency_s, cluster_samples, levels)
        assert lower_rank - 0.002 <= row.per_mille / 1000 <= upper_rank + 0.002
        assert row.requests == sum(n for n, *_ in cluster_samples)


def test_forecast_views(spark, tables):
    forecast_df = series.forecast_views(spark, tables)
    sql = """
        SELECT video_id, max(read_at) AS read_at, list(n_views ORDER BY read_at)[-2] AS previous,
               arg_max(n_views, read_at) AS actual
        FROM readings WHERE n_views >= 0 GROUP BY video_id HAVING count(*) >= 5
    """
    assert_matches_sql(forecast_df.drop("predicted"), sql, tables)
    previous, actual, predicted = np.log1p([row[2:] for row in forecast_df.collect()]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if len(actual) >= 500:
        assert abs(predicted - actual).mean() <= 0.5 * abs(previous - actual).mean()


def test_cluster_growth_shapes(spark, tables):
    assignments_df = series.cluster_growth_shapes(spark, tables)
    share_exprs = ", ".join(
        f"(arg_max(v, t) FILTER (4 * (t - t0) <= {n} * (t1 - t0)) - v0) / (v1 - v0) AS share_{n}"
        for n in (1, 2, 3)
    )
    sql = f"""
        WITH points AS (
            SELECT video_id, epoch_us(read_at) AS t, n_views AS v FROM readings WHERE v IS NOT NULL
        ), ends AS (
            SELECT video_id, min(t) AS t0, max(t) AS t1, arg_min(v, t) AS v0, arg_max(v, t) AS v1
            FROM points GROUP BY video_id HAVING count(*) >= 8 AND v1 > v0
        )
        SELECT video_id, {share_exprs} FROM points JOIN ends USING (video_id) GROUP BY video_id, v0, v1
    """
    assert_matches_sql(assignments_df.drop("shape_no"), sql, tables)

    labeled_points = np.array([row[1:] for row in assignments_df.collect()])
    points = labeled_points[:, :3]
    rng = np.random.default_rng(0)

    def compute_centroids_and_cost(labels):
        clusters = [points[labels == label] for label in np.unique(labels)]
        cost = sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)
        return np.array([cluster.mean(axis=0) for cluster in clusters]), cost

    def run_reference_kmeans():
        centroids = rng.choice(points, 3, replace=False)
        for _ in range(100):
            centroids, cost = compute_centroids_and_cost(
                ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            )
        return cost

    centroids, cost = compute_centroids_and_cost(labeled_points[:, 3])
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert cost <= 1.1 * min(run_reference_kmeans() for _ in range(10))


def test_detects_obvious_comment_anomalies_with_few_false_positives(spark, data_dir):
    sql = """
        SELECT video_id, read_at,
               before >= 20 AND after < 2 * before AND 2 * after > before
                   AND (n_comments = 0 OR n_comments > 8 * after) AS is_plain_glitch,
               n_comments BETWEEN before AND after AS is_in_line
        FROM (SELECT *, lag(n_comments::BIGINT) OVER w AS before,
                     lead(n_comments::BIGINT) OVER w AS after
              FROM readings WHERE n_comments IS NOT NULL
              WINDOW w AS (PARTITION BY video_id ORDER BY read_at))
    """
    readings = fetch(data_dir, sql)
    flagged = {
        row[:2]
        for row in series.detect_comment_anomalies(spark, data_dir).collect()
        if row.is_glitch
    }
    obvious_anomalies = {row[:2] for row in readings if row[2]}
    assert len(obvious_anomalies & flagged) >= 0.95 * len(obvious_anomalies) > 0
    assert len(flagged & {row[:2] for row in readings if row[3]}) <= 0.05 * len(flagged)
