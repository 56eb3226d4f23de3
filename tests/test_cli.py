import json
import shlex

import pytest

from keyloom import Warehouse
from keyloom.cli import main
from keyloom.tracker import expected_sql
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Return a CLI runner that expands ``@`` to a temp directory containing the tracker tables."""
    monkeypatch.setattr("keyloom.cli.build_session", lambda master, settings: spark)
    write_tables(tmp_path, n_rows=60)

    def run_command(command, status=0):
        assert main(shlex.split(command.replace("@", str(tmp_path)))) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    run_command("attach @/w t.readings @/readings.parquet --key 'video_id; read_at'")
    run_command(
        "attach @/w t.segments @/segments.parquet --key 'video_id; seg_no' --sets speeds"
    )
    return run_command


def test_invalid_commands_print_helpful_errors(run):
    assert "did you mean readings?" in run("describe @/w t.readingsx", status=2)
    assert "ordered prefix" in run(
        "lookup @/w t.segments @/plays.parquet --on seg_no", status=2
    )
    assert "one folder for each" in run("follow @/w @/feed live.fresh_plays", status=2)
    assert "no job" in run("tracker scans.nothing @", status=2)


def test_read_commands(run):
    assert "clustering" in run("describe @/w t.readings")
    assert "total" in run("profile @/w t.readings t.segments")
    assert "first_read_at" in run("spans @/w t.readings")
    assert "found" in run(
        "lookup @/w t.segments @/plays.parquet --on video_id --how left"
    )
    assert "segments" in run("coscan @/w t.readings segments --keys video_id video_id")
    assert "true" in run("count @/w t.readings")
    assert "false" in run("count @/w t.readings --push-down off")
    assert "est_both" in run("overlap @/w t.readings t.segments")
    assert "n_greater" in run("disorder @/w t.segments write_ts")
    assert "readings_busy" in run("tracker scans.count_rows @")


def test_copy_commands(run):
    n_rows = json.loads(run("copy @/w t.readings u.readings"))["n_saved"]
    migrated = run(
        "migrate @/w t.readings u.daily --key 'video_id, day; read_at' --derive day 'date(read_at)'"
    )
    run("truncate @/w u.readings")
    saved = run("save @/w u.readings @/readings.parquet --ttl 3600")
    exported = run("export @/w @/export u.readings --max-keys 2")
    assert {
        json.loads(report)["n_written"] for report in (migrated, saved, exported)
    } == {n_rows}


def test_colocate_and_claim_commands(run, spark, tmp_path):
    reports = run("colocate @/w placed t.readings t.segments").splitlines()
    assert [json.loads(line)["table"] for line in reports] == [
        "placed.readings",
        "placed.segments",
    ]
    run(
        "claim @/w t.views @/plays.parquet --key 'viewer_id; video_id' --ttl 1800 --id play_id "
        "--at played_at --output @/claims"
    )
    claims_df = spark.read.parquet(str(tmp_path / "claims")).drop(
        "viewer_id", "video_id"
    )
    assert_matches_sql(claims_df, expected_sql()["claim_with_ttl"], str(tmp_path))


def test_follow_resumes_with_new_files(run, spark, tmp_path):
    plays_df = spark.read.parquet(str(tmp_path / "plays.parquet"))
    for batch_df in (plays_df.where("play_id < 30"), plays_df):
        batch_df.write.mode("append").parquet(str(tmp_path / "feed"))
        run("follow @/w @/feed live.daily_plays")
    counters_df = Warehouse(spark, str(tmp_path / "w")).scan("live.daily_plays").to_df()
    assert_matches_sql(counters_df, expected_sql()["stream_counters"], str(tmp_path))


def test_follow_joins_two_feeds(run, spark, tmp_path):
    for feed in ("plays", "segment_writes"):
        spark.read.parquet(str(tmp_path / f"{feed}.parquet")).write.parquet(
            str(tmp_path / feed)
        )
    run("follow @/w @/plays @/segment_writes live.fresh_plays")
    fresh_plays_df = (
        Warehouse(spark, str(tmp_path / "w")).scan("live.fresh_plays").to_df()
    )
    assert_matches_sql(
        fresh_plays_df, expected_sql()["stream_plays_after_writes"], str(tmp_path)
    )
