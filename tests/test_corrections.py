"""Tests that days are rebuilt if and only if their input changed, and that versioned outputs commit atomically."""

import re
from datetime import date, timedelta

import pytest

from aeroledger.plans import adsb_history, trace_ingest
from aeroledger.sinks.commits import VERSIONED_SETTING, CommitLog, CommitEntry
from aeroledger.sinks.csv_releases import write_csv_release
from aeroledger.sources.csv_releases import resolve_release, scan_release
from aeroledger.storage import COMMITS, Location
from tests.support import files
from tests.support.awkward import DAY, MIDNIGHT, point, build_trace_body
from tests.support.data import write_rows
from tests.support.settings import session_settings


def trace(day: int, icao: str, **header: str) -> dict:
    body = build_trace_body([point((day - 1) * 86_400 + 1)], icao=icao, **header)
    return {"file_path": f"2026-03-0{day}/trace_full_{icao}.json", "body": body}


def test_added_modified_and_deleted_files_rebuild_only_affected_days(spark, tmp_path):
    def run_corrections(*documents: dict) -> list[tuple]:
        report_df = trace_ingest.correct_days(
            spark,
            files.write_trace_files(tmp_path / "in", documents),
            str(tmp_path / "out"),
        )
        return [row[1:] for row in report_df.orderBy("day").collect()]

    def read_day_output(day: int) -> dict:
        return {
            name: data
            for name, data in files.read_visible_files(tmp_path / "out").items()
            if f"03-0{day}/" in name
        }

    run_corrections(*(trace(day, "a") for day in range(1, 6)), trace(4, "b"))
    original_output = read_day_output(1)
    for deleted_trace in (trace(4, "b"), trace(5, "a")):
        (tmp_path / "in" / deleted_trace["file_path"]).unlink()
    assert run_corrections(trace(2, "b"), trace(3, "a", r="Q2")) == [
        (False, 1, 1, 0, 0, 0),
        (True, 1, 2, 1, 0, 0),
        (True, 1, 1, 0, 0, 1),
        (True, 2, 1, 0, 1, 0),
        (True, 1, 0, 0, 1, 0),
    ]
    assert (
        original_output
        and read_day_output(1) == original_output
        and read_day_output(5) == {}
    )
    assert [row[0] for row in run_corrections()] == [False] * 4


def test_restart_releases_file_that_arrived_after_interruption(
    spark, tmp_path, monkeypatch
):
    paths = files.write_trace_files(
        tmp_path / "in", [trace(1, "a"), trace(2, "a")]
    ), str(tmp_path / "out")
    original_publish_days = trace_ingest.publish_days

    def interrupt_after_first_day(store, listing, digests, feed):
        if DAY not in digests:
            raise KeyboardInterrupt
        original_publish_days(store, listing, digests, feed)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(trace_ingest, "publish_days", interrupt_after_first_day)
        trace_ingest.release_days(spark, *paths, days_per_chunk=1)
    files.write_trace_files(tmp_path / "in", [trace(1, "late")])
    assert sorted(
        row.icao for row in trace_ingest.release_days(spark, *paths).collect()
    ) == ["a", "a", "late"]


def test_incremental_backfill_rebuilds_only_partition_with_late_file(spark, tmp_path):
    def run_backfill(icao: str, *day_offsets: int) -> dict:
        for offset in day_offsets:
            position = {
                "icao": icao,
                "export_date": DAY + timedelta(offset),
                "event_time": MIDNIGHT + timedelta(offset),
            }
            write_rows(
                tmp_path / f"stored.parquet/{icao}{offset}.parquet",
                "positions",
                [position],
            )
        options = {"start": DAY, "end": date(2026, 3, 5), "changed_only": True}
        adsb_history.backfill(
            spark, f"{tmp_path}/stored.parquet", f"{tmp_path}/out", **options
        )
        return files.read_visible_files(tmp_path / "out/days")

    before = run_backfill("early", 0, 1, 2)
    after = run_backfill("late", 1)
    assert {name.partition("/")[0] for name in before.keys() ^ after.keys()} == {
        "day=2026-03-02"
    }
    _, rows = files.read_csv_parts(tmp_path / "out/adsb_2026-03-01_2026-03-04.csv.gz")
    assert [row[1] for row in rows] == ["early", "early", "late", "early"]


@pytest.fixture
def commit_fails(monkeypatch) -> list:
    """Assert that no data files are renamed, and interrupt commits while the returned list is non-empty."""
    original_move_to = Location.move_to
    failure_flag = []

    def guarded_move_to(location: Location, target: Location) -> None:
        assert re.search(
            f"/{COMMITS}/|/_progress/|DEFAULT_PARTITION|/corrections$", target.uri
        )
        if failure_flag and target.parent.name == COMMITS:
            raise KeyboardInterrupt
        original_move_to(location, target)

    monkeypatch.setattr(Location, "move_to", guarded_move_to)
    return failure_flag


def test_versioned_output_updates_day_atomically_across_tables(
    spark, tmp_path, commit_fails
):
    def read_registrations(as_of: int | None = None) -> list[list[str]]:
        store = trace_ingest.open_day_store(spark, output_dir, as_of)
        tables = trace_ingest.read_released_rows(store, [DAY]), store.read(
            "positions", "export_date date, r string", [DAY]
        )
        csv_registrations = [
            row[2] for row in files.read_csv_parts(store.folder("release/csv", DAY))[1]
        ]
        return [
            csv_registrations,
            *([row.r for row in table.collect()] for table in tables),
        ]

    input_dir = files.write_trace_files(
        tmp_path / "in", [trace(1, "a", r="old"), trace(2, "a")]
    )
    output_dir = str(tmp_path / "out")
    with session_settings(spark, {VERSIONED_SETTING: "true"}):
        trace_ingest.release_days(spark, input_dir, output_dir)
    files.write_trace_files(tmp_path / "in", [trace(1, "a", r="newer")])
    commit_fails.append(True)
    with pytest.raises(KeyboardInterrupt):
        trace_ingest.correct_days(spark, input_dir, output_dir)
    assert read_registrations() == [["old"]] * 3

    commit_fails.clear()
    trace_ingest.correct_days(spark, input_dir, output_dir)
    assert (read_registrations(), read_registrations(as_of=1)) == (
        [["newer"]] * 3,
        [["old"]] * 3,
    )
    with session_settings(spark, {VERSIONED_SETTING: "true"}):
        rebuilt_df = adsb_history.backfill(
            spark,
            f"{output_dir}/positions",
            f"{output_dir}2",
            start=DAY,
            end=date(2026, 3, 3),
        )
    assert sorted(row.r for row in rebuilt_df.collect()) == ["Q1", "newer"]


def test_versioned_directory_exposes_only_committed_releases(
    spark, tmp_path, commit_fails
):
    def publish(end_date: str, row_id: int) -> str:
        return write_csv_release(
            spark.range(row_id, row_id + 1),
            f"{tmp_path}/run/ids_2026-01-01_{end_date}.csv",
        )

    with session_settings(spark, {VERSIONED_SETTING: "true"}):
        publish("2026-01-01", 1)
    publish("2026-01-02", 2)
    replacement_path = publish("2026-01-02", 3)
    commit_fails.append(True)
    with pytest.raises(KeyboardInterrupt):
        publish("2026-01-03", 4)
    assert resolve_release(spark, f"{tmp_path}/run/ids_latest") == replacement_path
    assert sorted(row.id for row in scan_release(spark, str(tmp_path)).collect()) == [
        "1",
        "3",
    ]


def test_commit_preserves_entries_from_concurrent_writer(spark, tmp_path):
    first_log = CommitLog(spark, str(tmp_path))
    second_log = CommitLog(spark, str(tmp_path))
    first_log.commit({"a": CommitEntry("1")})
    second_log.commit({"b": CommitEntry("2")})
    assert CommitLog(spark, str(tmp_path)).entries == {
        "a": CommitEntry("1"),
        "b": CommitEntry("2"),
    }
