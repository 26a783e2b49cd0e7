"""Tests for rolling back bad runs and auditing releases for corruption. All input data is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from aeroledger import cli
from aeroledger.plans import maintenance, trace_ingest
from aeroledger.sinks.commits import VERSIONED_SETTING, CommitLog, CommitEntry
from aeroledger.sinks.csv_releases import write_csv_release
from aeroledger.sources.csv_releases import resolve_release
from aeroledger.sources.traces import list_traces
from tests.support import files
from tests.support.settings import session_settings
from tests.test_corrections import trace


def test_rollback_restores_daily_partitions_and_input_digests(spark, tmp_path):
    source = files.write_trace_files(tmp_path / "in", [trace(1, "a", r="good")])
    output = str(tmp_path / "out")
    with session_settings(spark, {VERSIONED_SETTING: "true"}):
        trace_ingest.release_days(spark, source, output)
    files.write_trace_files(tmp_path / "in", [trace(1, "a", r="spoilt"), trace(2, "b")])
    trace_ingest.release_days(spark, source, output)

    changes = maintenance.roll_back(spark, output, 1).collect()
    assert changes == [(3, "2026-03-01", "replaced"), (3, "2026-03-02", "removed")]
    store = trace_ingest.open_day_store(spark, output)
    days = [date(2026, 3, 1), date(2026, 3, 2)]
    assert [
        row.r for row in trace_ingest.read_released_rows(store, days).collect()
    ] == ["good"]
    assert (
        store.outdated(trace_ingest.compute_input_digests(list_traces(spark, source)))
        == days
    )


def test_latest_release_follows_rollback_and_roll_forward(spark, tmp_path):
    with session_settings(spark, {VERSIONED_SETTING: "true"}):
        releases = [
            write_csv_release(
                spark.range(1), f"{tmp_path}/ids_2026-01-01_2026-01-0{day}.csv"
            )
            for day in (1, 2)
        ]
    for commit, release in enumerate(releases, start=1):
        assert (
            cli.main(["roll-back", "--folder", str(tmp_path), "--commit", str(commit)])
            == 0
        )
        assert resolve_release(spark, f"{tmp_path}/ids_latest") == release
    changes = maintenance.list_commits(spark, str(tmp_path)).drop("name").collect()
    assert changes == list(enumerate(["added", "added", "removed", "added"], start=1))


def test_rollback_rejects_unrestorable_commit(spark, tmp_path):
    CommitLog(spark, f"{tmp_path}/plain").commit({"day": CommitEntry("1")})
    with session_settings(spark, {VERSIONED_SETTING: "true"}):
        CommitLog(spark, f"{tmp_path}/cleared").commit(
            {"day": CommitEntry("1", "v" + "0" * 32)}
        )
    for name, commit, error in [
        ("plain", 1, ValueError),
        ("cleared", 2, ValueError),
        ("cleared", 1, OSError),
    ]:
        with pytest.raises(error):
            maintenance.roll_back(spark, f"{tmp_path}/{name}", commit)
        assert CommitLog(spark, f"{tmp_path}/{name}").number == 1


def test_audit_reports_altered_missing_and_unlisted_part_files(spark, tmp_path):
    release = write_csv_release(
        spark.range(0, 6, numPartitions=3),
        str(tmp_path / "ids.csv.gz"),
        extendable=True,
    )
    intact_part, truncated_part, missing_part = sorted(Path(release).glob("part-*"))
    truncated_part.write_bytes(truncated_part.read_bytes()[:-3])
    missing_part.unlink()
    files.write_file(Path(release, "part-stray.csv"), "")
    assert maintenance.audit_release(spark, release).collect() == [
        (truncated_part.name, 2, "altered"),
        (missing_part.name, 2, "missing"),
        ("part-stray.csv", None, "unlisted"),
        (intact_part.name, 2, "ok"),
    ]
    with pytest.raises(FileNotFoundError, match="no manifest"):
        maintenance.audit_release(spark, str(tmp_path))
