"""Tests for incremental processing in the catalog stream and the streaming refresh of published catalogs."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from aeroledger.plans import fleet_refresh
from aeroledger.streaming.fleet import stream_catalog, stream_refresh
from tests.support import files
from tests.support.data import assert_same_rows, write_tables
from tests.test_fleet_jobs import RUN_TIME, catalog, page
from tests.test_stream_restarts import ParquetStreamSource, split_into_batches_by_date


def documents(output_dir: Path) -> dict[str, dict]:
    return {
        name: json.loads(text)
        for name, text in files.read_visible_files(output_dir / "catalogs").items()
    }


def test_single_aircraft_batch_updates_one_state_key_without_reading_catalog(
    spark, tmp_path, monkeypatch
):
    initial_catalogs = [
        catalog("AA", *({"registration": f"Q{number}"} for number in range(500)))
    ]
    catalogs_path = write_tables(
        tmp_path / "tables", fleet_catalogs=initial_catalogs
    ).path("fleet_catalogs")
    source = ParquetStreamSource(tmp_path, "flight_pages")
    output_dir = tmp_path / "out"
    source.deliver([[page("AA", 1, {"registration": "Q1"})]])
    stream_catalog(spark, source.path, catalogs_path, str(output_dir), RUN_TIME)

    # Corrupt the catalog and all existing Parquet output so that any attempt to read them fails.
    original_contents = {
        path: path.read_bytes()
        for path in [Path(catalogs_path), *output_dir.rglob("*.parquet")]
    }
    for path in original_contents:
        path.write_bytes(b"unreadable")
    queries = []
    await_termination = StreamingQuery.awaitTermination
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda query: queries.append(query) or await_termination(query),
    )
    source.deliver([[page("AA", 2, {"registration": "Q1", "wifi_enabled": "Y"})]])
    stream_catalog(spark, source.path, catalogs_path, str(output_dir), RUN_TIME)

    (progress,) = [
        progress for progress in queries[-1].recentProgress if progress.numInputRows
    ]
    (state_operator,) = progress.stateOperators
    assert (
        progress.numInputRows,
        state_operator.numRowsUpdated,
        state_operator.numRowsTotal,
    ) == (1, 1, 500)
    assert state_operator.customMetrics["rocksdbPutCount"] == 1
    for path, content in original_contents.items():
        path.write_bytes(content)
    catalog_df = stream_catalog(
        spark, source.path, catalogs_path, str(output_dir), RUN_TIME
    )
    (changed_row,) = catalog_df.filter("changes_emitted > 0").collect()
    assert [item.new_value for item in changed_row.entry.history] == [
        "none",
        "low-speed",
    ]
    assert (changed_row.entry.tracking.total_flights, catalog_df.count()) == (2, 500)


def test_streamed_catalog_keeps_last_duplicate_and_prunes_unselected_fields(
    spark, tmp_path, capsys
):
    # These aircraft are synthetic test data.
    duplicates = [
        {"registration": registration, "status": status}
        for registration in ("Q1", "Q2", None)
        for status in ("stored", None)
    ]
    flights = (
        {"registration": "Q1", "wifi_enabled": "Y"},
        {"registration": "Q3"},
        {"registration": None},
    )
    tables = write_tables(
        tmp_path / "tables",
        fleet_catalogs=[
            catalog("AA", *duplicates, None, {"registration": ""}),
            catalog("BB"),
        ],
        flight_pages=[page("AA", day, *flights) for day in (1, 2, 1)],
    )
    input_paths = tables.path("flight_pages"), tables.path("fleet_catalogs")
    catalog_df = stream_catalog(spark, *input_paths, str(tmp_path / "out"), RUN_TIME)
    assert catalog_df.columns == ["registration", "airline", "entry", "changes_emitted"]

    projected_df = catalog_df.select(
        "registration",
        "entry.status",
        "entry.tracking.total_flights",
        "changes_emitted",
    )
    projected_df.explain("formatted")
    read_schemas = re.findall(r"ReadSchema: (.*entry:.*)", capsys.readouterr().out)
    expected = [
        ("", None, None, 0),
        ("Q1", None, 2, 1),
        ("Q2", None, None, 0),
        ("Q3", "active", 2, 0),
    ]
    assert sorted(map(tuple, projected_df.collect())) == expected
    assert read_schemas and not any("history" in schema for schema in read_schemas)
    sightings = spark.read.parquet(f"{tmp_path}/out/events/batch=0").collect()
    assert sightings and not any(
        {"airline", "registration"} & set(json.loads(row.text)) for row in sightings
    )


def test_streaming_refresh_matches_batch_refresh_after_crash_recovery(
    spark, awkward, tmp_path, monkeypatch
):
    batch_dir = tmp_path / "once"
    stream_dir = tmp_path / "streamed"
    input_dir = tmp_path / "inbox"
    for output_dir in (batch_dir, stream_dir):
        files.write_catalog_files(
            output_dir / "catalogs",
            [row | {"curator": [1.5]} for row in awkward.rows("fleet_catalogs")],
        )
    source = fleet_refresh.FleetInput(
        awkward.path("flight_pages"), str(batch_dir / "catalogs")
    )
    fleet_refresh.refresh_fleets(spark, source, str(batch_dir), RUN_TIME)

    daily_batches = split_into_batches_by_date(
        awkward.rows("flight_pages"), "flight_date"
    )
    original_write = fleet_refresh.write_catalogs

    def write_one_then_crash(headers, *args):
        original_write(headers.orderBy("airline").limit(1), *args)
        raise RuntimeError("crash between two documents")

    def run_refresh(pages: list[dict]) -> None:
        stream_refresh(
            spark, files.write_page_files(input_dir, pages), str(stream_dir), RUN_TIME
        )

    run_refresh(sum(daily_batches[:3], []))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        patch.setattr(fleet_refresh, "write_catalogs", write_one_then_crash)
        run_refresh(daily_batches[3] + daily_batches[4])
    run_refresh(sum(daily_batches[5:], daily_batches[1][:1]))
    assert documents(stream_dir) == documents(batch_dir)
    for report in fleet_refresh.REPORTS:
        expected_df = fleet_refresh.publish_report(
            spark, str(batch_dir / "catalogs"), str(batch_dir), report
        )
        assert_same_rows(
            spark.read.parquet(f"{stream_dir}/reports/{report}"), expected_df
        )


def test_failed_airline_catches_up_and_same_duplicate_is_matched_across_runs(
    spark, tmp_path
):
    duplicates = [
        {"registration": "Q1", "aircraft_type": {"iata_code": code}, "note": code}
        for code in ("999", "111")
    ]
    files.write_catalog_files(tmp_path / "catalogs", [catalog("AA", *duplicates)])
    # This catalog and this page are intentionally corrupt.
    files.write_file(tmp_path / "catalogs/BB.json", "{")
    files.write_file(tmp_path / "inbox/CC/2026-03-01/page_1.json", "<html>")

    def run_refresh(day: int, **attributes: str) -> list[str]:
        pages = [
            page(code, day, {"registration": "Q1"} | attributes)
            for code in ("AA", "BB", "CC")
        ]
        summary_df = stream_refresh(
            spark,
            files.write_page_files(tmp_path / "inbox", pages),
            str(tmp_path),
            RUN_TIME,
        )
        return sorted(row.airline for row in summary_df.collect() if row.refreshed)

    assert run_refresh(1, type_code="111") == ["AA"]
    assert (
        json.loads((tmp_path / "catalogs/AA.json").read_text())["aircraft"][0]["note"]
        == "111"
    )
    assert {
        row.airline
        for row in spark.read.parquet(f"{tmp_path}/failed_airlines").collect()
    } == {"BB", "CC"}

    files.write_catalog_files(tmp_path / "catalogs", [catalog("BB")])
    files.write_page_files(
        tmp_path / "inbox", [page("CC", 1, {"registration": "Q2"}) | {"page_number": 1}]
    )
    assert run_refresh(2, type_code="999", wifi_enabled="Y") == ["AA", "BB", "CC"]
    flight_counts = {
        name: [
            (entry.get("note"), entry.get("tracking", {}).get("total_flights"))
            for entry in document["aircraft"]
        ]
        for name, document in documents(tmp_path).items()
    }
    assert flight_counts["AA.json"] == [("999", None), ("111", 2)]
    assert (flight_counts["BB.json"], flight_counts["CC.json"]) == (
        [(None, 2)],
        [(None, 1), (None, 2)],
    )
    assert not (tmp_path / "failed_airlines").exists()
