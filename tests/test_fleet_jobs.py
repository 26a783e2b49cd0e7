"""Tests for fleet job outputs, corrupt document handling and idempotent reruns."""

import json
from datetime import UTC, date, datetime

from aeroledger.days import DayRange
from aeroledger.fleet.catalogs import catalog_entries
from aeroledger.plans import fleet_refresh
from aeroledger.plans.fleet_refresh import FleetInput
from aeroledger.schemas import CARRIERS
from aeroledger.sources.fleet import scan_catalogs
from tests.support import files
from tests.support.data import assert_same_rows

RUN_TIME = datetime(2026, 3, 15, 6, tzinfo=UTC)
RUN_TIME_ISO = "2026-03-15T06:00:00.000Z"


def page(airline: str, day: int, *aircraft: dict) -> dict:
    flights = [
        {"flight_legs": [{"aircraft": {"owner_airline_code": airline} | attributes}]}
        for attributes in aircraft
    ]
    request = {"airline": airline, "flight_date": date(2026, 3, day), "page_number": 0}
    return request | {"total_pages": 1, "operational_flights": flights}


def catalog(airline: str, *entries: dict) -> dict:
    return {
        "airline": airline,
        "schema_version": "1.2.3",
        "carrier": {"name": "Stored"},
        "aircraft": list(entries),
    }


def test_catalogs_round_trip_through_json(spark, awkward, tmp_path):
    fleet_refresh.export_catalogs(
        spark, awkward.path("fleet_catalogs"), str(tmp_path), RUN_TIME
    )
    exported_df, source_df = (
        scan_catalogs(spark, path)
        for path in (str(tmp_path / "catalogs"), awkward.path("fleet_catalogs"))
    )
    assert_same_rows(
        catalog_entries(exported_df).drop("entry_index"),
        catalog_entries(source_df).drop("entry_index"),
    )
    assert_same_rows(
        *(
            df.select("airline", "schema_version", "carrier")
            for df in (exported_df, source_df)
        )
    )
    assert (
        json.loads((tmp_path / "catalogs/BB.json").read_text())["aircraft_count"] == 0
    )


def test_update_writes_sorted_timestamped_catalogs_for_selected_airlines_and_days(
    spark, tmp_path
):
    pages = [
        page(
            "AA",
            1,
            {"registration": "NEW", "type_code": "1"},
            {"registration": "OLD", "type_code": "2", "wifi_enabled": "Y"},
        ),
        page("AA", 2, {"registration": "TOO LATE"}),
        page("BB", 1, {"registration": "FIRST"}),
        page("CC", 1, {"registration": "NOT ASKED FOR"}),
    ]
    existing_entry = {
        "registration": "OLD",
        "metadata": {"msn": "7", "created_at": "long ago"},
    }
    catalogs_path = files.write_catalog_files(
        tmp_path / "stored",
        [catalog("AA", existing_entry, {"registration": "IDLE"}), catalog("DD")],
    )
    source = FleetInput(
        files.write_page_files(tmp_path / "pages", pages),
        catalogs_path,
        ["AA", "BB", "DD"],
        DayRange(date(2026, 3, 1), date(2026, 3, 2)),
    )
    fleet_refresh.update_catalogs(spark, source, str(tmp_path), RUN_TIME)

    documents = {
        name: json.loads(text)
        for name, text in files.read_visible_files(tmp_path / "catalogs").items()
    }
    assert sorted(documents) == ["AA.json", "BB.json"]
    assert [
        documents["AA.json"][key]
        for key in ("schema_version", "generated_at", "aircraft_count")
    ] == ["1.2.3", RUN_TIME_ISO, 3]
    assert documents["BB.json"]["airline"]["iata_code"] == "BB"
    unchanged, inserted, merged = documents["AA.json"]["aircraft"]
    assert unchanged == {"registration": "IDLE"}
    assert (
        inserted["metadata"]["created_at"],
        inserted["metadata"]["updated_at"],
        inserted["history"],
    ) == (RUN_TIME_ISO, RUN_TIME_ISO, [])
    assert [merged["metadata"][key] for key in ("msn", "created_at", "updated_at")] == [
        "7",
        "long ago",
        RUN_TIME_ISO,
    ]
    assert [list(item.values()) for item in merged["history"]] == [
        ["2026-03-01", "connectivity.wifi", None, "low-speed", "airline_api"]
    ]


def test_in_place_refresh_is_idempotent(spark, awkward, tmp_path):
    source = FleetInput(
        awkward.path("flight_pages"),
        files.write_catalog_files(
            tmp_path / "catalogs", awkward.rows("fleet_catalogs")
        ),
    )
    first_summary = fleet_refresh.refresh_fleets(
        spark, source, str(tmp_path), RUN_TIME
    ).collect()
    documents = files.read_visible_files(tmp_path / "catalogs")
    second_summary = fleet_refresh.refresh_fleets(
        spark, source, str(tmp_path), RUN_TIME.replace(day=22)
    ).collect()

    assert sum(row.refreshed for row in first_summary) == 3
    assert sum(
        len(json.loads(text)["aircraft"] or []) for text in documents.values()
    ) == sum(row.total for row in first_summary)
    assert [row.airline for row in second_summary if row.refreshed] == []
    assert {row.airline: row.total for row in second_summary} == {
        row.airline: row.total for row in first_summary
    }
    assert files.read_visible_files(tmp_path / "catalogs") == documents
    assert {
        name.split("/")[0] for name in files.read_visible_files(tmp_path / "reports")
    } == {"types", "layouts", "wifi"}


def test_duplicate_registrations_are_sorted_and_rerun_does_not_update_other_duplicate(
    spark, tmp_path
):
    types = [("Q1", "999"), ("Q2", "555"), ("Q1", "111")]
    entries = [
        {"registration": registration, "aircraft_type": {"iata_code": code}}
        for registration, code in types
    ]
    pages_path = files.write_page_files(
        tmp_path / "pages", [page("AA", 1, {"registration": "Q1", "type_code": "111"})]
    )
    source = FleetInput(
        pages_path,
        files.write_catalog_files(tmp_path / "catalogs", [catalog("AA", *entries)]),
    )
    refreshed_flags = [
        fleet_refresh.refresh_fleets(spark, source, str(tmp_path), RUN_TIME)
        .first()
        .refreshed
        for _ in range(2)
    ]
    written_entries = json.loads((tmp_path / "catalogs/AA.json").read_text())[
        "aircraft"
    ]
    assert refreshed_flags == [True, False]
    assert [entry["aircraft_type"]["iata_code"] for entry in written_entries] == [
        "111",
        "555",
        "999",
    ]
    assert written_entries[1:] == [entries[1], entries[0]]


def test_document_keys_do_not_collide_with_internal_names(spark, tmp_path):
    entry = {
        "registration": "Q1",
        "settled_through": "2030-01-01",
        "tracking": {"last_seen": "2026-02-01"},
    }
    header = {"airline": {"name": "Stored"}, "carrier": "flag carrier"}
    files.write_file(
        tmp_path / "catalogs/AA.json", json.dumps(header | {"aircraft": [entry, entry]})
    )
    pages_path = files.write_page_files(
        tmp_path / "pages", [page("AA", 1, {"registration": "Q1"})]
    )
    fleet_refresh.update_catalogs(
        spark,
        FleetInput(pages_path, str(tmp_path / "catalogs")),
        str(tmp_path),
        RUN_TIME,
    )
    document = json.loads((tmp_path / "catalogs/AA.json").read_text())
    duplicate, matched = document["aircraft"]
    assert document | header == document and duplicate == entry
    assert (matched["settled_through"], matched["tracking"]["last_seen"]) == (
        "2030-01-01",
        "2026-03-01",
    )


def test_invalid_page_filename_is_reported(spark, tmp_path):
    pages_path = files.write_page_files(
        tmp_path / "pages",
        [page(code, 1, {"registration": "Q1"}) for code in ("AA", "BB")],
    )
    for name in ("BB/2026-03-01/last.json", "stray.json"):
        files.write_file(tmp_path / "pages" / name, "{}")
    data = FleetInput(
        pages_path, days=DayRange(date(2026, 3, 1), date(2026, 3, 2))
    ).read(spark, str(tmp_path))
    failures = spark.read.parquet(str(tmp_path / "failed_airlines")).collect()
    assert {row.airline: row.error.rpartition("/")[2] for row in failures} == {
        "BB": "last.json",
        None: "stray.json",
    }
    assert [row.airline for row in data.pages.collect()] == ["AA"]


def test_update_preserves_unknown_keys_and_history_value_types(spark, tmp_path):
    audit_item = {
        "timestamp": "2026-02-28",
        "property": "audit",
        "old_value": 300,
        "new_value": True,
        "by": [None],
    }
    extra_fields = {
        "note": {"deep": [1.5, {"é": None}]},
        "cabin": {"pitch": 31.5},
        "tracking": {"source": 7},
        "history": [audit_item],
    }
    entries = [
        {
            "registration": registration,
            "connectivity": {"wifi": "none", "portal": "free"},
        }
        | extra_fields
        for registration in "ABC"
    ]
    catalogs_path = files.write_catalog_files(
        tmp_path / "catalogs", [catalog("AA", *entries) | {"curator": {"team": 10**30}}]
    )
    pages = [
        page("AA", 1, {"registration": "B"}, {"registration": "C", "wifi_enabled": "Y"})
    ]
    source = FleetInput(
        files.write_page_files(tmp_path / "pages", pages), catalogs_path
    )
    fleet_refresh.update_catalogs(spark, source, str(tmp_path), RUN_TIME)

    document = json.loads((tmp_path / "catalogs/AA.json").read_text())
    unchanged, seen, merged = document["aircraft"]
    tracking = {"source": 7, "last_seen": "2026-03-01", "total_flights": 1}
    assert (
        document["curator"],
        document["generated_at"],
        document["aircraft_count"],
    ) == ({"team": 10**30}, RUN_TIME_ISO, 3)
    assert (unchanged, seen) == (entries[0], entries[1] | {"tracking": tracking})
    assert (merged["note"], merged["cabin"]["pitch"], merged["tracking"]) == (
        extra_fields["note"],
        31.5,
        tracking,
    )
    assert (
        merged["history"][0] == audit_item
        and merged["history"][1]["new_value"] == "low-speed"
    )
    assert "portal" not in merged["connectivity"]


def test_first_run_handles_missing_catalog_dir_and_looks_up_carrier_names(
    spark, tmp_path
):
    pages_path = files.write_page_files(
        tmp_path / "pages",
        [page(code, 1, {"registration": "Q1"}) for code in ("AA", "BB")],
    )
    known_carriers = [("AA", "Alpha Air", "XA"), ("bb", "Other", "XB")]
    spark.createDataFrame(known_carriers, CARRIERS).write.parquet(f"{tmp_path}/known")
    source = FleetInput(pages_path, str(tmp_path / "catalogs"))
    fleet_refresh.update_catalogs(
        spark, source, str(tmp_path), RUN_TIME, carriers=f"{tmp_path}/known"
    )
    headers = [
        json.loads((tmp_path / f"catalogs/{code}.json").read_text())["airline"]
        for code in ("AA", "BB")
    ]
    assert [list(header.values()) for header in headers] == [
        ["AA", None, "Alpha Air", "XA"],
        ["BB", None, "BB", None],
    ]


def test_airline_with_corrupt_document_is_reported_and_skipped(spark, tmp_path):
    pages_path = files.write_page_files(
        tmp_path / "pages",
        [
            page(code, 1, {"registration": "Q1"})
            for code in ("AA", "BB", "CC", "DD", "EE", "FF")
        ],
    )
    # These documents are intentionally corrupt.
    corrupt_catalogs = {
        "BB.json": b'{"aircraft": [{"regis',
        "CC.json": b'{"aircraft": [{"cabin": 5}]}',
        "EE.json": b"",
    }
    for name, content in corrupt_catalogs.items():
        files.write_file(tmp_path / "catalogs" / name, content)
    files.write_file(tmp_path / "pages/DD/2026-03-01/page_1.json", "<html>")
    files.write_file(tmp_path / "pages/FF/2026-03-01/page_1.json", "")

    summary_df = fleet_refresh.refresh_fleets(
        spark,
        FleetInput(pages_path, str(tmp_path / "catalogs")),
        str(tmp_path),
        RUN_TIME,
    )
    assert [(row.airline, row.refreshed) for row in summary_df.collect()] == [
        ("AA", True)
    ]
    assert {
        row.airline
        for row in spark.read.parquet(str(tmp_path / "failed_airlines")).collect()
    } == {"BB", "CC", "DD", "EE", "FF"}
    documents = files.read_visible_files(tmp_path / "catalogs")
    assert documents.pop("AA.json") and documents == corrupt_catalogs


def test_change_files_are_written_only_for_airlines_with_changes(spark, tmp_path):
    pages = [
        page(code, day, {"registration": "Q1", "sub_fleet_code_id": sub_fleet})
        for code, day, sub_fleet in [
            ("AA", 1, "X"),
            ("AA", 2, "Y"),
            ("BB", 1, "X"),
            ("BB", 2, "X"),
        ]
    ]
    fleet_refresh.export_changes(
        spark,
        FleetInput(files.write_page_files(tmp_path / "pages", pages)),
        str(tmp_path),
        RUN_TIME,
    )
    ((name, text),) = files.read_visible_files(tmp_path / "changes").items()
    change = {
        "registration": "Q1",
        "timestamp": "2026-03-02",
        "property": "operator.sub_fleet_code",
    }
    change |= {"old_value": "X", "new_value": "Y", "source": "airline_api"}
    assert (name, json.loads(text)) == (
        "AA-changes.json",
        {"generated_at": RUN_TIME_ISO, "airline": "AA", "changes": [change]},
    )


def test_bootstrap_overwrites_existing_catalog_from_lookback_window(spark, tmp_path):
    files.write_catalog_files(
        tmp_path / "catalogs", [catalog("AA", {"registration": "STORED"})]
    )
    pages_path = files.write_page_files(
        tmp_path / "pages",
        [page("AA", day, {"registration": f"Q{day}"}) for day in (1, 2, 3, 4)],
    )
    fleet_refresh.bootstrap_catalogs(
        spark, pages_path, str(tmp_path), RUN_TIME, last_day=date(2026, 3, 3), days=2
    )
    document = json.loads((tmp_path / "catalogs/AA.json").read_text())
    assert [entry["registration"] for entry in document["aircraft"]] == ["Q2", "Q3"]


def test_aircraft_becomes_stale_just_after_30_day_threshold(spark, tmp_path):
    catalogs_path = files.write_catalog_files(
        tmp_path / "catalogs",
        [catalog("AA", {"tracking": {"last_seen": "2026-01-01"}})],
    )
    source = FleetInput(
        files.write_page_files(tmp_path / "pages", [page("AA", 1)]), catalogs_path
    )
    counts = [
        fleet_refresh.report_stale(
            spark, source, datetime(2026, 1, 31, 0, minute)
        ).count()
        for minute in (0, 1)
    ]
    assert counts == [0, 1]


def test_publishes_markdown_report_per_airline(spark, tmp_path):
    airbus_entry = {
        "aircraft_type": {"full_name": "AIRBUS A1"},
        "cabin": {"physical_configuration": "Y148", "total_seats": 148},
    }
    entries = [
        {"aircraft_type": {"full_name": "a|b"}},
        airbus_entry | {"connectivity": {"wifi": "high-speed"}},
        *7 * [airbus_entry],
    ]
    catalogs_path = files.write_catalog_files(
        tmp_path / "catalogs", [catalog("AA", *entries), catalog("BB")]
    )
    fleet_refresh.publish_markdown(spark, catalogs_path, str(tmp_path))
    reports = files.read_visible_files(tmp_path / "markdown")
    assert b"| Total | 0 |" in reports["BB.md"]
    assert list(filter(None, reports["AA.md"].decode().splitlines())) == [
        "# Fleet of AA",
        "9 aircraft, 11% with wifi and 11% with high-speed wifi.",
        "## Types",
        "| Type | Aircraft |",
        "|---|---|",
        "| A1 | 8 |",
        "| a\\|b | 1 |",
        "| Total | 9 |",
        "## Cabins",
        "| Type | Cabin | Seats | Aircraft | High-speed wifi |",
        "|---|---|---|---|---|",
        "| a\\|b | - | 0 | 1 | 0 (0%) |",
        "| A1 | Y148 | 148 | 8 | 1 (13%) |",
    ]
