"""Query tests on small synthetic tables with hand-computed results, covering tie-breaking, filters and invariants."""

from datetime import UTC, date, datetime, timedelta

import pytest

from aeroledger.adsb import queries as adsb
from aeroledger.fleet import queries as fleet
from aeroledger.fusion import queries as fusion
from aeroledger.registry import queries as registry
from tests.support.data import to_rows, write_tables

KM_PER_DEGREE = 111.19493


@pytest.fixture
def result(spark, tmp_path):
    """Run a query on the given tables and return its sorted rows, optionally selecting only the named columns."""

    def run_query(query, *columns: str, **tables: list[dict]) -> list[tuple]:
        rows = to_rows(query(spark, write_tables(tmp_path, **tables).dir))
        projected_rows = (tuple(row[name] for name in columns or row) for row in rows)
        return sorted(
            projected_rows,
            key=lambda row: [(value is not None, value) for value in row],
        )

    return run_query


def march_date(day: int) -> date:
    return date(2026, 3, day)


def make_position(icao: str, offset_seconds: float, **overrides) -> dict:
    event_time = datetime(2026, 3, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds)
    return {
        "icao": icao,
        "export_date": march_date(1),
        "event_time": event_time,
        "on_ground": False,
    } | overrides


def released(*rows: tuple) -> list[dict]:
    """Build release rows from (day of March or timestamp string, ICAO code, registration, optional overrides)."""
    return [
        {"file_path": "a.csv", "line_no": line_no, "icao": icao, "r": registration}
        | {
            "time_text": (
                f"2026-03-{time:02}T12:00:00" if isinstance(time, int) else time
            )
        }
        | dict(*overrides)
        for line_no, (time, icao, registration, *overrides) in enumerate(rows)
    ]


def make_snapshot(day: int, registration: str, **overrides) -> dict:
    return {
        "download_date": march_date(day),
        "registration_number": registration,
    } | overrides


def make_history_item(
    timestamp: str, old: str | None, new: str | None, field: str = "connectivity.wifi"
) -> dict:
    return {
        "timestamp": timestamp,
        "property": field,
        "old_value": old,
        "new_value": new,
    }


def test_identity_candidates(result):
    positions = [
        *[make_position("a", second, r="Q1") for second in (1, 2, 3)],
        *[make_position("a", 9, r="Q1", t="T"), make_position("a", 9, r="Q1", t="T")],
        *[
            make_position("a", 5, r="Q3"),
            make_position("a", 5, r="Q2"),
            make_position("a", 4, r="Q4"),
            make_position("a", -1, r="Q4"),
        ],
    ]
    assert result(
        adsb.identity_candidates,
        "r",
        "t",
        "observations",
        "subsumed",
        "survivor_rank",
        positions=positions,
    ) == [
        ("Q1", "", 3, True, None),
        ("Q1", "T", 2, False, 1),
        ("Q2", "", 1, False, 3),
        ("Q3", "", 1, False, 4),
        ("Q4", "", 1, False, 2),
    ]


def test_release_coverage(result):
    first, second = (
        {"file_path": f"{name}/adsb_2026-03-0{start}_2026-03-03.csv"}
        for name, start in ("x1", "y3")
    )
    rows = [
        (1, "a", None, first),
        (1, "a", None, first),
        (1, "A", None, first),
        (1, "", None, first),
    ]
    rows += [("2026-03-02T23:30:00-0100", "a", None, first), (3, "b", None, second)]
    rows += [("2026-03-02", "a", None), (9, "a", None)]
    assert result(adsb.release_coverage, airframe_releases=released(*rows)) == [
        (march_date(1), 1, 1, 4, 2, "ok"),
        (march_date(2), 1, 0, 0, 0, "gap"),
        (march_date(3), 2, 2, 2, 2, "overlap"),
    ]


def test_release_disagreements(result):
    rows = [
        (1, "a", "Q1"),
        (1, "a", "q1", {"file_path": "b.csv", "t": "T"}),
        (1, "b", None),
        (1, "b", ""),
        (2, "a", "Q2"),
    ]
    assert result(adsb.release_disagreements, airframe_releases=released(*rows)) == [
        ("a", march_date(1), 2, "a.csv", "b.csv", "r,t")
    ]


def test_aircraft_manifest(result):
    paths = [
        "B/trace_full_a.json",
        "a/trace_full_a.json",
        "trace_full_A.json",
        "trace_recent_b.json",
        "trace_full_.json",
    ]
    assert result(
        adsb.aircraft_manifest,
        trace_docs=[
            {"file_path": path, "export_date": march_date(1)} for path in paths
        ],
    ) == [
        (march_date(1), "A", 1, "trace_full_A.json", 2),
        (march_date(1), "a", 2, "a/trace_full_a.json", 2),
    ]


def test_identity_periods(result):
    rows = [
        (1, "a", "q-a"),
        (1, "a", "QA"),
        (4, "a", "QA"),
        (5, "a", "QC"),
        (5, "a", "QB"),
        (6, "a", "-"),
    ]
    rows += [("2026-03-05T13:00:00", "a", "QA"), (7, "a", "QA")]
    assert result(adsb.identity_periods, airframe_releases=released(*rows)) == [
        ("a", march_date(1), march_date(4), "QA", 2, None),
        ("a", march_date(5), march_date(5), "QB", 1, "QA"),
        ("a", march_date(7), march_date(7), "QA", 1, "QB"),
    ]


def test_best_known_identity(result):
    rows = [
        (1, "a", "Q9", {"build_year": "1999", "db_flags": "1"}),
        (2, "a", "Q1"),
        (2, "a", "Q2 "),
        ("never", "a", "Q7"),
    ]
    rows += [(3, "a", "", {"build_year": "0", "db_flags": "0"})]
    columns = ("r", "t", "db_flags", "build_year", "first_day", "last_day", "days_seen")
    assert result(
        adsb.best_known_identity, *columns, airframe_releases=released(*rows)
    ) == [("Q2 ", "", "0", "1999", march_date(1), march_date(3), 3)]


def test_conflicting_codes(result):
    rows = [
        (1, "B", "q-1"),
        (1, "b", "Q1"),
        (1, "c", "Q1"),
        (2, "a", "Q1"),
        (2, "d", "Q2"),
    ]
    assert result(adsb.conflicting_codes, airframe_releases=released(*rows)) == [
        (march_date(1), "Q1", code, 2, "a") for code in "bc"
    ]


def test_daily_utilisation(result):
    track = [(0, 179.0, True), (60, 179.5, True), (60, 179.5, True)]
    track += [(1860, -179.5, False), (3660.5, 0.0, False), (3670, 999.0, False)]
    positions = [
        make_position("a", second, lat=0.0, lon=lon, on_ground=on_ground)
        for second, lon, on_ground in track
    ]
    assert result(adsb.daily_utilisation, positions=positions) == [
        (march_date(1), "a", 4, 1, 1800, pytest.approx(KM_PER_DEGREE))
    ]


def test_shared_codes(result):
    positions = [
        make_position("a", second, lat=0.0, lon=second % 2 * 1.0, r=f"Q{second % 2}")
        for second in (0, 1, 2, 3, 3)
    ]
    # The distance threshold (50 km + 0.5 km/s) allows a one-degree move after 123 seconds, but not after 122.
    positions += [
        make_position("b", second, lat=0.0, lon=lon, r="")
        for second, lon in ((0, 0.0), (123, 1.0), (245, 2.0))
    ]
    assert result(adsb.shared_codes, positions=positions) == [
        (march_date(1), "a", 4, 3, pytest.approx(KM_PER_DEGREE), 2, True),
        (march_date(1), "b", 3, 1, pytest.approx(KM_PER_DEGREE), 0, False),
    ]


def test_heavy_codes(result):
    codes = [*["late"] * 10, *["Late"] * 7, *map(str, range(983))]
    assert result(
        adsb.heavy_codes, positions=[make_position(code, -5) for code in codes]
    ) == [(march_date(1), "late", 10, 1000)]


def test_flatten_snapshots(result):
    nested = {
        "aircraft": {"manufacturer": "Tø & Co.", "model": "a-1_b", "type": "None"},
        "aircraft_type": " nan",
    }
    snapshot = make_snapshot(
        1,
        "Q1",
        serial_number="None",
        certification={"operations": ["b", None, "a"]},
        **nested,
    )
    columns = (
        "airframe_id",
        "serial_number",
        "aircraft_type",
        "aircraft_type_2",
        "certificate_operations",
    )
    assert result(
        registry.flatten_snapshots,
        *columns,
        registry_snapshots=[snapshot, snapshot, make_snapshot(1, "Q2")],
    ) == [
        ("TØCO|A-1_B|NONE", "", "", " nan", "['b', 'a']"),
        ("||", "", "", "", ""),
    ]


SNAPSHOTS = [
    *(
        make_snapshot(day, "Q1", status=status)
        for day, status in ((1, "A"), (1, "A"), (2, "a"), (5, "A"), (6, " A "))
    ),
    *(
        make_snapshot(day, "Q2", manufacturing_year=year)
        for day, year in ((1, "1999"), (5, "1999.0"), (6, "1999.0"))
    ),
    make_snapshot(2, "Q3"),
]


def test_field_changes(result):
    assert result(
        registry.field_changes,
        registry_snapshots=[*SNAPSHOTS, make_snapshot(6, "Q3", status="B")],
    ) == [
        ("Q1", march_date(2), "status", march_date(1), "A", "a"),
        ("Q1", march_date(5), "status", march_date(2), "a", "A"),
        ("Q3", march_date(6), "status", march_date(2), "", "B"),
    ]


def test_validity_periods(result):
    columns = (
        "registration_number",
        "valid_from",
        "valid_to",
        "version",
        "snapshots",
        "status",
    )
    assert result(
        registry.validity_periods, *columns, registry_snapshots=SNAPSHOTS
    ) == [
        ("Q1", march_date(1), march_date(2), 1, 1, "A"),
        ("Q1", march_date(2), march_date(5), 2, 1, "a"),
        ("Q1", march_date(5), None, 3, 2, "A"),
        ("Q2", march_date(1), march_date(2), 1, 1, ""),
        ("Q2", march_date(5), None, 2, 2, ""),
        ("Q3", march_date(2), march_date(5), 1, 1, ""),
    ]


def test_daily_turnover(result):
    assert result(registry.daily_turnover, registry_snapshots=SNAPSHOTS) == [
        (march_date(1), None, 2, 2, 0, 0, 0, 0),
        (march_date(2), march_date(1), 2, 1, 1, 1, 0, 0),
        (march_date(5), march_date(2), 2, 1, 1, 1, 0, 0),
        (march_date(6), march_date(5), 2, 0, 0, 0, 1, 1),
    ]


def test_ownership_transfers(result):
    rows = [
        (9, 1, "Ab Co"),
        (2, 2, "A.B. CO"),
        (3, 3, "nan"),
        (5, 4, "Ab Co"),
        (4, 4, "Other"),
        (6, 9, "Last"),
    ]
    history = [
        {"row_pos": row_pos + offset, "airframe_id": airframe_id}
        | make_snapshot(day, "Q1", registrant_name=name)
        for row_pos, day, name in rows
        for offset, airframe_id in ((0, "M|X|1"), (100, "M||1"))
    ]
    columns = ("row_pos", "transfer_date", "old_owner", "new_owner", "days_held")
    assert result(
        registry.ownership_transfers, *columns, registry_published=history
    ) == [
        (4, march_date(4), "A.B. CO", "Other", 3),
        (5, march_date(4), "Other", "Ab Co", 0),
        (6, march_date(9), "Ab Co", "Last", 5),
    ]


def test_catalog_validation(result):
    header = {
        "schema_version": "1.0.0",
        "generated_at": "",
        "carrier": {"iata_code": "A1", "name": ""},
    }
    entries = [
        {"registration": "Q1", "status": "Active"},
        None,
        {"registration": "Q1", "history": [{"property": ""}]},
        {},
    ]
    catalogs = [
        header
        | {
            "airline": "OK",
            "aircraft": [{"registration": "q1"}, {"registration": "Q1"}],
        },
        header
        | {
            "airline": "AA",
            "schema_version": "1.0.0\n",
            "aircraft_count": 3,
            "aircraft": entries,
        },
    ]
    assert result(fleet.catalog_validation, fleet_catalogs=catalogs) == [
        ("AA", "aircraft.0.status", "enum"),
        ("AA", "aircraft.1.registration", "required"),
        ("AA", "aircraft.2.history.0.timestamp", "required"),
        ("AA", "aircraft.2.registration", "repeated"),
        ("AA", "aircraft.3.registration", "required"),
        ("AA", "aircraft_count", "count"),
        ("AA", "schema_version", "pattern"),
    ]


def test_wifi_rollout(result):
    upgrade = make_history_item("2026-01-31T23:00:00-05:00", None, "high-speed")
    ignored = [
        make_history_item("2026-02-30", None, "high-speed"),
        make_history_item("2026-02-01", "none", "low-speed"),
    ]
    history = [
        upgrade,
        upgrade | {"source": "manual"},
        *ignored,
        make_history_item("2026-03-02", "high-speed", None),
    ]
    entries = [
        {"registration": "Q1", "history": history},
        {"registration": "Q2", "history": [upgrade]},
        {"history": history},
    ]
    assert result(
        fleet.wifi_rollout, fleet_catalogs=[{"airline": "AA", "aircraft": entries}]
    ) == [
        ("AA", date(2026, 1, 1), 2, 0, 2),
        ("AA", march_date(1), 0, 1, 1),
    ]


def test_state_as_of(result):
    wifi_changes = [
        ("2026-02-01", "d"),
        ("2026-01-01", "a"),
        ("2026-01-02", None),
        ("2026-01-02", "c"),
    ]
    history = [
        *(make_history_item(day, old, "x") for day, old in wifi_changes),
        make_history_item("2026-02-01", "a", "b", "status"),
    ]
    entries = [
        {"tracking": {"first_seen": date(2026, 1, 2)}},
        {
            "registration": "Q1",
            "connectivity": {"wifi": "x", "wifi_provider": "P"},
            "history": history,
        },
    ]
    assert result(
        fleet.state_as_of, fleet_catalogs=[{"airline": "AA", "aircraft": entries}]
    ) == [("AA", 1, "Q1", None, "P", None, None, 3)]


def test_combined_wifi_percentages_use_summed_counts(result):
    tiers = {
        "AA": ["high-speed"] * 41 + ["low-speed"] * 179,
        "BB": ["low-speed"] * 94 + ["none"] * 21 + ["", None],
    }
    catalogs = [
        {
            "airline": code,
            "aircraft": [{"connectivity": {"wifi": tier}} for tier in tiers[code]],
        }
        for code in tiers
    ]
    columns = (
        "airline",
        "total",
        "no_wifi",
        "any_wifi",
        "any_wifi_pct",
        "high_speed",
        "high_speed_pct",
    )
    assert result(fleet.report_wifi, *columns, fleet_catalogs=catalogs) == [
        ("AA", 220, 0, 220, 100, 41, 19),
        ("BB", 117, 23, 94, 80, 0, 0),
        ("Combined", 337, 23, 314, 93, 41, 12),
    ]


def test_registry_as_of(result):
    versions = [(1, 2, "QA"), (7, 4, "Q-B"), (6, 4, "QC"), (2, 6, "QD")]
    history = [
        make_snapshot(day, reg, row_pos=row_pos, transponder_code_hex="AB")
        for row_pos, day, reg in versions
    ]
    rows = released(
        (1, "ab", "QA"), (2, "ab", ""), (5, "Ab", "q b"), (5, "ab", "QD"), (5, "", "QB")
    )
    actual = result(
        fusion.registry_as_of,
        "line_no",
        "row_pos",
        "agreement",
        airframe_releases=rows,
        registry_published=history,
    )
    assert actual == [
        (0, None, "unregistered"),
        (1, 1, "unreported"),
        (2, 7, "same"),
        (3, 7, "different"),
    ]


def test_fleet_transponders(result):
    rows = [
        (1, "a", "Q1"),
        (1, "a", "Q1"),
        (2, "B", "q-1"),
        (1, "d", "Q2"),
        (1, "c", "Q2"),
        (1, "z", "-"),
    ]
    rows += [(1, "f", "Q3"), (2, "f", "Q3"), (9, "e", "Q3")]
    entries = [
        {"registration": reg, "icao24": code}
        for reg, code in (("Q1", "B"), ("Q2", ""), ("Q3", "e"), ("", None))
    ]
    tables = {
        "fleet_catalogs": [{"airline": "AA", "aircraft": entries}],
        "airframe_releases": released(*rows),
    }
    assert result(
        fusion.fleet_transponders,
        "entry_index",
        "heard_code",
        "days_heard",
        "finding",
        **tables,
    ) == [
        (0, "b", 1, "confirmed"),
        (1, "c", 1, "filled"),
        (2, "f", 2, "conflict"),
        (3, None, 0, "unheard"),
    ]


def test_registry_activity(result):
    codes = {"Q1": "AB", "Q2": "ab", "Q3": "CD", "Q4": None}
    records = [
        make_snapshot(2, reg, transponder_code_hex=code, aircraft={"model": "X"})
        for reg, code in codes.items()
    ]
    positions = [
        make_position("ab", 1),
        make_position("Ab", 2),
        make_position("ab", -1),
        make_position("cd", 1, on_ground=True),
    ]
    tables = {
        "registry_snapshots": [*records, records[0], make_snapshot(1, "Q9")],
        "positions": positions,
    }
    assert result(fusion.registry_activity, **tables) == [("", "X", 4, 2, 2, 4, 0.5)]
