"""Compare the single-pass catalog update with a Python reference that applies sightings sequentially to flat rows."""

from collections import Counter, defaultdict
from dataclasses import dataclass
from dataclasses import field as default
from datetime import timedelta

import duckdb
import pytest

from aeroledger.fleet import queries as fleet
from aeroledger.streaming import queries as streaming
from tests.support.data import assert_same_rows, to_rows
from tests.support.plain import get_nested_field

ENTRY_FIELD_PATHS = {
    "registration": "registration",
    "icao24": "icao24",
    "status": "status",
    "type_code": "aircraft_type.iata_code",
    "full_name": "aircraft_type.full_name",
    "manufacturer": "aircraft_type.manufacturer",
    "sub_fleet_code": "operator.sub_fleet_code",
    "cabin_crew_employer": "operator.cabin_crew_employer",
    "physical_configuration": "cabin.physical_configuration",
    "total_seats": "cabin.total_seats",
    "wifi": "connectivity.wifi",
    "wifi_provider": "connectivity.wifi_provider",
    "satellite": "connectivity.satellite",
    "first_seen": "tracking.first_seen",
    "last_seen": "tracking.last_seen",
    "total_flights": "tracking.total_flights",
    "history_entries": "history",
    "live_tv": "connectivity.live_tv",
    "saleable_configuration": "cabin.saleable_configuration",
}
TRACKED_PROPERTIES = (
    "wifi",
    "wifi_provider",
    "physical_configuration",
    "sub_fleet_code",
)
HISTORY_ITEM_FIELDS = ("timestamp", "property", "old_value", "new_value", "source")


@dataclass
class AirlineReplayState:
    """An airline's flattened catalog entries, plus the outcomes and changes from replaying its sightings."""

    entries: list[dict] = default(default_factory=list)
    outcomes: Counter = default(default_factory=Counter)
    changes: list[tuple] = default(default_factory=list)

    def add(self, entry: dict | None) -> dict:
        history = [
            tuple(get_nested_field(item, name) for name in HISTORY_ITEM_FIELDS)
            for item in get_nested_field(entry, "history") or []
        ]
        self.entries.append(
            {
                name: get_nested_field(entry, path)
                for name, path in ENTRY_FIELD_PATHS.items()
            }
            | {"old": history, "new": []}
        )
        return self.entries[-1]

    def apply(self, sighting: dict) -> str:
        day = sighting["flight_date"]
        attributes = {
            name: sighting[name] for name in ENTRY_FIELD_PATHS if name in sighting
        }
        matches = [
            entry
            for entry in self.entries
            if entry["registration"] == sighting["registration"]
        ]
        if not matches:
            self.add(None).update(
                attributes,
                status="active",
                first_seen=day,
                last_seen=day,
                total_flights=1,
            )
            return "new_aircraft"
        entry = matches[-1]
        if entry["last_seen"] and entry["last_seen"] >= day:
            return "ignored"
        entry.update(last_seen=day, total_flights=(entry["total_flights"] or 0) + 1)
        detected_changes = [
            (str(day), ENTRY_FIELD_PATHS[name], entry[name], sighting[name])
            for name in TRACKED_PROPERTIES
            if entry[name] != sighting[name]
        ]
        if detected_changes:
            entry.update(attributes, live_tv=None)
            self.changes += [
                (entry["registration"], day, *change[1:], "airline_api")
                for change in detected_changes
            ]
            entry["new"] += [
                (*change, "airline_api")
                for change in detected_changes
                if change not in {item[:4] for item in entry["old"]}
            ]
        return "updated" if detected_changes else "seen"


def replay_sightings(
    catalogs: list[dict], sightings: list[dict]
) -> dict[str, AirlineReplayState]:
    states = defaultdict(AirlineReplayState)
    for catalog in catalogs:
        state = states[catalog["airline"]]
        for entry in catalog["aircraft"] or []:
            state.add(entry)
    # Aircraft are independent of each other, and this sort order appends new entries in registration order.
    for sighting in sorted(
        sightings,
        key=lambda sighting: (sighting["registration"], sighting["flight_date"]),
    ):
        state = states[sighting["airline"]]
        state.outcomes[state.apply(sighting)] += 1
    return states


def get_entry_rows(
    states: dict[str, AirlineReplayState], without: tuple[str, ...] = ()
) -> list[dict]:
    rows = [
        {"airline": code, "entry_index": index}
        | entry
        | {"history_entries": len(entry["old"] + entry["new"])}
        for code, state in states.items()
        for index, entry in enumerate(state.entries)
    ]
    return [
        {
            name: value
            for name, value in row.items()
            if name not in ("old", "new", *without)
        }
        for row in rows
    ]


@pytest.fixture(scope="session")
def sightings(data) -> list[dict]:
    return to_rows(data.sql("fleet/sighting_records"))


@pytest.fixture(scope="session")
def updated(data, sightings) -> dict[str, AirlineReplayState]:
    return replay_sightings(data.rows("fleet_catalogs"), sightings)


def test_update_matches_sequential_replay(spark, data, updated):
    assert_same_rows(fleet.catalog_update(spark, data.dir), get_entry_rows(updated))


def test_bootstrap_replays_seven_days_into_empty_catalogs(spark, data, sightings):
    last_day = max(
        (page["flight_date"] for page in data.rows("flight_pages")), default=None
    )
    recent_sightings = [
        sighting
        for sighting in sightings
        if sighting["flight_date"] > last_day - timedelta(7)
    ]
    expected = get_entry_rows(
        replay_sightings([], recent_sightings),
        without=("entry_index", "icao24", "live_tv", "saleable_configuration"),
    )
    assert_same_rows(fleet.bootstrap(spark, data.dir), expected)


def test_changes_are_exported_even_if_already_logged(spark, data, updated):
    columns = ("airline", "registration", "change_date", *HISTORY_ITEM_FIELDS[1:])
    expected = [
        dict(zip(columns, (code, *change)))
        for code, state in updated.items()
        for change in state.changes
    ]
    assert_same_rows(fleet.change_export(spark, data.dir), expected)


def test_history_keeps_stored_items_and_appends_unlogged_changes(spark, data, updated):
    expected = [
        {
            "airline": code,
            "entry_index": entry_index,
            "item_index": item_index,
            "registration": entry["registration"],
        }
        | dict(
            zip(("logged_at", *HISTORY_ITEM_FIELDS[1:]), item),
            appended=item_index >= len(entry["old"]),
        )
        for code, state in updated.items()
        for entry_index, entry in enumerate(state.entries)
        for item_index, item in enumerate(entry["old"] + entry["new"])
    ]
    assert_same_rows(fleet.history_append(spark, data.dir), expected)


def test_refresh_summarizes_updated_catalogs(spark, data, updated):
    def normalize_type_name(name: str | None) -> str:
        text = name or "Unknown"
        for substring in (
            "AIRBUS ",
            "BOEING ",
            *(f" (WINGLETS) PASSENGER/BBJ{number}" for number in "123"),
        ):
            text = text.replace(substring, "", 1)
        return (
            text.replace("/200 ER", "-200ER", 1)
            .replace("-200/200 ER", "-200ER", 1)
            .strip()
        )

    initial_states = replay_sightings(data.rows("fleet_catalogs"), [])
    expected = []
    for code, final_state in updated.items():
        wifi_before, wifi_after = (
            Counter(entry["wifi"] for entry in state.entries)
            for state in (initial_states[code], final_state)
        )
        expected.append(
            {
                "airline": code,
                "refreshed": final_state.outcomes.total()
                > final_state.outcomes["ignored"],
                "total_before": wifi_before.total(),
                "high_speed_before": wifi_before["high-speed"],
                "total": wifi_after.total(),
                "any_wifi": wifi_after["low-speed"] + wifi_after["high-speed"],
                "high_speed": wifi_after["high-speed"],
                "high_speed_pct": int(
                    wifi_after["high-speed"] / (wifi_after.total() or 1) * 100 + 0.5
                ),
                "types": len(
                    {
                        normalize_type_name(entry["full_name"])
                        for entry in final_state.entries
                    }
                ),
            }
        )
    assert_same_rows(fleet.scheduled_refresh(spark, data.dir), expected)


def test_streamed_catalog_matches_batch_update(spark, data, updated):
    excluded_columns = (
        "entry_index",
        "icao24",
        "manufacturer",
        "satellite",
        "history_entries",
        "live_tv",
        "saleable_configuration",
    )
    latest_by_key = {
        (row["airline"], row["registration"]): row
        for row in get_entry_rows(updated, without=excluded_columns)
    }
    change_counts = Counter(
        (code, change[0]) for code, state in updated.items() for change in state.changes
    )
    expected = [
        row | {"changes_emitted": change_counts[key]}
        for key, row in latest_by_key.items()
        if key[1] is not None
    ]
    assert_same_rows(streaming.fleet_catalog(spark, data.dir), expected)


def test_exported_entries_read_back_in_collation_order(spark, data):
    connection = duckdb.connect()

    def sort_key(row: dict) -> tuple:
        sort_values = [row["type_code"] or "", row["registration"] or ""]
        return connection.execute(
            "SELECT icu_sort_key(?, 'en'), icu_sort_key(?, 'en')", sort_values
        ).fetchall()[0]

    field_paths = {
        name: ENTRY_FIELD_PATHS[name]
        for name in ("registration", "type_code", "total_seats", "last_seen")
    }
    expected = []
    for catalog in data.rows("fleet_catalogs"):
        rows = [
            {
                "airline": catalog["airline"],
                "entry_index": entry_index,
                "export_index": None,
            }
            | {
                name: get_nested_field(entry, path)
                for name, path in (
                    field_paths | {"aircraft_name": "metadata.aircraft_name"}
                ).items()
            }
            | {
                "history_entries": len(get_nested_field(entry, "history") or []),
                "aircraft_count": len(catalog["aircraft"]),
            }
            | {"generated_at": "2026-03-15T06:00:00.000Z"}
            for entry_index, entry in enumerate(catalog["aircraft"] or [])
        ]
        expected += [
            row | {"export_index": export_index}
            for export_index, row in enumerate(sorted(rows, key=sort_key))
        ]
    assert_same_rows(fleet.catalog_export(spark, data.dir), expected)
