"""Compare linkage queries with Python reference implementations using full graph traversal or all-pairs comparison."""

import math
import re
from collections import Counter
from itertools import combinations, pairwise, product

from aeroledger.linkage import queries as linkage
from aeroledger.linkage.owners import find_similar_owners
from tests.support.data import assert_same_rows
from tests.support.plain import (
    components,
    get_nested_field,
    grouped,
    normalize_registration,
    parse_stored_records,
    get_string,
)

LINKAGE_KEYS = ("registration_number", "transponder_code_hex", "airframe_id")


def is_complete_airframe_id(airframe_id: str | None) -> bool:
    parts = (airframe_id or "").split("|")
    return len(parts) == 3 and all(parts)


def identifiers(
    registration: str | None, icao: str | None, airframe_id: str | None = None
) -> tuple[str, ...]:
    values = {
        "reg": normalize_registration(registration),
        "icao": (icao or "").upper(),
        "id": is_complete_airframe_id(airframe_id) and airframe_id,
    }
    return tuple(f"{kind}:{value}" for kind, value in values.items() if value)


def test_clusters_include_identifiers_linked_by_any_source(spark, data):
    records = [
        *data.rows("registry_published"),
        *(
            record
            for _, _, record in parse_stored_records(data.rows("submission_files"))
        ),
    ]
    links = [
        identifiers(*(get_string(record, key) for key in LINKAGE_KEYS))
        for record in records
    ]
    observation_counts = Counter(
        identifiers(row["r"], row["icao"]) for row in data.rows("airframe_releases")
    )
    links += [
        pair
        for pair, count in observation_counts.items()
        if len(pair) == 2 and count >= 3
    ]
    expected = [
        {
            "identifier": identifier,
            "cluster_id": min(cluster),
            "cluster_size": len(cluster),
            "airframes": sum(member.startswith("id:") for member in cluster),
        }
        for identifier, cluster in components(links).items()
    ]
    assert_same_rows(linkage.identifier_clusters(spark, data.dir), expected)


def test_chains_follow_registrations_released_by_previous_holders(spark, data):
    rows = sorted(data.rows("registry_published"), key=lambda row: row["row_pos"])
    assignments = dict.fromkeys(
        (r["airframe_id"], r["registration_number"])
        for r in rows
        if is_complete_airframe_id(r["airframe_id"])
    )
    airframe_by_registration = {}
    registration_by_airframe = {}
    lineage = {}
    expected = []
    for airframe, registration in assignments:
        previous_holder = airframe_by_registration.get(registration)
        if (
            previous_holder
            and registration_by_airframe[previous_holder] != registration
        ):
            parent = previous_holder, registration_by_airframe[previous_holder]
            *root, depth = lineage.get(parent, (*parent, 0))
            lineage[airframe, registration] = *root, depth + 1
            columns = (
                "airframe_id",
                "registration_number",
                "previous_holder",
                "root_airframe_id",
                "root_registration",
            )
            expected.append(
                dict(
                    zip(columns, (airframe, registration, previous_holder, *root)),
                    depth=depth + 1,
                )
            )
        airframe_by_registration[registration], registration_by_airframe[airframe] = (
            airframe,
            registration,
        )
    assert_same_rows(linkage.registration_chains(spark, data.dir), expected)


def test_groups_owners_by_shared_name_or_full_address(spark, data):
    def normalize_field(record: dict, field: str) -> str | None:
        text = "".join(
            filter(
                str.isalnum,
                (get_nested_field(record, f"registrant.{field}") or "").upper(),
            )
        )
        return None if text in ("", "NAN", "NONE") else text

    snapshots = data.rows("registry_snapshots")
    latest_date = max((row["download_date"] for row in snapshots), default=None)
    links = []
    for record in (row for row in snapshots if row["download_date"] == latest_date):
        name = ("name", normalize_field(record, "name"))
        address = (
            "at",
            *(normalize_field(record, field) for field in ("street", "city", "state")),
        )
        links.append(
            [("record", record["registration_number"]), *filter(all, (name, address))]
        )
    expected = []
    for (kind, registration, *_), group in components(links).items():
        if kind == "record":
            members = [node[1] for node in group if node[0] == "record"]
            counts = {
                "group_aircraft": len(members),
                "group_names": sum(node[0] == "name" for node in group),
            }
            expected.append(
                {"registration_number": registration, "group_id": min(members)} | counts
            )
    assert_same_rows(linkage.owner_groups(spark, data.dir), expected)


def test_finds_similar_owner_names(spark, data):
    raw_names = (
        get_nested_field(row, "registrant.name") or ""
        for row in data.rows("registry_snapshots")
    )
    names = sorted(
        {" ".join(re.findall(r"[^\W_]+", name.upper())) for name in raw_names}
    )
    trigrams = {
        name: set(zip(name, name[1:], name[2:])) for name in names if len(name) >= 5
    }
    expected = [
        {"name_a": a, "name_b": b, "similarity": similarity}
        for a, b in combinations(trigrams, 2)
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.75
    ]
    assert_same_rows(
        find_similar_owners(
            spark.read.parquet(data.path("registry_snapshots")), exact=True
        ),
        expected,
    )
    approx_pairs = sorted(map(tuple, linkage.similar_owners(spark, data.dir).collect()))
    assert approx_pairs == [
        pair for row in expected if (pair := tuple(row.values())) in approx_pairs
    ]
    assert len(approx_pairs) >= 0.97 * len(expected)


def get_ground_fixes(data) -> tuple[set[tuple], dict[tuple, set]]:
    """Return distinct (icao, time, cell) ground fixes and a mapping from each grid cell to its airfield's cells."""
    fixes = {
        (
            row["icao"],
            row["event_time"],
            (math.floor(row["lat"] * 100), math.floor(row["lon"] * 100)),
        )
        for row in data.rows("positions")
        if row["on_ground"] and None not in (row["lat"], row["lon"])
        if abs(row["lat"]) <= 90 and -180 <= row["lon"] < 180
    }
    cells = {cell for _, _, cell in fixes}
    offsets = list(product((-1, 0, 1), repeat=2))
    return fixes, components(
        cells
        & {
            (lat + dlat, (lon + dlon + 18_000) % 36_000 - 18_000)
            for dlat, dlon in offsets
        }
        for lat, lon in cells
    )


def test_routes_connect_consecutive_ground_fixes_at_different_airfields(spark, data):
    fixes, airfield_by_cell = get_ground_fixes(data)
    flights = [
        (
            (*min(airfield_by_cell[origin]), *min(airfield_by_cell[destination])),
            icao,
            seconds,
        )
        for (icao, departure_time, origin), (
            next_icao,
            arrival_time,
            destination,
        ) in pairwise(sorted(fixes))
        if icao == next_icao and destination not in airfield_by_cell[origin]
        if (seconds := (arrival_time - departure_time).total_seconds()) > 0
    ]
    route_columns = (
        "origin_lat_cell",
        "origin_lon_cell",
        "destination_lat_cell",
        "destination_lon_cell",
    )
    expected = [
        dict(
            zip(route_columns, route),
            flights=len(route_flights),
            aircraft=len({icao for _, icao, _ in route_flights}),
        )
        | {"shortest_seconds": min(seconds for _, _, seconds in route_flights)}
        | {"long_flights": sum(seconds > 20 * 3600 for _, _, seconds in route_flights)}
        for route, route_flights in grouped(flights, lambda flight: flight[0]).items()
    ]
    assert_same_rows(linkage.airfield_routes(spark, data.dir), expected)


def test_home_base_is_airfield_with_most_distinct_days(spark, data):
    fixes, airfield_by_cell = get_ground_fixes(data)
    visits = {(icao, time.date(), cell) for icao, time, cell in fixes}
    expected = []
    for icao, aircraft_visits in grouped(visits, lambda visit: visit[0]).items():
        day_counts = Counter(
            airfield
            for airfield, _ in {
                (min(airfield_by_cell[cell]), day) for _, day, cell in aircraft_visits
            }
        )
        base = max(sorted(day_counts), key=day_counts.get)
        location = {
            "base_lat_cell": base[0],
            "base_lon_cell": base[1],
            "base_cells": len(airfield_by_cell[base]),
        }
        expected.append(
            {"icao": icao}
            | location
            | {"days_at_base": day_counts[base], "airfields": len(day_counts)}
        )
    assert_same_rows(linkage.home_bases(spark, data.dir), expected)
