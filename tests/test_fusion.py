"""Compare fusion queries that use stored submissions with brute-force Python reference implementations."""

from collections import Counter
from datetime import date

from aeroledger.community import queries as community
from aeroledger.fusion import queries as fusion
from tests.support.data import assert_same_rows, to_rows
from tests.support.plain import (
    get_nested_field,
    grouped,
    parse_iso_date,
    normalize_registration,
    parse_stored_records,
    get_tags,
    get_string,
)


def get_dated_release_rows(data) -> list[dict]:
    return [row for row in to_rows(data.sql("adsb/timed_release_rows")) if row["day"]]


def test_profile_uses_latest_record_from_each_source(spark, data):
    def get_latest_by_registration(
        rows: list[dict], registration_path: str, *order_by: str
    ) -> dict[str, dict]:
        sorted_rows = sorted(
            rows,
            key=lambda row: [
                (get_nested_field(row, path) is not None, get_nested_field(row, path))
                for path in order_by
            ],
        )
        return {
            normalize_registration(get_nested_field(row, registration_path)): row
            for row in sorted_rows
        }

    registry = get_latest_by_registration(
        data.rows("registry_published"),
        "registration_number",
        "download_date",
        "row_pos",
    )
    adsb = get_latest_by_registration(
        get_dated_release_rows(data), "r", "event_time", "file_path", "line_no"
    )
    entries = to_rows(data.sql("fleet/catalog_entries"))
    fleet = get_latest_by_registration(
        entries,
        "entry.registration",
        "entry.tracking.last_seen",
        "airline",
        "entry_index",
    )
    stored_records = parse_stored_records(data.rows("submission_files"))
    submission_counts = Counter(
        normalize_registration(get_string(record, "registration_number"))
        for _, _, record in stored_records
    )

    expected = []
    for key in {*registry, *adsb, *fleet, *submission_counts} - {""}:
        registry_row = registry.get(key)
        adsb_row = adsb.get(key)
        fleet_row = fleet.get(key)
        expected.append(
            {
                "registration": key,
                "code": (
                    get_nested_field(registry_row, "transponder_code_hex")
                    or get_nested_field(adsb_row, "icao")
                    or ""
                ).upper()
                or None,
                "airframe_id": get_nested_field(registry_row, "airframe_id"),
                "registrant_name": get_nested_field(registry_row, "registrant_name"),
                "type_code": get_nested_field(adsb_row, "t"),
                "last_heard": get_nested_field(adsb_row, "day"),
                "airline": get_nested_field(fleet_row, "airline"),
                "wifi": get_nested_field(fleet_row, "entry.connectivity.wifi"),
                "total_seats": get_nested_field(fleet_row, "entry.cabin.total_seats"),
                "submissions": submission_counts[key],
                "sources": sum(
                    key in source
                    for source in (registry, adsb, fleet, submission_counts)
                ),
            }
        )
    assert_same_rows(fusion.aircraft_profile(spark, data.dir), expected)


def test_submissions_apply_within_their_date_range(spark, data):
    def is_effective_on(record: dict, day: date) -> bool:
        start_date, end_date = (
            default if record.get(key) is None else parse_iso_date(record[key])
            for key, default in (("start_date", date.min), ("end_date", date.max))
        )
        return start_date and end_date and start_date <= day <= end_date

    records = [
        record for _, _, record in parse_stored_records(data.rows("submission_files"))
    ]
    records_by_icao = grouped(
        records,
        lambda record: (get_string(record, "transponder_code_hex") or "").lower(),
    )
    expected = []
    for day, icao in {
        (row["day"], row["icao"].lower())
        for row in get_dated_release_rows(data)
        if row["icao"]
    }:
        if effective_records := [
            record
            for record in records_by_icao.get(icao, [])
            if is_effective_on(record, day)
        ]:
            expected.append(
                {
                    "day": day,
                    "icao": icao,
                    "submissions": len(effective_records),
                    "dated_submissions": sum(
                        bool(r.get("start_date") or r.get("end_date"))
                        for r in effective_records
                    ),
                    "tag_names": sorted(
                        {
                            tag
                            for record in effective_records
                            for tag in get_tags(record)
                        }
                    ),
                }
            )
    assert_same_rows(fusion.tags_on_days(spark, data.dir), expected)


def test_manifest_describes_all_three_releases(spark, data):
    run_date = date(2026, 3, 15)
    adsb_rows = to_rows(data.sql("adsb/extended_release"))
    download_dates = [
        row["download_date"]
        for table in ("registry_published", "registry_snapshots")
        for row in data.rows(table)
    ]
    submissions = to_rows(community.daily_release(spark, data.dir))
    releases = {
        "adsb": (
            len(adsb_rows),
            [
                row[bound]
                for row in adsb_rows[:1]
                for bound in ("release_start", "release_end")
                if row[bound]
            ],
        ),
        "registry": (len(data.sql("registry/merged_history")), download_dates),
        "community": (
            len(submissions),
            [run_date, *(row["release_start"] for row in submissions)],
        ),
    }
    expected = []
    for dataset, (row_count, days) in releases.items():
        start = min(days, default=run_date)
        end = max(days, default=run_date)
        name = f"{dataset}_{start}_{end}"
        expected.append(
            dict(
                dataset=dataset,
                release_name=name,
                start_date=start,
                end_date=end,
                row_count=row_count,
            )
        )
    assert_same_rows(fusion.daily_bundle(spark, data.dir), expected)
