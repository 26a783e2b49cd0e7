"""Tests that compare stored-submission queries with plain Python reference implementations."""

import hashlib
import json
import re
from contextlib import suppress
from datetime import UTC, date, datetime

import pytest

from aeroledger.community import queries as community
from tests.support.data import assert_same_rows, to_rows
from tests.support.plain import (
    INVALID_JSON,
    TYPE_NAMES,
    grouped,
    parse_json,
    parse_stored_records,
    get_tags,
    get_string,
)


@pytest.fixture(scope="session")
def stored(data) -> list[tuple[str, int, dict]]:
    return parse_stored_records(data.rows("submission_files"))


@pytest.fixture(scope="session")
def uses(stored) -> dict[str, list[tuple[str, str]]]:
    """Map each tag to the (file path, JSON type) of its occurrences, in file order."""
    occurrences = (
        (tag, path, TYPE_NAMES[type(value)])
        for path, _, record in stored
        for tag, value in get_tags(record).items()
    )
    return {
        tag: [entry[1:] for entry in group]
        for tag, group in grouped(occurrences, lambda entry: entry[0]).items()
    }


def cell(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), sort_keys=True)


def identifier(record: dict) -> str:
    prefixes = {
        "registration_number": "reg",
        "transponder_code_hex": "icao",
        "airframe_id": "id",
    }
    return next(
        (
            f"{prefix}:{cell(record[key])}"
            for key, prefix in prefixes.items()
            if key in record
        ),
        "_unknown",
    )


def respelled(rows: list[dict], column: str) -> list[dict]:
    """Return the rows with the JSON in `column` normalized, keeping 1 and 1.0 distinct."""
    return [
        row
        | {column: row[column] and json.dumps(json.loads(row[column]), sort_keys=True)}
        for row in rows
    ]


def test_release_includes_all_records_ordered_by_creation_timestamp(
    spark, data, stored
):
    timestamps = []
    for _, _, record in stored:
        with suppress(TypeError, ValueError):
            timestamps.append(datetime.fromisoformat(record.get("creation_timestamp")))
    start_date = min(
        (ts.astimezone(UTC).date() for ts in timestamps if ts.tzinfo),
        default=date(2026, 3, 15),
    )

    def creation_sort_key(entry) -> tuple[bool, str]:
        text = cell(entry[2].get("creation_timestamp"))
        return text is None, text or ""

    leading_columns = [
        "creation_timestamp",
        "transponder_code_hex",
        "registration_number",
        "airframe_id",
        "contributor_name",
    ]
    expected = [
        {"file_path": path, "record_index": index, "release_pos": release_pos}
        | {
            key: cell(record.get(key))
            for key in (*leading_columns, "end_date", "start_date")
        }
        | {
            "tags": (
                None
                if record.get("tags") is None
                else json.dumps(record["tags"], sort_keys=True)
            )
        }
        | {"contributor_uuid": cell(record.get("contributor_uuid"))}
        | {
            "tag_count": (
                len(record["tags"]) if isinstance(record.get("tags"), dict) else None
            ),
            "release_start": start_date,
        }
        for release_pos, (path, index, record) in enumerate(
            sorted(stored, key=creation_sort_key), start=1
        )
    ]
    assert_same_rows(
        respelled(to_rows(community.daily_release(spark, data.dir)), "tags"), expected
    )


def test_grouped_export_groups_records_by_first_identifier(spark, data, stored):
    expected = [
        {
            "identifier": group_key,
            "submissions": len(group),
            "files": len({path for path, _, _ in group}),
            "members": [f"{path}#{index}" for path, index, _ in group],
        }
        for group_key, group in grouped(
            stored, lambda entry: identifier(entry[2])
        ).items()
    ]
    assert_same_rows(community.grouped_export(spark, data.dir), expected)


def test_stats_distinguish_missing_and_null_contributors(spark, data, stored):
    expected = {
        "submissions": len(stored),
        "identifiers": len({identifier(record) for _, _, record in stored}),
        "contributors": len(
            {record.get("contributor_uuid", "unknown") for _, _, record in stored}
        ),
    }
    assert_same_rows(community.stats(spark, data.dir), [expected])


def test_tag_rows_preserve_json_literal_types(spark, data, stored):
    expected = [
        {
            "file_path": path,
            "record_index": index,
            "tag_name": tag,
            "json_type": TYPE_NAMES[type(value)],
            "text_value": cell(value) if isinstance(value, (str, int)) else None,
            "entries": len(value) if isinstance(value, (list, dict)) else None,
            "json_value": json.dumps(value, sort_keys=True),
        }
        for path, index, record in stored
        for tag, value in get_tags(record).items()
    ]
    assert_same_rows(
        respelled(to_rows(community.tag_rows(spark, data.dir)), "json_value"), expected
    )


def test_tag_registry_infers_type_from_first_occurrence(spark, data, uses):
    expected = [
        {
            "tag_name": tag,
            "json_type": first_type,
            "first_file": first_file,
            "uses": 1 + len(later_occurrences),
            "deviating": sum(
                json_type != first_type for _, json_type in later_occurrences
            ),
        }
        for tag, ((first_file, first_type), *later_occurrences) in uses.items()
    ]
    assert_same_rows(community.tag_registry(spark, data.dir), expected)


def test_new_tag_rebuilds_definitions_from_observed_types(spark, data, uses):
    declared_types = {
        row["tag_name"]: row["json_type"] for row in data.rows("tag_definitions")
    }
    next_types = (
        {tag: occurrences[0][1] for tag, occurrences in uses.items()}
        if uses.keys() - declared_types.keys()
        else declared_types
    )
    expected = []
    for tag in declared_types.keys() | uses.keys():
        old_type = declared_types.get(tag)
        new_type = next_types.get(tag)
        change = (
            "added"
            if old_type is None
            else (
                "dropped"
                if new_type is None
                else "kept" if old_type == new_type else "retyped"
            )
        )
        expected.append(
            {
                "tag_name": tag,
                "declared_type": old_type,
                "next_type": new_type,
                "change": change,
            }
        )
    assert_same_rows(community.schema_update(spark, data.dir), expected)
    added_tags = [
        {"tag_name": tag, "next_type": next_types[tag]}
        for tag in uses.keys() - declared_types.keys()
    ]
    assert_same_rows(community.new_tags(spark, data.dir), added_tags)


def test_merged_export_includes_all_records_with_source_file(spark, data, stored):
    expected = [
        {"record": json.dumps(record | {"_source_file": path.split("/")[-1]})}
        for path, _, record in stored
    ]
    exported = to_rows(community.merged_export(spark, data.dir))
    assert_same_rows(respelled(exported, "record"), respelled(expected, "record"))


def test_current_tags_use_latest_submitted_value(spark, data, stored):
    tag_rows = [
        {
            "identifier": identifier(record),
            "tag_name": tag,
            "tag_value": value,
            "file_path": path,
        }
        | {"contributor_uuid": get_string(record, "contributor_uuid")}
        for path, _, record in sorted(
            stored, key=lambda entry: get_string(entry[2], "creation_timestamp") or ""
        )
        for tag, value in get_tags(record).items()
        if isinstance(value, str) and identifier(record) != "_unknown"
    ]
    expected = []
    for group in grouped(
        tag_rows, lambda row: (row["identifier"], row["tag_name"])
    ).values():
        distinct_count = len({row["tag_value"] for row in group})
        expected.append(
            group[-1]
            | {
                "claims": len(group),
                "distinct_values": distinct_count,
                "disputed": distinct_count > 1,
            }
        )
    assert_same_rows(community.current_tags(spark, data.dir), expected)


def test_leaderboard_assigns_same_rank_to_tied_contributors(spark, data, stored):
    def get_contributor(entry) -> str:
        contributor_uuid = get_string(entry[2], "contributor_uuid")
        return "unknown" if contributor_uuid is None else contributor_uuid

    groups = grouped(stored, get_contributor)
    expected = [
        {
            "contributor": contributor,
            "display_name": next(
                filter(
                    None,
                    (get_string(r, "contributor_name") for _, _, r in reversed(group)),
                ),
                None,
            ),
            "submissions": len(group),
            "files": len({path for path, _, _ in group}),
            "identifiers": len(
                {identifier(record) for _, _, record in group} - {"_unknown"}
            ),
            "tags": sum(len(get_tags(record)) for _, _, record in group),
            "place": 1
            + sum(len(other_group) > len(group) for other_group in groups.values()),
        }
        for contributor, group in groups.items()
    ]
    assert_same_rows(community.leaderboard(spark, data.dir), expected)


def test_audit_detects_edited_unparsable_and_duplicate_files(spark, data):
    files = {
        row["file_path"]: row["content"]
        for row in data.rows("submission_files")
        if row["file_path"].endswith(".json")
    }
    expected = []
    for path, content in files.items():
        digest = hashlib.sha256(content.encode()).hexdigest()[:8]
        name_match = re.fullmatch(r".*_\d{4}-\d\d-\d\d_([0-9a-f]{8})\.json", path)
        expected.append(
            {
                "file_path": path,
                "content_hash": digest,
                "named_hash": name_match and name_match[1],
                "verdict": (
                    "unnamed"
                    if not name_match
                    else "intact" if name_match[1] == digest else "edited"
                ),
                "parsable": parse_json(content) is not INVALID_JSON,
                "copy_of": min(
                    (
                        other
                        for other in files
                        if other < path and files[other] == content
                    ),
                    default=None,
                ),
            }
        )
    assert_same_rows(community.file_audit(spark, data.dir), expected)
