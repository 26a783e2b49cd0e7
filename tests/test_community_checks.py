"""Tests for form validation errors and registry checks. All forms are synthetic, and many are deliberately invalid."""

import json
import re
from datetime import date
from operator import itemgetter

from aeroledger.community import queries as community
from aeroledger.fusion import queries as fusion
from aeroledger.schemas import IDENTIFIER_KEYS
from tests.support.awkward import MIDNIGHT
from tests.support.data import assert_same_rows, to_rows, write_tables
from tests.support.plain import INVALID_JSON, as_list, parse_json


def make_issue_forms(payloads: list[str]) -> list[dict]:
    return [
        {
            "issue_number": number,
            "issue_body": f"### Submission JSON\n\n```\n{payload}\n```",
            "opened_at": MIDNIGHT,
        }
        for number, payload in enumerate(payloads)
    ]


def test_json_errors_report_character_offset_and_context_of_first_error(
    spark, tmp_path
):
    long_payload = '["' + "🛩" * 80 + '",\n  nope, "' + "y" * 80 + '"]'
    payloads = [
        '{"a": NaN}',
        '{"NaN": 1} x',
        "[1, // one\n2]",
        '{"a": 1',
        long_payload,
        '{"a": 1e999, "a": %s}' % ("9" * 5000),
    ]
    tables = write_tables(tmp_path, submission_forms=make_issue_forms(payloads))
    errors = sorted(community.json_errors(spark, tables.dir).collect())
    assert [row[:5] for row in errors] == [
        (0, 6, 1, 7, payloads[0]),
        (1, 11, 1, 12, payloads[1]),
        (2, 4, 1, 5, payloads[2]),
        (3, 7, 1, 8, payloads[3]),
        (4, 87, 2, 3, long_payload[37:137]),
    ]
    (problem,) = (
        community.form_problems(spark, tables.dir).filter("issue_number = 0").collect()
    )
    assert problem.detail == 'Expecting value (line 1, column 7), near: {"a": NaN}'


def test_json_errors_match_invalid_payloads(spark, data):
    payloads = {
        row["issue_number"]: row["payload"]
        for row in to_rows(community.extract_forms(spark, data.dir))
    }
    errors = to_rows(community.json_errors(spark, data.dir))
    invalid_issues = [
        number
        for number, payload in payloads.items()
        if payload and parse_json(payload) is INVALID_JSON
    ]
    assert sorted(row["issue_number"] for row in errors) == sorted(invalid_issues)
    assert all(
        row["context"] in payloads[row["issue_number"]]
        and "Nested" not in row["message"]
        for row in errors
    )


def test_registry_check_prefers_older_match_over_newer_conflict(spark, tmp_path):
    rows = [
        ("Q-1", "ABC001", "M|X|1"),
        ("Q1", "ABC002", "M|X|2"),
        ("Q2", None, "M||3"),
        ("q2", "ABC003", None),
    ]
    history = [
        {
            "row_pos": row_pos,
            "download_date": date(2026, 1, min(row_pos, 2) + 1),
            **dict(zip(IDENTIFIER_KEYS, row)),
        }
        for row_pos, row in enumerate(rows)
    ]
    records = [
        {"registration_number": "q 1", "transponder_code_hex": "ABC001"},
        {"registration_number": "Q1", "transponder_code_hex": "ABC009"},
        {
            "registration_number": "Q2",
            "transponder_code_hex": "ABC009",
            "airframe_id": "M|X|9",
        },
        {"registration_number": "Q2"},
        {"airframe_id": "M||3"},
    ]
    tables = write_tables(
        tmp_path,
        registry_published=history,
        submission_forms=make_issue_forms([json.dumps(records), "{}"]),
    )
    assert sorted(map(tuple, fusion.registry_check(spark, tables.dir).collect())) == [
        (0, 0, "confirmed", 0, "Q-1"),
        (0, 1, "conflict", 1, "Q1"),
        (0, 2, "confirmed", 2, "Q2"),
        (0, 3, "confirmed", 3, "q2"),
        (0, 4, "unknown", None, None),
    ]


def test_registry_check_compares_passed_form_records_with_all_registry_rows(
    spark, data
):
    def normalize_identifiers(row: dict) -> dict:
        normalized = {
            key: re.sub(r"[-\s]", "", (row.get(key) or "").upper())
            for key in IDENTIFIER_KEYS
        }
        if not re.fullmatch(r"[^|]+\|[^|]+\|[^|]+", normalized["airframe_id"]):
            del normalized["airframe_id"]
        return {key: value for key, value in normalized.items() if value}

    get_match_fields = itemgetter("download_date", "row_pos", "registration_number")
    history = [
        (normalize_identifiers(row), row) for row in data.rows("registry_published")
    ]
    payloads = {
        row["issue_number"]: row["payload"]
        for row in to_rows(community.extract_forms(spark, data.dir))
    }
    expected = []
    for form in (
        community.triage_forms(spark, data.dir).filter("verdict = 'passed'").collect()
    ):
        for index, record_ids in enumerate(
            map(normalize_identifiers, as_list(parse_json(payloads[form.issue_number])))
        ):
            comparisons = (
                (
                    [
                        record_ids[key] == registry_ids[key]
                        for key in record_ids.keys() & registry_ids
                    ],
                    row,
                )
                for registry_ids, row in history
            )
            candidates = (
                (all(key_matches), *get_match_fields(row))
                for key_matches, row in comparisons
                if any(key_matches)
            )
            is_full_match, _, row_pos, registration = max(
                candidates, default=(None,) * 4
            )
            finding = {True: "confirmed", False: "conflict", None: "unknown"}[
                is_full_match
            ]
            expected.append(
                {
                    "issue_number": form.issue_number,
                    "record_index": index,
                    "finding": finding,
                }
                | {"row_pos": row_pos, "registry_registration": registration}
            )
    assert_same_rows(fusion.registry_check(spark, data.dir), expected)
