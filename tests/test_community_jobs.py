"""Tests for community job outputs. All forms and submissions are synthetic."""

import hashlib
import json
from datetime import date
from pathlib import Path

from aeroledger.community import approval, store
from aeroledger.community import queries as community
from aeroledger.plans import community_intake, community_store
from aeroledger.sources.submissions import scan_submissions
from tests.support import files
from tests.support.awkward import MIDNIGHT
from tests.support.data import to_rows, write_tables
from tests.support.plain import parse_stored_records

RUN_DATE = date(2026, 3, 15)
DETERMINISTIC_COLUMNS = [
    "creation_timestamp",
    "transponder_code_hex",
    "registration_number",
    "airframe_id",
    "contributor_name",
]


def make_issue_form(number: int, body: str) -> dict:
    timestamps = {"opened_at": MIDNIGHT, "approved_at": MIDNIGHT}
    return {
        "issue_number": number,
        "issue_body": body,
        "author_username": "--Jo..Doe--",
        "author_id": 12345,
    } | timestamps


def read_json_lines(directory: Path) -> list:
    return [
        json.loads(line)
        for part in sorted(directory.glob("part-*"))
        for line in part.read_bytes().splitlines()
    ]


def test_triage_accepts_bare_json_and_reports_all_problems(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        submission_forms=[
            make_issue_form(1, '[{"airframe_id": "x", "tags": {"seats": 1.0}}, {}]'),
            make_issue_form(2, " "),
        ],
        submission_files=[{"file_path": "a.json", "content": '{"tags": {"seats": 1}}'}],
    )
    inputs = map(
        tables.path, ("submission_forms", "submission_files", "tag_definitions")
    )
    verdicts_df = community_intake.triage_forms(
        spark, *inputs, str(tmp_path), bare_json=True
    )
    assert sorted(map(tuple, verdicts_df.collect())) == [
        (1, "schema_error", 2, 1),
        (2, "no_payload", None, 1),
    ]
    missing_keys_detail = (
        "lacks registration_number; lacks transponder_code_hex; lacks airframe_id"
    )
    assert {
        tuple(row) for row in spark.read.parquet(str(tmp_path / "problems")).collect()
    } == {
        (
            1,
            0,
            "tags.seats",
            "tag_type",
            "tag_conflict",
            "in use as integer, given as number",
        ),
        (
            1,
            1,
            "(root)",
            "no_identifier",
            "schema_error",
            f"the record fits no allowed form: {missing_keys_detail}",
        ),
        (2, None, "(root)", "no_payload", "no_payload", None),
    }


def test_approved_batches_are_written_once_and_named_by_content_hash(spark, tmp_path):
    valid_body = '### Submission JSON\n\n{"tags": {"span": 31.0}, "registration_number": "Qé", "contributor_uuid": "forged"}'
    tables = write_tables(
        tmp_path,
        submission_forms=[
            make_issue_form(1, valid_body),
            make_issue_form(2, valid_body),
            make_issue_form(3, "{}"),
        ],
    )
    for _ in range(2):
        community_intake.approve_forms(
            spark,
            tables.path("submission_forms"),
            tables.path("tag_definitions"),
            str(tmp_path),
        )

    ((name, content),) = files.read_visible_files(tmp_path / "community").items()
    assert (
        name
        == f"2026-03-01/jo_doe_2026-03-01_{hashlib.sha256(content).hexdigest()[:8]}.json"
    )
    assert content.decode().splitlines() == [
        "[",
        "  {",
        '    "contributor_uuid": "3f5ad0e6-07f7-5bce-a00b-b868d1a0bb30",',
        '    "creation_timestamp": "2026-03-01T00:00:00+00:00",',
        '    "registration_number": "Q\\u00e9",',
        '    "tags": {',
        '      "span": 31.0',
        "    }",
        "  }",
        "]",
    ]
    assert [
        (row.issue_number, row.rule)
        for row in spark.read.parquet(str(tmp_path / "set_aside")).collect()
    ] == [(3, "no_identifier")]
    assert (
        store.audit_files(scan_submissions(spark, str(tmp_path / "community")))
        .first()
        .verdict
        == "intact"
    )


def test_batch_files_keep_both_batches_on_short_hash_collision(spark):
    batches_df = spark.createDataFrame(
        [("u", "0f", text) for text in "aba"],
        "file_stem string, content_hash string, text string",
    )
    assert sorted(approval.build_batch_files(batches_df).collect()) == [
        ("u_0f-2.json", "b"),
        ("u_0f.json", "a"),
    ]


def test_release_has_one_column_per_key_and_ordered_rows(spark, awkward, tmp_path):
    release = community_store.publish_release(
        spark, awkward.path("submission_files"), str(tmp_path), RUN_DATE
    )
    header, rows = files.read_csv_parts(release.path)
    assert Path(release.path).name == "community_2025-09-01_2026-03-15.csv"
    assert header == [
        *DETERMINISTIC_COLUMNS,
        "Remarks",
        "end_date",
        "remarks",
        "start_date",
        "tags",
        "contributor_uuid",
    ]
    ordered_rows = (
        release.rows.orderBy("release_pos")
        .select(*DETERMINISTIC_COLUMNS)
        .fillna("")
        .collect()
    )
    assert [tuple(row[:5]) for row in rows] == ordered_rows
    assert 'a, "b"\nc' in {row[header.index("remarks")] for row in rows}
    assert spark.read.parquet(str(tmp_path / "skipped_files")).count() == 11


def test_empty_release_has_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    release = community_store.publish_release(
        spark, str(tmp_path / "in"), str(tmp_path), RUN_DATE
    )
    assert Path(release.path).name == "community_2026-03-15_2026-03-15.csv"
    assert files.read_csv_parts(release.path) == (
        [*DETERMINISTIC_COLUMNS, "tags", "contributor_uuid"],
        [],
    )


def test_release_has_no_column_limit(spark, tmp_path):
    record = {f"key{number:04}": number for number in range(1005)} | {"tags": {"a": 1}}
    files.write_file(tmp_path / "in/wide.json", json.dumps(record))
    release = community_store.publish_release(
        spark, str(tmp_path / "in"), str(tmp_path), RUN_DATE
    )
    header, (row,) = files.read_csv_parts(release.path)
    assert header == [*DETERMINISTIC_COLUMNS, *record, "contributor_uuid"]
    assert list(map(json.loads, row[5:-1])) == list(record.values())


def test_forms_to_release_is_idempotent_and_preserves_numeric_literals(spark, tmp_path):
    numeric_literals = {
        "a": "1e400",
        "b": "1e-400",
        "c": "0.12345678901234567890123",
        "d": "-0",
        "e": "1" * 5000,
    }
    tags = ",".join(f'"{name}":{literal}' for name, literal in numeric_literals.items())
    body = f'### Submission JSON\n\n{{"tags": {{"z": [], {tags}}}, "airframe_id": "x"}}'
    forms = [
        make_issue_form(1, body) | {"author_username": "---"},
        make_issue_form(2, body),
        make_issue_form(3, body),
        make_issue_form(4, "{}"),
    ]
    tables = write_tables(tmp_path, submission_forms=forms)
    existing_files = {
        "community/old.json": '{"airframe_id": "y"}',
        "community/empty.json": "",
    }
    for name, content in existing_files.items():
        files.write_file(tmp_path / "store" / name, content)

    def run_job() -> tuple[list, tuple, dict]:
        inputs = (
            tables.path("submission_forms"),
            str(tmp_path / "store"),
            tables.path("tag_definitions"),
        )
        release = community_intake.forms_to_release(
            spark, *inputs, str(tmp_path / "out"), RUN_DATE
        )
        is_new_flags = [
            row.is_new for row in release.rows.orderBy("release_pos").collect()
        ]
        stored_files = {
            path.name: path.read_text() for path in (tmp_path / "store").rglob("*.json")
        }
        return is_new_flags, files.read_csv_parts(release.path), stored_files

    is_new_flags, (header, rows), stored_files = run_job()
    assert is_new_flags == [True, True, False] and len(stored_files) == 4
    assert [row[header.index("tags")] for row in rows] == [
        *2 * [f'{{{tags},"z":[]}}'],
        "",
    ]
    (text,) = (
        text for name, text in stored_files.items() if name.startswith("_2026-03-01_")
    )
    assert text.splitlines()[6:12] == [
        *(f'      "{name}": {literal},' for name, literal in numeric_literals.items()),
        '      "z": []',
    ]
    assert (
        spark.read.parquet(str(tmp_path / "out/skipped_files")).first().file_path
        == "community/empty.json"
    )
    assert (
        spark.read.parquet(str(tmp_path / "out/next/tag_definitions.parquet")).count()
        == 6
    )
    assert run_job() == ([False] * 3, (header, rows), stored_files)


def test_forms_to_release_combines_approved_and_stored_records(spark, data):
    rows = to_rows(community.forms_to_release(spark, data.dir))
    approved_rows = community.approve_forms(spark, data.dir).collect()
    assert sorted(
        (row["file_path"], row["record_index"]) for row in rows if row["is_new"]
    ) == sorted(
        {
            (f"{row.file_stem}_{row.content_hash}.json", row.record_index)
            for row in approved_rows
        }
    )
    assert sum(not row["is_new"] for row in rows) == len(
        parse_stored_records(data.rows("submission_files"))
    )
    assert sorted(row["release_pos"] for row in rows) == list(range(1, len(rows) + 1))


def test_exports_include_full_records_with_source_file(spark, awkward, tmp_path):
    for grouped in (True, False):
        community_store.export_submissions(
            spark, awkward.path("submission_files"), str(tmp_path), grouped
        )
    stored_records = parse_stored_records(awkward.rows("submission_files"))
    records = [
        record | {"_source_file": Path(path).name} for path, _, record in stored_records
    ]
    assert read_json_lines(tmp_path / "merged") == records

    lines = read_json_lines(tmp_path / "grouped")
    assert [line["identifier"] for line in lines] == sorted(
        line["identifier"] for line in lines
    )
    assert len(lines) == len(records)
    q1_records = [line["record"] for line in lines if line["identifier"] == "reg:Q1"]
    assert q1_records == [
        record for record in records if record.get("registration_number") == "Q1"
    ]


def test_definitions_are_written_only_when_new_tags_exist(spark, awkward, tmp_path):
    submissions_path = awkward.path("submission_files")
    definitions_path = str(tmp_path / "first/tag_definitions.parquet")
    first_update = community_store.update_definitions(
        spark,
        submissions_path,
        awkward.path("tag_definitions"),
        str(tmp_path / "first"),
    )
    tag_names = [row.tag_name for row in spark.read.parquet(definitions_path).collect()]
    assert (
        first_update.needed
        and tag_names == sorted(tag_names)
        and "idle" not in tag_names
    )

    second_update = community_store.update_definitions(
        spark, submissions_path, definitions_path, str(tmp_path / "second")
    )
    assert not second_update.needed and not (tmp_path / "second").exists()
    assert {row.change for row in second_update.changes.collect()} == {"kept"}


def test_definitions_are_unchanged_without_new_tags(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        submission_files=[{"file_path": "a.json", "content": '{"tags": {"model": 5}}'}],
        tag_definitions=[
            {"tag_name": "model", "json_type": "string"},
            {"tag_name": "idle", "json_type": "null"},
        ],
    )
    update = community_store.check_definitions(
        spark, tables.path("submission_files"), tables.path("tag_definitions")
    )
    assert sorted(update.changes.collect()) == [
        ("idle", "null", "null", "kept"),
        ("model", "string", "string", "kept"),
    ]


def test_large_forms_are_validated_without_truncation(spark, tmp_path):
    long_text = 'a "quoted" [bracket} and \\ ' * 40_000
    records = [
        {"airframe_id": "x", "tags": {"story": long_text}},
        *20_000 * [{"airframe_id": "y", "tags": {"n": [1.5]}}],
        {},
    ]
    bodies = [
        f"### Submission JSON\n\n{fence}\n{json.dumps(records, indent=1)}\n{fence}"
        for fence in ("```", "")
    ]
    tables = write_tables(
        tmp_path,
        submission_forms=[
            make_issue_form(number, body) for number, body in enumerate(bodies)
        ],
    )
    problems_df = community_intake.validate_approved_forms(
        spark, tables.path("submission_forms"), tables.path("tag_definitions")
    ).problems
    assert sorted(row[:4] for row in problems_df.collect()) == [
        (number, 20_001, "(root)", "no_identifier") for number in (0, 1)
    ]
