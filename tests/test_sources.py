"""Tests that reading raw files returns the same rows as reading their landing tables."""

import gzip
import json
import tarfile
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aeroledger import schemas
from aeroledger.days import resolve_day_range
from aeroledger.registry.volumes import DEFAULT_LAYOUT
from aeroledger.sources import csv_releases, fleet, registry, submissions, traces
from aeroledger.sources.files import list_files, may_contain_days
from aeroledger.sources.tables import scan_parquet_parts
from aeroledger.storage import Location
from tests.support import files
from tests.support.awkward import pack_zip
from tests.support.data import assert_same_rows, to_rows
from tests.support.plain import grouped


def test_trace_files_are_found_recursively_and_decompressed(spark, awkward, tmp_path):
    documents = awkward.rows("trace_docs")
    expected = [
        row
        for row in documents
        if row["file_path"].split("/")[-1].startswith("trace_full_")
    ]
    assert_same_rows(
        traces.scan_traces(
            spark, files.write_trace_files(tmp_path / "a folder", documents)
        ),
        expected,
    )


def test_undated_trace_folder_requires_explicit_day(spark, tmp_path):
    folder = files.write_trace_files(
        tmp_path, [{"file_path": "ab/trace_full_1.json", "body": "{}"}]
    )
    assert traces.scan_traces(
        spark, folder, resolve_day_range(date(2026, 3, 1))
    ).first().export_date == date(2026, 3, 1)
    with pytest.raises(PySparkException, match="no date in the path"):
        traces.scan_traces(spark, folder).collect()


def test_file_listing_prunes_folders_outside_day_range(spark, awkward, tmp_path):
    folder = files.write_trace_files(tmp_path, awkward.rows("trace_docs"))
    assert (
        list_files(
            Location(spark, folder),
            ".*",
            may_contain_days(resolve_day_range(date(2026, 3, 2))),
        ).count()
        == 1
    )
    assert (
        traces.scan_traces(spark, folder, resolve_day_range(date(2026, 3, 9))).collect()
        == []
    )


def test_trace_archive_files_match_landing_table(spark, awkward, tmp_path):
    folder = files.write_content_files(
        tmp_path / "a folder", awkward.rows("trace_archives"), "archive_name"
    )
    file_rows, table_rows = (
        to_rows(traces.unpack_archives(traces.scan_trace_archives(spark, path)))
        for path in (folder, awkward.path("trace_archives"))
    )
    assert_same_rows(file_rows, table_rows)
    assert sum(row["verdict"] == "bad_archive" for row in file_rows) == 5


def test_registry_zip_files_match_landing_table(spark, awkward, tmp_path):
    folder = files.write_content_files(
        tmp_path, awkward.rows("registry_zips"), "file_name"
    )
    files_df, table_df = (
        registry.unpack_zips(
            registry.scan_registry_zips(spark, path), DEFAULT_LAYOUT.members
        )
        for path in (folder, awkward.path("registry_zips"))
    )
    assert_same_rows(files_df, table_df)


def test_release_csv_preserves_string_values_and_line_order(spark, awkward, tmp_path):
    rows = awkward.rows("airframe_releases")
    folder = files.write_release_files(tmp_path / "a+b c", rows)
    expected = [
        row | {"file_path": f"file:{folder}/{path}", "line_no": line_no}
        for path, lines in grouped(rows, lambda row: row["file_path"]).items()
        for line_no, row in enumerate(lines, start=1)
    ]
    assert_same_rows(csv_releases.scan_airframe_csv(spark, folder), expected)
    expected_names = [
        {"file_path": path} for path in {row["file_path"] for row in expected}
    ]
    assert_same_rows(csv_releases.scan_release_names(spark, folder), expected_names)


def test_release_csv_skips_repeated_header(spark, tmp_path):
    part = gzip.compress(
        files.to_csv_text(
            [list(schemas.RELEASE_HEADER.values()), ["", "abc001", *7 * [""]]]
        ).encode()
    )
    files.write_file(tmp_path / "glued.csv.gz", part + part)
    assert [
        row.icao
        for row in csv_releases.scan_airframe_csv(spark, str(tmp_path)).collect()
    ] == ["abc001", "abc001"]


def test_release_csv_rejects_mismatched_header(spark, tmp_path):
    files.write_file(
        tmp_path / "swapped.csv",
        files.to_csv_text(2 * [sorted(schemas.RELEASE_HEADER.values())]),
    )
    with pytest.raises(Exception, match="swapped.csv has the header"):
        csv_releases.scan_airframe_csv(spark, str(tmp_path)).collect()


def test_registry_csv_preserves_leading_zeros_and_row_order(spark, awkward, tmp_path):
    rows = awkward.rows("registry_published")
    history_df = registry.scan_registry_csv(
        spark, files.write_history_csv(tmp_path / "history.csv", rows)
    )
    expected = [
        {name: value or None for name, value in row.items()} | {"row_pos": n}
        for n, row in enumerate(rows, start=1)
    ]
    assert_same_rows(history_df.select(*rows[0]), expected)


def test_latest_pattern_resolves_to_release_with_latest_end_date(spark, tmp_path):
    for name in (
        "adsb_2026-01-01_2026-02-01.csv.gz",
        "adsb_2026-01-01_2026-03-01.csv.gz",
        "adsb_2026-03-01_2026-03-01.csv",
    ):
        files.write_file(tmp_path / name, "")
    assert csv_releases.resolve_release(spark, f"{tmp_path}/adsb_latest").endswith(
        "/adsb_2026-01-01_2026-03-01.csv.gz"
    )
    assert csv_releases.resolve_release(spark, str(tmp_path)) == str(tmp_path)
    with pytest.raises(FileNotFoundError):
        csv_releases.resolve_release(spark, f"{tmp_path}/registry_latest")


def test_submission_scan_is_recursive_and_includes_empty_files(
    spark, awkward, tmp_path
):
    folder = files.write_content_files(
        tmp_path, awkward.rows("submission_files"), "file_path"
    )
    table_df = submissions.scan_submissions(spark, awkward.path("submission_files"))
    assert_same_rows(submissions.scan_submissions(spark, folder), table_df)
    assert not table_df.filter("content = ''").isEmpty()


def test_submission_scan_skips_only_staging_and_superseded_folders(spark, tmp_path):
    expected = [
        ".hidden.json",
        "_2026-03-01_0f.json",
        "_drafts/a b%20+.json",
        "x/y/z/deep.json",
    ]
    for name in (
        *expected,
        "_staging/1/half.json",
        "x/_superseded/old.json",
        "other.txt",
    ):
        files.write_file(tmp_path / name, "{}")
    assert (
        sorted(
            row.file_path
            for row in submissions.scan_submissions(spark, str(tmp_path)).collect()
        )
        == expected
    )
    assert submissions.scan_submissions(
        spark, str(tmp_path / expected[1])
    ).collect() == [(expected[1], "{}")]
    with pytest.raises(FileNotFoundError):
        submissions.scan_submissions(spark, str(tmp_path / "missing"))


def test_single_archive_zip_or_csv_is_split_across_partitions(spark, tmp_path):
    def count_partitions(df) -> int:
        return df.select(F.spark_partition_id()).distinct().count()

    documents = [
        {"file_path": f"trace_full_{number}.json", "body": f"{number}"}
        for number in range(40)
    ]
    with tarfile.open(tmp_path / "2026-03-01.tar.gz", "w:gz") as archive:
        archive.add(files.write_trace_files(tmp_path / "in", documents))
    members_df = traces.unpack_archives(
        traces.scan_trace_archives(spark, str(tmp_path))
    )
    assert count_partitions(members_df) > 2 and sorted(
        int(row.body) for row in members_df.collect()
    ) == list(range(40))

    lines = [f"{number:0200}," for number in range(20_000)]
    files.write_file(
        tmp_path / "2026-03-01.zip", pack_zip({"MASTER.txt": ["key,", *lines]})
    )
    blocks_df = registry.unpack_zips(
        registry.scan_registry_zips(spark, str(tmp_path)),
        [registry.ZipMember("MASTER.txt", {})],
    )
    lines_df = registry.explode_block_lines(blocks_df, "ISO-8859-1")
    assert count_partitions(lines_df) > 2 and sorted(
        lines_df.select("line_no", "line").collect()
    ) == list(enumerate(lines, start=2))

    codes = [str(number) for number in range(3000, 0, -1)]
    files.write_file(
        tmp_path / "one.csv",
        files.to_csv_text(
            [schemas.RELEASE_HEADER.values(), *(["", c, *7 * [""]] for c in codes)]
        ),
    )
    release_df = csv_releases.scan_airframe_csv(spark, str(tmp_path / "one.csv"))
    assert (
        count_partitions(release_df) > 2
        and [row.icao for row in release_df.collect()] == codes
    )


def test_forms_are_read_from_json_lines(spark, awkward, tmp_path):
    forms = awkward.rows("submission_forms")
    files.write_file(
        tmp_path / "forms.jsonl",
        "\n".join(
            json.dumps(form, default=lambda time: time.isoformat()) for form in forms
        ),
    )
    assert_same_rows(submissions.scan_forms(spark, str(tmp_path)), forms)


def test_tag_definitions_are_read_from_json_schema(spark, tmp_path):
    tags = {"model": {"type": "string"}, "marks": {"type": "array", "items": {}}}
    files.write_file(
        tmp_path / "schema.json",
        json.dumps({"properties": {"tags": {"properties": tags}}}, indent=2),
    )
    expected = [
        {"tag_name": "model", "json_type": "string"},
        {"tag_name": "marks", "json_type": "array"},
    ]
    assert_same_rows(
        submissions.scan_tag_definitions(spark, str(tmp_path / "schema.json")), expected
    )


def test_flight_page_request_fields_are_parsed_from_path(spark, awkward, tmp_path):
    files_df = fleet.scan_flight_pages(
        spark, files.write_page_files(tmp_path, awkward.rows("flight_pages"))
    )
    table_df = fleet.scan_flight_pages(spark, awkward.path("flight_pages")).distinct()
    assert_same_rows(files_df.drop("fetched_at"), table_df.drop("fetched_at"))


def test_flight_page_listing_filters_by_day_range(spark, awkward, tmp_path):
    folder = files.write_page_files(tmp_path, awkward.rows("flight_pages"))
    pages = fleet.list_flight_pages(
        spark, folder, resolve_day_range(date(2026, 3, 2))
    ).collect()
    assert pages and all("/2026-03-02/" in page.path for page in pages)
    assert (
        fleet.scan_flight_pages(
            spark, folder, resolve_day_range(date(2027, 1, 1))
        ).collect()
        == []
    )


def test_catalog_airline_is_parsed_from_file_name(spark, awkward, tmp_path):
    files_df = fleet.scan_catalogs(
        spark, files.write_catalog_files(tmp_path, awkward.rows("fleet_catalogs"))
    )
    assert_same_rows(
        files_df, fleet.scan_catalogs(spark, awkward.path("fleet_catalogs"))
    )


def test_missing_table_returns_empty_dataframe_with_schema(spark, tmp_path):
    empty_df = scan_parquet_parts(
        spark, str(tmp_path / "nothing"), "day date, icao string"
    )
    assert (empty_df.dtypes, empty_df.count()) == (
        [("day", "date"), ("icao", "string")],
        0,
    )


def test_registry_csv_applies_column_aliases(spark, tmp_path):
    files.write_file(tmp_path / "history.csv", "day,frame\n2026-01-01,A|B|007\n")
    aliases = [("day", "download_date"), ("frame", "airframe_id")]
    history_df = registry.scan_registry_csv(
        spark, str(tmp_path / "history.csv"), aliases
    )
    assert_same_rows(
        history_df,
        [{"row_pos": 1, "download_date": date(2026, 1, 1), "airframe_id": "A|B|007"}],
    )
