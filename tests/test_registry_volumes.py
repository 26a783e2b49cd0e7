"""Compare ingestion of raw registry ZIP archives with a Python reference parser."""

import io
import re
import zipfile
import zlib
from datetime import date

from aeroledger.plans.registry_history import ingest_downloads
from aeroledger.registry import queries as registry
from aeroledger.registry.downloads import DOWNLOAD_LAYOUT
from tests.support.data import assert_same_rows, to_rows, write_tables


def parse_member_rows(
    archive: zipfile.ZipFile, member_name: str
) -> dict[str, list[str]]:
    if member_name not in archive.namelist():
        return {}
    header, *lines = archive.read(member_name).decode("utf-8-sig").split("\r\n")
    rows = (
        [field.strip() for field in line.split(",")]
        for line in lines
        if line.count(",") == header.count(",")
    )
    return {fields[0]: fields[1:-1] for fields in rows if fields[0]}


def parse_records(file: dict) -> list[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        master, models, engines = (
            parse_member_rows(archive, f"{name}.txt")
            for name in ("MASTER", "MODELS", "ENGINES")
        )
    except (zipfile.BadZipFile, zlib.error, ValueError):
        return []
    records = []
    for registration, (
        serial,
        model_code,
        engine_code,
        year,
        name,
        county,
        status,
        icao,
    ) in master.items():
        aircraft, engine = models.get(model_code, 3 * [""]), engines.get(
            engine_code, 3 * [""]
        )
        record = {
            "file_name": file["file_name"],
            "download_date": file["download_date"],
            "transponder_code_hex": icao,
            "registration_number": registration,
            "airframe_id": "|".join(
                re.sub(r"[^\w-]", "", part.upper()) for part in (*aircraft[:2], serial)
            ),
            "serial_number": serial,
            "manufacturing_year": year,
            "status": status,
            "registrant_name": name,
            "registrant_county": county,
            **dict(
                zip(
                    ["aircraft_manufacturer", "aircraft_model", "aircraft_type"],
                    aircraft,
                )
            ),
            **dict(zip(["engine_manufacturer", "engine_model", "engine_type"], engine)),
        }
        records.append(
            {
                column: "" if value == "None" else value
                for column, value in record.items()
            }
        )
    return records


def test_joins_registrations_to_models_and_engines_from_same_zip(spark, data):
    expected = [
        record for file in data.rows("registry_zips") for record in parse_records(file)
    ]
    assert_same_rows(registry.zip_ingest(spark, data.dir), expected)


def test_zip_history_deduplicates_records_keeping_earliest_date(spark, data):
    def normalize_value(value: str) -> str | float:
        return (
            float(value)
            if re.fullmatch(r"\d+(\.\d+)?(E\d)?", value)
            else "" if value == "nan" else value
        )

    first_seen_dates = {}
    for file in sorted(
        data.rows("registry_zips"), key=lambda file: file["download_date"], reverse=True
    ):
        for record in parse_records(file):
            first_seen_dates[tuple(map(normalize_value, list(record.values())[2:]))] = (
                file["download_date"]
            )
    history = registry.zip_history(spark, data.dir).collect()
    assert len(history) == len(first_seen_dates)
    assert {
        tuple(map(normalize_value, row[1:])): row.download_date for row in history
    } == first_seen_dates


def download(file_name: str, master: dict[str, str], encoding: str = "utf-8") -> dict:
    """Build a synthetic single-record ZIP download with padded columns in reverse order after an unknown column."""
    members = {
        "MASTER.txt": master,
        "ACFTREF.txt": {
            "CODE": "07",
            "MFR": "Tøv",
            "MODEL": "T-1",
            "TYPE-ACFT": "1",
            "NO-SEATS": "002",
        },
        "ENGINE.txt": {"CODE": "9", "MFR": "M", "MODEL": "E", "TYPE": "0"},
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member_name, fields in members.items():
            lines = (
                "".join(f"{field} ," for field in ("OTHER", *reversed(row)))
                for row in (fields, fields.values())
            )
            archive.writestr(member_name, "\n".join(lines).encode(encoding))
    return {
        "file_name": file_name,
        "download_date": date(2026, 3, 11),
        "content": buffer.getvalue(),
    }


def test_ingest_maps_columns_by_header_and_resolves_codes_in_utf8_and_latin1(
    spark, tmp_path
):
    record = dict.fromkeys(DOWNLOAD_LAYOUT.master.columns, "") | {
        "N-NUMBER": "Q1",
        "NAME": 'Zoë "Z',
        "SERIAL NUMBER": "5",
    }
    record |= {
        "MFR MDL CODE": "07",
        "ENG MFR MDL": "9",
        "STATUS CODE": "X",
        "CERTIFICATION": "1N1",
        "TYPE ENGINE": "1",
    }
    record_without_city = {
        column: value for column, value in record.items() if column != "CITY"
    }
    codes = [
        ("airframe", "1", "Glider"),
        ("engine", "0", "None"),
        ("engine", "1", "Piston"),
    ]
    codes += [
        ("classification", "1", "Standard"),
        ("operation", "N", "Normal"),
        ("operation", "1", "Mapping"),
    ]
    tables = write_tables(
        tmp_path,
        registry_downloads=[
            download("a", record),
            download("b", record, "latin-1"),
            download("c", record_without_city),
        ],
        registry_codes=[
            dict(zip(("code_list", "code", "label"), code)) for code in codes
        ],
    )
    inputs = tables.path("registry_downloads"), tables.path("registry_codes")
    ingested_df = ingest_downloads(spark, *inputs, str(tmp_path)).drop(
        "file_name", "download_date"
    )
    assert [
        {column: value for column, value in row.items() if value}
        for row in to_rows(ingested_df)
    ] == 2 * [
        {
            "registration_number": "Q1",
            "airframe_id": "TØV|T-1|5",
            "serial_number": "5",
            "status": "X",
        }
        | {
            "engine_type_2": "Piston",
            "registrant_name": 'Zoë "Z',
            "engine_manufacturer": "M",
            "engine_model": "E",
        }
        | {
            "aircraft_manufacturer": "Tøv",
            "aircraft_model": "T-1",
            "aircraft_type": "Glider",
            "aircraft_seats": "002",
        }
        | {
            "certificate_classification": "Standard",
            "certificate_operations": "['Normal', 'Mapping']",
        }
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine_df.select("file_name", "reason").collect() == [
        ("c", "missing_column")
    ]


def test_download_appends_changes_ignoring_stripped_commas_and_stale_archives(
    spark, tmp_path
):
    record = dict.fromkeys(DOWNLOAD_LAYOUT.master.columns, "") | {
        "N-NUMBER": "Q1",
        "NAME": "ACME INC",
    }
    master_records = [
        record | {"NAME": "OUTDATED"},
        record,
        record | {"N-NUMBER": "Q2", "CITY": "NEW"},
    ]
    published_record = {
        "download_date": date(2026, 1, 1),
        "airframe_id": "||",
        "registrant_name": "ACME, INC",
    }
    tables = write_tables(
        tmp_path,
        registry_downloads=[
            download(name, master) for name, master in zip("abc", master_records)
        ],
        registry_published=[
            published_record | {"row_pos": i, "registration_number": f"Q{i}"}
            for i in (1, 2)
        ],
    )
    release_df = registry.download_release(spark, tables.dir)
    assert sorted(
        release_df.select(
            "registration_number", "is_new", "registrant_name", "registrant_city"
        ).collect()
    ) == [
        ("Q1", False, "ACME, INC", ""),
        ("Q2", False, "ACME, INC", ""),
        ("Q2", True, "ACME INC", "NEW"),
    ]
