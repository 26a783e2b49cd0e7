"""Tests for trace validation, decoding and consolidation against a pure-Python reference implementation."""

import gzip
import io
import re
import tarfile
import zlib
from datetime import UTC, datetime

import numpy as np

from aeroledger.adsb import queries as adsb
from aeroledger.adsb.traces import validate_documents, explode_traces
from aeroledger.schemas import IDENTITY_COLUMNS, POINT_DETAILS
from aeroledger.streaming import queries as streaming
from tests.support.data import assert_same_rows
from tests.support.plain import grouped, parse_json


def extract_icao_from_path(path: str) -> str | None:
    match = re.fullmatch(r"trace_full_(.+)\.json", path.split("/")[-1])
    return match and match[1]


def is_number(value) -> bool:
    return type(value) in (int, float)


def classify_document(document) -> str:
    if not isinstance(document, dict):
        return "unreadable"
    year = document.get("year", 0)
    trace = document.get("trace")
    rejection_rules = {
        "no_icao": lambda: not isinstance(document.get("icao"), str),
        "bad_year": lambda: not (
            is_number(year)
            or isinstance(year, str)
            and re.fullmatch(r"[+-]?\d+", year.strip())
        ),
        "incomplete": lambda: not (
            is_number(document.get("timestamp")) and isinstance(trace, list)
        ),
        "bad_point": lambda: not all(
            isinstance(p, list) and len(p) >= 14 and is_number(p[0]) for p in trace
        ),
    }
    return next(
        (reason for reason, predicate in rejection_rules.items() if predicate()), "ok"
    )


def assess_files(files: list[dict], supersede: bool = True) -> list[dict]:
    trace_files = [
        file | {"code": extract_icao_from_path(file["file_path"])}
        for file in files
        if extract_icao_from_path(file["file_path"])
    ]
    for candidates in grouped(
        trace_files, lambda file: (file["export_date"], file["code"])
    ).values():
        for file in candidates:
            is_superseded = supersede and any(
                other["file_path"] > file["file_path"] for other in candidates
            )
            file["document"] = parse_json(file["body"])
            file["verdict"] = (
                "superseded" if is_superseded else classify_document(file["document"])
            )
    return trace_files


def build_position(file: dict, point: list) -> dict:
    def to_float32(value):
        return None if value is None else float(np.float32(value))

    def to_float64(value):
        return None if value is None else float(value)

    header = {
        "r": "",
        "t": "",
        "dbFlags": 0,
        "noRegData": False,
        "ownOp": "",
        "year": 0,
        "desc": "",
    } | file["document"]
    event_time = datetime.fromtimestamp(header["timestamp"] + point[0], UTC)
    defaults = {
        key: {"string": "", "array<string>": []}.get(dtype)
        for key, dtype in POINT_DETAILS.items()
    }
    details = defaults | (point[8] if isinstance(point[8], dict) else {})
    return {
        "icao": header["icao"],
        "export_date": file["export_date"],
        "event_time": event_time.replace(
            microsecond=event_time.microsecond // 1000 * 1000
        ),
        **dict(
            zip(
                ["r", "t", "db_flags", "no_reg_data"],
                map(header.get, ["r", "t", "dbFlags", "noRegData"]),
            )
        ),
        **{
            "own_op": header["ownOp"],
            "build_year": int(header["year"]),
            "descr": header["desc"],
        },
        **{"lat": to_float64(point[1]), "lon": to_float64(point[2])},
        **{
            "alt_baro": int(point[3]) if is_number(point[3]) else None,
            "on_ground": point[3] == "ground",
        },
        **{"ground_speed": to_float32(point[4]), "track_degrees": to_float32(point[5])},
        **{"flags": point[6], "vertical_rate": point[7]},
        **dict(
            zip(
                [
                    "source",
                    "geometric_altitude",
                    "geometric_vertical_rate",
                    "indicated_airspeed",
                ],
                point[9:13],
            )
        ),
        "roll_angle": to_float32(point[13]),
        **{
            f"aircraft_{k}": to_float64(details[k]) if dtype == "double" else details[k]
            for k, dtype in POINT_DETAILS.items()
        },
        "data_source": "feed.example",
    }


def extract_positions(assessed_files: list[dict]) -> list[dict]:
    accepted_files = (file for file in assessed_files if file["verdict"] == "ok")
    return [
        build_position(file, point)
        for file in accepted_files
        for point in file["document"]["trace"]
    ]


def airframe_days(positions: list[dict]) -> list[dict]:
    sort_columns = (
        "db_flags",
        "own_op",
        "build_year",
        "descr",
        "aircraft_category",
        "r",
        "t",
    )
    in_day_rows = (
        row for row in positions if row["event_time"].date() == row["export_date"]
    )
    result = []
    for (day, icao), rows in grouped(
        in_day_rows, lambda row: (row["export_date"], row["icao"])
    ).items():
        rows_by_identity = grouped(
            rows,
            lambda row: tuple(
                "" if row[name] is None else str(row[name]) for name in sort_columns
            ),
        )
        candidates = [
            (
                -len(identity_rows),
                min(row["event_time"] for row in identity_rows),
                identity,
            )
            for identity, identity_rows in rows_by_identity.items()
            if sum(
                all(a in ("", b) for a, b in zip(identity, other))
                for other in rows_by_identity
            )
            == 1
        ]
        _, first_seen, best_identity = min(candidates)
        values = {
            name: best_identity[sort_columns.index(name)] for name in IDENTITY_COLUMNS
        }
        result.append(
            {
                "day": day,
                "event_time": first_seen,
                "icao": icao,
                **values,
                "points": len(rows),
            }
        )
    return result


def extract_archive_members(archive: dict) -> list[dict]:
    def decompress(content: bytes) -> str | None:
        try:
            return gzip.decompress(content).decode()
        except (OSError, EOFError, zlib.error, UnicodeDecodeError):
            return None

    try:
        tar = tarfile.open(fileobj=io.BytesIO(gzip.decompress(archive["content"])))
        return [
            {
                "file_path": m.name,
                "export_date": archive["export_date"],
                "body": decompress(tar.extractfile(m).read()),
            }
            for m in tar
            if m.isfile()
        ]
    except (OSError, EOFError, zlib.error, tarfile.TarError):
        return []


def test_screen_traces_assigns_first_matching_verdict(spark, data):
    expected = [
        {name: file[name] for name in ("file_path", "export_date", "code", "verdict")}
        | {
            "points": (
                len(file["document"]["trace"]) if file["verdict"] == "ok" else None
            )
        }
        for file in assess_files(data.rows("trace_docs"))
    ]
    assert_same_rows(adsb.screen_traces(spark, data.dir), expected)


def test_all_columns_of_every_point_are_decoded(spark, data):
    assert_same_rows(
        adsb.decode_positions(spark, data.dir),
        extract_positions(assess_files(data.rows("trace_docs"))),
    )


def test_document_exceeding_variant_size_limit_is_fully_decoded(spark):
    point = """'[1, 2, 3, 4, 5, 6, 7, 8, {"filler": "' || repeat('x', 100000 + id) || '"}, null, 0, 0, 0, 0]'"""
    points = f"repeat({point} || ',', 1399) || {point}"
    body = (
        f"""'{{"icao": "a", "timestamp": 0, "trace": [' || {points} || ']}}' AS body"""
    )
    documents_df = spark.range(1).selectExpr("DATE '1970-01-01' AS export_date", body)
    assert documents_df.selectExpr("octet_length(body)").first()[0] > 128 << 20
    assert (
        explode_traces(validate_documents(documents_df)).filter("alt_baro = 4").count()
        == 1400
    )


def test_duplicate_json_key_uses_last_value(spark):
    point = '[1, 2, 3, "350", 5, 6, 7, 8, {"flight": "A", "flight": "B", "nav_modes": ["x"]}, null, 0, 0, 0, 0.5]'
    body = f'{{"icao": 1, "trace": 2, "icao": "a", "timestamp": 0, "trace": [{point}]}}'
    documents_df = spark.createDataFrame(
        [(None, body)], "export_date date, body string"
    )
    (row,) = explode_traces(validate_documents(documents_df)).collect()
    assert (row.icao, row.alt_baro, row.aircraft_flight, row.aircraft_nav_modes) == (
        "a",
        None,
        "B",
        ["x"],
    )


def test_stored_positions_round_trip(spark, data):
    input_df = spark.read.parquet(data.path("positions"))
    stored_df = adsb.store_positions(spark, data.dir)
    assert stored_df.count() == input_df.count()
    assert input_df.exceptAll(stored_df.select(input_df.columns)).isEmpty()


def test_daily_release_consolidates_accepted_files(spark, data):
    expected = airframe_days(extract_positions(assess_files(data.rows("trace_docs"))))
    for row in expected:
        del row["points"]
    assert_same_rows(adsb.daily_release(spark, data.dir), expected)


def test_archives_are_consolidated_independently(spark, data):
    expected = [
        {"archive_name": archive["archive_name"]} | row
        for archive in data.rows("trace_archives")
        for row in airframe_days(
            extract_positions(assess_files(extract_archive_members(archive)))
        )
    ]
    assert_same_rows(adsb.archive_ingest(spark, data.dir), expected)


def test_streamed_files_are_validated_independently_and_counted_once(spark, data):
    expected = []
    assessed_files = assess_files(data.rows("trace_docs"), supersede=False)
    for day, files in grouped(assessed_files, lambda file: file["export_date"]).items():
        event_times = [row["event_time"] for row in extract_positions(files)]
        expected.append(
            {
                "export_date": day,
                "accepted_files": sum(file["verdict"] == "ok" for file in files),
                "rejected_files": sum(file["verdict"] != "ok" for file in files),
                "points": len(event_times),
                "in_day_points": sum(
                    event_time.date() == day for event_time in event_times
                ),
                "aircraft": len({row["icao"] for row in extract_positions(files)}),
                "first_time": min(event_times, default=None),
                "last_time": max(event_times, default=None),
            }
        )
    assert_same_rows(streaming.trace_ingest(spark, data.dir), expected)
