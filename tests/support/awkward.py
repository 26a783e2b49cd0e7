"""Small edge-case tables. All names, forms and corrupt files are synthetic test data."""

import gzip
import io
import json
import math
import random
import tarfile
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support.data import DataSet, write_tables

DAY = date(2026, 3, 1)
MIDNIGHT = datetime(2026, 3, 1, tzinfo=UTC)

ICAO_CODES = ["abc001", "ABC001", "abc002", "~bc003", "000001", "000001", "000001"]
REGISTRATIONS = ["Q-AB", "qab", " Q AB\t", "Q1", "Q2", "Q3", "Q4", "Q5", "-", "", None]
OWNERS = [
    "Acme, Inc.",
    "ACME INC",
    "Acme Incs",
    'Bö "B" Air',
    "bö b air",
    "None",
    "nan",
    "..",
    "a|b",
    "AAAAA",
    "AAAAAA",
    None,
]


def write_awkward_tables(folder: Path, seed: int = 7) -> DataSet:
    pick = random.Random(seed).choice
    return write_tables(
        folder,
        positions=_build_positions(pick),
        trace_docs=_build_trace_docs(),
        trace_archives=_build_trace_archives(),
        airframe_releases=_build_airframe_releases(pick),
        registry_snapshots=_build_registry_snapshots(pick),
        registry_published=_build_registry_published(pick),
        registry_zips=_build_registry_zips(),
        submission_forms=_build_submission_forms(pick),
        submission_files=_build_submission_files(pick),
        tag_definitions=[
            {"tag_name": name, "json_type": json_type}
            for name, json_type in DECLARED_TAG_TYPES.items()
        ],
        flight_pages=_build_flight_pages(pick),
        fleet_catalogs=_build_fleet_catalogs(pick),
    )


def _build_positions(pick) -> list[dict]:
    rows = []
    for _ in range(900):
        day_offset = pick([0, 1, 2, 4, 9])
        seconds = pick(
            [
                -1,
                0,
                0.5,
                599.999999,
                600,
                601,
                2400,
                2401,
                4201.000001,
                9000,
                85_000,
                86_399.999,
                86_400,
            ]
        )
        rows += pick([1, 1, 3]) * [
            {
                "icao": pick([*ICAO_CODES, ""]),
                "export_date": DAY + timedelta(day_offset),
                "event_time": MIDNIGHT + timedelta(day_offset, seconds),
                "r": pick(["Q1", "Q1", "q1", " ", "a|", "", None]),
                "t": pick(["T1", "|b", "", None]),
                "db_flags": pick([0, 0, None]),
                "own_op": pick(
                    [' say "hi", \\ bye ', "two\nlines\r\nand\rmore", "", "", None]
                ),
                "build_year": pick([0, 1999, 1999, 1999]),
                "descr": pick(["\U0001f6e9", "\uffee", "", "", ""]),
                "aircraft_category": pick(["A1", "A3", "", None]),
                "lat": pick(
                    [
                        10.001,
                        10.011,
                        10.021,
                        10.041,
                        -0.0,
                        -0.005,
                        90.0,
                        91.0,
                        math.nan,
                        None,
                    ]
                ),
                "lon": pick(
                    [179.995, -179.995, -180.0, 180.0, 179.985, 5.0, math.inf, None]
                ),
                "on_ground": pick([True, False, False]),
                "alt_baro": pick([-50, 0, 3000, 38_000, None]),
                "ground_speed": pick([0.0, 120.5, 450.0, math.nan, math.inf, None]),
                "vertical_rate": pick([-(2**31), 64, None]),
                "data_source": "test",
            }
        ]
    return rows


def point(offset=1.5, altitude=1000, details=None, extra=()) -> list:
    return [
        offset,
        1.25,
        -2,
        altitude,
        100,
        90.5,
        1,
        -64,
        details,
        "adsb_icao",
        1100,
        None,
        95,
        -1.5,
        *extra,
    ]


def build_trace_body(trace=None, drop=(), **header) -> str:
    document = {
        "icao": "abc001",
        "r": "Q1",
        "year": "1999",
        "timestamp": MIDNIGHT.timestamp(),
    } | header
    document["trace"] = [point()] if trace is None else trace
    return json.dumps(
        {key: value for key, value in document.items() if key not in drop}
    )


def _build_trace_bodies() -> list[str | None]:
    details = [
        {"category": "A1", "nav_modes": ["lnav"], "mach": 1, "ias": 80},
        {"category": None},
        {},
        "x",
        [1],
        7,
    ]
    altitudes = ["ground", "350", 350.9, -350.9, True, None, 1e3]
    return [
        build_trace_body(
            [point(0.04 * step, details=detail) for step, detail in enumerate(details)],
            ownOp=' A, "B" ',
        ),
        build_trace_body(
            [point(altitude=altitude) for altitude in altitudes],
            icao="abc002",
            dbFlags=8,
            noRegData=True,
        ),
        build_trace_body(
            [
                point(-0.001),
                point(86_399.9994),
                point(86_399.9999996),
                point(5, extra=["x"]),
            ],
            icao="abc003",
        ),
        build_trace_body(
            icao="abc004", r=None, t=None, dbFlags=None, noRegData=None, drop=["year"]
        ),
        build_trace_body([], icao="abc005"),
        build_trace_body(icao=""),
        *(
            build_trace_body(icao="abc006", year=year)
            for year in (1999.7, 2001, "0042", "-5", "1999.0", "", None, True, [1])
        ),
        *(build_trace_body(icao=icao, year="bad") for icao in (None, 5)),
        *(build_trace_body(drop=[key]) for key in ("icao", "timestamp", "trace")),
        *(
            build_trace_body(timestamp=timestamp)
            for timestamp in ("1772323200", None, True, 1772323200)
        ),
        *(
            build_trace_body(trace)
            for trace in (
                {},
                "[]",
                [point(), None],
                [point()[:13]],
                [point("1")],
                [point(None)],
                ["x" * 20],
            )
        ),
        build_trace_body(icao="first")[:-1] + ', "icao": "abc007"}',
        build_trace_body(
            [point(details={"k": 0, "category": "A5"})], icao="abc008"
        ).replace('"k": 0', '"category": "A1"'),
        *(
            build_trace_body() + suffix
            for suffix in (" \n", " x", "]", ",1", build_trace_body())
        ),
        build_trace_body()[:-9],
        build_trace_body().replace("1.25", "NaN"),
        "[" + build_trace_body() + "]",
        '"text"',
        "null",
        "",
        None,
    ]


def _build_trace_docs() -> list[dict]:
    files = {
        f"2026-03-01/traces/00/trace_full_{index:06x}.json": body
        for index, body in enumerate(_build_trace_bodies())
    }
    files |= {
        "2026-03-01/a/trace_full_~twice.json": build_trace_body(icao="loser"),
        "2026-03-01/b/c/trace_full_~twice.json": "{",
        "2026-03-01/b/trace_full_~TWICE.json": build_trace_body(icao="other"),
        "2026-03-01/b/trace_recent_abc001.json": build_trace_body(icao="recent"),
        "2026-03-01/b/xtrace_full_abc001.json": build_trace_body(icao="stray"),
        "2026-03-02/a/trace_full_~twice.json": build_trace_body(
            [point(86_401)], icao="next"
        ),
        "2026-03-03/a/trace_full_abc001.json": None,
    }
    return [
        {"file_path": path, "export_date": date.fromisoformat(path[:10]), "body": body}
        for path, body in files.items()
    ]


def pack_tar(members: list[tuple[str, bytes]]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in members:
            member = tarfile.TarInfo(name)
            member.size = len(content)
            archive.addfile(member, io.BytesIO(content))
    return buffer.getvalue()


def _build_trace_archives() -> list[dict]:
    def gzip_trace(**header) -> bytes:
        return gzip.compress(build_trace_body(**header).encode())

    bodies = (
        gzip.compress(body.encode())
        for body in _build_trace_bodies()
        if body is not None
    )
    valid_tar = pack_tar(
        [(f"ab/trace_full_{index:06x}.json", body) for index, body in enumerate(bodies)]
    )
    edge_case_members = [
        ("b/trace_full_twice.json", gzip_trace(icao="winner")),
        ("a/trace_full_twice.json", gzip_trace(icao="loser")),
        ("trace_full_plain.json", build_trace_body(icao="plain").encode()),
        ("a/trace_full_cut.json", gzip_trace(icao="cut")[:-5]),
        (
            "a/trace_full_latin.json",
            gzip.compress(
                build_trace_body(icao="latin").encode().replace(b"Q1", b"\xe9")
            ),
        ),
        ("README", gzip_trace(icao="stray")),
        ("a/trace_full_same.json", gzip_trace()),
    ]
    contents = [
        valid_tar,
        pack_tar(edge_case_members),
        valid_tar[:-4],
        valid_tar[:300],
        pack_tar([]),
        b"",
        b"junk",
        gzip.compress(b"junk"),
    ]
    return [
        {
            "archive_name": f"2026-03-01_shard_{index}.tar.gz",
            "export_date": DAY,
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _build_airframe_releases(pick) -> list[dict]:
    files = [
        "a/adsb_2026-02-25_2026-03-01.csv.gz",
        "adsb_2026-02-28_2026-03-02.csv",
        "b/adsb_2026-02-24_2026-02-22.csv",
        "c/adsb_2026-02-30_2026-12-31.csv",
        "adsb_2020-01-01_2020-01-02.csv.d/manual.csv",
    ]
    times = [
        "T00:00:00",
        "T12:00:00.1",
        "T12:00:00.123999",
        "T23:30:00.040-0130",
        "T00:15:00+2330",
        "T08:00:00+0000",
    ]
    times += 2 * times + [
        "",
        "T24:00:00",
        "T12:00:60",
        "T12:00:00Z",
        "T12:00:00+01:00",
        "T12:00:00.",
        "T12:00:00\n",
    ]
    days = [
        "2026-02-24",
        "2026-02-26",
        "2026-02-28",
        "2026-02-29",
        "2026-03-01",
        "2026-03-05",
    ]
    return [
        {
            "file_path": pick(files),
            "line_no": line_no,
            "time_text": pick(9 * [pick(days) + pick(times)] + [None]),
            "icao": pick([*ICAO_CODES, None]),
            "r": pick(REGISTRATIONS) or None,
            "t": pick(["T1", "T2", " ", None]),
            "own_op": pick(OWNERS),
            "build_year": pick(["0", "1999", "007", None]),
            "db_flags": pick(["0", None]),
        }
        for line_no in range(260)
    ]


NUMERIC_EDGE_CASES = [
    "7",
    "007",
    " 7.0\t",
    "+7e0",
    "70E-1",
    "7D",
    "1e999",
    "NaN",
    "nan",
    "None",
    "",
    "-0",
    "0",
    "\xa00.5",
    ".50",
    None,
]


def _build_registry_snapshots(pick) -> list[dict]:
    rows = []
    operations = [["a", "b"], ["b", None, "a"], ["it's", "a"], ["a", "it's"], [], None]
    for number in range(36):
        registrant = {
            "name": pick(OWNERS),
            "street": pick(["1 Elm", "1 elm.", "2 Oak", "3 Ash", "nan"]),
            "city": "X",
            "state": "Q",
        }
        for offset in (0, 1, 3, 4, 8):
            record = {
                "registration_number": {0: "007", 1: "7", 2: "Q1 "}.get(
                    number, f"Q{number - 2}"
                ),
                "download_date": DAY + timedelta(offset),
                "serial_number": (
                    [None, "None", "sn 1/2", "12E3"][number % 4] if number > 3 else None
                ),
                "transponder_code_hex": (
                    [*ICAO_CODES, None][number % 8] if number > 3 else None
                ),
                "manufacturing_year": (
                    [
                        "1999",
                        " 2001.0",
                        "1899",
                        "2031",
                        "1950",
                        "nan",
                    ][number % 6]
                    if number > 3
                    else None
                ),
                "status": pick(NUMERIC_EDGE_CASES) if number % 3 == 0 else "7",
                "registrant": registrant if number % 5 and number > 3 else None,
                "aircraft": (
                    {"manufacturer": " Tøv, Inc.", "model": "pa_2-8²"}
                    if number % 2 and number > 3
                    else None
                ),
                "certification": (
                    {"operations": pick(operations)}
                    if number % 3 == 1 and number > 3
                    else None
                ),
            }
            rows += pick([0, 1, 1, 1, 1, 2]) * [record]
    return rows


def _build_registry_published(pick) -> list[dict]:
    format_variants = [
        {
            "registration_number": "Q1",
            "airframe_id": "||",
            "status": pick(NUMERIC_EDGE_CASES),
            "certificate_operations": pick(
                ["['a', 'b']", '[ "b","a" ]', "a|b", "[]", "[a]", "['a' 'b']", None]
            ),
        }
        for _ in range(60)
    ]
    reassignments = [
        {
            "registration_number": pick(REGISTRATIONS[:-2]),
            "transponder_code_hex": pick([*ICAO_CODES, None, None, None]),
            "airframe_id": pick(
                [*(f"M|X|{serial}" for serial in range(9)), "M||1", "M|X|1|2", None]
            ),
            "registrant_name": pick(OWNERS),
        }
        for _ in range(90)
    ]
    delimiter_collisions = [
        {
            "registration_number": "Q9",
            "status": status,
            "aircraft_type_2": aircraft_type,
        }
        for status, aircraft_type in [("a|", "b"), ("a", "|b")]
    ]
    return [
        row
        | {
            "row_pos": index * 300_000,
            "download_date": DAY
            + timedelta(index // 25 - 6 + pick([0, 0, 0, 0, -3, 2])),
        }
        for index, row in enumerate(
            format_variants + reassignments + delimiter_collisions
        )
    ]


def pack_zip(members: dict[str, list[str]]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, lines in members.items():
            archive.writestr(name, "\ufeff" + "".join(f"{line}\r\n" for line in lines))
    return buffer.getvalue()


def _build_registry_zips() -> list[dict]:
    master = [
        "registration_number,serial_number,model_code,engine_code,manufacturing_year,registrant_name,"
        "registrant_county,status,transponder_code_hex,",
        "Q1  ,0017 ,001 ,5 ,1999,FIRST,001,Valid,ABC001,",
        ' Q1\t,None ,001 ,05,None,Bö "B" Air ,001,Valid,ABC001,',
        "Q1,too,few,",
        "Q2,1,1, ,,,,,,",
        "Q3,1,,5,,,,,,",
        "Q4,1,001,5,,TOO, MANY,,,,",
        "  ,1,001,5,,,,,,",
        "",
    ]
    header = "code,manufacturer,model,type,"
    models = [
        header,
        "001,OLD,X,Y,",
        "001 ,Tøv & Sons ,None ,Glider,",
        "001,CUT,",
        " ,BLANK,X,Y,",
    ]
    valid_zip = pack_zip(
        {
            "MASTER.txt": master,
            "MODELS.txt": models,
            "ENGINES.txt": [header, "5,MOTORS,M-1,Piston,"],
        }
    )
    contents = [
        valid_zip,
        pack_zip({"MASTER.txt": master}),
        pack_zip({"MODELS.txt": models}),
        pack_zip({"MASTER.txt": []}),
    ]
    contents += [
        valid_zip[:-30],
        valid_zip[40:],
        valid_zip.replace(b"MOTORS", b"MOTORZ"),
        b"",
    ]
    return [
        {
            "file_name": f"registry_2026-03-01_vol_{index}.zip",
            "download_date": DAY,
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


DECLARED_TAG_TYPES = {
    "model": "string",
    "weight": "number",
    "engines": "integer",
    "marks": "array",
    "nothing": "null",
    "idle": "object",
}

TAG_VALUES = [
    *['"x"', '""', '":1:"', '"{\\"a\\": [1"', '"\\u00e9\\n\\\\"'],
    *["3", "-3", "2.0", "2.50", "1e2", "1" + "0" * 45, "true", "null"],
    *["[]", '[1.0, "]", null]', "[[1]]", "{}", '{"k:": 1, "k:": "2"}', '{"k": {}}'],
    *[str(list(range(50))), str(list(range(51)))],
]
TAG_NAMES = [
    "model",
    "weight",
    "engines",
    "marks",
    "nothing",
    "seats",
    "Seats",
    "1a",
    "a" * 64,
    "a" * 65,
    "",
    "a.b\\n",
]

RECORD_VALUES = {
    "registration_number": ['"Q1"', '"q-ab"', '""', "null", "12", "1.0", "[1]"],
    "transponder_code_hex": [
        '"ABC001"',
        '"abc001"',
        '"000001"',
        '"ABC001\\n"',
        "null",
        "100001",
    ],
    "airframe_id": ['"M|X|1"', '"M|Y|1"', '"M||1"', '""', "true"],
    "contributor_uuid": ['"u1"', '"U1"', '"unknown"', '"5"', "5", "null"],
    "contributor_name": [
        '"Sam"',
        '""',
        '"' + "\U0001f6e9" * 150 + '"',
        '"' + "n" * 151 + '"',
        "null",
    ],
    "creation_timestamp": [
        '"2025-09-02T01:00:00+02:00"',
        '"2025-09-01T23:30:00.5-01:00"',
        '"2025-09-03T00:00Z"',
        '"2025-01-01T00:00:00"',
        '"2025-02-30T00:00:00+00:00"',
        "2020",
        "null",
    ],
    "start_date": [
        '"2026-02-26"',
        '"2026-03-01"',
        '"2025-13-45"',
        '"2026-2-1"',
        "null",
        "20260226",
    ],
    "end_date": ['"2026-02-26"', '"2026-02-28"', '"9999-12-31"', "null"],
    "remarks": ['"a, \\"b\\"\\nc"'],
    "Remarks": ["1"],
}


def _build_json_records(pick) -> list[str]:
    """Build JSON records covering each field value, tag name/value pairs, and random combinations."""
    records = [
        f'{{"airframe_id": "M|X|2", "{key}": {value}}}'
        for key, values in RECORD_VALUES.items()
        for value in values
    ]
    tags = [f'{{"{name}": {value}}}' for name in TAG_NAMES[:6] for value in TAG_VALUES]
    tags += [f'{{"{name}": 1}}' for name in TAG_NAMES[6:]] + [
        "{}",
        "null",
        '"{}"',
        "[1]",
        '{"seats": "x", "seats": 1}',
    ]
    records += [
        f'{{"transponder_code_hex": "ABC002", "tags": {value}}}' for value in tags
    ]
    for _ in range(120):
        fields = [
            f'"{key}": {pick(values)}'
            for key, values in RECORD_VALUES.items()
            if pick([True, False])
        ]
        mixed_tags = ", ".join(
            f'"{pick(TAG_NAMES)}": {pick(TAG_VALUES[:8])}'
            for _ in range(pick([0, 1, 3]))
        )
        records.append("{" + ", ".join([*fields, f'"tags": {{{mixed_tags}}}']) + "}")
    return [*records, "{}", "7", "null", '"{}"', "[{}]"]


INVALID_JSON_TEXTS = [
    "{",
    '{"a": 1} x',
    '{"a": 1}]',
    "[1],[2]",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    "{1: 2}",
    '["a\tb"]',
]


def _build_submission_forms(pick) -> list[dict]:
    valid_record = '{"registration_number": "Q]\\"}", "contributor_name": "Own", "tags": {"seats": 1.0, "e": 0}}'
    batches = [
        "[]",
        f"[{', '.join(12 * [valid_record])}]",
        f'[{valid_record}, {{"airframe_id": "é", "tags": {{"seats": 1, "weight": 2}}}}]',
    ]
    payloads = [
        *_build_json_records(pick),
        *INVALID_JSON_TEXTS,
        *batches,
        f"[{valid_record}, 7, {{}}]",
        " ",
        "",
    ]
    name_sections = [
        "",
        "### Contributor Name\n\n  Sam \nKim\n\n",
        "### Contributor Name\n\n_No response_\n\n",
    ]
    bodies = [
        f"{pick(name_sections)}### Submission JSON\n\n```json\n{payload}\n```\n\n### Notes\n\n[x]"
        for payload in payloads
    ]
    bodies += [
        f"### Submission JSON \r\n\r\n```\r\n{valid_record}\r\n  ```\r\n\r\n### Contributor Name\r\n\r\nSam\r\n",
        f"### Submission JSON\n\n{valid_record}\n\n### Contributor Name\n\nSam",
        f"### Submission JSON\n\n{valid_record} \n",
        f"### Submission JSON\n\n{valid_record}\n\n### Notes\n\nsee [1]",
        f"### Submission JSON\n\n{valid_record}\n\n### Notes\n\nsmile :]",
        f"### Submission JSON\n\n{valid_record} thanks",
        f"### Submission JSON\n\n```json\n{valid_record}",
        f"### Submission JSON\n\n```yaml\n{valid_record}\n```",
        '### Submission JSON\n\n{"a": "open}',
        "### Submission JSON\n\n[{]}",
        "### Submission JSON\n```\n```",
        'Inline [a} and {"airframe_id": "x"} text',
        "### Submission JSON\n\n_No response_\n\n### Contributor Name\n\n",
        "[[[[",
        "",
        None,
    ]
    return [
        {
            "issue_number": number,
            "issue_body": body,
            "author_username": pick(
                ["--Jo..Doe--", "Zoé_7[bot]", "a-name-that-is-much-too-long"]
            ),
            "author_id": pick([12345, 2**40, -1]),
            "opened_at": MIDNIGHT + timedelta(hours=pick([0, 23, 24])),
            "approved_at": (
                None
                if number % 9 == 8
                else MIDNIGHT + timedelta(1, number, pick([0, 120]))
            ),
        }
        for number, body in enumerate(bodies)
    ]


def _build_submission_files(pick) -> list[dict]:
    records = _build_json_records(pick)
    contents = [
        f"[{', '.join(records[start : start + 12])}]"
        for start in range(0, len(records), 12)
    ]
    contents += [
        *INVALID_JSON_TEXTS,
        "",
        "[]",
        "7",
        records[0],
        records[0],
        records[0] + "\n",
        contents[0],
    ]
    files = {
        f"community/{pick('aBé')}/u_2026-01-01_{index:08x}.json": text
        for index, text in enumerate(contents)
    }
    files |= {
        "community/x_2026-01-01_4f53cda1.json": "[]",
        "community/by hand.json": records[1],
        "community/x.txt": records[0],
    }
    return [{"file_path": path, "content": content} for path, content in files.items()]


TYPE_NAMES = [
    "AIRBUS A365-900",
    "BOEING 858-200/200 ER",
    "BOEING BOEING 8 (WINGLETS) PASSENGER/BBJ2\t",
    "embraer a1234",
    "Total",
    " ",
    "",
    None,
]
CABIN_CONFIGURATIONS = ["J034W024Y266", "J010C020", "J8Y1234", "y100", "P00", "", None]
TAIL_NUMBERS = ["Q-A", "QA", "q-a", "Q-B", "Q-B ", "Q-C", "Q_D", "", None]


def _build_flight_pages(pick) -> list[dict]:
    def build_flight(airline: str) -> dict | None:
        tail_number = pick(TAIL_NUMBERS)
        aircraft = {
            "registration": tail_number,
            "type_code": pick(["32A", "32a", "7-7", "77", ""]),
            "type_name": pick(TYPE_NAMES),
            "sub_fleet_code_id": pick(5 * ["CA"] + [""]),
            "owner_airline_code": pick(5 * [airline] + [airline.lower(), None]),
            "cabin_crew_employer": pick(["X", "Y", ""]),
            "wifi_enabled": pick(5 * ["Y"] + ["y", None]),
            "high_speed_wifi": pick(5 * ["N"] + ["Y"]),
            "satellite_connectivity_on_board": pick(["Y", "N", None]),
            "physical_pax_configuration": (
                pick(CABIN_CONFIGURATIONS)
                if tail_number == "QA"
                else CABIN_CONFIGURATIONS[0]
            ),
        }
        legs = pick(
            8 * [[{"aircraft": aircraft}]]
            + [[], None, [None, {"aircraft": aircraft}], [{}]]
        )
        return pick(15 * [{"flight_legs": legs}] + [None])

    pages = []
    for airline in ("AA", "BB", "_new/../é"):
        for offset in range(10):
            for number in (0, 1, 3):
                page = {
                    "airline": airline,
                    "flight_date": DAY + timedelta(offset),
                    "page_number": number,
                    "fetched_at": MIDNIGHT,
                    "total_pages": pick([None, -1, 1, 2, 5]),
                    "operational_flights": pick(
                        6 * [[build_flight(airline) for _ in range(7)]] + [[], None]
                    ),
                }
                pages += pick([0, 1, 1, 2]) * [page]
    return pages


def _build_fleet_catalogs(pick) -> list[dict]:
    wifi_tiers = [
        "high-speed",
        "low-speed",
        "low-speed",
        "none",
        "High-Speed",
        "",
        None,
    ]

    def build_history_item() -> dict | None:
        item = {
            "timestamp": pick(
                [
                    "2025-12-31",
                    "2026-01-01",
                    "2026-01-02T10:00Z",
                    "2026-02-30",
                    "2026-03-01",
                    "2026-03-02",
                    None,
                ]
            ),
            "property": pick(
                4 * ["connectivity.wifi"] + ["operator.sub_fleet_code", "status", None]
            ),
            "old_value": pick(wifi_tiers),
            "new_value": pick(wifi_tiers),
            "source": pick(["manual", "rumour", None]),
        }
        return pick(15 * [item] + [None])

    def build_entry() -> dict | None:
        fields = {
            "icao24": pick([*ICAO_CODES, ""]),
            "status": pick(["active", "retired", "Active"]),
            "aircraft_type": {
                "iata_code": pick(["32A", "32a", "7-7", "77", "", None]),
                "full_name": pick(TYPE_NAMES),
            },
            "operator": {"sub_fleet_code": "CA"},
            "cabin": {
                "physical_configuration": pick(CABIN_CONFIGURATIONS),
                "saleable_configuration": "kept",
                "total_seats": pick([8, None]),
            },
            "connectivity": {"wifi": pick(wifi_tiers), "live_tv": True},
            "ife": {"type": pick(["seatback", "radio"])},
            "tracking": {
                "first_seen": pick([date(2026, 1, 1), date(2026, 1, 2), None]),
                "last_seen": pick(
                    [date(2026, 2, 12), date(2026, 2, 13), DAY, date(2026, 4, 1), None]
                ),
                "total_flights": pick([4, None]),
            },
            "metadata": {"aircraft_name": 'The "Bö"\n\\', "created_at": "long ago"},
            "history": [build_history_item() for _ in range(pick([0, 3, 40]))],
        }
        sampled_fields = {
            name: value for name, value in fields.items() if pick(5 * [True] + [False])
        }
        return pick(
            20
            * [
                {"registration": pick([*TAIL_NUMBERS[2:], *REGISTRATIONS])}
                | sampled_fields
            ]
            + [None]
        )

    header = {
        "schema_version": "1.0.0",
        "generated_at": "then",
        "carrier": {"iata_code": "AA", "icao_code": "AAA", "name": "A"},
    }
    return [
        header
        | {
            "airline": "AA",
            "aircraft_count": 40,
            "aircraft": [build_entry() for _ in range(40)],
        },
        header | {"airline": "BB", "aircraft_count": 1, "aircraft": []},
        {
            "airline": "Combined",
            "schema_version": "1.0",
            "carrier": {"iata_code": "a1", "icao_code": "AAA\n"},
            "aircraft": [build_entry() for _ in range(16)],
        },
        {"airline": ".C C*", "aircraft_count": 2},
        {"airline": "", "aircraft": [build_entry()]},
    ]
