"""Helpers for writing input table rows as raw source files and reading output files."""

import csv
import gzip
import io
import json
import re
from pathlib import Path
from urllib.parse import quote_plus

from tests.support.plain import grouped


def write_file(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def to_csv_text(rows: list[list]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def read_csv_parts(folder: Path | str) -> tuple[list[str], list[list[str]]]:
    """Read a release's CSV part files and return their shared header and their rows in part order."""
    headers, rows = set(), []
    for part in sorted(Path(folder).glob("part-*")):
        with (gzip.open if part.suffix == ".gz" else open)(
            part, "rt", encoding="utf-8", newline=""
        ) as stream:
            header, *part_rows = csv.reader(stream)
        headers.add(tuple(header))
        rows += part_rows
    (header,) = headers
    return list(header), rows


def read_visible_files(folder: Path) -> dict[str, bytes]:
    """Return the content of every file visible to a Spark reader, keyed by relative path."""
    files = {
        path.relative_to(folder): path for path in folder.rglob("*") if path.is_file()
    }
    return {
        str(name): path.read_bytes()
        for name, path in files.items()
        if not any(p[0] in "_." for p in name.parts)
    }


def write_trace_files(folder: Path, documents: list[dict]) -> str:
    for document in documents:
        body = document["body"]
        write_file(
            folder / document["file_path"],
            b"not gzip" if body is None else gzip.compress(body.encode()),
        )
    return str(folder)


def write_content_files(folder: Path, rows: list[dict], path_column: str) -> str:
    for row in rows:
        write_file(folder / row[path_column], row["content"])
    return str(folder)


def write_release_files(folder: Path, rows: list[dict]) -> str:
    header = [
        "time",
        "icao",
        "r",
        "t",
        "dbFlags",
        "ownOp",
        "year",
        "desc",
        "aircraft_category",
    ]
    for path, lines in grouped(
        sorted(rows, key=lambda row: row["line_no"]), lambda row: row["file_path"]
    ).items():
        text = to_csv_text([header, *(list(line.values())[2:] for line in lines)])
        write_file(
            folder / path,
            gzip.compress(text.encode()) if path.endswith(".gz") else text,
        )
    return str(folder)


def write_history_csv(path: Path, rows: list[dict]) -> str:
    sorted_rows = sorted(rows, key=lambda row: row["row_pos"])
    write_file(
        path,
        to_csv_text(
            [list(sorted_rows[0])[1:], *(list(row.values())[1:] for row in sorted_rows)]
        ),
    )
    return str(path)


def file_stem(code: str) -> str:
    return re.sub(r"^(?![A-Za-z0-9])", "~", quote_plus(code))


def write_page_files(folder: Path, pages: list[dict]) -> str:
    def camelize_keys(pairs: list[tuple]) -> dict:
        return {
            re.sub(r"_(.)", lambda match: match[1].upper(), key): value
            for key, value in pairs
        }

    for page in pages:
        response = {
            "page": {"total_pages": page["total_pages"]},
            "operational_flights": page["operational_flights"],
        }
        name = f"{file_stem(page['airline'])}/{page['flight_date']}/page_{page['page_number']}.json"
        write_file(
            folder / name,
            json.dumps(
                json.loads(json.dumps(response), object_pairs_hook=camelize_keys)
            ),
        )
    return str(folder)


def write_catalog_files(folder: Path, catalogs: list[dict]) -> str:
    for catalog in catalogs:
        document = {
            key: value for key, value in catalog.items() if key != "carrier"
        } | {"airline": catalog["carrier"]}
        write_file(
            folder / f"{file_stem(catalog['airline'])}.json",
            json.dumps(document, indent=2, default=str),
        )
    return str(folder)
