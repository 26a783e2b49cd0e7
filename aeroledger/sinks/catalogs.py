"""Write one document per airline, such as its catalog or the change log of a run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.fleet.catalogs import document_sort_keys
from aeroledger.fleet.documents import serialize_header
from aeroledger.functions.json_values import as_json
from aeroledger.functions.text import to_file_stem
from aeroledger.functions.times import format_iso_millis
from aeroledger.sinks.named_files import write_named_files


def write_airline_files(
    fragments: DataFrame,
    folder: str,
    suffix: str,
    order: Sequence[str],
    only: DataFrame | None = None,
) -> None:
    """Write the `content` of each airline's rows, sorted by `order`, to one file named after the airline code.

    If `only` is given, files are written only for the airlines in its `airline` column.
    """
    file_name = F.concat(to_file_stem("airline"), F.lit(suffix))
    allowed_names = None if only is None else only.select(file_name.alias("name"))
    write_named_files(
        fragments.withColumn("name", file_name), folder, order, allowed_names
    )


def write_catalogs(
    headers: DataFrame, entries: DataFrame, folder: str, run_time: datetime
) -> None:
    """Write AIRLINE.json for each row of `headers`, with the `text` of its entries sorted by `document_sort_keys`.

    `headers` must have `schema_version`, `carrier` and `aircraft_count`. Other catalogs in `folder` are left unchanged.
    """
    items = _build_item_rows(entries, F.col("text"), document_sort_keys())
    headers = headers.withColumn("header", serialize_header(headers, run_time))
    _write_documents(headers, items, "aircraft", folder, ".json", only=headers)


def write_changes(changes: DataFrame, folder: str, run_time: datetime) -> None:
    """Write AIRLINE-changes.json for each airline in `changes`. Airlines without changes are skipped."""
    header_json = as_json(
        F.expr(f"struct('{format_iso_millis(run_time)}' AS generated_at, airline)")
    )
    item_json = as_json(
        F.expr(
            "struct(registration, change_date AS timestamp, property, old_value, new_value, source)"
        )
    )
    items = _build_item_rows(
        changes,
        item_json,
        [F.col(name) for name in ("change_date", "registration", "property")],
    )
    headers = changes.select("airline").distinct().withColumn("header", header_json)
    _write_documents(headers, items, "changes", folder, "-changes.json")


def _build_item_rows(
    rows: DataFrame, item_json: Column, order: Sequence[Column]
) -> DataFrame:
    sort_key = F.struct(*order).alias("place")
    content = F.concat(F.lit("\n  "), item_json).alias("content")
    return rows.select(
        "airline",
        F.lit(0).alias("section"),
        sort_key,
        F.lit(",").alias("separator"),
        content,
    )


def _write_documents(
    headers: DataFrame,
    items: DataFrame,
    array_key: str,
    folder: str,
    suffix: str,
    only: DataFrame | None = None,
) -> None:
    """Write each `header` with its airline's items as a JSON array, one item per line, without collecting the array."""
    opening = F.regexp_replace("header", r"\}\z", f',"{array_key}":[')
    envelope = headers.select(
        "airline",
        F.posexplode(F.array(opening, F.lit("\n]}\n"))).alias("section", "content"),
    )
    fragments = envelope.unionByName(items, allowMissingColumns=True)
    write_airline_files(
        fragments, folder, suffix, order=["section", "place"], only=only
    )
