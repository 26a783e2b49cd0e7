"""Civil registry data: raw ZIP downloads, parsed daily snapshots and the published history."""

import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aeroledger import schemas
from aeroledger.functions.times import parse_iso_date
from aeroledger.operators.joins import broadcast_if_small
from aeroledger.operators.partitioning import (
    repartition_by_keys,
    repartition_small_scan,
)
from aeroledger.sources.csv_releases import scan_release
from aeroledger.sources.files import (
    extract_date_from_path,
    to_arrow_batches,
    list_files,
    open_packed,
    relative_path,
)
from aeroledger.sources.tables import is_table
from aeroledger.storage import Location
from aeroledger.workspace import materialize

# Approximate size of the line-aligned blocks that ZIP members are split into for the shuffle.
BLOCK_BYTES = 256 << 10

_CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    ValueError,
    NotImplementedError,
    RuntimeError,
)
_BLOCKS_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("download_date", pa.date32()),
        ("reason", pa.string()),
        ("member", pa.string()),
        ("header", pa.list_(pa.string())),
        ("line_no", pa.int64()),
        ("block", pa.binary()),
    ]
)


class ZipMember(NamedTuple):
    """A CSV file in a ZIP. `columns` maps its required headers to column names; the first is the key."""

    name: str
    columns: Mapping[str, str]
    required: bool = True


def scan_registry_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read parsed Parquet snapshots with an inferred schema. `download_date` may be a partition column."""
    return spark.read.parquet(path)


def scan_registry_csv(
    spark: SparkSession, path: str, aliases: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Read the published history with its `row_pos`. All fields but the date are strings, to preserve leading zeros.

    `aliases` holds (header, column name) pairs for reading an externally published history.
    """
    if is_table(path):
        return spark.read.parquet(path).withColumnsRenamed(dict(aliases))
    rows = (
        scan_release(spark, path)
        .drop("file_path")
        .withColumnsRenamed({"line_no": "row_pos", **dict(aliases)})
    )
    date_error = F.raise_error(
        F.concat(F.lit(f"no valid download_date in {path}, row "), F.col("row_pos"))
    )
    return rows.withColumn(
        "download_date", F.ifnull(parse_iso_date("download_date"), date_error)
    )


def scan_registry_zips(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_name` and `download_date` for each dated ZIP, with its `content` or the `uri` to stream it from."""
    if is_table(path):
        return (
            spark.read.schema(schemas.REGISTRY_ZIPS)
            .parquet(path)
            .selectExpr("*", "string(NULL) AS uri")
        )
    root = Location(spark, path)
    return list_files(root, r".*\.zip").select(
        relative_path(root).alias("file_name"),
        extract_date_from_path().alias("download_date"),
        F.expr("binary(NULL) AS content"),
        F.col("path").alias("uri"),
    )


def scan_registry_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet lookup table that maps each `code_list` and `code` to a `label`."""
    return spark.read.schema(schemas.REGISTRY_CODES).parquet(path)


def unpack_zips(zips: DataFrame, members: Sequence[ZipMember]) -> DataFrame:
    """Extract ZIP members into one row per line-aligned `block`, with the member's `header` and the starting `line_no`.

    Each ZIP is decompressed once, by a task that does no other work; the blocks are then repartitioned and
    materialized. An invalid ZIP produces a single row instead, with `reason` set to 'unreadable_zip', 'missing_member'
    or 'missing_column'.
    """

    def extract_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for zip_row in batch.to_pylist():
                for block in _iter_zip_blocks(
                    zip_row["content"], zip_row["uri"], members
                ):
                    yield zip_row["file_name"], zip_row["download_date"], *block

    extracted = repartition_small_scan(zips).mapInArrow(
        lambda batches: to_arrow_batches(extract_blocks(batches), _BLOCKS_SCHEMA),
        from_arrow_schema(_BLOCKS_SCHEMA),
    )
    blocks = materialize(
        repartition_by_keys(extracted, "file_name", "member", "line_no")
    )
    # Corruption may be detected only after some of a ZIP's blocks have been emitted.
    invalid_zips = blocks.where("reason IS NOT NULL")
    return blocks.join(
        broadcast_if_small(invalid_zips.select("file_name")), "file_name", "left_anti"
    ).unionByName(invalid_zips)


def explode_block_lines(blocks: DataFrame, fallback_encoding: str) -> DataFrame:
    """Explode each `block` into one row per `line`, decoded as UTF-8 or, failing that, with `fallback_encoding`.

    The row for an invalid ZIP is kept, with a null `line`.
    """
    # Latin-1 round-trips arbitrary bytes, so the block can be split as text and re-encoded losslessly.
    lines = F.split(
        F.regexp_replace(F.decode("block", "ISO-8859-1"), r"\r*\n\z", ""), r"\r*\n"
    )
    line_bytes = F.encode("line", "ISO-8859-1")
    decoded = F.coalesce(
        F.try_validate_utf8(line_bytes.cast("string")),
        F.decode(line_bytes, fallback_encoding),
    )
    exploded = blocks.select("*", F.posexplode_outer(lines).alias("place", "line"))
    return exploded.withColumns(
        {"line_no": F.expr("line_no + place"), "line": decoded}
    ).drop("block", "place")


def _iter_zip_blocks(
    content: bytes | None, uri: str | None, members: Sequence[ZipMember]
) -> Iterator[tuple]:
    with open_packed(content, uri) as compressed:
        try:
            archive = zipfile.ZipFile(compressed)
            for member in members:
                for reason, *rest in _iter_member_blocks(archive, member):
                    yield reason, member.name, *rest
                    if reason:
                        return
        except _CORRUPT_ZIP_ERRORS:
            yield "unreadable_zip", None, None, None, None


def _iter_member_blocks(archive: zipfile.ZipFile, member: ZipMember) -> Iterator[tuple]:
    if member.name not in archive.namelist():
        if member.required:
            yield "missing_member", None, None, None
        return
    if archive.getinfo(member.name).header_offset < 0:
        raise zipfile.BadZipFile("the start of the file is missing")
    with archive.open(member.name) as stream:
        header, line_no = [
            name.strip()
            for name in stream.readline().decode("utf-8-sig", "replace").split(",")
        ], 2
        while block := stream.read(BLOCK_BYTES) + stream.readline():
            if not set(header) >= set(member.columns):
                yield "missing_column", header, 1, None
                return
            yield None, header, line_no, block
            line_no += block.count(b"\n")
