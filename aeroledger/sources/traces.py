"""Trace documents: one gzipped JSON file per aircraft and day, stored in a directory tree or in tar archives.

Python only extracts and decompresses the files. The JSON is parsed in the JVM.
"""

import gzip
import re
import tarfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aeroledger import schemas
from aeroledger.days import DayRange, filter_by_day_range
from aeroledger.operators.partitioning import (
    repartition_small_scan,
    target_partition_count,
)
from aeroledger.sources.files import (
    extract_date_from_path,
    to_arrow_batches,
    list_files,
    map_payloads,
    may_contain_days,
    open_packed,
    relative_path,
    read_extents,
    read_file,
)
from aeroledger.sources.tables import is_table
from aeroledger.storage import Location

TRACE_FILE_NAME = r"trace_full_([^/]+)\.json"

_CORRUPT_FILE_ERRORS = (
    gzip.BadGzipFile,
    EOFError,
    zlib.error,
    tarfile.TarError,
    UnicodeDecodeError,
)
# Verdict that retracts an already emitted member when its archive later turns out to be corrupt.
_RETRACTED = "recalled"
_MEMBERS_SCHEMA = pa.schema(
    [
        ("archive_name", pa.string()),
        ("export_date", pa.date32()),
        ("place", pa.int64()),
        ("file_path", pa.string()),
        ("verdict", pa.string()),
        ("body", pa.binary()),
    ]
)


def list_traces(
    spark: SparkSession, path: str, days: DayRange | None = None
) -> DataFrame:
    """Recursively list `file_path` and `export_date` of the trace files for `days` under `path`, without opening them.

    The export date is parsed from the file's path, falling back to the requested day if `days` is a single day. Raw
    files include their `uri` and a `stamp` of size and modification time; table rows include their `body`.
    """
    if is_table(path):
        return filter_by_day_range(
            spark.read.schema(schemas.TRACE_DOCS).parquet(path), "export_date", days
        )
    root = Location(spark, path)
    files = list_files(root, r"trace_full_.*\.json", may_contain_days(days)).select(
        relative_path(root).alias("file_path"),
        extract_date_from_path(days).alias("export_date"),
        F.col("path").alias("uri"),
        F.struct("size", "modified_at").alias("stamp"),
    )
    return filter_by_day_range(files, "export_date", days)


def with_bodies(listing: DataFrame) -> DataFrame:
    """Replace any `uri` or `extents` column with the decompressed `body`, which is null for empty or corrupt files."""
    if "body" in listing.columns:
        return listing
    location_column, read_bytes = (
        ("uri", read_file) if "uri" in listing.columns else ("extents", read_extents)
    )
    file_refs = listing.drop("stamp").withColumnRenamed(location_column, "body")
    return map_payloads(
        file_refs, "body", lambda location: _gunzip(read_bytes(location)), pa.string()
    )


def scan_traces(
    spark: SparkSession, path: str, days: DayRange | None = None
) -> DataFrame:
    """Read the files returned by `list_traces`, including their `body`."""
    return with_bodies(list_traces(spark, path, days))


def scan_trace_archives(
    spark: SparkSession, path: str, days: DayRange | None = None
) -> DataFrame:
    """Return `archive_name` and `export_date` for each .tar.gz in `days`, with `content`, or `uri` and `stamp`."""
    if is_table(path):
        archives = (
            spark.read.schema(schemas.TRACE_ARCHIVES)
            .parquet(path)
            .selectExpr("*", "string(NULL) AS uri")
        )
    else:
        root = Location(spark, path)
        archives = list_files(root, r".*\.tar\.gz", may_contain_days(days)).select(
            relative_path(root).alias("archive_name"),
            extract_date_from_path(days).alias("export_date"),
            F.expr("binary(NULL) AS content"),
            F.col("path").alias("uri"),
            F.struct("size", "modified_at").alias("stamp"),
        )
    return filter_by_day_range(archives, "export_date", days)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Extract one row per trace file in each archive, with its `file_path`, `body` and `verdict`, if already known.

    The verdict is 'superseded' if the archive has a path that sorts later for the same aircraft code. An archive that
    cannot be read to the end produces a single 'bad_archive' row instead of its members.

    Each archive is decompressed once, by a task that only extracts the members; these are shuffled while still gzipped.
    Verdicts that are known only at the end of the archive are emitted as extra rows, in the member's shuffle partition.
    """

    def extract_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for archive in batch.to_pylist():
                for member in _iter_archive_members(archive["content"], archive["uri"]):
                    yield archive["archive_name"], archive["export_date"], *member

    sources = repartition_small_scan(
        archives.select("archive_name", "export_date", "content", "uri")
    )
    gzipped_members = sources.mapInArrow(
        lambda batches: to_arrow_batches(extract_members(batches), _MEMBERS_SCHEMA),
        from_arrow_schema(_MEMBERS_SCHEMA),
    )
    member_key = ["archive_name", "export_date", "place"]
    verdict_first_window = Window.partitionBy("lot", *member_key).orderBy(
        F.desc_nulls_last("verdict")
    )
    deduplicated = (
        gzipped_members.withColumn("lot", F.xxhash64(*member_key))
        .repartition(target_partition_count(gzipped_members), "lot")
        .withColumn("turn", F.row_number().over(verdict_first_window))
        .where((F.col("turn") == 1) & ~F.col("verdict").eqNullSafe(_RETRACTED))
        .drop("lot", "place", "turn")
    )
    return map_payloads(deduplicated, "body", _gunzip, pa.string())


def _gunzip(content: bytes) -> str | None:
    try:
        return gzip.decompress(content).decode() if content else None
    except _CORRUPT_FILE_ERRORS:
        return None


def _iter_archive_members(content: bytes | None, uri: str | None) -> Iterator[tuple]:
    """Yield (position, path, verdict, bytes) for each member as it is read, then a verdict row per rejected member."""
    paths, selected_by_code = [], {}
    with open_packed(content, uri) as compressed, gzip.open(compressed) as stream:
        try:
            archive = tarfile.open(fileobj=stream, mode="r:", errors="replace")
            for member in archive:
                if member.isfile() and (
                    match := re.fullmatch(
                        TRACE_FILE_NAME, member.name.rpartition("/")[2]
                    )
                ):
                    yield len(paths), member.name, None, archive.extractfile(
                        member
                    ).read()
                    selected_by_code[match[1]] = max(
                        selected_by_code.get(match[1], ()), (member.name, len(paths))
                    )
                    paths.append(member.name)
            while tail := stream.read(1 << 16):
                if tail.strip(b"\0"):
                    raise tarfile.ReadError("data follows the last readable member")
        except _CORRUPT_FILE_ERRORS:
            yield None, None, "bad_archive", None
            verdict, selected_positions = _RETRACTED, set()
        else:
            verdict, selected_positions = "superseded", {
                position for _, position in selected_by_code.values()
            }
    yield from (
        (position, path, verdict, None)
        for position, path in enumerate(paths)
        if position not in selected_positions
    )
