"""Daily exports delivered as one uncompressed tar, split at arbitrary offsets into NAME.tar.aa, NAME.tar.ab, etc.

The parts are never concatenated or extracted. One task per tar seeks from header to header across part boundaries and
indexes the byte ranges (extents) of each member. All tasks then read those ranges in parallel.
"""

import io
import tarfile
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aeroledger.days import DayRange, filter_by_day_range
from aeroledger.operators.partitioning import repartition_by_keys
from aeroledger.sources.files import (
    extract_date_from_path,
    to_arrow_batches,
    list_files,
    may_contain_days,
    relative_path,
    read_extents,
)
from aeroledger.storage import Location
from aeroledger.workspace import materialize

# A part suffix is a number or two or more letters. An unsplit tar has no suffix, and a compressed tar is not a part.
_PART_SUFFIX_PATTERN = r"(?:\.(?!(?:zst|bz2|md5|sha\d*|sig|asc)\z)(\d+|[a-z]{2,}))?"
_COMPRESSION_SUFFIXES = ("gz", "xz")

_EXTENT_TYPE = pa.struct(
    {"uri": pa.string(), "start": pa.int64(), "length": pa.int64()}
)
_MEMBERS_SCHEMA = pa.schema(
    {
        "export_date": pa.date32(),
        "stamp": pa.int64(),
        "place": pa.int64(),
        "extents": pa.list_(_EXTENT_TYPE),
        "damage": pa.string(),
        "file_path": pa.string(),
    }
)


def list_split_tars(
    spark: SparkSession, path: str, days: DayRange | None = None
) -> DataFrame:
    """List `tar_name`, `export_date` and `parts` for each tar in `days`.

    Parts with numeric suffixes are sorted numerically, and the rest lexicographically.
    """
    root = Location(spark, path)
    files = list_files(
        root, rf".*\.tar{_PART_SUFFIX_PATTERN}", may_contain_days(days)
    ).select(
        "*",
        F.regexp_replace(
            relative_path(root), rf"\.tar{_PART_SUFFIX_PATTERN}\z", ".tar"
        ).alias("tar_name"),
        F.regexp_extract("path", rf"\.tar{_PART_SUFFIX_PATTERN}\z", 1).alias("suffix"),
        extract_date_from_path(days).alias("export_date"),
    )
    part_struct = "struct(try_cast(suffix AS decimal(38, 0)) AS number, suffix, path, size, modified_at)"
    # In a long sequence of two-letter suffixes, gz and xz are ordinary parts rather than compression extensions.
    is_part = f"part.suffix NOT IN {_COMPRESSION_SUFFIXES} OR array_contains(parts.suffix, left(part.suffix, 1) || 'y')"
    return (
        filter_by_day_range(files, "export_date", days)
        .groupBy("tar_name", "export_date")
        .agg(F.expr(f"sort_array(collect_list({part_struct})) AS parts"))
        .withColumn("parts", F.expr(f"filter(parts, part -> {is_part})"))
        .where("size(parts) > 0")
    )


def index_members(tars: DataFrame) -> DataFrame:
    """Materialize one row per file in the tars: `file_path` (prefixed with the tar name), `export_date` and `extents`.

    Duplicate paths resolve to the last member, as they would on extraction. A corrupt tar keeps the members before the
    corruption and gets an extra row, under the tar's own name, with the error message in `damage`. `stamp` is a
    fingerprint that changes whenever any part of the tar changes.
    """

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for tar in (tar for batch in batches for tar in batch.to_pylist()):
            for position, member in enumerate(
                _iter_tar_members(tar["tar_name"], _MultiPartReader(tar["parts"]))
            ):
                yield tar["export_date"], tar["stamp"], position, *member

    fingerprinted = repartition_by_keys(tars, "tar_name").withColumn(
        "stamp", F.xxhash64("parts")
    )
    members = fingerprinted.mapInArrow(
        lambda batches: to_arrow_batches(index_batches(batches), _MEMBERS_SCHEMA),
        from_arrow_schema(_MEMBERS_SCHEMA),
    )
    last_member = F.expr("max_by(struct(stamp, extents, damage), place) AS last")
    deduplicated = (
        members.groupBy("file_path", "export_date")
        .agg(last_member)
        .select("file_path", "export_date", "last.*")
    )
    return materialize(repartition_by_keys(deduplicated, "file_path"))


class _MultiPartReader(io.RawIOBase):
    """Reads multiple files as one contiguous stream."""

    def __init__(self, parts: list[dict]) -> None:
        self._uris = [part["path"] for part in parts]
        self._place = 0
        self._starts = list(accumulate((part["size"] for part in parts), initial=0))
        self.size = self._starts[-1]

    def extents(self, offset: int, length: int) -> list[dict]:
        """Map a byte range of the stream to byte ranges in its parts, truncating at the end of the stream."""
        byte_ranges = []
        end = min(offset + length, self.size)
        while offset < end:
            part_index = bisect_right(self._starts, offset) - 1
            extent_end = min(end, self._starts[part_index + 1])
            byte_ranges.append(
                {
                    "uri": self._uris[part_index],
                    "start": offset - self._starts[part_index],
                    "length": extent_end - offset,
                }
            )
            offset = extent_end
        return byte_ranges

    def read(self, length: int) -> bytes:
        content = read_extents(self.extents(self._place, length))
        self._place += len(content)
        return content

    def seek(self, offset: int) -> None:
        self._place = offset

    def tell(self) -> int:
        return self._place


def _iter_tar_members(
    tar_name: str, stream: _MultiPartReader
) -> Iterator[tuple[list[dict] | None, str | None, str]]:
    """Yield (extents, error, path). `tarfile` treats a bad header as EOF, so the end of the tar is validated here."""
    last_valid_offset = 0
    try:
        archive = tarfile.open(fileobj=stream, mode="r:", errors="replace")
        while member := archive.next():
            archive.members.clear()
            if member.offset_data + member.size > stream.size:
                raise tarfile.ReadError(f"it ends inside {member.name}")
            if member.isfile():
                yield stream.extents(
                    member.offset_data, member.size
                ), None, f"{tar_name}/{member.name}"
            last_valid_offset = archive.offset
        stream.seek(last_valid_offset)
        if stream.size < last_valid_offset + tarfile.BLOCKSIZE:
            raise tarfile.ReadError("it has no end mark")
        while tail := stream.read(1 << 20):
            if tail.strip(b"\0"):
                raise tarfile.ReadError("no valid header follows")
    except tarfile.TarError as error:
        yield None, f"damaged after byte {last_valid_offset}: {error}", tar_name
