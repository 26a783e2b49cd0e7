"""List and read raw files in a directory tree.

Directories are listed and files are opened on executors. Spark's built-in file sources would skip empty files and
files whose names start with '_' or '.', and would hold the entire listing on the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from aeroledger.days import DayRange
from aeroledger.functions.text import file_name, is_full_match
from aeroledger.functions.times import DATE_PATTERN, extract_last_date
from aeroledger.operators.partitioning import repartition_by_keys
from aeroledger.storage import WORK_FOLDERS, Location, get_task_file_system
from aeroledger.workspace import materialize

# Approximate size of the batches in which extracted data is returned to the JVM.
BATCH_BYTES = 16 << 20

# Whole documents use smaller batches: all cores read them concurrently, and building a batch takes several times its
# size in memory.
PAYLOAD_BATCH_BYTES = 2 << 20

_LISTING_SCHEMA = pa.schema(
    {
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "path": pa.string(),
    }
)


def list_folder(directory: Location) -> DataFrame:
    """List the `is_folder`, `size`, `modified_at` and `path` of a directory's direct children, using one task."""
    return _list_children(
        directory.spark.range(1, numPartitions=1).select(
            F.lit(directory.uri).alias("path")
        )
    )


def list_files(
    root: Location,
    pattern: str,
    enter: Column | bool = True,
    missing_ok: bool = False,
    skip: Sequence[str] = WORK_FOLDERS,
) -> DataFrame:
    """List the `path`, `size` and `modified_at` of every file under `root` whose name fully matches the regex `pattern`.

    The tree is listed eagerly, breadth first, and the files are distributed across all tasks. A directory is traversed
    if `enter` is true for its `path` and its name is not in `skip`, which defaults to this library's work directories.
    """
    if not (missing_ok or root.exists()):
        raise FileNotFoundError(root.uri)
    level_dfs = [materialize(list_folder(root))]
    while True:
        directories_df = (
            level_dfs[-1]
            .where(F.col("is_folder") & ~file_name("path").isin(*skip) & enter)
            .select("path")
        )
        if directories_df.isEmpty():
            files_df = reduce(DataFrame.union, level_dfs).where(
                ~F.col("is_folder") & is_full_match(file_name("path"), pattern)
            )
            return repartition_by_keys(
                files_df.select("path", "size", "modified_at"), "path"
            )
        level_dfs.append(
            materialize(_list_children(repartition_by_keys(directories_df, "path")))
        )


def may_contain_days(days: DayRange | None) -> Column | bool:
    """Return a predicate on `path` that prunes directories named after a date outside `days`."""
    name = file_name("path")
    return days is None or ~is_full_match(name, DATE_PATTERN) | name.between(
        str(days.start), str(days.last)
    )


def with_content(files_df: DataFrame) -> DataFrame:
    """Add a `content` column with the bytes of the file at each `path`."""
    return map_payloads(
        files_df.withColumn("content", F.col("path")), "content", read_file, pa.binary()
    )


def map_payloads(
    df: DataFrame, column: str, convert: Callable, return_type: pa.DataType
) -> DataFrame:
    """Convert each non-null value of `column` to a string or bytes of any size, emitting size-bounded batches."""
    column_index = df.columns.index(column)

    def convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, size = [], 0
            for end, value in enumerate(batch[column], start=1):
                values.append(convert(value.as_py()) if value.is_valid else None)
                size += len(values[-1] or "")
                if size >= PAYLOAD_BATCH_BYTES or end == len(batch):
                    yield batch.slice(end - len(values), len(values)).set_column(
                        column_index, column, pa.array(values, return_type)
                    )
                    values, size = [], 0

    return df.mapInArrow(
        convert_batches,
        df.withColumn(column, F.lit(None).cast(from_arrow_type(return_type))).schema,
    )


def relative_path(root: Location) -> Column:
    """Return the `path` column relative to `root`, or the file name if `root` is the file itself."""
    prefix = root.parent.uri if root.is_file() else root.uri
    return F.substr("path", F.lit(len(prefix.rstrip("/")) + 2))


def extract_date_from_path(days: DayRange | None = None) -> Column:
    """Extract the last date in the `path` column. If there is none, use `days` if it is a single day, or else fail."""
    if days is not None and days.start == days.last:
        return F.ifnull(extract_last_date("path"), F.lit(days.start))
    return F.ifnull(
        extract_last_date("path"),
        F.raise_error(F.concat(F.lit("no date in the path "), "path")),
    )


def read_file(uri: str) -> bytes:
    """Read a file on an executor. A file deleted after listing is read as empty, so it is reported downstream."""
    try:
        with open_packed(None, uri) as stream:
            return stream.read()
    except FileNotFoundError:
        return b""


def read_extents(extents: Iterable[Mapping]) -> bytes:
    """Read and concatenate byte ranges of files (`uri`, `start`, `length`). Runs on executors."""
    chunks = []
    for extent in extents:
        with open_packed(None, extent["uri"]) as stream:
            chunks.append(stream.read_at(extent["length"], extent["start"]))
    return b"".join(chunks)


def open_packed(content: bytes | None, uri: str | None) -> pa.NativeFile:
    """Open an archive from `content` stored in a table, or else stream it from `uri`. Runs on executors."""
    if content is not None:
        return pa.BufferReader(content)
    file_system, path = get_task_file_system(uri)
    return file_system.open_input_file(path)


def to_arrow_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows whose last value is a string or bytes into size-bounded Arrow batches. Runs on executors."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[-1] or "") + 64
        if size >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*batch)), schema=schema)
            batch, size = [], 0
    if batch:
        yield pa.record_batch(list(zip(*batch)), schema=schema)


def _list_children(directories_df: DataFrame) -> DataFrame:
    return directories_df.mapInArrow(_list_folders, from_arrow_schema(_LISTING_SCHEMA))


def _list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uris = (uri for batch in batches for uri in batch["path"].to_pylist())
    return to_arrow_batches(
        (entry for uri in uris for entry in _iter_entries(uri)), _LISTING_SCHEMA
    )


def _iter_entries(uri: str) -> Iterator[tuple]:
    """Yield the direct children of the directory at `uri`, or the file itself if `uri` is a file."""
    file_system, path = get_task_file_system(uri)
    if (file_info := file_system.get_file_info(path)).is_file:
        yield False, file_info.size, file_info.mtime, uri
        return
    for entry in file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        yield entry.type == fs.FileType.Directory, entry.size, entry.mtime, f"{uri.rstrip('/')}/{entry.base_name}"
