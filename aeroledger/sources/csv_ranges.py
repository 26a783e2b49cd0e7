"""Read each CSV file in parallel, even when quoted fields contain line breaks.

An uncompressed file is split into byte ranges. Each range starts at a line boundary, which is either the start of a
record or inside a quoted field. The first pass computes each range's record count and final quote state for both
initial states. Running sums over the file then give each range its actual initial state and first record number, and
the second pass emits the raw records for Spark to parse. Only range metadata is shuffled.

Gzip is not splittable, so a gzip file is a single range. If it is large, its task only decompresses it and the records
are repartitioned for parsing.
"""

import codecs
import csv
import gzip
import io
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aeroledger.operators.partitioning import (
    repartition_by_keys,
    target_partition_count,
)
from aeroledger.sources.files import to_arrow_batches, open_packed

# Ranges are sized to give every task some input, within these bounds.
MIN_RANGE_BYTES, MAX_RANGE_BYTES = 64, 128 << 20
LARGE_GZIP_BYTES = 64 << 20

# RFC 4180. By default the parser lets NUL escape the escape character, and then drops a NUL that precedes a quote.
QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# A quote opens a quoted field only as the field's first character. Anywhere else it is a literal.
_CELL_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_CELLS_PATTERN = re.compile(rb"%s(?:,%s)*+" % (_CELL_PATTERN, _CELL_PATTERN))
# `from_csv` treats this Unicode noncharacter as the end of the record unless it is quoted.
_FALSE_EOF_MARKER = "\uffff".encode()

_RECORDS_SCHEMA = pa.schema(
    {"file_path": pa.string(), "line_no": pa.int64(), "record": pa.binary()}
)
_RANGE_STATS_FIELDS = {"records": "array<bigint>", "ends_inside": "array<boolean>"}


def read_csv(files: DataFrame, header: Sequence[str]) -> DataFrame:
    """Read `files` (`file_path`, `path`, `size`) in order, returning `file_path`, `line_no` and each field as a string.

    Files that share a `file_path` are parts of one logical file, ordered by path length and then by path. Its rows are
    numbered from 1, excluding blank lines and each part's header. A header that differs from `header` is an error.
    """
    max_gzip_size = F.max(F.when(F.col("path").endswith(".gz"), F.col("size")))
    total_size, max_gzip_size = (
        size or 0 for size in files.agg(F.sum("size"), max_gzip_size).first()
    )
    num_partitions = max(
        target_partition_count(files), math.ceil(total_size / MAX_RANGE_BYTES)
    )
    order = ["file_path", F.length("path"), "path", "begin"]
    ranges_df = _with_range_offsets(
        _split_into_ranges(
            files, max(math.ceil(total_size / num_partitions), MIN_RANGE_BYTES)
        ),
        order[1:],
    )
    sorted_df = ranges_df.repartitionByRange(
        num_partitions, *order
    ).sortWithinPartitions(*order)
    records_df = sorted_df.mapInArrow(
        partial(_hand_out, list(header)), from_arrow_schema(_RECORDS_SCHEMA)
    )
    if max_gzip_size > LARGE_GZIP_BYTES:
        records_df = records_df.repartitionByRange(
            num_partitions, "file_path", "line_no"
        ).sortWithinPartitions("file_path", "line_no")

    schema = ", ".join(f"cell{index} string" for index in range(len(header)))
    fields = F.from_csv(
        F.col("record").cast("string"), schema, QUOTING | {"lineSep": "\n"}
    )
    return records_df.select("file_path", "line_no", F.inline(F.array(fields))).toDF(
        "file_path", "line_no", *header
    )


def read_header(uri: str) -> list[str]:
    """Return the fields of a file's first record, or an empty list if the file is empty."""
    return _parse_cells(next(_iter_records(_iter_lines(uri)), b""))


def count_records(uri: str) -> int:
    """Count the records in a file, including the header. Runs on executors."""
    return sum(1 for _ in _iter_records(_iter_lines(uri)))


def _split_into_ranges(files: DataFrame, range_size: int) -> DataFrame:
    """Split files into byte ranges with `begin` and `end` offsets. `end` is null for the last range of a file."""
    last_offset_expr = "IF(endswith(path, '.gz'), 0, greatest(size - 1, 0))"
    starts_df = files.selectExpr(
        "file_path",
        "path",
        f"{last_offset_expr} AS last",
        f"explode(sequence(0, {last_offset_expr}, {range_size})) AS begin",
    )
    return starts_df.selectExpr(
        "* EXCEPT (last)",
        f"IF(begin + {range_size} > last, NULL, begin + {range_size}) AS end",
    )


def _with_range_offsets(ranges_df: DataFrame, order: Sequence) -> DataFrame:
    """Add each range's initial quote state (`begins_inside`) and row offset in its logical file (`rows_before`)."""
    file_window = Window.partitionBy("file_path").orderBy(*order)
    input_df = repartition_by_keys(
        ranges_df.withColumn(
            "is_followed", F.lead("path").over(file_window).isNotNull()
        ),
        "path",
        "begin",
    )
    output_schema_df = input_df.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in _RANGE_STATS_FIELDS.items()
        }
    )

    # A range preserves the quote state, flips it, or resets it to a fixed value. The state is therefore the parity of
    # the ranges that go from unquoted to quoted, counted from the most recent reset.
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    flip_count = F.coalesce(
        F.count_if(F.col("ends_inside")[0]).over(preceding_window), F.lit(0)
    )
    flips_at_reset = F.max(
        F.expr("IF(ends_inside[0] = ends_inside[1], turns, 0)")
    ).over(preceding_window)
    return (
        input_df.mapInArrow(_compute_range_stats, output_schema_df.schema)
        .withColumn("turns", flip_count)
        .withColumn(
            "begins_inside",
            (F.col("turns") - F.coalesce(flips_at_reset, F.lit(0))) % 2 == 1,
        )
        .withColumn(
            "rows_before",
            F.coalesce(
                F.sum(F.expr("records[int(begins_inside)]")).over(preceding_window),
                F.lit(0),
            ),
        )
    )


def _compute_range_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute how many rows start in each range and its final quote state, for both an unquoted and a quoted start."""
    for batch in batches:
        record_counts, end_states = [], []
        for byte_range in batch.to_pylist():
            counts, quote_states = [0, 0], [False, byte_range["begin"] > 0]
            for offset, line in (
                _iter_lines(byte_range["path"], byte_range["begin"])
                if byte_range["is_followed"]
                else ()
            ):
                if byte_range["end"] is not None and offset >= byte_range["end"]:
                    break
                for index, in_quotes in enumerate(quote_states):
                    counts[index] += not in_quotes and bool(line.rstrip(b"\r\n"))
                    quote_states[index] = _ends_inside_quotes(line, in_quotes)
            record_counts.append(
                [max(count - (byte_range["begin"] == 0), 0) for count in counts]
            )
            end_states.append(
                [
                    in_quotes and byte_range["end"] is not None
                    for in_quotes in quote_states
                ]
            )
        stats_columns = pa.array(record_counts, pa.list_(pa.int64())), pa.array(
            end_states, pa.list_(pa.bool_())
        )
        yield pa.record_batch(
            [*batch.columns, *stats_columns],
            names=[*batch.schema.names, *_RANGE_STATS_FIELDS],
        )


def _hand_out(
    header: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_range(byte_range: dict) -> Iterator[tuple]:
        records = _iter_records(
            _iter_lines(byte_range["path"], byte_range["begin"]),
            byte_range["begins_inside"],
            byte_range["end"],
        )
        if byte_range["begin"] == 0 and (
            actual_header := _parse_cells(next(records, b""))
        ) not in ([], header):
            raise ValueError(
                f"{byte_range['path']} has the header {actual_header}, not {header}"
            )
        for line_no, record in enumerate(records, start=byte_range["rows_before"] + 1):
            yield byte_range["file_path"], line_no, (
                _quote_all_cells(record) if _FALSE_EOF_MARKER in record else record
            )

    return to_arrow_batches(
        (
            row
            for batch in batches
            for byte_range in batch.to_pylist()
            for row in read_range(byte_range)
        ),
        _RECORDS_SCHEMA,
    )


def _iter_lines(uri: str, begin: int = 0) -> Iterator[tuple[int, bytes]]:
    """Yield `(offset, line)` for each line that starts at or after byte offset `begin`."""
    with open_packed(None, uri) as raw_stream:
        stream = io.BufferedReader(
            gzip.open(raw_stream) if uri.endswith(".gz") else raw_stream, 1 << 20
        )
        offset = stream.seek(begin - 1) + len(stream.readline()) if begin else 0
        for line in stream:
            yield offset, line if offset else line.removeprefix(codecs.BOM_UTF8)
            offset += len(line)


def _iter_records(
    lines: Iterable[tuple[int, bytes]], in_quotes: bool = False, end: int | None = None
) -> Iterator[bytes]:
    """Yield the records that start before byte offset `end`, without their trailing line break."""
    buffer = []
    for offset, line in lines:
        if not buffer and end is not None and offset >= end:
            return
        if buffer or not in_quotes:
            buffer.append(line)
        in_quotes = _ends_inside_quotes(line, in_quotes)
        if not in_quotes:
            if record := b"".join(buffer).rstrip(b"\r\n"):
                yield record
            buffer = []
    if buffer:
        raise ValueError(f"a quoted cell is never closed: {buffer[0][:200]!r}")


def _ends_inside_quotes(line: bytes, in_quotes: bool) -> bool:
    return (
        not _COMPLETE_CELLS_PATTERN.fullmatch(b'"' + line if in_quotes else line)
        if b'"' in line
        else in_quotes
    )


def _quote_all_cells(record: bytes) -> bytes:
    fields = re.findall(b"(%s)," % _CELL_PATTERN, record + b",")
    return b",".join(
        field if field.startswith(b'"') else b'"%s"' % field.replace(b'"', b'""')
        for field in fields
    )


def _parse_cells(record: bytes) -> list[str]:
    return next(csv.reader([record.decode(errors="replace")]))
