"""Write many files with names derived from the data, which Spark's built-in writers do not support."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.evaluation import let
from aeroledger.storage import Location, get_task_file_system

# Maximum size of a content slice sent to Python, which limits a 10,000-row Arrow batch to about 10 MB.
SLICE_BYTES = 1024


def write_named_files(
    df: DataFrame,
    output_dir: str,
    order_by: Sequence[str] = (),
    names_df: DataFrame | None = None,
) -> None:
    """Write one file per `name` under `output_dir`, concatenating its rows' text or binary `content` in `order_by` order.

    If two consecutive rows both have a `separator`, it is written between them. Rows are streamed in slices, so Python
    never holds a whole file or row in memory. Each file is renamed into place once complete, so task retries and reruns
    are idempotent. If `names_df` is given, only the files whose `name` appears in it are written.
    """
    root = Location(df.sparkSession, output_dir)
    root.make_folder()

    sorted_df = _partition_by_file(df, names_df).sortWithinPartitions("name", *order_by)
    separator_expr = "separator" if "separator" in df.columns else "NULL"
    offsets_expr = f"sequence(1, greatest(length(whole), 1), {SLICE_BYTES})"
    slices_expr = let(
        "whole",
        "binary(content)",
        f"transform({offsets_expr}, at -> substring(whole, at, {SLICE_BYTES}))",
    )
    slices_df = sorted_df.selectExpr(
        "name",
        f"binary({separator_expr}) AS separator",
        f"posexplode({slices_expr}) AS (place, content)",
    )
    slices_df.mapInArrow(partial(_write_slices, root.uri), "name string").write.format(
        "noop"
    ).mode("append").save()


def _partition_by_file(df: DataFrame, names_df: DataFrame | None) -> DataFrame:
    """Filter to the files to be written and colocate all rows of each file in one partition."""
    # Spark eliminates a repartition that its input appears to satisfy, and AQE may then redistribute that input,
    # splitting one file across two tasks. No input is partitioned by this hash, so the shuffle always runs.
    name_hash = F.xxhash64("name")
    if names_df is None:
        return df.repartition(name_hash)
    # The join reuses this shuffle, and each task holds only the names in its own partition. Use an inner join
    # because Spark would push a semi join below the shuffle, where it would need an additional one.
    join_keys = ["_digest", "name"]
    df, keyed_names_df = (
        side.withColumn("_digest", name_hash).repartition(*join_keys)
        for side in (df, names_df.select("name"))
    )
    return df.join(keyed_names_df.distinct().hint("shuffle_hash"), join_keys)


def _write_slices(
    root_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = get_task_file_system(root_uri)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for name, file_rows in groupby(rows, key=itemgetter(0)):
        if ".." in name.split("/"):
            raise ValueError(f"the file name {name!r} leads out of the output folder")
        parent_dir = posixpath.dirname(f"{base_path}/{name}")
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        file_system.create_dir(parent_dir)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            prev_separator = None
            for _, separator, slice_index, content in file_rows:
                stream.write(
                    separator + content
                    if slice_index == 0 and prev_separator and separator
                    else content
                )
                prev_separator = separator
        file_system.move(temp_path, f"{base_path}/{name}")
    yield from ()
