"""CSV release manifests, which let the next release reuse existing part files without parsing them.

RELEASE/_manifest lists the `name`, `size`, `rows` and `sha256` of every part. Tasks copy the parts byte for byte and
verify their checksums while copying, so an append shuffles and formats only new rows but publishes a full release.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aeroledger.functions.text import file_name
from aeroledger.operators.partitioning import repartition_by_keys
from aeroledger.sources.csv_ranges import count_records
from aeroledger.sources.files import list_folder, map_payloads, open_packed
from aeroledger.storage import Location, get_task_file_system

MANIFEST = "_manifest"

_MANIFEST_SCHEMA = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "rows": pa.int64(), "sha256": pa.string()}
)
# These names sort before Spark's own part file names, whether ordered lexicographically or by length first.
_INHERITED_PART_NAME = "part-0-%09d.csv"


def read_manifest(spark: SparkSession, release_path: str) -> DataFrame | None:
    """Return a release's manifest, one row per part file, or None if it has no manifest."""
    location = Location(spark, f"{release_path}/{MANIFEST}/parts")
    return (
        spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(location.uri)
        if location.exists()
        else None
    )


def compute_release_digest(manifest_df: DataFrame) -> str:
    """Return a fingerprint of a release, derived from the row counts and checksums of its parts."""
    checksum_sum = F.sum(
        F.conv(F.substring("sha256", 1, 16), 16, 10).cast("decimal(20, 0)")
    )
    return manifest_df.agg(F.concat_ws("-", F.sum("rows"), checksum_sum)).first()[0]


def finalize_release(staging: Location, previous_release: str | None = None) -> None:
    """Write the manifest for the parts in `staging`, prepending copies of the parts of `previous_release` if given.

    The job fails if the previous release does not exactly match its manifest, so corruption is never propagated.
    """
    parts_df = _list_parts(staging).selectExpr(
        "*", "string(NULL) AS copy", "bigint(NULL) AS rows", "string(NULL) AS sha256"
    )
    if previous_release is not None:
        error_message = F.concat(
            F.lit(f"{previous_release} does not match its manifest in "), "name"
        )
        previous_manifest_df = read_manifest(staging.spark, previous_release).drop(
            "size"
        )
        part_number = F.row_number().over(
            Window.partitionBy("has_rows").orderBy(F.length("name"), "name")
        )
        part_name = F.concat(
            F.format_string(_INHERITED_PART_NAME, part_number),
            F.regexp_extract("name", r"\.gz\z", 0),
        )
        inherited_df = (
            _list_parts(Location(staging.spark, previous_release))
            .join(previous_manifest_df, "name", "full")
            .withColumn(
                "has_rows",
                F.ifnull(
                    F.expr("IF(path IS NULL, NULL, rows > 0)"),
                    F.raise_error(error_message),
                ),
            )
            .where("has_rows")
            .withColumn("name", part_name)
            .withColumn("copy", F.concat(F.lit(f"{staging.uri}/"), "name"))
        )
        parts_df = parts_df.unionByName(inherited_df.drop("has_rows"))
    manifest_df = repartition_by_keys(parts_df, "name").mapInArrow(
        _describe_parts, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    manifest_df.hint("rebalance").write.parquet(f"{staging.uri}/{MANIFEST}/parts")


def check_parts(release: Location, manifest_df: DataFrame) -> DataFrame:
    """Return the `name`, manifest row count (`rows`) and `status` of each actual or expected part of a release.

    The status is 'ok', 'altered', 'missing' or 'unlisted'. Tasks stream and hash the parts without decompressing them.
    """
    files_df = repartition_by_keys(_list_parts(release), "name").withColumnRenamed(
        "path", "found"
    )
    status_expr = """
        CASE
            WHEN found IS NULL THEN 'missing' WHEN sha256 IS NULL THEN 'unlisted'
            WHEN found = sha256 THEN 'ok' ELSE 'altered'
        END AS status
    """
    checksums_df = map_payloads(
        files_df, "found", lambda uri: _digest(uri, None)[1], pa.string()
    )
    return checksums_df.join(manifest_df, "name", "full").selectExpr(
        "name", "rows", status_expr
    )


def _list_parts(release: Location) -> DataFrame:
    return (
        list_folder(release)
        .select(file_name("path").alias("name"), "path")
        .where("startswith(name, 'part-')")
    )


def _describe_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in batch.to_pylist()):
        size, checksum = _digest(part["path"], part["copy"])
        if part["copy"] and checksum != part["sha256"]:
            raise ValueError(f"{part['path']} does not match its manifest")
        row_count = (
            part["rows"] if part["copy"] else max(count_records(part["path"]) - 1, 0)
        )
        yield pa.record_batch(
            [[part["name"]], [size], [row_count], [checksum]], schema=_MANIFEST_SCHEMA
        )


def _digest(uri: str, copy_uri: str | None) -> tuple[int, str]:
    """Return a file's size and SHA-256, optionally copying it to `copy_uri`. The copy is visible only once complete."""
    file_system, target_path = get_task_file_system(copy_uri or uri)
    temp_path = f"{target_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    hasher = hashlib.sha256()
    sink = (
        file_system.open_output_stream(temp_path, compression=None)
        if copy_uri
        else nullcontext()
    )
    with open_packed(None, uri) as source, sink:
        while block := source.read(1 << 20):
            hasher.update(block)
            if copy_uri:
                sink.write(block)
        size = source.tell()
    if copy_uri:
        file_system.move(temp_path, target_path)
    return size, hasher.hexdigest()
