"""Readers for published CSV releases. Every field is read as a string.

A release is either a single file or a directory of part files named after the release.
"""

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from aeroledger import schemas
from aeroledger.functions.times import DATE_PATTERN
from aeroledger.sinks.commits import CommitLog
from aeroledger.sources.csv_ranges import QUOTING, read_csv, read_header
from aeroledger.sources.files import list_files, with_content
from aeroledger.sources.tables import is_table
from aeroledger.storage import COMMITS, DRAFT_FOLDERS, VERSIONS, Location
from aeroledger.workspace import materialize

LATEST_SUFFIX = "_latest"

_CSV_SUFFIX_PATTERN = r"\.csv(?:\.gz)?"
_AIRFRAME_COLUMNS = ("time_text", "icao", *schemas.IDENTITY_COLUMNS)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return Spark's built-in CSV reader, configured for a single release written by this library."""
    return spark.read.format("csv").options(header=True, multiLine=True, **QUOTING)


def resolve_release(spark: SparkSession, path: str) -> str:
    """Resolve a release's physical path. FOLDER/DATASET_latest picks the latest end date, then the earliest start."""
    directory, _, name = path.rpartition("/")
    directory = directory or "."
    commits = CommitLog(spark, directory)
    if name.endswith(LATEST_SUFFIX):
        pattern = re.compile(
            rf"{re.escape(name.removesuffix(LATEST_SUFFIX))}_{DATE_PATTERN}_({DATE_PATTERN}){_CSV_SUFFIX_PATTERN}"
        )
        names = sorted({*Location(spark, directory).children(), *commits.entries})
        if not (matches := list(filter(None, map(pattern.fullmatch, names)))):
            raise FileNotFoundError(f"there is no release for {path}")
        name = max(matches, key=lambda match: match[1]).string
        path = f"{directory}/{name}"
    return (
        f"{directory}/{VERSIONS}/{commits[name].version}/{name}"
        if commits[name].version
        else path
    )


def list_release_parts(spark: SparkSession, path: str) -> DataFrame:
    """List the `path`, `size` and release `file_path` of every CSV file under `path`, including hidden files.

    In a versioned directory, only the release versions referenced by the latest commit are listed.
    """
    files_df = list_files(
        Location(spark, path),
        rf"(?s).*{_CSV_SUFFIX_PATTERN}|\d+\.json",
        skip=DRAFT_FOLDERS,
    )
    parts_df = files_df.filter(F.col("path").rlike(rf"{_CSV_SUFFIX_PATTERN}\z")).select(
        F.regexp_replace("path", rf"({_CSV_SUFFIX_PATTERN})/part-[^/]*\z", "$1").alias(
            "file_path"
        ),
        "path",
        "size",
    )
    is_versioned = F.substr("path", F.lit(len(Location(spark, path).uri))).contains(
        f"/{VERSIONS}/"
    )
    if parts_df.filter(is_versioned).isEmpty():
        return parts_df

    commit_files_df = files_df.withColumn(
        "folder", F.regexp_extract("path", rf"(?s)(.*)/{COMMITS}/\d+\.json\z", 1)
    )
    entries = F.from_json(
        F.col("content").cast("string"), "entries map<string, struct<version string>>"
    )["entries"]
    current_releases_df = (
        with_content(
            commit_files_df.filter("folder != ''")
            .groupBy("folder")
            .agg(F.max("path").alias("path"))
        )
        .select("folder", F.explode(entries))
        .select(
            F.concat_ws("/", "folder", F.lit(VERSIONS), "value.version", "key").alias(
                "file_path"
            )
        )
    )
    return materialize(
        parts_df.filter(~is_versioned).union(
            parts_df.join(current_releases_df, "file_path", "left_semi")
        )
    )


def scan_release(spark: SparkSession, path: str) -> DataFrame:
    """Read any release as `file_path`, `line_no` and the columns named in the header of its largest part."""
    parts_df = list_release_parts(spark, resolve_release(spark, path))
    largest_part_path = parts_df.agg(F.max_by("path", "size")).first()[0]
    if not (header := largest_part_path and read_header(largest_part_path)):
        raise FileNotFoundError(f"{path} holds no CSV with a header")
    return read_csv(parts_df, header)


def scan_airframe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ADS-B releases under `path`, treating empty fields as null and dropping all header lines.

    Rows read from CSV files are ordered by release and line number.
    """
    if is_table(path):
        return spark.read.schema(schemas.AIRFRAME_RELEASES).parquet(path)
    raw_df = read_csv(
        list_release_parts(spark, path), list(schemas.RELEASE_HEADER.values())
    )
    # Files that were concatenated byte for byte contain repeated header lines.
    return raw_df.filter("NOT (`time` <=> 'time' AND icao <=> 'icao')").toDF(
        "file_path", "line_no", *_AIRFRAME_COLUMNS
    )


def scan_release_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read only the first column of a newly written release, for counting its data rows."""
    return csv_reader(spark).schema("first_cell string").load(path)


def scan_release_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct `file_path` of the releases under `path`, without opening them."""
    parts_df = (
        spark.read.schema("file_path string").parquet(path)
        if is_table(path)
        else list_release_parts(spark, path)
    )
    return parts_df.select("file_path").distinct()
