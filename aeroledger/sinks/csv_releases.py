"""Write CSV releases, named by dataset and date range.

A release is a folder of part files written in parallel, each with a header row. If the rows are sorted, reading
the parts in file name order preserves that order.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from aeroledger.schemas import RELEASE_HEADER
from aeroledger.session import run_concurrently, create_child_session
from aeroledger.sinks.commits import CommitLog, CommitEntry
from aeroledger.sinks.folders import published
from aeroledger.sinks.release_parts import finalize_release
from aeroledger.sources.csv_releases import resolve_release
from aeroledger.storage import VERSIONS, Location
from aeroledger.workspace import new_output_path

# RFC 4180 quoting, values written verbatim, and timestamps in UTC.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
}


@dataclass(frozen=True)
class Release:
    """A published release: its path, inclusive date range and rows."""

    path: str
    start: date | None
    end: date | None
    rows: DataFrame


def release_name(dataset: str, start: date | None, end: date | None) -> str:
    """Return DATASET_START_END, or DATASET_undated if the date range is unknown."""
    return f"{dataset}_{start}_{end}" if start and end else f"{dataset}_undated"


def airframe_history_path(
    folder: str, start: date | None, end: date | None, prefix: str = ""
) -> str:
    """Return the path under `folder` of the ADS-B release for a date range."""
    return f"{folder}/{prefix}{release_name('adsb', start, end)}.csv.gz"


def write_csv_release(
    rows: DataFrame, path: str, extendable: bool = False, after: str | None = None
) -> str:
    """Publish `rows` to `path`, gzipped if it ends in .gz, and return the resolved path. Empty output has a header.

    An `extendable` release gets a manifest. Passing its path as `after` appends to it: the new release takes over
    its part files.
    """
    spark, columns = rows.sparkSession, rows.columns
    if len({name.lower() for name in columns}) < len(columns):
        # Column names that differ only in case need a case-sensitive session, so pass the rows to one via Parquet.
        staging_path = new_output_path(rows.sparkSession, "handover")
        renamed = rows.toDF(*(f"cell{index}" for index in range(len(columns))))
        renamed.withColumn("place", F.monotonically_increasing_id()).write.parquet(
            staging_path
        )
        session = create_child_session(
            rows.sparkSession, {"spark.sql.caseSensitive": "true"}
        )
        rows = (
            session.read.parquet(staging_path)
            .orderBy("place")
            .drop("place")
            .toDF(*columns)
        )
    with _atomic_release_path(Location(spark, path)) as write_path:
        _csv_writer(rows, gzipped=path.endswith(".gz")).save(write_path)
        if extendable or after:
            finalize_release(Location(spark, write_path), after)
    return resolve_release(spark, path)


def with_release_header(airframe_days: DataFrame, *leading_columns: str) -> DataFrame:
    """Select any `leading_columns`, followed by the nine ADS-B release columns under their published names."""
    return airframe_days.selectExpr(
        *leading_columns,
        *(f"{name} AS `{alias}`" for name, alias in RELEASE_HEADER.items()),
    )


def write_airframe_history(
    airframe_days: DataFrame, path: str, after: str | None = None
) -> str:
    """Publish multiple days of aircraft-day rows as a single extendable CSV release."""
    return write_csv_release(
        with_release_header(airframe_days), path, extendable=True, after=after
    )


def write_airframe_release(
    airframe_days: DataFrame, parquet_path: str, csv_path: str, *extra_columns: str
) -> None:
    """Write daily releases to two new folders, as Parquet and as gzipped CSV, both partitioned by `day`.

    `airframe_days` is read twice and should be materialized in release order. `extra_columns` go to Parquet only.
    """
    release = with_release_header(
        airframe_days, "day", *extra_columns
    ).sortWithinPartitions("day", "time", "icao")
    run_concurrently(
        airframe_days.sparkSession,
        lambda: _csv_writer(release.drop(*extra_columns), gzipped=True)
        .partitionBy("day")
        .save(csv_path),
        lambda: release.write.partitionBy("day").parquet(parquet_path),
    )


@contextmanager
def _atomic_release_path(release: Location) -> Iterator[str]:
    """Yield a path to write to, then publish it as the release by a rename or, in a versioned folder, by a commit."""
    commit_log = CommitLog(release.spark, release.parent.uri)
    if commit_log.is_versioned:
        version = f"v{uuid.uuid4().hex}"
        yield (release.parent / VERSIONS / version / release.name).uri
        commit_log.commit({release.name: CommitEntry(version=version)})
    else:
        with published(release.spark, release.uri) as staging_path:
            yield staging_path


def _csv_writer(rows: DataFrame, gzipped: bool) -> DataFrameWriter:
    return rows.write.format("csv").options(
        **CSV_OPTIONS, compression="gzip" if gzipped else "none"
    )
