"""Jobs that ingest raw traces into a positions table and publish daily releases.

All jobs write to the same tables, and overwrite only the partitions of the days they process:

    OUTPUT/quarantine/export_date=DAY    rejected files, with the rejection reason
    OUTPUT/positions/export_date=DAY     every decoded point
    OUTPUT/release/parquet/day=DAY       one identity per aircraft, ordered by time and code
    OUTPUT/release/csv/day=DAY           the same rows as gzip CSV

A versioned output uses different paths, which `open_day_store` resolves.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger import schemas
from aeroledger.adsb import consolidation, releases, traces
from aeroledger.days import (
    compute_day_digests,
    collect_distinct_days,
    resolve_day_range,
)
from aeroledger.sinks.csv_releases import write_airframe_release
from aeroledger.sinks.day_store import NO_INPUT_DIGEST, DayStore
from aeroledger.sinks.folders import (
    ProgressTracker,
    retire,
    write_partitions,
    write_table,
)
from aeroledger.sources.tables import scan_parquet_parts
from aeroledger.sources.traces import list_traces, scan_trace_archives, unpack_archives
from aeroledger.storage import Location
from aeroledger.workspace import materialize

DAYS_PER_CHUNK = 7

TABLES = {
    "release/csv": "day",
    "release/parquet": "day",
    "quarantine": "export_date",
    "positions": "export_date",
}

# The partition directory that Spark uses for rows with a null export date.
_NULL_DATE_PARTITION = "export_date=__HIVE_DEFAULT_PARTITION__"


def open_day_store(
    spark: SparkSession, output: str, as_of: int | None = None
) -> DayStore:
    """Open the day-partitioned tables in `output`. A versioned output can also be opened `as_of` an earlier commit."""
    return DayStore(spark, output, TABLES, as_of)


def read_released_rows(
    store: DayStore, days: Iterable[date], **extra: str
) -> DataFrame:
    """Read the aircraft-day rows released for `days`, plus any `extra` columns given as name=type."""
    column_types = dict.fromkeys(schemas.RELEASE_HEADER.values(), "string") | {
        "time": "timestamp"
    }
    release_df = store.read(
        "release/parquet", schemas.to_ddl({"day": "date"} | column_types | extra), days
    )
    return release_df.selectExpr(
        "day",
        *(f"`{header}` AS {name}" for name, header in schemas.RELEASE_HEADER.items()),
        *extra,
    )


def quarantine_traces(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate every trace file, quarantine the rejected ones, and return the validation results for all files."""
    validated_traces = traces.screen_traces(list_traces(spark, source))
    results = materialize(
        validated_traces.select("file_path", "export_date", "code", "verdict", "points")
    )
    days = collect_distinct_days(results, "export_date")
    write_partitions(
        traces.rejected_files(results), f"{output}/quarantine", "export_date", days
    )
    return results


def release_days(
    spark: SparkSession,
    source: str,
    output: str,
    day: date | None = None,
    start: date | None = None,
    end: date | None = None,
    feed: str = traces.DEFAULT_FEED,
    days_per_chunk: int = DAYS_PER_CHUNK,
) -> DataFrame:
    """Publish the release for one day, for the days in [start, end), or for every export found in `source`.

    Days are processed in chunks. Rerunning an interrupted request resumes with the days that are unfinished or whose
    files have since changed. Days without trace files are left untouched. Returns the rows of the written releases.
    """
    day_range = resolve_day_range(day, start, end)
    store = open_day_store(spark, output)
    trace_files = list_traces(spark, source, day_range)
    digests = compute_input_digests(trace_files)
    progress = ProgressTracker(
        spark,
        output,
        f"release_{day_range.start}_{day_range.end}" if day_range else "release",
    )
    for chunk in batched(
        progress.unfinished(digests, store.outdated(digests)), days_per_chunk
    ):
        publish_days(store, trace_files, {day: digests[day] for day in chunk}, feed)
        progress.note(chunk)
    progress.close()
    return read_released_rows(store, digests)


def correct_days(
    spark: SparkSession,
    source: str,
    output: str,
    day: date | None = None,
    start: date | None = None,
    end: date | None = None,
    feed: str = traces.DEFAULT_FEED,
    days_per_chunk: int = DAYS_PER_CHUNK,
) -> DataFrame:
    """Rebuild only the days whose trace files were added, replaced or deleted since they were published.

    A day with no remaining files has its output removed, so pass a range if `source` retains only recent days. No
    checkpoint is needed: after an interruption, the next run detects the days that are still outdated. Returns a
    per-day report, also written to OUTPUT/corrections, of whether this run `rebuilt` the day and how its release changed.
    """
    day_range = resolve_day_range(day, start, end)
    store = open_day_store(spark, output)
    trace_files = list_traces(spark, source, day_range)
    digests = dict.fromkeys(
        store.days(day_range), NO_INPUT_DIGEST
    ) | compute_input_digests(trace_files)
    outdated_days = store.outdated(digests)
    unchanged_counts = (
        read_released_rows(store, digests.keys() - outdated_days).groupBy("day").count()
    )
    diff_counts = {
        day: (count, count, 0, 0, 0) for day, count in unchanged_counts.collect()
    }
    for chunk in batched(outdated_days, days_per_chunk):
        before = materialize(read_released_rows(store, chunk))
        after = publish_days(
            store, trace_files, {day: digests[day] for day in chunk}, feed
        )
        diff_counts |= {
            row.day: row[1:]
            for row in releases.compare_releases(before, after).collect()
        }

    report = [
        (
            day,
            day in outdated_days,
            *diff_counts.get(day, (0,) * len(releases.DIFF_CONDITIONS)),
        )
        for day in sorted(digests)
    ]
    schema = schemas.to_ddl(
        {"day": "date", "rebuilt": "boolean"}
        | dict.fromkeys(releases.DIFF_CONDITIONS, "bigint")
    )
    return write_table(
        spark.createDataFrame(report, schema).coalesce(1), f"{output}/corrections"
    )


def ingest_archives(
    spark: SparkSession,
    source: str,
    output: str,
    day: date | None = None,
    start: date | None = None,
    end: date | None = None,
    feed: str = traces.DEFAULT_FEED,
    days_per_chunk: int = DAYS_PER_CHUNK,
    changed_only: bool = False,
) -> DataFrame:
    """Unpack, decode and consolidate each archive independently, so that a bad archive does not affect the others.

    Days are processed in chunks. Rerunning an interrupted request resumes with the days that are unfinished or whose
    archives have since changed. With `changed_only`, days already built from the same archives are skipped.
    Returns one row per archive and aircraft across all days, with the aircraft's number of `points` on that day.
    """
    day_range = resolve_day_range(day, start, end)
    store = open_day_store(spark, output)
    archives = scan_trace_archives(spark, source, day_range)
    digests = compute_day_digests(archives.drop("uri"), "export_date")
    outdated_days = store.outdated(digests)
    progress = ProgressTracker(
        spark,
        output,
        f"archives_{day_range.start}_{day_range.end}" if day_range else "archives",
    )
    for chunk in batched(
        outdated_days if changed_only else progress.unfinished(digests, outdated_days),
        days_per_chunk,
    ):
        publish_archives(store, archives, {day: digests[day] for day in chunk}, feed)
        progress.note(chunk)
    progress.close()
    release_df = read_released_rows(
        store, digests, archive_name="string", points="bigint"
    )
    return release_df.select("archive_name", "day", *schemas.RELEASE_HEADER, "points")


def publish_archives(
    store: DayStore, archives: DataFrame, digests: Mapping[date, str], feed: str
) -> None:
    """Rebuild all output for the days in `digests` from their `archives`."""
    validated_traces = traces.validate_documents(
        unpack_archives(archives.filter(F.col("export_date").isin(*digests)))
    )
    group_keys = [*consolidation.AIRCRAFT_DAY, "archive_name"]
    with store.replacing(digests) as staging:
        positions = write_decoded_traces(
            validated_traces,
            staging["positions"],
            staging["quarantine"],
            feed,
            origin=["archive_name"],
        )
        identity_counts = consolidation.count_identity_observations(
            consolidation.filter_to_export_day(positions), group_keys
        )
        best_identities = materialize(
            consolidation.order_airframes(
                consolidation.select_best_identity(identity_counts, group_keys)
            )
        )
        write_airframe_release(
            best_identities,
            staging["release/parquet"],
            staging["release/csv"],
            "archive_name",
            "points",
        )


def compute_input_digests(listed: DataFrame) -> dict[date, str]:
    """Compute a digest of each day's trace files: path, size and timestamp for raw files, full content for tables."""
    return compute_day_digests(
        traces.filter_trace_files(listed).drop("uri", "extents"), "export_date"
    )


def publish_days(
    store: DayStore, listed: DataFrame, digests: Mapping[date, str], feed: str
) -> DataFrame:
    """Rebuild all output for the days in `digests` from their `listed` files, and return the released rows."""
    validated_traces = traces.screen_traces(
        listed.filter(F.col("export_date").isin(*digests))
    )
    with store.replacing(digests) as staging:
        positions = write_decoded_traces(
            validated_traces, staging["positions"], staging["quarantine"], feed
        )
        airframe_days = materialize(
            consolidation.order_airframes(
                consolidation.consolidate_airframes(positions)
            )
        )
        write_airframe_release(
            airframe_days, staging["release/parquet"], staging["release/csv"]
        )
    return airframe_days


def write_positions(
    positions: DataFrame, table_path: str, days: Sequence[date] = ()
) -> None:
    """Write positions as Parquet partitioned by export date, overwriting those partitions and any other `days`."""
    write_partitions(positions, table_path, "export_date", days)


def write_decoded_traces(
    validated_traces: DataFrame,
    positions: str,
    quarantine: str,
    feed: str,
    origin: Sequence[str] = (),
) -> DataFrame:
    """Write new positions and quarantine tables, partitioned by export date, and return the stored positions.

    To parse the documents only once without caching them, rejections are written in the same pass as the positions.
    They land in the null-date partition, which is then rewritten as the quarantine table.
    """
    spark = validated_traces.sparkSession
    schema = ", ".join([schemas.POSITIONS, *(f"{name} string" for name in origin)])
    traces.explode_traces_with_rejections(
        validated_traces, feed, origin
    ).write.partitionBy("export_date").parquet(positions)
    null_partition = Location(spark, positions) / _NULL_DATE_PARTITION
    rejected = traces.extract_rejections(
        scan_parquet_parts(spark, null_partition.uri, schema), origin
    )
    rejected.hint("rebalance", "export_date").write.partitionBy("export_date").parquet(
        quarantine
    )
    retire(null_partition)
    return scan_parquet_parts(spark, positions, schema)
