"""Build the multi-day ADS-B release by combining releases, appending new days, or backfilling past days.

Releases are named PREFIXadsb_START_END.csv.gz, where `prefix` is empty by default.
"""

import logging
from dataclasses import dataclass
from datetime import date
from itertools import batched
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger import schemas
from aeroledger.adsb import releases
from aeroledger.adsb.consolidation import (
    select_airframe_day_columns,
    consolidate_airframes,
    order_airframes,
)
from aeroledger.adsb.traces import DEFAULT_FEED
from aeroledger.days import (
    compute_day_digests,
    collect_distinct_days,
    filter_by_day_range,
    resolve_day_range,
)
from aeroledger.plans import trace_ingest
from aeroledger.sinks.commits import CommitLog
from aeroledger.sinks.csv_releases import (
    Release,
    airframe_history_path,
    write_airframe_history,
)
from aeroledger.sinks.day_store import NO_INPUT_DIGEST, DayStore
from aeroledger.sinks.folders import ProgressTracker, recover, write_partitions
from aeroledger.sinks.release_parts import read_manifest
from aeroledger.sources.csv_releases import (
    resolve_release,
    scan_airframe_csv,
    scan_release_names,
)
from aeroledger.sources.split_tars import index_members, list_split_tars
from aeroledger.sources.tables import scan_positions
from aeroledger.storage import Location
from aeroledger.workspace import materialize

log = logging.getLogger(__name__)

DAYS_PER_CHUNK = 31


@dataclass(frozen=True)
class _PublishedHistory:
    """A published history at `path`, with the date range covered by its release names."""

    path: str
    prefix: str
    start: date | None
    end: date | None

    @classmethod
    def open(cls, spark: SparkSession, history: str, output: str, prefix: str) -> Self:
        recover(Location(spark, output))
        path = resolve_release(spark, history)
        return cls(
            path,
            prefix,
            *releases.get_date_coverage(scan_release_names(spark, path), prefix),
        )

    def extend(
        self, new_df: DataFrame, output: str, undated_as: date | None = None
    ) -> Release:
        """Publish this history with the aircraft-days after its end date appended."""
        spark = new_df.sparkSession
        new_df = materialize(order_airframes(new_df))
        new_days = collect_distinct_days(new_df, "day")
        covered_days = [day for day in (self.start, self.end, *new_days) if day]
        start = min(covered_days, default=undated_as)
        end = max(covered_days, default=undated_as)
        release_df = releases.append_days(
            releases.concat_releases(scan_airframe_csv(spark, self.path)),
            new_df,
            self.end,
        )

        path = airframe_history_path(output, start, end, self.prefix)
        if (
            not new_days
            and Location(spark, resolve_release(spark, path)).uri
            == Location(spark, self.path).uri
        ):
            return Release(resolve_release(spark, path), start, end, release_df)
        if read_manifest(spark, self.path) is None:
            return Release(
                write_airframe_history(release_df, path), start, end, release_df
            )
        return Release(
            write_airframe_history(
                release_df.filter("appended"), path, after=self.path
            ),
            start,
            end,
            release_df,
        )


def combine_releases(
    spark: SparkSession, source: str, output: str, prefix: str = ""
) -> Release:
    """Concatenate all releases under `source` without deduplicating, naming the result by the dates their names cover."""
    start, end = releases.get_date_coverage(scan_release_names(spark, source), prefix)
    release_df = releases.concat_releases(scan_airframe_csv(spark, source))
    return Release(
        write_airframe_history(
            release_df, airframe_history_path(output, start, end, prefix)
        ),
        start,
        end,
        release_df,
    )


def extend_release(
    spark: SparkSession,
    history: str,
    positions: str,
    output: str,
    undated_as: date | None = None,
    prefix: str = "",
) -> Release:
    """Publish the history, appending the consolidated days after the end date in its name.

    History part files written by these jobs are verified and copied without parsing. Earlier days are never added, even
    if they are missing; use `backfill` for those. `undated_as` is the fallback date for a release with no known dates.
    """
    existing_history = _PublishedHistory.open(spark, history, output, prefix)
    new_positions_df = releases.filter_after_history_end(
        _read_positions(spark, positions), "export_date", existing_history.end
    )
    return existing_history.extend(
        consolidate_airframes(new_positions_df), output, undated_as
    )


def export_to_history(
    spark: SparkSession,
    source: str,
    history: str,
    output: str,
    day: date | None = None,
    start: date | None = None,
    end: date | None = None,
    prefix: str = "",
    feed: str = DEFAULT_FEED,
    days_per_chunk: int = trace_ingest.DAYS_PER_CHUNK,
) -> Release:
    """Run the end-to-end daily job: ingest the split tar exports dated after the history, then release and append them.

    Each new day's positions, quarantined rows and release are written to OUTPUT/daily as in `release_days`. A resumed
    run rebuilds them only if their tar has changed. Corrupt tars are listed in OUTPUT/damaged_tars, and the members
    preceding the corruption are still ingested.
    """
    existing_history = _PublishedHistory.open(spark, history, output, prefix)
    store = trace_ingest.open_day_store(spark, f"{output}/daily")
    tars = list_split_tars(spark, source, resolve_day_range(day, start, end))
    members_df = index_members(
        releases.filter_after_history_end(tars, "export_date", existing_history.end)
    )

    corrupt_tars_df = members_df.filter("damage IS NOT NULL").selectExpr(
        "file_path AS tar_name", "damage", "export_date"
    )
    write_partitions(
        corrupt_tars_df,
        f"{output}/damaged_tars",
        "export_date",
        collect_distinct_days(members_df, "export_date"),
    )
    if example := corrupt_tars_df.first():
        log.warning(
            "%s is %s; see %s/damaged_tars", example.tar_name, example.damage, output
        )

    digests = trace_ingest.compute_input_digests(members_df)
    for chunk in batched(store.outdated(digests), days_per_chunk):
        trace_ingest.publish_days(
            store, members_df, {day: digests[day] for day in chunk}, feed
        )
    return existing_history.extend(
        trace_ingest.read_released_rows(store, digests), output
    )


def backfill(
    spark: SparkSession,
    positions: str,
    output: str,
    day: date | None = None,
    start: date | None = None,
    end: date | None = None,
    days_per_chunk: int = DAYS_PER_CHUNK,
    changed_only: bool = False,
    prefix: str = "",
) -> DataFrame:
    """Rebuild one day, or the days in [start, end), under OUTPUT/days, and publish them as one release.

    With `changed_only`, a day is rebuilt only if its position files have changed since the last build.
    In both modes, an interrupted run resumes with the unfinished or changed days. Returns the release's rows.
    """
    day_range = resolve_day_range(day, start, end)
    if day_range is None:
        raise ValueError("give one date, or a start and an end")
    positions_df = filter_by_day_range(
        _read_positions(spark, positions), "export_date", day_range
    )
    file_fingerprints_df = positions_df.select("export_date", "stamp").distinct()
    digests = dict.fromkeys(day_range.days(), NO_INPUT_DIGEST) | compute_day_digests(
        file_fingerprints_df, "export_date"
    )

    store = DayStore(spark, output, {"days": "day"})
    progress = ProgressTracker(spark, output, f"{day_range.start}_{day_range.end}")
    outdated_days = store.outdated(digests)
    for chunk in batched(
        outdated_days if changed_only else progress.unfinished(digests, outdated_days),
        days_per_chunk,
    ):
        _rebuild_store(store, positions_df, {day: digests[day] for day in chunk})
        progress.note(chunk)

    release_df = select_airframe_day_columns(
        store.read("days", schemas.AIRFRAME_DAYS, digests)
    )
    if digests:
        write_airframe_history(
            order_airframes(release_df),
            airframe_history_path(output, day_range.start, day_range.last, prefix),
        )
    progress.close()
    return release_df


def _rebuild_store(
    store: DayStore, positions: DataFrame, digests: dict[date, str]
) -> None:
    airframe_days_df = consolidate_airframes(
        positions.filter(F.col("export_date").isin(*digests))
    )
    with store.replacing(digests) as staging_paths:
        airframe_days_df.hint("rebalance", "day").write.partitionBy("day").parquet(
            staging_paths["days"]
        )


def _read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read a positions table, or OUTPUT/positions of a versioned output, adding a source file fingerprint as `stamp`."""
    table_location = Location(spark, path)
    commit_log = CommitLog(spark, table_location.parent.uri)
    fingerprint_expr = "xxhash64(_metadata.file_name, _metadata.file_size, _metadata.file_modification_time) AS stamp"
    if (
        table_location.name == "positions"
        and commit_log.number
        and commit_log.is_versioned
    ):
        store = trace_ingest.open_day_store(spark, table_location.parent.uri)
        return store.read(
            "positions", schemas.POSITIONS, store.days(), fingerprint_expr
        )
    return scan_positions(spark, path).selectExpr("*", fingerprint_expr)
