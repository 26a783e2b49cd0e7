"""Jobs that update fleet catalogs, their change logs and their reports.

OUTPUT/catalogs/AIRLINE.json           the catalogs, which can be the input of the next run
OUTPUT/catalogs/_twins                 match markers for entries with duplicate registrations
OUTPUT/changes/AIRLINE-changes.json    the changes detected by a run
OUTPUT/change_log                      all history items as a table
OUTPUT/reports/{types,layouts,wifi}    the reports as tables
OUTPUT/markdown/AIRLINE.md             the reports as Markdown pages
OUTPUT/failed_airlines                 airlines skipped because one of their documents is unreadable
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.days import ONE_DAY, DayRange
from aeroledger.fleet import reports, twins, update
from aeroledger.fleet.catalogs import catalog_entries, order_fleet
from aeroledger.fleet.documents import with_stored_text, with_updated_text
from aeroledger.fleet.markdown import render_page_blocks
from aeroledger.fleet.sightings import extract_sightings, tracked_sightings
from aeroledger.session import run_concurrently
from aeroledger.sinks.catalogs import write_airline_files, write_catalogs, write_changes
from aeroledger.sinks.folders import retire, write_table
from aeroledger.sources.fleet import (
    list_flight_pages,
    scan_carriers,
    scan_catalogs,
    scan_flight_pages,
)
from aeroledger.sources.tables import is_table
from aeroledger.storage import Location
from aeroledger.workspace import materialize

log = logging.getLogger(__name__)

BOOTSTRAP_DAYS = 7

REPORTS = {
    "types": reports.fleet_by_type,
    "layouts": reports.fleet_by_configuration,
    "wifi": reports.wifi_rollup,
}

# An optional lookup table of `airline`, `name` and `country`, given as a DataFrame or a path.
Carriers = DataFrame | str | None


class FleetUpdateData(NamedTuple):
    """The `pages`, `catalogs` and match markers (`marks`) of valid airlines, plus the errors of `failed` airlines."""

    pages: DataFrame
    catalogs: DataFrame
    marks: DataFrame | None
    failed: DataFrame

    def updated_entries(
        self, run_time: datetime, keep_matches: bool = False
    ) -> DataFrame:
        """Return the result of `upsert_catalog`. With `keep_matches`, previously matched duplicates match again."""
        entries = catalog_entries(self.catalogs)
        fleet = self.catalogs
        if keep_matches and self.marks is not None:
            entries = fleet = twins.order_matched_duplicates_last(entries, self.marks)
        replayed = update.replay_sightings(
            tracked_sightings(self.pages), fleet, self.marks
        )
        return update.upsert_catalog(entries, replayed, run_time)


@dataclass(frozen=True)
class FleetInput:
    """Input paths for an update (flight `pages`, optional `catalogs`), with optional `airlines` and `days` filters."""

    pages: str
    catalogs: str | None = None
    airlines: Sequence[str] | None = None
    days: DayRange | None = None

    def read(self, spark: SparkSession, output: str | None = None) -> FleetUpdateData:
        """Read the pages and catalogs, excluding any airline that has an unreadable document.

        Excluded airlines are logged and, if `output` is given, written to OUTPUT/failed_airlines.
        """
        tables = [
            scan_flight_pages(spark, self.pages, self.days),
            scan_catalogs(spark, self.catalogs, verbatim=True),
        ]
        if self.airlines is not None:
            tables = [
                table.filter(F.col("airline").isin(list(self.airlines)))
                for table in tables
            ]
        return _prepare_update_data(
            *map(_materialize_if_raw, tables, (self.pages, self.catalogs)),
            self.catalogs,
            output,
        )


def preview_update(spark: SparkSession, source: FleetInput) -> DataFrame:
    """Classify each sighting independently by its effect on the stored catalogs, without writing any output."""
    pages, catalogs, match_markers, _ = source.read(spark)
    return update.classify_sightings(
        tracked_sightings(pages), catalogs, match_markers
    ).selectExpr(
        "airline",
        "flight_date",
        "registration",
        "outcome",
        "changes.property AS changed_properties",
    )


def update_catalogs(
    spark: SparkSession,
    source: FleetInput,
    output: str,
    run_time: datetime,
    carriers: Carriers = None,
) -> DataFrame:
    """Upsert the sightings and write the catalog of every sighted airline. Returns the entries of all airlines.

    Existing documents preserve everything the update does not change, including keys outside the schema. New
    catalogs look up the airline's name and country in `carriers`, where available.
    """
    folder = f"{output}/catalogs"
    entries, headers = _apply_updates(
        source.read(spark, output), run_time, carriers, source.catalogs and folder
    )
    write_catalogs(headers.filter("sighted"), entries, folder, run_time)
    return entries


def bootstrap_catalogs(
    spark: SparkSession,
    pages: str,
    output: str,
    run_time: datetime,
    last_day: date | None = None,
    days: int = BOOTSTRAP_DAYS,
    airlines: Sequence[str] | None = None,
    carriers: Carriers = None,
) -> DataFrame:
    """Build catalogs from scratch using the `days` ending on `last_day`, which defaults to the latest saved day.

    Overwrites these airlines' existing catalogs in `output` and returns the new entries.
    """
    end_day = (
        last_day
        or list_flight_pages(spark, pages).select(F.max("flight_date")).first()[0]
    )
    day_range = end_day and DayRange(end_day - ONE_DAY * (days - 1), end_day + ONE_DAY)
    return update_catalogs(
        spark, FleetInput(pages, None, airlines, day_range), output, run_time, carriers
    )


def export_changes(
    spark: SparkSession, source: FleetInput, output: str, run_time: datetime
) -> DataFrame:
    """Write and return the changes detected by replaying the sightings against the stored catalogs."""
    pages, catalogs, markers, _ = source.read(spark, output)
    changes = materialize(
        update.detect_changes(
            update.replay_sightings(tracked_sightings(pages), catalogs, markers)
        )
    )
    write_changes(changes, f"{output}/changes", run_time)
    return changes


def append_history(
    spark: SparkSession, source: FleetInput, output: str, run_time: datetime
) -> DataFrame:
    """Write and return the full change log: all stored items, followed by detected changes not yet recorded."""
    entries = source.read(spark, output).updated_entries(run_time)
    return write_table(update.change_log(entries), f"{output}/change_log")


def report_stale(
    spark: SparkSession,
    source: FleetInput,
    run_time: datetime,
    days: int = update.STALE_AFTER_DAYS,
) -> DataFrame:
    """Return stored entries that have no sighting and were last seen more than `days` before `run_time`."""
    pages, catalogs, *_ = source.read(spark)
    return update.stale_aircraft(catalogs, extract_sightings(pages), run_time, days)


def export_catalogs(
    spark: SparkSession, catalogs: str, output: str, run_time: datetime
) -> DataFrame:
    """Write the catalogs as sorted documents, then read the entries back and join them to their original positions."""
    valid_catalogs = _load_valid_catalogs(spark, catalogs, output)
    actual_count = F.expr("greatest(size(aircraft.registration), 0)")
    entries, headers = run_concurrently(
        spark,
        lambda: materialize(with_stored_text(catalog_entries(valid_catalogs))),
        lambda: materialize(
            valid_catalogs.withColumn("aircraft_count", actual_count).drop(
                "aircraft", "entry_sources"
            )
        ),
    )
    write_catalogs(headers, entries, f"{output}/catalogs", run_time)
    exported_entries = scan_catalogs(spark, f"{output}/catalogs").selectExpr(
        "airline",
        "aircraft_count",
        "generated_at",
        "posexplode(aircraft) AS (export_index, entry)",
    )
    return order_fleet(entries).join(exported_entries, ["airline", "export_index"])


def publish_report(
    spark: SparkSession, catalogs: str, output: str, report: str
) -> DataFrame:
    """Write and return one of the `REPORTS` for the stored catalogs."""
    return _write_report(_load_valid_catalogs(spark, catalogs, output), output, report)


def publish_markdown(spark: SparkSession, catalogs: str, output: str) -> DataFrame:
    """Render all reports for each stored catalog to OUTPUT/markdown/AIRLINE.md, and return the page blocks."""
    valid_catalogs = _load_valid_catalogs(spark, catalogs, output)
    blocks = materialize(
        render_page_blocks(
            **{name: report(valid_catalogs) for name, report in REPORTS.items()}
        )
    )
    write_airline_files(
        blocks, f"{output}/markdown", ".md", order=["section", "report_pos"]
    )
    return blocks


def refresh_fleets(
    spark: SparkSession,
    source: FleetInput,
    output: str,
    run_time: datetime,
    carriers: Carriers = None,
) -> DataFrame:
    """Run the recurring refresh: update all catalogs, write those that changed, and rebuild the reports.

    Returns one row per airline with its fleet size and wifi statistics before and after the refresh.
    """
    update_data = source.read(spark, output)
    (entries, headers), stats_before = run_concurrently(
        spark,
        lambda: _apply_updates(update_data, run_time, carriers, f"{output}/catalogs"),
        lambda: materialize(reports.compute_wifi_stats(update_data.catalogs)),
    )
    # Add a placeholder row per airline so that airlines with empty catalogs still appear in the reports.
    fleet = entries.unionByName(headers.select("airline"), allowMissingColumns=True)
    refreshed_headers = headers.filter("refreshed")
    type_report, _, wifi_report, _ = run_concurrently(
        spark,
        *(partial(_write_report, fleet, output, name) for name in REPORTS),
        lambda: write_catalogs(
            refreshed_headers, entries, f"{output}/catalogs", run_time
        ),
    )
    return reports.build_refresh_summary(
        stats_before, wifi_report, type_report, refreshed_headers
    )


def refresh_in_place(
    pages: DataFrame, output: str, run_time: datetime, carriers: Carriers = None
) -> tuple[DataFrame, DataFrame]:
    """Apply a micro-batch of pages to OUTPUT/catalogs, then rebuild the reports from the published documents.

    Only the catalogs of airlines in the batch are updated. Returns their headers and the failed airlines.
    """
    spark = pages.sparkSession
    folder = f"{output}/catalogs"
    stored_catalogs = scan_catalogs(
        spark, folder, verbatim=True, airlines=pages.select("airline").distinct()
    )
    update_data = _prepare_update_data(
        pages, materialize(stored_catalogs), folder, output=None
    )
    entries, headers = _apply_updates(
        update_data, run_time, carriers, folder, keep_matches=True
    )
    write_catalogs(headers.filter("refreshed"), entries, folder, run_time)

    published = materialize(scan_catalogs(spark, folder))
    write_tasks = (
        partial(_write_report, published.filter("error IS NULL"), output, name)
        for name in REPORTS
    )
    run_concurrently(
        spark,
        *write_tasks,
        lambda: _split_failed_airlines([update_data.failed, published], output),
    )
    return headers, update_data.failed


def _apply_updates(
    data: FleetUpdateData,
    run_time: datetime,
    carriers: Carriers,
    markers_folder: str | None,
    keep_matches: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the updated entries and headers, persisted with the match markers so the inputs can be overwritten."""
    spark = data.pages.sparkSession
    entries = materialize(
        with_updated_text(data.updated_entries(run_time, keep_matches))
    )
    carrier_lookup = None if carriers is None else scan_carriers(spark, carriers)
    headers, _ = run_concurrently(
        spark,
        lambda: materialize(
            update.catalog_headers(data.catalogs, entries, carrier_lookup)
        ),
        lambda: markers_folder
        and twins.write_match_markers(entries, data.marks, markers_folder),
    )
    return entries, headers


def _prepare_update_data(
    pages: DataFrame, catalogs: DataFrame, folder: str | None, output: str | None
) -> FleetUpdateData:
    pages, catalogs, failures = _split_failed_airlines([pages, catalogs], output)
    markers = (
        None
        if folder is None or is_table(folder)
        else twins.read_match_markers(catalog_entries(catalogs), folder)
    )
    return FleetUpdateData(pages, catalogs, markers, failures)


def _materialize_if_raw(rows: DataFrame, path: str | None) -> DataFrame:
    """Materialize raw documents after parsing. Table scans stay lazy so that column pruning still applies."""
    return rows if path is None or is_table(path) else materialize(rows)


def _load_valid_catalogs(spark: SparkSession, path: str, output: str) -> DataFrame:
    return _split_failed_airlines(
        [_materialize_if_raw(scan_catalogs(spark, path, verbatim=True), path)], output
    )[0]


def _write_report(fleet: DataFrame, output: str, name: str) -> DataFrame:
    return write_table(REPORTS[name](fleet), f"{output}/reports/{name}")


def _split_failed_airlines(
    tables: Sequence[DataFrame], output: str | None
) -> list[DataFrame]:
    """Filter out airlines that have an `error` in any table. Returns the filtered tables followed by the errors."""
    errors = [
        table.filter("error IS NOT NULL").select("airline", "error") for table in tables
    ]
    failures = reduce(DataFrame.union, errors)
    if failures.isEmpty():
        if output is not None:
            retire(Location(failures.sparkSession, f"{output}/failed_airlines"))
        return [*tables, failures.limit(0)]
    failures = failures.distinct()
    failures = (
        materialize(failures)
        if output is None
        else write_table(failures, f"{output}/failed_airlines")
    )
    log.warning(
        "left out the airlines of %d unreadable documents, such as: %s",
        failures.count(),
        failures.first().error,
    )
    failed_airlines = failures.select("airline").distinct()
    return [
        *(
            table.filter("error IS NULL").join(failed_airlines, "airline", "left_anti")
            for table in tables
        ),
        failures,
    ]
