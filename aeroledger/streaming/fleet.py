"""Streaming jobs that update fleet catalogs from flight pages, either as a live table or as the published documents."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroledger import schemas
from aeroledger.fleet import aircraft_state, update
from aeroledger.fleet.catalogs import catalog_entries
from aeroledger.fleet.sightings import tracked_sightings
from aeroledger.operators.partitioning import repartition_by_keys
from aeroledger.plans import fleet_refresh
from aeroledger.session import run_concurrently, create_child_session
from aeroledger.sources.fleet import list_flight_pages, read_flight_pages, scan_catalogs
from aeroledger.sources.tables import is_table, stream_table
from aeroledger.streaming.arrivals import stream_new_files
from aeroledger.streaming.batches import (
    ROCKSDB_SETTINGS,
    BatchTable,
    KeyedTable,
    process_available_batches,
)
from aeroledger.workspace import materialize

ENTRIES_SCHEMA = f"airline string, entry_index int, entry {schemas.CATALOG_ENTRY}"

CHANGES_SCHEMA = """
    airline string, registration string, change_date date, property string, old_value string, new_value string,
    source string
"""

_FILE_IDENTITY_COLUMNS = ("path", "size", "modified_at")
_PAGES_SCHEMA = f"{schemas.FLIGHT_PAGES}, error string, path string, size bigint, modified_at timestamp"


def stream_catalog(
    spark: SparkSession,
    source: str,
    catalogs: str | None,
    output: str,
    run_time: datetime,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Seed OUTPUT/catalog from `catalogs`, then upsert each batch's entries and append its changes to OUTPUT/changes.

    The first stream aggregates pages into daily sightings, regardless of how many flights an aircraft has. The second
    applies them to per-aircraft state in RocksDB, so a batch never reads or shuffles the catalog. Days must arrive in
    order, with all pages for an airline and day together; duplicates may arrive at any time. Returns the current
    `entry` and the `changes_emitted` count for each airline and registration.
    """
    catalog = KeyedTable(f"{output}/catalog", ENTRIES_SCHEMA, _get_latest_entries)
    events = BatchTable(f"{output}/events", aircraft_state.EVENT_SCHEMA)
    change_feed = BatchTable(f"{output}/changes", CHANGES_SCHEMA)
    if not events.batch_ids(spark):
        # The stored catalogs are read only once, so fail at startup if any is unreadable.
        stored_catalogs = scan_catalogs(spark, catalogs).filter(
            "assert_true(error IS NULL, error) IS NULL"
        )
        catalog.snapshots.seed(catalog_entries(stored_catalogs))
        events.seed(aircraft_state.build_initial_events(catalog.current(spark)))

    def write_sighting_events(pages: DataFrame, batch_id: int) -> None:
        events.write(
            aircraft_state.build_sighting_events(tracked_sightings(pages), batch_id),
            batch_id,
        )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates.hint("rebalance"))
        run_concurrently(
            updates.sparkSession,
            lambda: change_feed.write(
                aircraft_state.explode_new_changes(updates), batch_id
            ),
            lambda: catalog.upsert(
                updates.select("airline", "entry_index", "entry"), batch_id
            ),
        )

    process_available_batches(
        stream_table(spark, source, schemas.FLIGHT_PAGES, files_per_batch),
        events.path,
        write_sighting_events,
    )
    process_available_batches(
        aircraft_state.track_aircraft(
            events.stream(create_child_session(spark, ROCKSDB_SETTINGS)), run_time
        ),
        output,
        upsert_batch,
    )

    change_counts = (
        change_feed.all_rows(spark)
        .groupBy(*update.AIRCRAFT)
        .agg(F.expr("count(*) AS changes_emitted"))
    )
    registered_entries = (
        catalog.current(spark)
        .selectExpr("*", "entry.registration")
        .filter("registration IS NOT NULL")
    )
    return (
        _get_latest_per_key(registered_entries, update.AIRCRAFT, "entry_index")
        .join(change_counts, list(update.AIRCRAFT), "left")
        .fillna(0, ["changes_emitted"])
    )


def stream_refresh(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: datetime,
    carriers: fleet_refresh.Carriers = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply newly arrived pages in place to the JSON documents in OUTPUT/catalogs, and regenerate the reports.

    Each saved response is read once and buffered in OUTPUT/pages until it is applied to its airline's document. An
    airline with an unreadable page or catalog is listed in OUTPUT/failed_airlines, and its pages stay buffered until
    that file is fixed or removed, so no day is lost. Among entries with the same registration, the first one matched is
    used for all later matches. Days must arrive in order, with all pages for an airline and day together. Returns
    whether each airline in the pages was `refreshed`.
    """
    arrived_table, retry_table = (
        BatchTable(f"{output}/pages/{name}", _PAGES_SCHEMA)
        for name in ("arrived", "held")
    )
    if is_table(source):
        process_available_batches(
            stream_table(spark, source, schemas.FLIGHT_PAGES, files_per_batch),
            output,
            arrived_table.write,
        )
    else:
        listing = list_flight_pages(spark, source)

        def parse_batch(files: DataFrame, batch_id: int) -> None:
            arrived_table.write(
                read_flight_pages(
                    repartition_by_keys(files, "path"), *_FILE_IDENTITY_COLUMNS
                ),
                batch_id,
            )

        new_files = stream_new_files(
            listing.dropna(),
            "flight_date",
            f"{output}/arrivals",
            _FILE_IDENTITY_COLUMNS,
            files_per_batch,
        )
        process_available_batches(new_files, output, parse_batch)

    retry_ids = retry_table.batch_ids(spark)[-1:]
    new_ids = [
        batch_id
        for batch_id in arrived_table.batch_ids(spark)
        if not retry_ids or batch_id > retry_ids[0]
    ]
    pending_pages = (
        retry_table.read(spark, retry_ids)
        .union(arrived_table.read(spark, new_ids))
        .drop("batch")
    )
    pages = pending_pages
    if not is_table(source):
        # Force a sort-merge join: Spark estimates the listing's size from its single root path and would broadcast it.
        unresolved_errors = pending_pages.filter("error IS NOT NULL").join(
            listing.hint("merge"), list(_FILE_IDENTITY_COLUMNS), "left_semi"
        )
        pending_pages = pending_pages.filter("error IS NULL").unionByName(
            materialize(unresolved_errors)
        )
        pages = pending_pages.unionByName(
            materialize(
                read_flight_pages(
                    listing.filter("page_number IS NULL"), *_FILE_IDENTITY_COLUMNS
                )
            )
        )

    headers, failed_airlines = fleet_refresh.refresh_in_place(
        pages, output, run_time, carriers
    )
    if processed_ids := retry_ids + new_ids:
        retry_table.write(
            pending_pages.join(failed_airlines, "airline", "left_semi"),
            processed_ids[-1],
        )
        retry_table.retire(spark, processed_ids[-1])
        arrived_table.retire(spark, processed_ids[-1] + 1)
    return headers.select("airline", "refreshed", "aircraft_count")


def _get_latest_entries(versions: DataFrame) -> DataFrame:
    return _get_latest_per_key(
        versions, ("airline", "entry_index", "entry.registration"), "batch"
    )


def _get_latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest value in the `order` column for each key, and drop that column.

    Unlike `max_by`, a window allows nested column pruning, so Spark reads and shuffles only the entry fields that are
    used downstream.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(order)))
    return (
        rows.withColumn("_place", row_number).filter("_place = 1").drop("_place", order)
    )
