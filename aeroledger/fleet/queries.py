"""Fleet queries over a directory of input tables. Queries that publish files write to a new shared directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from aeroledger.days import DEFAULT_RUN_TIME
from aeroledger.fleet import catalogs, timeline
from aeroledger.plans import fleet_refresh, schema_checks
from aeroledger.sources.tables import read_table, table_path
from aeroledger.workspace import new_output_path

START_OF_RUN_DAY = DEFAULT_RUN_TIME.replace(hour=0)

# Entry fields derived from sightings, flattened into top-level columns.
_SIGHTING_COLUMNS = (
    "entry.status",
    "entry.aircraft_type.iata_code AS type_code",
    "entry.aircraft_type.full_name",
    "entry.aircraft_type.manufacturer",
    "entry.operator.sub_fleet_code",
    "entry.operator.cabin_crew_employer",
    "entry.cabin.physical_configuration",
    "entry.cabin.total_seats",
    "entry.connectivity.wifi",
    "entry.connectivity.wifi_provider",
    "entry.connectivity.satellite",
    "entry.tracking.*",
    "greatest(size(entry.history), 0) AS history_entries",
)


def dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of each sighting on the stored catalogs."""
    return fleet_refresh.preview_update(spark, _build_fleet_input(data_dir))


def catalog_update(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Update and write every airline's catalog, and return all resulting entries."""
    entries = fleet_refresh.update_catalogs(
        spark, _build_fleet_input(data_dir), new_output_path(spark, "fleet"), run_time
    )
    return entries.selectExpr(
        "airline",
        "entry_index",
        "entry.registration",
        "entry.icao24",
        *_SIGHTING_COLUMNS,
        "entry.connectivity.live_tv",
        "entry.cabin.saleable_configuration",
    )


def bootstrap(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build and write every airline's catalog using only the last seven days of flights."""
    pages_path = table_path(data_dir, "flight_pages")
    entries = fleet_refresh.bootstrap_catalogs(
        spark, pages_path, new_output_path(spark, "fleet"), run_time
    )
    return entries.selectExpr("airline", "entry.registration", *_SIGHTING_COLUMNS)


def change_export(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Export and return the field-level changes that an update detects."""
    return fleet_refresh.export_changes(
        spark, _build_fleet_input(data_dir), new_output_path(spark, "fleet"), run_time
    )


def history_append(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write and return each aircraft's full change log after an update."""
    return fleet_refresh.append_history(
        spark, _build_fleet_input(data_dir), new_output_path(spark, "fleet"), run_time
    )


def scheduled_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Update all catalogs, regenerate the reports, and return each airline's metrics before and after."""
    return fleet_refresh.refresh_fleets(
        spark, _build_fleet_input(data_dir), new_output_path(spark, "fleet"), run_time
    )


def catalog_export(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write each catalog as one sorted JSON document, and return the entries read back from the output."""
    catalogs_path = table_path(data_dir, "fleet_catalogs")
    return fleet_refresh.export_catalogs(
        spark, catalogs_path, new_output_path(spark, "fleet"), run_time
    ).selectExpr(
        "airline",
        "entry_index",
        "export_index",
        "entry.registration",
        "entry.aircraft_type.iata_code AS type_code",
        "entry.cabin.total_seats",
        "entry.tracking.last_seen",
        "entry.metadata.aircraft_name",
        "greatest(size(entry.history), 0) AS history_entries",
        "aircraft_count",
        "generated_at",
    )


def report_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each airline's aircraft counts by type in descending order, with a total row."""
    return _publish_report(spark, data_dir, "types")


def report_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each airline's aircraft counts by type and cabin layout, with seats and the high-speed wifi share."""
    return _publish_report(spark, data_dir, "layouts")


def report_wifi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish aircraft counts by wifi tier, per airline and for all airlines combined."""
    return _publish_report(spark, data_dir, "wifi")


def report_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each airline's reports as a Markdown page, and return the content blocks of those pages."""
    return fleet_refresh.publish_markdown(
        spark, table_path(data_dir, "fleet_catalogs"), new_output_path(spark, "fleet")
    )


def search(
    spark: SparkSession,
    data_dir: str,
    wifi: str = "high-speed",
    type_text: str = "A365",
) -> DataFrame:
    """Search all catalogs for aircraft with the given `wifi` tier or whose type name contains `type_text`."""
    return catalogs.search_catalog(
        read_table(spark, data_dir, "fleet_catalogs"), wifi, type_text
    )


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog schema violations, aircraft count mismatches and duplicate registrations."""
    return catalogs.validate_catalogs(read_table(spark, data_dir, "fleet_catalogs"))


def wifi_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly rollout of high-speed wifi per airline."""
    return timeline.compute_wifi_rollout(read_table(spark, data_dir, "fleet_catalogs"))


def state_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2026, 1, 1)
) -> DataFrame:
    """Return each aircraft's wifi, cabin layout and sub-fleet as of `day`."""
    return timeline.get_state_as_of(read_table(spark, data_dir, "fleet_catalogs"), day)


def schema_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every catalog document against the catalog JSON Schema, then write and return the violations."""
    return schema_checks.check_catalogs(
        spark, table_path(data_dir, "fleet_catalogs"), new_output_path(spark, "fleet")
    )


def _build_fleet_input(data_dir: str) -> fleet_refresh.FleetInput:
    return fleet_refresh.FleetInput(
        table_path(data_dir, "flight_pages"), table_path(data_dir, "fleet_catalogs")
    )


def _publish_report(spark: SparkSession, data_dir: str, report_name: str) -> DataFrame:
    return fleet_refresh.publish_report(
        spark,
        table_path(data_dir, "fleet_catalogs"),
        new_output_path(spark, "fleet"),
        report_name,
    )
