"""Streaming job entry points. Each processes all available input and writes to a new path in the shared folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aeroledger.days import DEFAULT_RUN_TIME
from aeroledger.sources.tables import table_path, table_paths
from aeroledger.streaming import fleet, forms, positions, registry, traces
from aeroledger.workspace import new_output_path


def airframe_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one identity per aircraft and day, treating the position stream as complete."""
    source = table_path(data_dir, "positions")
    return positions.stream_airframe_days(
        spark, source, new_output_path(spark, "stream"), input_ended=True
    )


def position_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-export counts of streamed positions that were published, outside the export day, or too late."""
    source = table_path(data_dir, "positions")
    return positions.account_for_positions(
        spark, source, new_output_path(spark, "stream"), input_ended=True
    )


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's activity sessions, including open ones."""
    return positions.stream_sessions(
        spark, table_path(data_dir, "positions"), new_output_path(spark, "stream")
    )


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's last-seen time, position and registration."""
    return positions.stream_last_seen(
        spark, table_path(data_dir, "positions"), new_output_path(spark, "stream")
    )


def trace_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming trace files into a position table and return per-export ingestion metrics."""
    return traces.stream_trace_ingest(
        spark, table_path(data_dir, "trace_docs"), new_output_path(spark, "stream")
    )


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new registry records that incoming snapshots add to the published history."""
    inputs = table_paths(data_dir, "registry_snapshots", "registry_published")
    return registry.stream_registry_history(
        spark, *inputs, new_output_path(spark, "stream")
    )


def form_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of incoming forms by triage verdict."""
    inputs = table_paths(
        data_dir, "submission_forms", "submission_files", "tag_definitions"
    )
    return forms.stream_form_triage(spark, *inputs, new_output_path(spark, "stream"))


def fleet_catalog(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Apply streamed flight pages to the catalog and return each aircraft with its count of emitted changes."""
    inputs = table_paths(data_dir, "flight_pages", "fleet_catalogs")
    return fleet.stream_catalog(
        spark, *inputs, new_output_path(spark, "stream"), run_time
    ).selectExpr(
        "airline",
        "registration",
        "entry.status",
        "entry.aircraft_type.iata_code AS type_code",
        "entry.aircraft_type.full_name",
        "entry.operator.sub_fleet_code",
        "entry.operator.cabin_crew_employer",
        "entry.cabin.physical_configuration",
        "entry.cabin.total_seats",
        "entry.connectivity.wifi",
        "entry.connectivity.wifi_provider",
        "entry.tracking.*",
        "changes_emitted",
    )
