"""Queries that span multiple sources. Those that publish files write them to a new shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aeroledger.community.approval import filter_accepted_forms
from aeroledger.community.forms import explode_form_records
from aeroledger.community.store import load_stored_records
from aeroledger.days import DEFAULT_RUN_DATE
from aeroledger.fusion import cross_checks, profiles, submission_checks, submission_days
from aeroledger.plans.community_intake import validate_forms
from aeroledger.plans.daily_bundle import publish_bundle
from aeroledger.sinks.folders import write_table
from aeroledger.sources.tables import read_table, read_tables, table_path, table_paths
from aeroledger.workspace import new_output_path


def registry_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each published aircraft-day to the registry record in effect on that day."""
    return cross_checks.join_registry_as_of(
        *read_tables(spark, data_dir, "airframe_releases", "registry_published")
    )


def fleet_transponders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and validate the transponder codes of catalog aircraft using the ADS-B history."""
    return cross_checks.match_fleet_transponders(
        *read_tables(spark, data_dir, "fleet_catalogs", "airframe_releases")
    )


def registry_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the registered fleet with the fleet observed in ADS-B data, by manufacturer and model."""
    return cross_checks.summarize_registry_activity(
        *read_tables(spark, data_dir, "registry_snapshots", "positions")
    )


def registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the registry confirms or contradicts the identifiers of each record in an accepted form."""
    validation_results = validate_forms(
        spark,
        *table_paths(
            data_dir, "submission_forms", "submission_files", "tag_definitions"
        ),
    )
    history = read_table(spark, data_dir, "registry_published")
    return submission_checks.check_against_registry(
        explode_form_records(filter_accepted_forms(*validation_results)), history
    )


def tags_on_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate, for each aircraft-day, the community submissions whose validity period covers it."""
    return submission_days.aggregate_daily_tags(
        read_table(spark, data_dir, "airframe_releases"),
        load_stored_records(spark, data_dir),
    )


def aircraft_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the table of merged aircraft profiles, one per registration, to `output` and return it."""
    tables = read_tables(
        spark, data_dir, "registry_published", "airframe_releases", "fleet_catalogs"
    )
    aircraft_profiles = profiles.build_aircraft_profiles(
        *tables, load_stored_records(spark, data_dir)
    )
    return write_table(
        aircraft_profiles, output or f"{new_output_path(spark, 'fusion')}/profiles"
    )


def daily_bundle(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Publish the ADS-B, registry and community releases together, and return their manifest."""
    return publish_bundle(
        spark,
        run_date,
        new_output_path(spark, "bundle"),
        adsb_releases=table_path(data_dir, "airframe_releases"),
        positions=table_path(data_dir, "positions"),
        registry_release=table_path(data_dir, "registry_published"),
        registry_snapshots=table_path(data_dir, "registry_snapshots"),
        submissions=table_path(data_dir, "submission_files"),
    )
