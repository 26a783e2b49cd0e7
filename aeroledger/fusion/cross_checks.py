"""Cross-source reconciliation: ADS-B rows vs. the registry, fleet catalogs vs. ADS-B, and the registry vs. positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.adsb.history import get_registration_code_days
from aeroledger.adsb.releases import filter_dated_rows
from aeroledger.fleet.catalogs import select_entry_fields
from aeroledger.functions.identifiers import normalize_registration
from aeroledger.functions.times import utc_date
from aeroledger.operators.joins import as_of_join, join_aggregates
from aeroledger.registry.records import get_latest_snapshot


def join_registry_as_of(releases_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """As-of join each aircraft-day to the registry on transponder code and report whether the registrations match."""
    observations_df = filter_dated_rows(releases_df.filter("icao != ''")).selectExpr(
        "file_path", "line_no", "day", "icao", "r", "lower(icao) AS code"
    )
    versions_df = history_df.filter("transponder_code_hex != ''").selectExpr(
        "lower(transponder_code_hex) AS code",
        "download_date AS day",
        "struct(row_pos, registration_number, airframe_id, registrant_name) AS record",
    )
    match_status = (
        F.when(F.isnull("record"), "unregistered")
        .when(F.expr("ifnull(r, '') = ''"), "unreported")
        .when(
            normalize_registration("r").eqNullSafe(
                normalize_registration("record.registration_number")
            ),
            "same",
        )
        .otherwise("different")
    )
    joined_df = as_of_join(observations_df, versions_df, "code", "day", "record")
    return joined_df.select(
        "file_path",
        "line_no",
        "day",
        "icao",
        "record.*",
        match_status.alias("agreement"),
    )


def match_fleet_transponders(fleet_df: DataFrame, releases_df: DataFrame) -> DataFrame:
    """Compare each catalog entry's transponder code with the one observed on the most days for its registration."""
    top_codes_df = (
        get_registration_code_days(releases_df)
        .groupBy(F.col("registration").alias("key"), "code")
        .agg(F.expr("count(*) AS days"), F.expr("unix_date(max(day)) AS last_day"))
        .groupBy("key")
        .agg(
            F.expr(
                "min_by(struct(code, days), struct(-days, -last_day, code)) AS heard"
            )
        )
    )
    finding_sql = """
        CASE
            WHEN heard IS NULL THEN 'unheard'
            WHEN ifnull(icao24, '') = '' THEN 'filled'
            WHEN lower(icao24) = heard.code THEN 'confirmed'
            ELSE 'conflict'
        END AS finding
    """
    entries_df = select_entry_fields(fleet_df, "registration", "icao24")
    return join_aggregates(
        entries_df.withColumn("key", normalize_registration("registration")),
        top_codes_df,
        ["key"],
    ).selectExpr(
        *entries_df.columns,
        "heard.code AS heard_code",
        "ifnull(heard.days, 0) AS days_heard",
        finding_sql
    )


def summarize_registry_activity(
    snapshots_df: DataFrame, positions_df: DataFrame
) -> DataFrame:
    """Count currently registered aircraft, and how many of them were observed airborne, by manufacturer and model."""
    airborne_days_df = (
        positions_df.filter("NOT on_ground")
        .select("icao", utc_date("event_time").alias("day"))
        .distinct()
        .groupBy(F.expr("lower(icao) AS code"))
        .agg(F.expr("size(collect_set(day)) AS days"))
    )
    registered_df = get_latest_snapshot(
        snapshots_df, "transponder_code_hex", "aircraft.manufacturer", "aircraft.model"
    )
    return (
        join_aggregates(
            registered_df.withColumn("code", F.lower("transponder_code_hex")),
            airborne_days_df,
            ["code"],
        )
        .fillna("", ["manufacturer", "model"])
        .groupBy("manufacturer", "model")
        .agg(
            F.expr("count(*) AS registered"),
            F.expr("count(days) AS active"),
            F.expr("count(*) - count(days) AS dormant"),
            F.expr("ifnull(sum(days), 0) AS active_days"),
            F.expr("count(days) / count(*) AS active_share"),
        )
    )
