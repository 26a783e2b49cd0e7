"""Fleet reports. All entries are counted regardless of status, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.fleet.catalogs import select_entry_fields
from aeroledger.functions.aircraft import type_label, rounded_percent

WIFI_TIERS = {
    "no_wifi": "ifnull(wifi, '') IN ('', 'none')",
    "low_speed": "wifi = 'low-speed'",
    "high_speed": "wifi = 'high-speed'",
    "any_wifi": "wifi IN ('low-speed', 'high-speed')",
}


def with_type_label(entries: DataFrame) -> DataFrame:
    """Add the `type_label` column that reports group by, derived from `full_name`."""
    return entries.withColumn("type_label", type_label("full_name"))


def fleet_by_type(fleet: DataFrame) -> DataFrame:
    """Count each airline's aircraft by type, ranked by descending count and followed by a total row."""
    order_by = "is_total, aircraft DESC, first_index"
    return (
        with_type_label(
            select_entry_fields(fleet, "aircraft_type.full_name", keep_empty=True)
        )
        .groupingSets([["airline", "type_label"], ["airline"]], "airline", "type_label")
        .agg(
            F.expr("count(entry_index) AS aircraft"),
            F.expr("min(entry_index) AS first_index"),
            F.expr("grouping(type_label) = 1 AS is_total"),
        )
        .filter("is_total OR aircraft > 0")
        .selectExpr(
            "airline",
            f"row_number() OVER (PARTITION BY airline ORDER BY {order_by}) AS report_pos",
            "IF(is_total, 'Total', type_label) AS type_label",
            "aircraft",
            "is_total",
        )
    )


def fleet_by_configuration(fleet: DataFrame) -> DataFrame:
    """Count each airline's aircraft by type and cabin layout, with the share that has high-speed wifi.

    `seats` is taken from the first entry in each group.
    """
    fields = (
        "aircraft_type.full_name",
        "cabin.physical_configuration",
        "cabin.total_seats",
        "connectivity.wifi",
    )
    order_by = "collate(type_label, 'UNICODE'), collate(layout, 'UNICODE'), first_index"
    return (
        with_type_label(select_entry_fields(fleet, *fields))
        .groupBy(
            "airline",
            "type_label",
            F.expr("ifnull(nullif(physical_configuration, ''), '-') AS layout"),
        )
        .agg(
            F.expr("min(entry_index) AS first_index"),
            F.expr("ifnull(min_by(total_seats, entry_index), 0) AS seats"),
            F.expr("count(*) AS aircraft"),
            F.expr(f"count_if({WIFI_TIERS['high_speed']}) AS high_speed"),
        )
        .selectExpr(
            "airline",
            "type_label",
            "layout",
            f"row_number() OVER (PARTITION BY airline ORDER BY {order_by}) AS report_pos",
            "seats",
            "aircraft",
            "high_speed",
        )
        .withColumn("high_speed_pct", rounded_percent("high_speed", "aircraft"))
    )


def compute_wifi_stats(fleet: DataFrame) -> DataFrame:
    """Count each airline's aircraft by wifi tier. Unknown tiers are included only in `total`."""
    tier_counts = (
        F.expr(f"count(entry_index) FILTER (WHERE {condition}) AS {tier}")
        for tier, condition in WIFI_TIERS.items()
    )
    entries = select_entry_fields(fleet, "connectivity.wifi", keep_empty=True)
    return entries.groupBy("airline").agg(
        F.expr("count(entry_index) AS total"), *tier_counts
    )


def wifi_rollup(fleet: DataFrame) -> DataFrame:
    """Extend `compute_wifi_stats` with integer percentages and a combined row computed from the summed counts."""
    count_columns = ("total", *WIFI_TIERS)
    airline_stats = compute_wifi_stats(fleet).selectExpr(
        "airline", "false AS combined", *count_columns
    )
    combined_stats = airline_stats.selectExpr(
        "'Combined'", "true", *(f"ifnull(sum({name}), 0)" for name in count_columns)
    )
    return airline_stats.union(combined_stats).withColumns(
        {f"{tier}_pct": rounded_percent(tier, "total") for tier in WIFI_TIERS}
    )


def build_refresh_summary(
    wifi_before: DataFrame,
    wifi_after: DataFrame,
    type_report: DataFrame,
    refreshed_airlines: DataFrame,
) -> DataFrame:
    """Summarize each airline: whether it was refreshed, its wifi stats before and after, and its number of types."""
    previous_stats = wifi_before.selectExpr(
        "airline", "total AS total_before", "high_speed AS high_speed_before"
    )
    type_counts = type_report.groupBy("airline").agg(
        F.expr("count_if(NOT is_total) AS types")
    )
    return (
        wifi_after.filter("NOT combined")
        .join(type_counts, "airline")
        .join(previous_stats, "airline", "left")
        .join(
            refreshed_airlines.selectExpr("airline", "true AS refreshed"),
            "airline",
            "left",
        )
        .selectExpr(
            "airline",
            "refreshed IS TRUE AS refreshed",
            "ifnull(total_before, 0) AS total_before",
            "ifnull(high_speed_before, 0) AS high_speed_before",
            "total",
            "any_wifi",
            "high_speed",
            "high_speed_pct",
            "types",
        )
    )
