"""Profiles of the position feed: its quality, its busiest codes, and what each aircraft type does."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.adsb.consolidation import filter_to_export_day
from aeroledger.adsb.movement import has_airborne_measurements
from aeroledger.functions.times import utc_date
from aeroledger.operators.joins import join_aggregates

# A theta sketch of 2 ** 14 entries counts exactly up to that size, and beyond it with a standard error of 0.8%.
SKETCH_BITS = 14
DAYS_PER_WEEK = 7

# Quantiles are off by at most 1 / QUANTILE_ACCURACY in rank.
QUANTILE_ACCURACY = 1000


def feed_quality(positions: DataFrame) -> DataFrame:
    """Per export: its out-of-day, repeated and unplaced rows, and its aircraft without registration or category."""
    instants = (
        positions.groupBy("export_date", "icao", "event_time")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("count_if(lat IS NULL OR lon IS NULL) AS unplaced"),
            F.expr("bool_or(r != '') AS has_registration"),
            F.expr("bool_or(aircraft_category != '') AS has_category"),
        )
        .withColumn("day", utc_date("event_time"))
    )
    row_counts = {
        "row_count": "copies",
        "early_rows": "IF(day < export_date, copies, 0)",
        "spilled_rows": "IF(day > export_date, copies, 0)",
        "repeated_rows": "copies - 1",
        "unplaced_rows": "unplaced",
    }
    aircraft = instants.groupBy("export_date", "icao").agg(
        *(F.expr(f"sum({rows}) AS {name}") for name, rows in row_counts.items()),
        F.expr("bool_or(has_registration) AS has_registration"),
        F.expr("bool_or(has_category) AS has_category"),
    )
    return aircraft.groupBy("export_date").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in row_counts),
        F.expr("count(*) AS aircraft"),
        F.expr("count_if(has_registration IS NOT TRUE) AS without_registration"),
        F.expr("count_if(has_category IS NOT TRUE) AS without_category"),
    )


def find_heavy_hitter_codes(positions: DataFrame, percent: float = 1) -> DataFrame:
    """The codes that hold at least `percent` of an export's rows.

    Tasks count before they shuffle, and an aircraft sends many rows, so exact counts cost no more than a sketch.
    """
    codes = (
        positions.filter("export_date IS NOT NULL")
        .groupBy("export_date", "icao")
        .agg(F.expr("count(*) AS estimated_rows"))
    )
    totals = codes.groupBy("export_date").agg(
        F.expr("sum(estimated_rows) AS export_rows")
    )
    is_heavy = F.col("estimated_rows") * 100 >= F.col("export_rows") * percent
    return join_aggregates(codes, F.broadcast(totals), ["export_date"]).filter(is_heavy)


def estimate_distinct_aircraft(positions: DataFrame) -> DataFrame:
    """Estimated numbers of aircraft heard per day and over the trailing week, by type and for all types together.

    The positions are read once, into one sketch per day and type. Totals and weeks are unions of those sketches.
    """
    by_type = (
        filter_to_export_day(positions)
        .groupBy(
            "day",
            F.expr("coalesce(t, '') AS type_code"),
            F.expr("xxhash64(icao) AS aircraft"),
        )
        .agg(F.expr("count(*) AS row_count"))
        .groupBy("day", "type_code")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.theta_sketch_agg("aircraft", SKETCH_BITS).alias("sketch"),
        )
    )
    merged = F.theta_union_agg("sketch", SKETCH_BITS)
    groups = "inline(array(struct(type_code, false AS all_types), struct('' AS type_code, true AS all_types)))"
    week = (
        Window.partitionBy("type_code", "all_types")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return (
        by_type.selectExpr("day", groups, "row_count", "sketch")
        .groupBy("day", "type_code", "all_types")
        .agg(F.expr("sum(row_count) AS row_count"), merged.alias("sketch"))
        .withColumn("aircraft_day", F.theta_sketch_estimate("sketch"))
        .withColumn("aircraft_week", F.theta_sketch_estimate(merged.over(week)))
        .drop("sketch")
    )


def estimate_type_envelopes(positions: DataFrame) -> DataFrame:
    """The estimated median and 95th percentile of the altitude and speed of each aircraft type in flight."""
    return (
        positions.filter(has_airborne_measurements() & (F.col("t") != ""))
        .groupBy(F.expr("t AS type_code"))
        .agg(
            F.expr("count(*) AS points"),
            F.percentile_approx("alt_baro", [0.5, 0.95], QUANTILE_ACCURACY).alias(
                "altitude"
            ),
            F.percentile_approx("ground_speed", [0.5, 0.95], QUANTILE_ACCURACY).alias(
                "speed"
            ),
        )
        .selectExpr(
            "type_code",
            "points",
            "altitude[0] AS altitude_p50",
            "altitude[1] AS altitude_p95",
            "speed[0] AS speed_p50",
            "speed[1] AS speed_p95",
        )
    )
