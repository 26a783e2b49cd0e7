"""Aircraft movement metrics computed over consecutive position fixes.

Each aircraft-day is split into ten-minute buckets, so a hot code shared by many aircraft is spread across tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.adsb.consolidation import AIRCRAFT_DAY, filter_to_export_day
from aeroledger.functions.geo import great_circle_km, is_finite, is_valid_coordinate
from aeroledger.functions.times import seconds_between, time_bucket
from aeroledger.operators.sequences import StepMetric, aggregate_steps

TIME_BUCKET_SECONDS = 600

# Fixes further apart than this belong to different flights.
MAX_GAP_SECONDS = 1800

# The maximum plausible distance between two fixes is this tolerance plus this speed times the elapsed time.
JUMP_TOLERANCE_KM = 50.0
JUMP_KM_PER_SECOND = 0.5

# A single outlier fix causes two jumps, out and back. More jumps suggest that several aircraft share the code.
JUMPS_PER_OUTLIER = 2


def has_airborne_measurements() -> Column:
    """Return whether a position is airborne and has both an altitude and a finite speed."""
    return F.expr("NOT on_ground AND alt_baro IS NOT NULL") & is_finite("ground_speed")


def compute_daily_utilisation(positions: DataFrame) -> DataFrame:
    """Compute take-offs, airborne seconds and distance flown per aircraft-day."""

    def elapsed_seconds(prev: Column, curr: Column) -> Column:
        return seconds_between(prev["event_time"], curr["event_time"])

    def is_flight_step(prev: Column, curr: Column) -> Column:
        return (elapsed_seconds(prev, curr) <= MAX_GAP_SECONDS) & ~(
            prev["on_ground"] & curr["on_ground"]
        )

    metrics = {
        "takeoffs": StepMetric(
            lambda a, b: (is_flight_step(a, b) & a["on_ground"]).cast("long"), F.sum
        ),
        "airborne_seconds": StepMetric(
            lambda a, b: F.when(is_flight_step(a, b), elapsed_seconds(a, b)), F.sum
        ),
        "distance_km": StepMetric(
            lambda a, b: F.when(is_flight_step(a, b), great_circle_km(a, b)), F.sum
        ),
    }
    return _aggregate_fixes(
        filter_to_export_day(positions), metrics, "on_ground"
    ).fillna(0, list(metrics))


def detect_shared_codes(positions: DataFrame) -> DataFrame:
    """Find aircraft-days with implausible position jumps, and flag codes likely shared by several aircraft."""

    def jump_km(prev: Column, curr: Column) -> Column:
        distance = great_circle_km(prev, curr)
        max_distance = (
            seconds_between(prev["event_time"], curr["event_time"]) * JUMP_KM_PER_SECOND
            + JUMP_TOLERANCE_KM
        )
        return F.when(distance > max_distance, distance)

    metrics = {
        "jumps": StepMetric(lambda a, b: jump_km(a, b).isNotNull().cast("long"), F.sum),
        "longest_km": StepMetric(jump_km, F.max),
    }
    day_positions = filter_to_export_day(positions)
    registration_counts = day_positions.groupBy(*AIRCRAFT_DAY).agg(
        F.expr("count(DISTINCT nullif(r, '')) AS registrations")
    )
    return (
        _aggregate_fixes(day_positions, metrics)
        .filter("jumps > 0")
        .join(registration_counts, ["day", "icao"])
        .withColumn(
            "likely_shared",
            F.expr(f"jumps > {JUMPS_PER_OUTLIER} AND registrations > 1"),
        )
    )


def _aggregate_fixes(
    day_positions: DataFrame, metrics: Mapping[str, StepMetric], *extra_cols: str
) -> DataFrame:
    fields = ("event_time", "lat", "lon", *extra_cols)
    fixes = (
        day_positions.filter(is_valid_coordinate("lat", "lon"))
        .select(*AIRCRAFT_DAY, *fields)
        .distinct()
        .select(*AIRCRAFT_DAY, F.struct(*fields).alias("fix"))
    )
    bucket = time_bucket("fix.event_time", TIME_BUCKET_SECONDS)
    aggregated = aggregate_steps(fixes, AIRCRAFT_DAY, "fix", bucket, metrics)
    return aggregated.selectExpr("day", "icao", "points AS fixes", *metrics)
