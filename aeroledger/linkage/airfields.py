"""Infer airfields from ground positions, along with each aircraft's home base and the routes between airfields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.adsb.movement import TIME_BUCKET_SECONDS
from aeroledger.functions.geo import is_valid_coordinate
from aeroledger.functions.times import seconds_between, time_bucket, utc_date
from aeroledger.operators.components import connected_components
from aeroledger.operators.joins import join_aggregates
from aeroledger.operators.sequences import with_lag
from aeroledger.workspace import materialize

CELLS_PER_DEGREE = 100

# A longer gap between ground positions may include an unobserved intermediate landing.
MAX_FLIGHT_SECONDS = 20 * 3600

# Cell IDs are assigned in row-major order from the south-west, so the lowest ID has the lowest latitude.
_SOUTH = 90 * CELLS_PER_DEGREE
_WEST = 180 * CELLS_PER_DEGREE
_ROW = 360 * CELLS_PER_DEGREE


def extract_ground_positions(positions: DataFrame) -> DataFrame:
    """Return the `icao`, `event_time` and grid `cell` of each on-ground position."""
    cell_expr = f"(floor(lat * {CELLS_PER_DEGREE}) + {_SOUTH}) * {_ROW} + floor(lon * {CELLS_PER_DEGREE}) + {_WEST} AS cell"
    ground_positions = positions.filter(
        F.expr("on_ground AND lon < 180") & is_valid_coordinate("lat", "lon")
    )
    return ground_positions.selectExpr("icao", "event_time", cell_expr)


def cluster_airfield_cells(cells: DataFrame) -> DataFrame:
    """Label each distinct `cell` with its `airfield` (lowest connected cell ID) and that airfield's size in `cells`.

    Two cells are adjacent if and only if they share a corner, including across the antimeridian. Each cell therefore
    adds edges between its four corners, which avoids a neighbour search. A corner has the ID of the cell to its
    north-east.
    """
    east_cell = f"cell - cell % {_ROW} + (cell + 1) % {_ROW}"
    corner_edges = cells.selectExpr(
        "cell AS src",
        f"explode(array({east_cell}, cell + {_ROW}, {east_cell} + {_ROW})) AS dst",
    )
    members = cells.join(
        connected_components(corner_edges).withColumnRenamed("node", "cell"), "cell"
    )
    airfields = members.groupBy("component").agg(
        F.expr("min(cell) AS airfield"), F.expr("count(*) AS cells")
    )
    return join_aggregates(members, airfields, ["component"]).drop("component")


def find_home_bases(positions: DataFrame) -> DataFrame:
    """For each aircraft, return the airfield where it was seen on the most days and the number of airfields visited."""
    daily_cells = materialize(
        extract_ground_positions(positions)
        .select("icao", utc_date("event_time").alias("day"), "cell")
        .distinct()
    )
    return (
        join_aggregates(
            daily_cells,
            cluster_airfield_cells(daily_cells.select("cell").distinct()),
            ["cell"],
        )
        .groupBy("icao", "airfield", "cells")
        .agg(F.expr("bigint(size(collect_set(day))) AS days"))
        .groupBy("icao")
        .agg(
            F.expr("min(struct(-days, airfield, cells, days)) AS base"),
            F.expr("count(*) AS airfields"),
        )
        .selectExpr(
            "icao",
            *_cell_coordinate_exprs("base.airfield", "base"),
            "base.cells AS base_cells",
            "base.days AS days_at_base",
            "airfields",
        )
    )


def aggregate_airfield_routes(positions: DataFrame) -> DataFrame:
    """Return the flight count, distinct aircraft count and shortest duration per origin and destination airfield.

    A flight is a pair of consecutive ground positions of one aircraft at different airfields. Flights longer than
    MAX_FLIGHT_SECONDS are included, and are also counted in `long_flights`.
    """
    ground_positions = materialize(extract_ground_positions(positions).distinct())
    airfield_positions = join_aggregates(
        ground_positions,
        cluster_airfield_cells(ground_positions.select("cell").distinct()),
        ["cell"],
    )
    bucket = time_bucket("event_time", TIME_BUCKET_SECONDS)
    return (
        with_lag(
            airfield_positions,
            "before",
            F.struct("event_time", "airfield"),
            ["icao"],
            ["event_time", "cell"],
            bucket,
        )
        .withColumn(
            "seconds", seconds_between(F.col("before.event_time"), F.col("event_time"))
        )
        .filter("before.airfield != airfield AND seconds > 0")
        .groupBy(F.expr("before.airfield AS origin"), "airfield")
        .agg(
            F.expr("count(*) AS flights"),
            F.expr("count(DISTINCT icao) AS aircraft"),
            F.expr("min(seconds) AS shortest_seconds"),
            F.expr(f"count_if(seconds > {MAX_FLIGHT_SECONDS}) AS long_flights"),
        )
        .selectExpr(
            *_cell_coordinate_exprs("origin", "origin"),
            *_cell_coordinate_exprs("airfield", "destination"),
            "flights",
            "aircraft",
            "shortest_seconds",
            "long_flights",
        )
    )


def _cell_coordinate_exprs(cell_column: str, prefix: str) -> tuple[str, str]:
    return (
        f"int({cell_column} DIV {_ROW} - {_SOUTH}) AS {prefix}_lat_cell",
        f"int({cell_column} % {_ROW} - {_WEST}) AS {prefix}_lon_cell",
    )
