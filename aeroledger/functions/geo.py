"""Geospatial column expressions for coordinates and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroledger.functions.text import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN. This relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in kilometers between two structs with `lat` and `lon` fields in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"]))
    hav_angle = haversine(end["lat"] - start["lat"]) + cos_lat_product * haversine(
        end["lon"] - start["lon"]
    )
    return F.atan2(F.sqrt(hav_angle), F.sqrt(F.abs(1 - hav_angle))) * (
        2 * EARTH_RADIUS_KM
    )
