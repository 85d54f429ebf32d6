"""Coordinate validation and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Check that latitude is within [-90, 90] and longitude within [-180, 180]."""
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def great_circle_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Compute the haversine distance in kilometres between two points given in degrees."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(sin(radians(col(end) - col(start)) / 2), 2)

    cos_latitude_product = cos(radians(latitude_a)) * cos(radians(latitude_b))
    half_chord = sqrt(
        haversine(latitude_a, latitude_b)
        + cos_latitude_product * haversine(longitude_a, longitude_b)
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
