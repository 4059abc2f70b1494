"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between points given in degrees; exactly 0 for equal points."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = sin(radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to ``x``, ``y`` and ``z``, avoiding edge cases at the poles and date line."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_KM * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }
