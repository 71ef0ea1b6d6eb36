"""Geospatial functions for coordinates stored as structs of `lat` and `lon` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(position: Column) -> Column:
    return position["lat"].between(-90, 90) & position["lon"].between(-180, 180)


def great_circle_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    lat_term = F.pow(sin(radians(b["lat"] - a["lat"]) / 2), 2)
    lon_term = F.pow(sin(radians(b["lon"] - a["lon"]) / 2), 2)
    haversine = lat_term + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
