"""Distance calculations on a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Upper bound on the great-circle distance between any two points.
MAX_DISTANCE_KM = 20_016.0


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute the haversine distance between two points, given their coordinate columns in degrees."""
    haversine = (
        f"pow(sin(radians(`{lat_b}` - `{lat_a}`) / 2), 2)"
        f" + cos(radians(`{lat_a}`)) * cos(radians(`{lat_b}`)) * pow(sin(radians(`{lng_b}` - `{lng_a}`) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))")


def to_cartesian_km(lat: str, lng: str) -> list[Column]:
    """Convert coordinates to Earth-centered x, y and z, avoiding special cases at the poles and antimeridian."""
    parallel_radius = f"{EARTH_RADIUS_KM}D * cos(radians(`{lat}`))"
    return [
        F.expr(f"{parallel_radius} * cos(radians(`{lng}`))"),
        F.expr(f"{parallel_radius} * sin(radians(`{lng}`))"),
        F.expr(f"{EARTH_RADIUS_KM}D * sin(radians(`{lat}`))"),
    ]


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
