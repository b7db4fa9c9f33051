"""Geospatial functions based on unit vectors, which avoid edge cases at the poles and the antimeridian."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    degrees,
    hypot,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


def to_unit_vector(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert coordinates in degrees to a unit vector ``(x, y, z)``, or null if either is null or out of range."""
    lat_deg = col(latitude).cast("double")
    lon_deg = col(longitude).cast("double")
    lat_rad = radians(lat_deg)
    lon_rad = radians(lon_deg)
    vector = struct(
        (cos(lat_rad) * cos(lon_rad)).alias("x"),
        (cos(lat_rad) * sin(lon_rad)).alias("y"),
        sin(lat_rad).alias("z"),
    )
    return when(lat_deg.between(-90, 90) & lon_deg.between(-180, 180), vector)


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two unit vectors. It increases with the great-circle distance."""
    return _euclidean_norm(a["x"] - b["x"], a["y"] - b["y"], a["z"] - b["z"])


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance, numerically stable for both nearby and antipodal points."""
    sum_norm = _euclidean_norm(a["x"] + b["x"], a["y"] + b["y"], a["z"] + b["z"])
    return 2 * EARTH_RADIUS_KM * atan2(chord_distance(a, b), sum_norm)


def latitude_of(vector: Column) -> Column:
    return degrees(atan2(vector["z"], hypot(vector["x"], vector["y"])))


def longitude_of(vector: Column) -> Column:
    return degrees(atan2(vector["y"], vector["x"]))


def vector_norm(vector: Column) -> Column:
    return _euclidean_norm(vector["x"], vector["y"], vector["z"])


def _euclidean_norm(x: Column, y: Column, z: Column) -> Column:
    return sqrt(x * x + y * y + z * z)
