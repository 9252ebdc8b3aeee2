"""Coordinate and distance functions for a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Check that `lon` and `lat` are in range and not (0, 0), the placeholder for "unknown"."""
    lon, lat = F.col("lon"), F.col("lat")
    return lon.between(-180, 180) & lat.between(-90, 90) & ((lon != 0) | (lat != 0))


def distance_to(lon: Column, lat: Column) -> Column:
    """Return the haversine distance in metres from the row's `lon` and `lat` to a point."""
    lon_term = F.pow(F.sin(F.radians(lon - F.col("lon")) / 2), 2)
    lat_term = F.pow(F.sin(F.radians(lat - F.col("lat")) / 2), 2)
    haversine = lat_term + F.cos(F.radians("lat")) * F.cos(F.radians(lat)) * lon_term
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian coordinates in metres.

    A grid over these has no discontinuity at the antimeridian and no singularity at the poles.
    """
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return (
        axis_distance * F.cos(F.radians(lon)),
        axis_distance * F.sin(F.radians(lon)),
        EARTH_RADIUS_M * F.sin(F.radians(lat)),
    )


def chord_length_m(arc_m: float) -> float:
    """Return the chord length in metres for a great-circle distance of `arc_m`."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def mercator_tile(lon: Column, lat: Column, zoom: int) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile that contains a point."""
    tiles_per_axis = float(2**zoom)
    x = tiles_per_axis * (lon + 180) / 360
    y = tiles_per_axis * (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2
    return F.floor(x).cast("int"), F.floor(y).cast("int")
