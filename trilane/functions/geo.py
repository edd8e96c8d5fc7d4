"""Geospatial helpers for bounding boxes, distances and grids. Coordinates are WGS84 degrees."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, lit, nanvl, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0
KM_PER_NAUTICAL_MILE = 1.852


class Point(NamedTuple):
    """A pair of latitude and longitude columns."""

    latitude: Column
    longitude: Column


def point(prefix: str = "") -> Point:
    """Return the ``latitude`` and ``longitude`` columns, with a prefix such as ``"previous."``."""
    return Point(col(f"{prefix}latitude"), col(f"{prefix}longitude"))


class BoundingBox(NamedTuple):
    """An inclusive range of longitudes and latitudes."""

    west: float
    south: float
    east: float
    north: float

    def contains(self, location: Point) -> Column:
        """Check if a point is in the box. Plain comparisons allow Parquet predicate pushdown."""
        in_longitude_range = location.longitude.between(self.west, self.east)
        return in_longitude_range & location.latitude.between(self.south, self.north)


# Coverage area of the aircraft and ship feed subscriptions.
GERMANY_BBOX = BoundingBox(
    west=5.98865807458, south=47.3024876979, east=15.0169958839, north=54.983104153
)
WORLD_BBOX = BoundingBox(west=-180.0, south=-90.0, east=180.0, north=90.0)


def great_circle_km(start: Point, end: Point) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = sin(radians(end.longitude - start.longitude) / 2)
    cos_lat_product = cos(radians(start.latitude)) * cos(radians(end.latitude))
    half_chord = sqrt(
        F.abs(F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2))
    )
    return 2 * EARTH_RADIUS_KM * nanvl(asin(half_chord), lit(math.pi / 2))


def cartesian_km(location: Point) -> tuple[Column, Column, Column]:
    """Return Earth-centred x, y and z, so grids are continuous at the poles and antimeridian."""
    latitude = radians(location.latitude)
    longitude = radians(location.longitude)
    axis_distance = EARTH_RADIUS_KM * cos(latitude)
    return (
        axis_distance * cos(longitude),
        axis_distance * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    )


def grid_cell(location: Point, cells_per_degree: float) -> dict[str, Column]:
    """Return a point's ``cell_x`` and ``cell_y`` indices in a longitude-latitude grid."""
    return {
        "cell_x": floor(location.longitude * cells_per_degree).cast("int"),
        "cell_y": floor(location.latitude * cells_per_degree).cast("int"),
    }
