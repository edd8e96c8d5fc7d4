"""Shared predicates and filters for ship position reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from trilane.functions.destinations import is_known_destination, normalize_place_name
from trilane.functions.geo import WORLD_BBOX, point
from trilane.operators.keyed import first_per_key
from trilane.plans.ship.store import read_ship_positions

# Speed in knots below which a ship is considered stationary.
MIN_MOVING_SOG = 0.5
# AIS sentinel values for "speed not available" and "course not available".
SOG_NOT_AVAILABLE = 102.3
COG_NOT_AVAILABLE = 360.0


def is_still(sog_col: str = "sog") -> Column:
    """Return whether a report shows a stationary ship."""
    return col(sog_col) < MIN_MOVING_SOG


def is_moving() -> Column:
    """Return whether a report shows a ship moving at a known speed."""
    return (col("sog") >= MIN_MOVING_SOG) & (col("sog") < SOG_NOT_AVAILABLE)


def known_sog() -> Column:
    """Return the speed over ground, or null if unavailable."""
    return when(col("sog") < SOG_NOT_AVAILABLE, col("sog"))


def known_cog() -> Column:
    """Return the course over ground, or null if unavailable."""
    return when(col("cog") < COG_NOT_AVAILABLE, col("cog"))


def filter_valid_coordinates(positions: DataFrame) -> DataFrame:
    """Keep reports with valid coordinates; latitude 91 and longitude 181 mean "not available"."""
    return positions.filter(WORLD_BBOX.contains(point()))


def get_latest_with_destination(positions: DataFrame) -> DataFrame:
    """Return each ship's latest report with coordinates and a known ``destination_name``."""
    complete_reports = positions.filter(
        is_known_destination(normalize_place_name("destination"))
        & col("latitude").isNotNull()
        & col("longitude").isNotNull()
    )
    latest = first_per_key(complete_reports, ["mmsi"], desc("reported_at"))
    return latest.withColumn("destination_name", normalize_place_name("destination"))


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored position reports that have valid coordinates."""
    return filter_valid_coordinates(read_ship_positions(spark, data_dir))
