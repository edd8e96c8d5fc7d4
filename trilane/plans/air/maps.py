"""Position queries for the air traffic map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, zeroifnull

from trilane.functions.geo import grid_cell, point
from trilane.functions.times import time_bucket_start
from trilane.operators.joins import lookup_join
from trilane.operators.sampling import sample_per_group
from trilane.plans.air.airlines import airline_prefix, read_airline_lookup, with_airline
from trilane.plans.air.states import (
    BUCKET_SECONDS,
    POSITION_KEY,
    POSITION_VALUES,
    bucket_start,
    located_states,
    read_aircraft,
    read_positions,
)
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics

# The altitude colour scale runs from blue to red with a constant green channel.
FULL_CHANNEL = 255.0
GREEN = 50.0

POSITIONS_PER_CELL = 20


def in_newest_bucket(states: DataFrame) -> DataFrame:
    """Filter to located states in the latest time bucket. The filter is pushed down to the scan."""
    located = located_states(states)
    latest_bucket_start = located.agg(
        time_bucket_start(F.max("observed_at"), BUCKET_SECONDS)
    )
    return located.filter(col("observed_at") >= latest_bucket_start.scalar())


def with_aircraft_and_airline(
    positions: DataFrame, aircraft: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Join positions to aircraft and airlines, with one row per airline matching the callsign."""
    points = positions.select(bucket_start(), "state_id", "icao24", *POSITION_VALUES)
    detail_cols = ["callsign", "origin_country", "first_seen"]
    joined = lookup_join(
        points,
        aircraft.select("icao24", *detail_cols),
        ["icao24"],
        spread_by="state_id",
    )
    altitude = zeroifnull("altitude").alias("altitude_filled")
    return with_airline(
        joined.select(*points.columns, *detail_cols, altitude, airline_prefix()),
        airlines,
    )


def altitude_map_points(positions: DataFrame) -> DataFrame:
    """Colour positions by min-max scaled altitude, treating a null altitude as 0."""
    altitude = zeroifnull("altitude")
    points, altitude_range = checkpoint_with_metrics(
        positions.select(*POSITION_KEY, "longitude", "latitude", "altitude"),
        low=zeroifnull(F.min(altitude)),
        span=F.max(altitude) - F.min(altitude),
    )
    scaled = (altitude - altitude_range["low"]) / (altitude_range["span"] or 1.0)
    channels = {
        "r": FULL_CHANNEL * scaled,
        "g": lit(GREEN),
        "b": FULL_CHANNEL * (1 - scaled),
    }
    return points.withColumns(channels).withColumn("color", array(*channels))


def stratified_sample(positions: DataFrame, per_cell: int, seed: int) -> DataFrame:
    """Sample up to ``per_cell`` positions per one-degree cell, adding the cell's total count."""
    cell_cols = grid_cell(point(), 1)
    points = positions.select(
        "state_id", *POSITION_KEY, "longitude", "latitude", "altitude"
    )
    points = points.withColumns(cell_cols)
    cell_counts = points.groupBy(*cell_cols).agg(count("*").alias("n_in_cell"))
    sampled = sample_per_group(points, list(cell_cols), POSITION_KEY, per_cell, seed)
    return sampled.join(cell_counts, list(cell_cols)).select(
        *points.columns, "n_in_cell"
    )


def air_latest_positions(
    spark: SparkSession, data_dir: str, one_per_code: bool = False
) -> DataFrame:
    """Return all positions in the latest ten-minute bucket with their aircraft and airline."""
    latest_positions = checkpoint(read_positions(spark, data_dir, in_newest_bucket))
    aircraft = read_aircraft(spark, data_dir, among=latest_positions)
    airlines = read_airline_lookup(spark, data_dir, one_per_code)
    return with_aircraft_and_airline(latest_positions, aircraft, airlines)


def air_altitude_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest positions, coloured by altitude from blue (lowest) to red (highest)."""
    return altitude_map_points(read_positions(spark, data_dir, in_newest_bucket))


def air_map_sample(
    spark: SparkSession,
    data_dir: str,
    per_cell: int = POSITIONS_PER_CELL,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified random sample of positions, by default up to 20 per one-degree cell."""
    return stratified_sample(read_positions(spark, data_dir), per_cell, seed)
