"""Derive the positions and aircraft used by all air queries from raw aircraft states."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from trilane.functions.times import MINUTE, time_bucket_start
from trilane.operators.joins import lookup_join
from trilane.operators.keyed import first_per_key, merge_per_key
from trilane.plans.air.store import AIRCRAFT, POSITIONS, STORE_NAME
from trilane.sources.store import Snapshot, open_store
from trilane.sources.tables import has_table, read_table

BUCKET_SECONDS = 10 * MINUTE

POSITION_KEY = POSITIONS.key
POSITION_VALUES = (
    "last_position",
    "longitude",
    "latitude",
    "altitude",
    "geoaltitude",
    "onground",
    "groundspeed",
    "track",
    "vertical_rate",
    "squawk",
    "spi",
    "position_source",
)


def bucket_start() -> Column:
    """Return the start of the ten-minute bucket containing ``observed_at``."""
    return time_bucket_start("observed_at", BUCKET_SECONDS).alias("bucket_start")


def is_airborne(onground_col: str = "onground") -> Column:
    """Return whether an aircraft is airborne. A null on-ground flag counts as airborne."""
    return ~col(onground_col).eqNullSafe(True)


def located_states(states: DataFrame) -> DataFrame:
    """Filter to states with a non-null key and coordinates. Supports streaming DataFrames."""
    for required_col in (*POSITION_KEY, "longitude", "latitude"):
        states = states.filter(col(required_col).isNotNull())
    return states


def distinct_positions(states: DataFrame) -> DataFrame:
    """Deduplicate located states by aircraft and observation time, keeping the first to arrive."""
    # Put the timestamp first so that its numeric sort prefix resolves most comparisons.
    return first_per_key(located_states(states), ["observed_at", "icao24"], "state_id")


def latest_aircraft(states: DataFrame) -> DataFrame:
    """Return each aircraft's latest callsign, country, state id and run, plus ``first_seen``."""
    # Group by the string columns so that this pass over all states stays a hash aggregation.
    pre_aggregated = (
        states.filter(col("icao24").isNotNull())
        .groupBy("icao24", "callsign", "origin_country")
        .agg(
            F.max("state_id").alias("state_id"),
            max_by("fetched_at", "state_id").alias("fetched_at"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    return merge_per_key(
        pre_aggregated, ["icao24"], "state_id", first_seen=F.min("first_seen")
    )


def stored_positions(
    snapshot: Snapshot, days: Collection[str] | None = None
) -> DataFrame:
    """Read the positions table with state column names. ``callsign`` is not stored, so is null."""
    positions = snapshot.read(POSITIONS, days).withColumnRenamed(
        "position_id", "state_id"
    )
    return positions.withColumn("callsign", lit(None).cast("string"))


def air_store_in(spark: SparkSession, input_dir: str) -> Snapshot | None:
    """Return the air store snapshot, or None if ``input_dir`` has landed states or no store."""
    if has_table(spark, input_dir, "air_states"):
        return None
    snapshot = open_store(spark, input_dir, STORE_NAME).snapshot()
    return snapshot if snapshot.version else None


def read_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read landed states, duplicates included, from a data directory, or positions from a store."""
    snapshot = air_store_in(spark, input_dir)
    return (
        stored_positions(snapshot)
        if snapshot
        else read_table(spark, input_dir, "air_states")
    )


def read_positions(
    spark: SparkSession,
    input_dir: str,
    filter_fn: Callable[[DataFrame], DataFrame] = located_states,
) -> DataFrame:
    """Read positions as is from a store directory, or deduplicated from a data directory.

    ``filter_fn`` filters the rows by aircraft or time before deduplication.
    """
    if snapshot := air_store_in(spark, input_dir):
        return filter_fn(stored_positions(snapshot))
    return distinct_positions(filter_fn(read_table(spark, input_dir, "air_states")))


def read_aircraft(
    spark: SparkSession, input_dir: str, among: DataFrame | None = None
) -> DataFrame:
    """Read aircraft from a store or data directory, optionally limited to those in ``among``."""
    snapshot = air_store_in(spark, input_dir)
    df = (
        snapshot.read(AIRCRAFT)
        if snapshot
        else read_table(spark, input_dir, "air_states")
    )
    if among is not None:
        aircraft_keys = among.select("icao24").distinct()
        df = lookup_join(
            df, aircraft_keys, ["icao24"], "left_semi", spread_by="state_id"
        )
    return df if snapshot else latest_aircraft(df)
