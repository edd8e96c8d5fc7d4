"""Per-aircraft trajectories, flights and totals, built from the air store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from trilane.functions.times import seconds_between
from trilane.plans.air.ingest import load_landed_air
from trilane.plans.air.states import air_store_in, stored_positions
from trilane.plans.air.store import AIRCRAFT, STORE_NAME
from trilane.plans.air.tracks import AIRCRAFT_DETAILS, flight_segments, trajectories
from trilane.sources.scratch import checkpoint
from trilane.sources.store import Snapshot, Store, open_store

LOGBOOK_NAME = "air_logbook"


def logbook(aircraft: DataFrame, positions: DataFrame, flights: DataFrame) -> DataFrame:
    """Return one row of flight totals for each aircraft with at least one position."""
    position_stats = positions.groupBy("icao24").agg(
        count("*").alias("n_positions"), F.max("observed_at").alias("last_observed_at")
    )
    flight_stats = flights.groupBy("icao24").agg(
        count("*").alias("n_flights"),
        F.sum(seconds_between("started_at", "ended_at")).alias("airborne_seconds"),
        F.sum("distance_km").alias("distance_km"),
    )
    details = aircraft.select("icao24", *AIRCRAFT_DETAILS)
    return (
        details.join(position_stats, "icao24")
        .join(flight_stats, "icao24", "left")
        .fillna(0)
    )


def refresh_logbook(snapshot: Snapshot, output_store: Store) -> Snapshot:
    """Atomically replace the trajectories, flights and logbook from one air store snapshot."""
    aircraft = snapshot.read(AIRCRAFT)
    positions = stored_positions(snapshot)
    flights = checkpoint(flight_segments(positions).drop("callsign"))
    return output_store.publish(
        {
            "trajectories": trajectories(aircraft, positions),
            "flights": flights,
            "logbook": logbook(aircraft, positions, flights),
        }
    )


def air_logbook_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the logbook: each aircraft's airports, flights, hours and kilometres over Germany.

    Landed snapshots are loaded first. If ``data_dir`` is a store directory, it is read as is.
    """
    snapshot = air_store_in(spark, data_dir)
    if snapshot is None:
        store = open_store(spark, store_dir, STORE_NAME)
        load_landed_air(store, data_dir)
        snapshot = store.snapshot()
    return refresh_logbook(snapshot, open_store(spark, store_dir, LOGBOOK_NAME)).read(
        "logbook"
    )
