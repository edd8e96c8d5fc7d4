"""Ingest air traffic snapshots into the aircraft and positions tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from trilane.functions.geo import point
from trilane.functions.times import HOUR
from trilane.operators.keyed import merge_per_key
from trilane.plans.air.geofence import Geofence, has_null_key, read_geofence
from trilane.plans.air.routes import (
    ROUTE_LOOKBACK_HOURS,
    filter_flights_by_time,
    with_routes,
)
from trilane.plans.air.states import POSITION_KEY, distinct_positions, latest_aircraft
from trilane.plans.air.store import (
    AIRCRAFT,
    FLIGHTS,
    KEYLESS_STATES,
    POSITIONS,
    STORE_NAME,
)
from trilane.plans.loading import claim_new_files
from trilane.session import run_concurrently
from trilane.sources.flight_documents import read_flights
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics
from trilane.sources.store import Snapshot, Store, Transaction, open_store
from trilane.sources.tables import MissingInput, read_table


def merge_aircraft(
    stored: DataFrame, seen: DataFrame, keep_known_route: bool = False
) -> DataFrame:
    """Keep the latest record for each aircraft, preserving the earliest ``first_seen``.

    A run that finds no route clears the stored airports, unless ``keep_known_route`` is set.
    """
    combined = stored.withColumn("is_new", lit(False)).unionByName(
        seen.select(stored.columns).withColumn("is_new", lit(True))
    )
    recency = struct("state_id", "is_new")
    aggregations = {"first_seen": F.min("first_seen")}
    if keep_known_route:
        has_route = coalesce("departure_airport", "arrival_airport").isNotNull()
        for airport_col in ("departure_airport", "arrival_airport"):
            aggregations[airport_col] = max_by(airport_col, when(has_route, recency))
    return merge_per_key(combined, AIRCRAFT.key, recency, **aggregations).drop("is_new")


def upsert_aircraft(
    changes: Transaction,
    kept_states: DataFrame,
    flights: DataFrame,
    keep_known_route: bool = False,
    lookback_hours: float = ROUTE_LOOKBACK_HOURS,
) -> None:
    """Upsert the aircraft in the given states, each with its route as of its latest state."""
    fetched_seconds = unix_seconds("fetched_at")
    aircraft, fetch_range = checkpoint_with_metrics(
        latest_aircraft(kept_states),
        first=F.min(fetched_seconds),
        last=F.max(fetched_seconds),
    )
    if fetch_range["first"] is None:
        changes.create(AIRCRAFT)
        return
    earliest = fetch_range["first"] - round(lookback_hours * HOUR)
    updates = with_routes(
        aircraft,
        filter_flights_by_time(flights, earliest, fetch_range["last"]),
        lookback_hours,
    )
    changes.upsert(
        AIRCRAFT, updates, partial(merge_aircraft, keep_known_route=keep_known_route)
    )


def states_to_positions(states: DataFrame) -> DataFrame:
    """Convert states to deduplicated position rows, using ``state_id`` as ``position_id``."""
    return distinct_positions(states).withColumnRenamed("state_id", "position_id")


def store_positions(changes: Transaction, states: DataFrame) -> None:
    """Append new positions. Only a late-arriving state with a lower id replaces a stored one."""
    positions = states_to_positions(states)
    if not changes.folders(POSITIONS.name):
        changes.append(POSITIONS, positions)
        return
    key_cols = list(POSITION_KEY)
    stored_id = col("stored_id")
    existing = changes.met_again(POSITIONS, states).withColumnRenamed(
        "position_id", "stored_id"
    )
    rows_to_write, metrics = checkpoint_with_metrics(
        positions.join(existing.select(*key_cols, stored_id), key_cols, "left").filter(
            stored_id.isNull() | (col("position_id") < stored_id)
        ),
        overtaken=count(stored_id),
    )
    write = changes.upsert if metrics["overtaken"] else changes.append
    write(POSITIONS, rows_to_write)


def load_air(
    store: Store,
    states: DataFrame,
    flights: DataFrame,
    geofence: Geofence,
    keep_known_route: bool = False,
    lookback_hours: float = ROUTE_LOOKBACK_HOURS,
) -> None:
    """Load the unprocessed files of ``states`` into the store in a single commit.

    Raises ``MissingInput`` if the feed is empty, as that means an outage, not zero traffic.
    """
    if states.isEmpty():
        raise MissingInput("the air feed holds no states")
    with store.transaction() as changes:
        new_states = claim_new_files(changes, states, "states")
        if new_states is None:
            return
        # Stage the typed rows for all writes in a single pass over the feed.
        flagged = geofence.with_inside(
            new_states.filter(has_null_key() | geofence.box.contains(point()))
        )
        staged = checkpoint(flagged.filter(has_null_key() | col("inside")))
        valid_states = staged.filter(~has_null_key())
        run_concurrently(
            store.spark,
            partial(
                upsert_aircraft,
                changes,
                valid_states,
                flights,
                keep_known_route,
                lookback_hours,
            ),
            partial(
                changes.insert_absent, KEYLESS_STATES, staged.filter(has_null_key())
            ),
        )
        store_positions(changes, valid_states)


def read_known_flights(snapshot: Snapshot, data_dir: str) -> DataFrame:
    """Union the landed flight history with the stored flights loaded from service documents."""
    landed = read_flights(snapshot.spark, data_dir, optional=True)
    return landed.unionByName(snapshot.read(FLIGHTS).select(landed.columns))


def load_landed_air(
    store: Store,
    data_dir: str,
    keep_known_route: bool = False,
    lookback_hours: float = ROUTE_LOOKBACK_HOURS,
) -> None:
    """Run the air load on a data directory. Without flight history the airports stay null."""
    states = read_table(store.spark, data_dir, "air_states")
    flights = read_known_flights(store.snapshot(), data_dir)
    geofence = read_geofence(store.spark, data_dir)
    load_air(store, states, flights, geofence, keep_known_route, lookback_hours)


def air_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keep_known_route: bool = False,
    lookback_hours: float = ROUTE_LOOKBACK_HOURS,
) -> DataFrame:
    """Load the snapshots taken over Germany and return the stored positions."""
    store = open_store(spark, store_dir, STORE_NAME)
    load_landed_air(store, data_dir, keep_known_route, lookback_hours)
    return store.read(POSITIONS)


def air_aircraft_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keep_known_route: bool = False,
    lookback_hours: float = ROUTE_LOOKBACK_HOURS,
) -> DataFrame:
    """Upsert the latest callsign, country and route into the aircraft table only."""
    store = open_store(spark, store_dir, STORE_NAME)
    with store.transaction() as changes:
        new_states = claim_new_files(
            changes, read_table(spark, data_dir, "air_states"), "aircraft"
        )
        if new_states is not None:
            valid_states = read_geofence(spark, data_dir).keep(new_states)
            flights = read_known_flights(changes, data_dir)
            upsert_aircraft(
                changes, valid_states, flights, keep_known_route, lookback_hours
            )
    return store.read(AIRCRAFT).drop("state_id")
