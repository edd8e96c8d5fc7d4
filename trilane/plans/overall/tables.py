"""Read the input tables for quality checks and overviews from a data or store directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from trilane.plans.air import store as air
from trilane.plans.air.states import stored_positions
from trilane.plans.road import store as road
from trilane.plans.ship import store as ship
from trilane.sources.lookups import read_airlines
from trilane.sources.store import open_store
from trilane.sources.tables import read_table

_STORE_NAMES = (air.STORE_NAME, road.STORE_NAME, ship.STORE_NAME)


def is_store_folder(spark: SparkSession, path: str) -> bool:
    """Return whether any feed's store under ``path`` has a committed version."""
    return any(
        open_store(spark, path, name).snapshot().version for name in _STORE_NAMES
    )


def read_tables(
    spark: SparkSession, path: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named tables from a data directory or a store directory.

    For a store, unavailable tables are omitted, and ``air_states`` is derived by joining the
    stored positions to their aircraft's callsign.
    """

    def read_raw_table(name: str) -> DataFrame:
        if name == "airlines":
            return read_airlines(spark, path)
        return read_table(spark, path, name)

    if not is_store_folder(spark, path):
        return {name: read_raw_table(name) for name in names}
    air_snapshot, road_snapshot, ship_snapshot = (
        open_store(spark, path, name).snapshot() for name in _STORE_NAMES
    )
    callsigns = air_snapshot.read(air.AIRCRAFT).select("icao24", "callsign")
    tables = {table.name: road_snapshot.read(table) for table in road.ROAD_TABLES} | {
        "air_states": stored_positions(air_snapshot)
        .drop("callsign")
        .join(callsigns, "icao24", "left"),
        ship.REPORTS.name: ship.stored_positions(ship_snapshot),
        ship.WEATHER.name: ship_snapshot.read(ship.WEATHER),
    }
    return {name: tables[name] for name in names if name in tables}
