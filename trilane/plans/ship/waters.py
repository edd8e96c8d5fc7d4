"""Close encounters, port calls and mooring areas. Inputs are reports with valid coordinates."""

from __future__ import annotations

from operator import lt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    least,
    timestamp_micros,
    unix_micros,
)

from trilane.functions.geo import grid_cell, point
from trilane.functions.times import MICROS_PER_SECOND
from trilane.operators.components import pack_cell, unpack_cell, with_component
from trilane.operators.joins import lookup_join
from trilane.operators.keyed import first_per_key
from trilane.operators.proximity import proximity_join
from trilane.plans.ship.reports import is_moving, is_still, read_fixes
from trilane.plans.ship.store import read_weather
from trilane.plans.ship.tracks import detect_stops
from trilane.plans.ship.weather import newest_weather
from trilane.sources.scratch import checkpoint

ENCOUNTER_KM = 0.5
ENCOUNTER_SECONDS = 60

PORT_RADIUS_KM = 2.0

MOORING_CELLS_PER_DEGREE = 128
MIN_REPORTS_PER_CELL = 3
# Edges are undirected, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_close_encounters(
    fixes: DataFrame,
    radius_km: float = ENCOUNTER_KM,
    seconds: float = ENCOUNTER_SECONDS,
) -> DataFrame:
    """Find pairs of moving ships that reported within ``radius_km`` and ``seconds``."""
    moving = fixes.filter(is_moving()).select(
        "mmsi", unix_micros("reported_at").alias("micros"), "latitude", "longitude"
    )
    contact_micros = least("probe.micros", "target.micros")
    return (
        proximity_join(
            moving,
            moving,
            radius_km,
            {"micros": seconds * MICROS_PER_SECOND},
            "mmsi",
            lt,
        )
        .groupBy(col("probe.mmsi").alias("mmsi_a"), col("target.mmsi").alias("mmsi_b"))
        .agg(
            count("*").alias("n_contacts"),
            F.min("distance_km").alias("min_distance_km"),
            timestamp_micros(F.min(contact_micros)).alias("first_contact_at"),
        )
    )


def find_port_calls(
    stops: DataFrame, weather: DataFrame, radius_km: float = PORT_RADIUS_KM
) -> DataFrame:
    """Match each stop to the nearest known port within ``radius_km``, dropping unmatched stops."""
    ports = (
        newest_weather(weather.dropna(subset=["latitude", "longitude"]))
        .groupBy("latitude", "longitude")
        .agg(F.min("destination_name").alias("port_name"))
    )
    candidates = proximity_join(checkpoint(stops), checkpoint(ports), radius_km).select(
        "probe.mmsi",
        "target.port_name",
        "probe.started_at",
        "probe.ended_at",
        "distance_km",
    )
    return first_per_key(candidates, ["mmsi", "started_at"], "distance_km", "port_name")


def find_mooring_areas(
    fixes: DataFrame, min_reports: int = MIN_REPORTS_PER_CELL
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_reports`` stationary reports into areas."""
    cell = grid_cell(point(), MOORING_CELLS_PER_DEGREE)
    visits = checkpoint(
        fixes.filter(is_still())
        .groupBy(pack_cell(*cell.values()).alias("cell"), "mmsi")
        .agg(count("*").alias("n_reports"))
    )
    dense_cells = checkpoint(
        visits.groupBy("cell")
        .agg(F.sum("n_reports").alias("n_reports"))
        .filter(col("n_reports") >= min_reports)
    )

    x, y = unpack_cell(col("cell"), 2)
    neighbours = array(*(pack_cell(x + dx, y + dy) for dx, dy in _FORWARD_NEIGHBOURS))
    edges = dense_cells.select(
        col("cell").alias("a"), explode(neighbours).alias("b")
    ).join(dense_cells.select(col("cell").alias("b")), "b", "left_semi")
    clustered_cells = with_component(dense_cells, "cell", "cell", edges)

    areas = (
        lookup_join(
            visits,
            clustered_cells.select("cell", "component"),
            ["cell"],
            spread_by="mmsi",
        )
        .groupBy("component")
        .agg(
            count_distinct("cell").alias("area_cells"),
            count_distinct("mmsi").alias("area_ships"),
        )
    )
    area_x, area_y = unpack_cell(col("component"), 2)
    return lookup_join(clustered_cells, areas, ["component"], spread_by="cell").select(
        x.alias("cell_x"),
        y.alias("cell_y"),
        "n_reports",
        area_x.alias("area_x"),
        area_y.alias("area_y"),
        "area_cells",
        "area_ships",
    )


def ship_close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of moving ships that came within 500 metres of each other."""
    return find_close_encounters(read_fixes(spark, data_dir))


def ship_mooring_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify berths and anchorages as connected areas where ships are stationary."""
    return find_mooring_areas(read_fixes(spark, data_dir))


def ship_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ports where ships actually stopped, regardless of their reported destination."""
    return find_port_calls(
        detect_stops(read_fixes(spark, data_dir)), read_weather(spark, data_dir)
    )
