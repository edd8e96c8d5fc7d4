"""Track analysis over each aircraft's consecutive positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from trilane.functions.geo import great_circle_km, point
from trilane.functions.times import HOUR, MINUTE, seconds_between, utc_day
from trilane.operators.joins import lookup_join
from trilane.operators.ordered import KeyedOrder, previous, sum_before
from trilane.operators.polygons import with_containing_areas
from trilane.plans.air.geofence import Geofence, read_geofence
from trilane.plans.air.routes import with_routes
from trilane.plans.air.states import (
    POSITION_KEY,
    POSITION_VALUES,
    is_airborne,
    read_aircraft,
    read_positions,
)
from trilane.sources.flight_documents import read_flights
from trilane.sources.lookups import read_borders
from trilane.sources.scratch import checkpoint

# Positions separated by a longer gap are not treated as a continuous track.
MAX_GAP_SECONDS = 30 * MINUTE
MAX_SPEED_KMH = 1500.0
POSITIONS_PER_PART = 1000
STEP_KM = 10.0

AIRCRAFT_DETAILS = (
    "callsign",
    "origin_country",
    "departure_airport",
    "arrival_airport",
    "first_seen",
)


def leg_seconds() -> Column:
    """Return the seconds elapsed since the position in the ``previous`` struct."""
    return seconds_between("previous.observed_at", "observed_at")


def leg_km() -> Column:
    """Return the great-circle distance from the position in the ``previous`` struct."""
    return great_circle_km(point("previous."), point())


def leg_speed_kmh() -> Column:
    """Return the implied speed since the position in the ``previous`` struct."""
    return leg_km() / (leg_seconds() / HOUR)


def position_jumps(
    positions: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Find positions whose implied speed from the previous one exceeds ``max_speed_kmh``."""
    legs = KeyedOrder.fit(positions, *POSITION_KEY).scan(
        positions, previous=previous("observed_at", "latitude", "longitude")
    )
    return legs.select(
        *POSITION_KEY,
        col("previous.observed_at").alias("previous_at"),
        leg_km().alias("distance_km"),
        leg_speed_kmh().alias("speed_kmh"),
    ).filter(col("speed_kmh") > max_speed_kmh)


def border_crossings(positions: DataFrame, geofence: Geofence) -> DataFrame:
    """Find border crossings between consecutive positions at most ``MAX_GAP_SECONDS`` apart."""
    legs = KeyedOrder.fit(positions, *POSITION_KEY).scan(
        geofence.with_inside(positions), previous=previous("observed_at", "inside")
    )
    is_crossing = (col("inside") != col("previous.inside")) & (
        leg_seconds() <= MAX_GAP_SECONDS
    )
    return legs.filter(is_crossing).select(
        *POSITION_KEY,
        col("previous.observed_at").alias("previous_at"),
        when(col("inside"), "entry").otherwise("exit").alias("crossing"),
        "longitude",
        "latitude",
    )


def flight_legs(
    positions: DataFrame,
    max_speed_kmh: float | None = None,
    order: KeyedOrder | None = None,
) -> DataFrame:
    """Sessionize airborne positions into flights, adding ``started_at`` and ``previous``.

    A flight ends on the ground, at a gap longer than ``MAX_GAP_SECONDS`` or, if ``max_speed_kmh``
    is set, at a leg that exceeds it.
    """
    is_same_flight = is_airborne("previous.onground") & (
        leg_seconds() <= MAX_GAP_SECONDS
    )
    if max_speed_kmh is not None:
        is_same_flight &= leg_speed_kmh() <= max_speed_kmh
    order = order or KeyedOrder.fit(positions, *POSITION_KEY)
    sessionized = order.stretches(
        positions, ["observed_at", "latitude", "longitude", "onground"], is_same_flight
    )
    return sessionized.filter(is_airborne()).withColumnRenamed("stretch", "started_at")


def flight_segments(positions: DataFrame) -> DataFrame:
    """Return one row per flight with its first non-null callsign, maximum altitude and distance."""
    callsign_observed_at = when(col("callsign").isNotNull(), col("observed_at"))

    def aggregate_flights(order: KeyedOrder, tracks: DataFrame) -> DataFrame:
        return (
            flight_legs(tracks, order=order)
            .groupBy("icao24", "started_at")
            .agg(
                F.max("observed_at").alias("ended_at"),
                count("*").alias("n_positions"),
                min_by("callsign", callsign_observed_at).alias("callsign"),
                F.max("altitude").alias("max_altitude"),
                zeroifnull(F.sum(leg_km())).alias("distance_km"),
            )
        )

    return KeyedOrder.fit(positions, *POSITION_KEY).per_key(
        positions, aggregate_flights
    )


def country_traffic(positions: DataFrame, borders: DataFrame) -> DataFrame:
    """Aggregate airborne traffic per country and UTC day. Position jumps add no distance or time.

    A leg counts towards the day it ends. It is split into equal steps of at most ``STEP_KM``, each
    attributed to the country containing its midpoint. Step 0 is the position itself.
    """
    step, n_steps = col("step"), col("n_steps")
    leg_fraction = (step - 0.5) / n_steps
    delta_lon = pmod(col("previous.longitude") - col("longitude") + 180, 360) - 180
    delta_lat = col("previous.latitude") - col("latitude")
    midpoint = {
        "longitude": pmod(col("longitude") + leg_fraction * delta_lon + 180, 360) - 180,
        "latitude": col("latitude") + leg_fraction * delta_lat,
    }
    steps = (
        flight_legs(positions, MAX_SPEED_KMH)
        .withColumns({"km": leg_km(), "seconds": leg_seconds()})
        .withColumn("n_steps", floor(col("km") / STEP_KM) + 1)
        .withColumn("step", explode(sequence(lit(0), zeroifnull(n_steps))))
        .withColumns(
            {
                axis: coalesce(when(step > 0, coord), axis)
                for axis, coord in midpoint.items()
            }
        )
    )

    def sum_prorated(col_name: str) -> Column:
        return zeroifnull(F.sum(when(step > 0, col(col_name) / n_steps)))

    return (
        with_containing_areas(steps, borders, "country_name", "state_id")
        .withColumn("country_name", explode_outer("areas"))
        .groupBy("country_name", utc_day("observed_at").alias("observed_day"))
        .agg(
            count_distinct("icao24").alias("n_aircraft"),
            count_if(step == 0).alias("n_positions"),
            sum_prorated("km").alias("distance_km"),
            (sum_prorated("seconds") / HOUR).alias("flight_hours"),
        )
    )


def trajectories(
    aircraft: DataFrame, positions: DataFrame, part_size: int = POSITIONS_PER_PART
) -> DataFrame:
    """Collect each aircraft's positions into parallel, time-ordered arrays, preserving nulls.

    Long trajectories are split into rows numbered by ``part_no``, so each row fits in task memory.
    """
    array_cols = ("observed_at", *POSITION_VALUES)
    details = checkpoint(aircraft.select("icao24", *AIRCRAFT_DETAILS))

    def build_parts(order: KeyedOrder, tracks: DataFrame) -> DataFrame:
        numbered = order.scan(tracks, earlier=sum_before(lit(1)))
        parts = numbered.groupBy(
            "icao24", (floor(col("earlier") / part_size) + 1).alias("part_no")
        ).agg(sort_array(collect_list(struct(*array_cols))).alias("points"))
        aircraft_lookup = order.hot(details) if order.cuts else details
        return lookup_join(
            parts,
            aircraft_lookup,
            ["icao24"],
            spread_by="part_no",
            partitioned=not order.cuts,
        )

    trajectory_parts = KeyedOrder.fit(positions, *POSITION_KEY).per_key(
        positions, build_parts
    )
    return trajectory_parts.select(
        *details.columns,
        "part_no",
        *(col("points")[name].alias(name) for name in array_cols),
    )


def air_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that imply a speed above 1500 km/h, a sign of faulty or spoofed reports."""
    return position_jumps(read_positions(spark, data_dir))


def air_border_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and location of each entry into or exit from German airspace."""
    return border_crossings(
        read_positions(spark, data_dir), read_geofence(spark, data_dir)
    )


def air_flight_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each aircraft's airborne positions into flights, with times, distance and altitude."""
    return flight_segments(read_positions(spark, data_dir))


def air_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's airports and full trajectory, with up to 1000 positions per row."""
    aircraft = read_aircraft(spark, data_dir)
    if "departure_airport" not in aircraft.columns:
        flights = read_flights(spark, data_dir, optional=True)
        aircraft = with_routes(aircraft, flights)
    return trajectories(aircraft, read_positions(spark, data_dir))


def air_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily aircraft count, kilometres and flight hours in each country's airspace."""
    borders = read_borders(spark, data_dir)
    return country_traffic(read_positions(spark, data_dir), borders)
