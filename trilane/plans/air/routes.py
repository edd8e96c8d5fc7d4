"""Flight history queries: route lookup, flows between airports and position coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    lit,
    percentile,
    timestamp_seconds,
    unix_micros,
    when,
)

from trilane.functions.times import HOUR, MICROS_PER_SECOND, utc_day
from trilane.operators.intervals import aggregate_over_intervals
from trilane.operators.joins import asof_join
from trilane.plans.air.states import read_positions
from trilane.sources.flight_documents import read_flights
from trilane.sources.tables import read_table

ROUTE_LOOKBACK_HOURS = 3


def flight_time() -> Column:
    """Return a flight's end time in epoch seconds, falling back to its start time."""
    return coalesce("last_seen", "first_seen")


def _is_non_empty(col_name: str) -> Column:
    return col(col_name) != ""


def has_route() -> Column:
    """Return whether a flight has a departure or arrival airport."""
    return _is_non_empty("est_departure_airport") | _is_non_empty("est_arrival_airport")


def filter_flights_by_time(flights: DataFrame, earliest: int, latest: int) -> DataFrame:
    """Filter flights to a range of epoch seconds, allowing Parquet predicate pushdown."""
    start_fallback = col("last_seen").isNull() & col("first_seen").between(
        earliest, latest
    )
    return flights.filter(col("last_seen").between(earliest, latest) | start_fallback)


def flights_between_airports(flights: DataFrame) -> DataFrame:
    """Return the distinct flights that have both a departure and an arrival airport."""
    has_airports = _is_non_empty("est_departure_airport") & _is_non_empty(
        "est_arrival_airport"
    )
    return flights.filter(has_airports).distinct()


def with_routes(
    observations: DataFrame,
    flights: DataFrame,
    lookback_hours: float = ROUTE_LOOKBACK_HOURS,
) -> DataFrame:
    """Add the time and airports of each aircraft's latest flight as of ``fetched_at``.

    Flights with no airport are ignored. The three columns are null if no flight matches within
    ``lookback_hours``.
    """
    routes = flights.filter(has_route()).select(
        "icao24",
        flight_time().alias("flight_time"),
        col("est_departure_airport").alias("departure_airport"),
        col("est_arrival_airport").alias("arrival_airport"),
    )
    valid_routes = routes.dropna(subset=["icao24", "flight_time"])
    lookback_seconds = round(lookback_hours * HOUR)
    return asof_join(
        observations,
        valid_routes,
        "icao24",
        "fetched_at",
        "flight_time",
        lookback_seconds,
    )


def route_flows(flights: DataFrame) -> DataFrame:
    """Compute flight count, aircraft count and exact median duration per UTC day and route."""
    key_cols = ["flight_day", "departure_airport", "arrival_airport"]
    duration = col("last_seen") - col("first_seen")
    flight_durations = flights_between_airports(
        flights.filter(flight_time().isNotNull())
    ).select(
        utc_day(timestamp_seconds(flight_time())).alias("flight_day"),
        col("est_departure_airport").alias("departure_airport"),
        col("est_arrival_airport").alias("arrival_airport"),
        "icao24",
        when(duration >= 0, duration).alias("seconds"),
    )
    # Pre-aggregate to limit skew: a busy route's final task receives counts and a duration
    # histogram instead of individual flights.
    partial_counts = flight_durations.groupingSets(
        [[*key_cols, "icao24"], [*key_cols, "seconds"]], *key_cols, "icao24", "seconds"
    ).agg(count("*").alias("n"), (grouping("seconds") == 0).alias("by_duration"))
    return partial_counts.groupBy(key_cols).agg(
        F.sum(when(col("by_duration"), col("n"))).alias("n_flights"),
        count("icao24").alias("n_aircraft"),
        percentile("seconds", 0.5, col("n")).alias("median_seconds"),
    )


def flight_coverage(flights: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate the positions observed during each distinct flight with a start and end time."""
    intervals = flights.select(
        "icao24", col("first_seen").alias("start"), col("last_seen").alias("end")
    ).dropna()
    points = positions.select(
        "icao24",
        (unix_micros("observed_at") / MICROS_PER_SECOND).alias("at"),
        lit(1).alias("n_positions"),
        col("observed_at").alias("first_position_at"),
        col("observed_at").alias("last_position_at"),
        col("altitude").alias("max_altitude"),
    )
    aggregations = {
        "n_positions": F.sum,
        "first_position_at": F.min,
        "last_position_at": F.max,
        "max_altitude": F.max,
    }
    return (
        aggregate_over_intervals(points, intervals, "icao24", aggregations)
        .withColumnsRenamed({"start": "first_seen", "end": "last_seen"})
        .fillna(0, ["n_positions"])
    )


def air_route_lookup(
    spark: SparkSession, data_dir: str, lookback_hours: float = ROUTE_LOOKBACK_HOURS
) -> DataFrame:
    """Find the latest estimated route per aircraft and run, with a default three-hour lookback."""
    states = read_table(spark, data_dir, "air_states").filter(col("icao24").isNotNull())
    observations = states.select("fetched_at", "icao24").distinct()
    return with_routes(observations, read_flights(spark, data_dir), lookback_hours)


def air_route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily flight and aircraft counts and the median duration for each airport pair."""
    return route_flows(read_flights(spark, data_dir))


def air_positions_to_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's tracking coverage: position count, time range and maximum altitude."""
    flights = read_flights(spark, data_dir)
    return flight_coverage(flights, read_positions(spark, data_dir))
