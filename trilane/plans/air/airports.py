"""Airport locations estimated from aircraft ground positions at departure and arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    stack,
    unix_micros,
    when,
)

from trilane.functions.times import MICROS_PER_SECOND, MINUTE, time_bucket_index
from trilane.operators.joins import lookup_join
from trilane.operators.medians import medians
from trilane.plans.air.states import read_positions
from trilane.sources.flight_documents import read_flights
from trilane.sources.scratch import checkpoint

GROUND_WINDOW_SECONDS = 10 * MINUTE


def positions_at_airports(
    positions: DataFrame,
    flights: DataFrame,
    window_seconds: int = GROUND_WINDOW_SECONDS,
) -> DataFrame:
    """Match each ground position to the airports its aircraft used within ``window_seconds``.

    This is a range join on time buckets of that length. Departures and arrivals whose windows
    overlap a bucket are aggregated to one row per aircraft and airport: the latest window end of
    events in or before the bucket, and the earliest window start of events after it. A position
    therefore matches each airport at most once, however many flights reference it.
    """
    event_columns = (
        "est_departure_airport",
        "first_seen",
        "est_arrival_airport",
        "last_seen",
    )
    event_time = col("second").cast("double")
    bucket = floor(col("second") / window_seconds)
    airport_windows = (
        flights.select(
            "icao24", stack(lit(2), *event_columns).alias("airport", "second")
        )
        .filter(col("airport") != "")
        .withColumn("slot", explode(sequence(bucket - 1, bucket + 1)))
        .groupBy("icao24", "slot", "airport")
        .agg(
            F.max(when(bucket <= col("slot"), event_time + window_seconds)).alias(
                "until"
            ),
            F.min(when(bucket > col("slot"), event_time - window_seconds)).alias(
                "since"
            ),
        )
    )
    on_ground = positions.filter("onground").withColumn(
        "slot", time_bucket_index("observed_at", window_seconds)
    )
    observed_time = unix_micros("observed_at") / MICROS_PER_SECOND
    return (
        lookup_join(
            on_ground, airport_windows, ["icao24", "slot"], spread_by="observed_at"
        )
        .filter((observed_time <= col("until")) | (observed_time >= col("since")))
        .select("airport", "icao24", "longitude", "latitude")
    )


def airport_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate airport locations as the median ground position around departures and arrivals."""
    flights = read_flights(spark, data_dir)
    airport_positions = checkpoint(
        positions_at_airports(read_positions(spark, data_dir), flights)
    )
    return (
        airport_positions.groupBy("airport")
        .agg(
            count("*").alias("n_positions"),
            count_distinct("icao24").alias("n_aircraft"),
        )
        .join(medians(airport_positions, "airport", "longitude"), "airport")
        .join(medians(airport_positions, "airport", "latitude"), "airport")
    )
