"""Destination queries: inbound traffic per port, arrival estimates and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from trilane.functions.destinations import is_known_destination, normalize_place_name
from trilane.functions.geo import KM_PER_NAUTICAL_MILE, great_circle_km, point
from trilane.operators.fuzzy import find_closest_matches
from trilane.operators.joins import lookup_join
from trilane.plans.ship.reports import (
    is_moving,
    get_latest_with_destination,
    filter_valid_coordinates,
)
from trilane.plans.ship.store import read_ship_positions, read_weather
from trilane.plans.ship.weather import newest_weather
from trilane.sources.scratch import checkpoint
from trilane.sources.weather_documents import with_weather_readings


def summarize_inbound_ships(positions: DataFrame, weather: DataFrame) -> DataFrame:
    """Count inbound ships per normalized destination and join the latest weather."""
    inbound = (
        get_latest_with_destination(positions)
        .groupBy("destination_name")
        .agg(
            count("*").alias("n_ships"),
            count_if(is_moving()).alias("n_moving"),
            count_distinct("destination").alias("n_spellings"),
        )
    )
    joined = inbound.join(newest_weather(weather), "destination_name", "left")
    return with_weather_readings(joined).select(
        *inbound.columns,
        col("updated_at").alias("weather_updated_at"),
        "temperature_2m",
        "wind_speed_10m",
    )


def estimate_arrivals(positions: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate each ship's distance and hours to its destination at its last reported speed."""
    places = newest_weather(weather.dropna(subset=["latitude", "longitude"])).select(
        "destination_name",
        "weather_destination",
        struct("latitude", "longitude").alias("place"),
    )
    remaining_hours = col("distance_km") / (KM_PER_NAUTICAL_MILE * col("sog"))
    ships = get_latest_with_destination(filter_valid_coordinates(positions))
    return (
        lookup_join(ships, places, ["destination_name"], spread_by="mmsi")
        .withColumn("distance_km", great_circle_km(point(), point("place.")))
        .withColumn("hours_to_go", when(is_moving(), remaining_hours))
        .select(
            "mmsi", "reported_at", "weather_destination", "distance_km", "hours_to_go"
        )
    )


def suggest_spellings(positions: DataFrame, weather: DataFrame) -> DataFrame:
    """Fuzzy match each destination without weather to a known name within edit distance 2."""
    known_names = checkpoint(
        weather.select(normalize_place_name("destination").alias("entry"))
        .filter(is_known_destination(col("entry")))
        .distinct()
    )
    unmatched = checkpoint(
        positions.select(normalize_place_name("destination").alias("text"), "mmsi")
        .filter(is_known_destination(col("text")))
        .groupBy("text")
        .agg(count_distinct("mmsi").alias("n_ships"))
        .join(known_names, col("text") == col("entry"), "left_anti")
    )
    suggestions = unmatched.join(
        find_closest_matches(unmatched, known_names), "text", "left"
    )
    return suggestions.toDF(
        "destination_name", "n_ships", "suggested_name", "edit_distance"
    )


def destination_inbound_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound ship counts and the latest weather for each normalized destination."""
    return summarize_inbound_ships(
        read_ship_positions(spark, data_dir), read_weather(spark, data_dir)
    )


def ship_arrival_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's remaining distance and sailing time to its destination."""
    return estimate_arrivals(
        read_ship_positions(spark, data_dir), read_weather(spark, data_dir)
    )


def destination_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a similar known name, if any, for each free-text destination without weather."""
    return suggest_spellings(
        read_ship_positions(spark, data_dir), read_weather(spark, data_dir)
    )
