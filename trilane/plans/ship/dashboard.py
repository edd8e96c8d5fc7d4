"""Ship dashboard datasets: ships with a known destination, and destination weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    size,
    struct,
    when,
)

from trilane.functions.destinations import normalize_place_name
from trilane.functions.documents import numbers_as_text, with_parsed_json
from trilane.functions.geo import Point, point
from trilane.functions.text import first_non_empty, one_decimal
from trilane.functions.times import time_text
from trilane.operators.joins import lookup_join
from trilane.operators.sampling import sample_one_row
from trilane.plans.ship.reports import get_latest_with_destination
from trilane.plans.ship.store import read_ship_positions, read_weather
from trilane.sources.scratch import checkpoint
from trilane.sources.store import Snapshot, Store, open_store

PAGE_NAME = "ship_page"

# Display placeholders for missing names and values.
UNKNOWN_NAME = "Unbekannt"
MISSING_VALUE_TEXT = "-"

# Label, colour and radius in metres of the two map markers.
SHIP_MARKER = ("Schiff", [30, 144, 255], 25000)
DESTINATION_MARKER = ("Ziel", [255, 140, 0], 30000)

# Maps each weather card column to its JSON field in the current conditions and its unit.
WEATHER_FIELDS = {
    "temperature_text": ("temperature_2m", " °C"),
    "feels_like_text": ("apparent_temperature", " °C"),
    "wind_text": ("wind_speed_10m", " km/h"),
    "precipitation_text": ("precipitation", " mm"),
    "code_text": ("weather_code", ""),
}


def select_page_ships(positions: DataFrame) -> DataFrame:
    """Select each ship's latest report with a known destination for the dashboard."""
    return get_latest_with_destination(positions).drop("raw_payload", "created_at")


def with_destination_weather(ships: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join ships to weather, with one row per ship and stored spelling of its destination."""
    weather_lookup = weather.select(
        normalize_place_name("destination").alias("destination_name"),
        col("destination").alias("weather_destination"),
        col("latitude").alias("destination_latitude"),
        col("longitude").alias("destination_longitude"),
        "weather",
        "provider",
        col("updated_at").alias("weather_updated_at"),
    )
    joined = lookup_join(
        ships, weather_lookup, ["destination_name"], "left", spread_by="mmsi"
    )
    return joined.drop("destination_name")


def cards(ships: DataFrame) -> DataFrame:
    """Format the display card fields for each ship."""

    def format_value(text: Column, unit: str = "") -> Column:
        return coalesce(concat(text, lit(unit)), lit(MISSING_VALUE_TEXT))

    return ships.select(
        "mmsi",
        first_non_empty("ship_name", lit(UNKNOWN_NAME)).alias("name_text"),
        col("mmsi").cast("string").alias("mmsi_text"),
        "destination",
        time_text("reported_at").alias("time_text"),
        format_value(one_decimal("sog"), " kn").alias("speed_text"),
        format_value(one_decimal("cog"), "°").alias("course_text"),
        format_value(col("navigational_status").cast("string")).alias("status_text"),
    )


def map_points(candidates: DataFrame) -> DataFrame:
    """Build map markers for each ship and, if geocoded, its destination."""

    def build_marker(
        location: Point, label: str, color: list[int], radius: int
    ) -> Column:
        return struct(
            lit(label).alias("point_label"),
            location.latitude.alias("latitude"),
            location.longitude.alias("longitude"),
            lit(color).alias("color"),
            lit(radius).alias("radius"),
        )

    markers = array(
        build_marker(point(), *SHIP_MARKER),
        build_marker(point("destination_"), *DESTINATION_MARKER),
    )
    points = candidates.select("mmsi", "weather_destination", inline(markers))
    return points.dropna(subset=["latitude", "longitude"])


def weather_cards(weather: DataFrame) -> DataFrame:
    """Format each stored weather row for display, treating malformed JSON as missing weather."""
    schema = "current: MAP<STRING, STRING>"
    quoted_json = when(col("document").isNotNull(), numbers_as_text("weather"))
    validated = with_parsed_json(weather, "weather", schema).withColumn(
        "weather", quoted_json
    )
    parsed = with_parsed_json(validated.drop("document"), "weather", schema)
    current = col("document.current")
    has_weather = coalesce(size(current) > 0, lit(False))
    display_cols = {
        name: concat(coalesce(current[field], lit(MISSING_VALUE_TEXT)), lit(unit))
        for name, (field, unit) in WEATHER_FIELDS.items()
    } | {"updated_text": time_text("updated_at"), "provider": col("provider")}
    return parsed.select(
        "destination",
        has_weather.alias("has_weather"),
        *(when(has_weather, text).alias(name) for name, text in display_cols.items()),
    )


def refresh_ship_page(
    positions: DataFrame, weather: DataFrame, page_store: Store
) -> Snapshot:
    """Atomically replace all dashboard datasets."""
    ships = checkpoint(select_page_ships(positions))
    candidates = with_destination_weather(ships, weather)
    return page_store.publish(
        {
            "candidates": candidates,
            "cards": cards(ships),
            "map_points": map_points(candidates),
            "weather_cards": weather_cards(weather),
        }
    )


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    ships = select_page_ships(read_ship_positions(spark, data_dir))
    return with_destination_weather(ships, read_weather(spark, data_dir))


def ship_dashboard_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the ship dashboard and return its candidates: latest positions with weather."""
    return refresh_ship_page(
        read_ship_positions(spark, data_dir, store_dir),
        read_weather(spark, data_dir, store_dir),
        open_store(spark, store_dir, PAGE_NAME),
    ).read("candidates")


def ship_random_pick(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample one ship with a known destination, including weather; deterministic per seed."""
    return sample_one_row(
        _read_candidates(spark, data_dir), ["mmsi", "weather_destination"], seed
    )


def ship_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a display card for each ship with a known destination."""
    return cards(select_page_ships(read_ship_positions(spark, data_dir)))


def ship_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position and destination markers for each ship with a known destination."""
    return map_points(_read_candidates(spark, data_dir))


def destination_weather_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weather card for each stored destination."""
    return weather_cards(read_weather(spark, data_dir))
