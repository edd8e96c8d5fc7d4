"""Parsers for geocoding and weather API responses, and for stored weather documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    get,
    json_object_keys,
    lit,
    split,
    when,
)

from trilane.functions.documents import with_parsed_json
from trilane.functions.text import parse_decimal
from trilane.operators.keyed import first_per_key
from trilane.sources.road_documents import HTTP_OK

PLACE_SCHEMA = """
    results: ARRAY<STRUCT<
        name: STRING, country: STRING, admin1: STRING, latitude: DOUBLE, longitude: DOUBLE
    >>"""
# Current conditions are passed through unchanged, so they are read as a JSON string.
FORECAST_SCHEMA = "current: STRING"
STORED_WEATHER_SCHEMA = """
    resolved_name: STRING, current: STRUCT<temperature_2m: DOUBLE, wind_speed_10m: DOUBLE>"""


def parse_places(responses: DataFrame) -> DataFrame:
    """Return the top geocoding match, if any, from the latest response for each ``place_text``."""
    geocode_df = responses.filter(col("service") == "geocode")
    latest_df = _get_latest_responses(
        geocode_df.withColumnRenamed("request_key", "place_text"), ["place_text"]
    )
    return (
        with_parsed_json(latest_df, "payload", PLACE_SCHEMA)
        .select("place_text", get("document.results", 0).alias("best"))
        .select("place_text", "best.*")
        .withColumnRenamed("name", "resolved_name")
        .dropna(subset=["latitude", "longitude"])
    )


def parse_current_conditions(responses: DataFrame) -> DataFrame:
    """Return ``current`` (as JSON) and ``run_at`` from the latest response per coordinate pair."""
    coordinates = split("request_key", ",", 2)
    weather_df = responses.filter(col("service") == "weather").withColumns(
        {
            "latitude": parse_decimal(get(coordinates, 0)),
            "longitude": parse_decimal(get(coordinates, 1)),
        }
    )
    has_current_key = array_contains(json_object_keys("payload"), "current")
    current = coalesce("document.current", when(has_current_key, "null"), lit("{}"))
    return (
        with_parsed_json(
            _get_latest_responses(weather_df, ["latitude", "longitude"]),
            "payload",
            FORECAST_SCHEMA,
        )
        .filter(col("document").isNotNull())
        .select("latitude", "longitude", current.alias("current"), "run_at")
    )


def with_weather_readings(weather: DataFrame) -> DataFrame:
    """Add place name, temperature and wind speed from the ``weather`` JSON (null if malformed)."""
    parsed_df = with_parsed_json(weather, "weather", STORED_WEATHER_SCHEMA)
    return parsed_df.select(
        *weather.columns, "document.resolved_name", "document.current.*"
    )


def _get_latest_responses(responses: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the latest response per key if it succeeded, with no fallback to older responses."""
    latest_df = first_per_key(
        responses.dropna(subset=key_cols), key_cols, desc("response_id")
    )
    return latest_df.filter(col("http_status") == HTTP_OK)
