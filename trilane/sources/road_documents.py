"""Parsers for road API responses: road lists, and per-road warnings and roadworks."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    posexplode,
    posexplode_outer,
    rtrim,
    size,
    when,
)

from trilane.functions.documents import with_parsed_json
from trilane.functions.text import parse_decimal

HTTP_OK = 200

# The event type for each event service.
WARNING = "Warnung"
ROADWORKS = "Baustelle"
EVENT_TYPES = {"warning": WARNING, "roadworks": ROADWORKS}
LIST_SERVICE = "roads"
ROAD_SERVICES = (LIST_SERVICE, *EVENT_TYPES)

# Coordinates arrive as JSON numbers or strings; a STRING field accepts both.
EVENT_SCHEMA = """STRUCT<
    identifier: STRING, title: STRING, description: ARRAY<STRING>,
    coordinate: STRUCT<lat: STRING, long: STRING>, isBlocked: STRING, delayTimeValue: STRING
>"""
DOCUMENT_SCHEMA = f"roads: ARRAY<STRING>, warning: ARRAY<{EVENT_SCHEMA}>, roadworks: ARRAY<{EVENT_SCHEMA}>"

DELIVERY_ORDER = ("response_id", "event_index")
CONTENT_COLUMNS = ("title", "description", "latitude", "longitude")


def parse_documents(
    responses: DataFrame, services: tuple[str, ...] = ROAD_SERVICES
) -> DataFrame:
    """Filter responses to the given road services and parse their payloads.

    Adds three columns. ``readable`` is true for an HTTP 200 response with a JSON object payload.
    ``roads`` and ``events`` hold the array named after the service, or null if it is missing.
    """
    service = col("service")
    ok_payload = when(col("http_status") == HTTP_OK, col("payload"))
    events = (when(service == name, col(f"document.{name}")) for name in EVENT_TYPES)
    return (
        with_parsed_json(
            responses.filter(service.isin(*services)), ok_payload, DOCUMENT_SCHEMA
        )
        .withColumns(
            {
                "readable": col("document").isNotNull(),
                "roads": when(service == LIST_SERVICE, col("document.roads")),
                "events": coalesce(*events),
            }
        )
        .drop("document")
    )


def has_failed() -> Column:
    """Return whether a parsed response is missing the array expected for its service."""
    return col("roads").isNull() & col("events").isNull()


def flatten_events(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode documents into one typed row per event, keeping the other document columns.

    ``accepted`` flags events that have a road and all required fields. With ``keep_empty``, a
    document without events is kept as one row with a null ``event_index``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    lines = col("event.description")
    has_no_null_lines = size(array_compact(lines)) == size(lines)
    event_type = (
        when(col("service") == name, label) for name, label in EVENT_TYPES.items()
    )
    required = ("highway_name", "warning_id", *CONTENT_COLUMNS)
    return (
        documents.select("*", explode("events").alias("event_index", "event"))
        .withColumns(
            {
                "highway_name": col("request_key"),
                "event_type": coalesce(*event_type),
                "warning_id": rtrim("event.identifier"),
                "title": col("event.title"),
                "description": when(has_no_null_lines, array_join(lines, "\n")),
                "latitude": parse_decimal("event.coordinate.lat"),
                "longitude": parse_decimal("event.coordinate.long"),
                "blocked_text": col("event.isBlocked"),
                "delay_text": col("event.delayTimeValue"),
            }
        )
        .withColumn(
            "accepted", reduce(and_, (col(name).isNotNull() for name in required))
        )
        .drop("event", "events")
    )


def parse_events(responses: DataFrame) -> DataFrame:
    """Parse all events, including incomplete ones, from successful responses for a named road."""
    road_responses_df = responses.filter(
        col("request_key").isNotNull() & (col("http_status") == HTTP_OK)
    )
    return flatten_events(parse_documents(road_responses_df, tuple(EVENT_TYPES)))
