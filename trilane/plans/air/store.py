"""Table definitions for the air store."""

from __future__ import annotations

from functools import partial

from trilane.functions.times import utc_day
from trilane.sources.store import Table
from trilane.sources.tables import SCHEMAS

STORE_NAME = "air"

AIRCRAFT = Table(
    "aircraft",
    """icao24 STRING, callsign STRING, origin_country STRING, departure_airport STRING,
    arrival_airport STRING, first_seen TIMESTAMP, state_id BIGINT""",
    key=("icao24",),
)
POSITIONS = Table(
    "air_positions",
    """position_id BIGINT, icao24 STRING, observed_at TIMESTAMP, last_position TIMESTAMP,
    longitude DOUBLE, latitude DOUBLE, altitude DOUBLE, geoaltitude DOUBLE, onground BOOLEAN,
    groundspeed DOUBLE, track DOUBLE, vertical_rate DOUBLE, squawk STRING, spi BOOLEAN,
    position_source INT""",
    key=("icao24", "observed_at"),
    partition=partial(utc_day, "observed_at"),
)
KEYLESS_STATES = Table("keyless_states", SCHEMAS["air_states"], key=("state_id",))

# Flights from service documents, keyed by document digest and index within the document.
_DELIVERED_FLIGHT = f"{SCHEMAS['flight_history']}, document STRING, flight_index INT"
FLIGHTS = Table("flights", _DELIVERED_FLIGHT, key=("document", "flight_index"))
REJECTED_FLIGHTS = Table("rejected_flights", _DELIVERED_FLIGHT, key=FLIGHTS.key)
UNREADABLE_FLIGHTS = Table(
    "unreadable_flight_documents",
    "document STRING, unreadable STRING",
    key=("document",),
)
