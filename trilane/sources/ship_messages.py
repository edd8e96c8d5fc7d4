"""Parsers that extract positions and destination corrections from JSON vessel messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get_json_object, lit, size, when

from trilane.functions.destinations import (
    UNKNOWN_DESTINATION,
    normalize_destination,
    is_known_destination,
)
from trilane.functions.documents import with_parsed_json
from trilane.functions.geo import BoundingBox, point
from trilane.functions.text import first_non_empty
from trilane.functions.times import parse_instant

# ShipStaticData is parsed as a map because two of its keys differ only by case.
MESSAGE_SCHEMA = """
    MessageType: STRING,
    MetaData: STRUCT<
        MMSI: STRING, ShipName: STRING, Destination: STRING, time_utc: STRING, timestamp: STRING
    >,
    Message: STRUCT<
        PositionReport: STRUCT<
            Latitude: DOUBLE, Longitude: DOUBLE, Sog: DOUBLE, Cog: DOUBLE, NavigationalStatus: INT
        >,
        ShipStaticData: MAP<STRING, STRING>
    >"""

# Maps each position report field to its output column.
REPORT_COLUMNS = {
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Sog": "sog",
    "Cog": "cog",
    "NavigationalStatus": "navigational_status",
}

BROKEN = "broken"
NO_MMSI = "no_mmsi"
CORRECTION = "correction"
POSITION = "position"
IGNORED = "ignored"


def is_kind(*kinds: str) -> Column:
    """Return whether a parsed message's ``kind`` is one of ``kinds``."""
    return col("kind").isin(*kinds)


def is_subscribed(boxes: Sequence[Sequence[float]]) -> Column:
    """Return whether a parsed message is static data or a position report inside any box.

    Each bounding box is given as (west, south, east, north).
    """
    message_type = col("message_type")
    in_any_box = reduce(
        or_, (BoundingBox(*box).contains(point()) for box in boxes), lit(False)
    )
    return (message_type == "ShipStaticData") | (
        (message_type == "PositionReport") & in_any_box
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into typed columns and classify it by ``kind``. Supports streaming.

    A message with static data and a valid destination is a correction, even if it also contains a
    position. A message without a parseable timestamp falls back to ``received_at`` and is flagged
    with ``time_fallback``, so reprocessing is deterministic. Messages are not deduplicated.
    """
    meta = col("document.MetaData")
    report = col("document.Message.PositionReport")
    static = col("document.Message.ShipStaticData")
    destination = first_non_empty(
        meta["Destination"], static["Destination"], static["destination"]
    )
    parsed_df = with_parsed_json(messages, "payload", MESSAGE_SCHEMA).withColumns(
        {
            "message_type": col("document.MessageType"),
            "mmsi": meta["MMSI"].try_cast("bigint"),
            "ship_name": meta["ShipName"],
            **{column: report[field] for field, column in REPORT_COLUMNS.items()},
            "destination": coalesce(destination, lit(UNKNOWN_DESTINATION)),
            "sent_at": parse_instant(
                first_non_empty(meta["time_utc"], meta["timestamp"])
            ),
        }
    )
    # Only the raw JSON distinguishes an empty report from one whose fields are all null.
    has_report = report.isNotNull() & (
        coalesce(*REPORT_COLUMNS.values()).isNotNull()
        | (get_json_object("payload", "$.Message.PositionReport") != "{}")
    )
    kind = (
        when(col("document").isNull(), BROKEN)
        .when(col("mmsi").isNull(), NO_MMSI)
        .when(
            (size(static) > 0)
            & is_known_destination(normalize_destination("destination")),
            CORRECTION,
        )
        .when(has_report, POSITION)
        .otherwise(IGNORED)
    )
    return parsed_df.withColumns(
        {
            "kind": kind,
            "reported_at": coalesce("sent_at", "received_at"),
            "time_fallback": col("sent_at").isNull(),
        }
    ).drop("document", "sent_at")


def parse_corrections(messages: DataFrame) -> DataFrame:
    """Extract destination corrections without deduplicating them. Supports streaming."""
    # Prefilter by substring to skip JSON parsing for most messages. Also match Unicode escapes,
    # since JSON may escape any character of a key.
    payload = col("payload")
    candidates_df = messages.filter(
        payload.contains("ShipStaticData") | payload.contains("\\u00")
    )
    corrections_df = parse_messages(candidates_df).filter(is_kind(CORRECTION))
    return corrections_df.select("message_id", "received_at", "mmsi", "destination")
