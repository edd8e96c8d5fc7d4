"""Streaming jobs for vessel messages."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trilane.functions.destinations import normalize_place_name
from trilane.functions.geo import GERMANY_BBOX, BoundingBox
from trilane.functions.times import utc_day
from trilane.operators.joins import lookup_join
from trilane.operators.keyed import merge_per_key
from trilane.plans.loading import create_missing_tables
from trilane.plans.ship.store import (
    CORRECTIONS,
    REPORTS,
    STORE_NAME,
    apply_messages,
    read_weather,
    stored_positions,
)
from trilane.plans.ship.weather import newest_weather
from trilane.sources.ship_messages import (
    is_subscribed,
    parse_corrections,
    parse_messages,
)
from trilane.sources.store import Table, Transaction, open_store
from trilane.sources.tables import stream_table
from trilane.sources.weather_documents import with_weather_readings
from trilane.streaming.runner import FILES_PER_BATCH, write_stream_to_store

log = logging.getLogger(__name__)

SUBSCRIBED_MESSAGES = Table(
    "subscribed_messages",
    "message_id BIGINT, received_at TIMESTAMP, message_type STRING, mmsi BIGINT, payload STRING",
    key=("message_id",),
    partition=partial(utc_day, "received_at"),
)


def filter_subscribed_messages(
    messages: DataFrame, boxes: Sequence[BoundingBox] = (GERMANY_BBOX,)
) -> DataFrame:
    """Return all static data messages, plus position reports inside any of the bounding boxes."""
    subscribed = parse_messages(messages).filter(is_subscribed(boxes))
    return subscribed.select(
        "message_id", "received_at", "message_type", "mmsi", "payload"
    )


def pass_on_once(changes: Transaction, messages: DataFrame) -> None:
    """Deduplicate the messages and insert those that are not already stored."""
    changes.insert_absent(SUBSCRIBED_MESSAGES, messages.distinct())


def merge_batch(changes: Transaction, parsed: DataFrame) -> None:
    """Merge a micro-batch into the store and log its position message count."""
    n_positions = apply_messages(changes, parsed)
    log.info(
        "batch %d has %d position messages", changes.notes["batch_id"], n_positions
    )


def ship_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the positions table, applying corrections retroactively with no lookback limit."""
    store = open_store(spark, store_dir, STORE_NAME)
    create_missing_tables(store, data_dir, REPORTS)
    messages = stream_table(spark, data_dir, "ship_messages", files_per_batch)
    write_stream_to_store(parse_messages(messages), store, merge_batch)
    return stored_positions(store.snapshot())


def ship_subscription_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    boxes: Sequence[BoundingBox] = (GERMANY_BBOX,),
) -> DataFrame:
    """Write each message matching the subscribed types and bounding boxes exactly once."""
    store = open_store(spark, store_dir, "ship_subscription_stream")
    subscribed = filter_subscribed_messages(
        stream_table(spark, data_dir, "ship_messages", files_per_batch), boxes
    )
    write_stream_to_store(subscribed, store, pass_on_once)
    return store.read(SUBSCRIBED_MESSAGES)


def ship_destination_weather_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each ship's latest reported destination and enrich it with stored weather data."""
    store = open_store(spark, store_dir, "ship_destination_stream")
    corrections = parse_corrections(
        stream_table(spark, data_dir, "ship_messages", files_per_batch)
    )
    latest = merge_per_key(corrections.drop("received_at"), ["mmsi"], "message_id")
    write_stream_to_store(
        latest,
        store,
        lambda changes, batch_df: changes.upsert(CORRECTIONS, batch_df),
        "update",
    )

    # Join weather at read time so it does not go stale while a ship's destination is unchanged.
    weather = newest_weather(read_weather(spark, data_dir, store_dir))
    readings = with_weather_readings(weather).select(
        "destination_name", "weather_destination", "temperature_2m", "wind_speed_10m"
    )
    ships = store.read(CORRECTIONS).withColumn(
        "destination_name", normalize_place_name("destination")
    )
    joined = lookup_join(
        ships, readings, ["destination_name"], "left", spread_by="mmsi"
    )
    return joined.drop("destination_name")
