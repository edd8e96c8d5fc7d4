"""Refresh the weather data for ship destinations."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    when,
)

from trilane.functions.destinations import (
    normalize_destination,
    is_known_destination,
    normalize_place_name,
)
from trilane.functions.documents import to_json_object
from trilane.functions.geo import BoundingBox
from trilane.functions.text import strip_white_space
from trilane.functions.times import format_iso_timestamp
from trilane.operators.joins import lookup_join
from trilane.operators.keyed import first_per_key
from trilane.operators.ranking import top_k
from trilane.operators.unions import tagged_union
from trilane.plans.loading import create_missing_tables, claim_new_files
from trilane.plans.ship.ingest import load_ships
from trilane.plans.ship.store import (
    CORRECTIONS,
    REPORTS,
    STORE_NAME,
    WEATHER,
    WEATHER_CURRENT_KEY,
    read_ship_positions,
    read_weather,
    stored_positions,
    with_corrections,
)
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics
from trilane.sources.store import Store, Table, Transaction, open_store
from trilane.sources.tables import SCHEMAS, read_for_parsing, read_table
from trilane.sources.weather_documents import (
    parse_current_conditions,
    parse_places,
    with_weather_readings,
)

log = logging.getLogger(__name__)

PROVIDER = "open-meteo"
QUEUE_LENGTH = 50
LOOKUP_SERVICES = ("geocode", "weather")

LATEST_RESPONSES = Table(
    "newest_answers", SCHEMAS["api_responses"], key=("service", "request_key")
)
REPORTED_DESTINATIONS = Table(
    "named_destinations",
    "mmsi BIGINT, destination STRING, written_by BIGINT, reported_at TIMESTAMP",
)


def newest_weather(weather: DataFrame) -> DataFrame:
    """Return the latest row per ``destination_name``, its raw name as ``weather_destination``."""
    normalized = weather.withColumn(
        "destination_name", normalize_place_name("destination")
    )
    latest = first_per_key(
        normalized, ["destination_name"], desc("updated_at"), "destination"
    )
    return latest.withColumnRenamed("destination", "weather_destination")


def build_weather_rows(destinations: DataFrame, responses: DataFrame) -> DataFrame:
    """Build a row for each distinct ``destination`` whose geocode and weather lookups succeeded."""
    provider = lit(PROVIDER).alias("provider")
    summary = struct(
        col("place_text").alias("destination"),
        "latitude",
        "longitude",
        "resolved_name",
        "country",
        "admin1",
        format_iso_timestamp("run_at").alias("fetched_at"),
        provider,
    )
    geocoded = (
        destinations.filter(is_known_destination(normalize_destination("destination")))
        .select("destination", strip_white_space("destination").alias("place_text"))
        .join(parse_places(responses), "place_text")
    )
    coordinates = ["latitude", "longitude"]
    conditions = parse_current_conditions(responses)
    return lookup_join(
        geocoded, conditions, coordinates, spread_by="destination"
    ).select(
        "destination",
        *coordinates,
        to_json_object(summary, current=col("current")).alias("weather"),
        provider,
        col("run_at").alias("updated_at"),
    )


def refresh_weather(
    txn: Transaction, destinations: DataFrame, responses: DataFrame
) -> DataFrame:
    """Upsert weather for the given destinations and record the row count in the commit metadata.

    Returns the destinations written, each with ``weather_state`` 'inserted' or 'replaced'.
    """
    updates, metrics = checkpoint_with_metrics(
        build_weather_rows(destinations, responses), rows=count("*")
    )
    existing = txn.read(WEATHER).select(
        "destination", lit("replaced").alias("weather_state")
    )
    txn.upsert(WEATHER, updates)
    txn.notes["destinations_written"] = metrics["rows"]
    log.info("found the weather of %d destinations", metrics["rows"])
    return (
        updates.select("destination")
        .join(existing, "destination", "left")
        .fillna("inserted")
    )


def count_destination_traffic(positions: DataFrame) -> DataFrame:
    """Count reports and distinct ships for each raw destination value."""
    return (
        positions.filter(col("destination").isNotNull())
        .groupBy("destination")
        .agg(count("*").alias("n_positions"), count_distinct("mmsi").alias("n_ships"))
    )


def summarize_weather_coverage(
    destinations: DataFrame, upserted: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each destination with its weather refresh status and last update time."""
    fallback_state = when(col("updated_at").isNotNull(), "kept").otherwise("none")
    return (
        destinations.join(upserted, "destination", "left")
        .join(weather, "destination", "left")
        .select(
            *destinations.columns,
            coalesce("weather_state", fallback_state).alias("weather_state"),
            col("updated_at").alias("weather_updated_at"),
        )
    )


def _load_landed_messages(
    store: Store, data_dir: str, drop_untimed: bool, boxes: Sequence[BoundingBox] | None
) -> None:
    create_missing_tables(store, data_dir, REPORTS, WEATHER)
    load_ships(
        store,
        read_for_parsing(store.spark, data_dir, "ship_messages"),
        drop_untimed,
        boxes,
    )


def load_landed_ships(
    store: Store,
    data_dir: str,
    drop_untimed: bool = False,
    boxes: Sequence[BoundingBox] | None = None,
) -> None:
    """Run the ship job incrementally: load new messages, then refresh stale weather.

    The refresh reads only new responses and reports. The state it needs from earlier ones is kept
    in two small tables.
    """
    _load_landed_messages(store, data_dir, drop_untimed, boxes)
    with store.transaction() as txn:
        if _load_new_responses(txn, data_dir) or WEATHER_CURRENT_KEY not in txn.notes:
            refresh_weather(
                txn, _get_current_destinations(txn), txn.read(LATEST_RESPONSES)
            )
            txn.notes[WEATHER_CURRENT_KEY] = True


def _load_new_responses(txn: Transaction, data_dir: str) -> bool:
    """Upsert new response files into ``LATEST_RESPONSES`` and return whether there were any."""
    new_responses = claim_new_files(
        txn, read_table(txn.spark, data_dir, "api_responses"), "answers"
    )
    if new_responses is not None:
        lookup_responses = new_responses.filter(col("service").isin(*LOOKUP_SERVICES))
        txn.upsert(LATEST_RESPONSES, lookup_responses, _merge_responses)
    return new_responses is not None


def _merge_responses(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return first_per_key(
        stored.unionByName(arrived), LATEST_RESPONSES.key, desc("response_id")
    )


def _get_current_destinations(txn: Transaction) -> DataFrame:
    """Return the distinct corrected destinations, including any from reports since overwritten.

    Only the first and last report written per ship and destination are needed: a correction
    overrides some of the group if it overrides the first, and all of it if it also overrides the last.
    """

    def merge_first_and_last(stored: DataFrame, reports: DataFrame) -> DataFrame:
        write_order = struct("written_by", "reported_at")
        return (
            stored.unionByName(reports.select(stored.columns))
            .groupBy("mmsi", "destination")
            .agg(
                array_distinct(array(F.min(write_order), F.max(write_order))).alias(
                    "ends"
                )
            )
            .select("mmsi", "destination", inline("ends"))
        )

    new_reports = claim_new_files(txn, txn.read(REPORTS), "destinations")
    if new_reports is not None:
        txn.upsert(REPORTED_DESTINATIONS, new_reports, merge_first_and_last)
    corrected = with_corrections(txn.read(REPORTED_DESTINATIONS), txn.read(CORRECTIONS))
    return corrected.select("destination").distinct()


def build_refresh_queues(
    positions: DataFrame, weather: DataFrame, length: int
) -> DataFrame:
    """Rank the destinations to refresh next under a request quota, using two strategies.

    'alphabetical' starves names that sort later; 'stalest' eventually reaches every name.
    """
    candidates = checkpoint(
        positions.select("destination")
        .distinct()
        .filter(is_known_destination(normalize_place_name("destination")))
        .join(weather.select("destination", "updated_at"), "destination", "left")
    )
    strategies = {
        "alphabetical": ["destination"],
        "stalest": [asc_nulls_first("updated_at"), "destination"],
    }
    queues = {
        name: top_k(candidates, length, order, "queue_rank")
        for name, order in strategies.items()
    }
    return tagged_union("strategy", queues).select(
        "strategy", "queue_rank", *candidates.columns
    )


def destination_weather_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Geocode every known destination, refresh its weather and return the weather table."""
    store = open_store(spark, store_dir, STORE_NAME)
    create_missing_tables(store, data_dir, WEATHER)
    destinations = (
        read_ship_positions(spark, data_dir, store_dir).select("destination").distinct()
    )
    with store.transaction() as txn:
        refresh_weather(txn, destinations, read_table(spark, data_dir, "api_responses"))
    return with_weather_readings(store.read(WEATHER)).drop("wind_speed_10m")


def ship_ingest_with_weather(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    drop_untimed: bool = False,
    boxes: Sequence[BoundingBox] | None = None,
) -> DataFrame:
    """Load the vessel messages, then refresh the weather for the resulting destinations.

    Positions are committed first, so they persist if the refresh fails. The store keeps the latest
    response for each lookup, so a later call reads only newly landed responses.
    """
    store = open_store(spark, store_dir, STORE_NAME)
    _load_landed_messages(store, data_dir, drop_untimed, boxes)
    with store.transaction() as txn:
        _load_new_responses(txn, data_dir)
        destinations = checkpoint(count_destination_traffic(stored_positions(txn)))
        upserted = refresh_weather(txn, destinations, txn.read(LATEST_RESPONSES))
    return summarize_weather_coverage(destinations, upserted, txn.read(WEATHER))


def destination_refresh_queue(
    spark: SparkSession, data_dir: str, length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the next ``length`` destinations to refresh, both alphabetically and stalest first."""
    positions = read_ship_positions(spark, data_dir)
    return build_refresh_queues(positions, read_weather(spark, data_dir), length)
