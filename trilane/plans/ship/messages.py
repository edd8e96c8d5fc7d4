"""Queries over raw vessel messages, mainly their destination announcements."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, count, inline, lit, struct, when

from trilane.functions.destinations import normalize_destination
from trilane.operators.ordered import KeyedOrder, last_non_null
from trilane.operators.versions import build_scd2_versions
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics
from trilane.sources.ship_messages import (
    CORRECTION,
    POSITION,
    is_kind,
    parse_corrections,
    parse_messages,
)
from trilane.sources.tables import read_for_parsing

HEAVY_HITTER_SHARE = 0.01


def classify_messages(messages: DataFrame) -> DataFrame:
    """Return deduplicated messages with their kind and the fields relevant to that kind."""
    # Deduplicate after parsing to avoid shuffling the payloads.
    return (
        parse_messages(messages)
        .select(
            "message_id",
            "kind",
            "mmsi",
            when(col("mmsi").isNotNull(), col("destination")).alias("destination"),
            when(is_kind(POSITION), col("reported_at")).alias("reported_at"),
            when(is_kind(POSITION), col("time_fallback")).alias("time_fallback"),
        )
        .distinct()
    )


def _get_distinct_corrections(messages: DataFrame) -> DataFrame:
    name = normalize_destination("destination").alias("destination_name")
    return (
        parse_corrections(messages)
        .select("message_id", "received_at", "mmsi", name)
        .distinct()
    )


def sessionize_voyages(messages: DataFrame) -> DataFrame:
    """Group each ship's consecutive corrections with the same destination into one voyage row."""
    corrections = checkpoint(_get_distinct_corrections(messages))
    return build_scd2_versions(
        corrections, "mmsi", "message_id", ["destination_name"], "received_at"
    ).select(
        "mmsi",
        col("version_no").alias("voyage_no"),
        "destination_name",
        col("valid_from").alias("announced_at"),
        col("valid_to").alias("replaced_at"),
        col("n_rows").alias("n_announcements"),
    )


def join_destinations_as_of(messages: DataFrame) -> DataFrame:
    """As-of join each position message to the latest preceding correction from the same ship."""
    announcement = struct(
        col("message_id").alias("correction_id"),
        col("destination").alias("announced_destination"),
        col("received_at").alias("announced_at"),
    )
    timeline, metrics = checkpoint_with_metrics(
        parse_messages(messages)
        .filter(is_kind(POSITION, CORRECTION))
        .select(
            "message_id",
            "mmsi",
            when(is_kind(CORRECTION), announcement).alias("announces"),
        )
        .distinct(),
        rows=count("*"),
    )
    return (
        KeyedOrder.fit(timeline, "mmsi", "message_id", n_rows=metrics["rows"])
        .scan(timeline, announced=last_non_null(col("announces")))
        .filter(col("announces").isNull())
        .select("message_id", "mmsi", "announced.*")
    )


def find_heavy_hitters(
    messages: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find all destinations with at least ``share`` of corrections, and none below ``share / 2``.

    A frequent-items sketch with ``m`` counters has an error below ``4 / m`` of the total count,
    regardless of cardinality. The sketch is sized for an error bound of ``share / 10``.
    """
    threshold = 0.75 * share
    sketch = call_function(
        "approx_top_k",
        col("destination_name"),
        lit(math.ceil(2 / share)),
        lit(math.ceil(40 / share)),
    )
    return (
        _get_distinct_corrections(messages)
        .agg(sketch.alias("leaders"), count("*").alias("total"))
        .select("total", inline("leaders").alias("destination_name", "n_announcements"))
        .filter(col("n_announcements") >= threshold * col("total"))
        .drop("total")
    )


def ship_message_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vessel message as a position, a destination correction or one to skip."""
    return classify_messages(read_for_parsing(spark, data_dir, "ship_messages"))


def ship_destination_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's destination history, which the positions table does not retain."""
    return sessionize_voyages(read_for_parsing(spark, data_dir, "ship_messages"))


def ship_destination_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ship's latest announced destination as of each position message."""
    return join_destinations_as_of(read_for_parsing(spark, data_dir, "ship_messages"))


def destination_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to estimate which destinations account for at least 1% of announcements."""
    return find_heavy_hitters(read_for_parsing(spark, data_dir, "ship_messages"))
