"""Ship message ingestion and destination backfill."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trilane.functions.geo import BoundingBox
from trilane.plans.loading import create_missing_tables, claim_new_files
from trilane.plans.ship.store import (
    CORRECTIONS,
    REPORTS,
    STORE_NAME,
    WEATHER_CURRENT_KEY,
    apply_messages,
    merge_corrections,
    stored_positions,
    with_corrections,
)
from trilane.sources.scratch import checkpoint
from trilane.sources.ship_messages import (
    POSITION,
    is_kind,
    is_subscribed,
    parse_corrections,
    parse_messages,
)
from trilane.sources.store import Store, Table, open_store
from trilane.sources.tables import read_for_parsing

log = logging.getLogger(__name__)

BACKFILL_LOG = Table(
    "destination_changes",
    """mmsi BIGINT, reported_at TIMESTAMP, old_destination STRING, new_destination STRING,
    message_id BIGINT""",
)


def load_ships(
    store: Store,
    messages: DataFrame,
    drop_untimed: bool = False,
    boxes: Sequence[BoundingBox] | None = None,
) -> int:
    """Incrementally load the unprocessed files of ``messages`` in a single transaction.

    Returns the number of position messages written. Positions without a parseable timestamp fall
    back to ``received_at``, or are dropped if ``drop_untimed`` is set. If ``boxes`` is given, only
    messages that a subscription to those bounding boxes would deliver are loaded.
    """
    with store.transaction() as txn:
        new_messages = claim_new_files(txn, messages, "messages")
        if new_messages is None:
            return 0
        parsed = parse_messages(new_messages)
        if boxes is not None:
            parsed = parsed.filter(is_subscribed(boxes))
        if drop_untimed:
            parsed = parsed.filter(~(is_kind(POSITION) & col("time_fallback")))
        n_positions = apply_messages(txn, checkpoint(parsed))
    log.info("wrote %d position messages", n_positions)
    return n_positions


def backfill_destinations(store: Store, messages: DataFrame | None = None) -> DataFrame:
    """Backfill report destinations from stored corrections and any found in ``messages``.

    Only partitions with changed rows are rewritten. Appends the changes to the backfill log and
    returns them.
    """
    with store.transaction() as txn:
        if messages is not None:
            txn.upsert(CORRECTIONS, parse_corrections(messages), merge_corrections)
            txn.notes.pop(WEATHER_CURRENT_KEY, None)
        corrections = txn.read(CORRECTIONS)
        changed_reports = with_corrections(txn.read(REPORTS), corrections).filter(
            ~col("destination").eqNullSafe(col("old_destination"))
        )
        change_log = txn.append(
            BACKFILL_LOG,
            changed_reports.withColumnRenamed("destination", "new_destination"),
        )
        if partitions := REPORTS.partitions_of(change_log):
            corrected = with_corrections(txn.read(REPORTS, partitions), corrections)
            txn.replace(REPORTS, corrected, partitions)
    return change_log


def open_with_positions(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Store:
    """Open the ship store, initializing its positions table from the export if missing."""
    store = open_store(spark, store_dir, STORE_NAME)
    create_missing_tables(store, data_dir, REPORTS)
    return store


def ship_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    drop_untimed: bool = False,
    boxes: Sequence[BoundingBox] | None = None,
) -> DataFrame:
    """Merge the vessel messages into the positions table and return that table."""
    store = open_with_positions(spark, data_dir, store_dir)
    load_ships(
        store, read_for_parsing(spark, data_dir, "ship_messages"), drop_untimed, boxes
    )
    return stored_positions(store.snapshot())


def ship_destination_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill each ship's history with its latest announced destination; return changed rows."""
    store = open_with_positions(spark, data_dir, store_dir)
    return backfill_destinations(
        store, read_for_parsing(spark, data_dir, "ship_messages")
    )
