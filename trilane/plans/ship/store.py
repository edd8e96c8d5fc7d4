"""Table definitions and merge logic for the ship store.

A correction sets the destination of all existing rows for its ship, regardless of age. Applying it
on write would make each load rewrite the full history. The positions table is therefore stored in
two parts that commit atomically: the reports, each with the id of the message that wrote it, and
each ship's latest correction. ``stored_positions`` applies corrections to older reports on read,
and the backfill job can materialize them at any time.

Every merge resolves conflicts by message id alone, so batches can be split arbitrarily, arrive out
of order and be replayed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from trilane.functions.times import HOUR, time_bucket_start, time_text
from trilane.operators.joins import lookup_join
from trilane.operators.keyed import merge_per_key
from trilane.session import run_concurrently
from trilane.sources.ship_messages import BROKEN, CORRECTION, POSITION, is_kind
from trilane.sources.store import (
    Snapshot,
    Table,
    Transaction,
    get_current_snapshot,
    read_current,
)
from trilane.sources.tables import SCHEMAS

STORE_NAME = "ship"
REPORT_KEY = ("mmsi", "reported_at")

# Upserting an existing report rewrites its file, which spans at most this interval.
REPORT_PARTITION_SECONDS = 6 * HOUR


def _report_period() -> Column:
    return time_text(
        time_bucket_start("reported_at", REPORT_PARTITION_SECONDS),
        "yyyy-MM-dd'T'HH",
        "UTC",
    )


# created_by and written_by are the row's first and last message ids; null for imported rows.
REPORTS = Table(
    "ship_positions",
    f"{SCHEMAS['ship_positions']}, created_by BIGINT, written_by BIGINT",
    key=REPORT_KEY,
    partition=_report_period,
)
CORRECTIONS = Table(
    "ship_corrections",
    "mmsi BIGINT, message_id BIGINT, destination STRING",
    key=("mmsi",),
)
MALFORMED_MESSAGES = Table(
    "unreadable_messages", SCHEMAS["ship_messages"], key=("message_id",)
)
WEATHER = Table(
    "destination_weather", SCHEMAS["destination_weather"], key=("destination",)
)

# Marks the weather as covering all destinations. Any write that may change a destination clears it.
WEATHER_CURRENT_KEY = "weather_is_current"

_MIN_MESSAGE_ID = -(2**63)


def _arrival_order(id_column: str) -> Column:
    return coalesce(id_column, lit(_MIN_MESSAGE_ID))


def merge_reports(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Keep the latest values per ship and report time, with ``created_at`` of the first message."""
    creation_order = _arrival_order("created_by")
    creation_aggs = {
        name: min_by(name, creation_order) for name in ("created_at", "created_by")
    }
    combined = stored.unionByName(arrived.select(stored.columns))
    return merge_per_key(
        combined, REPORT_KEY, _arrival_order("written_by"), **creation_aggs
    )


def merge_corrections(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the latest correction for each ship."""
    return merge_per_key(
        stored.unionByName(arrived.select(stored.columns)), ["mmsi"], "message_id"
    )


def apply_messages(txn: Transaction, parsed: DataFrame) -> int:
    """Merge parsed messages into the store and return the number of position messages.

    The count is also recorded in the commit metadata. Malformed payloads are quarantined.
    ``parsed`` is read several times.
    """
    positions = parsed.filter(is_kind(POSITION)).withColumns(
        {
            "raw_payload": col("payload"),
            "created_at": col("received_at"),
            "created_by": col("message_id"),
            "written_by": col("message_id"),
        }
    )
    malformed = parsed.filter(is_kind(BROKEN)).select(
        "message_id", "received_at", "payload"
    )
    n_positions, *_ = run_concurrently(
        txn.spark,
        positions.select("message_id").distinct().count,
        partial(txn.upsert, REPORTS, positions, merge_reports),
        partial(
            txn.upsert,
            CORRECTIONS,
            parsed.filter(is_kind(CORRECTION)),
            merge_corrections,
        ),
        partial(txn.insert_absent, MALFORMED_MESSAGES, malformed.distinct()),
    )
    txn.notes["positions_written"] = n_positions
    txn.notes.pop(WEATHER_CURRENT_KEY, None)
    return n_positions


def with_corrections(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """Correct ``destination``, adding ``old_destination`` and the correction's ``message_id``."""
    announced = corrections.withColumnRenamed("destination", "announced")
    correction_is_newer = col("message_id") > _arrival_order("written_by")
    original = col("destination")
    corrected = when(correction_is_newer, col("announced")).otherwise(original)
    return (
        lookup_join(reports, announced, ["mmsi"], "left", spread_by="reported_at")
        .withColumns({"destination": corrected, "old_destination": original})
        .drop("announced")
    )


def stored_positions(state: Snapshot) -> DataFrame:
    """Return the positions table with all corrections applied."""
    corrected = with_corrections(state.read(REPORTS), state.read(CORRECTIONS))
    return corrected.drop("created_by", "written_by", "message_id", "old_destination")


def read_ship_positions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read positions from the store in either directory, falling back to the exported table."""
    snapshot = get_current_snapshot(spark, STORE_NAME, data_dir, store_dir)
    return read_current(snapshot, REPORTS, data_dir, stored_positions)


def read_weather(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read weather from the store in either directory, falling back to the exported table."""
    return read_current(
        get_current_snapshot(spark, STORE_NAME, data_dir, store_dir), WEATHER, data_dir
    )
