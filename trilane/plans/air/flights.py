"""Load flight service documents into the air store, for route lookups during air ingestion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from trilane.plans.air.routes import flight_time, has_route
from trilane.plans.air.store import (
    FLIGHTS,
    REJECTED_FLIGHTS,
    STORE_NAME,
    UNREADABLE_FLIGHTS,
)
from trilane.plans.loading import claim_new_files
from trilane.session import run_concurrently
from trilane.sources.flight_documents import parse_flights
from trilane.sources.scratch import checkpoint
from trilane.sources.store import Store, open_store


def load_flight_documents(store: Store, documents: DataFrame) -> None:
    """Load new ``documents`` files (``payload`` column), deduplicating redelivered documents.

    Malformed documents, and flights with no aircraft ID or no timestamp, go to quarantine tables.
    """
    with store.transaction() as txn:
        new_documents = claim_new_files(txn, documents, "flights")
        if new_documents is None:
            return
        parsed = checkpoint(parse_flights(new_documents).distinct())
        flights = parsed.filter(col("unreadable").isNull())
        is_valid = col("icao24").isNotNull() & flight_time().isNotNull()
        run_concurrently(
            store.spark,
            partial(txn.insert_absent, FLIGHTS, flights.filter(is_valid)),
            partial(txn.insert_absent, REJECTED_FLIGHTS, flights.filter(~is_valid)),
            partial(
                txn.insert_absent,
                UNREADABLE_FLIGHTS,
                parsed.dropna(subset="unreadable"),
            ),
        )


def distinct_flights(flight_records: DataFrame) -> DataFrame:
    """Deduplicate flights and add the delivery count, flight time and ``has_route`` flag."""
    flights = flight_records.drop(*FLIGHTS.key)
    return (
        flights.groupBy(flights.columns)
        .agg(count("*").alias("n_deliveries"))
        .withColumns(
            {"flight_time": flight_time(), "has_route": has_route().eqNullSafe(True)}
        )
    )


def load_flight_files(
    spark: SparkSession, path: str, store_dir: str | None = None
) -> DataFrame:
    """Load text files with one document per line and return the store's distinct flights."""
    store = open_store(spark, store_dir, STORE_NAME)
    load_flight_documents(store, spark.read.schema("payload STRING").text(path))
    return distinct_flights(store.read(FLIGHTS))
