"""Streaming job for road event documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trilane.functions.times import utc_day
from trilane.session import run_concurrently
from trilane.sources.road_documents import flatten_events, parse_documents
from trilane.sources.store import Table, Transaction, open_store
from trilane.sources.tables import stream_table
from trilane.streaming.runner import FILES_PER_BATCH, write_stream_to_store

RUN_TIMES = Table("run_times", "run_at TIMESTAMP", key=("run_at",))
SIGHTINGS = Table(
    "sightings",
    "run_at TIMESTAMP, warning_id STRING",
    key=("run_at", "warning_id"),
    partition=partial(utc_day, "run_at"),
)


def record_sightings(changes: Transaction, events: DataFrame) -> None:
    """Record every run in the batch, including failed runs, and each run's accepted events."""
    accepted_events = events.filter("accepted").select(*SIGHTINGS.key)
    run_concurrently(
        changes.spark,
        partial(changes.insert_absent, RUN_TIMES, events.select("run_at").distinct()),
        partial(changes.insert_absent, SIGHTINGS, accepted_events.distinct()),
    )


def road_sightings_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Record the road events active in each run and flag those in the latest run as current."""
    store = open_store(spark, store_dir, "road_sightings_stream")
    documents = parse_documents(
        stream_table(spark, data_dir, "api_responses", files_per_batch)
    )
    events = flatten_events(documents, keep_empty=True).select(
        *SIGHTINGS.key, "accepted"
    )
    write_stream_to_store(events, store, record_sightings)
    snapshot = store.snapshot()
    latest_run_at = snapshot.read(RUN_TIMES).agg(F.max("run_at")).scalar()
    return snapshot.read(SIGHTINGS).withColumn(
        "is_current", col("run_at") == latest_run_at
    )
