"""Streaming jobs for aircraft state snapshots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lit,
    make_interval,
    pmod,
    session_window,
    size,
    struct,
    when,
    zeroifnull,
)

from trilane.functions.times import MINUTE, seconds_between, time_bucket_index, utc_day
from trilane.operators.keyed import merge_per_key
from trilane.plans.air.counts import BUSY_THRESHOLD
from trilane.plans.air.geofence import has_null_key
from trilane.plans.air.ingest import states_to_positions
from trilane.plans.air.states import BUCKET_SECONDS, bucket_start, located_states
from trilane.plans.air.store import POSITIONS
from trilane.session import run_concurrently
from trilane.sources.store import Store, Table, Transaction, open_store
from trilane.sources.tables import stream_table
from trilane.streaming.runner import FILES_PER_BATCH, write_stream_to_store

# The transponder codes for hijacking, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")
ALERT_GAP_SECONDS = 30 * MINUTE
LIVE_SECONDS = 10 * MINUTE
ALLOWED_LATENESS = "1 day"
# There are 2 ** 24 ICAO addresses, so sharding bounds the set size in each state store row.
_ADDRESS_SHARDS = 64

BUCKET_AIRCRAFT = Table(
    "bucket_aircraft",
    "bucket_start TIMESTAMP, icao24 STRING",
    key=("bucket_start", "icao24"),
    partition=partial(utc_day, "bucket_start"),
)
BUCKET_COUNTS = Table(
    "bucket_counts", "bucket_start TIMESTAMP, n_aircraft BIGINT", key=("bucket_start",)
)
BUCKET_SHARDS = Table(
    "bucket_shares",
    "bucket_start TIMESTAMP, share INT, n_aircraft BIGINT, n_states BIGINT",
    key=("bucket_start", "share"),
    partition=partial(utc_day, "bucket_start"),
)
ARRIVED_STATES = Table("arrived_states", "share INT, n_states BIGINT", key=("share",))
DROPPED_STATES = Table(
    "dropped_states", "batch_id BIGINT, n_states BIGINT", key=("batch_id",)
)
EMERGENCY_REPORTS = Table(
    "emergency_reports",
    "icao24 STRING, squawk STRING, observed_at TIMESTAMP",
    key=("icao24", "squawk", "observed_at"),
    partition=partial(utc_day, "observed_at"),
)
ALERTS = Table(
    "alerts",
    "icao24 STRING, squawk STRING, started_at TIMESTAMP, ended_at TIMESTAMP, n_reports BIGINT",
    key=("icao24", "squawk", "started_at"),
)
LAST_POSITIONS = Table(
    "last_positions",
    """icao24 STRING, observed_at TIMESTAMP, callsign STRING, longitude DOUBLE, latitude DOUBLE,
    altitude DOUBLE, first_seen TIMESTAMP""",
    key=("icao24",),
)


def append_positions(changes: Transaction, states: DataFrame) -> None:
    """Insert positions that are not already stored."""
    changes.insert_absent(POSITIONS, states_to_positions(states))


def add_to_counts(changes: Transaction, presence: DataFrame) -> None:
    """Increment each bucket's count by the number of aircraft new to that bucket."""

    def sum_counts(stored: DataFrame, increments: DataFrame) -> DataFrame:
        by_bucket = stored.unionByName(increments).groupBy("bucket_start")
        return by_bucket.agg(F.sum("n_aircraft").alias("n_aircraft"))

    inserted = changes.insert_absent(BUCKET_AIRCRAFT, presence.distinct())
    changes.upsert(
        BUCKET_COUNTS,
        inserted.select("bucket_start", lit(1).alias("n_aircraft")),
        sum_counts,
    )


def merge_alerts(stored: DataFrame, spells: DataFrame) -> DataFrame:
    """Merge alerts that overlap or are within ``ALERT_GAP_SECONDS``, per aircraft and squawk."""
    gap_seconds = seconds_between("started_at", "ended_at") + ALERT_GAP_SECONDS
    session = session_window(
        "started_at", make_interval(secs=gap_seconds.cast("decimal(18, 6)"))
    )
    return (
        stored.unionByName(spells)
        .groupBy("icao24", "squawk", session)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_reports").alias("n_reports"),
        )
    )


def add_to_alerts(changes: Transaction, reports: DataFrame) -> None:
    """Insert new emergency reports and use them to create, extend or merge alerts."""
    # Reports in the same 30-minute bucket always share an alert, so pre-aggregate them.
    # This reduces a stuck transponder to 48 rows per day.
    intervals = (
        changes.insert_absent(EMERGENCY_REPORTS, reports.distinct())
        .groupBy(
            "icao24",
            "squawk",
            time_bucket_index("observed_at", ALERT_GAP_SECONDS).alias("slot"),
        )
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            count("*").alias("n_reports"),
        )
    )
    changes.upsert(ALERTS, intervals.drop("slot"), merge_alerts)


def last_positions(states: DataFrame) -> DataFrame:
    """Return each aircraft's latest position by event time, regardless of arrival order."""
    ordering_key = struct("observed_at", -col("state_id"))
    return merge_per_key(
        located_states(states).select(
            "icao24",
            "observed_at",
            "callsign",
            "longitude",
            "latitude",
            "altitude",
            "state_id",
            col("fetched_at").alias("first_seen"),
        ),
        ["icao24"],
        ordering_key,
        first_seen=F.min("first_seen"),
    )


def count_with_watermark(
    states: DataFrame, lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """Count distinct aircraft and total records per time bucket and address shard (``share``).

    The watermark bounds streaming state: a bucket stops accepting records ``lateness`` after it
    ends. To track dropped records, every record is also counted in the null bucket, which never
    expires. Partial aggregation combines the records of a hot key in each task before the shuffle.
    """
    return (
        located_states(states)
        .select(
            "icao24", explode(array(bucket_start(), lit(None))).alias("bucket_start")
        )
        .withWatermark("bucket_start", f"{lateness} {BUCKET_SECONDS} seconds")
        .groupBy("bucket_start", pmod(F.hash("icao24"), _ADDRESS_SHARDS).alias("share"))
        .agg(
            size(collect_set(when(_has_bucket(), col("icao24")))).alias("n_aircraft"),
            count("*").alias("n_states"),
        )
    )


def store_shares(changes: Transaction, shares: DataFrame) -> None:
    """Upsert shard counts, sum them per bucket and store the batch's dropped late record count."""
    arrival_counts = shares.filter(~_has_bucket())
    run_concurrently(
        changes.spark,
        partial(changes.upsert, BUCKET_SHARDS, shares.filter(_has_bucket())),
        partial(changes.upsert, ARRIVED_STATES, arrival_counts),
    )
    shard_counts = changes.read(BUCKET_SHARDS)
    dropped_in_batch = (
        changes.read(ARRIVED_STATES)
        .select("n_states")
        .union(shard_counts.select(-col("n_states")))
        .union(changes.read(DROPPED_STATES).select(-col("n_states")))
        .agg(zeroifnull(F.sum("n_states")).alias("n_states"))
        .withColumn("batch_id", lit(changes.notes["batch_id"]))
    )
    bucket_counts = shard_counts.groupBy("bucket_start").agg(
        F.sum("n_aircraft").alias("n_aircraft")
    )
    run_concurrently(
        changes.spark,
        partial(changes.replace, BUCKET_COUNTS, bucket_counts),
        partial(changes.insert_absent, DROPPED_STATES, dropped_in_batch),
    )


def _has_bucket() -> Column:
    return col("bucket_start").isNotNull()


def _read_counts(store: Store) -> DataFrame:
    return store.read(BUCKET_COUNTS).withColumn(
        "busy", col("n_aircraft") > BUSY_THRESHOLD
    )


def air_positions_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Append aircraft positions from the stream, dropping duplicates however late they arrive.

    Stored rows are never updated, so using ``files_per_batch`` requires files to arrive in ID order.
    """
    store = open_store(spark, store_dir, "air_positions_stream")
    states = stream_table(spark, data_dir, "air_states", files_per_batch)
    write_stream_to_store(located_states(states), store, append_positions)
    return store.read(POSITIONS).withColumnRenamed("position_id", "state_id")


def air_count_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain exact distinct aircraft counts per 10-minute bucket, including late records."""
    store = open_store(spark, store_dir, "air_count_stream")
    states = located_states(
        stream_table(spark, data_dir, "air_states", files_per_batch)
    )
    write_stream_to_store(states.select(bucket_start(), "icao24"), store, add_to_counts)
    return _read_counts(store)


def air_count_watermark_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Maintain aircraft counts per bucket, using a watermark to bound streaming state.

    Buckets are evicted from state after ``lateness`` (one day by default). The ``dropped_states``
    table holds the number of records in each batch that arrived too late.
    """
    store = open_store(spark, store_dir, "air_count_watermark_stream")
    states = stream_table(spark, data_dir, "air_states", files_per_batch)
    write_stream_to_store(
        count_with_watermark(states, lateness), store, store_shares, "update"
    )
    return _read_counts(store)


def air_emergency_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize emergency reports into alerts per aircraft and squawk code."""
    store = open_store(spark, store_dir, "air_emergency_stream")
    states = stream_table(spark, data_dir, "air_states", files_per_batch)
    reports = states.filter(col("squawk").isin(*EMERGENCY_SQUAWKS) & ~has_null_key())
    write_stream_to_store(reports.select(*EMERGENCY_REPORTS.key), store, add_to_alerts)
    return store.read(ALERTS)


def air_live_map_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each aircraft's last known position and flag whether it is live or stale."""
    store = open_store(spark, store_dir, "air_live_map_stream")
    position_updates = last_positions(
        stream_table(spark, data_dir, "air_states", files_per_batch)
    )
    write_stream_to_store(
        position_updates,
        store,
        lambda changes, batch_df: changes.upsert(LAST_POSITIONS, batch_df),
        "update",
    )
    positions = store.read(LAST_POSITIONS)
    age_seconds = seconds_between(
        "observed_at", positions.agg(F.max("observed_at")).scalar()
    )
    return positions.withColumn("is_live", age_seconds <= LIVE_SECONDS)
