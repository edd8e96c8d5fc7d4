"""Build the air dashboard datasets from the air store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from trilane.functions.times import utc_day
from trilane.operators.unions import row_counts
from trilane.plans.air import airlines, counts, maps
from trilane.plans.air.ingest import load_landed_air
from trilane.plans.air.states import bucket_start, stored_positions
from trilane.plans.air.store import AIRCRAFT, POSITIONS, STORE_NAME
from trilane.plans.loading import claim_new_files
from trilane.session import run_concurrently
from trilane.sources.scratch import checkpoint
from trilane.sources.store import Snapshot, Store, Table, open_store

PAGE_NAME = "air_page"

BUCKET_SIZES = Table(
    "buckets", "bucket_start TIMESTAMP, n_aircraft BIGINT, n_positions BIGINT"
)


def bucket_sizes(state: Snapshot, memory: Store) -> DataFrame:
    """Count aircraft and positions per bucket, recomputing only day partitions with new files."""
    with memory.transaction() as txn:
        new_positions = claim_new_files(txn, state.read(POSITIONS), "counted")
        if new_positions is not None:
            days = POSITIONS.partitions_of(new_positions)
            updated_counts = (
                state.read(POSITIONS, days)
                .groupBy(bucket_start())
                .agg(count_distinct("icao24"), count("*"))
            )
            is_affected_day = utc_day("bucket_start").cast("string").isin(days)
            unchanged_counts = txn.read(BUCKET_SIZES).filter(~is_affected_day)
            txn.replace(BUCKET_SIZES, unchanged_counts.union(updated_counts))
    return txn.read(BUCKET_SIZES)


def refresh_air_page(
    state: Snapshot, airline_lookup: DataFrame, page_store: Store
) -> Snapshot:
    """Atomically replace all dashboard datasets using a single snapshot of the air store."""
    aircraft = state.read(AIRCRAFT)
    last_day_positions = stored_positions(state, state.partitions(POSITIONS.name)[-1:])

    # Materialise these three intermediate results once and derive every dataset from them.
    bucket_counts, latest_positions, fleet_sizes = run_concurrently(
        state.spark,
        partial(
            bucket_sizes, state, Store(state.spark, page_store.folder.path("memory"))
        ),
        partial(checkpoint, maps.in_newest_bucket(last_day_positions)),
        partial(checkpoint, airlines.fleet_sizes(aircraft)),
    )
    buckets = bucket_counts.filter(col("n_aircraft") > counts.BUSY_THRESHOLD).drop(
        "n_positions"
    )
    n_positions = bucket_counts.agg(lit("positions"), zeroifnull(F.sum("n_positions")))
    enriched_positions = maps.with_aircraft_and_airline(
        latest_positions, aircraft, airline_lookup
    )
    countries = airlines.country_shares(fleet_sizes, airline_lookup)
    metric_sources = {
        "aircraft": aircraft,
        "busy_buckets": buckets,
        "prefixes": fleet_sizes,
        "map_points": enriched_positions,
        "countries": countries,
    }
    return page_store.publish(
        {
            "count_series": counts.count_series(buckets),
            "count_headline": counts.count_headline(buckets),
            "count_change": counts.count_change(buckets),
            "latest_positions": enriched_positions,
            "map_points": maps.altitude_map_points(latest_positions),
            "airline_shares": airlines.top_shares(fleet_sizes, airline_lookup),
            "country_shares": countries,
            "metrics": row_counts("metric", metric_sources, "n").union(n_positions),
        }
    )


def air_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    one_per_code: bool = False,
) -> DataFrame:
    """Load new data into the air store, rebuild the dashboard and return its metrics."""
    store = open_store(spark, store_dir, STORE_NAME)
    load_landed_air(store, data_dir)
    airline_lookup = airlines.read_airline_lookup(spark, data_dir, one_per_code)
    page = refresh_air_page(
        store.snapshot(), airline_lookup, open_store(spark, store_dir, PAGE_NAME)
    )
    return page.read("metrics")
