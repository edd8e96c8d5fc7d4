"""Approximate air traffic statistics using sketches whose size is independent of the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from trilane.functions.times import HOUR, time_bucket_start, utc_day
from trilane.plans.air.geofence import has_null_key
from trilane.plans.air.states import is_airborne, read_positions
from trilane.plans.loading import claim_new_files
from trilane.sources.store import Store, Table, open_store
from trilane.sources.tables import read_table

# 2 ** 14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
ALTITUDE_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

AIRCRAFT_SKETCHES = Table(
    "aircraft_sketches",
    "observed_day DATE, origin_country STRING, sketch BINARY",
    key=("observed_day", "origin_country"),
)


def daily_sketches(states: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the aircraft seen per UTC day and country of origin."""
    # distinct() uses whole-stage codegen and shrinks the input to the slower sketch aggregation.
    # Hash the addresses because the sketch ignores empty strings.
    return (
        states.filter(~has_null_key())
        .select(
            utc_day("observed_at").alias("observed_day"), "origin_country", "icao24"
        )
        .distinct()
        .groupBy(*AIRCRAFT_SKETCHES.key)
        .agg(hll_sketch_agg(xxhash64("icao24"), SKETCH_BITS).alias("sketch"))
    )


def merge_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge the stored and new sketches by day and country."""
    grouped = stored.unionByName(new).groupBy(*AIRCRAFT_SKETCHES.key)
    return grouped.agg(hll_union_agg("sketch").alias("sketch"))


def load_sketches(store: Store, states: DataFrame) -> None:
    """Build sketches from new ``states`` files and upsert them into the store."""
    with store.transaction() as txn:
        new_states = claim_new_files(txn, states, "sketches")
        if new_states is not None:
            txn.upsert(AIRCRAFT_SKETCHES, daily_sketches(new_states), merge_sketches)


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft counts by day and country, by day, by country and in total."""
    grains = lit(["day_country", "day", "country", "total"])
    return (
        sketches.cube(*AIRCRAFT_SKETCHES.key)
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_aircraft"),
        )
        .select("grain", *AIRCRAFT_SKETCHES.key, "n_aircraft")
    )


def altitude_quantiles(positions: DataFrame) -> DataFrame:
    """Compute approximate altitude percentiles of airborne positions per UTC hour."""
    probabilities = list(ALTITUDE_PERCENTILES.values())
    columns = (
        col("found")[index].alias(name)
        for index, name in enumerate(ALTITUDE_PERCENTILES)
    )
    return (
        positions.filter(is_airborne() & col("altitude").isNotNull())
        .groupBy(time_bucket_start("observed_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_positions"),
            percentile_approx("altitude", probabilities, PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
        .select("hour_start", "n_positions", *columns)
    )


def air_distinct_estimates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct aircraft by day, by country and overall from stored daily sketches."""
    store = open_store(spark, store_dir, "air_summaries")
    load_sketches(store, read_table(spark, data_dir, "air_states"))
    return distinct_estimates(store.read(AIRCRAFT_SKETCHES))


def air_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly altitude percentiles for a colour scale that is robust to outliers."""
    return altitude_quantiles(read_positions(spark, data_dir))
