"""Match traffic warnings to nearby roadworks that were active when the warning first appeared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from trilane.operators.joins import lookup_join
from trilane.operators.proximity import proximity_join
from trilane.plans.road.store import RUNS, SIGHTINGS, WARNINGS, read_road_tables
from trilane.sources.road_documents import ROADWORKS, WARNING
from trilane.sources.scratch import checkpoint

NEARBY_RADIUS_KM = 2.0

_LOCATION_KEY = ["highway_id", "run", "latitude", "longitude"]
# Tolerance for the integer join keys; a value below 1 requires an exact match.
_SAME_LOCATION_KM = 0.1


def match_warnings_to_roadworks(
    warnings: DataFrame,
    sightings: DataFrame,
    runs: DataFrame,
    radius_km: float = NEARBY_RADIUS_KM,
) -> DataFrame:
    """Match each observed warning to nearby roadworks on the same highway in its first run.

    Events with the same run and location are aggregated before the proximity join, which is
    restricted to the (highway, run) pairs in which a warning first appeared.
    """
    run_timestamps = runs.select("run_id", unix_micros("run_at").alias("run"))
    enriched_sightings = sightings.join(run_timestamps, "run_id").join(
        warnings, "warning_id"
    )
    first_seen = checkpoint(
        enriched_sightings.filter(col("event_type") == WARNING)
        .groupBy("warning_id", "highway_id", "latitude", "longitude")
        .agg(F.min("run").alias("run"))
    )
    join_keys = ["highway_id", "run"]
    active_roadworks = lookup_join(
        enriched_sightings.filter(col("event_type") == ROADWORKS),
        first_seen.select(join_keys).distinct(),
        join_keys,
        spread_by="warning_id",
    )
    roadworks_sites = active_roadworks.groupBy(_LOCATION_KEY).agg(
        count_distinct("warning_id").alias("n"),
        F.min("warning_id").alias("roadworks_id"),
    )
    warning_sites = first_seen.select(_LOCATION_KEY).distinct()
    matches = (
        proximity_join(
            warning_sites,
            checkpoint(roadworks_sites),
            radius_km,
            dict.fromkeys(join_keys, _SAME_LOCATION_KM),
        )
        .groupBy("probe")
        .agg(
            F.sum("target.n").alias("n_roadworks"),
            F.min(struct("distance_km", "target.roadworks_id")).alias("nearest"),
        )
        .select("probe.*", "n_roadworks", "nearest.*")
    )
    return lookup_join(
        first_seen, matches, _LOCATION_KEY, "left", spread_by="warning_id"
    ).select(
        "warning_id",
        "highway_id",
        timestamp_micros("run").alias("appeared_at"),
        zeroifnull("n_roadworks").alias("n_roadworks"),
        "roadworks_id",
        "distance_km",
    )


def road_warnings_at_roadworks(
    spark: SparkSession, data_dir: str, radius_km: float = NEARBY_RADIUS_KM
) -> DataFrame:
    """Find the roadworks active within ``radius_km`` of each traffic warning when it appeared."""
    tables = read_road_tables(spark, data_dir, WARNINGS, SIGHTINGS, RUNS)
    return match_warnings_to_roadworks(*tables, radius_km)
