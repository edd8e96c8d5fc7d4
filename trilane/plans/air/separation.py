"""Proximity detection between airborne aircraft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
)

from trilane.functions.times import MICROS_PER_SECOND
from trilane.operators.constraints import find_duplicate_keys
from trilane.operators.joins import lookup_join
from trilane.operators.proximity import proximity_join
from trilane.plans.air.states import POSITION_KEY, is_airborne, read_positions
from trilane.sources.scratch import checkpoint

NEAR_KM = 5.0
NEAR_SECONDS = 10
NEAR_FEET = 1000.0

_SITE = ["micros", "latitude", "longitude", "altitude"]


def nearest_traffic(
    positions: DataFrame,
    radius_km: float = NEAR_KM,
    tolerance_seconds: float = NEAR_SECONDS,
    tolerance_feet: float = NEAR_FEET,
) -> DataFrame:
    """Return the neighbour count and nearest aircraft for each airborne position with neighbours.

    A faulty receiver can report any number of aircraft at one site (the same time, coordinates and
    altitude). The neighbour search therefore runs once per site rather than once per aircraft.
    """
    airborne = checkpoint(
        positions.filter(is_airborne() & col("altitude").isNotNull())
        .withColumn("micros", unix_micros("observed_at"))
        .select("icao24", *_SITE)
    )
    sites, colocated = _group_by_site(airborne)

    def is_other_aircraft(probe_icao24: Column, target_icao24: Column) -> Column:
        return ~probe_icao24.eqNullSafe(target_icao24)

    tolerances = {
        "micros": tolerance_seconds * MICROS_PER_SECOND,
        "altitude": tolerance_feet,
    }
    neighbours = checkpoint(
        proximity_join(
            sites, airborne, radius_km, tolerances, "icao24", is_other_aircraft
        )
        .filter(F.abs(col("probe.altitude") - col("target.altitude")) < tolerance_feet)
        .select("probe.*", col("target.icao24").alias("nearest_icao24"), "distance_km")
        .groupBy(*_SITE, "icao24", "nearest_icao24")
        .agg(F.min("distance_km").alias("distance_km"))
    )
    is_shared = col("icao24").isNull()
    return (
        neighbours.filter(~is_shared)
        .unionByName(
            _expand_shared_sites(neighbours.filter(is_shared), colocated),
            allowMissingColumns=True,
        )
        .groupBy("icao24", timestamp_micros("micros").alias("observed_at"))
        .agg(
            coalesce(F.max("n_others"), count("*")).alias("n_nearby"),
            F.min(struct("distance_km", "nearest_icao24")).alias("nearest"),
        )
        .select(
            *POSITION_KEY, "n_nearby", "nearest.nearest_icao24", "nearest.distance_km"
        )
    )


def _group_by_site(airborne: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sites and the positions of the aircraft that share a site.

    A single-aircraft site keeps its ``icao24``. A shared site has a null ``icao24``, so the
    proximity join also matches it to its own aircraft.
    """
    shared_sites = checkpoint(find_duplicate_keys(airborne, _SITE))
    with_counts = lookup_join(airborne, shared_sites, _SITE, "left", spread_by="icao24")
    is_unique = col("n_rows").isNull()
    sites = with_counts.filter(is_unique).unionByName(
        shared_sites, allowMissingColumns=True
    )
    return sites.drop("n_rows"), with_counts.filter(~is_unique).drop("n_rows")


def _expand_shared_sites(neighbours: DataFrame, colocated: DataFrame) -> DataFrame:
    """Join each aircraft at a shared site to the site's neighbour count and two nearest aircraft.

    Two candidates are enough, because at least one remains after self-matches are removed.
    """
    neighbour_counts = neighbours.groupBy(_SITE).agg((count("*") - 1).alias("n_others"))
    window = Window.partitionBy(_SITE).orderBy("distance_km", "nearest_icao24")
    nearest_two = neighbours.withColumn("place", row_number().over(window)).filter(
        "place <= 2"
    )
    candidates = nearest_two.drop("icao24", "place").join(neighbour_counts, _SITE)
    expanded = lookup_join(colocated, candidates, _SITE, spread_by="icao24")
    return expanded.filter(col("icao24") != col("nearest_icao24"))


def air_nearest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions with other aircraft within 5 km, 1000 feet and 10 seconds, and the nearest."""
    return nearest_traffic(read_positions(spark, data_dir))
