"""Country assignment, geofence filtering and validation of aircraft states."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    size,
    when,
)

from trilane.functions.geo import GERMANY_BBOX, BoundingBox, point
from trilane.operators.joins import lookup_join
from trilane.operators.polygons import with_containing_areas
from trilane.plans.air.states import POSITION_KEY, located_states
from trilane.sources.lookups import read_borders
from trilane.sources.store import open_store
from trilane.sources.tables import read_table

DROP_REASONS = ("no_key", "no_position", "outside_box", "outside_country", "repeated")


@dataclass(frozen=True)
class Geofence:
    """The intersection of a country and a bounding box. ``borders`` holds the country polygons."""

    borders: DataFrame
    country: str = "Germany"
    box: BoundingBox = GERMANY_BBOX

    def with_inside(self, states: DataFrame) -> DataFrame:
        """Add an ``inside`` flag for states strictly inside the country, regardless of the box."""
        polygons = self.borders.filter(col("country_name") == self.country)
        with_areas = with_containing_areas(states, polygons, "country_name", "state_id")
        return with_areas.withColumn("inside", size("areas") > 0).drop("areas")

    def keep(self, states: DataFrame) -> DataFrame:
        """Filter to located states inside the box and country. The box filter is pushed down."""
        in_box = located_states(states).filter(self.box.contains(point()))
        return self.with_inside(in_box).filter("inside").drop("inside")


def has_null_key() -> Column:
    """Return whether a state's ``icao24`` or ``observed_at`` is null."""
    return col("icao24").isNull() | col("observed_at").isNull()


def dropped_states(states: DataFrame, geofence: Geofence) -> DataFrame:
    """Return the states a load drops, with the first matching drop reason in ``verdict``."""
    key_cols = list(POSITION_KEY)
    validated = geofence.with_inside(states).withColumn(
        "verdict",
        when(has_null_key(), "no_key")
        .when(col("longitude").isNull() | col("latitude").isNull(), "no_position")
        .when(~geofence.box.contains(point()), "outside_box")
        .when(~col("inside"), "outside_country"),
    )
    duplicate_keys = (
        validated.filter(col("verdict").isNull())
        .groupBy(key_cols)
        .agg(F.min("state_id").alias("first_id"), count("*").alias("n_states"))
        .filter(col("n_states") > 1)
    )
    duplicate_reason = when(col("state_id") > col("first_id"), "repeated")
    return (
        lookup_join(validated, duplicate_keys, key_cols, "left", spread_by="state_id")
        .select(*states.columns, coalesce("verdict", duplicate_reason).alias("verdict"))
        .filter(col("verdict").isNotNull())
    )


def run_validation_counts(states: DataFrame, dropped: DataFrame) -> DataFrame:
    """Count each run's input states, dropped states by reason, and states left to store."""
    verdict = col("verdict")
    entries = states.select("fetched_at", lit("came").alias("verdict")).union(
        dropped.select("fetched_at", "verdict")
    )
    return entries.groupBy("fetched_at").agg(
        count_if(verdict == "came").alias("n_rows"),
        *(count_if(verdict == reason).alias(f"n_{reason}") for reason in DROP_REASONS),
        (count_if(verdict == "came") - count_if(verdict != "came")).alias("n_stored"),
    )


def read_geofence(spark: SparkSession, data_dir: str) -> Geofence:
    """Build the default geofence from the landed country borders."""
    return Geofence(read_borders(spark, data_dir))


def air_country_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a country to each state with coordinates; null over the sea or exactly on a border."""
    states = read_table(spark, data_dir, "air_states").filter(
        col("longitude").isNotNull() & col("latitude").isNotNull()
    )
    borders = read_borders(spark, data_dir)
    return with_containing_areas(states, borders, "country_name", "state_id").select(
        "state_id", "icao24", explode_outer("areas").alias("country_name")
    )


def air_run_validation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile snapshot row counts per run, and store the dropped rows with their drop reason."""
    states = read_table(spark, data_dir, "air_states")
    dropped = dropped_states(states, read_geofence(spark, data_dir))
    report = open_store(spark, store_dir, "air_validation").publish(
        {"dropped_states": dropped}
    )
    return run_validation_counts(states, report.read("dropped_states"))
