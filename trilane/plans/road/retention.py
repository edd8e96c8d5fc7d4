"""Cascading deletes of highways and expired runs from the road store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trilane.functions.times import HOUR, seconds_between
from trilane.operators.unions import tagged_union
from trilane.plans.loading import create_missing_tables
from trilane.plans.road.store import (
    HIGHWAYS,
    ROAD_TABLES,
    RUNS,
    SIGHTINGS,
    STORE_NAME,
    WARNINGS,
    RoadTables,
)
from trilane.session import run_concurrently
from trilane.sources.store import Store, open_store


def cascade_delete(store: Store, highway_name: str | None, keep_hours: float) -> None:
    """Atomically delete a highway, expired runs and their child rows, leaving no new orphans.

    An already missing parent does not trigger a delete. For sightings, by far the largest
    table, only partitions containing deleted rows are rewritten.
    """
    with store.transaction() as txn:
        roads = RoadTables.stored(txn)
        is_target_highway = col("highway_name").eqNullSafe(highway_name)
        age_seconds = seconds_between(
            "run_at", roads.runs.agg(F.max("run_at")).scalar()
        )
        is_expired = age_seconds > keep_hours * HOUR

        highways = roads.highways.filter(is_target_highway)
        runs = roads.runs.filter(is_expired)
        warnings = roads.warnings.join(highways, "highway_id", "left_semi")
        highway_sightings = roads.sightings.join(warnings, "warning_id", "left_semi")
        affected_runs = runs.select("run_id").union(highway_sightings.select("run_id"))
        affected_partitions = SIGHTINGS.partitions_of(affected_runs)

        retained_warnings = roads.warnings.join(highways, "highway_id", "left_anti")
        retained_sightings = (
            txn.read(SIGHTINGS, affected_partitions)
            .join(runs, "run_id", "left_anti")
            .join(warnings, "warning_id", "left_anti")
        )
        run_concurrently(
            store.spark,
            partial(txn.replace, HIGHWAYS, roads.highways.filter(~is_target_highway)),
            partial(txn.replace, RUNS, roads.runs.filter(~is_expired)),
            partial(txn.replace, WARNINGS, retained_warnings),
            partial(txn.replace, SIGHTINGS, retained_sightings, affected_partitions),
        )


def road_cascade_delete(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    highway_name: str | None = "A1",
    keep_hours: float = 48,
) -> DataFrame:
    """Delete a highway and all but the last ``keep_hours`` of runs; return the remaining keys."""
    store = open_store(spark, store_dir, STORE_NAME)
    create_missing_tables(store, data_dir, *ROAD_TABLES)
    cascade_delete(store, highway_name, keep_hours)
    snapshot = store.snapshot()
    remaining = tagged_union(
        "table_name", {table.name: snapshot.read(table) for table in ROAD_TABLES}
    )
    return remaining.select("table_name", "highway_id", "run_id", "warning_id")
