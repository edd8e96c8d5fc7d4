"""Road event history derived from per-run sightings.

A warning is counted once per run, so the run schedule bounds the row count of even the
longest-running warning. A plain window partitioned by warning is therefore safe from skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    rank,
    stack,
    when,
)

from trilane.functions.times import local_day
from trilane.operators.ranking import time_slot_window
from trilane.plans.road.store import (
    RUNS,
    SIGHTINGS,
    WARNINGS,
    RoadTables,
    read_road_tables,
)
from trilane.sources.road_documents import ROADWORKS, WARNING


def with_run_sequence(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Deduplicate sightings and add ``run_at`` and ``next_run_at``, skipping empty runs."""
    successful_runs = runs.join(
        sightings.select("run_id").distinct(), "run_id", "left_semi"
    )
    next_run_at = lead("run_at").over(time_slot_window("run_at"))
    return sightings.distinct().join(
        successful_runs.withColumn("next_run_at", next_run_at), "run_id"
    )


def with_episode_boundaries(sequenced_sightings: DataFrame) -> DataFrame:
    """Flag sightings whose warning is absent from the previous run or from the next run."""
    warning_window = Window.partitionBy("warning_id").orderBy("run_at")
    return sequenced_sightings.withColumns(
        {
            "appears": ~lag("next_run_at")
            .over(warning_window)
            .eqNullSafe(col("run_at")),
            "leaves": ~lead("run_at")
            .over(warning_window)
            .eqNullSafe(col("next_run_at")),
        }
    )


def build_episodes(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive successful runs that listed a warning."""
    cumulative_window = (
        Window.partitionBy("warning_id")
        .orderBy("run_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_episode_boundaries(with_run_sequence(sightings, runs))
        .withColumn(
            "episode_no", count_if("appears").over(cumulative_window).cast("int")
        )
        .groupBy("warning_id", "episode_no")
        .agg(
            F.min("run_at").alias("started_at"),
            F.max("run_at").alias("last_seen_at"),
            count("*").alias("n_runs"),
            max_by("next_run_at", "run_at").alias("cleared_at"),
        )
    )


def run_changes(
    sightings: DataFrame, runs: DataFrame, warnings: DataFrame
) -> DataFrame:
    """Count active, newly appeared and cleared events per successful run and event type."""
    count_columns = ("n_active", "n_appeared", "n_cleared")
    counts_by_run = (
        with_episode_boundaries(with_run_sequence(sightings, runs))
        .join(warnings.select("warning_id", "event_type"), "warning_id", "left")
        .groupBy("run_at", "next_run_at", "event_type")
        .agg(
            count("*").alias("active"),
            count_if("appears").alias("appearing"),
            count_if("leaves").alias("leaving"),
        )
    )
    # An event whose episode ends in one run is counted as cleared in the next run.
    zero = lit(0).cast("bigint")
    current_run = ("run_at", "active", "appearing", zero)
    next_run = ("next_run_at", zero, zero, "leaving")
    stacked_counts = stack(lit(2), *current_run, *next_run).alias(
        "run_at", *count_columns
    )
    return (
        counts_by_run.select("event_type", stacked_counts)
        .filter(greatest(*count_columns) > 0)
        .groupBy("run_at", "event_type")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def highway_daily_load(roads: RoadTables) -> DataFrame:
    """Rank highways by sightings per local day, with distinct event counts and the per-run peak."""
    group_keys = ["local_day", "highway_name"]
    enriched_sightings = (
        roads.sightings.join(
            roads.runs.withColumn("local_day", local_day("run_at")), "run_id"
        )
        .join(roads.warnings, "warning_id")
        .join(roads.highways, "highway_id", "left")
    )
    event_and_run_counts = enriched_sightings.groupingSets(
        [[*group_keys, "warning_id", "event_type"], [*group_keys, "run_id"]],
        *group_keys,
        "warning_id",
        "event_type",
        "run_id",
    ).agg(count("*").alias("n"))
    sightings_per_run = when(col("run_id").isNotNull(), col("n"))
    rank_window = Window.partitionBy("local_day").orderBy(desc("n_sightings"))
    return (
        event_and_run_counts.groupBy(group_keys)
        .agg(
            F.sum(sightings_per_run).alias("n_sightings"),
            count_if(col("event_type") == WARNING).alias("n_warnings"),
            count_if(col("event_type") == ROADWORKS).alias("n_roadworks"),
            F.max(sightings_per_run).alias("peak_active"),
        )
        .withColumn("day_rank", rank().over(rank_window))
    )


def road_event_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each road event was active and when it was cleared."""
    return build_episodes(*read_road_tables(spark, data_dir, SIGHTINGS, RUNS))


def road_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive road snapshots, counting active, newly appeared and cleared events."""
    return run_changes(*read_road_tables(spark, data_dir, SIGHTINGS, RUNS, WARNINGS))


def road_highway_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank highways each day by their number of warning and roadworks sightings."""
    return highway_daily_load(RoadTables.read(spark, data_dir))
