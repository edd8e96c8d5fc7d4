"""Datasets for the road dashboard page, which shows the events of the latest run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from trilane.functions.text import restore_line_breaks, wrap_lines
from trilane.functions.times import time_text
from trilane.plans.road.store import (
    RUNS,
    SIGHTINGS,
    WARNINGS,
    RoadTables,
    read_road_tables,
)
from trilane.sources.road_documents import ROADWORKS, WARNING
from trilane.sources.scratch import checkpoint
from trilane.sources.store import Snapshot, Store, open_store

PAGE_NAME = "road_page"
LINE_WIDTH = 80
UPDATED_FORMAT = "dd.MM (HH:mm)"

# Colour and radius in metres of an event's map marker, by event type.
MARKERS = {WARNING: ([255, 0, 0], 5000), ROADWORKS: ([255, 165, 0], 1000)}
DEFAULT_MARKER = ([0, 255, 0], 5000)


def _marker(event_type: Column) -> Column:
    def build_style(color: list[int], radius: int) -> Column:
        return struct(lit(color).alias("color"), lit(radius).alias("radius"))

    cases = (
        when(event_type == name, build_style(*style)) for name, style in MARKERS.items()
    )
    return coalesce(*cases, build_style(*DEFAULT_MARKER))


def current_events(
    runs: DataFrame, sightings: DataFrame, warnings: DataFrame
) -> DataFrame:
    """Left join the latest run's sightings to their warnings, leaving nulls for missing warnings.

    The run ID filter is pushed down to the sightings scan, so historical data is skipped.
    """
    latest_run_id = runs.agg(max_by("run_id", "run_at")).scalar()
    return (
        sightings.filter(col("run_id") == latest_run_id)
        .join(warnings, "warning_id", "left")
        .withColumn("run_at", runs.agg(F.max("run_at")).scalar())
    )


def map_rows(roads: RoadTables) -> DataFrame:
    """Return the current events with their highway name, wrapped description and marker style."""
    lines = wrap_lines(restore_line_breaks("description"), LINE_WIDTH)
    return (
        current_events(roads.runs, roads.sightings, roads.warnings)
        .join(roads.highways, "highway_id", "left")
        .withColumn("marker", _marker(col("event_type")))
        .select(
            "warning_id",
            "title",
            array_join(lines, "\n").alias("description"),
            "latitude",
            "longitude",
            "highway_name",
            "run_at",
            "event_type",
            "marker.*",
        )
    )


def table_view(map_df: DataFrame) -> DataFrame:
    """Drop the columns that only the map needs."""
    return map_df.drop("warning_id", "color", "radius")


def headline(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest run's event counts, map centre and local time; empty if no runs exist."""
    event_type = col("event_type")
    distinct_events = events.select(
        "warning_id", "event_type", "latitude", "longitude"
    ).distinct()
    summary = distinct_events.agg(
        count_if(event_type == ROADWORKS).alias("n_roadworks"),
        count_if(event_type == WARNING).alias("n_warnings"),
        avg("latitude").alias("centre_latitude"),
        avg("longitude").alias("centre_longitude"),
    )
    return (
        summary.select(runs.agg(F.max("run_at")).scalar().alias("run_at"), "*")
        .filter(col("run_at").isNotNull())
        .withColumn("updated_text", time_text("run_at", UPDATED_FORMAT))
    )


def refresh_road_page(roads: RoadTables, page: Store) -> Snapshot:
    """Atomically replace the map rows, the table view and the headline."""
    map_df = checkpoint(map_rows(roads))
    return page.publish(
        {
            "map_rows": map_df,
            "table_view": table_view(map_df),
            "headline": headline(roads.runs, map_df),
        }
    )


def road_dashboard_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the road dashboard page and return its map rows for the latest run."""
    page = open_store(spark, store_dir, PAGE_NAME)
    return refresh_road_page(RoadTables.read(spark, data_dir, store_dir), page).read(
        "map_rows"
    )


def road_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's events as listed in the table below the dashboard map."""
    return table_view(map_rows(RoadTables.read(spark, data_dir)))


def road_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current roadworks and warning counts, the map centre and the local update time."""
    runs, sightings, warnings = read_road_tables(
        spark, data_dir, RUNS, SIGHTINGS, WARNINGS
    )
    return headline(runs, current_events(runs, sightings, warnings))


def road_description_wrap(
    spark: SparkSession, data_dir: str, width: int = LINE_WIDTH
) -> DataFrame:
    """Restore the line breaks in each stored description and wrap it at ``width`` characters."""
    (warnings,) = read_road_tables(spark, data_dir, WARNINGS)
    return (
        warnings.select(
            "warning_id", restore_line_breaks("description").alias("unescaped")
        )
        .withColumn("pieces", wrap_lines(col("unescaped"), width))
        .withColumn("wrapped", array_join("pieces", "\n"))
    )
