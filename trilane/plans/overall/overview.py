"""Spatial and hourly aggregations across air, road and ship traffic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    timestamp_seconds,
    zeroifnull,
)

from trilane.functions.geo import WORLD_BBOX, grid_cell, point
from trilane.functions.times import HOUR, time_bucket_index, time_text
from trilane.operators.unions import tagged_union
from trilane.plans.air.states import located_states, read_positions
from trilane.plans.overall.tables import read_tables
from trilane.sources.scratch import checkpoint_with_metrics

ZOOM_LEVELS = (1, 4, 16)


def density_grid(
    points: DataFrame, id_col: str, levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count points and distinct objects per grid cell at each zoom level.

    ``levels`` are resolutions in cells per degree and must be powers of two. Points are aggregated
    once at the finest resolution, then rolled up to the coarser grids.
    """
    max_level = max(levels)
    cell = grid_cell(point(), max_level)
    scale = col("cells_per_degree") / max_level
    coarse_cell = (floor(col(axis) * scale).cast("int").alias(axis) for axis in cell)
    return (
        points.filter(WORLD_BBOX.contains(point()))
        .withColumns(cell)
        .groupBy(*cell, id_col)
        .agg(count("*").alias("n_points"))
        .withColumn("cells_per_degree", explode(lit(list(levels))))
        .groupBy("cells_per_degree", *coarse_cell)
        .agg(
            F.sum("n_points").alias("n_points"),
            count_distinct(id_col).alias("n_objects"),
        )
    )


def distinct_per_hour(df: DataFrame, time_col: str, id_col: str) -> DataFrame:
    """Count distinct objects as ``n`` per ``hour`` since the epoch, omitting empty hours."""
    by_hour = df.groupBy(time_bucket_index(time_col, HOUR).alias("hour"))
    return by_hour.agg(count_distinct(id_col).alias("n"))


def hourly_timeline(series: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot ``distinct_per_hour`` results to one column per series, zero-filling missing hours."""
    counts, hour_range = checkpoint_with_metrics(
        tagged_union("series", series)
        .groupBy("hour")
        .pivot("series", list(series))
        .sum("n"),
        first=zeroifnull(F.min("hour")),
        end=zeroifnull(F.max("hour") + 1),
    )
    hour_start = timestamp_seconds(col("hour") * HOUR)
    return (
        counts.sparkSession.range(hour_range["first"], hour_range["end"])
        .toDF("hour")
        .join(counts, "hour", "left")
        .select(
            hour_start.alias("hour_start"),
            time_text(hour_start).alias("local_text"),
            *series,
        )
        .fillna(0)
    )


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate air, road and ship traffic into heatmap cells at three zoom levels."""
    tables = read_tables(spark, data_dir, ["road_warnings", "ship_positions"])
    grids = {
        "air": density_grid(read_positions(spark, data_dir), "icao24"),
        "road": density_grid(tables["road_warnings"], "warning_id"),
        "ship": density_grid(tables["ship_positions"], "mmsi"),
    }
    return tagged_union("traffic_mode", grids)


def traffic_hourly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft, ships and road events per hour, with gaps filled and local time labels."""
    table_names = ["air_states", "ship_positions", "road_runs", "road_sightings"]
    states, reports, runs, sightings = read_tables(
        spark, data_dir, table_names
    ).values()
    states = located_states(states)
    sightings = sightings.join(runs, "run_id")
    return hourly_timeline(
        {
            "n_aircraft": distinct_per_hour(states, "observed_at", "icao24"),
            "n_ships": distinct_per_hour(reports, "reported_at", "mmsi"),
            "n_road_events": distinct_per_hour(sightings, "run_at", "warning_id"),
        }
    )
