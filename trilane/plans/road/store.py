"""Table definitions for the road store."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from trilane.sources.store import Snapshot, Table, get_current_snapshot, read_current
from trilane.sources.tables import SCHEMAS

STORE_NAME = "road"
RUN_IDS_PER_PARTITION = 144


def _run_partition() -> Column:
    return floor(col("run_id") / RUN_IDS_PER_PARTITION)


HIGHWAYS = Table("highways", SCHEMAS["highways"], key=("highway_id",))
RUNS = Table("road_runs", SCHEMAS["road_runs"], key=("run_id",))
WARNINGS = Table("road_warnings", SCHEMAS["road_warnings"], key=("warning_id",))
SIGHTINGS = Table(
    "road_sightings",
    SCHEMAS["road_sightings"],
    key=("run_id", "warning_id"),
    partition=_run_partition,
)
ROAD_TABLES = (HIGHWAYS, RUNS, WARNINGS, SIGHTINGS)

FAILED_RESPONSES = Table(
    "failed_responses", SCHEMAS["api_responses"], key=("response_id",)
)
REJECTED_EVENTS = Table(
    "rejected_events",
    """response_id BIGINT, event_index INT, run_at TIMESTAMP, highway_name STRING,
    event_type STRING, warning_id STRING, title STRING, description STRING, latitude DOUBLE,
    longitude DOUBLE""",
    key=("response_id", "event_index"),
)
# Tracks the source response of each loaded warning.
WARNING_ORIGINS = Table(
    "warning_origins", "warning_id STRING, response_id BIGINT", key=("warning_id",)
)


class RoadTables(NamedTuple):
    """The four road tables, read from a store or an export."""

    highways: DataFrame
    runs: DataFrame
    warnings: DataFrame
    sightings: DataFrame

    @classmethod
    def stored(cls, snapshot: Snapshot) -> RoadTables:
        """Read all four tables from a snapshot of the road store."""
        return cls(*(snapshot.read(table) for table in ROAD_TABLES))

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> RoadTables:
        """Read all four tables using ``read_road_tables``."""
        return cls(
            *read_road_tables(spark, data_dir, *ROAD_TABLES, store_dir=store_dir)
        )


def read_road_tables(
    spark: SparkSession, data_dir: str, *tables: Table, store_dir: str | None = None
) -> list[DataFrame]:
    """Read ``tables`` from one store snapshot in either directory, falling back to exports."""
    snapshot = get_current_snapshot(spark, STORE_NAME, data_dir, store_dir)
    return [read_current(snapshot, table, data_dir) for table in tables]
