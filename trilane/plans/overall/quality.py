"""Data quality checks: duplicate keys, orphaned rows, missing values, feed outages and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    timestamp_seconds,
    trim,
)

from trilane.functions.destinations import normalize_place_name
from trilane.functions.geo import WORLD_BBOX
from trilane.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from trilane.operators.constraints import profile_columns, orphans, find_duplicate_keys
from trilane.operators.ranking import time_slot_window
from trilane.operators.unions import tagged_union
from trilane.plans.overall.tables import read_tables
from trilane.plans.road.store import RoadTables
from trilane.sources.ship_messages import POSITION, is_kind, parse_messages
from trilane.sources.tables import read_for_parsing, read_table

# The keys that loads and joins assume to be unique.
ASSUMED_KEYS = {
    "air_states": ("icao24", "observed_at"),
    "airlines": ("icao",),
    "ship_messages": ("message_id",),
    "ship_positions": ("mmsi", "reported_at"),
    "road_sightings": ("warning_id", "run_id"),
    "destination_weather": ("destination",),
}
_KEY_COLUMN_BY_TYPE = {
    "string": "key_text",
    "bigint": "key_number",
    "timestamp": "key_time",
}

# The columns that loads and dashboard pages depend on.
REQUIRED_FIELDS = {
    "air_states": ("latitude", "longitude", "icao24", "observed_at", "callsign"),
    "road_warnings": ("latitude", "longitude", "title", "description", "event_type"),
    "ship_positions": ("latitude", "longitude", "mmsi", "reported_at", "destination"),
    "destination_weather": ("latitude", "longitude", "weather"),
}
_COORDINATE_LIMITS = {"latitude": WORLD_BBOX.north, "longitude": WORLD_BBOX.east}

# Expected delivery interval of each feed.
FEED_INTERVAL_SECONDS = {"air": 10 * MINUTE, "road": 10 * MINUTE, "ship": 30 * MINUTE}

LATENESS_LIMITS = {"n_over_minute": MINUTE, "n_over_hour": HOUR, "n_over_day": DAY}


def key_violations(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Find duplicate keys, renaming key columns by data type so results can be unioned."""
    dtypes = dict(df.dtypes)
    return find_duplicate_keys(df, key_columns).withColumnsRenamed(
        {name: _KEY_COLUMN_BY_TYPE[dtypes[name]] for name in key_columns}
    )


def find_orphans(roads: RoadTables) -> DataFrame:
    """Return one row per foreign key violation in the road tables, checking direct parents only."""
    warnings = roads.warnings.select("warning_id", "highway_id")
    violations = {
        "warning_highway": orphans(warnings, roads.highways, "highway_id"),
        "sighting_warning": orphans(roads.sightings, warnings, "warning_id"),
        "sighting_run": orphans(roads.sightings, roads.runs, "run_id"),
    }
    return tagged_union("reference_name", violations).select(
        "reference_name", "warning_id", "highway_id", "run_id"
    )


def profile_required_fields(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Count nulls, blank strings and out-of-range coordinates; a column passes if it has none."""
    dtypes = dict(df.dtypes)

    def is_invalid(name: str) -> Column:
        if name in _COORDINATE_LIMITS:
            return F.abs(name) > _COORDINATE_LIMITS[name]
        return trim(name) == "" if dtypes[name] == "string" else lit(False)

    profile = profile_columns(df, {name: is_invalid(name) for name in columns})
    return profile.withColumn("passed", col("n_null") + col("n_invalid") == 0)


def find_outages(df: DataFrame, time_col: str, interval_seconds: int) -> DataFrame:
    """Find the gaps between time buckets that contain data."""
    active_buckets = df.select(
        time_bucket_index(time_col, interval_seconds).alias("slot")
    ).distinct()
    expected_bucket = lag("slot").over(time_slot_window("slot")) + 1
    return (
        active_buckets.withColumn("due", expected_bucket)
        .filter(col("slot") > col("due"))
        .select(
            timestamp_seconds(col("due") * interval_seconds).alias("outage_start"),
            timestamp_seconds(col("slot") * interval_seconds).alias("outage_end"),
            (col("slot") - col("due")).alias("n_missed_runs"),
        )
    )


def hourly_latency(
    df: DataFrame, event_time_col: str, arrival_time_col: str
) -> DataFrame:
    """Summarize the delay between event time and arrival time for each hour of arrival."""
    delay = seconds_between(event_time_col, arrival_time_col)
    return (
        df.filter(col(event_time_col).isNotNull())
        .groupBy(time_bucket_start(arrival_time_col, HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(delay > limit).alias(name)
                for name, limit in LATENESS_LIMITS.items()
            ),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates in the keys that loads and joins assume to be unique."""
    tables = read_tables(spark, data_dir, ASSUMED_KEYS)
    # The ship page joins weather on the normalized name, so spelling variants count as duplicates.
    tables["destination_weather"] = tables["destination_weather"].withColumn(
        "destination", normalize_place_name("destination")
    )
    violations = {
        name: key_violations(df, ASSUMED_KEYS[name]) for name, df in tables.items()
    }
    return tagged_union("table_name", violations).select(
        "table_name", *_KEY_COLUMN_BY_TYPE.values(), "n_rows"
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored road rows that reference a missing highway, warning or run."""
    return find_orphans(RoadTables.read(spark, data_dir))


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and out-of-range values in columns that loads and dashboards depend on."""
    tables = read_tables(spark, data_dir, REQUIRED_FIELDS)
    profiles = {
        name: profile_required_fields(df, REQUIRED_FIELDS[name])
        for name, df in tables.items()
    }
    return tagged_union("table_name", profiles)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which scheduled runs of the air, road or ship feed delivered no data."""
    nonempty_run_ids = (
        read_table(spark, data_dir, "road_sightings").select("run_id").distinct()
    )
    successful_runs = read_table(spark, data_dir, "road_runs").join(
        nonempty_run_ids, "run_id", "left_semi"
    )
    sources = {
        "air": (read_table(spark, data_dir, "air_states"), "fetched_at"),
        "road": (successful_runs, "run_at"),
        "ship": (read_table(spark, data_dir, "ship_messages"), "received_at"),
    }
    outages = {
        feed: find_outages(df, time_col, FEED_INTERVAL_SECONDS[feed])
        for feed, (df, time_col) in sources.items()
    }
    return tagged_union("feed", outages)


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly latency of aircraft states and ship positions, for choosing a watermark."""
    messages = parse_messages(read_for_parsing(spark, data_dir, "ship_messages"))
    timestamped_positions = (
        messages.filter(is_kind(POSITION) & ~col("time_fallback"))
        .select("message_id", "reported_at", "received_at")
        .distinct()
    )
    latencies = {
        "air": hourly_latency(
            read_table(spark, data_dir, "air_states"), "observed_at", "fetched_at"
        ),
        "ship": hourly_latency(timestamped_positions, "reported_at", "received_at"),
    }
    return tagged_union("feed", latencies)
