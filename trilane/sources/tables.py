"""Schemas and readers for the landed input tables.

A data directory holds one entry per table, ``NAME.parquet`` or ``NAME.json`` (JSON Lines), which is
either a single file or a directory that a feed appends files to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trilane.sources.files import Folder

FORMATS = ("parquet", "json")

SCHEMAS = {
    "air_states": """
        state_id BIGINT, fetched_at TIMESTAMP, icao24 STRING, callsign STRING,
        origin_country STRING, observed_at TIMESTAMP, last_position TIMESTAMP, longitude DOUBLE,
        latitude DOUBLE, altitude DOUBLE, geoaltitude DOUBLE, onground BOOLEAN,
        groundspeed DOUBLE, track DOUBLE, vertical_rate DOUBLE, squawk STRING, spi BOOLEAN,
        position_source INT""",
    "flight_history": """
        icao24 STRING, first_seen BIGINT, last_seen BIGINT, est_departure_airport STRING,
        est_arrival_airport STRING""",
    "airlines": """
        airline_name STRING, iata STRING, icao STRING, callsign STRING, country STRING,
        active STRING""",
    "country_borders": """
        country_name STRING, polygons ARRAY<ARRAY<ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>>>""",
    "api_responses": """
        response_id BIGINT, run_at TIMESTAMP, service STRING, request_key STRING,
        http_status INT, payload STRING""",
    "highways": "highway_id BIGINT, highway_name STRING",
    "road_runs": "run_id BIGINT, run_at TIMESTAMP",
    "road_warnings": """
        warning_id STRING, highway_id BIGINT, title STRING, description STRING,
        event_type STRING, latitude DOUBLE, longitude DOUBLE""",
    "road_sightings": "warning_id STRING, run_id BIGINT",
    "ship_messages": "message_id BIGINT, received_at TIMESTAMP, payload STRING",
    "ship_positions": """
        mmsi BIGINT, ship_name STRING, latitude DOUBLE, longitude DOUBLE, sog DOUBLE, cog DOUBLE,
        navigational_status INT, destination STRING, reported_at TIMESTAMP, raw_payload STRING,
        created_at TIMESTAMP""",
    "destination_weather": """
        destination STRING, latitude DOUBLE, longitude DOUBLE, weather STRING, provider STRING,
        updated_at TIMESTAMP""",
}


class MissingInput(RuntimeError):
    """Raised when a job's required input is missing."""


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can prune from joins and unions."""
    return spark.read.schema(schema).parquet().limit(0)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    folder = Folder(spark, data_dir)
    return any(folder.exists(f"{name}.{file_format}") for file_format in FORMATS)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    optional: bool = False,
    schema: str | None = None,
) -> DataFrame:
    """Read a landed table. Return an empty DataFrame if it is ``optional`` and missing."""
    schema = schema or SCHEMAS[name]
    if optional and not has_table(spark, data_dir, name):
        return empty_frame(spark, schema)
    folder, file_format = _locate_table(spark, data_dir, name)
    reader = spark.read.schema(schema).format(file_format).option("mode", "FAILFAST")
    return reader.load(folder.path(f"{name}.{file_format}"))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to parse its payloads in parallel.

    JSON compresses so well that a few input splits can take minutes to parse. If there are too
    few splits to keep the cores busy, the table is repartitioned; larger tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    return _ensure_parallelism(df, df)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landed table as a file stream, oldest files first."""
    folder, file_format = _locate_table(spark, data_dir, name)
    reader = (
        spark.readStream.schema(SCHEMAS[name])
        .format(file_format)
        .option("mode", "FAILFAST")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches one.
    df = reader.load(folder.path(f"{{{name}.{file_format}}}"))
    if "payload" in df.columns:
        return _ensure_parallelism(df, read_table(spark, data_dir, name))
    return df


def _ensure_parallelism(df: DataFrame, scan_df: DataFrame) -> DataFrame:
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * scan_df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _locate_table(spark: SparkSession, data_dir: str, name: str) -> tuple[Folder, str]:
    folder = Folder(spark, data_dir)
    for file_format in FORMATS:
        if folder.exists(f"{name}.{file_format}"):
            return folder, file_format
    raise MissingInput(f"no table {name} in {data_dir}")
