"""Readers for lookup tables in their source formats: airlines as CSV, borders as GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    inline,
    lit,
    nullif,
    struct,
    transform,
    when,
)

from trilane.sources.files import Folder
from trilane.sources.tables import read_table

# Maps each airline CSV header to its column in the airlines table.
AIRLINE_CSV_COLUMNS = {
    "Name": "airline_name",
    "IATA": "iata",
    "ICAO": "icao",
    "Callsign": "callsign",
    "Country": "country",
    "Active": "active",
}

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_airline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV as the airlines table. Empty fields become null; a header mismatch fails."""
    schema = ", ".join(f"{name} STRING" for name in AIRLINE_CSV_COLUMNS)
    raw_df = (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, enforceSchema="false")
        .csv(path)
    )
    return raw_df.select(
        [
            nullif(field, lit("")).alias(column)
            for field, column in AIRLINE_CSV_COLUMNS.items()
        ]
    )


def read_geojson_borders(
    spark: SparkSession, path: str, name_property: str = "NAME"
) -> DataFrame:
    """Read the polygon features of GeoJSON feature collections as the country_borders table."""
    schema = f"""features ARRAY<STRUCT<
        properties: STRUCT<`{name_property}`: STRING>,
        geometry: STRUCT<type: STRING, coordinates: STRING>
    >>"""
    features_df = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    geom_type = col("geometry.type")
    coords = col("geometry.coordinates")
    as_multipolygon = when(geom_type == "Polygon", concat(lit("["), coords, lit("]")))
    polygons = from_json(
        as_multipolygon.otherwise(coords), "ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>"
    )

    def to_vertices(ring: Column) -> Column:
        return transform(
            ring, lambda pos: struct(pos[0].alias("lon"), pos[1].alias("lat"))
        )

    return (
        features_df.select(inline("features"))
        .filter(geom_type.isin("Polygon", "MultiPolygon"))
        .select(
            col("properties")[name_property].alias("country_name"),
            transform(polygons, lambda rings: transform(rings, to_vertices)).alias(
                "polygons"
            ),
        )
    )


def read_airlines(
    spark: SparkSession, data_dir: str, optional: bool = False
) -> DataFrame:
    """The airlines of a data folder: ``airlines.csv`` if there is one, else the landed table."""
    folder = Folder(spark, data_dir)
    if folder.exists("airlines.csv"):
        return read_airline_csv(spark, folder.path("airlines.csv"))
    return read_table(spark, data_dir, "airlines", optional)


def read_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The borders of a data folder: ``country_borders.geojson`` or else the landed table."""
    folder = Folder(spark, data_dir)
    if folder.exists("country_borders.geojson"):
        return read_geojson_borders(spark, folder.path("country_borders.geojson"))
    return read_table(spark, data_dir, "country_borders")
