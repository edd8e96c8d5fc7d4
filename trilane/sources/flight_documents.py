"""Read and parse flight history, delivered as one JSON array of flights per API response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, sha2, when

from trilane.functions.documents import with_parsed_json
from trilane.sources.files import Folder
from trilane.sources.tables import SCHEMAS, read_table

# Maps each JSON field to its column name and data type in the flight table.
FLIGHT_FIELDS = {
    "icao24": ("icao24", "STRING"),
    "firstSeen": ("first_seen", "BIGINT"),
    "lastSeen": ("last_seen", "BIGINT"),
    "estDepartureAirport": ("est_departure_airport", "STRING"),
    "estArrivalAirport": ("est_arrival_airport", "STRING"),
}


def read_flights(
    spark: SparkSession, data_dir: str, optional: bool = False
) -> DataFrame:
    """Read the landed flight history. JSON input may also use the API's field names."""
    if not Folder(spark, data_dir).exists("flight_history.json"):
        return read_table(spark, data_dir, "flight_history", optional)
    renamed = {
        field: column for field, column in FLIGHT_FIELDS.items() if field != column[0]
    }
    fields_ddl = ", ".join(f"{field} {dtype}" for field, (_, dtype) in renamed.items())
    schema = f"{SCHEMAS['flight_history']}, {fields_ddl}"
    flights = read_table(spark, data_dir, "flight_history", optional, schema)
    coalesced = {name: coalesce(name, field) for field, (name, _) in renamed.items()}
    return flights.withColumns(coalesced).drop(*renamed)


def parse_flights(documents: DataFrame) -> DataFrame:
    """Explode each ``payload`` into one row per flight.

    A malformed payload yields a single row with its raw text in ``unreadable``. ``document`` is the
    payload's SHA-256 hash and ``flight_index`` is the flight's index in the array.
    """
    fields_ddl = ", ".join(
        f"{field}: {dtype}" for field, (_, dtype) in FLIGHT_FIELDS.items()
    )
    columns = (
        col("flight")[field].alias(name) for field, (name, _) in FLIGHT_FIELDS.items()
    )
    return (
        with_parsed_json(documents, "payload", fields_ddl, many=True)
        .withColumnRenamed("document", "flights")
        .select(
            sha2(coalesce("payload", lit("")), 256).alias("document"),
            when(col("flights").isNull(), coalesce("payload", lit(""))).alias(
                "unreadable"
            ),
            "flights",
        )
        .select("*", posexplode_outer("flights").alias("flight_index", "flight"))
        .filter(col("unreadable").isNotNull() | col("flight_index").isNotNull())
        .select("document", "unreadable", "flight_index", *columns)
    )
