"""Airline lookup by three-character callsign prefix, and airline traffic shares.

The airline list contains duplicate codes. An aircraft then appears once per matching row, unless
the lookup is deduplicated with ``one_per_code``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    desc,
    lit,
    substring,
    when,
)

from trilane.operators.keyed import first_per_key
from trilane.operators.ranking import top_k_with_remainder
from trilane.plans.air.states import air_store_in, read_aircraft
from trilane.sources.lookups import read_airline_csv, read_airlines
from trilane.sources.scratch import checkpoint
from trilane.sources.store import open_store

# Rescue helicopters are common in the feed but are not on the airline list.
AIR_RESCUE = {"icao": "CHX", "airline_name": "ADAC Luftrettung", "country": "Germany"}

# Labels for the traffic share chart.
UNKNOWN_LABEL = "Unknown"
OTHERS_LABEL = "Others/unknown"
OTHERS_PREFIX = "-"
TOP_AIRLINES = 10

AIRLINE_DETAILS = (
    "airline_name",
    "airline_iata_code",
    "airline_callsign",
    "airline_country",
    "airline_active",
)


def airline_prefix() -> Column:
    """Extract the ``callsign`` prefix that identifies the airline."""
    return substring("callsign", 1, 3).alias("prefix")


def airline_lookup(airlines: DataFrame, one_per_code: bool = False) -> DataFrame:
    """Build the airline lookup, adding the air rescue row and prefixing columns for safe joins.

    With ``one_per_code``, deduplicate by ICAO code, preferring active airlines.
    """
    air_rescue = airlines.sparkSession.range(1, numPartitions=1).select(
        [lit(value).alias(name) for name, value in AIR_RESCUE.items()]
    )
    lookup = airlines.unionByName(air_rescue, allowMissingColumns=True).select(
        "airline_name",
        col("iata").alias("airline_iata_code"),
        col("icao").alias("airline_icao_code"),
        col("callsign").alias("airline_callsign"),
        col("country").alias("airline_country"),
        col("active").alias("airline_active"),
    )
    if not one_per_code:
        return lookup
    is_inactive = ~col("airline_active").eqNullSafe("Y")
    return first_per_key(lookup, ["airline_icao_code"], is_inactive, *AIRLINE_DETAILS)


def with_airline(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join the ``AIRLINE_DETAILS`` of every airline whose ICAO code matches ``prefix``."""
    by_prefix = lookup.withColumnRenamed("airline_icao_code", "prefix")
    return df.join(by_prefix, "prefix", "left").select(*df.columns, *AIRLINE_DETAILS)


def fleet_sizes(aircraft: DataFrame) -> DataFrame:
    """Count aircraft per callsign prefix; those without a callsign form one group."""
    return aircraft.groupBy(airline_prefix()).agg(count("*").alias("n_aircraft"))


def top_shares(
    fleets: DataFrame, lookup: DataFrame, k: int = TOP_AIRLINES
) -> DataFrame:
    """Return the ``k`` largest airlines plus a remainder row. Reads ``fleets`` more than once."""
    order_by = [desc("n_aircraft"), *map(asc_nulls_last, ("prefix", *AIRLINE_DETAILS))]
    airlines = with_airline(fleets, lookup)
    ranked = top_k_with_remainder(airlines, k, order_by, "share_rank", "n_aircraft")
    remainder_labels = {"prefix": OTHERS_PREFIX} | dict.fromkeys(
        AIRLINE_DETAILS, OTHERS_LABEL
    )
    label_exprs = {
        name: when(col("share_rank") > k, label).otherwise(col(name))
        for name, label in remainder_labels.items()
    }
    return (
        ranked.withColumns(label_exprs)
        .fillna(UNKNOWN_LABEL, ["airline_name", "airline_country"])
        .select("share_rank", "prefix", "n_aircraft", *AIRLINE_DETAILS)
        .withColumn(
            "airline_label", concat("airline_name", lit(" ("), "prefix", lit(")"))
        )
    )


def country_shares(fleets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count aircraft per airline country, grouping unknown countries under null."""
    by_country = with_airline(fleets, lookup).groupBy("airline_country")
    return by_country.agg(F.sum("n_aircraft").alias("n_aircraft"))


def read_airline_lookup(
    spark: SparkSession, data_dir: str, one_per_code: bool = False
) -> DataFrame:
    """Build the lookup from the airline list in ``data_dir``. The list is optional in a store."""
    is_store = air_store_in(spark, data_dir) is not None
    return airline_lookup(
        read_airlines(spark, data_dir, optional=is_store), one_per_code
    )


def load_airline_csv(
    spark: SparkSession, csv_path: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the lookup built from an airline CSV; ``n_with_code > 1`` flags a duplicate code."""
    lookup = airline_lookup(read_airline_csv(spark, csv_path))
    counts = lookup.groupBy("airline_icao_code").agg(count("*").alias("n_with_code"))
    flagged = lookup.join(counts, "airline_icao_code", "left").select(
        *lookup.columns, "n_with_code"
    )
    return (
        open_store(spark, store_dir, "lookups")
        .publish({"airlines": flagged})
        .read("airlines")
    )


def airline_top_shares(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_AIRLINES,
    one_per_code: bool = False,
) -> DataFrame:
    """Return the top ``k`` airlines by aircraft count, plus one row for all others."""
    fleets = checkpoint(fleet_sizes(read_aircraft(spark, data_dir)))
    return top_shares(fleets, read_airline_lookup(spark, data_dir, one_per_code), k)


def airline_country_shares(
    spark: SparkSession, data_dir: str, one_per_code: bool = False
) -> DataFrame:
    """Count aircraft by their airline's country of registration."""
    lookup = read_airline_lookup(spark, data_dir, one_per_code)
    return country_shares(fleet_sizes(read_aircraft(spark, data_dir)), lookup)
