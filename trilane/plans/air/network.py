"""Graph analysis of the airport network built from estimated flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from trilane.operators.graphs import shortest_path_lengths, node_degrees, page_rank
from trilane.plans.air.routes import flights_between_airports
from trilane.sources.flight_documents import read_flights
from trilane.sources.scratch import checkpoint


def route_network(flights: DataFrame) -> DataFrame:
    """Build one directed edge per route between distinct airports, weighted by flight count.

    The edges are checkpointed so that the iterative graph algorithms never rescan the flights.
    """
    source = col("est_departure_airport")
    target = col("est_arrival_airport")
    return checkpoint(
        flights_between_airports(flights.filter(source != target))
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count("*").alias("weight"))
    )


def rank_airports(edges: DataFrame) -> DataFrame:
    """Compute the departure count, arrival count and PageRank of each airport."""
    return page_rank(edges).toDF("airport", "n_departures", "n_arrivals", "score")


def shortest_connections(edges: DataFrame, origin: str | None = None) -> DataFrame:
    """Find the minimum hop count to each airport from ``origin``, by default the busiest one."""
    airports = checkpoint(node_degrees(edges))
    if origin is None:
        busiest = airports.orderBy(desc("weight_out"), "node").first()
        origin = busiest["node"] if busiest else None
    origin_col = lit(origin).cast("string")
    hop_counts = shortest_path_lengths(
        edges, airports, airports.filter(col("node") == origin_col)
    )
    return airports.join(hop_counts, "node", "left").select(
        col("node").alias("airport"),
        origin_col.alias("origin"),
        col("hops").alias("n_legs"),
    )


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank in the network of estimated flights."""
    return rank_airports(route_network(read_flights(spark, data_dir)))


def airport_connections(
    spark: SparkSession, data_dir: str, origin: str | None = None
) -> DataFrame:
    """Find the fewest flights to each airport, by default from the one with the most departures."""
    return shortest_connections(route_network(read_flights(spark, data_dir)), origin)
