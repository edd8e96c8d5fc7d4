"""Detect hotspots by spatially clustering road events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from trilane.operators.chains import with_single_linkage_cluster
from trilane.operators.joins import lookup_join
from trilane.plans.road.store import WARNINGS, read_road_tables
from trilane.sources.scratch import checkpoint

LINK_KM = 0.5


def cluster_hotspots(warnings: DataFrame, link_km: float = LINK_KM) -> DataFrame:
    """Label each warning with the minimum warning id and the size of its single-linkage cluster."""
    locations = warnings.select("warning_id", "latitude", "longitude")
    clustered = with_single_linkage_cluster(locations, "warning_id", link_km)
    members = checkpoint(clustered.select("warning_id", "component"))
    hotspots = members.groupBy("component").agg(
        F.min("warning_id").alias("hotspot_id"), count("*").alias("hotspot_size")
    )
    return lookup_join(members, hotspots, ["component"], spread_by="warning_id").drop(
        "component"
    )


def road_hotspot_clusters(
    spark: SparkSession, data_dir: str, link_km: float = LINK_KM
) -> DataFrame:
    """Cluster all stored road events by single linkage, with a default threshold of 500 metres."""
    return cluster_hotspots(*read_road_tables(spark, data_dir, WARNINGS), link_km)
