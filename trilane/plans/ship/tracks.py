"""Ship stops, daily distances and simplified tracks. Inputs are reports with valid coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from trilane.functions.geo import great_circle_km, point
from trilane.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket_index,
    utc_day,
)
from trilane.operators.joins import lookup_join
from trilane.operators.ordered import KeyedOrder, previous, rows_per_slice, sum_before
from trilane.operators.simplify import simplify_tracks
from trilane.plans.ship.reports import is_still, known_sog, read_fixes
from trilane.plans.ship.store import REPORT_KEY
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics

# A longer interval between two reports is a reporting gap; nothing is inferred across it.
MAX_GAP_SECONDS = HOUR
MIN_STOP_SECONDS = 30 * MINUTE
SIMPLIFY_TOLERANCE_DEGREES = 0.001
MAX_CHUNK_POINTS = 500_000

_TRACK_KEY = ["mmsi", "day"]
_FIRST_PASS_TOLERANCE_RATIO = 0.05


def leg_seconds() -> Column:
    """Return the seconds elapsed since the report in the ``previous`` struct."""
    return seconds_between("previous.reported_at", "reported_at")


def detect_stops(fixes: DataFrame, min_seconds: float = MIN_STOP_SECONDS) -> DataFrame:
    """Find periods of at least ``min_seconds`` in which a ship kept reporting as stationary."""
    fixes_with_speed = fixes.filter(col("sog").isNotNull())
    continues_stop = is_still("previous.sog") & (leg_seconds() <= MAX_GAP_SECONDS)
    return (
        KeyedOrder.fit(fixes_with_speed, *REPORT_KEY)
        .stretches(fixes_with_speed, ["reported_at", "sog"], continues_stop)
        .filter(is_still())
        .groupBy("mmsi", col("stretch").alias("started_at"))
        .agg(
            F.max("reported_at").alias("ended_at"),
            count("*").alias("n_reports"),
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
        )
        .filter(seconds_between("started_at", "ended_at") >= min_seconds)
    )


def compute_daily_distance(fixes: DataFrame) -> DataFrame:
    """Sum distance, tracked time and gaps per ship and UTC day; a leg counts on the day it ends."""
    is_tracked = leg_seconds() <= MAX_GAP_SECONDS
    leg_km = great_circle_km(point("previous."), point())
    return (
        KeyedOrder.fit(fixes, *REPORT_KEY)
        .scan(fixes, previous=previous("reported_at", "latitude", "longitude"))
        .groupBy("mmsi", utc_day("reported_at").alias("report_day"))
        .agg(
            count("*").alias("n_reports"),
            count_if(~is_tracked).alias("n_silences"),
            zeroifnull(F.sum(when(is_tracked, leg_km))).alias("distance_km"),
            zeroifnull(F.sum(when(is_tracked, leg_seconds()))).alias("tracked_seconds"),
            F.max(known_sog()).alias("max_sog"),
        )
    )


def simplified_tracks(
    fixes: DataFrame,
    tolerance: float = SIMPLIFY_TOLERANCE_DEGREES,
    piece_points: int = MAX_CHUNK_POINTS,
) -> DataFrame:
    """Simplify each ship's daily track to within ``tolerance`` degrees.

    A track with more than ``piece_points`` reports is first simplified in chunks of that size,
    using a small fraction of the tolerance. A second pass applies the remaining tolerance to the
    combined output, removing chunk boundary artifacts. Each result thus depends only on its track.
    """
    points = fixes.select(
        "mmsi",
        time_bucket_index("reported_at", DAY).alias("day"),
        unix_micros("reported_at").alias("micros"),
        "latitude",
        "longitude",
    )
    track_sizes, metrics = checkpoint_with_metrics(
        points.groupBy(_TRACK_KEY).count(),
        points=zeroifnull(F.sum("count")),
        longest=zeroifnull(F.max("count")),
    )
    n_batches = (
        metrics["points"] // rows_per_slice(fixes.sparkSession, metrics["points"]) + 1
    )

    def join_long_tracks(how: str) -> DataFrame:
        long_tracks = track_sizes.filter(col("count") > piece_points)
        return lookup_join(points, long_tracks, _TRACK_KEY, how, spread_by="micros")

    def simplify_chunks(df: DataFrame, pass_tolerance: float) -> DataFrame:
        keyed = checkpoint(df.withColumn("track", concat_ws(" ", *_TRACK_KEY)))
        ranked = KeyedOrder.fit(keyed, "track", "micros").scan(
            keyed, earlier=sum_before(lit(1))
        )
        chunks = ranked.select(
            *df.columns, floor(ranked.earlier / piece_points).alias("piece")
        )
        simplified = simplify_tracks(
            chunks, [*_TRACK_KEY, "piece"], "micros", pass_tolerance, n_batches
        )
        return simplified.drop("piece")

    if metrics["longest"] <= piece_points:
        result = simplify_tracks(points, _TRACK_KEY, "micros", tolerance, n_batches)
    else:
        result = simplify_tracks(
            join_long_tracks("left_anti"), _TRACK_KEY, "micros", tolerance, n_batches
        )
        first_pass = simplify_chunks(
            join_long_tracks("left_semi"), tolerance * _FIRST_PASS_TOLERANCE_RATIO
        )
        result = result.unionByName(
            simplify_chunks(first_pass, tolerance * (1 - _FIRST_PASS_TOLERANCE_RATIO))
        )
    reported_at = timestamp_micros("micros").alias("reported_at")
    return result.select("mmsi", reported_at, "latitude", "longitude")


def ship_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and time range of each ship stop lasting at least half an hour."""
    return detect_stops(read_fixes(spark, data_dir))


def ship_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance sailed, time tracked and number of reporting gaps per ship and day."""
    return compute_daily_distance(read_fixes(spark, data_dir))


def ship_track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each ship's daily track to the points needed to preserve its shape."""
    return simplified_tracks(read_fixes(spark, data_dir))
