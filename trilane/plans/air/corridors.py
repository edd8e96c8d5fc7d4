"""Detect the main air corridors as density peaks in a histogram of track shapes.

Each flight is reduced to three features: its heading, its cross-track offset from the airspace
centre, and its bow (lateral deviation from a straight line). None of them depends on where along
the track the flight was sampled. Flights in the same corridor form a peak in the feature histogram
while background traffic is flat, so the number of corridors need not be known and most flights may
remain unassigned. The histogram's size depends on the airspace, not on the traffic volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    col,
    collect_list,
    cos,
    count,
    count_distinct,
    degrees,
    explode,
    floor,
    hypot,
    inline,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    sequence,
    sin,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    zeroifnull,
)

from trilane.functions.geo import EARTH_RADIUS_KM, GERMANY_BBOX, BoundingBox
from trilane.operators.joins import lookup_join
from trilane.operators.ranking import with_global_rank
from trilane.plans.air.states import read_positions
from trilane.plans.air.tracks import MAX_SPEED_KMH, flight_legs, leg_km
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics

# Short or circling flights have no meaningful heading.
MIN_SPAN_KM = 150.0
MAX_DETOUR = 1.5

# Minimum number of flights in a corridor's core, regardless of overall traffic volume.
MIN_CORE_FLIGHTS = 10
# Family-wise error rate: the accepted risk of a false-positive corridor anywhere in the airspace.
FALSE_ALARM_RISK = 0.01

_HEADING_BINS = 90
_OFFSET_BIN_KM = 12.0
_BOW_BIN_KM = 20.0
_BIN = ["heading_bin", "offset_bin", "bow_bin"]
# Radii of a corridor's core, catchment and surroundings, in bins from its peak.
_CORE_BINS = 1
_CATCHMENT_BINS = 2
_SURROUNDING_BINS = 3
_WAYPOINT_SPACING_KM = 100.0
# Minimum point count of a waypoint, as a fraction of the corridor's highest such count.
# Prevents a few outlier flights from extending the centre line.
_MIN_WAYPOINT_SUPPORT = 0.05


def flight_key_points(positions: DataFrame, airspace: BoundingBox) -> DataFrame:
    """Return each flight's first, middle and last point, in degrees and km from airspace centre."""
    centre_latitude = (airspace.south + airspace.north) / 2
    centre_longitude = (airspace.west + airspace.east) / 2
    km_per_lat_degree = math.radians(EARTH_RADIUS_KM)
    km_per_lon_degree = km_per_lat_degree * math.cos(math.radians(centre_latitude))

    def project_point(longitude: Column, latitude: Column) -> Column:
        east = (longitude - centre_longitude) * km_per_lon_degree
        north = (latitude - centre_latitude) * km_per_lat_degree
        fields = {
            "longitude": longitude,
            "latitude": latitude,
            "east": east,
            "north": north,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def along_track_mean(axis: str) -> Column:
        midpoint = (col(axis) + col("previous")[axis]) / 2
        return try_divide(F.sum(midpoint * col("leg_km")), F.sum("leg_km"))

    axes = ("longitude", "latitude")
    return (
        flight_legs(positions, MAX_SPEED_KMH)
        .withColumn("leg_km", leg_km())
        .groupBy("icao24", "started_at")
        .agg(
            project_point(*(min_by(axis, "observed_at") for axis in axes)).alias(
                "first"
            ),
            project_point(*map(along_track_mean, axes)).alias("middle"),
            project_point(*(max_by(axis, "observed_at") for axis in axes)).alias(
                "last"
            ),
            F.sum("leg_km").alias("length_km"),
            avg("altitude").alias("altitude"),
        )
    )


def track_shapes(
    key_points: DataFrame, min_span_km: float, max_detour: float
) -> DataFrame:
    """Return the shape features, key points and histogram bin of each long, direct flight."""
    east, north = (col("last")[axis] - col("first")[axis] for axis in ("east", "north"))
    span = hypot(east, north)
    bow_km = col("offset_km") - _cross_track_offset(col("first"))
    return (
        key_points.filter(
            (span >= min_span_km) & (col("length_km") <= max_detour * span)
        )
        .withColumn("heading", atan2(east, north))
        .withColumn("offset_km", _cross_track_offset(col("middle")))
        .withColumns(
            {
                "heading_bin": _wrap_heading_bin(
                    floor(col("heading") / math.tau * _HEADING_BINS)
                ),
                "offset_bin": floor(col("offset_km") / _OFFSET_BIN_KM),
                "bow_bin": floor(bow_km / _BOW_BIN_KM + 0.5),
            }
        )
    )


def _cross_track_offset(point: Column) -> Column:
    return point["east"] * cos("heading") - point["north"] * sin("heading")


def _wrap_heading_bin(heading_bin: Column) -> Column:
    return pmod(heading_bin, lit(_HEADING_BINS))


def _explode_to_neighbour_bins(bins: DataFrame, radius: int) -> DataFrame:
    """Replicate each row to every bin within ``radius`` steps on each axis."""
    for axis in _BIN:
        neighbours = sequence(col(axis) - radius, col(axis) + radius)
        bins = bins.withColumn(axis, explode(neighbours))
    return bins.withColumn("heading_bin", _wrap_heading_bin(col("heading_bin")))


def _is_significant_peak(n_core: Column, n_total: Column, n_bins: int) -> Column:
    """Compare a core to its surroundings with a likelihood-ratio test, valid for small counts too.

    Background traffic is uniform in heading and offset but has almost no bow, so the expected
    share is a ratio of areas. The threshold grows with the number of bins tested, following the
    Chernoff and Bonferroni bounds.
    """
    core_share = ((2 * _CORE_BINS + 1) / (2 * _SURROUNDING_BINS + 1)) ** 2

    def deviance_term(observed: Column, share: float) -> Column:
        return zeroifnull(2 * observed * log(observed / (n_total * share)))

    deviance = deviance_term(n_core, core_share) + deviance_term(
        n_total - n_core, 1 - core_share
    )
    threshold = 2 * math.log(max(n_bins, 1) / FALSE_ALARM_RISK)
    return (n_core > n_total * core_share) & (deviance >= threshold)


def corridor_bins(shapes: DataFrame, min_core_flights: float) -> DataFrame:
    """Return the histogram bins assigned to a corridor, with ``peak`` as the corridor key."""
    histogram, metrics = checkpoint_with_metrics(
        shapes.groupBy(_BIN).agg(count("*").alias("n")), bins=count("*")
    )

    def count_flights_within(radius: int, name: str) -> DataFrame:
        return (
            _explode_to_neighbour_bins(histogram, radius)
            .groupBy(_BIN)
            .agg(F.sum("n").alias(name))
        )

    cores = checkpoint(
        histogram.join(count_flights_within(_CORE_BINS, "density"), _BIN)
        .join(count_flights_within(_SURROUNDING_BINS, "around"), _BIN)
        .filter(col("density") >= min_core_flights)
        .filter(_is_significant_peak(col("density"), col("around"), metrics["bins"]))
        .select(*_BIN, struct("density", "n", *_BIN).alias("peak"))
    )

    def find_max_peak_within(candidates: DataFrame, radius: int) -> DataFrame:
        return (
            _explode_to_neighbour_bins(candidates, radius)
            .groupBy(_BIN)
            .agg(F.max("peak").alias("peak"))
        )

    peaks = cores.intersect(find_max_peak_within(cores, _SURROUNDING_BINS))
    return find_max_peak_within(peaks, _CATCHMENT_BINS)


def _centre_lines(corridor_flights: DataFrame) -> DataFrame:
    """Build each corridor's centre line by averaging flight points per along-track segment."""
    direction = (col("peak.heading_bin") + 0.5) * (math.tau / _HEADING_BINS)
    along_track_km = col("east") * sin(direction) + col("north") * cos(direction)
    waypoint = struct(
        avg("longitude").alias("longitude"), avg("latitude").alias("latitude")
    )
    return (
        corridor_flights.select("peak", inline(array("first", "middle", "last")))
        .groupBy("peak", floor(along_track_km / _WAYPOINT_SPACING_KM).alias("stretch"))
        .agg(waypoint.alias("waypoint"), count("*").alias("n"))
        .withColumn("most", F.max("n").over(Window.partitionBy("peak")))
        .filter(col("n") >= _MIN_WAYPOINT_SUPPORT * col("most"))
        .groupBy("peak")
        .agg(sort_array(collect_list(struct("stretch", "waypoint"))).alias("line"))
        .select("peak", col("line.waypoint").alias("centre_line"))
    )


def discover_corridors(
    positions: DataFrame,
    airspace: BoundingBox = GERMANY_BBOX,
    min_flights: int = MIN_CORE_FLIGHTS,
    min_span_km: float = MIN_SPAN_KM,
    max_detour: float = MAX_DETOUR,
) -> DataFrame:
    """Return traffic statistics and a centre line per one-way corridor, ranked busiest first.

    ``traffic_share`` is relative to all flights, including those excluded as too short or indirect.
    """
    key_points, flight_metrics = checkpoint_with_metrics(
        flight_key_points(positions, airspace), flights=count("*")
    )
    shapes = track_shapes(key_points, min_span_km, max_detour)
    bins = corridor_bins(shapes, min_flights)
    corridor_flights = lookup_join(shapes, bins, _BIN, spread_by="started_at")
    mean_heading = degrees(atan2(avg(sin("heading")), avg(cos("heading"))))
    traffic = corridor_flights.groupBy("peak").agg(
        count("*").alias("n_flights"),
        count_distinct("icao24").alias("n_aircraft"),
        try_divide(count("*"), lit(flight_metrics["flights"])).alias("traffic_share"),
        pmod(mean_heading, lit(360.0)).alias("heading"),
        (4 * stddev_pop("offset_km")).alias("width_km"),
        avg("altitude").alias("mean_altitude"),
    )
    corridors, metrics = checkpoint_with_metrics(
        traffic.join(_centre_lines(corridor_flights), "peak"), rows=count("*")
    )
    ranked = with_global_rank(
        corridors, -col("n_flights"), ["peak"], "corridor_no", metrics["rows"]
    )
    return ranked.select("corridor_no", *corridors.columns).drop("peak")


def air_corridor_discovery(
    spark: SparkSession,
    data_dir: str,
    min_flights: int = MIN_CORE_FLIGHTS,
    min_span_km: float = MIN_SPAN_KM,
    max_detour: float = MAX_DETOUR,
) -> DataFrame:
    """Cluster flight tracks by shape into corridors, with centre lines and traffic statistics."""
    positions = read_positions(spark, data_dir)
    return discover_corridors(
        positions, GERMANY_BBOX, min_flights, min_span_km, max_detour
    )
