"""Single-linkage clustering of geographic points without enumerating all nearby pairs.

Space is divided into cubes small enough that all points in a cube are within the linkage radius,
however many there are. Clustering then reduces to finding one link between neighbouring cubes and
computing the connected components of the cubes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    exists,
    expr,
    floor,
    max_by,
    min_by,
    struct,
)

from trilane.functions.geo import EARTH_RADIUS_KM, Point, great_circle_km
from trilane.operators.boxes import (
    BLOCK_ROWS,
    TOLERANCE_FACTOR,
    CARTESIAN_AXES,
    Grid,
    with_cartesian_coordinates,
)
from trilane.operators.components import MAX_COORDINATE, pack_cell, with_component
from trilane.operators.joins import lookup_join, salted_join
from trilane.sources.scratch import checkpoint

# A power of two, so that no cube spans two cells of the neighbour search grid.
_CUBES_PER_CELL = 8


def with_single_linkage_cluster(
    points: DataFrame, id_col: str, radius_km: float
) -> DataFrame:
    """Add a ``component`` id shared by all points connected by hops of at most ``radius_km``."""
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    side_km = chord_km / math.sqrt(3) / TOLERANCE_FACTOR
    if side_km * MAX_COORDINATE <= EARTH_RADIUS_KM:
        raise ValueError(
            f"a radius of {radius_km} km needs a finer grid than a cell id can hold"
        )

    cube_id = pack_cell(*(floor(col(axis) / side_km) for axis in CARTESIAN_AXES))
    indexed = with_cartesian_coordinates(points).withColumn("cube", cube_id)
    locations = checkpoint(
        indexed.select("cube", "latitude", "longitude", *CARTESIAN_AXES).distinct()
    )
    grid = Grid(
        dict.fromkeys(CARTESIAN_AXES, radius_km),
        dict.fromkeys(CARTESIAN_AXES, _CUBES_PER_CELL * side_km),
    )
    candidates = checkpoint(_find_candidate_cube_pairs(locations, grid, radius_km))
    known_edges = candidates.filter("evident").select("probe_cube", "target_cube")
    verified_edges = _verify_candidate_pairs(
        locations, candidates.filter("NOT evident"), radius_km
    )
    labelled = with_component(
        indexed, id_col, "cube", known_edges.union(verified_edges).toDF("a", "b")
    )
    return labelled.select(*points.columns, "component")


def _is_within_radius(left: Column, right: Column, radius_km: float) -> Column:
    endpoints = (
        Point(location["latitude"], location["longitude"]) for location in (left, right)
    )
    return great_circle_km(*endpoints) <= radius_km


def _find_candidate_cube_pairs(
    locations: DataFrame, grid: Grid, radius_km: float
) -> DataFrame:
    """Return candidate cube pairs, flagged ``evident`` if their extreme points prove a link."""
    location = struct("latitude", "longitude")
    extreme_points = array(
        *(
            agg_fn(location, axis)
            for axis in CARTESIAN_AXES
            for agg_fn in (min_by, max_by)
        )
    )
    cubes = checkpoint(
        locations.groupBy("cube").agg(
            *grid.extents(), array_distinct(extreme_points).alias("rim")
        )
    )
    extremes_linked = exists(
        "probe_rim",
        lambda a: exists("target_rim", lambda b: _is_within_radius(a, b, radius_km)),
    )
    return (
        grid.boxes_in_reach(cubes, cubes)
        .filter("probe_cube < target_cube")
        .withColumn("evident", extremes_linked)
        .drop("probe_rim", "target_rim")
    )


def _verify_candidate_pairs(
    locations: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    """Return the linked cube pairs, comparing only points within range of the other cube's box."""
    pair_key = array("probe_cube", "target_cube").alias("pair")

    def select_points_near_box(side: str, other_side: str) -> DataFrame:
        squared_gaps = (
            f"pow(greatest({other_side}_low_{a} - {a}, {a} - {other_side}_high_{a}, 0), 2)"
            for a in CARTESIAN_AXES
        )
        cube_points = locations.withColumnRenamed("cube", f"{side}_cube")
        return (
            lookup_join(
                cube_points, candidates, [f"{side}_cube"], spread_by=CARTESIAN_AXES[0]
            )
            .filter(
                expr(" + ".join(squared_gaps)) <= (radius_km * TOLERANCE_FACTOR) ** 2
            )
            .select(pair_key, struct("latitude", "longitude").alias(side))
        )

    within_radius = _is_within_radius(col("probe"), col("target"), radius_km)
    probes = select_points_near_box("probe", "target")
    targets = select_points_near_box("target", "probe")
    linked = salted_join(probes, targets, "pair", BLOCK_ROWS, any_with=within_radius)
    return linked.select(col("pair")[0], col("pair")[1]).distinct()
