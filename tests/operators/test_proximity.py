import cmath
import math
import random
from itertools import combinations, pairwise
from operator import lt
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, count_distinct

from tests.brute_force import label_connected_components
from tests.support import frame, haversine_km, collect_sorted_tuples
from trilane.functions.geo import great_circle_km, point
from trilane.operators.boxes import Grid
from trilane.operators.chains import with_single_linkage_cluster
from trilane.operators.components import pack_cell, unpack_cell, with_component
from trilane.operators.proximity import proximity_join

POINTS_SCHEMA = "id INT, owner INT, time INT, latitude DOUBLE, longitude DOUBLE"


def generate_random_points(rng, n_per_region):
    """Generate points near Germany, (0, 0), the antimeridian and the pole, with some duplicates."""
    coords = []
    for _ in range(n_per_region):
        lat_offset = rng.uniform(-0.03, 0.03)
        lon_offset = rng.uniform(-0.03, 0.03)
        coords += [
            (51 + lat_offset, 9 + lon_offset),
            (lat_offset, lon_offset),
            (-20 + lat_offset, (lon_offset + 360) % 360 - 180),
            (90 - abs(lat_offset), rng.uniform(-180, 180)),
        ]
    return coords + coords[:20]


def test_proximity_join_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (point_id, rng.choice([0, rng.randrange(30)]), rng.randrange(100), *coord)
        for point_id, coord in enumerate(generate_random_points(rng, 150))
    ]
    points = frame(
        spark, "id INT, owner INT, time INT, latitude DOUBLE, longitude DOUBLE", rows
    )
    pairs = proximity_join(points, points, 0.8, {"time": 7}, "owner", lt)
    expected = [
        (a[0], b[0])
        for a in rows
        for b in rows
        if a[1] < b[1] and abs(a[2] - b[2]) <= 7 and haversine_km(*a[3:], *b[3:]) <= 0.8
    ]
    assert len(expected) > 100
    assert (
        collect_sorted_tuples(
            pairs, col("probe.id").alias("a"), col("target.id").alias("b")
        )
        == expected
    )


def test_proximity_join_groups_only_dense_regions_into_boxes(spark):
    sparse_rows = [
        (2 * n + owner, owner, 0, 40 + n / 10, 9.0)
        for n in range(100)
        for owner in (0, 1)
    ]
    dense_rows = [(1000 + n, 0, 0, 10.0, 20.0) for n in range(3000)] + [
        (4000, 1, 0, 10.0, 20.0)
    ]
    points = frame(spark, POINTS_SCHEMA, sparse_rows + dense_rows)
    original_method = Grid.boxes_in_reach
    with patch.object(
        Grid, "boxes_in_reach", autospec=True, side_effect=original_method
    ) as spy:
        assert (
            proximity_join(points, points, 0.8, {"time": 7}, "owner", lt).count()
            == 3100
        )
    _, probe_boxes, target_boxes = spy.call_args.args
    for boxes in (probe_boxes, target_boxes):
        assert collect_sorted_tuples(boxes, "owner", "rows") == [(0, 3000), (1, 1)]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_proximity_join_matches_cross_join_on_skewed_dirty_data(
    spark, settings, broadcast_bytes
):
    settings({"spark.trilane.maxBroadcastBytes": broadcast_bytes})
    rng = random.Random(7)

    def make_row_near_origin(owner, max_degrees, times):
        coord = (rng.uniform(-max_degrees, max_degrees) for _ in range(2))
        return owner, rng.choice(times), *coord

    # Tile boundaries meet at (0, 0), and at time 0 dense tiles are adjacent to sparse ones.
    rows = [make_row_near_origin(0, 0.01, range(10)) for _ in range(4000)]
    rows += [
        make_row_near_origin(rng.choice([None, 1, 2]), 0.02, range(-20, 20))
        for _ in range(150)
    ]
    rows += [
        (1, None, 0.0, 0.0),
        (1, 0, None, 0.0),
        (1, 0, 0.0, None),
        (3, 0, math.nan, 0.0),
    ]
    rows += [(1, 0, 91.0, 10.0), (2, 0, 89.0, -170.0)]
    rows_with_ids = [(point_id, *row) for point_id, row in enumerate(rows)]
    points = frame(spark, POINTS_SCHEMA, rows_with_ids + rows_with_ids[::5])

    def is_distinct_from(left, right):
        return ~left.eqNullSafe(right)

    expected = (
        points.alias("probe")
        .crossJoin(points.alias("target"))
        .filter(is_distinct_from(col("probe.owner"), col("target.owner")))
        .filter("abs(probe.time - target.time) <= 7")
        .filter(great_circle_km(point("probe."), point("target.")) <= 0.8)
    )
    pairs = proximity_join(points, points, 0.8, {"time": 7}, "owner", is_distinct_from)
    id_cols = col("probe.id").alias("a"), col("target.id").alias("b")
    actual = collect_sorted_tuples(pairs, *id_cols)
    assert len(actual) > 1000 and actual == collect_sorted_tuples(expected, *id_cols)


def test_proximity_join_is_empty_when_either_input_is_empty(spark):
    non_empty_df = frame(spark, POINTS_SCHEMA, [(1, 1, 0, 0.0, 0.0)])
    empty_df = frame(spark, POINTS_SCHEMA, [])
    for probes, targets in (
        (non_empty_df, empty_df),
        (empty_df, non_empty_df),
        (empty_df, empty_df),
    ):
        pairs = proximity_join(probes, targets, 1.0)
        assert pairs.columns == ["probe", "target", "distance_km"] and pairs.isEmpty()


def test_single_linkage_clusters_match_brute_force_components(spark):
    coords = generate_random_points(random.Random(6), 180)
    edges = [
        (a, b)
        for a, b in combinations(range(len(coords)), 2)
        if haversine_km(*coords[a], *coords[b]) <= 0.5
    ]
    rows = [(point_id, *coord) for point_id, coord in enumerate(coords)]
    points = frame(spark, "id INT, latitude DOUBLE, longitude DOUBLE", rows)
    min_id_by_component = {}
    actual = {
        point_id: min_id_by_component.setdefault(component, point_id)
        for point_id, component in collect_sorted_tuples(
            with_single_linkage_cluster(points, "id", 0.5), "id", "component"
        )
    }
    assert actual == label_connected_components(range(len(coords)), edges)


def test_dense_clusters_merge_only_if_closest_pair_is_within_threshold(spark):
    degrees_per_km = 1 / math.radians(6371)
    rows = []
    for case_id, gap_km in enumerate([0.4999, 0.5001] * 5):
        # Two rings of radius 20 m, offset at an angle so the closest points are not axis extremes.
        for side in (0, 1):
            centre = complex(case_id / 10, 0) + cmath.rect(
                side * (gap_km + 0.04) * degrees_per_km, 0.7
            )
            ring = (
                centre + cmath.rect(0.02 * degrees_per_km, 0.7 + math.tau * n / 40)
                for n in range(40)
            )
            rows += [(case_id, coord.imag, coord.real) for coord in ring]
    points = frame(spark, "number INT, latitude DOUBLE, longitude DOUBLE", rows)
    clustered = with_single_linkage_cluster(points, "number", 0.5)
    actual = collect_sorted_tuples(
        clustered.groupBy("number").agg(count_distinct("component"))
    )
    assert actual == list(enumerate([1, 2] * 5))


def test_path_spanning_many_tiles_is_one_component(spark):
    path = [(x, 5) for x in range(-4200, 4200)]
    path += [(x, -5) for x in range(4200, -4300, -1)]
    edges = [(*a, *b) for a, b in pairwise(path)] + [(9, 900, 8, 901)]
    cells = frame(spark, "x INT, y INT", [*path, (9, 900), (8, 901), (70, 70)])
    packed_edges = frame(spark, "x INT, y INT, to_x INT, to_y INT", edges).select(
        pack_cell(col("x"), col("y")).alias("a"),
        pack_cell(col("to_x"), col("to_y")).alias("b"),
    )
    cells = cells.withColumn("cell", pack_cell(cells.x, cells.y))
    labelled = with_component(cells, "cell", "cell", packed_edges)
    sizes = labelled.groupBy(*unpack_cell(col("component"), 2)).count()
    assert collect_sorted_tuples(sizes) == [
        (-4299, -5, len(path)),
        (8, 901, 2),
        (70, 70, 1),
    ]
