import math

import pytest

from tests.support import evaluate_column_function
from trilane.functions.geo import GERMANY_BBOX, Point, great_circle_km


def test_great_circle_km_matches_known_distances(spark):
    km_per_degree = math.radians(6371)
    cases = {
        (50, 8, 50, 8): 0,
        (50, 8, 51, 8): km_per_degree,
        (0, 179.5, 0, -179.5): km_per_degree,
        (89.5, 0, 89.5, 180): km_per_degree,
        (12.3, 45.6, -12.3, -134.4): 180 * km_per_degree,
        (50, 8, None, 8): None,
    }

    def compute_distance(coords):
        return great_circle_km(Point(coords[0], coords[1]), Point(coords[2], coords[3]))

    assert evaluate_column_function(
        spark, "ARRAY<DOUBLE>", cases, compute_distance
    ) == pytest.approx(list(cases.values()))


def test_bounding_box_includes_boundary(spark):
    corner = [GERMANY_BBOX.north, GERMANY_BBOX.west]
    just_outside = [math.nextafter(GERMANY_BBOX.north, 90), GERMANY_BBOX.west]
    is_inside = evaluate_column_function(
        spark,
        "ARRAY<DOUBLE>",
        [corner, just_outside],
        lambda p: GERMANY_BBOX.contains(Point(p[0], p[1])),
    )
    assert is_inside == [True, False]
