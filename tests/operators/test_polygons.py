import pytest

from tests.brute_force import polygon_contains
from tests.support import frame, ring, square, collect_sorted_tuples
from trilane.operators.polygons import with_containing_areas
from trilane.settings import MAX_BROADCAST_BYTES

AREAS = {
    "frame": [
        [square(-2, -2, 2, 2), square(-1, -1, 0.25, 0.25)[::-1]],
        [square(2.5, 0, 3, 0.5)],
    ],
    "enclave": [[square(-1, -1, 0.25, 0.25)]],
    "zigzag": [
        [ring((2, -2), (4, -3), (3, -2), (4, -1), (3, -1), (3.5, -0.25), (2, 0))]
    ],
    "diamond": [[ring((1, 0), (2.5, 1.5), (1, 3), (-0.5, 1.5))]],
    "stray hole": [[square(-3, 2, -2, 3), square(-2.5, 2.5, -1.5, 4)]],
    "speck": [[square(3.05, 3.05, 3.2, 3.2)]],
    "nothing": [[], [[]]],
}


@pytest.mark.parametrize("broadcast_limit", [MAX_BROADCAST_BYTES.default, 0])
def test_containment_excludes_edges_vertices_and_holes(
    spark, settings, broadcast_limit
):
    settings({MAX_BROADCAST_BYTES.name: broadcast_limit})
    grid_points = [(x / 8, y / 8) for x in range(-26, 35) for y in range(-26, 35)]
    points_df = frame(
        spark,
        "longitude DOUBLE, latitude DOUBLE",
        [(None, 1.0), *grid_points, (1e30, 0.0)],
    )
    areas_df = frame(spark, "country_borders", list(AREAS.items()))

    def find_containing_areas(x, y):
        return sorted(
            name
            for name, polygons in AREAS.items()
            if x is not None
            and any(rings and polygon_contains(x, y, rings) for rings in polygons)
        )

    actual = collect_sorted_tuples(
        with_containing_areas(points_df, areas_df, "country_name", "latitude")
    )
    assert len(actual) == len(grid_points) + 2
    assert [sorted(names) for _, _, names in actual] == [
        find_containing_areas(x, y) for x, y, _ in actual
    ]
