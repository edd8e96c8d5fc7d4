import random
from itertools import accumulate

from tests.brute_force import douglas_peucker
from tests.support import frame, collect_sorted_tuples
from trilane.operators.simplify import simplify_tracks


def test_simplify_tracks_matches_per_track_douglas_peucker(spark):
    rng = random.Random(8)

    def random_walk(n_steps):
        return accumulate(rng.gauss(0.2, 1) for _ in range(n_steps))

    tracks = [
        list(zip(random_walk(size), random_walk(size)))
        for size in (1, 2, 3, 10, 40, 500)
    ]
    tracks += [
        [(1.0, 1.0)] * 5,
        [(0.0, 0.0), (9.0, 0.0), (0.0, 0.0)],
        [(0.0, 0.0), (9.0, 0.0), (1.0, 0.0)],
    ]
    rows = [
        (n, step, *coord)
        for n, track in enumerate(tracks)
        for step, coord in enumerate(track)
    ]
    rng.shuffle(rows)
    points = frame(
        spark, "track INT, step INT, longitude DOUBLE, latitude DOUBLE", rows
    )
    simplified = simplify_tracks(points, ["track"], "step", tolerance=1.5, n_batches=2)
    expected = [
        (n, step)
        for n, track in enumerate(tracks)
        for step in douglas_peucker(track, 1.5)
    ]
    assert collect_sorted_tuples(simplified, "track", "step") == expected
