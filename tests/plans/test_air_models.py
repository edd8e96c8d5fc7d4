import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.brute_force import segment_distance
from tests.support import assert_same_rows, collect_dicts, state, collect_sorted_tuples
from trilane import queries
from trilane.plans.air.forecast import backtest, regional_counts
from trilane.plans.air.states import read_positions


@pytest.mark.parametrize(("data_set", "allowed"), [("sf0.01", 1.3), ("sf0.1", 0.8)])
def test_forecast_mae_is_bounded_relative_to_regional_mean_baseline(
    spark, data_dir, data_set, allowed
):
    input_dir = data_dir(data_set)
    counts = regional_counts(read_positions(spark, input_dir)).toPandas()
    forecast = queries.air_count_forecast(spark, input_dir).toPandas()
    history = counts[
        counts.bucket_start <= counts.bucket_start.max() - np.timedelta64(1, "D")
    ]
    assert len(history) + len(forecast) == len(counts)

    means = history.groupby(["cell_x", "cell_y"]).n_aircraft.mean().rename("baseline")
    baseline = forecast.join(means, ["cell_x", "cell_y"]).baseline.fillna(
        history.n_aircraft.mean()
    )
    mae = (forecast.predicted - forecast.n_aircraft).abs().mean(skipna=False)
    assert mae <= allowed * (baseline - forecast.n_aircraft).abs().mean()


def test_forecast_has_no_leakage_from_holdout_counts(spark, data_dir):
    counts = regional_counts(read_positions(spark, data_dir("sf0.001")))
    original_forecast = backtest(counts)
    is_held_out = (
        col("bucket_start") >= original_forecast.agg(F.min("bucket_start")).scalar()
    )
    altered_counts = counts.withColumn(
        "n_aircraft", when(is_held_out, 999).otherwise(col("n_aircraft"))
    )
    assert_same_rows(
        collect_sorted_tuples(backtest(altered_counts).drop("n_aircraft")),
        collect_sorted_tuples(original_forecast.drop("n_aircraft")),
    )


@pytest.mark.parametrize(
    ("earlier", "predicted"), [([], 0.0), ([state(1, seconds=-86400)], 1.0)]
)
def test_forecast_handles_little_or_no_history(spark, landing, earlier, predicted):
    landing.add(air_states=[*earlier, state(2, longitude=-0.5)])
    forecast = queries.air_count_forecast(spark, landing.dir)
    assert collect_sorted_tuples(forecast, "cell_x", "predicted") == [(-1, predicted)]


def test_flight_phase_clusters_are_compact_and_converged(spark, data_dir):
    input_dir = data_dir("sf0.01")
    feature_cols = ["altitude", "groundspeed", "vertical_rate"]
    airborne = (
        read_positions(spark, input_dir)
        .where("onground IS NOT TRUE")
        .dropna(subset=feature_cols)
    )
    phases = queries.air_flight_phase_clusters(spark, input_dir)
    labelled = airborne.join(phases, ["icao24", "observed_at"], "full").toPandas()

    features, labels = labelled[feature_cols].to_numpy(), labelled.phase.to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.3 * (features**2).sum()
    )


@pytest.mark.parametrize(
    ("altitudes", "phases"),
    [([7, 7], [0, 0]), ([9, 7, 9], [1, 0, 1]), ([0, 0, 1, 2, 90_000], [0, 0, 1, 2, 3])],
)
def test_phase_count_is_limited_by_distinct_points(spark, landing, altitudes, phases):
    states = [
        state(
            n, seconds=n, altitude=float(altitude), groundspeed=0.1, vertical_rate=0.0
        )
        for n, altitude in enumerate(altitudes)
    ]
    result = queries.air_flight_phase_clusters(
        spark, landing.add(air_states=states).dir
    )
    assert [phase for *_, phase in collect_sorted_tuples(result)] == phases


def test_synthetic_corridors_are_detected_among_random_flights(spark, landing):
    rng = random.Random(10)
    expected_corridors = [
        ((6.5, 49.0), (14.5, 50.5), 300),
        ((11.0, 47.5), (11.0, 54.5), 150),
    ]
    routes = [
        (start, end)
        for start, end, n_flights in expected_corridors
        for _ in range(n_flights)
    ]
    for _ in range(1500):
        x = rng.uniform(7, 14)
        y = rng.uniform(48, 54)
        angle = rng.uniform(0, math.tau)
        routes.append(((x, y), (x + 5 * math.cos(angle), y + 3 * math.sin(angle))))

    states = []
    for flight_id, ((x1, y1), (x2, y2)) in enumerate(routes):
        jitter = rng.gauss(0, 0.06)
        step_offset = rng.random()
        for step in range(6):
            fraction = (step + step_offset) / 6
            position = {
                "longitude": x1 + (x2 - x1) * fraction + jitter,
                "latitude": y1 + (y2 - y1) * fraction + jitter,
            }
            states.append(state(len(states), f"a{flight_id}", 600 * step, **position))

    actual = collect_dicts(
        queries.air_corridor_discovery(spark, landing.add(air_states=states).dir)
    )
    assert [corridor["corridor_no"] for corridor in actual] == [1, 2]
    for corridor, (start, end, n_flights) in zip(actual, expected_corridors):
        line = [
            (point["longitude"], point["latitude"]) for point in corridor["centre_line"]
        ]
        assert corridor["n_flights"] == pytest.approx(n_flights, rel=0.15)
        assert max(segment_distance(point, start, end) for point in line) < 0.15
        assert math.dist(line[0], start) < 1.5 and math.dist(line[-1], end) < 1.5


def test_corridor_discovery_detects_many_small_corridors(spark, landing):
    states = [state(0, "short hop")]
    for heading_index, offset_index, _ in product(range(15), range(-7, 8), range(40)):
        heading = (heading_index + 0.08) * math.tau / 15
        icao24 = f"a{len(states)}"
        for step in range(3):
            along_track_km = 120 * (step - 1)
            cross_track_km = 72 * offset_index + 6
            east_km = along_track_km * math.sin(heading) + cross_track_km * math.cos(
                heading
            )
            north_km = along_track_km * math.cos(heading) - cross_track_km * math.sin(
                heading
            )
            position = {
                "longitude": 10.503 + east_km / 69.76,
                "latitude": 51.143 + north_km / 111.19,
            }
            states.append(state(len(states), icao24, 600 * step, **position))
    result = queries.air_corridor_discovery(spark, landing.add(air_states=states).dir)
    assert collect_sorted_tuples(
        result, "corridor_no", "n_flights", "traffic_share"
    ) == [(corridor_no, 40, 40 / 9001) for corridor_no in range(1, 226)]
