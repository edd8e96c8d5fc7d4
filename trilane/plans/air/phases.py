"""K-means clustering into flight phases, such as slow flight, climb, descent and cruise."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, get, lit, stddev_pop

from trilane.operators.kmeans import k_means, nearest_centre
from trilane.plans.air.states import POSITION_KEY, is_airborne, read_positions
from trilane.sources.scratch import checkpoint_with_metrics

N_PHASES = 4
_MEASURES = ("altitude", "groundspeed", "vertical_rate")


def flight_phases(
    positions: DataFrame, n_phases: int = N_PHASES, seed: int = 0
) -> DataFrame:
    """Assign a ``phase``, numbered by ascending altitude, to each complete airborne position."""
    features = (
        positions.filter(is_airborne()).select(*POSITION_KEY, *_MEASURES).dropna()
    )
    points, feature_stats = checkpoint_with_metrics(
        features, **{name: array(avg(name), stddev_pop(name)) for name in _MEASURES}
    )
    scaled = points.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in feature_stats.items()
        }
    )
    clustering = k_means(scaled, _MEASURES, n_phases, seed)
    if not len(clustering.centres):
        return points.select(*POSITION_KEY, lit(0).alias("phase"))
    altitude_rank = np.argsort(np.argsort(clustering.means[:, 0])).tolist()
    phase = get(lit(altitude_rank), nearest_centre(_MEASURES, clustering.centres))
    return scaled.select(*POSITION_KEY, phase.alias("phase"))


def air_flight_phase_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Cluster airborne positions into four phases by altitude, ground speed and vertical rate."""
    return flight_phases(read_positions(spark, data_dir), seed=seed)
