"""K-means for low-dimensional points, using only a few passes over the data.

The first pass aggregates the points into a coarse histogram of bounded size, on which multiple
initialisations are cheap to run. Lloyd's algorithm on the full data then starts from the best one
and usually converges in two or three more passes, whereas a cold start needs dozens and may get
stuck in a local optimum.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    expr,
    lit,
    max_by,
    width_bucket,
)

# Total bin budget across all features. Values outside +/- the radius fall into overflow bins.
_HISTOGRAM_BINS = 32**3
_HISTOGRAM_RADIUS = 4.0
_N_INIT = 12
_ITERATIONS_PER_INIT = 100


class Clustering(NamedTuple):
    """The ``centres`` used to assign points, and the ``means`` of the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the nearest centre."""
    distances = _squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def k_means(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    unsettled: float = 0.002,
    max_passes: int = 1000,
) -> Clustering:
    """Cluster standardised, non-null ``features``. ``points`` is read once per pass.

    ``unsettled`` is the convergence tolerance: the maximum fraction of points that may be closer
    to another cluster's mean than to their own. Returns fewer than ``k`` clusters only if there
    are fewer than ``k`` distinct points. Raises ``RuntimeError`` if the algorithm does not
    converge within ``max_passes``.
    """
    centres = _initialise_centres(points, features, k, np.random.default_rng(seed))
    if not len(centres):
        return Clustering(centres, centres)
    clusters = _summarise_clusters(points, features, centres, before=centres)
    for _ in range(max_passes):
        # Seed each missing cluster with the point farthest from an existing cluster's centre.
        new_centres = [c.outlier for c in clusters if c.varied][: k - len(clusters)]
        has_all_clusters = len(clusters) == len(centres) and not new_centres
        means = np.array([c.mean for c in clusters] + new_centres)
        clusters = _summarise_clusters(points, features, means, before=centres)
        reassigned_fraction = sum(c.moved for c in clusters) / sum(
            c.size for c in clusters
        )
        if has_all_clusters and reassigned_fraction <= unsettled:
            return Clustering(centres, means)
        centres = means
    raise RuntimeError(f"k-means has not settled after {max_passes} passes")


def _summarise_clusters(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, before: np.ndarray
) -> list[Row]:
    """Compute summary statistics for each non-empty cluster in a single pass."""
    label = nearest_centre(features, centres)
    squared_error = array_min(_squared_distances(features, centres))
    summaries = points.groupBy(label.alias("label")).agg(
        count("*").alias("size"),
        count_if(label != nearest_centre(features, before)).alias("moved"),
        array(*map(avg, features)).alias("mean"),
        (array(*map(F.min, features)) != array(*map(F.max, features))).alias("varied"),
        array(*(max_by(name, squared_error) for name in features)).alias("outlier"),
    )
    return sorted(summaries.collect())


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        deltas = (f"(`{name}` - {value!r}D)" for name, value in zip(features, centre))
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return expr(f"array({', '.join(map(build_distance_sql, centres.tolist()))})")


def _initialise_centres(
    points: DataFrame, features: Sequence[str], k: int, rng: np.random.Generator
) -> np.ndarray:
    n_bins = max(int(_HISTOGRAM_BINS ** (1 / len(features))) - 2, 1)
    bucket_args = (lit(-_HISTOGRAM_RADIUS), lit(_HISTOGRAM_RADIUS), lit(n_bins))
    histogram = sorted(
        points.groupBy(*(width_bucket(name, *bucket_args) for name in features))
        .agg(count("*").alias("size"), array(*map(avg, features)).alias("mean"))
        .collect()
    )
    bin_means = np.array([row.mean for row in histogram]).reshape(-1, len(features))
    bin_counts = np.array([row.size for row in histogram], dtype=float)
    if len(bin_means) <= k:
        return bin_means

    def compute_sq_distances(centres: np.ndarray) -> np.ndarray:
        return ((bin_means[:, None] - centres) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centres, scores = bin_means[:0], bin_counts
        while len(centres) < k:
            centres = np.vstack(
                [centres, rng.choice(bin_means, p=scores / scores.sum())]
            )
            scores = bin_counts * compute_sq_distances(centres).min(axis=1)
        for _ in range(_ITERATIONS_PER_INIT):
            labels = compute_sq_distances(centres).argmin(axis=1)
            weights = (labels == np.unique(labels)[:, None]) * bin_counts
            old_centres = centres
            centres = weights @ bin_means / weights.sum(axis=1, keepdims=True)
            if np.array_equal(old_centres, centres):
                break
        return centres

    candidates = (fit_once() for _ in range(_N_INIT))
    return min(
        candidates,
        key=lambda centres: bin_counts @ compute_sq_distances(centres).min(axis=1),
    )
