"""Batched Douglas-Peucker track simplification."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def simplify_tracks(
    points: DataFrame,
    track_keys: Sequence[str],
    order_by: str,
    tolerance: float,
    n_batches: int,
) -> DataFrame:
    """Simplify each track to within ``tolerance``, always keeping its endpoints.

    Distances are measured in the longitude-latitude plane. The numeric columns ``track_keys`` must
    identify tracks of bounded size. Tracks are hash-partitioned into ``n_batches`` batches, and all
    pending segments of a batch are split together using vectorised operations.
    """
    track_keys = list(track_keys)

    def compute_distances(
        coords: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute point-to-segment distances, with coordinates encoded as complex numbers."""
        direction = ends - starts
        to_point = coords - starts
        projection = np.divide(
            to_point, direction, out=np.zeros_like(direction), where=direction != 0
        ).real
        return np.abs(to_point - np.clip(projection, 0, 1) * direction)

    def simplify_batch(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values([*track_keys, order_by], ignore_index=True)
        coords = batch["longitude"].to_numpy() + 1j * batch["latitude"].to_numpy()
        track_ids = batch[track_keys].to_numpy()
        track_changed = (track_ids[1:] != track_ids[:-1]).any(axis=1)
        keep_mask = np.r_[True, track_changed] | np.r_[track_changed, True]

        pending = np.flatnonzero(~keep_mask)
        endpoints = np.flatnonzero(keep_mask)
        next_endpoint = np.searchsorted(endpoints, pending)
        start = endpoints[next_endpoint - 1]
        end = endpoints[next_endpoint]
        while pending.size:
            dist = compute_distances(coords[pending], coords[start], coords[end])
            is_new_segment = np.r_[True, start[1:] != start[:-1]]
            offsets = np.flatnonzero(is_new_segment)
            segment_ids = np.cumsum(is_new_segment) - 1
            max_dist = np.maximum.reduceat(dist, offsets)[segment_ids]
            pivot = np.minimum.reduceat(
                np.where(dist == max_dist, pending, end), offsets
            )[segment_ids]
            keep_mask[pivot[max_dist > tolerance]] = True
            start = np.where(pending > pivot, pivot, start)
            end = np.where(pending < pivot, pivot, end)
            is_pending = (max_dist > tolerance) & (pending != pivot)
            pending = pending[is_pending]
            start = start[is_pending]
            end = end[is_pending]
        return batch[keep_mask].drop(columns="batch")

    batched = points.withColumn("batch", pmod(xxhash64(*track_keys), lit(n_batches)))
    return batched.groupBy("batch").applyInPandas(simplify_batch, points.schema)
