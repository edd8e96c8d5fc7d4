"""Grid-based bounding box matching, the candidate generation step of the spatial operators.

Rows are aggregated into bounding boxes, and are only compared if their boxes are within range.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, sequence, xxhash64

from trilane.functions.geo import cartesian_km, point
from trilane.operators.joins import salted_join

CARTESIAN_AXES = ("x_km", "y_km", "z_km")
# Widen the search distance slightly so rounding errors cannot drop a match; an exact check follows.
TOLERANCE_FACTOR = 1 + 1e-6
# Dense boxes are compared in blocks of about this many rows, distributed across all tasks.
BLOCK_ROWS = 256


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add the earth-centred ``CARTESIAN_AXES`` columns, computed from latitude and longitude."""
    return df.withColumns(dict(zip(CARTESIAN_AXES, cartesian_km(point()))))


@dataclass(frozen=True)
class Grid:
    """Grid index with a maximum match distance (``reach``) and cell ``width`` per numeric axis."""

    reach: Mapping[str, float]
    width: Mapping[str, float]

    def cell(self, prefix: str = "") -> Column:
        """Return the cell id for the coordinates in the ``<prefix><axis>`` columns."""
        indices = (
            floor(col(prefix + axis) / width) for axis, width in self.width.items()
        )
        return xxhash64(*indices)

    def extents(self) -> list[Column]:
        """Return the min and max aggregates that compute a group's bounding box."""
        lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in self.reach]
        return lower_bounds + [F.max(axis).alias(f"high_{axis}") for axis in self.reach]

    def boxes_in_reach(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return the pairs of boxes that are within ``reach`` on every axis.

        Output columns are prefixed with ``probe_`` or ``target_``. Each target must fit in a
        single cell. Targets are indexed by that cell and probes are replicated to every cell in
        range, so each pair is produced exactly once. Both inputs are read twice.
        """
        probes = probes.toDF(*(f"probe_{name}" for name in probes.columns))
        targets = targets.toDF(*(f"target_{name}" for name in targets.columns))
        indexed_targets = targets.withColumn("cell", self.cell("target_low_"))
        replicated_probes = self.in_reached_cells(
            probes, "cell", "probe_low_", "probe_high_"
        )
        pairs = salted_join(replicated_probes, indexed_targets, "cell").drop("cell")
        for axis, max_distance in self.reach.items():
            gap = greatest(
                col(f"probe_low_{axis}") - col(f"target_high_{axis}"),
                col(f"target_low_{axis}") - col(f"probe_high_{axis}"),
            )
            pairs = pairs.filter(gap <= max_distance * TOLERANCE_FACTOR)
        return pairs

    def in_reached_cells(
        self,
        probes: DataFrame,
        cell_col: str,
        low_prefix: str = "",
        high_prefix: str = "",
    ) -> DataFrame:
        """Replicate each probe to every cell within ``reach``, adding the cell id as ``cell_col``.

        For boxes, ``low_prefix`` and ``high_prefix`` select the bounds. Omit both for points.
        """
        exploded = probes
        for axis, width in self.width.items():
            first = floor(
                (col(low_prefix + axis) - self.reach[axis] * TOLERANCE_FACTOR) / width
            )
            last = floor(
                (col(high_prefix + axis) + self.reach[axis] * TOLERANCE_FACTOR) / width
            )
            exploded = exploded.withColumn(f"_{axis}", explode(sequence(first, last)))
        cell_id = xxhash64(*(f"_{axis}" for axis in self.width))
        return exploded.select(*probes.columns, cell_id.alias(cell_col))
