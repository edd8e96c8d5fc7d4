"""A geospatial distance join that works across the poles and the antimeridian.

Space is partitioned into tiles. Rows in sparse tiles are compared directly. Rows in skewed tiles
are first aggregated into bounding boxes, which adds several shuffles but avoids most comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, rank, struct, xxhash64

from trilane.functions.geo import great_circle_km, point
from trilane.operators.boxes import (
    BLOCK_ROWS,
    TOLERANCE_FACTOR,
    CARTESIAN_AXES,
    Grid,
    with_cartesian_coordinates,
)
from trilane.operators.joins import lookup_join, salted_join
from trilane.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_size,
)

# Wider cells replicate fewer boxes to neighbouring cells; narrower ones give fewer false positives.
_REACHES_PER_CELL = 6
# Tiles can be wider, because the row limit below bounds the number of wasted comparisons.
_REACHES_PER_TILE = 2 * _REACHES_PER_CELL
# With up to this many rows across both sides, a tile needs at most ``BLOCK_ROWS`` checks per row.
_MAX_TILE_ROWS = 4 * BLOCK_ROWS
_SAMPLES_PER_TILE = 32

_TILE = "_tile"

PairPredicate = Callable[[Column, Column], Column]


def proximity_join(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    tolerances: Mapping[str, float] | None = None,
    owner: str | None = None,
    predicate: PairPredicate = lambda probe, target: lit(True),
) -> DataFrame:
    """Return pairs of rows at most ``radius_km`` apart, as structs ``probe`` and ``target``.

    ``tolerances`` sets the maximum difference for additional numeric columns, such as time.
    ``predicate`` compares the two rows' ``owner`` values, which may be null. Bounding boxes are
    built per owner and cell, so a hot owner's many co-located rows are never joined only to be
    filtered out. The result also includes ``distance_km``. Both inputs are read three times.
    """
    tolerances = dict(tolerances or {})
    radii = dict.fromkeys(CARTESIAN_AXES, radius_km) | tolerances
    tile_grid = _grid(radii, _REACHES_PER_TILE)
    cell_grid = _grid(radii, _REACHES_PER_CELL)
    tiled_sides = _assign_tiles(probes, targets, tile_grid)
    skewed_tiles = _find_skewed_tiles(probes, targets, tile_grid)
    sparse_sides = (df.join(skewed_tiles, _TILE, "left_anti") for df in tiled_sides)
    skewed_probes, skewed_targets = (
        df.join(skewed_tiles, _TILE, "left_semi") for df in tiled_sides
    )
    skewed_sides = checkpoint(_drop_replicated_probes(skewed_probes)), checkpoint(
        skewed_targets.drop(_TILE)
    )

    def filter_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.withColumn(
            "distance_km", great_circle_km(point("probe."), point("target."))
        )
        for axis, tolerance in tolerances.items():
            pairs = pairs.filter(
                F.abs(col("probe")[axis] - col("target")[axis]) <= tolerance
            )
        return pairs.filter(col("distance_km") <= radius_km)

    tile_pairs = _pairs_by_tile(*sparse_sides, tile_grid, owner, predicate)
    return filter_pairs(tile_pairs).union(
        filter_pairs(_pairs_by_box(*skewed_sides, cell_grid, owner, predicate))
    )


def _grid(radii: Mapping[str, float], width_factor: int) -> Grid:
    return Grid(radii, {axis: radius * width_factor for axis, radius in radii.items()})


def _assign_tiles(
    probes: DataFrame, targets: DataFrame, grid: Grid
) -> tuple[DataFrame, DataFrame]:
    """Assign probes to all tiles in range and targets to their own, so each pair joins once."""
    tiled_probes = grid.in_reached_cells(with_cartesian_coordinates(probes), _TILE)
    tiled_targets = with_cartesian_coordinates(targets).withColumn(_TILE, grid.cell())
    return tiled_probes.select(_TILE, *probes.columns), tiled_targets.select(
        _TILE, *targets.columns
    )


def _find_skewed_tiles(probes: DataFrame, targets: DataFrame, grid: Grid) -> DataFrame:
    """Estimate which tiles exceed ``_MAX_TILE_ROWS``. Sampling error affects only performance."""
    # Hash-based sampling could miss a large group of identical rows.
    fraction = _SAMPLES_PER_TILE / _MAX_TILE_ROWS
    tiled_probes, tiled_targets = _assign_tiles(
        probes.sample(fraction, seed=0), targets.sample(fraction, seed=1), grid
    )
    counts = (
        tiled_probes.select(_TILE)
        .union(tiled_targets.select(_TILE))
        .groupBy(_TILE)
        .count()
    )
    return checkpoint_with_size(
        counts.filter(col("count") > _SAMPLES_PER_TILE).select(_TILE)
    ).hinted()


def _drop_replicated_probes(probes: DataFrame) -> DataFrame:
    """Keep each probe in its first tile only, preserving duplicates from the original input."""
    columns = probes.drop(_TILE).columns
    tile_rank = rank().over(Window.partitionBy(*columns).orderBy(_TILE))
    return (
        probes.withColumn("_place", tile_rank)
        .filter(col("_place") == 1)
        .select(columns)
    )


def _pairs_by_tile(
    probes: DataFrame,
    targets: DataFrame,
    grid: Grid,
    owner: str | None,
    predicate: PairPredicate,
) -> DataFrame:
    """Return pairs of rows that share a tile and are within range on every axis."""
    sides = {"probe": probes, "target": targets}
    # Recompute the Cartesian coordinates after repartitioning to avoid shuffling them.
    left, right = (
        with_cartesian_coordinates(df.repartition(_TILE)).alias(side)
        for side, df in sides.items()
    )
    pairs = left.join(right.hint("merge"), _TILE)
    for axis, radius in grid.reach.items():
        distance = F.abs(col(f"probe.{axis}") - col(f"target.{axis}"))
        pairs = pairs.filter(distance <= radius * TOLERANCE_FACTOR)
    owner_keys = (col(f"{side}.{owner}") if owner else lit(0) for side in sides)

    def build_struct(side: str) -> Column:
        columns = sides[side].drop(_TILE).columns
        return struct(*(f"{side}.{name}" for name in columns)).alias(side)

    return pairs.filter(predicate(*owner_keys)).select(*map(build_struct, sides))


def _pairs_by_box(
    probes: DataFrame,
    targets: DataFrame,
    grid: Grid,
    owner: str | None,
    predicate: PairPredicate,
) -> DataFrame:
    """Return pairs of rows whose bounding boxes are within range on every axis."""
    owner_key = col(owner) if owner else lit(0)
    box_id = xxhash64(grid.cell(), owner_key)

    def build_boxes(df: DataFrame) -> tuple[DataFrame, int]:
        by_box = with_cartesian_coordinates(df).groupBy(
            box_id.alias("box"), owner_key.alias("owner")
        )
        boxes, metrics = checkpoint_with_metrics(
            by_box.agg(*grid.extents(), count("*").alias("rows")), most=F.max("rows")
        )
        return boxes, metrics["most"] or 0

    def key_by_box(df: DataFrame, side: str) -> DataFrame:
        return with_cartesian_coordinates(df).select(
            box_id.alias(f"{side}_box"), struct(*df.columns).alias(side)
        )

    probe_boxes, max_probes_per_box = build_boxes(probes)
    target_boxes, max_targets_per_box = build_boxes(targets)
    box_pairs = (
        grid.boxes_in_reach(probe_boxes, target_boxes)
        .filter(predicate(col("probe_owner"), col("target_owner")))
        .select(
            "probe_box",
            "target_box",
            greatest("probe_rows", "target_rows").alias("rows"),
        )
    )
    sides = key_by_box(probes, "probe"), key_by_box(targets, "target")
    if max(max_probes_per_box, max_targets_per_box) > BLOCK_ROWS:
        return _row_pairs_by_block(
            box_pairs, *sides, {"probe": probe_boxes, "target": target_boxes}
        )
    return _row_pairs(box_pairs, *sides)


def _row_pairs(
    box_pairs: DataFrame, probes: DataFrame, targets: DataFrame
) -> DataFrame:
    return (
        box_pairs.join(probes, "probe_box")
        .join(targets, "target_box")
        .select("probe", "target")
    )


def _row_pairs_by_block(
    box_pairs: DataFrame,
    probes: DataFrame,
    targets: DataFrame,
    boxes: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the same pairs as ``_row_pairs``, using a salted join to split up large boxes."""
    box_pairs = checkpoint(box_pairs)
    skewed_box_pairs = box_pairs.filter(col("rows") > BLOCK_ROWS)

    def key_by_pair(df: DataFrame, side: str) -> DataFrame:
        joined = lookup_join(df, skewed_box_pairs, [f"{side}_box"], spread_by=side)
        return joined.select(xxhash64("probe_box", "target_box").alias("pair"), side)

    def exclude_large_boxes(df: DataFrame, side: str) -> DataFrame:
        large_boxes = (
            boxes[side]
            .filter(col("rows") > BLOCK_ROWS)
            .select("box")
            .toDF(f"{side}_box")
        )
        return lookup_join(
            df, large_boxes, large_boxes.columns, "left_anti", spread_by=side
        )

    salted_pairs = salted_join(
        key_by_pair(probes, "probe"), key_by_pair(targets, "target"), "pair", BLOCK_ROWS
    )
    unsalted_pairs = _row_pairs(
        box_pairs.filter(col("rows") <= BLOCK_ROWS),
        exclude_large_boxes(probes, "probe"),
        exclude_large_boxes(targets, "target"),
    )
    return unsalted_pairs.union(salted_pairs.drop("pair"))
