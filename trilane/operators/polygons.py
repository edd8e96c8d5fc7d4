"""Point-in-polygon tests as an equi-join on grid cells.

Polygons are converted to a spatial index with one row per cell. For cells that no edge touches,
containment is precomputed for the whole cell. For boundary cells, the index stores only the edges
that an eastward ray from the cell can intersect. Each point matches at most one index row, so it
is never duplicated or regrouped, and as long as the index is small enough to broadcast, the points
are not shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    expr,
    flatten,
    posexplode,
    sequence,
)

from trilane.operators.joins import lookup_join

# A power of two, so that mapping a coordinate to its cell introduces no rounding error.
CELLS_PER_DEGREE = 2


def with_containing_areas(
    points: DataFrame, areas: DataFrame, name_column: str, point_id: str
) -> DataFrame:
    """Add ``areas``, an array of the ``name_column`` of each area strictly containing the point.

    ``areas.polygons`` is a nested array of polygons, rings and ``lon``/``lat`` vertices. A
    polygon's first ring is its exterior and the others are holes. Geometry is planar, and a point
    on any ring counts as outside.
    """
    matches_sql = f"filter(_doubtful, shape -> {_point_in_polygon_sql('shape.rings', 'longitude', 'latitude')}).area"
    areas_sql = f"""CASE WHEN size(_doubtful) > 0 THEN array_union(_certain, {matches_sql})
        ELSE coalesce(_certain, array()) END"""
    cell = {"_column": _cell("longitude"), "_row": _cell("latitude")}
    index = _cell_index(areas, name_column)
    joined = lookup_join(
        points.withColumns(cell), index, list(cell), "left", spread_by=point_id
    )
    return joined.select(*points.columns, expr(areas_sql).alias("areas"))


def _cell(degrees: str) -> Column:
    return expr(f"try_cast(floor({degrees} * {CELLS_PER_DEGREE}) AS INT)")


def _point_in_polygon_sql(rings: str, x: str, y: str) -> str:
    """Build a SQL predicate that a point is inside the exterior ring and outside every hole.

    Uses ray casting: each edge east of the point flips the sign, and an edge through the point
    sets it to 0. The product is therefore -1 inside a ring, 1 outside and 0 on its boundary.
    """
    cross_product = f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
    return f"""array_contains({rings}.is_hole, false) AND forall({rings}, ring ->
        if(ring.is_hole, 1, -1) = aggregate(ring.edges, 1, (sign, e) -> sign * CASE
            WHEN {y} < e.y1 OR {y} > e.y2 THEN 1
            WHEN {cross_product} > 0 THEN if({y} < e.y2, -1, 1)
            WHEN {cross_product} = 0 AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2) THEN 0
            ELSE 1 END))"""


def _edges(areas: DataFrame, name_column: str) -> DataFrame:
    """Return one row per edge, oriented north so adjacent polygons agree on shared edges."""
    next_vertex = "vertices[(corner + 1) % size(vertices)]"
    return (
        areas.select(
            col(name_column).alias("area"),
            posexplode("polygons").alias("polygon", "rings"),
        )
        .select("area", "polygon", posexplode("rings").alias("ring_no", "vertices"))
        .selectExpr(
            "area",
            "polygon",
            "ring_no",
            f"""explode(transform(vertices, (vertex, corner) -> sort_array(array(
                struct(vertex.lat AS y, vertex.lon AS x),
                struct({next_vertex}.lat AS y, {next_vertex}.lon AS x))))) AS ends""",
        )
        .selectExpr(
            "*",
            "ends[0].x AS x1",
            "ends[0].y AS y1",
            "ends[1].x AS x2",
            "ends[1].y AS y2",
        )
        .withColumns(
            {"west": _cell("least(x1, x2)"), "east": _cell("greatest(x1, x2)")}
        )
    )


def _cell_index(areas: DataFrame, name_column: str) -> DataFrame:
    """Map each cell to the areas that fully contain it and the polygons that need an exact test."""
    grid_rows = (
        _edges(areas, name_column)
        .withColumn("_row", explode(sequence(_cell("y1"), _cell("y2"))))
        .repartition("_row")
        .groupBy("_row", "area", "polygon", "ring_no")
        .agg(expr("collect_list(struct(x1, y1, x2, y2, west, east)) AS edges"))
        .groupBy("_row", "area", "polygon")
        .agg(expr("collect_list(struct(ring_no > 0 AS is_hole, edges)) AS rings"))
        .withColumn("edges", flatten("rings.edges"))
    )
    cell_centre = (
        f"(({axis} + 0.5D) / {CELLS_PER_DEGREE})" for axis in ("_column", "_row")
    )
    pruned_polygon_sql = """struct(area, transform(rings, ring -> struct(
        ring.is_hole AS is_hole, filter(ring.edges, e -> e.east >= _column) AS edges)) AS rings)"""
    return (
        grid_rows.withColumn(
            "_column",
            explode(sequence(array_min("edges.west"), array_max("edges.east"))),
        )
        .withColumn(
            "touched", expr("exists(edges, e -> _column BETWEEN e.west AND e.east)")
        )
        .filter(f"touched OR {_point_in_polygon_sql('rings', *cell_centre)}")
        .groupBy("_column", "_row")
        .agg(
            expr("collect_set(area) FILTER (WHERE NOT touched) AS _certain"),
            expr(
                f"collect_list({pruned_polygon_sql}) FILTER (WHERE touched) AS _doubtful"
            ),
        )
    )
