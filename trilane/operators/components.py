"""Connected components of a graph whose nodes are grid cells and whose edges join nearby cells.

Label propagation needs as many passes as the graph's diameter. Short edges allow a fixed number of
passes instead: solve each small grid tile independently, contract each component to one node, and
repeat with larger tiles on the edges that crossed a tile boundary. A tile has a fixed number of
cells and a fixed length of internal boundaries, so task size is bounded regardless of data volume.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, shiftright

from trilane.operators.joins import lookup_join
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics
from trilane.sources.tables import empty_frame

_AXIS_BITS = 21
_ORIGIN = 2 ** (_AXIS_BITS - 1)
MAX_COORDINATE = _ORIGIN - 1

# Tiles are 2 ** bits cells wide; the last level covers the whole grid.
_TILE_BITS = (8, 12, 16, _AXIS_BITS)
_MERGES_SCHEMA = "merged BIGINT, into BIGINT"


def pack_cell(*coordinates: Column) -> Column:
    """Pack up to three cell coordinates into one integer that preserves their sort order.

    The absolute value of each coordinate must not exceed ``MAX_COORDINATE``.
    """
    shifted = (coordinate.cast("bigint") + _ORIGIN for coordinate in coordinates)
    return reduce(lambda acc, coordinate: acc * 2**_AXIS_BITS + coordinate, shifted)


def unpack_cell(packed: Column, n_axes: int) -> list[Column]:
    """Unpack a cell id created by ``pack_cell`` into its coordinates."""
    shifted = (
        shiftright(packed, _AXIS_BITS * axis) for axis in reversed(range(n_axes))
    )
    return [
        (bits.bitwiseAND(2**_AXIS_BITS - 1) - _ORIGIN).cast("int") for bits in shifted
    ]


def with_component(
    df: DataFrame, id_col: str, cell_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, the smallest cell id reachable from ``cell_col`` via ``edges`` (a, b)."""
    merges = empty_frame(df.sparkSession, _MERGES_SCHEMA)
    for tile_bits in _TILE_BITS:
        edges, metrics = checkpoint_with_metrics(edges, links=count("*"))
        if not metrics["links"]:
            break
        same_tile = _tile("a", tile_bits) == _tile("b", tile_bits)
        new_merges = checkpoint(_merge_in_tiles(edges.where(same_tile), tile_bits))
        merges = _relabel_nodes(merges, "into", new_merges).unionByName(new_merges)
        edges = _relabel_nodes(
            _relabel_nodes(edges.where(~same_tile), "a", new_merges), "b", new_merges
        ).distinct()
    labelled = lookup_join(
        df, merges.toDF(cell_col, "into"), [cell_col], "left", spread_by=id_col
    )
    return labelled.select(*df.columns, coalesce("into", cell_col).alias("component"))


def _tile(cell_col: str, tile_bits: int) -> Column:
    axis_mask = 2**_AXIS_BITS - 2**tile_bits
    return col(cell_col).bitwiseAND(
        sum(axis_mask << (_AXIS_BITS * axis) for axis in range(3))
    )


def _relabel_nodes(df: DataFrame, node_col: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with the node it was merged into, if any."""
    lookup = merges.select(col("merged").alias(node_col), col("into").alias("_into"))
    relabelled = df.join(lookup, node_col, "left").withColumn(
        node_col, coalesce("_into", node_col)
    )
    return relabelled.select(df.columns)


def _merge_in_tiles(edges: DataFrame, tile_bits: int) -> DataFrame:
    """Map each non-root node to its root, the smallest node of its component within the tile."""

    def merge_components(tile_edges: pd.DataFrame) -> pd.DataFrame:
        nodes, endpoints = np.unique(
            tile_edges[["a", "b"]].to_numpy(), return_inverse=True
        )
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        is_merged = nodes[root] != nodes
        return pd.DataFrame(
            {"merged": nodes[is_merged], "into": nodes[root][is_merged]}
        )

    tiled = edges.withColumn("tile", _tile("a", tile_bits))
    return tiled.groupBy("tile").applyInPandas(merge_components, _MERGES_SCHEMA)
