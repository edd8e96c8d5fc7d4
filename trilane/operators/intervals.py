"""Aggregation of points over possibly overlapping intervals without a range join."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    explode_outer,
    greatest,
    lit,
    shiftright,
    when,
)

from trilane.operators.joins import lookup_join
from trilane.operators.ordered import KeyedOrder, sum_before
from trilane.sources.scratch import checkpoint_with_metrics

# Ties sort as interval start, then point, then interval end, which makes both bounds inclusive.
_OPENS, _POINT, _CLOSES = range(3)


def aggregate_over_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate the points within each distinct interval (``key``, ``start``, ``end``).

    ``points`` has ``key``, a numeric ``at`` and one column per measure. ``measures`` maps those
    columns to ``F.sum``, ``F.min`` or ``F.max``. Measures are null for intervals with no points.

    A range join would pair every point with every interval of the same key. Instead, the interval
    endpoints split each key's axis into numbered segments (``gap``), and each point is aggregated
    into exactly one. An interval is then a range of segments, covered by a logarithmic number of
    pre-aggregated power-of-two blocks, as in a segment tree.
    """
    interval_cols = [key, "start", "end"]
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    segments_and_ranges, metrics = checkpoint_with_metrics(
        _gaps_and_ranges(
            points, intervals.select(interval_cols).distinct(), key, agg_exprs
        ),
        gaps=greatest(F.max(col("until_gap") - col("from_gap")), lit(1)),
    )
    levels = range(metrics["gaps"].bit_length())

    enclosing_blocks = array(
        *(_block(level, shiftright("gap", level)) for level in levels)
    )
    block_aggs = (
        segments_and_ranges.filter(col("gap").isNotNull())
        .withColumn("block", explode(enclosing_blocks))
        .groupBy(key, "block")
        .agg(*agg_exprs)
    )
    interval_blocks = segments_and_ranges.filter(col("gap").isNull()).select(
        *interval_cols,
        "from_gap",
        explode_outer(_covering_blocks(levels)).alias("block"),
    )
    joined = lookup_join(
        interval_blocks, block_aggs, [key, "block"], "left", spread_by="from_gap"
    )
    return joined.groupBy(*interval_cols).agg(*agg_exprs)


def _gaps_and_ranges(
    points: DataFrame, intervals: DataFrame, key: str, agg_exprs: list[Column]
) -> DataFrame:
    """Return one row of aggregates per segment (``gap``) and one segment range per interval."""
    role = col("role")
    endpoints_before = col("ends_before")
    endpoints = intervals.withColumn(
        "role", explode(lit([_OPENS, _CLOSES]))
    ).withColumn("at", when(role == _OPENS, col("start")).otherwise(col("end")))
    events = points.withColumn("role", lit(_POINT)).unionByName(
        endpoints, allowMissingColumns=True
    )
    return (
        KeyedOrder.fit(events, key, "at", "role", "start", "end")
        .scan(events, ends_before=sum_before(when(role != _POINT, 1)))
        .groupBy(
            *intervals.columns, when(role == _POINT, endpoints_before).alias("gap")
        )
        .agg(
            F.max(when(role == _OPENS, endpoints_before + 1)).alias("from_gap"),
            F.max(when(role == _CLOSES, endpoints_before + 1)).alias("until_gap"),
            *agg_exprs,
        )
    )


def _block(level: int, index: Column) -> Column:
    """Return the id of the block at ``index`` among the blocks of ``2 ** level`` segments."""
    return index * 64 + level


def _covering_blocks(levels: range) -> Column:
    """Return the blocks that exactly cover ``[from_gap, until_gap)``, at most two per level."""
    blocks = []
    for level in levels:
        start = shiftright(col("from_gap") + (2**level - 1), level)
        stop = shiftright("until_gap", level)
        blocks.append(
            when((start < stop) & (start.bitwiseAND(1) == 1), _block(level, start))
        )
        blocks.append(
            when((start < stop) & (stop.bitwiseAND(1) == 1), _block(level, stop - 1))
        )
    return array_compact(array(*blocks))
