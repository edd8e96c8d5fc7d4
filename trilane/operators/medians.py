"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from trilane.operators.joins import lookup_join
from trilane.operators.ordered import KeyedOrder, sum_before


def medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the exact median of ``value`` per ``key``. Neither column may contain nulls.

    Spark's built-in median collects a group's values in one task. This ranks them instead,
    splitting large groups into slices. ``df`` is read several times.
    """
    counts = df.groupBy(key, value).agg(count("*").alias("_n"))
    ranked = KeyedOrder.fit(counts, key, value).scan(
        counts, _below=sum_before(col("_n"))
    )
    midpoints = df.groupBy(key).agg((count("*") / 2).alias("_half"))
    return (
        lookup_join(ranked, midpoints, [key], spread_by=value)
        .filter(col("_half").between(col("_below"), col("_below") + col("_n")))
        .groupBy(key)
        .agg(avg(value).alias(value))
    )
