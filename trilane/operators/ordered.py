"""Skew-resistant window functions that spread hot keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in one task. ``KeyedOrder`` instead
range-partitions hot keys into slices, evaluates the window within each slice, and joins one
summary row per slice with the values carried over from neighbouring slices. The result matches
that of a regular window. If there are no hot keys, the plan is just a regular window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from trilane.operators.sampling import estimate_row_count, hash_sample
from trilane.settings import MIN_SLICE_ROWS, shuffle_partitions

SLICE = "_slice"

_PREFERRED_MAX_SLICE_ROWS = 2_000_000
_SLICES_PER_TASK = 4
_MAX_SLICES = 200_000
_SAMPLES_PER_SLICE = 32
# Above this many hot keys, slice all keys instead of listing the hot ones in the query plan.
_MAX_LISTED_KEYS = 256


class WindowScan(NamedTuple):
    """A window computation that can be evaluated per slice and merged.

    ``look`` is a window function that excludes the current row. It runs over the rows of a
    slice, and again over the slices of a key, each aggregated to one value by ``summarise``.
    ``combine`` merges the two results.
    """

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def previous(*columns: Column | str) -> WindowScan:
    """Build a scan for the previous row's ``columns`` as a struct; null for a key's first row."""
    return WindowScan(
        struct(*columns), lambda value, window: lag(value).over(window), max_by
    )


def next_row(*columns: Column | str) -> WindowScan:
    """Build a scan for the next row's ``columns`` as a struct; null for a key's last row."""
    return WindowScan(
        struct(*columns), lambda value, window: lead(value).over(window), min_by
    )


def last_non_null(column: Column) -> WindowScan:
    """Build a scan for the last non-null value in the preceding rows."""
    return WindowScan(
        column,
        lambda value, window: last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
    )


def sum_before(column: Column) -> WindowScan:
    """Build a scan for the running total of the preceding rows, defaulting to 0."""
    return WindowScan(
        column,
        lambda value, window: coalesce(
            F.sum(value).over(_preceding_rows(window)), lit(0)
        ),
        lambda value, sort_key: F.sum(value),
        lambda local_sum, offset: local_sum + zeroifnull(offset),
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Size slices as a fraction of a partition, but large enough to justify the merge overhead."""
    target_rows = total_rows // (_SLICES_PER_TASK * shuffle_partitions(spark))
    min_rows = MIN_SLICE_ROWS.of(spark)
    return max(
        min(target_rows, _PREFERRED_MAX_SLICE_ROWS), total_rows // _MAX_SLICES, min_rows
    )


def _minimal_split_points(
    intervals: Iterable[tuple[float, float]],
) -> tuple[float, ...]:
    """Find the fewest split points such that every interval contains one, so keys share splits."""
    splits: list[float] = []
    for start, end in sorted(intervals, key=lambda interval: interval[1]):
        if not splits or splits[-1] < start:
            splits.append(end)
    return tuple(splits)


@dataclass(frozen=True)
class KeyedOrder:
    """A window partitioned by ``key`` and sorted by ``order``, with hot keys split into slices.

    ``hot_keys`` (default: all keys) are split at ``cuts``, which affect only load balancing, never
    the result. The key and the first order column must be non-null, and that column must be
    numeric or a timestamp. The order of tied rows is undefined.
    """

    key: str
    order: tuple[str, ...]
    cuts: tuple[float, ...] = ()
    hot_keys: tuple[Any, ...] | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, *order: str, n_rows: int | None = None
    ) -> KeyedOrder:
        """Sample ``df`` to find hot keys (those filling at least one slice) and their split points.

        The sample size and the number of collected slices are bounded by ``_MAX_SLICES``.
        """
        id_columns = (key, *order)
        n_rows = estimate_row_count(df, id_columns) if n_rows is None else n_rows
        slice_rows = rows_per_slice(df.sparkSession, n_rows)
        if n_rows <= slice_rows:
            return cls(key, order)
        samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
        row_index = row_number().over(Window.partitionBy(key).orderBy(order[0])) - 1
        sort_key = col(order[0]).cast("double")
        full_slices = (
            hash_sample(df, id_columns, samples_per_slice / slice_rows)
            .withColumn(SLICE, floor(row_index / samples_per_slice))
            .groupBy(key, SLICE)
            .agg(
                count("*").alias("n"),
                array(F.min(sort_key), F.max(sort_key)).alias("span"),
            )
            .filter(col("n") == samples_per_slice)
            .collect()
        )
        splits = _minimal_split_points(row["span"] for row in full_slices)
        hot_keys = tuple({row[key] for row in full_slices})
        return cls(
            key, order, splits, hot_keys if len(hot_keys) <= _MAX_LISTED_KEYS else None
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which is non-decreasing in each key's sort order."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(0))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf], inputCol="_place", outputCol=SLICE
        )
        sort_key = when(self._is_hot(), col(self.order[0]).cast("double")).otherwise(
            -math.inf
        )
        bucketed = bucketizer.transform(df.withColumn("_place", sort_key))
        return bucketed.withColumn(SLICE, col(SLICE).cast("int")).drop("_place")

    def per_key(
        self, df: DataFrame, transform: Callable[[KeyedOrder, DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute ``transform(self, df)`` for a transform that handles each key independently.

        Grouping sliced rows by key requires a second shuffle. Non-hot keys are therefore processed
        separately, unsliced, so their windows and aggregations share one shuffle of the input rows.
        """
        if not self.cuts:
            return transform(self, df.repartition(self.key))
        if self.hot_keys is None:
            return transform(self, df)
        non_hot_rows = df.filter(~self._is_hot().eqNullSafe(True))
        non_hot_result = KeyedOrder(self.key, self.order).per_key(
            non_hot_rows, transform
        )
        return non_hot_result.unionByName(transform(self, self.hot(df)))

    def hot(self, df: DataFrame) -> DataFrame:
        """Filter to the hot keys. Accepts any DataFrame that has the key column."""
        return df.filter(self._is_hot())

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per scan, all in a single shuffle of the rows."""
        return self._scan(self.sliced(df), scans).drop(SLICE)

    def stretches(
        self, df: DataFrame, lag_columns: Sequence[str], same_run: Column
    ) -> DataFrame:
        """Label maximal runs of consecutive rows (gaps and islands).

        ``same_run`` compares a row with the struct ``previous``, which holds the preceding row's
        ``lag_columns``. The result includes that struct, null at the start of each run, and
        ``stretch``, the value of the first order column in the run's first row.
        """
        lagged = self._scan(self.sliced(df), {"previous": previous(*lag_columns)})
        lagged = lagged.withColumn("previous", when(same_run, col("previous")))
        run_start = when(col("previous").isNull(), col(self.order[0]))
        labelled = self._scan(lagged, {"stretch": last_non_null(run_start)})
        return labelled.withColumn("stretch", coalesce(run_start, "stretch")).drop(
            SLICE
        )

    def _scan(self, df: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        keys = [self.key, SLICE] if self.cuts else [self.key]
        slice_window = Window.partitionBy(*keys).orderBy(*self.order)
        local = df.withColumns(
            {name: s.look(s.value, slice_window) for name, s in scans.items()}
        )
        if not self.cuts:
            return local

        sort_key = struct(*self.order)
        key_window = Window.partitionBy(self.key).orderBy(SLICE)
        summary_exprs = (
            s.summarise(s.value, sort_key).alias(name) for name, s in scans.items()
        )
        carry_exprs = (
            s.look(col(name), key_window).alias(f"_{name}") for name, s in scans.items()
        )
        slice_summaries = df.filter(self._is_hot()).groupBy(*keys).agg(*summary_exprs)
        carry_values = slice_summaries.select(*keys, *carry_exprs)
        merge_exprs = {
            name: s.combine(col(name), col(f"_{name}")) for name, s in scans.items()
        }
        return (
            local.join(carry_values, keys, "left")
            .withColumns(merge_exprs)
            .select(local.columns)
        )

    def _is_hot(self) -> Column:
        return (
            lit(True)
            if self.hot_keys is None
            else col(self.key).isin(list(self.hot_keys))
        )
