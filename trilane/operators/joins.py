"""Skew-resistant joins for inputs where one key holds a large share of the rows.

Joins between two table scans are left to Spark, which checks a side's size before broadcasting it
and splits hot keys adaptively. When one side is the result of an aggregation, Spark only learns its
size after shuffling the other side as well, and does not split hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from trilane.functions.times import MICROS_PER_SECOND
from trilane.operators.sampling import hash_sample
from trilane.settings import MIN_SLICE_ROWS, shuffle_partitions
from trilane.sources.scratch import checkpoint, checkpoint_with_size

BLOCK_ROWS = 2048
_SAMPLES_PER_BLOCK = 32
_MAX_SALTED_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    partitioned: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key.

    Equivalent to ``df.join(lookup, keys, how)`` for inner joins and all left join types.

    The lookup is computed once. If its measured size is small enough, it is broadcast and ``df``
    is not shuffled. Otherwise the hot keys of ``df`` are salted by ``spread_by``, a column that
    varies within a key, and their lookup rows are replicated once per salt.

    Set ``partitioned`` if ``df`` is already partitioned by the join keys. It is then not
    reshuffled regardless of the lookup size, and each task holds only its own lookup partition.
    """
    keys = list(keys)
    if partitioned:
        return df.join(lookup.hint("shuffle_hash"), keys, how)
    sized_lookup = checkpoint_with_size(lookup)
    if sized_lookup.fits_broadcast:
        return df.join(sized_lookup.hinted(), keys, how)

    salt_counts = broadcast(_salt_counts(df, keys, spread_by))
    n_salts = coalesce("_n_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(salt_counts, keys, "left")
            .withColumn("_salt", salt)
            .drop("_n_salts")
        )

    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    salt_hash = xxhash64(spread_by)
    salted_df = add_salt(
        df, when(has_null_key, salt_hash).otherwise(pmod(salt_hash, n_salts))
    )
    replicated_lookup = add_salt(
        sized_lookup.frame, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _salt_counts(df: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """Estimate the number of salts per hot key, for at most the ``_MAX_SALTED_KEYS`` largest."""
    spark = df.sparkSession
    rows_per_salt = MIN_SLICE_ROWS.of(spark)
    samples_per_salt = min(_SAMPLES_PER_BLOCK, rows_per_salt)
    n_salts = ceil(col("count") / samples_per_salt)
    return checkpoint(
        hash_sample(df, [*keys, spread_by], samples_per_salt / rows_per_salt)
        .groupBy(keys)
        .count()
        .filter(n_salts > 1)
        .orderBy(desc("count"))
        .limit(_MAX_SALTED_KEYS)
        .select(
            *keys, least(n_salts, lit(4 * shuffle_partitions(spark))).alias("_n_salts")
        )
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    block_rows: int = BLOCK_ROWS,
    any_with: Column | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join on one key, distributing hot keys across the cluster.

    Adaptive query execution detects skew by input bytes, but here the cost is the product of both
    sides. Each side of a hot key is therefore split into blocks, and every pair of blocks is
    joined independently. The result is the same as ``left.join(right, key)``. Neither side is
    broadcast, because callers explode rows in ways that Spark's size estimates ignore.

    If ``any_with`` is given, this is a left semi join with that additional condition. It stops at
    a row's first match in each block, so a ``left`` row is returned once per matching block.
    """

    def merge_join(left_df: DataFrame, right_df: DataFrame, on: list[str]) -> DataFrame:
        if any_with is None:
            return left_df.join(right_df.hint("merge"), on)
        right_df = right_df.withColumnsRenamed({name: f"_{name}" for name in on})
        key_conditions = [col(name) == col(f"_{name}") for name in on]
        return left_df.join(
            right_df.hint("merge"), [*key_conditions, any_with], "left_semi"
        )

    fraction = min(_SAMPLES_PER_BLOCK / block_rows, 1)
    sides = {"left": left, "right": right}
    samples = [
        hash_sample(df, df.columns, fraction).select(key, lit(side).alias("side"))
        for side, df in sides.items()
    ]
    n_blocks = [
        ceil(count_if(col("side") == side) / (fraction * block_rows)).alias(f"n_{side}")
        for side in sides
    ]
    block_counts = samples[0].union(samples[1]).groupBy(key).agg(*n_blocks)
    hot_keys = checkpoint_with_size(
        block_counts.filter(greatest("n_left", "n_right") > 1)
    )
    if not hot_keys.n_bytes:
        return merge_join(left, right, [key])

    salted_keys = [key, "left_block", "right_block"]

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        n_side_blocks, n_other_blocks = (
            greatest(f"n_{name}", lit(1)) for name in (side, other_side)
        )
        return (
            df.join(hot_keys.hinted(), key, "left")
            .withColumn(f"{side}_block", pmod(xxhash64(*df.columns), n_side_blocks))
            .withColumn(
                f"{other_side}_block", explode(sequence(lit(0), n_other_blocks - 1))
            )
            .drop("n_left", "n_right")
            .repartition(shuffle_partitions(df.sparkSession), *salted_keys)
        )

    joined = merge_join(
        salt_and_replicate("left", "right"),
        salt_and_replicate("right", "left"),
        salted_keys,
    )
    return joined.drop("left_block", "right_block")


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time_col: str,
    event_time_col: str,
    seconds: int,
) -> DataFrame:
    """Join each probe to the latest event with the same key within a lookback of ``seconds``.

    ``probe_time_col`` is a timestamp and ``event_time_col`` holds epoch seconds. Both bounds are
    inclusive, and ties within a second are broken by the remaining event columns. To avoid a range
    join, probes and events are sorted together in time buckets of ``seconds``, each of which also
    receives the previous bucket's events. A window partition therefore holds at most
    ``2 * seconds`` events, even for a hot key.
    """
    payload_cols = [
        name for name in events.columns if name not in (key, event_time_col)
    ]
    time_bucket = floor(col("second") / seconds)
    deduplicated_events = (
        events.groupBy(key, col(event_time_col).alias("second"))
        .agg(F.max(struct(event_time_col, *payload_cols)).alias("event"))
        .withColumn("period", explode(array(time_bucket, time_bucket + 1)))
    )
    bucketed_probes = probes.withColumn(
        "second", unix_seconds(probe_time_col)
    ).withColumn("period", time_bucket)
    is_probe = col("event").isNull()
    running_window = (
        Window.partitionBy(key, "period")
        .orderBy("second", is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    age_seconds = (
        unix_micros(probe_time_col) / MICROS_PER_SECOND - col("latest")[event_time_col]
    )
    return (
        bucketed_probes.unionByName(deduplicated_events, allowMissingColumns=True)
        .withColumn("latest", last("event", ignorenulls=True).over(running_window))
        .filter(is_probe)
        .withColumn("latest", when(age_seconds <= seconds, col("latest")))
        .select(*probes.columns, "latest.*")
    )
