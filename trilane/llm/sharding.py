"""Dealing records to weighted shards by rendezvous hashing, with built-in functions only.

Every shard draws a number from a record's key, and the best draw takes the record. A draw does not
depend on the other shards, so adding a shard or raising its weight moves records only into it, and
retiring one (weight 0) moves only its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from trilane.operators.joins import lookup_join
from trilane.settings import shuffle_partitions

_RANGES_PER_TASK = 16
_FRACTION_BITS = 52


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a key; each shard's expected share of the keys is that of its weight.

    Keys are hashed as text, so an id keeps its shard if its type is widened. Null is one more key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def best_shard(key_hash: Column) -> Column:
        def draw(weight: Column, shard: Column) -> Column:
            bits = shiftrightunsigned(xxhash64(key_hash, shard), 64 - _FRACTION_BITS)
            uniform = (bits + 0.5) / 2**_FRACTION_BITS
            return struct((-weight / log(uniform)).alias("score"), shard.alias("shard"))

        return array_max(transform(lit(list(map(float, weights))), draw))["shard"]

    key = col(key) if isinstance(key, str) else key
    # The array of one element has the key hashed once, not once for each shard.
    return transform(array(xxhash64(key.cast("string"))), best_shard)[0]


def assign_shards(
    rows: DataFrame, key: str, weights: Sequence[float], ties: Sequence[str] = ()
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, which numbers a shard's rows from 0 without gaps.

    The slots shuffle a shard reproducibly: they follow a hash of the key and the ``ties`` columns.
    Rows with the same key, null included, share a shard; ``ties`` spreads them over its slots, and
    rows equal in those too get neighbouring slots. No shard is sorted in one task. Ranges of the
    hash are numbered on their own and shifted by the sizes of the ranges before them.
    """
    identity = [key, *ties]
    n_ranges = _RANGES_PER_TASK * shuffle_partitions(rows.sparkSession) / len(weights)
    range_bits = max(math.ceil(math.log2(n_ranges)), 1)
    placed = rows.select(
        struct("*").alias("row"),
        struct(*identity).alias("identity"),
        rendezvous_shard(key, weights).alias("shard"),
        xxhash64(*identity).alias("lot"),
    ).withColumn("range", shiftright("lot", 64 - range_bits))

    up_to_here = F.sum("count").over(Window.partitionBy("shard").orderBy("range"))
    sizes = placed.groupBy("shard", "range").count()
    starts = sizes.select("shard", "range", (up_to_here - col("count")).alias("start"))
    in_range = row_number().over(
        Window.partitionBy("shard", "range").orderBy("lot", "identity")
    )
    numbered = lookup_join(
        placed, starts, ["shard", "range"], "left", spread_by="lot"
    ).withColumn("slot", col("start") + in_range - 1)
    whole = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return numbered.select(whole.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, as ``shard=N`` subfolders.

    Each Parquet file holds consecutive slots in order, and a large shard is written by many tasks.
    """
    in_order = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)
