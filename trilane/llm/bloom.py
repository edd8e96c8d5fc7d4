"""A Bloom filter made of built-in functions, to keep rows out of a shuffle that cannot match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

# The broadcast has at most 2 ** _BLOCK_BITS rows of two numbers, however many hashes it holds.
_BLOCK_BITS = 20
_BITS_PER_HASH = 3


def apply_bloom_filter(
    rows: DataFrame, row_hash: Column, hashes: DataFrame
) -> DataFrame:
    """All rows whose 64-bit ``row_hash`` is in the one-column frame ``hashes``, and a few others.

    The others are 1% at five million hashes. With many more, all rows pass, which costs time but
    loses nothing.
    """
    known = col(hashes.columns[0])
    blocks = hashes.groupBy(_block(known).alias("_block")).agg(
        bit_or(_bloom_bitmask(known)).alias("_set")
    )
    all_set = col("_set").bitwiseAND(_bloom_bitmask(row_hash)) == _bloom_bitmask(
        row_hash
    )
    return rows.join(
        broadcast(blocks), (_block(row_hash) == col("_block")) & all_set, "semi"
    )


def _block(hashed: Column) -> Column:
    return shiftrightunsigned(hashed, 64 - _BLOCK_BITS)


def _bloom_bitmask(hashed: Column) -> Column:
    places = (
        shiftright(hashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_HASH)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), place) for place in places
    )
    return reduce(lambda some, other: some.bitwiseOR(other), bits)
