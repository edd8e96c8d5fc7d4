"""Detect near-duplicate documents using SimHash fingerprints and deletion-variant signatures.

If two fingerprints differ in at most k bits, then one of k // 2 + 1 segments differs in at most
one bit. Each segment is indexed once per bit, with that bit masked out, so such fingerprints share
a signature. The segments are fewer and longer than exact matching would need (two of 32 bits for
k = 2), which keeps random collisions rare among billions of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, explode, lit, xxhash64

from trilane.llm.batches import map_texts, utf8_bytes
from trilane.llm.components import compute_component_labels
from trilane.llm.documents import (
    document_key,
    with_row_id,
    filter_retained_documents,
    with_duplicate_groups,
)
from trilane.operators.joins import lookup_join
from trilane.settings import shuffle_partitions
from trilane.sources.scratch import checkpoint

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Signature buckets with more fingerprints than this skip the pairwise self-join.
MAX_PAIRED_BUCKET = 32

_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (BIGINT), ``component_id`` and ``kept`` for every row.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, and ``component_id``
    is the smallest id in a row's connected component, with nulls last. Only the row with that id
    is kept; if it is duplicated, a single copy is kept. Texts without words, including nulls, have
    fingerprint 0 and are matched like any other.
    """
    return _flag_near_duplicates(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` flags as kept, with all their columns."""
    return filter_retained_documents(
        docs, _flag_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed SimHash, setting each bit that is set in over half the shingle hashes.

    Shingles are hashed with XXH64 after lowercasing A-Z. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    votes = np.zeros(BITS, np.int64)
    for batch in batched(shingles, _SHINGLE_BATCH_SIZE):
        digests = b"".join(map(xxhash.xxh64_digest, batch, [HASH_SEED] * len(batch)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_PAIRED_BUCKET
) -> DataFrame:
    """Build edges (``a``, ``b``) between similar ``fingerprint`` values.

    The connected components are the same as if every pair within ``max_distance`` had an edge.
    Small signature buckets are self-joined and filtered by Hamming distance. Oversized buckets are
    connected through midpoints instead, which is also exact and avoids enumerating pairs.
    """
    mask = explode(lit(list(_variant_masks(max_distance))).cast("array<bigint>"))
    variants = (
        _repartition_distinct_fingerprints(fingerprints)
        .withColumn("mask", mask)
        .select(
            "fingerprint",
            xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
                "signature"
            ),
        )
    )
    bucket_sizes = variants.groupBy("signature").count().filter(col("count") > 1)
    collisions = checkpoint(
        lookup_join(variants, bucket_sizes, ["signature"], spread_by="fingerprint")
    )

    small_buckets = collisions.filter(col("count") <= max_bucket_size).select(
        "signature", "fingerprint"
    )
    candidates = small_buckets.toDF("signature", "a").join(
        small_buckets.toDF("signature", "b"), "signature"
    )
    verified = candidates.filter(
        (col("a") < col("b")) & (_hamming_distance("a", "b") <= max_distance)
    )
    large_buckets = collisions.filter(col("count") > max_bucket_size).select(
        "fingerprint"
    )
    return verified.select("a", "b").union(
        _build_midpoint_edges(
            _repartition_distinct_fingerprints(large_buckets), max_distance
        )
    )


def _repartition_distinct_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Deduplicate with an explicit repartition, since Spark cannot anticipate the later explode."""
    return fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    ).distinct()


def _variant_masks(max_distance: int) -> Iterator[int]:
    """Yield one mask per bit, selecting all other bits in its segment."""
    for segment in np.array_split(np.arange(BITS), max_distance // 2 + 1):
        for bit_positions in combinations(segment.tolist(), len(segment) - 1):
            yield _bitmask(bit_positions)


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect similar fingerprints through shared midpoints in Hamming space.

    Any two fingerprints within ``max_distance`` share a midpoint within half that distance, rounded
    down for one and up for the other. A midpoint's hub is the smallest fingerprint in the lower
    radius. Everything in the upper radius is within ``max_distance`` of the hub, so one edge to it
    replaces all pairwise edges. The number of fingerprints per midpoint is bounded.
    """

    def explode_midpoints(radius: int) -> DataFrame:
        flip_masks = [
            _bitmask(bits)
            for n in range(radius + 1)
            for bits in combinations(range(BITS), n)
        ]
        exploded = fingerprints.withColumn(
            "flip", explode(lit(flip_masks).cast("array<bigint>"))
        )
        return exploded.withColumn(
            "midpoint", col("fingerprint").bitwiseXOR(col("flip"))
        )

    hubs = (
        explode_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("hub"))
    )
    edges = explode_midpoints((max_distance + 1) // 2).join(hubs, "midpoint")
    return edges.filter(col("hub") != col("fingerprint")).select("hub", "fingerprint")


def _flag_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    compute_fingerprint = partial(fingerprint, shingle_words=shingle_words)
    fingerprinted = map_texts(
        docs,
        lambda texts: [list(map(compute_fingerprint, utf8_bytes(texts)))],
        "fingerprint BIGINT",
        carry=[document_key()],
    )
    rows = with_row_id(fingerprinted)
    labels = compute_component_labels(
        build_similarity_edges(rows.select("fingerprint"), max_distance)
    )
    labelled = lookup_join(
        rows,
        labels.toDF("fingerprint", "label"),
        ["fingerprint"],
        "left",
        spread_by="row",
    ).withColumn("label", coalesce("label", "fingerprint"))
    return with_duplicate_groups(labelled, ["label"]).withColumnRenamed(
        "keep_id", "component_id"
    )


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))


def _bitmask(bit_positions: tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bit_positions)
