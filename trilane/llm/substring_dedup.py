"""Remove repeated passages from documents using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by a common offset smaller than the period. Anchors are short word n-grams that start
only at those positions. Two identical windows therefore contain an identical anchor at the same
offset, wherever they start, and only 5 of every 21 positions need to be shuffled to find them all.

Repeated anchors are then extended: the full windows containing them are hashed and counted.
Occurrences are never compared pairwise, so a passage may appear in any number of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, combinations, compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    floor,
    getbit,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from trilane.llm.batches import (
    limit_arrow_batch_size,
    sanitized_text,
    slice_batches,
    utf8_bytes,
)
from trilane.llm.hashing import MULTIPLIERS, RollingHashes
from trilane.operators.joins import lookup_join

WINDOW_WORDS = 35

# Periods with a perfect difference cover, which has the theoretical minimum number of residues.
_PERFECT_PERIODS = (1, 3, 7, 13, 21, 31)
# Shorter anchors would often repeat by chance.
_MIN_ANCHOR_WORDS = 10
_SLICE_BYTES = 4 * 2**20
_BLOCK_WORDS = 64
# An n-gram hash has a 64-bit high part and a low part of this many bits.
_LOW_BITS = 32

# Hashed n-grams: (start word offsets within the batch, high hash parts, low hash parts).
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for every row.

    Texts are split on ASCII whitespace. A word is removed if it belongs to a sequence of ``window``
    words that also occurs elsewhere in the input, even in the same document. All occurrences are
    removed. Windows are compared by a 96-bit hash. The remaining words are joined by single spaces.

    Null and empty texts have no words. Duplicate rows count as repeated occurrences.
    """
    period = max(
        p for p in _PERFECT_PERIODS if p == 1 or window - p + 1 >= _MIN_ANCHOR_WORDS
    )
    hash_anchors = partial(
        _hash_anchors, length=window - period + 1, cover=difference_cover(period)
    )
    texts = _select_keyed_texts(limit_arrow_batch_size(docs))
    with_anchors = _with_position_bitmaps(
        texts, _find_repeated_runs(texts, hash_anchors)
    )
    with_matches = _with_position_bitmaps(
        texts,
        _find_repeated_runs(
            with_anchors, partial(_extend_anchors, window=window, period=period)
        ),
    )

    def remove_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield _WordBatch(batch).without_windows(window)

    id_type = docs.select("doc_id").dtypes[0][1]
    return with_matches.mapInArrow(
        remove_windows,
        f"doc_id {id_type}, n_words BIGINT, n_removed BIGINT, kept_text STRING",
    )


def difference_cover(period: int) -> np.ndarray:
    """Return a boolean mask of the residues in a minimum difference cover modulo ``period``."""
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    cover = next(
        s for s in candidates if len({(a - b) % period for a in s for b in s}) == period
    )
    return np.isin(np.arange(period), cover)


class _WordBatch:
    """A batch of documents indexed as one flattened sequence of words."""

    def __init__(self, batch: pa.RecordBatch):
        self._batch = batch
        self._words = [text.split() for text in utf8_bytes(batch["text"])]
        self._bounds = np.cumsum([0, *map(len, self._words)])
        self.document = np.repeat(np.arange(len(batch)), np.diff(self._bounds))
        self.position = np.arange(self._bounds[-1]) - self._bounds[self.document]

    def room_for(self, length: int) -> np.ndarray:
        """Return a mask of start positions where ``length`` words fit within the document."""
        return self.position + length <= np.diff(self._bounds)[self.document]

    def hashes(self, starts: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """Yield independent polynomial hashes of the ``length``-word n-grams at ``starts``."""
        words = chain.from_iterable(self._words)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(self.position)
        )
        for multiplier in MULTIPLIERS:
            yield RollingHashes(word_hashes, multiplier).of(starts, length)
            word_hashes = word_hashes.byteswap()

    def near_mark(self, before: int, after: int) -> np.ndarray:
        """Return a mask of the marked words, extended ``before`` words left and ``after`` right."""
        bitmaps = self._batch["marks"]
        block_ids, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
        block_starts = (
            self._bounds[pc.list_parent_indices(bitmaps).to_numpy()]
            + block_ids * _BLOCK_WORDS
        )
        flags = np.unpackbits(bits.view(np.uint8), bitorder="little").reshape(
            -1, _BLOCK_WORDS
        )
        bitmap_indices, bit_offsets = np.nonzero(flags)
        deltas = np.zeros(before + len(self.position) + after + 1, np.int32)
        deltas[block_starts[bitmap_indices] + bit_offsets] += 1
        deltas[block_starts[bitmap_indices] + bit_offsets + before + after + 1] -= 1
        return np.cumsum(deltas)[before : before + len(self.position)] > 0

    def without_windows(self, window: int) -> pa.RecordBatch:
        """Return the documents after removing every window that starts at a marked position."""
        keep_masks = np.split(~self.near_mark(0, window - 1), self._bounds[1:-1])
        kept_words = [
            list(compress(words, mask.tobytes()))
            for words, mask in zip(self._words, keep_masks)
        ]
        n_words = np.diff(self._bounds)
        return pa.record_batch(
            {
                "doc_id": self._batch["key"].field("doc_id"),
                "n_words": n_words,
                "n_removed": n_words - list(map(len, kept_words)),
                "kept_text": pa.array(map(b" ".join, kept_words), pa.string()),
            }
        )


def _hash_anchors(words: _WordBatch, length: int, cover: np.ndarray) -> Runs:
    """Hash anchors with just the high 64 bits, since a collision only costs a wasted extension."""
    starts = np.flatnonzero(cover[words.position % len(cover)] & words.room_for(length))
    return starts, next(words.hashes(starts, length)), np.zeros_like(starts)


def _extend_anchors(words: _WordBatch, window: int, period: int) -> Runs:
    """Hash every window that contains a marked anchor."""
    starts = np.flatnonzero(words.near_mark(period - 1, 0) & words.room_for(window))
    high, low = words.hashes(starts, window)
    return starts, high, (low >> 64 - _LOW_BITS) % 2**_LOW_BITS


def _find_repeated_runs(
    texts: DataFrame, hash_ngrams: Callable[[_WordBatch], Runs]
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``position`` for each n-gram with a duplicate hash.

    Duplicates within a batch slice are flagged before the shuffle. Only the first occurrence must
    be compared with other slices; the rest are salted to spread frequent n-grams across all tasks.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = _WordBatch(batch)
            starts, high, low = hash_ngrams(words)
            order = np.argsort(high, kind="stable")
            matches_previous = (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)
            previous_indices = order[:-1][matches_previous]
            repeat_indices = order[1:][matches_previous]
            is_local_duplicate = np.zeros(len(starts), bool)
            is_local_duplicate[previous_indices] = is_local_duplicate[
                repeat_indices
            ] = True
            high[repeat_indices] += repeat_indices
            # Pack the position, duplicate flag and low hash into one value to reduce shuffle size.
            packed = (
                2 * words.position[starts] + is_local_duplicate
            ) << _LOW_BITS | low
            keys = batch["key"].take(words.document[starts]).flatten()
            yield pa.record_batch(
                [high, packed, *keys], ["high", "rest", "doc_id", "version"]
            )

    id_type = texts.select("key.doc_id").dtypes[0][1]
    # Sort so a retried task produces the same slices; otherwise its rows would change partitions.
    ngrams = texts.sortWithinPartitions("key").mapInArrow(
        hash_batches, f"high BIGINT, rest BIGINT, doc_id {id_type}, version BIGINT"
    )
    hash_window = Window.partitionBy("high", col("rest").bitwiseAND(2**_LOW_BITS - 1))
    return (
        ngrams.repartition("high")
        .withColumn(
            "n", F.count("*").over(hash_window) + getbit("rest", lit(_LOW_BITS))
        )
        .filter(col("n") > 1)
        .select(
            "doc_id", "version", shiftright("rest", _LOW_BITS + 1).alias("position")
        )
    )


def _with_position_bitmaps(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Add a ``marks`` column encoding each document's ``positions`` as 64-word block bitmaps."""
    bit_offset = (col("position") % _BLOCK_WORDS).cast("int")
    bitmask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bitmaps = (
        positions.groupBy(
            "doc_id", "version", floor(col("position") / _BLOCK_WORDS).alias("block")
        )
        .agg(bit_or(bitmask).alias("bits"))
        .groupBy(struct("doc_id", "version").alias("key"))
        .agg(collect_list(struct("block", "bits")).alias("marks"))
    )
    return lookup_join(texts, bitmaps, ["key"], "left", spread_by="key")


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the join ``key`` and sanitized ``text``.

    The key is shuffled with every anchor, so it includes a text hash only if ids are not unique.
    """
    has_duplicate_ids = (
        not docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    )
    version = xxhash64("text") if has_duplicate_ids else lit(0).cast("bigint")
    return docs.select(
        struct("doc_id", version.alias("version")).alias("key"), sanitized_text()
    )
