"""A byte-level language model based on online logistic context mixing.

Each bit of a text is predicted from several contexts of preceding bytes. Context hashes map to
counts that Spark has aggregated over the whole training corpus. The predictions are mixed as logits
using one of several weight sets, selected by a gate, and the result is refined by an adaptive map.
The weights and the map are reset for every text and updated online from past bits only, so a score
is a true code length and does not depend on the other texts in a task.

A text is encoded as its lowercased words, each followed by a space, and then an end marker.

A cell is a 56-bit context hash packed with the next byte. Each cell has its own count, so the model
grows with the corpus. No task holds the whole model: each block of texts shuffles its cell counts
to buckets, which aggregate them across all blocks and return the cells' logits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lit, log2, shiftright

from trilane.llm.batches import sanitized_text, slice_batches, utf8_bytes
from trilane.llm.hashing import MULTIPLIERS
from trilane.sources.scratch import checkpoint

# Context orders: the number of preceding bytes, or None for the word prefix and its leading space.
ORDERS = (2, 3, 5, None)
# Each task holds about 2 ** TABLE_BITS * 64 bytes of the model. This does not affect results.
TABLE_BITS = 20

_END_MARKER = b"\xff"
_HISTORY_BYTES = 8
# Longer texts are split into independently processed parts to bound memory usage.
_PART_BYTES = 2**18

# Maps a byte's offset within its word to a weight set.
_GATES = np.array([0, 1, 1, 2, 2, 2, 3, 3], np.uint8)
_N_GATES = 4
# The adaptive map is odd and piecewise linear, with separate slopes for low and high confidence.
_CONFIDENT_LOGIT = 2.0
_MIXER_RATE, _MAP_RATE = 0.07, 0.02
# The step size grows along a lane, but is capped so the weights still adapt to late content changes.
_FIRST_STEP_BYTES, _LONGEST_STEP_BYTES = 16, 256
_LOGIT_UNIT = np.float32(1 / 10)

_CONTEXT_MULTIPLIER, _SLOT_MULTIPLIER = np.uint64(MULTIPLIERS)
_ORDER_SALTS = np.arange(1, len(ORDERS) + 1, dtype=np.uint64) * _SLOT_MULTIPLIER
_LAST_BYTES_MASKS = np.uint64(
    [2**64 - 2 ** (64 - 8 * n) for n in range(_HISTORY_BYTES + 1)]
)
_MAX_ORDER = max(filter(None, ORDERS))
_CELL_BYTES = 16
_COUNT_BATCH_SIZE = 2**21
_CHUNK_SIZE = 2**16

# Signs that convert one byte's logits to another's, indexed by their XOR: 1 before the first
# differing bit, -1 at that bit, and 0 (unknown) after it. The last row is for mismatched contexts.
_CONTEXT_MISMATCH = 256
_SIGNS = np.int8(
    [
        ([1] * (9 - xor.bit_length()) + [-1] + [0] * 8)[1:9]
        for xor in range(_CONTEXT_MISMATCH + 1)
    ]
)


class Predictors:
    """A sorted lookup table from each cell to its eight per-bit logits, packed into one integer."""

    def __init__(self, cells: np.ndarray, logits: np.ndarray, levels: np.ndarray):
        order = np.argsort(cells, kind="stable")
        # Prepend a sentinel cell with zero logits so that every search has a left neighbour.
        self._cells, self._logits, self._levels = (
            np.insert(column[order], 0, 0) for column in (cells, logits, levels)
        )
        self._slot_bits = max(len(cells), 1).bit_length()
        self._shortcuts: np.ndarray | None = None

    @classmethod
    def of(cls, contexts: pa.StructArray) -> Predictors:
        """Build predictors from context counts (``context``, ``followers``), allowing duplicates."""
        return cls(*_compute_cell_logits(*contexts.flatten()))

    @classmethod
    def of_block(cls, block_rows: pa.Table) -> Predictors:
        """Build predictors from the rows that ``fit_block_predictors`` returns for one block."""
        deltas = (
            _decompress_arrays([blob], np.uint64) for blob in block_rows["contexts"]
        )
        contexts = np.concatenate([np.zeros(0, np.uint64), *map(np.cumsum, deltas)])
        cells = contexts << 8 | _decompress_arrays(block_rows["bytes"], np.uint8)
        logits = _decompress_arrays(block_rows["logits"], np.uint64)
        return cls(cells, logits, _decompress_arrays(block_rows["levels"], np.int8))

    def look_up(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits of ``cells`` and the indices of cells whose context was not found.

        A hash table resolves most cells in one memory access. Misses fall back to binary search.
        """
        if self._shortcuts is None:
            self._shortcuts = np.zeros((2**self._slot_bits, 2), np.uint64)
            for level in np.unique(self._levels):
                rows = np.c_[
                    self._cells[mask := self._levels == level], self._logits[mask]
                ]
                self._shortcuts[self._slots(rows[:, 0])] = rows
        cached_cells, logits = self._shortcuts.take(self._slots(cells), axis=0).T
        miss_indices = np.flatnonzero(cached_cells != cells)
        miss_indices = miss_indices[np.argsort(cells[miss_indices])]
        missed_cells = cells[miss_indices]
        left = self._cells.searchsorted(missed_cells, "right") - 1
        xor, xor_right = (
            self._cells.take(left + i, mode="clip") ^ missed_cells for i in (0, 1)
        )
        nearest = self._logits[left + (xor_right < xor)].view(np.int8)
        xor = np.minimum(np.minimum(xor, xor_right), _CONTEXT_MISMATCH).view(np.intp)
        logits[miss_indices] = (nearest * _SIGNS.take(xor, axis=0).ravel()).view(
            np.uint64
        )
        return logits, miss_indices[xor == _CONTEXT_MISMATCH]

    def _slots(self, cells: np.ndarray) -> np.ndarray:
        return (cells * _SLOT_MULTIPLIER >> 64 - self._slot_bits).view(np.intp)


def fit_predictors(
    docs: DataFrame, table_bits: int = TABLE_BITS
) -> tuple[Predictors, DataFrame | None]:
    """Fit on all texts; return predictors for frequent contexts, plus the rare contexts if any.

    Rare contexts are rows of ``context`` and ``followers``, each packed as ``count * 256 + byte``.
    Use this model for unseen texts; for a known corpus, see ``fit_block_predictors``.
    """

    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, logits, levels = _compute_cell_logits(*batch.columns)
            columns = [cells.view(np.int64), logits.view(np.int64), levels]
            yield pa.record_batch(columns, ["cell", "logits", "level"])

    contexts = checkpoint(_count_contexts(docs))
    sizes = sorted(contexts.groupBy("level").agg(F.sum(F.size("followers"))).collect())[
        ::-1
    ]
    totals = accumulate(n_cells * _CELL_BYTES for _, n_cells in sizes)
    top_levels = [
        level for (level, _), total in zip(sizes, totals) if total <= 2**table_bits * 64
    ]
    is_frequent = col("level").isin(top_levels)
    frequent, rare = (
        contexts.filter(cond).drop("level") for cond in (is_frequent, ~is_frequent)
    )
    cell_logits = frequent.mapInArrow(
        compute_logits, "cell BIGINT, logits BIGINT, level TINYINT"
    )
    cells, logits, levels = (
        column.to_numpy() for column in cell_logits.toArrow().columns
    )
    predictors = Predictors(cells.view(np.uint64), logits.view(np.uint64), levels)
    return predictors, rare if len(top_levels) < len(sizes) else None


def fit_block_predictors(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Fit on all ``learnt`` texts and return the cell logits for each ``block`` of texts.

    A bucket is a range of context hashes. Each row packs the cells of one block and bucket, and a
    block emits each cell about once regardless of its frequency, so no context becomes a hot key.
    """
    edges = np.uint64([2**56 * i // n_buckets << 8 for i in range(n_buckets)])

    def count_block_cells(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for cells, counts in _count_cells(batches):
            spans = map(
                slice, starts := cells.searchsorted(edges), [*starts[1:], len(cells)]
            )
            rows = [
                {
                    "block": key[0].as_py(),
                    "bucket": bucket,
                    "counts": _compress_array(counts[span]),
                }
                | _delta_encode_cells(cells[span])
                for bucket, span in enumerate(spans)
                if span.start < span.stop
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    cell_schema = "contexts BINARY, bytes BINARY"
    return (
        blocks.groupBy("block")
        .applyInArrow(
            count_block_cells,
            f"block BIGINT, bucket BIGINT, counts BINARY, {cell_schema}",
        )
        .repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _compute_bucket_logits,
            f"block BIGINT, logits BINARY, levels BINARY, {cell_schema}",
        )
    )


def _compute_bucket_logits(counted: pa.Table) -> pa.Table:
    """Aggregate the counts in one bucket and return the cell logits for each input row.

    Cells with all-zero logits are omitted, since looking them up returns zeros anyway.
    """
    contexts = [
        np.cumsum(_decompress_arrays([blob], np.uint64)) for blob in counted["contexts"]
    ]
    cells = np.concatenate(contexts) << 8 | _decompress_arrays(
        counted["bytes"], np.uint8
    )
    counts = _decompress_arrays(counted["counts"], np.int64)
    distinct, totals = _sum_counts_by_value(cells, counts)
    logits = _compute_bit_logits(distinct, totals)[distinct.searchsorted(cells)]
    levels = np.log2(np.maximum(counts, 1)).astype(np.int8)
    bounds = pairwise(accumulate(map(len, contexts), initial=0))
    rows = []
    for block, (start, end) in zip(counted["block"].to_pylist(), bounds):
        idx = start + np.flatnonzero(logits[start:end])
        payload = {
            "logits": _compress_array(logits[idx]),
            "levels": _compress_array(levels[idx]),
        }
        rows.append({"block": block} | payload | _delta_encode_cells(cells[idx]))
    return pa.Table.from_pylist(rows)


def _delta_encode_cells(cells: np.ndarray) -> dict[str, bytes]:
    """Compress sorted cells into delta-encoded context hashes and their next bytes."""
    deltas = np.diff(cells >> 8, prepend=np.uint64(0))
    return {
        "contexts": _compress_array(deltas),
        "bytes": _compress_array(cells.astype(np.uint8)),
    }


def _compress_array(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def _decompress_arrays(blobs: Iterable[pa.BinaryScalar], dtype: type) -> np.ndarray:
    return np.frombuffer(
        b"".join(zstandard.decompress(blob.as_py()) for blob in blobs), dtype
    )


def compute_code_lengths(
    texts: pa.Array, frequent: Predictors, rare: Predictors | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code length in bits and the number of bytes encoded for each text."""
    bits = np.zeros(len(texts))
    n_bytes = np.zeros(len(texts), np.int64)
    for text_indices, parts in _batch_encoded_parts(texts):
        np.add.at(bits, text_indices, compute_part_bits(parts, frequent, rare))
        np.add.at(n_bytes, text_indices, list(map(len, parts)))
    return bits, n_bytes


def _count_contexts(docs: DataFrame) -> DataFrame:
    """Return each ``context`` with its next-byte counts (``followers``) and log count (``level``).

    Contexts seen only once are dropped because they have the same logits as unseen ones.
    """

    def count_partition_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, counts in _count_cells(batches):
            for span in _iter_chunk_slices(len(cells)):
                columns = [
                    cells[span] >> 8,
                    counts[span].view(np.uint64) << 8 | cells[span] & 255,
                ]
                yield pa.record_batch(
                    [c.view(np.int64) for c in columns], ["context", "follower"]
                )

    follower = col("n") * 256 + col("byte")
    return (
        docs.select(sanitized_text(), lit(True).alias("learnt"))
        .mapInArrow(count_partition_cells, "context BIGINT, follower BIGINT")
        .repartition("context")
        .groupBy("context", col("follower").bitwiseAND(255).alias("byte"))
        .agg(F.sum(shiftright("follower", 8)).alias("n"))
        .groupBy("context")
        .agg(collect_list(follower).alias("followers"), F.sum("n").alias("total"))
        .filter(col("total") > 1)
        .select("context", "followers", floor(4 * log2("total")).alias("level"))
    )


def _count_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted cells and their counts in ``learnt`` texts, flushing when a counter fills up.

    Only the longest fixed order is counted, as raw byte n-grams; shorter orders are its suffixes.
    """
    ngram_counter = _ValueCounter()
    word_cell_counter = _ValueCounter()

    def flush_counts() -> tuple[np.ndarray, np.ndarray]:
        cell_counts, (ngrams, counts) = [
            word_cell_counter.drain()
        ], ngram_counter.drain()
        history = ngrams >> 8 << 64 - 8 * _MAX_ORDER
        for i, order in enumerate(ORDERS):
            if order:
                cells = _cells(history & _LAST_BYTES_MASKS[order], i, ngrams & 255)
                cell_counts.append(_sum_counts_by_value(cells, counts, "quicksort"))
        return _sum_counts_by_value(*map(np.concatenate, zip(*cell_counts)))

    for batch in slice_batches(batches, _PART_BYTES):
        for is_train in (False, True):
            for _, parts in _batch_encoded_parts(
                batch["text"].filter(pc.equal(batch["learnt"], is_train))
            ):
                for chunk_ngrams, chunk_cells in _TextBuffer(parts).sightings():
                    ngram_counter.add(chunk_ngrams, is_train)
                    word_cell_counter.add(chunk_cells, is_train)
                if max(len(ngram_counter), len(word_cell_counter)) >= _COUNT_BATCH_SIZE:
                    yield flush_counts()
    yield flush_counts()


class _ValueCounter:
    """A buffered counter of distinct values. Adding with ``counted=False`` contributes zero."""

    def __init__(self):
        self._values = np.zeros(0, np.uint64)
        self._counts = np.zeros(0, np.int64)
        self._waiting: dict[bool, list[np.ndarray]] = {False: [], True: []}

    def __len__(self) -> int:
        return len(self._values)

    def add(self, values: np.ndarray, counted: bool) -> None:
        self._waiting[counted].append(values)
        if sum(map(len, self._waiting[counted])) >= _COUNT_BATCH_SIZE:
            self._sort_in(counted)

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        for counted, pending in self._waiting.items():
            if pending:
                self._sort_in(counted)
        result = self._values, self._counts
        self._values, self._counts = (column[:0].copy() for column in result)
        return result

    def _sort_in(self, counted: bool) -> None:
        values = np.concatenate(self._waiting[counted])
        self._waiting[counted].clear()
        values.sort()
        starts = _find_run_starts(values)
        counts = np.concatenate(
            [self._counts, np.diff(starts, append=len(values)) * counted]
        )
        self._values, self._counts = _sum_counts_by_value(
            np.concatenate([self._values, values[starts]]), counts
        )


def _sum_counts_by_value(
    values: np.ndarray, counts: np.ndarray, sort_kind: str = "stable"
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct values and their total counts. Stable sort is fast on sorted runs."""
    order = np.argsort(values, kind=sort_kind)
    starts = _find_run_starts(values := values[order])
    return values[starts], np.add.reduceat(counts[order], starts)


def _cells(
    contexts: np.ndarray, order_index: int, next_bytes: np.ndarray
) -> np.ndarray:
    """Hash raw contexts and pack them with ``next_bytes`` into cells, in place."""
    contexts ^= contexts >> 32
    contexts *= _CONTEXT_MULTIPLIER
    contexts += _ORDER_SALTS[order_index]
    contexts &= ~np.uint64(255)
    contexts |= next_bytes
    return contexts


def _iter_chunk_slices(length: int) -> Iterator[slice]:
    return (np.s_[i : i + _CHUNK_SIZE] for i in range(0, length, _CHUNK_SIZE))


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


class _TextBuffer:
    """Encoded text parts in a single buffer, each left-padded with spaces as its initial context."""

    def __init__(self, parts: list[bytes]):
        buffer = (b" " * _HISTORY_BYTES).join([b"", *parts])
        self._bytes = np.frombuffer(buffer, np.uint8, offset=_HISTORY_BYTES)
        self.bounds = np.cumsum([0, *(len(part) + _HISTORY_BYTES for part in parts)])
        self.is_coded = np.ones(len(self._bytes), bool)
        self.is_coded[self.bounds[1:-1, None] + np.arange(-_HISTORY_BYTES, 0)] = False
        self._history = np.ndarray(len(self._bytes), "<u8", buffer, strides=1).copy()
        index = np.arange(len(self._bytes), dtype=np.int32)
        is_word_start = np.frombuffer(buffer, np.uint8)[_HISTORY_BYTES - 1 : -1] == ord(
            " "
        )
        offset_in_word = index - np.maximum.accumulate(index * is_word_start)
        self.depth = np.minimum(offset_in_word, _HISTORY_BYTES - 1).astype(np.uint8)

    def cells(self, positions: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield ``(order index, chunk slice, cells)`` for the bytes at ``positions``."""
        for span in _iter_chunk_slices(len(positions)):
            idx = positions[span]
            history = self._history.take(idx)
            byte = self._bytes.take(idx).astype(np.uint64)
            for i, order in enumerate(ORDERS):
                contexts = history & _LAST_BYTES_MASKS.take(
                    order or self.depth.take(idx) + 1
                )
                yield i, span, _cells(contexts, i, byte)

    def sightings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the raw highest-order n-gram and the word cell of each encoded byte, in chunks."""
        for span in _iter_chunk_slices(len(self._bytes)):
            columns = self._history, self._bytes, self.depth
            history, byte, depth = (
                column[span][self.is_coded[span]] for column in columns
            )
            ngrams = history >> 64 - 8 * _MAX_ORDER << 8 | byte
            yield ngrams, _cells(
                history & _LAST_BYTES_MASKS.take(depth + 1), ORDERS.index(None), byte
            )

    def logits(
        self, positions: np.ndarray, frequent: Predictors, rare: Predictors | None
    ) -> np.ndarray:
        """Return the logits at ``positions``, by order and position; zero for unseen contexts."""
        logits = np.empty((len(ORDERS), len(positions)), np.uint64)
        for i, span, cells in self.cells(positions):
            logits[i, span], miss_indices = frequent.look_up(cells)
            if rare is not None:
                logits[i, span][miss_indices], _ = rare.look_up(cells[miss_indices])
        return logits


def _batch_encoded_parts(texts: pa.Array) -> Iterator[tuple[list[int], list[bytes]]]:
    """Encode and split texts, yielding size-bounded batches of ``(text indices, parts)``."""
    text_indices, parts, size = [], [], 0
    for text_index, text in enumerate(utf8_bytes(texts)):
        encoded = b" ".join([*text.lower().split(), _END_MARKER])
        for start in range(0, len(encoded), _PART_BYTES):
            text_indices.append(text_index)
            parts.append(encoded[start : start + _PART_BYTES])
            if (size := size + len(parts[-1])) >= 2 * _PART_BYTES:
                yield text_indices, parts
                text_indices, parts, size = [], [], 0
    if parts:
        yield text_indices, parts


def _compute_cell_logits(
    contexts: pa.Array, followers: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Convert context counts to distinct cells, their logits and their levels (log2 counts)."""
    entries = followers.flatten().to_numpy().view(np.uint64)
    hashes = (
        contexts.to_numpy()
        .view(np.uint64)
        .repeat(pc.list_value_length(followers).to_numpy())
    )
    cells, first_indices = np.unique(hashes << 8 | entries & 255, return_index=True)
    counts = (entries[first_indices] >> 8).view(np.int64)
    return cells, _compute_bit_logits(cells, counts), np.log2(counts).astype(np.int8)


def _compute_bit_logits(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute per-bit logits from the counts of sorted cells, conditioned on the preceding bits.

    One occurrence is discounted: when a training text is scored, this leaves out its own.
    """

    def count_by_prefix(n_bits: int) -> np.ndarray:
        starts = _find_run_starts(cells >> 8 - n_bits)
        return np.add.reduceat(counts, starts).repeat(
            np.diff(starts, append=len(cells))
        )

    logits, n_total = np.empty((len(cells), 8), np.int8), count_by_prefix(0)
    for bit in range(8):
        n_same = count_by_prefix(bit + 1)
        log_same, log_other = (
            np.log(np.maximum(n - 1, 0) + 0.4) for n in (n_same, n_total - n_same)
        )
        logits[:, bit] = ((log_same - log_other) / _LOGIT_UNIT).round().clip(-127, 127)
        n_total = n_same
    return logits.reshape(-1).view(np.uint64)


class _MixerLayer:
    """A linear layer with one weight vector per lane, trained with AdaGrad."""

    def __init__(self, start: list[float], n_lanes: int, learning_rate: float):
        self._weights = np.repeat(np.float32(start)[:, None], n_lanes, axis=1)
        self._squares = np.ones_like(self._weights)
        self._rate = learning_rate

    def combine(self, inputs: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        return np.einsum(
            "il,ilb->lb", self._weights[:, : inputs.shape[1]], inputs, out=out
        )

    def learn(self, inputs: np.ndarray, errors: np.ndarray) -> None:
        lanes = np.s_[:, : inputs.shape[1]]
        gradient = np.einsum("ilb,lb->il", inputs, errors)
        self._squares[lanes] += gradient**2
        self._weights[lanes] += self._rate * gradient / np.sqrt(self._squares[lanes])


def compute_part_bits(
    parts: list[bytes], frequent: Predictors, rare: Predictors | None = None
) -> np.ndarray:
    """Return the code length in bits of each byte string.

    A lane holds the bytes of one part that share a gate. Lanes are sorted longest first and run in
    lockstep, with a weight update after every step. Logits refer to the observed bit values.
    """
    buffer = _TextBuffer(parts)
    gates = _GATES.take(buffer.depth)
    by_gate = [
        np.flatnonzero((gates == gate) & buffer.is_coded) for gate in range(_N_GATES)
    ]
    logits = buffer.logits(np.concatenate(by_gate), frequent, rare)
    sizes = np.concatenate(
        [np.diff(positions.searchsorted(buffer.bounds)) for positions in by_gate]
    )
    lane_order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[lane_order]
    sizes = sizes[lane_order]

    initial_weight = _LOGIT_UNIT / len(ORDERS)
    mixer = _MixerLayer(
        [initial_weight] * len(ORDERS), len(sizes), _MIXER_RATE * _LOGIT_UNIT
    )
    refiner = _MixerLayer([1.0, 0.0], len(sizes), _MAP_RATE)
    nats, cursor = np.zeros(len(sizes)), 0
    while n_lanes := np.count_nonzero(sizes > cursor):
        offsets = np.arange(
            cursor,
            cursor + min(max(_FIRST_STEP_BYTES, cursor // 6), _LONGEST_STEP_BYTES),
        )
        is_valid = offsets < sizes[:n_lanes, None]
        packed = logits.take(starts[:n_lanes, None] + offsets, axis=1, mode="clip")
        packed *= is_valid
        inputs = (
            packed.view(np.int8).reshape(len(ORDERS), n_lanes, -1).astype(np.float32)
        )
        mixed = np.empty((2, *inputs.shape[1:]), np.float32)
        mixer.combine(inputs, out=mixed[0]).clip(
            -_CONFIDENT_LOGIT, _CONFIDENT_LOGIT, out=mixed[1]
        )
        odds_against = np.exp(-refiner.combine(mixed).clip(-30, 30))
        inverse_probs = odds_against + 1
        # Zero padding past the end of a lane costs exactly one bit per bit, so subtract it.
        nats[:n_lanes] += np.log(inverse_probs).sum(axis=1) - np.log(256) * (
            ~is_valid
        ).sum(axis=1)
        errors = np.divide(odds_against, inverse_probs, out=inverse_probs)
        mixer.learn(inputs, errors)
        refiner.learn(mixed, errors)
        cursor += len(offsets)
    return np.bincount(lane_order % len(parts), nats) / np.log(2)
