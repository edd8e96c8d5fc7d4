"""Byte-pair encoding (BPE) and decoding with the vocabulary of a ``tokenizer.json`` file.

Each word is stored as two contiguous arrays: its tokens and the merge rank of each adjacent pair.
A merge step scans for the lowest rank, merges that pair and updates the two neighbouring ranks.
The step is vectorized across all words with the same token count, as rows of a matrix.

Only Unicode normalization and pre-tokenization are delegated to the ``tokenizers`` package, since
they must match its Unicode tables. Each worker caches the token ids of the words it has seen.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from itertools import chain, pairwise, product, repeat
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from trilane.llm.batches import (
    BatchWordCache,
    to_list_array,
    map_texts,
    broadcast_worker_resource,
    utf8_bytes,
)

_NO_MERGE = sys.maxsize
_MAX_SHORT_WORD_LENGTH = 256
_DECODE_BATCH_ROWS = 256
_WORD_CACHE_SIZE = 2**18

# Model options that change how words are merged and that byte-level vocabularies do not use.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_ASCII_WHITE_SPACE = " \t\n\v\f\r"
_WHITE_SPACE_LAST_BYTES = [
    c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()
]
_PUNCTUATION = ".,;:!?"


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per text, plus the ``decoded`` text if ``with_decoded``.

    No special tokens are added, and nothing is truncated or padded; a literal special token in the
    text maps to its id. Null and empty texts have no ids. Each input row produces one output row.
    """
    get_codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)] if with_decoded else [ids]

    return map_texts(
        docs,
        encode_batch,
        "ids ARRAY<INT>" + (", decoded STRING" if with_decoded else ""),
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from ``ids``, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and out-of-vocabulary ids
    are skipped, and a null array decodes to null.
    """
    get_codec = _broadcast_codec(encoded_df, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(_DECODE_BATCH_ROWS):
                decoded = get_codec().decode(sub_batch["ids"])
                yield pa.record_batch(
                    {"doc_id": sub_batch["doc_id"], "decoded": decoded}
                )

    schema = encoded_df.select(
        "doc_id", lit(None).cast("string").alias("decoded")
    ).schema
    return encoded_df.select("doc_id", "ids").mapInArrow(decode_batches, schema)


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Callable[[], _Codec]:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or any(
            any(map(t.get, _UNSUPPORTED_TOKEN_OPTIONS)) for t in config["added_tokens"]
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return broadcast_worker_resource(df.sparkSession, _Codec, tokenizer_json)


class MergeTable:
    """BPE merge rules in rank order, each given as (left, right, merged) token ids."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        self._rank = ranks.get
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        pairs = sorted(ranks)
        # A trailing sentinel that never merges keeps binary search results in bounds.
        self._pairs = np.array(
            [*(left << 32 | right for left, right in pairs), sys.maxsize]
        )
        self._pair_ranks = np.array([*map(ranks.get, pairs), _NO_MERGE])

    def apply(
        self, char_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to each word, lowest rank first and leftmost first on ties.

        Word ``i`` is ``char_ids[offsets[i] : offsets[i + 1]]``; the result uses the same layout.
        """
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(char_ids), -1, np.int32)
        is_long = lengths > _MAX_SHORT_WORD_LENGTH
        for start, length in zip(starts[is_long], lengths[is_long]):
            merged = self._apply_in_blocks(char_ids[start : start + length].tolist())
            ids[start : start + len(merged)] = merged

        # Words still being merged, keyed by token count, as groups of (starts, tokens, ranks).
        pending = {}
        for width in np.unique(lengths[~is_long & (lengths > 0)]).tolist():
            group_starts = starts[lengths == width]
            tokens = char_ids[group_starts[:, None] + np.arange(width)]
            ranks = np.full(tokens.shape, _NO_MERGE)
            ranks[:, :-1] = self._ranks(tokens[:, :-1], tokens[:, 1:])
            pending[width] = [(group_starts, tokens, ranks)]
        while pending:
            group_starts, tokens, ranks = map(
                np.concatenate, zip(*pending.pop(width := max(pending)))
            )
            positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(positions)), positions] == _NO_MERGE
            ids[group_starts[done, None] + np.arange(width)] = tokens[done]
            if not done.all():
                merged_group = self._merge_at(
                    tokens[~done], ranks[~done], positions[~done]
                )
                pending.setdefault(width - 1, []).append(
                    (group_starts[~done], *merged_group)
                )
        return _compact_token_ids(ids, offsets)

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one token pair in each row and update the ranks on both sides of it."""
        rows = np.arange(len(positions))
        width = tokens.shape[1] - 1
        tokens[rows, positions] = self._merged[ranks[rows, positions]]
        ranks[rows, positions] = _NO_MERGE
        keep_mask = np.arange(width + 1) != positions[:, None] + 1
        tokens = tokens[keep_mask].reshape(-1, width)
        ranks = ranks[keep_mask].reshape(-1, width)
        for boundary in (positions - 1, positions):
            valid_rows = np.flatnonzero((boundary >= 0) & (boundary < width - 1))
            left = boundary[valid_rows]
            ranks[valid_rows, left] = self._ranks(
                tokens[valid_rows, left], tokens[valid_rows, left + 1]
            )
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )

    def _apply_in_blocks(self, tokens: list[int | None]) -> list[int]:
        """Apply BPE merges to a long word, where full scans and shifts would be quadratic.

        Each merge leaves a ``None`` tombstone, and each scan reads the block minima and one block.
        """
        block_size = int(len(tokens) ** 0.5) + 1
        ranks = np.full(block_size * block_size, _NO_MERGE)
        ranks[: len(tokens) - 1] = list(
            map(self._rank, pairwise(tokens), repeat(_NO_MERGE))
        )
        blocks = ranks.reshape(block_size, block_size)
        minima = blocks.min(axis=1)
        tokens = [*tokens, -1]

        def find_neighbour(pos: int, step: int) -> int:
            while tokens[pos + step] is None:
                pos += step
            return pos + step

        while minima[block := int(minima.argmin())] != _NO_MERGE:
            pos = block * block_size + int(blocks[block].argmin())
            removed_pos = find_neighbour(pos, 1)
            tokens[pos], tokens[removed_pos], ranks[removed_pos] = (
                self._merged.item(ranks[pos]),
                None,
                _NO_MERGE,
            )
            prev_pos = find_neighbour(pos, -1)
            next_pos = find_neighbour(removed_pos, 1)
            ranks[prev_pos] = self._rank((tokens[prev_pos], tokens[pos]), _NO_MERGE)
            ranks[pos] = self._rank((tokens[pos], tokens[next_pos]), _NO_MERGE)
            for dirty_block in {
                prev_pos // block_size,
                block,
                removed_pos // block_size,
            }:
                minima[dirty_block] = blocks[dirty_block].min()
        return [token for token in tokens[:-1] if token is not None]


def _compact_token_ids(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop negative ids and return the remaining ids with updated word offsets."""
    valid_indices = np.flatnonzero(ids >= 0)
    return ids[valid_indices], valid_indices.searchsorted(offsets)


class _Codec:
    """Encode Arrow text columns to token ids and decode them back."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._decoder = tokenizer.decoder

        self._ids = vocab = model["vocab"]
        self._suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_ids = {
            t.encode(): np.int32(i).tobytes() for t, i in special_ids.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        id_to_token = {i: token for token, i in (vocab | special_ids).items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

        self._word_ends = self._sure_word_ends().ravel()
        self._chunk_ids = BatchWordCache(self._encode_chunks, _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, text_offsets = self._chunks(utf8_bytes(texts))
        dict_encoded = chunks.dictionary_encode()
        packed_ids = list(
            self._chunk_ids.of(dict_encoded.dictionary.to_numpy(False).tolist())
        )
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        chunk_offsets = np.cumsum([0, *map(len, packed_ids)]) // ids.itemsize
        ids_by_chunk = pa.ListArray.from_arrays(chunk_offsets, ids).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_chunk.offsets.take(text_offsets), ids_by_chunk.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        row_indices = pc.list_parent_indices(ids).filter(tokens.is_valid())
        token_lists = to_list_array(
            tokens.drop_null(), np.bincount(row_indices, minlength=len(ids))
        )
        if self._decoder is None:
            texts = pc.binary_join(token_lists, " ")
        else:
            texts = pa.array(
                map(self._decoder.decode, token_lists.to_pylist()), pa.string()
            )
        return pc.if_else(ids.is_valid(), texts, None)

    def _sure_word_ends(self) -> np.ndarray:
        """Build a lookup table of byte pairs that always have a word boundary between them."""
        is_boundary = np.zeros((256, 256), bool)
        # Byte-level tokenizers always split between a non-whitespace character and a space.
        is_boundary[:, ord(" ")] = True
        is_boundary[_WHITE_SPACE_LAST_BYTES] = False
        if not self._words(_ASCII_WHITE_SPACE):
            is_boundary[:, list(_ASCII_WHITE_SPACE.encode())] = True
        for letter, punct in product(ascii_letters, _PUNCTUATION):
            is_boundary[ord(letter), ord(punct)] = all(
                self._words(letter + suffix)
                == self._words(letter) + self._words(suffix)
                for suffix in (punct, punct + punct, punct + letter, punct + "0")
            )
        return is_boundary

    def _chunks(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split at known word boundaries and special tokens; return chunks and per-text offsets."""
        text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.empty(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = self._word_ends[
            text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
        ]
        is_boundary[text_offsets] = True
        for offset, text in zip(text_offsets, texts):
            for match in self._special.finditer(text):
                start = offset + match.start()
                end = offset + match.end()
                is_boundary[start:end] = False
                is_boundary[start] = is_boundary[end] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(text_bytes)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        )
        return chunks, chunk_offsets.searchsorted(text_offsets)

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split_words(self._normalise(text))]

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        words = [self._words(chunk.decode()) for chunk in chunks]
        ids, word_offsets = self._merges.apply(
            *self._letters(list(chain.from_iterable(words)))
        )
        byte_offsets = word_offsets[np.cumsum([0, *map(len, words)])] * ids.itemsize
        packed_ids = ids.tobytes()
        encoded_chunks = (
            packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())
        )
        return list(map(self._special_ids.get, chunks, encoded_chunks))

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return character ids and word offsets, skipping out-of-vocabulary characters."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = np.cumsum([0, *map(len, words)])
        alphabet = list(map(chr, range(code_points.max(initial=0) + 1)))
        char_ids, end_of_word_ids = (
            np.int32([self._ids.get(char + suffix, -1) for char in alphabet])
            for suffix in ("", self._suffix)
        )
        ids = char_ids[code_points]
        last_indices = offsets[1:] - 1
        ids[last_indices] = end_of_word_ids[code_points[last_indices]]
        return _compact_token_ids(ids, offsets)
