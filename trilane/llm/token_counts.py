"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word, and a Viterbi pass tracks only
the best score and its piece count at each position. This avoids building a lattice, backtracking
and allocating a list of token ids.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from trilane.llm.batches import WordCache, map_texts, broadcast_worker_resource

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` using the pieces and scores in a SentencePiece model file.

    The count is for the highest-scoring segmentation. Ties at each position are broken by the
    longest final piece, as in unigram tokenizers. An out-of-vocabulary character counts as one
    token per UTF-8 byte if the model has byte fallback; otherwise consecutive unknown characters
    count as one token. Null and empty texts have 0 tokens. Each input row produces one output row.
    """
    get_counter = broadcast_worker_resource(
        docs.sparkSession, _TextTokenCounter, Path(model_file).read_bytes()
    )
    return map_texts(
        docs,
        lambda texts: [list(map(get_counter().count, texts.to_pylist()))],
        "n_tokens BIGINT",
    )


class PieceCounter:
    """Count the pieces in a string's highest-scoring segmentation."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def count(self, word: str) -> int:
        """Return the number of tokens in ``word``."""
        # Matches are ordered by end position, longest first, so a strict > keeps the longer on ties.
        matches = self._automaton.iter(word)
        unknown_piece = (1, self._unknown_score)
        if not self._characters.issuperset(word):
            unknown_matches = [
                (i, unknown_piece)
                for i, char in enumerate(word)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Entry i describes word[: i + 1]; the sentinel at index -1 represents the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        n_pieces = [0] * len(best_scores)
        last_unknown_end = None
        for end, piece in matches:
            length, score = piece
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if piece is not unknown_piece:
                    n_pieces[end] = n_pieces[end - length] + 1
                elif self._byte_fallback:
                    n_pieces[end] = n_pieces[end - 1] + len(word[end].encode())
                else:
                    n_pieces[end] = n_pieces[end - 1] + (last_unknown_end != end - 1)
                    last_unknown_end = end
        return n_pieces[len(word) - 1]


class _TextTokenCounter:
    """Normalize texts using the model's rules and count their tokens, caching counts per word."""

    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        piece_ids = range(model.get_piece_size())
        special_piece_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_piece_checks)
        }
        self._counts = WordCache(
            PieceCounter(scores, any(map(model.is_byte, piece_ids))).count
        )
        self._words_are_independent = SPACE_MARKER in scores and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )

    def count(self, text: str) -> int:
        normalized = self._model.normalize(text)
        words = (
            _WORD_PATTERN.findall(normalized)
            if self._words_are_independent
            else [normalized]
        )
        return sum(self._counts.of(words))
