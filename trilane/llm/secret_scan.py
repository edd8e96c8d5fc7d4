"""Detect credentials in text using regex patterns and token efficiency.

A vocabulary trained on real text encodes words and identifiers in a few long tokens, but splits a
random string into roughly one token per character. A long string with few characters per token is
therefore reported even if no pattern matches it. Digests and identifiers are allowlisted, since
they are random but public.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from trilane.llm.batches import map_texts, broadcast_worker_resource

# Secret kind -> (regex, minimum length of its "secret" group). The full match is the span.
SECRET_PATTERNS = {
    "assign": (
        r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<secret>[0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"

# Strings that may have few characters per token but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:0x)?(?:[0-9a-fA-F]{8}){4,16}                          # MD5 to SHA-512 in hex
    | (?i:md5|sha\d+)-.*                                       # named digest
    | .*[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}   # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                              # ULID
    | [A-Z]{0,4}[0-9+/_TZ-]+                                   # number, date or account
    | (?!(?:[a-z]++|[A-Z]++)[0-9]*+\Z)                         # unless of a single case:
      (?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)?+      # words in camel case, snake case
        [0-9]*+(?:[+/_-]++|\Z))++                              # or a path
    """,
    re.VERBOSE,
)
# A single-case string may be a long word or a key; only tokenization can tell them apart.
_SINGLE_CASE_PATTERN = re.compile(r"(?:[a-z]++|[A-Z]++)[0-9]*+")

# Pre-tokenization regex for the byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes quadratic time, so longer strings are tokenized in chunks of this length.
_TOKENIZE_CHUNK_CHARS = 1024
_SPANS_SCHEMA = """spans ARRAY<STRUCT<
    kind: STRING, start: INT, end: INT, chars_per_token: DOUBLE, secret_start: INT>>"""

Span = tuple[str, int, int, float, int]


def find_secrets(
    docs: DataFrame,
    ranks_file: str,
    max_chars_per_token: float = 1.9,
    min_length: int = 16,
    mask: str | None = None,
    max_single_case_chars_per_token: float = 1.8,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets, using a tiktoken rank file.

    Each span has a ``kind`` (a ``SECRET_PATTERNS`` key or ``RANDOM_KIND``), a ``start`` and
    exclusive ``end`` in code points, and the secret's ``chars_per_token`` and ``secret_start``. An
    assignment span starts at the name and its secret is the value; otherwise the whole span is the
    secret. Spans are sorted by start, then kind, and different kinds may overlap. ``RANDOM_KIND``
    flags strings not fully covered by the patterns: at least ``min_length`` base64 or base64url
    characters with at most ``max_chars_per_token``. If ``mask`` is set, a ``redacted`` column holds
    the text with each secret replaced by the mask.

    An all-lowercase or all-uppercase string, with optional trailing digits, could be a word, so it
    is flagged only if it is also within ``max_single_case_chars_per_token``. That ratio is measured
    after lowercasing, because even real words tokenize poorly in uppercase.

    Null and empty texts have no spans. Each input row produces one output row.
    """
    thresholds = max_chars_per_token, max_single_case_chars_per_token, min_length
    get_scanner = broadcast_worker_resource(
        docs.sparkSession, _SecretScanner, Path(ranks_file).read_bytes(), *thresholds
    )

    def scan_batch(batch: pa.Array) -> Iterator[list]:
        texts = batch.to_pylist()
        yield (batch_spans := list(map(get_scanner().spans, texts)))
        if mask is not None:
            yield [
                _redact_spans(text, spans, mask)
                for text, spans in zip(texts, batch_spans)
            ]

    return map_texts(
        docs,
        scan_batch,
        _SPANS_SCHEMA if mask is None else f"{_SPANS_SCHEMA}, redacted STRING",
    )


class _SecretScanner:
    def __init__(
        self,
        ranks: bytes,
        max_chars_per_token: float,
        max_single_case_ratio: float,
        min_length: int,
    ):
        lines = map(bytes.split, ranks.splitlines())
        self._encoding = tiktoken.Encoding(
            "secret scan",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks={
                base64.b64decode(token): int(rank) for token, rank in lines
            },
            special_tokens={},
        )
        self._shapes = [
            (kind, re.compile(pattern), n)
            for kind, (pattern, n) in SECRET_PATTERNS.items()
        ]
        self._candidate = re.compile(f"([A-Za-z0-9+/_-]{{{min_length},}})={{0,2}}")
        self._max_chars_per_token = max_chars_per_token
        self._max_single_case = max_single_case_ratio

    def spans(self, text: str) -> list[Span]:
        findings = [
            (
                kind,
                *match.span(),
                self._chars_per_token(match["secret"]),
                match.start("secret"),
            )
            for kind, pattern, min_length in self._shapes
            for match in pattern.finditer(text)
            if len(match["secret"]) >= min_length
        ]
        covered = bytearray(len(text))
        for _, _, end, _, start in findings:
            covered[start:end] = b"\1" * (end - start)
        for match in self._candidate.finditer(text):
            if not all(
                covered[slice(*match.span(1))]
            ) and not _ALLOWLIST_PATTERN.fullmatch(match[1]):
                ratio = self._chars_per_token(match[1])
                if ratio <= self._max_chars_per_token and not self._is_word(match[1]):
                    findings.append((RANDOM_KIND, *match.span(), ratio, match.start()))
        return sorted(findings, key=lambda span: span[1])

    def _is_word(self, candidate: str) -> bool:
        if not _SINGLE_CASE_PATTERN.fullmatch(candidate):
            return False
        return self._chars_per_token(candidate.lower()) > self._max_single_case

    def _chars_per_token(self, text: str) -> float:
        starts = range(0, len(text), _TOKENIZE_CHUNK_CHARS)
        chunks = (text[start : start + _TOKENIZE_CHUNK_CHARS] for start in starts)
        return len(text) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )


def _redact_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((start, end) for _, _, end, _, start in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
