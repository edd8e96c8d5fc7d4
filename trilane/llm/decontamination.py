"""Find benchmark items in training documents using spaced seeds and built-in functions only.

A seed is a hash of the words at fixed offsets given by a mask; words in the mask's gaps are ignored.
The masks guarantee that two windows with few substitutions always share a seed, so an equi-join on
seeds finds every overlap and only the resulting candidates need a word-by-word comparison.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from trilane.llm.bloom import apply_bloom_filter
from trilane.llm.documents import (
    document_key,
    with_row_id,
    text_or_empty,
    exclude_documents,
)
from trilane.operators.joins import lookup_join
from trilane.sources.scratch import checkpoint

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as a ``window`` of an item's words with at most ``substitutions`` changed.

    A shorter item forms a single window. It needs as many matching words as a full window, but one
    word may always differ; ``short_masks`` cover this case. Items under ``min_words`` words must
    match exactly. They can occur by chance, so they are reported separately and do not count as
    contamination if ``short_items_contaminate`` is false. In a mask, ``#`` marks a hashed word and
    ``-`` an ignored one. Masks that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("##-####", "##--#-###")
    short_masks: tuple[str, ...] = ("###-##",)
    short_items_contaminate: bool = True

    def __post_init__(self) -> None:
        for length in self.lengths:
            placements = self.placements(length)
            for changed in combinations(
                range(length), length - self.min_matches(length)
            ):
                if not any(
                    set(changed).isdisjoint(offsets) for _, offsets in placements
                ):
                    raise ValueError(
                        f"the masks miss {length} words changed at {changed}"
                    )

    @property
    def lengths(self) -> range:
        """The possible window lengths, in words."""
        return range(1, self.window + 1)

    def min_matches(self, length: int) -> int:
        """Return the number of words that must match in a window of this length."""
        if length < self.min_words or not self.substitutions:
            return length
        return min(self.window - self.substitutions, length - 1)

    def placements(self, length: int) -> list[tuple[str, tuple[int, ...]]]:
        """Return ``(mask, hashed offsets)`` for each mask placement in a window of this length."""
        masks = self.masks
        if length < self.min_words:
            masks = ("#" * length,)
        elif self.substitutions and length <= self.window - self.substitutions:
            masks += self.short_masks
        return [
            (mask, tuple(offset + i for i, char in enumerate(mask) if char == "#"))
            for mask in (mask.strip("-") for mask in masks)
            for offset in range(length - len(mask) + 1)
        ]


DEFAULT_RULE = OverlapRule()


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids``, ``n_overlap_words`` and
    ``short_item_ids`` (exactly matched items under the rule's ``min_words``) for each row.

    ``benchmark`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits, so
    matching ignores case, punctuation and line breaks. ``n_overlap_words`` counts the document's
    words covered by overlaps. A window shared by several items is attributed to all of them. An
    item with a null id counts as contamination but is not listed. Null and empty texts are clean.
    """
    word_position = explode(sequence("start", col("end") - 1))
    is_short = col("length") < rule.min_words
    windows = _build_benchmark_windows(benchmark, rule)
    window_items = windows.select("row", "owners", size("window").alias("length"))
    summary = (
        _find_overlaps(docs, windows, rule)
        .select("key", "row", word_position.alias("word"))
        .groupBy("key")
        .agg(
            collect_set("row").alias("rows"),
            size(collect_set("word")).cast("bigint").alias("n_overlap_words"),
        )
        .select("key", "n_overlap_words", explode("rows").alias("row"))
        .join(window_items, "row")
        .withColumn("item_id", explode_outer("owners"))
        .groupBy("key", "n_overlap_words")
        .agg(
            bool_or(_is_contaminating(rule)).alias("contaminated"),
            sort_array(collect_set(when(~is_short, col("item_id")))).alias("item_ids"),
            sort_array(collect_set(when(is_short, col("item_id")))).alias(
                "short_item_ids"
            ),
        )
    )
    return lookup_join(
        docs.select(document_key()), summary, ["key"], "left", spread_by="key"
    ).select(
        "key.doc_id",
        coalesce("contaminated", lit(False)).alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("n_overlap_words").alias("n_overlap_words"),
        coalesce("short_item_ids", array()).alias("short_item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that ``find_benchmark_overlaps`` flags as contaminated, keeping all columns."""
    overlaps = _find_overlaps(docs, _build_benchmark_windows(benchmark, rule), rule)
    return exclude_documents(
        docs, overlaps.filter(_is_contaminating(rule)).select("key").distinct()
    )


def _is_contaminating(rule: OverlapRule) -> Column:
    return (col("length") >= rule.min_words) | lit(rule.short_items_contaminate)


def _find_overlaps(docs: DataFrame, windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of each overlap, once per matching seed.

    ``row`` and ``length`` refer to the benchmark window.
    """
    item_seeds = checkpoint(_build_item_seeds(windows.drop("owners"), rule))
    lengths = [n for (n,) in item_seeds.select(size("window")).distinct().collect()]
    doc_seeds = _build_document_seeds(
        docs, item_seeds.select("seed"), lengths or [rule.window], rule
    )
    candidates = doc_seeds.join(item_seeds, "seed")
    length = size("window")
    start = col("position") - col("offset")
    context_offset = start - col("context_start")
    matches = F.filter(
        "window", lambda word, i: word == get("context", context_offset + i)
    )
    clamped_start = greatest(start, lit(0))
    end = least(start + length, col("context_start") + size("context"))
    min_matches = element_at(lit([rule.min_matches(n) for n in rule.lengths]), length)
    return candidates.filter(size(matches) >= min_matches).select(
        "key",
        "row",
        length.alias("length"),
        clamped_start.alias("start"),
        end.alias("end"),
    )


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each distinct benchmark ``window`` with a ``row`` id and its item ids (``owners``)."""
    last_start = greatest(size("words") - rule.window + 1, lit(1))
    return with_row_id(
        benchmark.select("item_id", _words())
        .filter(size("words") > 0)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .groupBy(F.slice("words", col("start"), rule.window).alias("window"))
        .agg(collect_set("item_id").alias("owners"))
    )


def _build_item_seeds(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode each ``window`` into one row per ``seed``, with the seed's ``offset``."""
    seeds = (
        struct(
            _hash_seed(mask, "window", lit(0), offsets).alias("seed"),
            lit(offsets[0]).alias("offset"),
            size("window").isin(lengths).alias("fits"),
        )
        for (mask, offsets), lengths in _get_seed_placements(rule, rule.lengths).items()
    )
    return windows.select("*", inline(array(*seeds))).filter("fits").drop("fits")


def _get_seed_placements(
    rule: OverlapRule, lengths: Collection[int]
) -> dict[tuple, list[int]]:
    """Map each mask placement to the window lengths in ``lengths`` that require it."""
    lengths_by_placement = {}
    for length in sorted(lengths):
        for placement in rule.placements(length):
            lengths_by_placement.setdefault(placement, []).append(length)
    return lengths_by_placement


def _build_document_seeds(
    docs: DataFrame, item_seeds: DataFrame, lengths: Collection[int], rule: OverlapRule
) -> DataFrame:
    """Return the document seeds that may match ``item_seeds``, with their surrounding words.

    The Bloom filter runs in the codegen loop over a document's positions, so rejected seeds are
    neither copied nor shuffled. Only the masks for windows of the given ``lengths`` are hashed.
    """
    position = col("position")
    placements = _get_seed_placements(rule, lengths)
    seeds = [
        _hash_seed(mask, "words", position, offsets)
        for mask, offsets in placements
        if not offsets[0]
    ]
    doc_seeds = (
        docs.select(document_key(), _words())
        .withColumn("position", explode(sequence(lit(0), size("words"))))
        .withColumn("seed", explode(array(*seeds)))
    )
    max_offset = max(offsets[0] for _, offsets in placements)
    context_start = greatest(position - max_offset, lit(0))
    return apply_bloom_filter(doc_seeds, col("seed"), item_seeds).select(
        "key",
        "seed",
        "position",
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, max_offset + rule.window).alias("context"),
    )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0).alias(
        "words"
    )


def _hash_seed(mask: str, words_col: str, start: Column, offsets: list[int]) -> Column:
    return xxhash64(*(get(words_col, start + i) for i in offsets), lit(mask))
