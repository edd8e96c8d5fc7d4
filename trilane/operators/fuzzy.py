"""Fuzzy dictionary matching within edit distance 2, using equi-joins with no false negatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from trilane.operators.joins import lookup_join
from trilane.operators.keyed import first_per_key
from trilane.settings import shuffle_partitions
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_EDITS = 2
# A string of length n has about n**2 / 2 deletion variants, so longer ones are blocked by thirds.
_SHORT_LENGTH = 32
# When more entries than this share a third, their bucket is subdivided on the remaining text.
_MAX_BUCKET = 32


def find_closest_matches(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the ``entry`` with the fewest ``edits`` for each ``text``, up to ``MAX_EDITS``.

    An edit inserts, deletes or substitutes one code point. Ties resolve to the smallest entry.
    Both inputs are read several times.
    """
    return (
        candidate_pairs(texts, dictionary)
        .withColumn("edits", levenshtein("text", "entry", MAX_EDITS))
        .filter(col("edits") >= 0)
        .groupBy("text")
        .agg(F.min(struct("edits", "entry")).alias("best"))
        .select("text", "best.entry", "best.edits")
    )


def candidate_pairs(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Generate a few (``text``, ``entry``) candidates per text, including its closest match.

    Two edits leave at least one third of a long entry unchanged, so thirds serve as blocking keys.
    When many entries share a third, it is removed from those entries and the matching texts, and
    the search repeats on the remainder (``rest``). ``context`` hashes the segments removed so far.
    """
    initial_context = lit(0).cast("bigint").alias("context")
    probes = texts.select("text", col("text").alias("rest"), initial_context)
    entries = dictionary.select("entry", col("entry").alias("rest"), initial_context)
    candidates = _short_text_candidates(probes, entries)
    entry_lengths = sequence(length("rest") - MAX_EDITS, length("rest") + MAX_EDITS)
    probes = probes.withColumn("size", explode(entry_lengths))
    while True:
        # If the first and last thirds both contain an edit, the middle third shifts by at most one.
        length_diff = length("rest") - col("size")
        probes = _extract_thirds(
            probes, "text", [(0, 0), (1, -1), (1, 0), (1, 1), (2, length_diff)]
        )
        entries = entries.withColumn("size", length("rest"))
        entries = _extract_thirds(entries, "entry", [(0, 0), (1, 0), (2, 0)])
        large_buckets, metrics = checkpoint_with_metrics(
            entries.groupBy("context").count().filter(col("count") > _MAX_BUCKET),
            n=count("*"),
        )
        if not metrics["n"]:
            return candidates.union(_join_candidates(probes, entries, "context"))
        small_bucket_entries = lookup_join(
            entries, large_buckets, ["context"], "left_anti", spread_by="entry"
        )
        candidates = candidates.union(
            _join_candidates(probes, small_bucket_entries, "context")
        )
        probes = _filter_by_context(probes, large_buckets)
        entries = _filter_by_context(entries, large_buckets)
        candidates = candidates.union(_short_text_candidates(probes, entries))


def _filter_by_context(df: DataFrame, contexts: DataFrame) -> DataFrame:
    filtered = lookup_join(df, contexts, ["context"], "left_semi", spread_by="rest")
    return checkpoint(filtered.distinct())


def _extract_thirds(
    df: DataFrame, text_col: str, placements: list[tuple[int, Column | int]]
) -> DataFrame:
    """Remove a third of ``size`` characters from ``rest``, once per (index, offset) placement."""
    size = col("size")

    def extract_segment(index: int, offset: Column | int) -> Column:
        start, stop = (
            floor(size * bound / 3).cast("int") + offset for bound in (index, index + 1)
        )
        segment = substr("rest", start + 1, stop - start)
        return struct(
            concat(left("rest", start), substr("rest", stop + 1)).alias("rest"),
            xxhash64("context", size, lit(index), segment).alias("context"),
            (size - (stop - start)).alias("size"),
        )

    splits = array(*(extract_segment(*placement) for placement in placements))
    return df.filter(size > _SHORT_LENGTH).select(text_col, inline(splits))


def _short_text_candidates(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Generate candidate pairs for short strings using symmetric deletion.

    Two strings within two edits become equal after deleting up to two characters from each.
    Entries that produce the same variant by deleting the same positions are equidistant from any
    text via that variant, so only the smallest is kept. The number of matches per variant is
    therefore bounded by its length, regardless of how many similar entries exist.
    """
    variants = _deletion_variants(entries, "entry", _SHORT_LENGTH)
    index = first_per_key(variants, ["variant", "first_gap", "second_gap"], "entry")
    return _join_candidates(
        _deletion_variants(probes, "text", _SHORT_LENGTH + MAX_EDITS), index, "variant"
    )


def _deletion_variants(df: DataFrame, text_col: str, max_length: int) -> DataFrame:
    """Return one row per way of deleting up to two characters; position 0 means no deletion.

    The explode multiplies the row count by about 100, so the input is repartitioned first.
    """
    rest = col("rest")
    first_pos = col("first_gap")
    second_pos = col("second_gap")
    remaining_parts = (
        substr(rest, lit(1), first_pos - 1),
        substr(rest, first_pos + 1, second_pos - first_pos - 1),
        substr(rest, second_pos + 1),
    )
    return (
        df.filter(length(rest) <= max_length)
        .repartition(shuffle_partitions(df.sparkSession), text_col)
        .withColumn("second_gap", explode(sequence(lit(0), length(rest))))
        .withColumn(
            "first_gap", explode(sequence(lit(0), greatest(second_pos - 1, lit(0))))
        )
        .withColumn("variant", xxhash64("context", concat(*remaining_parts)))
    )


def _join_candidates(probes: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so broadcast is unsafe.
    return probes.join(entries.hint("merge"), key).select("text", "entry")
