"""Exact document deduplication using built-in functions only.

Rows are grouped by a 128-bit hash of their text. Only texts whose hash occurs more than once are
re-read and compared byte by byte, so a hash collision never removes a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    md5,
    regexp_replace,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from trilane.llm.bloom import apply_bloom_filter
from trilane.llm.documents import (
    document_key,
    with_row_id,
    filter_retained_documents,
    text_or_empty,
    with_duplicate_groups,
)
from trilane.operators.joins import lookup_join
from trilane.sources.scratch import checkpoint_with_metrics

# Matches any run of ASCII whitespace other than a single space.
_NON_NORMALIZED_WHITE_SPACE_PATTERN = (
    r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
)


def md5_bytes(text: Column) -> Column:
    """Return the binary MD5 digest of ``text``, the default content hash."""
    return unhex(md5(text))


def find_exact_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column] = md5_bytes
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared and hashed after collapsing each run of ASCII whitespace to a single space.
    Null is treated as empty. Exactly one row per group is kept, even among identical rows: the one
    with the smallest id, nulls last.
    """
    return _flag_duplicates(docs, content_hash).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return filter_retained_documents(docs, _flag_duplicates(docs, md5_bytes))


def _flag_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column]
) -> DataFrame:
    def normalize_and_hash(df: DataFrame) -> DataFrame:
        content = regexp_replace(
            text_or_empty(), _NON_NORMALIZED_WHITE_SPACE_PATTERN, " "
        ).cast("binary")
        texts = df.select(document_key(), content.alias("content"))
        return texts.withColumn("hash", content_hash(col("content")))

    digest = sha2("content", 256).alias("text_sha256")
    doc_hashes = with_row_id(normalize_and_hash(docs).select("key", "hash", digest))
    grouped = with_duplicate_groups(doc_hashes, ["hash"])
    candidate_ids = grouped.filter(col("group_size") > 1).select(
        xxhash64("key.doc_id").alias("id")
    )
    texts = normalize_and_hash(
        apply_bloom_filter(
            docs.select("doc_id", "text"), xxhash64("doc_id"), candidate_ids
        )
    )

    collisions, metrics = checkpoint_with_metrics(
        _find_hash_collisions(texts), texts=count("*")
    )
    if not metrics["texts"]:
        return grouped
    colliding_docs = lookup_join(
        texts, collisions, ["hash", "content"], spread_by="key"
    )
    variants = colliding_docs.select("key", "variant").distinct()
    return with_duplicate_groups(
        lookup_join(doc_hashes, variants, ["key"], "left", spread_by="row").fillna(
            {"variant": 0}
        ),
        ["hash", "variant"],
    )


def _find_hash_collisions(texts: DataFrame) -> DataFrame:
    """Number each hash's distinct texts in sort order as ``variant`` and return all but the first.

    Rows are deduplicated map-side, so even a very large group shuffles only a few rows.
    """
    variant = row_number().over(Window.partitionBy("hash").orderBy("content")) - 1
    distinct_texts = texts.select("hash", "content").distinct()
    return distinct_texts.withColumn("variant", variant).filter(col("variant") > 0)
