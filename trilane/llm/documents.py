"""Document keys and helpers for applying keep/drop decisions to full rows.

Decisions are made on narrow rows keyed by the document's id *and* a hash of its text, so a null or
reused id never causes a decision to be applied to a different text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from trilane.operators.joins import lookup_join
from trilane.operators.keyed import first_per_key
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a document's identifying ``key`` struct. Unlike ``doc_id``, it is null-safe in joins."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("version")).alias("key")


def fold_index(n_folds: int) -> Column:
    """Return the train/test fold for ``doc_id``; null ids are assigned to fold 0."""
    return zeroifnull(crc32(col("doc_id").cast("string").cast("binary"))) % n_folds


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row`` id that is unique even for duplicate rows, and checkpoint to keep it stable."""
    return checkpoint(df.withColumn("row", monotonically_increasing_id()))


def with_duplicate_groups(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to ``with_row_id`` output that has a ``key``.

    Exactly one row per group is kept: the one with the smallest id, nulls last. Only groups with
    multiple rows are joined back, and skewed groups are salted.
    """
    doc_id = col("key.doc_id")
    sort_key = struct(doc_id.isNull().alias("last"), doc_id.alias("doc_id"), "row")
    groups = (
        df.groupBy(*group_cols)
        .agg(F.min(sort_key).alias("first"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    canonical = coalesce("first", sort_key)
    return lookup_join(df, groups, group_cols, "left", spread_by="row").withColumns(
        {
            "keep_id": canonical["doc_id"],
            "group_size": coalesce("group_size", lit(1)),
            "kept": canonical["row"] == col("row"),
        }
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the rows whose ``document_key`` appears in the ``key`` column of ``excluded_keys``."""
    return _join_on_document_key(docs, excluded_keys, "left_anti").select("row.*")


def filter_retained_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which holds ``key`` and ``kept`` for each input row.

    If only one of several rows with the same key is kept, the other columns break the tie.
    """
    dropped_keys, metrics = checkpoint_with_metrics(
        keep_flags.groupBy("key")
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay")),
        ties=count_if("one_stays"),
    )
    retained_docs = exclude_documents(docs, dropped_keys)
    if not metrics["ties"]:
        return retained_docs
    tied_docs = _join_on_document_key(
        docs, dropped_keys.filter("one_stays"), "left_semi"
    )
    return retained_docs.union(
        first_per_key(tied_docs, ["key"], to_json("row")).select("row.*")
    )


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(struct("*").alias("row"), document_key())
    return lookup_join(keyed_docs, keys.select("key"), ["key"], how, spread_by="key")
