"""Score documents by their likelihood under language models trained on a corpus.

The main score comes from ``context_mixing``. An exact word unigram model with add-one smoothing
provides an interpretable baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    pmod,
    split,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trilane.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    broadcast_worker_resource,
    sanitized_text,
    slice_batches,
)
from trilane.llm.context_mixing import (
    TABLE_BITS,
    Predictors,
    fit_block_predictors,
    compute_code_lengths,
)
from trilane.llm.documents import with_row_id
from trilane.sources.scratch import checkpoint_with_metrics

MAX_FREQUENT_WORDS = 2**18

# End-of-text token. It is whitespace, so it cannot collide with a word.
_END_TOKEN = " "
_MAX_FREQUENT_WORD_LENGTH = 32
_COUNT_BATCH_BYTES = 8 * 2**20
_SCORE_BATCH_BYTES = 4 * 2**20
_BLOCK_BYTES_PER_TABLE_ROW = 32
# Blocks are hash-partitioned; extra partitions make it unlikely that a task gets several blocks.
_TASKS_PER_BLOCK = 4
_BUCKETS_PER_BLOCK = 2


def score_documents(
    docs: DataFrame,
    training: DataFrame | Column,
    table_bits: int = TABLE_BITS,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score every row of ``docs`` with models trained on all texts in ``training``.

    ``training`` is a DataFrame or a filter condition on ``docs``. A condition is cheaper, because
    a text used for both training and scoring is then shuffled and counted only once.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Null and
    empty texts contain only the end token. The result has ``doc_id`` and:

    - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` training tokens;
    - ``base_score``, the log10 probability under the unigram model;
    - ``score``, the log10 probability under the context-mixing model, and its ``bits_per_byte``.

    With an empty training set, the base score is 0 and every byte costs 8 bits. Counts for up to
    ``max_frequent_words`` words are broadcast; the rest are looked up with a join. Texts are
    shuffled once, into blocks of about ``2 ** table_bits * 32`` bytes, and a task holds one block
    and its context logits in memory. These tuning parameters do not affect the result.
    """
    if isinstance(training, Column):
        texts = _select_flagged_texts(docs, training, scored=True)
        training = docs.where(training)
    else:
        training_texts = training.select(lit(None).alias("doc_id"), "text")
        texts = _select_flagged_texts(docs, lit(False), scored=True)
        texts = texts.union(
            _select_flagged_texts(training_texts, lit(True), scored=False)
        )
    token_counts, corpus_stats = checkpoint_with_metrics(
        _count_token_frequencies(limit_arrow_batch_size(training)),
        tokens=zeroifnull(F.sum("count")),
        distinct=count("*"),
    )
    frequent_tokens = _select_frequent_tokens(
        token_counts, max_frequent_words
    ).toArrow()
    partial_scores = with_row_id(_score_in_blocks(texts, frequent_tokens, table_bits))

    rare_token_stats = (
        partial_scores.select("row", explode(split("rare_tokens", "\n")).alias("token"))
        .where(col("token") != "")
        .join(token_counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    log_total = math.log10(corpus_stats["tokens"] + corpus_stats["distinct"] + 1)
    log_counts = col("frequent_logs") + zeroifnull("rare_logs")
    return partial_scores.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
        lit(corpus_stats["tokens"]).cast("bigint").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _select_flagged_texts(
    docs: DataFrame, is_training: Column, scored: bool
) -> DataFrame:
    flags = coalesce(is_training, lit(False)).alias("learnt"), lit(scored).alias(
        "scored"
    )
    return docs.select("doc_id", sanitized_text(), *flags)


def _score_in_blocks(
    texts: DataFrame, frequent_tokens: pa.Table, table_bits: int
) -> DataFrame:
    """Return ``doc_id`` and the ``_Scorer`` columns for each text flagged as ``scored``."""
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    parallelism = spark.sparkContext.defaultParallelism
    n_blocks = max(
        parallelism, math.ceil(n_bytes / (2**table_bits * _BLOCK_BYTES_PER_TABLE_ROW))
    )
    n_partitions = n_blocks * _TASKS_PER_BLOCK
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    blocks = texts.withColumn("block", block_id).repartition(n_partitions, "block")
    block_logits = fit_block_predictors(
        blocks, n_blocks * _BUCKETS_PER_BLOCK
    ).repartition(n_partitions, "block")

    get_scorer = broadcast_worker_resource(spark, _Scorer, frequent_tokens)
    score_schema = StructType.fromDDL(_Scorer.SCHEMA)
    arrow_score_schema = to_arrow_schema(score_schema)

    def score_block(rows: pa.Table, logits: pa.Table) -> pa.Table:
        predictors = Predictors.of_block(logits)
        schema = arrow_score_schema.insert(0, rows.field("doc_id"))
        results = []
        for batch in slice_batches(rows.to_batches(), _SCORE_BATCH_BYTES):
            if len(batch := batch.filter(batch["scored"])):
                arrays = map(
                    pa.array,
                    get_scorer().columns(batch["text"], predictors),
                    schema.types[1:],
                )
                results.append(
                    pa.record_batch([batch["doc_id"], *arrays], schema=schema)
                )
        return pa.Table.from_batches(results, schema)

    cogrouped = blocks.groupBy("block").cogroup(block_logits.groupBy("block"))
    return cogrouped.applyInArrow(
        score_block, StructType([texts.schema["doc_id"], *score_schema])
    )


def _count_token_frequencies(docs: DataFrame) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _COUNT_BATCH_BYTES):
            words = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).flatten()
            word_counts = pa.record_batch(
                pc.value_counts(words).flatten(), ["token", "count"]
            )
            yield word_counts.filter(pc.not_equal(word_counts["token"], ""))
            yield pa.record_batch(
                [[_END_TOKEN], [len(batch)]], schema=word_counts.schema
            )

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_batch_tokens, "token STRING, count BIGINT"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _select_frequent_tokens(token_counts: DataFrame, max_tokens: int) -> DataFrame:
    """Select short tokens from as many top frequency buckets as fit in ``max_tokens`` rows.

    This avoids a sort and limit, which would send that many rows from every task to a single task.
    """
    bucket = floor(4 * log2("count"))
    short_tokens = token_counts.where(
        octet_length("token") <= _MAX_FREQUENT_WORD_LENGTH
    )
    histogram = sorted(short_tokens.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    return short_tokens.where(
        bucket.isin(
            [row[0] for row, n in zip(histogram, running_totals) if n <= max_tokens]
        )
    )


class _Scorer:
    """Compute the per-text scores and statistics that do not require rare-word counts."""

    SCHEMA = """
        n_tokens BIGINT, n_frequent BIGINT, frequent_logs DOUBLE, rare_tokens STRING, bits DOUBLE,
        n_bytes BIGINT"""

    def __init__(self, frequent_tokens: pa.Table):
        self._tokens = frequent_tokens["token"].combine_chunks()
        self._log_counts = pa.array(np.log10(frequent_tokens["count"].to_numpy() + 1))

    def columns(self, texts: pa.Array, predictors: Predictors) -> Iterator:
        return chain(self._unigrams(texts), compute_code_lengths(texts, predictors))

    def _unigrams(self, texts: pa.Array) -> Iterator:
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        tokens = pa.concat_arrays(
            [word_lists.flatten(), pa.repeat(_END_TOKEN, len(texts))]
        )
        doc_indices = np.r_[pc.list_parent_indices(word_lists).to_numpy(), : len(texts)]
        log_counts = (
            self._log_counts.take(pc.index_in(tokens, self._tokens))
            .fill_null(0)
            .to_numpy()
        )
        rare_indices = np.flatnonzero(
            (log_counts == 0) & (pc.binary_length(tokens).to_numpy() > 0)
        )
        rare_indices = rare_indices[
            np.argsort(doc_indices[rare_indices], kind="stable")
        ]
        n_frequent = np.bincount(doc_indices[log_counts > 0], minlength=len(texts))
        n_rare = np.bincount(doc_indices[rare_indices], minlength=len(texts))
        yield from (
            n_frequent + n_rare,
            n_frequent,
            np.bincount(doc_indices, log_counts),
        )
        yield pc.binary_join(to_list_array(tokens.take(rare_indices), n_rare), "\n")
