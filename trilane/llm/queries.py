"""Named queries that run the corpus operators on a data directory's full ``documents`` table.

When an operator produces texts, spans or ids, its query reports their SHA-256 digest so that two
runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from trilane.llm import bpe
from trilane.llm.decontamination import find_benchmark_overlaps
from trilane.llm.documents import fold_index, text_or_empty
from trilane.llm.exact_dedup import find_exact_duplicates
from trilane.llm.inputs import (
    read_benchmark,
    read_documents,
    read_labels,
    get_tokenizer_path,
)
from trilane.llm.lm_scoring import score_documents
from trilane.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from trilane.llm.sharding import assign_shards, rendezvous_shard
from trilane.llm.simhash import find_near_duplicates
from trilane.llm.substring_dedup import remove_repeated_passages
from trilane.llm.token_counts import count_tokens
from trilane.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity

# Vocabulary files in the TOKENIZER_DIR directory.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    return count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that overlap each document."""
    return find_benchmark_overlaps(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the labels in ``data_dir``, holding out a fifth of the ids for evaluation."""
    train_labels = read_labels(spark, data_dir).filter(~_is_toxicity_holdout())
    return fit_toxicity(read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six of the corpus's seven folds."""
    docs = read_documents(spark, data_dir)
    is_holdout = fold_index(7) == 2
    scored = score_documents(docs, ~is_holdout)
    return scored.select("doc_id", is_holdout.alias("held_out"), *scored.columns[1:])


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    components = find_near_duplicates(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of known-pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    findings = find_secrets(
        read_documents(spark, data_dir), get_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    )
    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return findings.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling to ``n_shards + 1``."""
    content = text_or_empty().cast("binary")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(
        records, "doc_id", [1] * n_shards, ties=["text_crc32", "size"]
    )
    return assigned.withColumn(
        "grown_shard", rendezvous_shard("doc_id", [1] * (n_shards + 1))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode(
        docs, get_tokenizer_path(WORD_BPE, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_toxicity_holdout() -> Column:
    return fold_index(5) == 0
