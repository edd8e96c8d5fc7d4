"""From raw documents to the token ids of a clean training corpus.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. The four filter stages return a subset of
``docs`` with all columns preserved. Null text is treated as empty, null ids sort last, and
duplicate rows are reduced to one. Empty input produces empty output.

To run it as a job: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from trilane import build_session
from trilane.llm import bpe
from trilane.llm.decontamination import drop_contaminated
from trilane.llm.exact_dedup import drop_exact_duplicates
from trilane.llm.inputs import (
    read_benchmark,
    read_corpus,
    read_documents,
    get_tokenizer_path,
)
from trilane.llm.queries import WORD_BPE, train_toxicity_model
from trilane.llm.simhash import drop_near_duplicates
from trilane.llm.toxicity import drop_toxic
from trilane.sources.scratch import new_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id per SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents into ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens``."""
    encoded = bpe.encode(docs, get_tokenizer_path(WORD_BPE), with_decoded=True)
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = read_corpus(spark, stage_dir)
    return docs


def main() -> None:
    """Run the pipeline on the input directory and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the encoded documents as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
