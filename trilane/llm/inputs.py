"""Read corpus tables from a data directory and locate tokenizer vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trilane.sources.files import Folder

_SMALL_CORPUS_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text`` and any additional columns."""
    return read_corpus(spark, f"{data_dir}/documents.parquet")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from Parquet, repartitioning small inputs with few files to use all cores."""
    docs = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        2 * len(docs.inputFiles()) <= parallelism
        and Folder(spark, path).n_bytes() <= _SMALL_CORPUS_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: ``doc_id`` and ``toxic`` (0 or 1) for a subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table: ``item_id`` and ``text`` of the test items to exclude."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR, or name the folder that holds {name}")
    return os.path.join(folder, name)
