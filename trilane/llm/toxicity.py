"""Toxicity scoring with a factorization machine over hashed terms.

The terms of a text are its words and their prefixes, which act as language-agnostic stems. Each
term has a linear weight and a latent vector, and every pair of terms in a text contributes the dot
product of their vectors (Rendle, 2010). This captures interactions that a linear model cannot, such
as an insult and a group name that are harmless separately but toxic together.

Term counts are computed in Spark. Training is data-parallel: each task trains on its own shard of
the examples, and the parameters are averaged after every pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

from trilane.llm.batches import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    map_texts,
    sanitized_text,
    slice_batches,
)
from trilane.llm.hashing import RollingHashes
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics

THRESHOLD = 0.5
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# salience = _MIN_SALIENCE + max(log odds ratio - _UNCERTAINTY_PENALTY * standard error, 0) ** 2
_MIN_SALIENCE = 0.1
_UNCERTAINTY_PENALTY = 1.0
_BATCH_EXAMPLES = 32
_TERM_BITS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    ``max_examples`` caps the number of labelled rows, which are sampled by a hash of their id.
    Up to ``max_terms`` terms get dedicated parameters: 90% are selected by their association with
    toxicity and 10% by frequency. All other terms are hashed into ``shared_buckets``, so a term
    that matters only in an interaction is still represented regardless of its rank.
    """

    max_examples: int = 40_000
    max_terms: int = 10_000
    factors: int = 4
    shard_examples: int = 4_000
    passes: int = 2
    steps_per_pass: int = 250
    learning_rate: float = 1.0
    l1: float = 1e-5
    factor_l2: float = 1e-3
    seed: int = 0
    shared_buckets: int = 2**14


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed ``terms`` with their ``salience`` (feature scale) and ``parameters``.

    Each parameter row holds a linear weight followed by a latent vector. Row 0 is a constant term
    present in every text. The rows after ``terms`` are hash buckets for out-of-vocabulary terms.
    """

    terms: np.ndarray
    salience: np.ndarray
    parameters: np.ndarray
    bias: float

    def slots(self, terms: np.ndarray) -> np.ndarray:
        """Return the parameter row index of each term, falling back to its hash bucket."""
        vocab_indices = (
            pc.index_in(pa.array(terms), pa.array(self.terms)).fill_null(0).to_numpy()
        )
        n_buckets = len(self.salience) - len(self.terms)
        return np.where(
            vocab_indices > 0,
            vocab_indices,
            len(self.terms) + (terms * n_buckets >> _TERM_BITS),
        )

    def score(self) -> Column:
        """Return an expression for the probability that the ``text`` column is toxic."""

        def predict_batches(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
            for batch in slice_batches(batches, SLICE_BYTES):
                features = _SparseFeatures(
                    _extract_term_sets(batch["text"], self.slots), self
                )
                yield pa.array(features.predict(self.parameters, self.bias)[0])

        return arrow_udf(predict_batches, "DOUBLE")(sanitized_text())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> ToxicityModel:
    """Train a model on the ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    Label rows containing nulls are ignored, and conflicting labels resolve to toxic. Examples are
    deduplicated by text. With no examples, the model classifies nothing as toxic.
    """
    spark = docs.sparkSession
    examples, metrics = checkpoint_with_metrics(
        _sample_examples(docs, labels, config), n=F.count("*"), toxic=count_if("toxic")
    )
    terms, salience = _select_terms(
        examples, metrics["n"], metrics["toxic"], config.max_terms
    )
    salience = np.r_[salience, np.full(config.shared_buckets, _MIN_SALIENCE)]
    rng = np.random.default_rng(config.seed)
    parameters = rng.normal(0, 0.05, (len(salience), 1 + config.factors))
    parameters[:, 0] = 0
    bias = math.log((metrics["toxic"] + 0.5) / (metrics["n"] - metrics["toxic"] + 1))
    model = ToxicityModel(terms, salience, parameters, bias)
    if not metrics["n"]:
        return model

    n_shards = math.ceil(metrics["n"] / config.shard_examples)
    shards = checkpoint(_with_terms(examples, model.slots))
    shards = shards.withColumn("shard", pmod("example", lit(n_shards)))
    partitioned = shards.repartition(
        max(n_shards, spark.sparkContext.defaultParallelism), "shard"
    )
    for _ in range(config.passes):
        shard_params = (
            partitioned.groupBy("shard")
            .applyInArrow(
                _make_shard_trainer(model, config), "shard BIGINT, values ARRAY<DOUBLE>"
            )
            .toArrow()
            .sort_by("shard")
        )
        mean = np.mean(shard_params["values"].to_numpy().tolist(), axis=0)
        model = ToxicityModel(
            terms, salience, mean[1:].reshape(parameters.shape), mean[0]
        )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for each row.

    The score depends only on the text. Null and empty texts are scored as having no terms.
    """
    return limit_arrow_batch_size(docs).select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return limit_arrow_batch_size(docs).filter(model.score() < threshold)


def _extract_term_sets(
    texts: pa.Array, to_slots: Callable | None = None
) -> list[np.ndarray]:
    """Return each text's distinct term hashes, or distinct model slots if ``to_slots`` is given."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    code_points = np.frombuffer(
        " ".join(["", *normalized.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    )
    starts, ends = np.flatnonzero(np.diff(code_points == ord(" "))).reshape(-1, 2).T + 1
    text_ends = np.cumsum(pc.utf8_length(normalized).to_numpy() + 1)
    lengths = ends - starts
    text_ids = text_ends.searchsorted(starts)
    hashes = RollingHashes(code_points)

    # Hash whole words with their trailing space to distinguish them from stems.
    parts = [(text_ids, hashes.of(starts, lengths + 1))]
    for stem_length in STEM_LENGTHS:
        longer_words = np.flatnonzero(lengths > stem_length)
        parts.append(
            (text_ids[longer_words], hashes.of(starts[longer_words], stem_length))
        )
    text_ids, terms = map(np.concatenate, zip(*parts))
    terms = terms >> _TERM_BITS & 2**_TERM_BITS - 1
    if to_slots is not None:
        terms = to_slots(terms)
    packed_pairs = np.sort(text_ids << _TERM_BITS | terms)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    split_indices = packed_pairs.searchsorted(np.arange(1, len(texts)) << _TERM_BITS)
    return np.split(packed_pairs & 2**_TERM_BITS - 1, split_indices)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample training examples with columns ``text``, ``toxic`` and ``example`` (the text hash)."""
    sampled_labels = checkpoint(
        labels.select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or("toxic").alias("toxic"))
        .orderBy(xxhash64(lit(config.seed), "doc_id"))
        .limit(config.max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(bool_or("toxic").alias("toxic"))
        .withColumn("example", xxhash64("text"))
    )


def _with_terms(examples: DataFrame, to_slots: Callable | None = None) -> DataFrame:
    """Replace the ``text`` column with the ``terms`` produced by ``_extract_term_sets``."""
    keep_cols = ["example", "toxic"]
    return map_texts(
        examples,
        lambda texts: [_extract_term_sets(texts, to_slots)],
        "terms ARRAY<LONG>",
        keep_cols,
    )


def _select_terms(
    examples: DataFrame, n_examples: int, n_toxic: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary terms and their salience. Terms must occur in at least two examples."""
    term_counts = (
        _with_terms(examples)
        .select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), count_if("toxic").alias("toxic"))
        .filter(col("n") > 1)
    )
    # Smooth rare terms toward the base rate with one pseudo-example with the term and one without.
    base_rate = (n_toxic + 0.5) / (n_examples + 1)
    toxic = col("toxic") + base_rate
    clean = col("n") - col("toxic") + 1 - base_rate
    other_toxic = n_toxic + 2 * base_rate - toxic
    other_clean = n_examples - n_toxic + 2 * (1 - base_rate) - clean
    log_odds = log(toxic * other_clean / (clean * other_toxic))
    std_error = sqrt(
        sum(1 / (count + 0.5) for count in (toxic, clean, other_toxic, other_clean))
    )
    scored = checkpoint(
        term_counts.select(
            "term", "n", (log_odds - _UNCERTAINTY_PENALTY * std_error).alias("evidence")
        )
    )
    n_frequent = max_terms // 10
    most_frequent = scored.orderBy(desc("n"), "term").limit(n_frequent)
    most_predictive = scored.orderBy(desc("evidence"), "term").limit(
        max_terms - n_frequent
    )
    selected = most_frequent.union(most_predictive).toArrow()
    terms, first_indices = np.unique(selected["term"].to_numpy(), return_index=True)
    salience = (
        _MIN_SALIENCE + selected["evidence"].to_numpy()[first_indices].clip(0) ** 2
    )
    return np.r_[-1, terms], np.r_[1.0, salience]


class _SparseFeatures:
    """Sparse feature matrix of term salience values, scaled by each text's L2 norm.

    The norm for vocabulary terms excludes the hash buckets, so buckets cannot dilute those terms.
    """

    def __init__(self, texts: Iterable[Iterable[int]], model: ToxicityModel):
        rows = [np.r_[0, np.asarray(slots, np.intp)] for slots in texts]
        lengths = list(map(len, rows))
        self.slots = np.concatenate(rows)
        self.text = np.repeat(np.arange(len(rows)), lengths)
        self._starts = np.cumsum([0, *lengths[:-1]])
        values = model.salience[self.slots]
        in_vocab = self.slots < len(model.terms)
        vocab_sq_norm, total_sq_norm = (
            self._per_text(v**2)[self.text] for v in (values * in_vocab, values)
        )
        self.values = (
            values / np.sqrt(np.where(in_vocab, vocab_sq_norm, total_sq_norm))
        )[:, None]

    def predict(
        self, parameters: np.ndarray, bias: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability and the logit gradient for each entry's parameters."""
        scaled = parameters[self.slots] * self.values
        sums = self._per_text(scaled)
        sum_squares = self._per_text(scaled**2)
        interactions = 0.5 * (sums**2 - sum_squares)[:, 1:].sum(axis=1)
        partials = sums[self.text] - scaled
        partials[:, 0] = 1
        return (
            0.5 + 0.5 * np.tanh((bias + sums[:, 0] + interactions) / 2),
            partials * self.values,
        )

    def _per_text(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self._starts)


def _make_shard_trainer(
    model: ToxicityModel, config: TrainingConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that runs one AdaGrad pass over a shard, starting from ``model``.

    The function returns one row with the bias and flattened parameters in ``values``.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("example")
        labels = shard["toxic"].to_numpy()
        term_sets = shard["terms"].to_numpy()

        flat_params = np.r_[model.bias, model.parameters.ravel()]
        parameters = flat_params[1:].reshape(model.parameters.shape)
        sum_sq_grads = np.full_like(flat_params, 1e-4)
        n_steps = max(
            config.steps_per_pass, math.ceil(len(term_sets) / _BATCH_EXAMPLES)
        )
        shuffled_indices = np.random.default_rng(config.seed).permutation(
            len(term_sets)
        )
        for batch in np.resize(shuffled_indices, (n_steps, _BATCH_EXAMPLES)):
            features = _SparseFeatures((term_sets[i] for i in batch), model)
            predictions, logit_grads = features.predict(parameters, flat_params[0])
            errors = (predictions - labels[batch]) / len(batch)
            entry_grads = (logit_grads * errors[features.text, None]).T
            param_grads = np.stack(
                [np.bincount(features.slots, g, len(parameters)) for g in entry_grads],
                1,
            )
            param_grads[:, 1:] += config.factor_l2 * parameters[:, 1:]
            gradient = np.r_[errors.sum(), param_grads.ravel()]
            sum_sq_grads += gradient**2
            step_sizes = config.learning_rate / np.sqrt(sum_sq_grads)
            flat_params -= step_sizes * gradient
            l1_threshold = config.l1 * step_sizes[1:].reshape(parameters.shape)[:, 0]
            parameters[:, 0] -= parameters[:, 0].clip(-l1_threshold, l1_threshold)
        return pa.table({"shard": shard["shard"][:1], "values": [flat_params]})

    return train_shard
