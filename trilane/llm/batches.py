"""Apply Python functions to text in Arrow batches, with bounded memory per task."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trilane.llm.documents import text_or_empty

SLICE_BYTES = 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20
_MAX_CACHE_KEY_LENGTH = 64


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 replaced, safe to decode."""
    return make_valid_utf8(text_or_empty()).alias("text")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few MiB, unless a limit is already configured.

    Spark's default is 64 MiB, and each core holds several copies of a batch outside the JVM heap.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with at most ``n_bytes`` of ``text`` plus one row."""
    # Python workers are reused, so release any memory left over from earlier jobs.
    gc.collect()
    pa.default_memory_pool().release_unused()
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // n_bytes
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def map_texts(
    docs: DataFrame,
    func: Callable[..., Iterable[Any]],
    schema: str,
    carry: Sequence[Column | str] = ("doc_id",),
    extra_input_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to slices of texts, returning the ``carry`` columns plus those in ``schema``.

    ``extra_input_cols`` are passed to ``func`` as additional arguments. No shuffle occurs, and no
    other columns are read.
    """
    input_df = limit_arrow_batch_size(docs).select(
        *carry, *extra_input_cols, sanitized_text()
    )
    input_cols = ["text", *extra_input_cols]
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            result = batch.drop_columns(input_cols)
            outputs = func(*batch.select(input_cols).columns)
            for field, values in zip(arrow_schema, outputs, strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return input_df.mapInArrow(
        process_batches,
        StructType([*input_df.schema[: -len(input_cols)], *output_schema]),
    )


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as bytes, whose ``split`` and ``lower`` only handle ASCII."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def broadcast_worker_resource[T](
    spark: SparkSession, factory: Callable[..., T], *data: Any
) -> Callable[[], T]:
    """Broadcast bounded-size ``data``; return a getter that caches ``factory(*data)`` per worker.

    Spark stores Python broadcasts as uncompressed files on every node, so data is compressed first.
    """
    compressed = zstandard.compress(pickle.dumps(data, pickle.HIGHEST_PROTOCOL))
    broadcast = spark.sparkContext.broadcast({"data": compressed})

    def get_resource() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(
                *pickle.load(zstandard.open(BytesIO(state.pop("data"))))
            )
        return state["built"]

    return get_resource


class WordCache(dict):
    """Memoize ``compute`` for up to ``capacity`` short words.

    When full, the cache evicts its newer half, since frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[Any], Any], capacity: int = 2**19):
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, word: str | bytes) -> Any:
        value = self._compute(word)
        self._remember(word, value)
        return value

    def _remember(self, word: str | bytes, value: Any) -> None:
        if len(word) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 2):
                    self.popitem()
            self[word] = value

    def of(self, words: Iterable[str | bytes]) -> Iterator[Any]:
        """Return the value for each word, in input order."""
        return map(self.__getitem__, words)


class BatchWordCache(WordCache):
    """A ``WordCache`` whose ``compute`` maps a list of words to a list of values."""

    def __init__(self, compute: Callable[[list], list], capacity: int):
        super().__init__(lambda word: compute([word])[0], capacity)
        self._compute_all = compute

    def of(self, words: Sequence[str | bytes]) -> Iterator[Any]:
        """Return the value for each word, in input order, computing cache misses in one call."""
        values = list(map(self.get, words))
        if miss_indices := [i for i, value in enumerate(values) if value is None]:
            for i, value in zip(
                miss_indices,
                self._compute_all([words[i] for i in miss_indices]),
                strict=True,
            ):
                values[i] = value
                self._remember(words[i], value)
        return iter(values)
