"""Checkpoints and scratch storage for intermediate results that must survive executor loss.

Data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any, NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from trilane.settings import MAX_BROADCAST_BYTES


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    if configured_dir:
        if active_dir is None or not _is_subfolder(active_dir, configured_dir):
            sc.setCheckpointDir(configured_dir)
    elif active_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trilane-"))
    return sc.getCheckpointDir()


def _is_subfolder(folder: str, parent: str) -> bool:
    """Return whether ``folder`` is directly under ``parent``.

    Spark qualifies the configured path with a URI scheme and appends one subdirectory.
    """
    return folder.rpartition("/")[0].endswith(urlsplit(parent).path.rstrip("/"))


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    result_df = checkpoint(frame.observe(observation, *metric_columns))
    return result_df, observation.get


class SizedFrame(NamedTuple):
    """A checkpointed DataFrame and its estimated in-memory size in bytes."""

    frame: DataFrame
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return self.n_bytes <= MAX_BROADCAST_BYTES.of(self.frame.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits, else a sort-merge join hint."""
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")


def checkpoint_with_size(frame: DataFrame) -> SizedFrame:
    """Checkpoint a DataFrame and estimate its size in the same pass."""

    def estimate_variable_bytes(field: StructField) -> Column | int:
        if isinstance(field.dataType, StringType | BinaryType):
            return zeroifnull(octet_length(field.name))
        if isinstance(field.dataType, AtomicType):
            return 0
        return zeroifnull(octet_length(to_json(field.name)))

    row_bytes = sum(
        map(estimate_variable_bytes, frame.schema), 32 + 8 * len(frame.schema)
    )
    result_df, metrics = checkpoint_with_metrics(
        frame, bytes=zeroifnull(F.sum(lit(row_bytes)))
    )
    return SizedFrame(result_df, metrics["bytes"])
