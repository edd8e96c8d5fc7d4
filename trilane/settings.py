"""Library settings. They are read from the session config and can be set with ``--conf``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting and its default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.name, str(self.default)))


# A key with fewer rows than this is never split across tasks.
MIN_SLICE_ROWS = Setting("spark.trilane.minSliceRows", 50_000)
# A computed lookup table is broadcast if its measured size is within this threshold.
MAX_BROADCAST_BYTES = Setting("spark.trilane.maxBroadcastBytes", 64 * 2**20)
# Lease timeout: how long a crashed load blocks other writers to its store.
LEASE_SECONDS = Setting("spark.trilane.leaseSeconds", 3600)
# If positive, streams keep running with this trigger interval instead of stopping when caught up.
TRIGGER_SECONDS = Setting("spark.trilane.triggerSeconds", 0)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
