"""Structured Streaming jobs over the landed feeds.

Each query processes all files that have arrived since its last run and returns its stored table.
When rerun with the same ``store_dir``, it resumes from its checkpoint.

Jobs use Spark's state store when state is limited to one row per aircraft or ship, or is bounded by
a watermark. Deduplicating arbitrarily late data would make that state unbounded, so those jobs keep
state in a table partitioned by day, and each micro-batch reads only the partitions it touches.
"""
