"""Column expressions that normalize and validate manually entered ship destinations.

Two normalization rules apply. Dashboard pages join ships to stored weather using
``normalize_place_name``, which trims spaces only. Ingestion validates reported destinations using
``normalize_destination``, which strips all leading and trailing Unicode whitespace. A single tab
therefore counts as a known destination on a dashboard, but never as a valid one during ingestion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim

from trilane.functions.text import strip_white_space

# Placeholder stored on a position whose message has no destination.
UNKNOWN_DESTINATION = "UNKNOWN"


def normalize_place_name(destination: Column | str) -> Column:
    """Lowercase a destination and trim leading and trailing spaces."""
    return lower(trim(destination))


def normalize_destination(destination: Column | str) -> Column:
    """Lowercase a destination and strip all leading and trailing Unicode whitespace."""
    return lower(strip_white_space(destination))


def is_known_destination(normalized_name: Column) -> Column:
    """Check that a name normalized by either rule is not empty or "unknown"; null for null input."""
    return ~normalized_name.isin("", UNKNOWN_DESTINATION.lower())
