"""Text rules: bounded strings are measured in characters, never bytes, and text is kept as
written (no trimming or case change) except where a report normalises it explicitly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_length(col: Column | str) -> Column:
    """Number of characters of a string."""
    return F.char_length(F.col(col) if isinstance(col, str) else col)


def too_long(col: Column | str, limit: int) -> Column:
    """True when a non-NULL string has more than ``limit`` characters."""
    return F.coalesce(char_length(col) > limit, F.lit(False))


def normalized(col: Column | str) -> Column:
    """Trimmed, lower-cased form of a code value."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
