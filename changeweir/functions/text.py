"""Text normalization for record matching."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, trim, when


def comparable_name(name: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters; return null if the result is empty.

    No other normalization is applied: falsely matching two people is worse than missing a match.
    """
    trimmed = trim(name)
    # For pure ASCII, ``lower`` is equivalent to ``translate`` and twice as fast.
    is_ascii = length(name) == octet_length(name)
    lowercased = when(is_ascii, lower(trimmed)).otherwise(
        translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
    return when(trimmed != "", lowercased)
