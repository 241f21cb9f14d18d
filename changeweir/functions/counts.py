"""Exact arithmetic on counts, avoiding floating-point errors at threshold boundaries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    try_divide,
    when,
)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0.

    The result is rounded half up to two decimal places.
    """
    return F.round(try_divide(part.cast("decimal(19,0)") * 100, whole), 2).cast(
        "double"
    )


def exceeds_share(part: Column, whole: Column, share: Decimal | float) -> Column:
    """True if ``part`` is strictly greater than the fraction ``share`` of ``whole``."""
    return part > whole * lit(Decimal(str(share)))


def required_chunk_count(total_size: Column, chunk_size: int) -> Column:
    """Return the ceiling of ``total_size / chunk_size``, with a minimum of 1."""
    quotient = call_function(
        "div", total_size + (chunk_size - 1), lit(chunk_size).cast("bigint")
    )
    return greatest(quotient, lit(1))


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum ``count`` over the rows matching ``where``, returning 0 instead of null for no rows."""
    count = col(count) if isinstance(count, str) else count
    return coalesce(F.sum(count if where is None else when(where, count)), lit(0))
