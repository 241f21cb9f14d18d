"""Strict parsing and arithmetic for dates and timestamps.

Spark's casts accept padding, single-digit months and trailing text. Data-quality checks must not,
so each parser validates the exact format first. Unparseable text yields null, never an error.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)

_EPOCH = date(1970, 1, 1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_ISO_LOCAL = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d+)?"
_ISO_WITHOUT_SECONDS = r"\A.{10}T\d{2}:\d{2}(?![:.\d])"
_ISO_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def strict_date(text: Column) -> Column:
    """Parse ``text`` as a date; null unless it is valid and exactly yyyy-MM-dd."""
    return _cast_if_matches(text.cast("string"), _DATE_PATTERN, "date")


def strict_timestamp(text: Column) -> Column:
    """Parse ``text`` as ``timestamp_ntz``; null unless valid and exactly yyyy-MM-dd HH:mm:ss."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 text as UTC ``timestamp_ntz``. Seconds are optional; no offset means UTC."""
    text = regexp_replace(text, _ISO_WITHOUT_SECONDS, "$0:00")
    instant = _cast_if_matches(text, _ISO_LOCAL + _ISO_ZONE, "timestamp_ltz")
    return coalesce(
        to_utc_ntz(instant), _cast_if_matches(text, _ISO_LOCAL, "timestamp_ntz")
    )


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )


def from_utc_ntz(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant; the inverse of ``to_utc_ntz``."""
    return timestamp_seconds(_exact_seconds(timestamp_ntz_literal(_EPOCH), utc_time))


def epoch_millis(timestamp_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` column to milliseconds since the Unix epoch."""
    return (
        _exact_seconds(timestamp_ntz_literal(_EPOCH), col(timestamp_col)) * 1000
    ).cast("bigint")


def day_of(timestamp_col: str) -> Column:
    """Return the date part of a timestamp column."""
    return col(timestamp_col).cast("date")


def at_hour(day: Column, hour: Column) -> Column:
    """Return the ``timestamp_ntz`` at the start of ``hour`` on ``day``."""
    return timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def hour_start(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour."""
    return at_hour(day_of(timestamp_col), F.hour(timestamp_col))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col - start_col`` in fractional seconds; negative if the end is earlier."""
    return _exact_seconds(col(start_col), col(end_col)).cast("double")


def _exact_seconds(start: Column, end: Column) -> Column:
    """Return ``end - start`` in decimal seconds.

    Unlike ``timestamp_diff``, subtraction applies no time zone to ``timestamp_ntz`` values.
    """
    return (end - start).cast("decimal(18,6)")
