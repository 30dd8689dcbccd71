"""Parse strings into typed values. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("int", "bigint")

# Spark's casts accept padding, bare years and bare times, so the format is validated first.
_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?0*\d{1,4})?\z"
_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"

# The years 1 to 9999, as epoch seconds.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def parse_number(text: Column, data_type: str, rounded: bool = True) -> Column:
    """Parse a decimal or integer from a string that may have a fractional part or an exponent.

    The value is rounded half away from zero to the scale of ``data_type`` without an intermediate
    floating-point conversion. If ``rounded`` is false, fractional values become null for integer types.
    """
    if data_type not in INTEGER_TYPES:
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    integer_value = text.try_cast("decimal(19,0)")
    if not rounded:
        is_underflow = (integer_value == 0) & text.rlike(r"\A[^eE]*[1-9]")
        integer_value = F.when(
            (integer_value == text.try_cast("decimal(38,19)")) & ~is_underflow,
            integer_value,
        )
    return F.when(text.rlike(_NUMBER_PATTERN), integer_value.try_cast(data_type))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. The offset defaults to UTC and the time to midnight."""
    with_time = F.regexp_replace(text, _DATE_PATTERN + r"\z", "$0T00:00")
    with_seconds = F.regexp_replace(
        with_time, _DATE_PATTERN + r"[T ]\d{2}:\d{2}(?!:)", "$0:00"
    )
    with_offset = F.regexp_replace(
        with_seconds, _DATE_PATTERN + _TIME_PATTERN + r"\z", "$0Z"
    )
    full_pattern = _DATE_PATTERN + _TIME_PATTERN + _OFFSET_PATTERN + r"\z"
    normalised = F.when(text.rlike(full_pattern), text).otherwise(
        F.regexp_substr(with_offset, F.lit(full_pattern))
    )
    return normalised.try_cast("timestamp")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds into a timestamp with microsecond precision."""
    seconds = parse_number(text, "decimal(18,6)")
    in_range = (seconds >= _MIN_EPOCH_SECONDS) & (seconds <= _MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def parse_value(text: Column, data_type: str, rounded: bool = True) -> Column:
    """Parse ``text`` as the given string, timestamp or numeric type."""
    if data_type == "string":
        return text
    if data_type == "timestamp":
        return parse_timestamp(text)
    return parse_number(text, data_type, rounded)
