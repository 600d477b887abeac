"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, timestamp_add, unix_micros
from pyspark.sql.types import TimestampNTZType


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_microseconds(df: DataFrame, column: str) -> Column:
    """Convert a timestamp column to Unix epoch microseconds, treating TIMESTAMP_NTZ as UTC."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        # Avoid `timestamp_diff`: it converts via the session time zone and is affected by DST gaps.
        return call_function(
            "div", col(column) - _epoch(), lit(timedelta(microseconds=1))
        )
    return unix_micros(column)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
