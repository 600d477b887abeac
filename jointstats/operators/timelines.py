"""Trailing counts and sessionization. Both use time buckets so no task gets all of a key's events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, lit, pmod

from jointstats.functions.logic import explode_records
from jointstats.functions.times import epoch_microseconds, to_microseconds


def time_bucket_start(df: DataFrame, time_col: str, duration: timedelta) -> Column:
    """Return the start, in epoch microseconds, of each row's time bucket of length `duration`."""
    event_us = epoch_microseconds(df, time_col)
    return event_us - pmod(event_us, to_microseconds(duration))


def trailing_count(
    df: DataFrame, key_col: str, time_col: str, duration: timedelta, output_col: str
) -> DataFrame:
    """For each distinct key and time, count the key's rows in the trailing `duration`, inclusive.

    Rows with the same timestamp are pre-aggregated. A sliding window frame would rescan its rows at
    every step. Instead, rows are added to the count in their own time bucket and subtracted in the
    next, so the count is the previous bucket's size plus a running sum of these deltas.
    """
    duration_us = to_microseconds(duration)
    event_us = epoch_microseconds(df, time_col)
    bucket_start = time_bucket_start(df, time_col, duration)
    deltas = explode_records(
        [
            {"slot": bucket_start, "moment": event_us, "step": col("count")},
            {
                "slot": bucket_start + duration_us,
                "moment": event_us + duration_us + 1,
                "step": -col("count"),
            },
        ]
    )
    running_window = Window.partitionBy(key_col, "slot").orderBy("moment")
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_bucket_count = F.sum(greatest(-col("step"), lit(0))).over(bucket_window)
    return (
        df.where(isnotnull(time_col))
        .groupBy(key_col, time_col)
        .count()
        .select(key_col, time_col, deltas)
        .withColumn(
            output_col, previous_bucket_count + F.sum("step").over(running_window)
        )
        .where(col("step") > 0)
        .select(key_col, time_col, output_col)
    )


def assign_session_numbers(
    intervals_df: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Sessionize each key's activity intervals: inactivity longer than `gap` starts a new session.

    Pre-aggregate events by `time_bucket_start` with a duration of `gap` first. Events in one bucket
    always share a session, and the number of intervals per key is then bounded by the time range
    rather than the event volume.
    """
    key_window = Window.partitionBy(key_col).orderBy(start_col, end_col)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_us = epoch_microseconds(intervals_df, start_col) - F.max(
        epoch_microseconds(intervals_df, end_col)
    ).over(preceding_window)
    flagged_df = intervals_df.withColumn(output_col, idle_us > to_microseconds(gap))
    return flagged_df.withColumn(output_col, count_if(output_col).over(key_window))
