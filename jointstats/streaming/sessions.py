"""Streaming sessionization of the share query log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from jointstats.operators.timelines import assign_session_numbers, time_bucket_start
from jointstats.plans.agreement import EXCHANGE
from jointstats.plans.governance.usage import is_egress
from jointstats.plans.parties import DataDir, Parties, get_output_dataset
from jointstats.plans.registry import job
from jointstats.sources.dataset import Dataset
from jointstats.streaming.changelog import ChangeLog
from jointstats.streaming.stream import Stream, deduplicate_stream

SESSION_GAP = timedelta(minutes=30)


def usage_sessions(
    query_log: DataFrame, dataset: Dataset, gap: timedelta = SESSION_GAP
) -> Stream:
    """Sessionize each subscriber's queries, allowing at most `gap` between consecutive queries.

    A late query can merge two earlier sessions, so sessions are never final. `session_window` would
    therefore emit every session in every batch, and it holds a subscriber's full history in one
    task. Instead, this stream stores aggregates per subscriber, listing and time slot, which late
    rows simply add to, and merges adjacent slots into sessions at read time.
    """
    queries = query_log.dropna(subset=["subscriber_email", "queried_at"]).select(
        "log_id",
        "subscriber_email",
        "listing_id",
        "queried_at",
        is_egress().alias("is_egress"),
    )
    increments = deduplicate_stream(queries).select(
        "subscriber_email",
        "listing_id",
        time_bucket_start(queries, "queried_at", gap).alias("slot"),
        col("queried_at").alias("first_at"),
        col("queried_at").alias("last_at"),
        lit(1).alias("query_count"),
        when(col("is_egress"), 1).otherwise(0).alias("egress_queries"),
    )
    first_at = F.min("first_at").alias("first_at")
    last_at = F.max("last_at").alias("last_at")
    query_count, egress_count = (
        F.sum(name).alias(name) for name in ("query_count", "egress_queries")
    )

    def aggregate_by_slot(df: DataFrame) -> DataFrame:
        by_slot = df.groupBy("subscriber_email", "listing_id", "slot")
        return by_slot.agg(first_at, last_at, query_count, egress_count)

    slots_log = ChangeLog(dataset / "slots", increments.schema, aggregate_by_slot)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots_log.append(aggregate_by_slot(batch_df), batch_id)

    def read_sessions() -> DataFrame:
        sessionized = assign_session_numbers(
            slots_log.read(), "subscriber_email", "first_at", "last_at", gap, "session"
        )
        listing_count = count_distinct("listing_id").alias("listing_count")
        by_session = sessionized.groupBy("subscriber_email", "session")
        return by_session.agg(
            first_at, last_at, query_count, listing_count, egress_count
        ).drop("session")

    return Stream.updating(increments, dataset, write_batch, read_sessions)


@job
def stream_usage_sessions(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the query log stream to help detect probing and bulk exports."""
    query_log = Parties(spark, data_dir).stream("share_query_log")
    dataset = get_output_dataset(spark, output_dir) / EXCHANGE / "usage_sessions"
    return usage_sessions(query_log, dataset).catch_up()
