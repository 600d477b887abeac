"""Jobs that audit subscribers' use of shares from the query log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    size,
    to_date,
    when,
    zeroifnull,
)

from jointstats.functions.logic import is_true
from jointstats.operators.budgets import grant_within_budget, quota_alerts
from jointstats.operators.tokens import TOKEN
from jointstats.plans.agreement import EGRESS_KINDS
from jointstats.plans.parties import DataDir, Parties, lookup_policy
from jointstats.plans.registry import job

QUERY_ORDER_COLUMNS = ("queried_at", "log_id")
AGGREGATE_KINDS = ("aggregate", "noisy_aggregate")


def get_logged_queries(parties: Parties, *columns: Column | str) -> DataFrame:
    """Select `log_id` and `columns` from the query log and deduplicate the rows."""
    return parties["share_query_log"].select("log_id", *columns).distinct()


def is_egress() -> Column:
    """Return whether a logged query would export its result from the share."""
    return col("query_kind").isin(*EGRESS_KINDS)


@job
def usage_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate daily usage per subscriber and listing for the data owners."""
    queries = get_logged_queries(
        Parties(spark, data_dir),
        "subscriber_email",
        "listing_id",
        "queried_at",
        "bytes_processed",
        "client_info.ip",
        is_egress().alias("is_egress"),
    )
    query_day = to_date("queried_at").alias("query_day")
    return queries.groupBy("subscriber_email", "listing_id", query_day).agg(
        count("*").alias("query_count"),
        count_if("is_egress").alias("egress_queries"),
        zeroifnull(F.sum("bytes_processed")).alias("total_bytes"),
        F.min("queried_at").alias("first_at"),
        F.max("queried_at").alias("last_at"),
        count_distinct("ip").alias("distinct_ips"),
    )


@job
def policy_decisions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replay the query log against the listings and report each query's first policy violation."""
    parties = Parties(spark, data_dir)
    listings = parties["share_listings"].withColumn(
        "policy", lookup_policy(col("table_name"))
    )
    allowed_join_keys = coalesce("policy.join_columns", lit([TOKEN]))
    min_units = col("policy.min_units")
    is_subscriber = is_true(array_contains("subscribers", col("subscriber_email")))
    is_aggregate = is_true(col("query_kind").isin(*AGGREGATE_KINDS))
    decision = (
        when(isnull("share_kind"), "unknown_listing")
        .when(~is_subscriber, "not_subscribed")
        .when((col("share_kind") == "open") | isnull("table_name"), "allowed")
        .when(~is_true(size("join_columns") > 0), "no_join")
        .when(size(array_except("join_columns", allowed_join_keys)) > 0, "wrong_join")
        .when(min_units.isNotNull() & ~is_aggregate, "raw_rows")
        .when(col("requested_threshold") < min_units, "low_threshold")
        .when(is_egress() & ~is_true("allow_egress"), "egress")
        .otherwise("allowed")
    )
    # Duplicate log entries get the same decision, so deduplicate last, when the rows are narrower.
    queries_with_listing = parties["share_query_log"].join(
        listings, "listing_id", "left"
    )
    columns = ["log_id", "listing_id", "subscriber_email", decision.alias("decision")]
    return queries_with_listing.select(columns).distinct()


@job
def subscription_usage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile each listing's subscribers with its actual usage to find access to revoke.

    `standing` is 'active', 'unused', or 'not_subscribed' for users who queried without access.
    """
    parties = Parties(spark, data_dir)
    keys = ["listing_id", "subscriber_email"]
    queries = get_logged_queries(parties, *keys, "queried_at").dropna(subset=keys)
    usage = queries.groupBy(*keys).agg(
        count("*").alias("query_count"), F.max("queried_at").alias("last_at")
    )
    subscribers = explode(array_distinct(array_compact("subscribers")))
    subscriptions = parties["share_listings"].select(
        "listing_id",
        subscribers.alias("subscriber_email"),
        lit(True).alias("subscribed"),
    )
    status = (
        when(isnull("subscribed"), "not_subscribed")
        .when(isnull("query_count"), "unused")
        .otherwise("active")
    )
    return subscriptions.join(usage, keys, "full").select(
        *keys,
        status.alias("standing"),
        zeroifnull("query_count").alias("query_count"),
        "last_at",
    )


@job
def budget_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    daily_bytes: int = 100_000_000_000,
    percents: Sequence[int] = (50, 75, 90, 100),
) -> DataFrame:
    """Return the queries at which a subscriber crossed each alert threshold of the daily byte quota."""
    bytes_processed = greatest("bytes_processed", lit(0)).alias("processed")
    parties = Parties(spark, data_dir)
    queries = get_logged_queries(
        parties, "subscriber_email", "queried_at", bytes_processed
    ).dropna()
    queries = queries.withColumn("query_day", to_date("queried_at"))
    keys = ["subscriber_email", "query_day"]
    alerts = quota_alerts(
        queries, keys, QUERY_ORDER_COLUMNS, "processed", daily_bytes, percents
    )
    return alerts.select(
        *keys,
        "alert_percent",
        "log_id",
        "queried_at",
        col("used").alias("bytes_so_far"),
    )


@job
def privacy_budget_ledger(
    spark: SparkSession, data_dir: DataDir, *, budget: float = 3.0
) -> DataFrame:
    """Apply an epsilon budget per subscriber and listing, as repeated queries average out the noise."""
    keys = ["subscriber_email", "listing_id"]
    queries = get_logged_queries(
        Parties(spark, data_dir), *keys, "queried_at", "query_kind", "epsilon"
    )
    noisy_queries = queries.where(col("query_kind") == "noisy_aggregate").drop(
        "query_kind"
    )
    noisy_queries = noisy_queries.dropna(subset=[*keys, "queried_at"])
    ledger = grant_within_budget(
        noisy_queries, keys, QUERY_ORDER_COLUMNS, "epsilon", budget
    )
    return ledger.select(
        "log_id", *keys, "granted", col("spent").alias("epsilon_spent")
    )
