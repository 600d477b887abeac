"""Reconciliation and fraud analysis for trusted partners who share row-level data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from jointstats.functions.logic import is_finite, is_true
from jointstats.functions.money import money_sum
from jointstats.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from jointstats.operators.joins import find_hot_keys, salted_lookup_join
from jointstats.operators.timelines import trailing_count
from jointstats.operators.tokens import TOKEN
from jointstats.operators.versions import distinct_rows
from jointstats.plans.agreement import EXCLUDED_ORDER_STATUSES
from jointstats.plans.parties import DataDir, Parties
from jointstats.plans.preparation.snapshots import item_totals
from jointstats.plans.registry import job
from jointstats.runtime import materialize

# Amounts that differ by less than half a cent are treated as equal.
TOLERANCE = 0.005


@job
def payment_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile each order's payments with its item total to find underpayments and overpayments."""
    parties = Parties(spark, data_dir)
    payments_by_order = parties.payments("order_id", "transaction_amount").groupBy(
        "order_id"
    )
    paid_orders_df = payments_by_order.agg(
        count("*").alias("payment_count"),
        money_sum("transaction_amount").alias("paid_amount"),
    )
    orders_df = (
        parties["merchant_orders"]
        .join(item_totals(parties["merchant_order_items"]), "order_id", "left")
        .select("order_id", "status", "total_price", lit(True).alias("known"))
    )
    paid_amount = col("paid_amount")
    order_total = col("total_price")
    match_status = (
        when(isnull("known"), "unknown_order")
        .when(~(is_finite(paid_amount) & is_finite(order_total)), "no_amount")
        .when(F.abs(paid_amount - order_total) < TOLERANCE, "matched")
        .when(paid_amount > order_total, "overpaid")
        .otherwise("underpaid")
    )
    return paid_orders_df.join(orders_df, "order_id", "left").select(
        *paid_orders_df.columns,
        order_total.alias("order_total"),
        match_status.alias("verdict"),
        is_true(col("status").isin(*EXCLUDED_ORDER_STATUSES)).alias("order_undone"),
    )


@job
def payer_mismatch(spark: SparkSession, data_dir: DataDir, *, salt: str) -> DataFrame:
    """Flag accounts that paid for a buyer with a different email, which may indicate misuse."""
    parties = Parties(spark, data_dir)
    orders_df = parties["merchant_orders"].select("order_id", "user_id")
    account_buyer_df = (
        parties.payments("order_id", "provider_user_id", "transaction_amount")
        .join(orders_df, "order_id")
        .groupBy("provider_user_id", "user_id")
        .agg(
            count("*").alias("payments"),
            money_sum("transaction_amount").alias("amount"),
        )
    )
    buyers_df = (
        parties.tokenised_users(salt).dropna().withColumnRenamed(TOKEN, "buyer_token")
    )
    accounts_df = parties.accounts(salt).select(
        "provider_user_id", "is_verified_user", TOKEN
    )
    is_mismatch = col("buyer_token") != col(TOKEN)
    return (
        salted_lookup_join(
            account_buyer_df,
            buyers_df,
            "user_id",
            hot=find_hot_keys(orders_df, "user_id"),
        )
        .join(accounts_df, "provider_user_id")
        .groupBy("provider_user_id", "is_verified_user")
        .agg(
            F.sum("payments").alias("comparable_payments"),
            F.sum(when(is_mismatch, col("payments"))).alias("foreign_payments"),
            count_if(is_mismatch).alias("foreign_buyers"),
            zeroifnull(money_sum(when(is_mismatch, col("amount")))).alias(
                "foreign_amount"
            ),
        )
        .where(col("foreign_buyers") > 0)
    )


@job
def payment_bursts(
    spark: SparkSession, data_dir: DataDir, *, minutes: int = 10, min_payments: int = 5
) -> DataFrame:
    """List payments whose account made at least `min_payments` payments in the trailing `minutes`."""
    parties = Parties(spark, data_dir)
    account_col = "provider_user_id"
    time_col = "transaction_timestamp"
    payments_df = parties.payments(account_col, time_col)
    counts_df = trailing_count(
        payments_df,
        account_col,
        time_col,
        timedelta(minutes=minutes),
        "recent_payments",
    )
    accounts_df = parties["provider_users"].select(account_col, "is_verified_user")
    bursts_df = counts_df.where(col("recent_payments") >= min_payments).join(
        accounts_df, account_col, "left"
    )
    burst_payments_df = payments_df.join(bursts_df, [account_col, time_col])
    return burst_payments_df.select(
        *payments_df.columns, "recent_payments", "is_verified_user"
    )


@job
def payment_rings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group accounts into rings: connected components of accounts that pay for the same buyers."""
    parties = Parties(spark, data_dir)
    payments_df = parties["provider_transactions"].select(
        "order_id", "provider_user_id"
    )
    orders_df = parties["merchant_orders"].select("order_id", "user_id").dropna()
    account_buyer_df = distinct_rows(
        payments_df.join(orders_df, "order_id"), "provider_user_id", "user_id"
    )
    account_buyer_df = materialize(account_buyer_df)
    components_df = materialize(
        connected_components(
            build_edges_by_shared_value(account_buyer_df, "provider_user_id", "user_id")
        )
    )
    # All accounts that pay for a buyer are in the same ring, so any of them identifies that ring.
    buyers_df = account_buyer_df.groupBy("user_id").agg(
        F.min("provider_user_id").alias("node")
    )
    buyer_counts_df = buyers_df.groupBy("node").count().join(components_df, "node")
    ring_buyers_df = buyer_counts_df.groupBy("component").agg(
        F.sum("count").alias("count")
    )
    return salted_lookup_join(components_df, ring_buyers_df, "component").select(
        col("node").alias("provider_user_id"),
        col("component").alias("ring_id"),
        col("size").alias("ring_accounts"),
        col("count").alias("ring_buyers"),
    )
