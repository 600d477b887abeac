"""Sketch-based estimates for cases where an exact result would be too costly or reveal too much."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx, to_date

from jointstats.functions.logic import is_finite
from jointstats.operators.sketches import (
    estimate_overlap,
    rolling_reach,
    build_set_sketch,
)
from jointstats.operators.tokens import TOKEN, with_token
from jointstats.plans.agreement import MERCHANT, PROVIDER
from jointstats.plans.parties import DataDir, Parties, get_output_dataset
from jointstats.plans.registry import job
from jointstats.runtime import run_concurrently

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 4000


@job
def approx_overlap_size(
    spark: SparkSession, data_dir: DataDir, *, salt: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate customer overlap from HLL sketches, to assess a partnership without sharing tokens."""
    parties = Parties(spark, data_dir)
    output = get_output_dataset(spark, output_dir)

    def write_sketch(party: str, table: str) -> DataFrame:
        sketch_df = build_set_sketch(with_token(parties[table], salt), TOKEN)
        return (output / party).write("token_summary", sketch_df)

    sketch_dfs = run_concurrently(
        spark,
        [
            partial(write_sketch, MERCHANT, "merchant_users"),
            partial(write_sketch, PROVIDER, "provider_users"),
        ],
    )
    output_cols = (
        "merchant_tokens",
        "provider_tokens",
        "union_tokens",
        "shared_tokens",
    )
    return estimate_overlap(*sketch_dfs).toDF(*output_cols)


@job
def approx_rolling_reach(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the distinct customers who pay by wallet, per day and over the trailing 7 days."""
    parties = Parties(spark, data_dir)
    orders_df = parties["merchant_orders"].dropna(subset=["user_id", "created_at"])
    flagged_df = (
        parties.payments_view().mark_overlap(orders_df, "order_id", "by_wallet").rows()
    )
    wallet_orders_df = flagged_df.where("by_wallet").withColumn(
        "order_day", to_date("created_at")
    )
    reach_df = rolling_reach(wallet_orders_df, "order_day", "user_id", window_days=7)
    return reach_df.toDF(
        "order_day", "wallet_orders", "daily_customers", "weekly_customers"
    )


@job
def approx_amount_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the p50, p90 and p99 payment amount per tier, for use as bounds in noisy sums."""
    parties = Parties(spark, data_dir)
    amount = col("transaction_amount")
    payments_df = parties.payments("provider_user_id", "transaction_amount").where(
        is_finite(amount)
    )
    tiers_df = parties["provider_users"].select("provider_user_id", "account_tier")
    estimates = percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    by_tier = payments_df.join(tiers_df, "provider_user_id").groupBy("account_tier")
    return by_tier.agg(count("*").alias("payment_count"), *quantile_cols)
