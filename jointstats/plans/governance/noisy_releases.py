"""The provider's public statistics, released with differential privacy.

Each job logs the epsilon it spends. Use `test_seed` in tests only: it makes the noise
deterministic, which allows it to be removed.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, to_date

from jointstats.functions.logic import is_finite
from jointstats.operators.noise import (
    BoundedValue,
    PrivacyParams,
    dp_aggregate,
    noisy_large_groups,
    noisy_totals,
)
from jointstats.plans.agreement import TIERS
from jointstats.plans.parties import DataDir, Parties
from jointstats.plans.registry import job
from jointstats.runtime import create_local_dataframe


@job
def dp_tier_spend(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    epsilon: float = 1.0,
    max_spend: float = 500.0,
    test_seed: int | None = None,
) -> DataFrame:
    """Release the noisy paying account count, total spend and mean spend for each tier."""
    parties = Parties(spark, data_dir)
    spend_per_account = (
        parties.payments("provider_user_id", "transaction_amount")
        .where(is_finite(col("transaction_amount")))
        .groupBy("provider_user_id")
        .agg(F.sum("transaction_amount").alias("spend"))
        .join(parties["provider_users"], "provider_user_id")
    )
    release = noisy_totals(
        spend_per_account.select("account_tier", "spend"),
        create_local_dataframe(
            spark, [(tier,) for tier in TIERS], "account_tier string"
        ),
        PrivacyParams(epsilon, seed=test_seed),
        BoundedValue("spend", 0.0, max_spend),
    )
    return release.rows.toDF(
        "account_tier", "noisy_accounts", "noisy_spend", "noisy_mean"
    )


@job
def dp_daily_payers(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    epsilon: float = 1.0,
    first_day: date = date(2025, 9, 1),
    day_count: int = 30,
    max_days_per_account: int = 3,
    test_seed: int | None = None,
) -> DataFrame:
    """Release noisy daily counts of paying accounts, limiting each account to its most active days."""
    payments = Parties(spark, data_dir).payments(
        "provider_user_id", "transaction_timestamp"
    )
    days = [(first_day + timedelta(days=offset),) for offset in range(day_count)]
    release = dp_aggregate(
        payments.withColumn("payment_day", to_date("transaction_timestamp")),
        "provider_user_id",
        create_local_dataframe(spark, days, "payment_day date"),
        PrivacyParams(epsilon, max_days_per_account, test_seed),
    )
    return release.rows.toDF("payment_day", "noisy_accounts")


@job
def dp_city_counts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    epsilon: float = 1.0,
    min_noisy_count: float = 22.0,
    test_seed: int | None = None,
) -> DataFrame:
    """Release noisy account counts per city without revealing which rare cities are in the data."""
    accounts = Parties(spark, data_dir)["provider_users"].where(isnotnull("city"))
    privacy_params = PrivacyParams(epsilon, seed=test_seed)
    release = noisy_large_groups(accounts, ["city"], privacy_params, min_noisy_count)
    return release.rows.toDF("city", "noisy_accounts")
