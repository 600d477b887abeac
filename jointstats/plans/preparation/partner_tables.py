"""Synthetic provider tables derived from the merchant's orders.

They let the parties test the collaboration on consistent data before the provider contributes
its own. Exactly half of the eligible orders are assumed to have been paid with the wallet.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from jointstats.functions.draws import row_uuid, synthetic_choice, synthetic_date
from jointstats.operators.joins import remap_foreign_key
from jointstats.operators.ordering import assign_dense_ids
from jointstats.operators.sampling import exact_sample
from jointstats.operators.tokens import TOKEN, with_token
from jointstats.operators.versions import get_latest_records
from jointstats.plans.agreement import PROVIDER, PROVIDER_SCHEMAS, SEED, TIERS
from jointstats.plans.parties import DataDir, Parties, get_output_dataset
from jointstats.plans.preparation.snapshots import valid_order_totals
from jointstats.plans.registry import job
from jointstats.runtime import materialize
from jointstats.sources.dataset import Dataset
from jointstats.sources.schemas import rebuild_table

logger = logging.getLogger(__name__)

# Fraction of eligible orders paid with the wallet, and the range of synthetic birth dates.
WALLET_SHARE = 0.5
FIRST_BIRTH_DATE = date(1950, 1, 1)
LAST_BIRTH_DATE = date(2005, 12, 30)


def wallet_orders(order_totals: DataFrame, seed: int) -> DataFrame:
    """Sample the orders to treat as wallet-paid from the `order_totals` rows with an email."""
    eligible_df = materialize(order_totals.where(isnotnull("email")).drop("user_id"))
    sample = exact_sample(eligible_df, WALLET_SHARE, "order_id", seed)
    logger.info("sampled %d of %d eligible orders", sample.size, sample.population)
    return materialize(sample.rows)


def derive_accounts(orders: DataFrame, seed: int) -> DataFrame:
    """Build one account per email in the wallet orders, using the city of its latest order.

    The synthetic attributes depend only on the seed and email, so they are stable across cohorts.
    """
    email = col("email")
    customers = get_latest_records(orders, "email", ["city"], "order_id")
    return assign_dense_ids(customers, "email", "provider_user_id", seed).withColumns(
        {
            "date_of_birth": synthetic_date(
                email, FIRST_BIRTH_DATE, LAST_BIRTH_DATE, "dob", seed
            ),
            "account_tier": synthetic_choice(email, TIERS, "tier", seed),
            "is_verified_user": synthetic_choice(email, (True, False), "kyc", seed),
        }
    )


def orders_to_payments(orders: DataFrame, seed: int) -> DataFrame:
    """Convert order totals to payments, each with a unique `transaction_id`."""
    column_mapping = {
        "total_price": "transaction_amount",
        "created_at": "transaction_timestamp",
    }
    transaction_id = row_uuid(col("order_id"), "payment", seed)
    return orders.withColumnsRenamed(column_mapping).withColumn(
        "transaction_id", transaction_id
    )


def derive_payments(orders: DataFrame, accounts: DataFrame, seed: int) -> DataFrame:
    """Build one payment per wallet order, linked to the buyer's account by email."""
    account_orders = remap_foreign_key(
        orders.drop("city"), accounts, "email", "provider_user_id"
    )
    return orders_to_payments(account_orders, seed)


def write_accounts(
    orders: DataFrame,
    seed: int,
    dataset: Dataset,
    suffix: str = "",
    salt: str | None = None,
) -> DataFrame:
    """Overwrite `provider_users` with accounts derived from `orders`, tokenised if given a salt."""
    accounts = derive_accounts(orders, seed)
    schema = PROVIDER_SCHEMAS["provider_users"]
    if salt is not None:
        accounts = with_token(accounts, salt)
        schema = schema[:].add(TOKEN, "string")
    return rebuild_table(dataset, f"provider_users{suffix}", accounts, schema)


def write_partner_tables(
    order_totals: DataFrame,
    seed: int,
    dataset: Dataset,
    suffix: str = "",
    salt: str | None = None,
) -> DataFrame:
    """Overwrite the provider's `provider_users` and `transactions`, and return the latter."""
    orders = wallet_orders(order_totals, seed)
    payments = derive_payments(
        orders, write_accounts(orders, seed, dataset, suffix, salt), seed
    )
    schema = PROVIDER_SCHEMAS["provider_transactions"]
    return rebuild_table(dataset, f"transactions{suffix}", payments, schema)


@job
def partner_users_derive(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Derive and write synthetic wallet accounts from half of the valid orders."""
    orders = wallet_orders(valid_order_totals(spark, data_dir), seed)
    return write_accounts(
        orders, seed, get_output_dataset(spark, output_dir) / PROVIDER
    )


@job
def partner_payments_derive(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Derive and write one synthetic payment per sampled order, along with the paying accounts."""
    dataset = get_output_dataset(spark, output_dir) / PROVIDER
    return write_partner_tables(valid_order_totals(spark, data_dir), seed, dataset)


@job
def order_exact_sample(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    fraction: float = WALLET_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically sample an exact fraction of the orders (half by default)."""
    orders = Parties(spark, data_dir)["merchant_orders"]
    return exact_sample(orders, fraction, "order_id", seed).rows
