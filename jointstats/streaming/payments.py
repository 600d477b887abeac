"""Streaming jobs for provider payments: ingestion, order confirmation and running totals."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    to_date,
    zeroifnull,
)

from jointstats.functions.logic import explode_records
from jointstats.functions.money import money_sum
from jointstats.operators.rows import expand_grouping_sets
from jointstats.operators.versions import latest_per_key
from jointstats.plans.agreement import EXCHANGE, MIN_UNITS, PROVIDER, PROVIDER_SCHEMAS
from jointstats.plans.parties import DataDir, Parties, get_output_dataset
from jointstats.plans.preparation.loading import (
    ARRIVAL_ORDER_COLUMNS,
    LANDING_TABLE,
    filter_lines_for_table,
)
from jointstats.plans.registry import job
from jointstats.runtime import create_local_dataframe
from jointstats.sources.dataset import Dataset
from jointstats.sources.jsonl import parse_lines
from jointstats.streaming.changelog import ChangeLog
from jointstats.streaming.stream import Stream, deduplicate_stream

# A payment confirms an order if made at most this long before (MIN) or after (MAX) the order.
MIN_PAYMENT_DELAY = timedelta(minutes=5)
MAX_PAYMENT_DELAY = timedelta(hours=24)

# Each order's payments are salted across this many join keys. Checkpointed state depends on it.
_NUM_SALT_BUCKETS = 64

_TOTALS_SCHEMA = (
    "account_tier string, payment_day date, "
    "paying_accounts bigint, payment_count bigint, total_amount double"
)


def payment_ingest(lines: DataFrame, dataset: Dataset) -> Stream:
    """Upsert the latest version of each payment from landing lines and quarantine invalid lines."""
    schema = PROVIDER_SCHEMAS["provider_transactions"]
    parsed = parse_lines(filter_lines_for_table(lines, "provider_transactions"), schema)
    versions = parsed.select("record.*", *ARRIVAL_ORDER_COLUMNS)
    keep_latest = partial(
        latest_per_key, keys=["transaction_id"], order=ARRIVAL_ORDER_COLUMNS
    )
    payments_log = ChangeLog(dataset / "payments", versions.schema, keep_latest)
    quarantine_log = get_quarantine_log(lines, dataset)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            valid_df = batch_df.where(isnull("reason")).select(
                "record.*", *ARRIVAL_ORDER_COLUMNS
            )
            payments_log.append(valid_df, batch_id)
            quarantine_log.append(
                batch_df.where(isnotnull("reason")).drop("record"), batch_id
            )
        finally:
            batch_df.unpersist()

    return Stream.updating(
        parsed, dataset, write_batch, lambda: payments_log.read().drop("landed_at")
    )


def get_quarantine_log(lines: DataFrame, dataset: Dataset) -> ChangeLog:
    """Return the change log of raw lines rejected by `payment_ingest`, with their `reason`."""
    return ChangeLog(dataset / "quarantine", lines.withColumn("reason", lit("")).schema)


def order_confirmations(
    orders: DataFrame, payments: DataFrame, dataset: Dataset
) -> Stream:
    """Append payments that match an order within the allowed time window, in any arrival order.

    Unmatched payments remain in the join state and are never written. The join is salted to handle
    skew: each payment hashes to a salt bucket (`lane`), and an order is replicated only to buckets
    that contain its payments. An order with one payment therefore needs one copy, while an order
    that becomes a hot key at any point is spread across all tasks.
    """
    payments_df = payments.select(
        "transaction_id", "order_id", "transaction_timestamp"
    ).dropna()
    salt_bucket = pmod(F.hash("transaction_id"), _NUM_SALT_BUCKETS)
    payments_df = payments_df.withColumn("lane", salt_bucket)
    order_buckets = payments_df.select("order_id", "lane").distinct()
    salted_orders = (
        orders.select("order_id", "created_at").dropna().join(order_buckets, "order_id")
    )
    payments_df = payments_df.dropDuplicates(["transaction_id"])
    within_window = col("transaction_timestamp").between(
        col("created_at") - MIN_PAYMENT_DELAY, col("created_at") + MAX_PAYMENT_DELAY
    )
    confirmed = payments_df.join(salted_orders, ["order_id", "lane"]).where(
        within_window
    )
    columns = ("transaction_id", "order_id", "created_at", "transaction_timestamp")
    return Stream.appending(confirmed.select(*columns), dataset)


def tier_spend(
    payments: DataFrame,
    accounts: DataFrame,
    dataset: Dataset,
    min_accounts: int = MIN_UNITS,
) -> Stream:
    """Publish daily and overall payment totals per tier for groups with at least `min_accounts`.

    The stream emits each payment once, and each account once per day and once overall. Each batch
    aggregates these into increments, so its cost does not grow with history. The totals are
    private; only the `published` table may be released. `accounts` is a static table, and a payment
    stays attributed to the tier its account had when the payment arrived.
    """
    payment_record = {
        name: col(name) for name in ("transaction_id", "transaction_amount")
    }
    account_marker = dict.fromkeys(payment_record)
    daily_records = payments.dropna(subset="transaction_timestamp").select(
        "provider_user_id",
        to_date("transaction_timestamp").alias("payment_day"),
        explode_records([payment_record, account_marker]),
    )
    period_records = expand_grouping_sets(
        daily_records, {"day": ["payment_day"], "overall": []}, "period"
    ).drop("period")
    totals_log = ChangeLog(dataset / "totals", _TOTALS_SCHEMA, _sum_increments)
    tiers = accounts.select("provider_user_id", "account_tier")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy("provider_user_id", "payment_day").agg(
            count_if(isnull("transaction_id")).alias("paying_accounts"),
            count("transaction_id").alias("payment_count"),
            money_sum("transaction_amount").alias("total_amount"),
        )
        totals_log.append(
            _sum_increments(increments.join(tiers, "provider_user_id")), batch_id
        )
        dataset.write(
            "published", totals_log.read().where(col("paying_accounts") >= min_accounts)
        )

    def read_published() -> DataFrame:
        if "published" in dataset:
            return dataset["published"]
        return create_local_dataframe(dataset.spark, [], _TOTALS_SCHEMA)

    return Stream.updating(
        deduplicate_stream(period_records), dataset, write_batch, read_published
    )


@job
def stream_payment_ingest(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest landing JSON lines into the payments table, quarantining invalid lines."""
    lines = Parties(spark, data_dir).stream(LANDING_TABLE)
    dataset = get_output_dataset(spark, output_dir) / PROVIDER / "payment_ingest"
    return payment_ingest(lines, dataset).catch_up()


@job
def stream_transaction_verification(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Join the payment and order streams to confirm orders with low latency."""
    tables = Parties(spark, data_dir)
    dataset = get_output_dataset(spark, output_dir) / EXCHANGE / "order_confirmations"
    orders = tables.stream("merchant_orders")
    payments = tables.stream("provider_transactions")
    return order_confirmations(orders, payments, dataset).catch_up()


@job
def stream_tier_spend(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain payment totals per tier and publish those that meet the minimum account count."""
    tables = Parties(spark, data_dir)
    dataset = get_output_dataset(spark, output_dir) / PROVIDER / "tier_spend"
    payments = tables.stream("provider_transactions")
    return tier_spend(payments, tables["provider_users"], dataset).catch_up()


def _sum_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy("account_tier", "payment_day").agg(
        F.sum("paying_accounts").alias("paying_accounts"),
        F.sum("payment_count").alias("payment_count"),
        zeroifnull(money_sum("total_amount")).alias("total_amount"),
    )
