"""Data quality checks that run on each party's tables before any data is shared."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    translate,
    trim,
    try_divide,
)

from jointstats.functions.tokens import salted_token
from jointstats.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from jointstats.operators.integrity import audit_foreign_keys
from jointstats.operators.rows import union_all
from jointstats.operators.tokens import TOKEN
from jointstats.operators.versions import distinct_rows
from jointstats.plans.agreement import MERCHANT, PROVIDER
from jointstats.plans.parties import DataDir, Parties
from jointstats.plans.registry import job

# Placeholder values that do not identify a real person.
PLACEHOLDER_EMAILS = ("", "no-reply@shop.example")


@job
def referential_integrity_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count null and orphaned foreign keys, whose rows the joins would silently drop."""
    parties = Parties(spark, data_dir)
    orders = parties["merchant_orders"]
    payments = parties["provider_transactions"]
    user_ids = {
        "orders": orders.select("user_id"),
        "users": parties["merchant_users"].select("id"),
    }
    order_ids = {
        "orders": orders.select("order_id"),
        "items": parties["merchant_order_items"].select("order_id"),
        "payments": payments.select("order_id"),
    }
    account_ids = {
        "payments": payments.select("provider_user_id"),
        "accounts": parties["provider_users"].select("provider_user_id"),
    }
    order_relationships = {
        "item_order": ("items", "orders"),
        "order_item": ("orders", "items"),
        "payment_order": ("payments", "orders"),
    }
    return union_all(
        [
            audit_foreign_keys(user_ids, {"order_user": ("orders", "users")}),
            audit_foreign_keys(order_ids, order_relationships),
            audit_foreign_keys(
                account_ids, {"payment_account": ("payments", "accounts")}
            ),
        ]
    )


@job
def match_rate_report(
    spark: SparkSession, data_dir: DataDir, *, salt: str
) -> DataFrame:
    """Report the email match rate between parties for raw, trimmed and case-folded emails."""
    parties = Parties(spark, data_dir)
    tokens = union_all(
        [
            _hash_normalized_emails(parties.users("email"), MERCHANT, salt),
            _hash_normalized_emails(parties["provider_users"], PROVIDER, salt),
        ]
    )
    flags = [bool_or(name).alias(name) for name in tokens.columns if name != TOKEN]

    def count_tokens(variant: str) -> Column:
        in_merchant = col(f"{MERCHANT}_{variant}")
        in_provider = col(f"{PROVIDER}_{variant}")
        return struct(
            lit(variant).alias("cleaning"),
            count_if(in_merchant).alias("merchant_tokens"),
            count_if(in_provider).alias("provider_tokens"),
            count_if(in_merchant & in_provider).alias("shared_tokens"),
        )

    report = array(
        [count_tokens(variant) for variant in _email_normalizations()]
    ).alias("report")
    counts = tokens.groupBy(TOKEN).agg(*flags).agg(report).select(inline("report"))
    return counts.withColumn(
        "match_rate", try_divide("shared_tokens", "merchant_tokens")
    )


@job
def identity_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster user ids that are transitively linked by a shared current or historical email."""
    users = Parties(spark, data_dir)["merchant_users"]
    edges = build_edges_by_shared_value(
        users.where(~col("email").isin(*PLACEHOLDER_EMAILS)), "id", "email"
    )
    clusters = connected_components(edges).withColumnRenamed("node", "id")
    clustered = distinct_rows(users, "id").join(clusters, "id", "left")
    return clustered.select(
        "id",
        coalesce("component", "id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _email_normalizations() -> dict[str, Column]:
    trimmed = trim("email")
    lowercased = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return {"none": col("email"), "trimmed": trimmed, "folded": lowercased}


def _hash_normalized_emails(df: DataFrame, party: str, salt: str) -> DataFrame:
    """Return a party's email tokens, each flagged with the normalizations that produce it.

    This is the only data the party shares. Most emails are already normalized, so they are hashed
    once rather than once per normalization.
    """
    normalizations = _email_normalizations()
    variants = df.where(isnotnull("email")).withColumns(normalizations)
    variants = variants.withColumn(
        "form", explode(array_distinct(array(*normalizations)))
    )
    flags = [
        (col("form") == col(name)).alias(f"{party}_{name}") for name in normalizations
    ]
    return variants.select(salted_token("form", salt).alias(TOKEN), *flags)
