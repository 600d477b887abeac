"""Row-level security, column-level security and data masking for each party's own staff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, zeroifnull

from jointstats.functions.masking import mask_email
from jointstats.functions.money import money_sum
from jointstats.operators.access import (
    MaskRule,
    filter_entitled_rows,
    mask_columns,
    select_visible_columns,
)
from jointstats.operators.joins import salted_lookup_join
from jointstats.plans.parties import DataDir, Parties
from jointstats.plans.registry import job

EMAIL_MASK_RULE = MaskRule(mask_email, clear_roles=("analyst",))

# Policy tags on the provider's account columns, and the tags granted to each role.
ACCOUNT_TAGS = {
    "email": {"identifier"},
    "hashed_email": {"identifier"},
    "date_of_birth": {"demographic", "identifier"},
    "city": {"demographic"},
    "is_verified_user": {"compliance"},
}
ROLE_GRANTS = {"marketing": {"demographic"}}


@job
def mask_by_role(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    roles: Sequence[str] = ("analyst", "developer"),
) -> DataFrame:
    """Return the revenue report for each staff role, with emails unmasked for analysts only."""
    parties = Parties(spark, data_dir)
    items_by_user = parties["merchant_order_items"].groupBy(col("user_id").alias("id"))
    revenue_per_user = items_by_user.agg(money_sum("sale_price").alias("revenue"))
    report = parties.users("email").join(revenue_per_user, "id", "left")
    report_per_role = report.select(
        explode(lit(list(roles))).alias("staff_role"),
        "id",
        "email",
        zeroifnull("revenue").alias("revenue"),
    )
    return mask_columns(report_per_role, {"email": EMAIL_MASK_RULE}, col("staff_role"))


@job
def row_level_filter(
    spark: SparkSession, data_dir: DataDir, *, staff_email: str | None = None
) -> DataFrame:
    """Return the users visible to each staff member, based on their country entitlements.

    `staff_email` filters the result to a single staff member.
    """
    parties = Parties(spark, data_dir)
    users = parties.users("country", "city")
    visible_users = filter_entitled_rows(
        users, _get_entitlements(parties, staff_email), "staff_email", "country"
    )
    return visible_users.select("staff_email", *users.columns)


@job
def column_level_filter(
    spark: SparkSession, data_dir: DataDir, *, role: str = "marketing"
) -> DataFrame:
    """Return the provider's accounts, dropping the columns for which `role` lacks a grant."""
    accounts = Parties(spark, data_dir)["provider_users"]
    return select_visible_columns(accounts, ACCOUNT_TAGS, ROLE_GRANTS, role)


@job
def entitled_masked_orders(
    spark: SparkSession, data_dir: DataDir, *, staff_email: str | None = None
) -> DataFrame:
    """Return the orders from each staff member's entitled countries, masking buyer emails by role.

    `staff_email` filters the result to a single staff member.
    """
    parties = Parties(spark, data_dir)
    orders = parties["merchant_orders"].select("order_id", "user_id", "status")
    orders_with_buyer = salted_lookup_join(
        orders, parties.buyers("email", "country"), "user_id"
    )
    entitlements = _get_entitlements(parties, staff_email)
    is_privileged = EMAIL_MASK_RULE.clears(col("staff_role"))
    visible_orders = filter_entitled_rows(
        orders_with_buyer, entitlements, "staff_email", "country", is_privileged
    )
    email = EMAIL_MASK_RULE.apply(col("email"), col("privileged"))
    return visible_orders.select(
        "staff_email", "order_id", "status", email.alias("email")
    )


def _get_entitlements(parties: Parties, staff_email: str | None) -> DataFrame:
    entitlements = parties["staff_entitlements"]
    return (
        entitlements
        if staff_email is None
        else entitlements.where(col("staff_email") == staff_email)
    )
