"""Statistical disclosure control: measure re-identification risk and release shared data safely.

These jobs are intended for data owners, who need to see small group sizes to decide what to suppress.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from jointstats.functions.logic import is_true
from jointstats.functions.money import money_sum
from jointstats.operators.rows import expand_grouping_sets
from jointstats.operators.suppression import compute_suppression_pattern
from jointstats.operators.thresholds import generalise
from jointstats.operators.tokens import TOKEN
from jointstats.plans.agreement import MIN_UNITS
from jointstats.plans.parties import DataDir, Parties
from jointstats.plans.registry import job
from jointstats.runtime import materialize

LOCATION_COLUMNS = ("country", "state", "city")

# Demographic columns (quasi-identifiers) exposed by each share type.
SHARED_COLUMN_SETS = {
    "view": ("age", "country"),
    "enrichment": ("age", "gender", "country", "traffic_source"),
    "model": ("age", "gender", "country", "traffic_source", "state"),
}


@job
def threshold_sweep(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    thresholds: Sequence[int] = (2, 10, 25, 50, MIN_UNITS, 500),
) -> DataFrame:
    """Count the (city, tier) groups and customers that each threshold would release or suppress."""
    customers = Parties(spark, data_dir).matched_users(
        salt, LOCATION_COLUMNS, ["account_tier"]
    )
    groups = customers.groupBy(*LOCATION_COLUMNS, "account_tier").agg(
        count("*").alias("customers"), count_distinct(TOKEN).alias("units")
    )

    def summarise_threshold(threshold: int) -> Column:
        is_released = col("units") >= threshold
        return struct(
            lit(threshold).alias("min_units"),
            count_if(is_released).alias("released_groups"),
            count_if(~is_released).alias("suppressed_groups"),
            zeroifnull(F.sum(when(is_released, groups.customers))).alias(
                "released_customers"
            ),
            zeroifnull(F.sum(when(~is_released, groups.customers))).alias(
                "suppressed_customers"
            ),
        )

    summaries = array([summarise_threshold(threshold) for threshold in thresholds])
    return groups.agg(summaries.alias("outcomes")).select(inline("outcomes"))


@job
def reidentification_risk(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count k-anonymity equivalence classes by size for each set of shared columns."""
    quasi_identifiers = SHARED_COLUMN_SETS["model"]
    users = (
        Parties(spark, data_dir)
        .users("email", *quasi_identifiers)
        .where(isnotnull("email"))
    )
    return (
        expand_grouping_sets(users, SHARED_COLUMN_SETS, "column_set")
        .groupBy("column_set", *quasi_identifiers)
        .agg(count_distinct("email").alias("class_size"), count("*").alias("users"))
        .groupBy("column_set", "class_size")
        .agg(count("*").alias("class_count"), F.sum("users").alias("user_count"))
    )


@job
def attribute_disclosure_risk(
    spark: SparkSession, data_dir: DataDir, *, salt: str, threshold: int = MIN_UNITS
) -> DataFrame:
    """Measure how easily an account's tier can be inferred in each releasable demographic group.

    A threshold hides who is in a group, but not an attribute that nearly all its members share.
    `top_share` is the proportion of accounts in the most common tier. `diversity` is the entropy
    l-diversity: the number of equally likely tiers that would give the same uncertainty.
    """
    group_columns = ("country", "traffic_source", "age_decade")
    customers = Parties(spark, data_dir).matched_users(
        salt, ["age", "country", "traffic_source"], ["account_tier"]
    )
    tier_counts = (
        customers.withColumn("age_decade", floor(col("age") / 10) * 10)
        .groupBy(*group_columns, "account_tier")
        .agg(count_distinct(TOKEN).alias("in_tier"))
    )
    tier_size = col("in_tier")
    group_size = F.sum("in_tier")
    groups = tier_counts.groupBy(*group_columns).agg(
        group_size.alias("accounts"),
        F.max(struct("in_tier", "account_tier"))["account_tier"].alias("top_tier"),
        (F.max(tier_size) / group_size).alias("top_share"),
        (group_size / exp(F.sum(tier_size * log(tier_size)) / group_size)).alias(
            "diversity"
        ),
    )
    return groups.where(col("accounts") >= threshold)


@job
def dominance_risk(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    threshold: int = MIN_UNITS,
    max_share: float = 0.5,
) -> DataFrame:
    """Compute the top account's share of revenue in each releasable (country, tier) group.

    If the largest contributor accounts for more than `max_share` of a total, the total discloses
    that contributor's approximate spend regardless of group size.
    """
    parties = Parties(spark, data_dir)
    group_columns = ("country", "account_tier")
    items_by_user = parties["merchant_order_items"].groupBy("user_id")
    buyers = items_by_user.agg(money_sum("sale_price").alias("spend")).dropna()
    buyers = buyers.join(parties.tokenised_users(salt, "country"), "user_id")
    spend_per_account = (
        buyers.join(parties.accounts(salt).select(TOKEN, "account_tier"), TOKEN)
        .groupBy(*group_columns, TOKEN)
        .agg(money_sum("spend").alias("spend"))
    )
    top_share = try_divide(F.max("spend"), money_sum("spend"))
    groups = spend_per_account.groupBy(*group_columns).agg(
        count("*").alias("accounts"),
        money_sum("spend").alias("revenue"),
        top_share.alias("top_share"),
        is_true(top_share > max_share).alias("is_dominated"),
    )
    return groups.where(col("accounts") >= threshold)


@job
def location_generalisation(
    spark: SparkSession, data_dir: DataDir, *, threshold: int = MIN_UNITS
) -> DataFrame:
    """Generalise each user's location to the most granular level that meets the release threshold."""
    users = materialize(Parties(spark, data_dir).users("email", *LOCATION_COLUMNS))
    generalised = generalise(users, LOCATION_COLUMNS, "email", threshold)
    geo_level = coalesce("level", lit("hidden"))
    return generalised.select("id", geo_level.alias("geo_level"), *LOCATION_COLUMNS)


@job
def suppression_audit(
    spark: SparkSession, data_dir: DataDir, *, salt: str, threshold: int = MIN_UNITS
) -> DataFrame:
    """Return each cell of the country, tier and traffic source table with its suppression status.

    This is the confidential, owner-only counterpart of `complementary_suppression`. It shows which
    cells are suppressed for being small (primary), which are suppressed to protect those
    (complementary), and the resulting information loss.
    """
    parties = Parties(spark, data_dir)
    customers = parties.matched_users(
        salt, ["country", "traffic_source"], ["account_tier"]
    )
    dimensions = ("country", "account_tier", "traffic_source")
    pattern = compute_suppression_pattern(customers, dimensions, TOKEN, threshold)
    return pattern.withColumnRenamed("rows", "number_of_customers")


@job
def complementary_suppression(
    spark: SparkSession, data_dir: DataDir, *, salt: str, threshold: int = MIN_UNITS
) -> DataFrame:
    """Count customers by country, tier and source, with subtotals that reveal no suppressed cell.

    `grouped_by` lists each row's grouping dimensions. Suppressed cells are omitted so that they are
    indistinguishable from empty cells.
    """
    pattern = suppression_audit(spark, data_dir, salt=salt, threshold=threshold)
    return pattern.where(col("status") == "released").drop("status")
