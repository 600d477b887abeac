"""Consistent snapshots of the merchant's orders, order items and users."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from jointstats.functions.money import money_sum
from jointstats.operators.joins import (
    child_rows,
    find_hot_keys,
    salted_lookup_join,
    filter_referenced_rows,
)
from jointstats.operators.rows import filter_date_range, union_with_label
from jointstats.operators.tokens import backfill_tokens
from jointstats.operators.versions import distinct_rows, latest_per_key
from jointstats.plans.agreement import COHORTS, MERCHANT, Cohort
from jointstats.plans.parties import (
    DataDir,
    Parties,
    get_latest_users,
    get_output_dataset,
    valid_orders,
)
from jointstats.plans.registry import job
from jointstats.runtime import run_concurrently
from jointstats.sources.dataset import Dataset

_COHORT_COLUMN = "_cohort"


class ShopTables(NamedTuple):
    """The merchant's orders, order items and users tables."""

    orders: DataFrame
    order_items: DataFrame
    users: DataFrame

    @classmethod
    def from_sources(cls, parties: Parties) -> ShopTables:
        """Load the source tables, including every version of each user."""
        names = ("merchant_orders", "merchant_order_items", "merchant_users")
        return cls(*(parties[name] for name in names))


def filter_cohort_orders(orders: DataFrame, cohort: Cohort) -> DataFrame:
    """Return a cohort's orders of any status. Orders with a null `created_at` are excluded."""
    if cohort.day is None:
        return orders.where(isnotnull("created_at"))
    return filter_date_range(orders, "created_at", cohort.day)


def subset_by_orders(
    source: ShopTables, orders: DataFrame, label_column: str
) -> ShopTables:
    """Return `orders` with their items and the latest version of their users.

    `label_column` is a column of `orders`, such as the cohort or day, and is propagated to the
    items and users. Each user appears once per distinct label.
    """
    users = get_latest_users(
        filter_referenced_rows(source.users, orders, "id", "user_id")
    )
    buyers = distinct_rows(orders, "user_id", label_column).withColumnRenamed(
        "user_id", "id"
    )
    items = child_rows(orders, source.order_items, "order_id", label_column)
    return ShopTables(orders, items, child_rows(buyers, users, "id", label_column))


def write_snapshots(
    source: ShopTables,
    cohorts: Sequence[Cohort],
    dataset: Dataset,
    salt: str | None = None,
) -> list[ShopTables]:
    """Overwrite each cohort's `orders`, `order_items` and `users`, keeping all source columns.

    Items and users are filtered against the written orders, so none are orphaned even if the source
    changes during the run. They are read and joined once, regardless of the number of cohorts. If
    `salt` is given, users are written with their tokens.
    """

    def write_by_cohort(table_name: str, df: DataFrame) -> list[DataFrame]:
        return dataset.write_split(
            df,
            _COHORT_COLUMN,
            {cohort.name: table_name + cohort.suffix for cohort in cohorts},
        )

    def write_orders(cohort: Cohort) -> DataFrame:
        return dataset.write(
            f"orders{cohort.suffix}", filter_cohort_orders(source.orders, cohort)
        )

    orders = run_concurrently(
        dataset.spark, [partial(write_orders, cohort) for cohort in cohorts]
    )
    orders_by_cohort = {cohort.name: df for cohort, df in zip(cohorts, orders)}
    subset = subset_by_orders(
        source, union_with_label(orders_by_cohort, _COHORT_COLUMN), _COHORT_COLUMN
    )
    users = subset.users if salt is None else backfill_tokens(subset.users, salt)
    writes = [
        partial(write_by_cohort, "order_items", subset.order_items),
        partial(write_by_cohort, "users", users),
    ]
    return [
        ShopTables(*tables)
        for tables in zip(orders, *run_concurrently(dataset.spark, writes))
    ]


def item_totals(order_items: DataFrame) -> DataFrame:
    """Aggregate order items into `item_rows` and `total_price` per `order_id`."""
    return order_items.groupBy("order_id").agg(
        count("*").alias("item_rows"), money_sum("sale_price").alias("total_price")
    )


def compute_order_totals(shop: ShopTables) -> DataFrame:
    """Return each valid order that has items and a user, with its total, user email and city.

    `shop.users` must have one row per id. Items are aggregated first, so the joins process one row
    per order.
    """
    orders = valid_orders(shop.orders).select(
        "order_id", "user_id", "status", "created_at"
    )
    order_totals = orders.join(
        item_totals(shop.order_items).drop("item_rows"), "order_id"
    )
    buyers = shop.users.select(col("id").alias("user_id"), "email", "city")
    return salted_lookup_join(
        order_totals, buyers, "user_id", hot=find_hot_keys(orders, "user_id")
    ).select(
        "order_id", "user_id", "email", "city", "status", "total_price", "created_at"
    )


@job
def merchant_snapshot(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    cohorts: Sequence[Cohort] = COHORTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each cohort's snapshot and return the stored orders with item and user details."""
    source = ShopTables.from_sources(Parties(spark, data_dir))
    dataset = get_output_dataset(spark, output_dir) / MERCHANT
    snapshots = zip(cohorts, write_snapshots(source, cohorts, dataset))
    return union_with_label(
        {cohort.name: _describe_orders(shop) for cohort, shop in snapshots}, "cohort"
    )


@job
def valid_order_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each valid order with the total price of its items and the buyer's email and city."""
    parties = Parties(spark, data_dir)
    return compute_order_totals(
        ShopTables.from_sources(parties)._replace(users=parties.users("email", "city"))
    )


@job
def latest_user_per_id(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate the merchant's users to the latest row per id, with its source row count."""
    users = Parties(spark, data_dir)["merchant_users"]
    return latest_per_key(users, ["id"], ["created_at"], count_as="source_rows")


def _describe_orders(snapshot: ShopTables) -> DataFrame:
    orders = snapshot.orders.select("order_id", "user_id", "status", "created_at")
    buyers = snapshot.users.select(
        col("id").alias("user_id"), lit(True).alias("has_user"), "email", "city"
    )
    order_totals = orders.join(item_totals(snapshot.order_items), "order_id", "left")
    return salted_lookup_join(
        order_totals, buyers, "user_id", "left", find_hot_keys(orders, "user_id")
    ).select(
        *orders.columns,
        zeroifnull("item_rows").alias("item_rows"),
        col("total_price").alias("item_total"),
        isnotnull("has_user").alias("has_user"),
        "email",
        "city",
    )
