"""Jobs that publish listings, serve them to subscribers, and query open shares."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from jointstats.functions.logic import any_of, is_true
from jointstats.functions.money import money_sum
from jointstats.operators.rows import union_with_label
from jointstats.operators.tokens import TOKEN, with_token
from jointstats.operators.versions import distinct_rows
from jointstats.plans.agreement import (
    ENRICHMENT_COLUMNS,
    EXCHANGE,
    HASH_ROUTINE,
    MERCHANT,
    TABLE_OWNERS,
    PARTY_TABLES,
    POLICIES,
    PROVIDER,
    get_other_party,
)
from jointstats.plans.collaboration.overlaps import enrich_accounts
from jointstats.plans.collaboration.segments import count_by_verification
from jointstats.plans.parties import (
    DataDir,
    Parties,
    get_output_dataset,
    lookup_policy,
    tokenised_users,
    valid_orders,
)
from jointstats.plans.preparation.snapshots import item_totals
from jointstats.plans.registry import job
from jointstats.runtime import run_concurrently, create_local_dataframe
from jointstats.sharing.egress import export, get_exportable_rows
from jointstats.sharing.exchange import OPEN, ROUTINE, VIEW, Exchange, to_address_map
from jointstats.sharing.policy import POLICY_TYPE, PolicyViolation
from jointstats.sharing.routines import make_hash_routine
from jointstats.sources.dataset import Dataset
from jointstats.sources.tables import TableAddress, NamedTables, store

# The table that a subscriber exports from each party's open share.
_OPEN_EXPORTS = {MERCHANT: "merchant_orders", PROVIDER: "provider_transactions"}


def prepare_shareable_tables(
    parties: Parties, salt: str, output: Dataset
) -> dict[str, TableAddress]:
    """Return the addresses of the tables backing the protected views.

    The user tables are written with newly computed tokens and without identifier columns.
    """
    user_tables = {
        "merchant_users": with_token(parties.users(), salt),
        "provider_users": parties.accounts(salt),
    }
    write_tasks = [
        partial(
            store,
            output / TABLE_OWNERS[name],
            f"{name}_shared",
            df.drop(*POLICIES[name].withheld),
        )
        for name, df in user_tables.items()
    ]
    addresses = dict(zip(user_tables, run_concurrently(parties.spark, write_tasks)))
    return {
        **addresses,
        "provider_transactions": parties.address("provider_transactions"),
    }


def provider_exchange(parties: Parties, salt: str, output: Dataset) -> Exchange:
    """Return the configured exchange, or set one up in `output` with the provider's two tables."""
    if parties.locations.exchange:
        return Exchange(Dataset(parties.spark, parties.locations.exchange))
    addresses = {
        "provider_users": store(
            output / PROVIDER, "provider_users", parties.accounts(salt)
        ),
        "provider_transactions": parties.address("provider_transactions"),
    }
    exchange = Exchange(output / EXCHANGE)
    # Skip existing listings to preserve any policy changes the provider made after publishing.
    views = {
        name: (addresses[name], POLICIES[name])
        for name in addresses
        if name not in exchange
    }
    exchange.publish_views(PROVIDER, views, [MERCHANT])
    return exchange


def evaluate_listing_requests(
    parties: Parties, shareable_tables: Mapping[str, TableAddress]
) -> DataFrame:
    """Validate each publish request, adding its `outcome` and the exchange listing columns."""
    is_open = col("share_kind") == "open"
    owner = col("owner_org")
    is_supported = (col("routine_name") == HASH_ROUTINE) | any_of(
        (owner == TABLE_OWNERS[name]) & (col("table_name") == name)
        for name in shareable_tables
    )
    outcome = (
        when(~owner.isin(*PARTY_TABLES), "bad_owner")
        .when(is_open, "published")
        .when(isnull("table_name") == isnull("routine_name"), "bad_resource")
        .when(is_supported, "published")
        .otherwise("unsupported")
    )
    kind = when(is_open, OPEN).when(isnull("table_name"), ROUTINE).otherwise(VIEW)
    is_published = outcome == "published"
    decisions = parties["share_listings"].withColumns(
        {
            "outcome": outcome,
            "kind": when(is_published, kind),
            "resource": when(
                is_published & ~is_open, coalesce("table_name", "routine_name")
            ),
            "egress_allowed": is_true(is_published & (is_open | col("allow_egress"))),
        }
    )
    open_share_addresses = (
        when(
            is_open & (owner == party),
            to_address_map({n: parties.address(n) for n in names}),
        )
        for party, names in PARTY_TABLES.items()
    )
    view_addresses = (
        when(col("resource") == name, to_address_map({name: address}))
        for name, address in shareable_tables.items()
    )
    # Routines fall back to an empty policy because only the egress rule applies to them.
    policy = coalesce(lookup_policy(col("resource")), from_json(lit("{}"), POLICY_TYPE))
    return decisions.withColumns(
        {
            "tables": coalesce(*open_share_addresses, *view_addresses),
            "policy": policy.withField("allow_egress", col("egress_allowed")),
        }
    )


@job
def publish_listings(
    spark: SparkSession, data_dir: DataDir, *, salt: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid listing requests to the exchange and report rejection reasons for the rest.

    A share is a protected view (stored with its policy), the hash routine, or an open dataset.
    """
    parties = Parties(spark, data_dir)
    output = get_output_dataset(spark, output_dir)
    shareable_tables = prepare_shareable_tables(parties, salt, output)
    decisions = evaluate_listing_requests(parties, shareable_tables)
    exchange = Exchange(output / EXCHANGE)
    exchange.publish(decisions.where(col("outcome") == "published"))
    exchange.register_views()

    row_count = F.count("*").alias("shared_rows")
    counts = {
        name: address.read(spark).agg(row_count)
        for name, address in shareable_tables.items()
    }
    return decisions.join(
        union_with_label(counts, "resource"), "resource", "left"
    ).select(
        "listing_id",
        "outcome",
        col("policy.join_columns")[0].alias("join_column"),
        "policy.min_units",
        "policy.privacy_unit",
        "shared_rows",
        "egress_allowed",
    )


@job
def listing_governed_exports(
    spark: SparkSession, data_dir: DataDir, *, salt: str, output_dir: str | None = None
) -> DataFrame:
    """Query each published listing as a subscriber and export the results where egress is allowed.

    The subscriber opens the share by name, so the stored listing's policy applies. Results are
    written to the other party's `exports` folder. A result shared by several listings is computed
    once; each listing's own egress rule determines whether a copy is exported for it.
    """
    parties = Parties(spark, data_dir)
    output = get_output_dataset(spark, output_dir)
    shareable_tables = prepare_shareable_tables(parties, salt, output)
    decisions = evaluate_listing_requests(parties, shareable_tables)
    exchange = Exchange(output / EXCHANGE, {HASH_ROUTINE: make_hash_routine(salt)})
    exchange.publish(decisions.where(col("outcome") == "published"))

    subscriber_tables = NamedTables(spark, shareable_tables)
    orders = parties["merchant_orders"]
    analyses = {
        "merchant_users": lambda view: enrich_accounts(
            subscriber_tables["provider_users"], view, *ENRICHMENT_COLUMNS
        ),
        "provider_users": lambda view: count_by_verification(
            subscriber_tables["merchant_users"], view
        ).rows(),
        "provider_transactions": lambda view: view.overlap(orders, "order_id").rows(),
        HASH_ROUTINE: parties.users("email").transform,
    }

    def run_analysis(listing: Row) -> DataFrame:
        share = exchange.subscribe(listing.listing_id, listing.subscriber)
        if listing.kind == OPEN:
            return share.table(_OPEN_EXPORTS[listing.owner_org])
        return analyses[listing.resource](share)

    def export_group(listings: list[Row]) -> list[tuple[str, str, int, int | None]]:
        exported_df, row_counts, denied_ids = None, {}, []
        for listing in listings:
            result = run_analysis(listing)
            try:
                exportable_df = get_exportable_rows(result)
            except PolicyViolation:
                denied_ids.append(listing.listing_id)
                continue
            export_dataset = output / get_other_party(listing.owner_org) / "exports"
            name = f"listing_{_to_safe_file_name(listing.listing_id)}"
            exported_df = export(
                exportable_df if exported_df is None else exported_df,
                export_dataset,
                name,
            )
            row_counts[listing.listing_id] = exported_df.count()
        result_count = next(iter(row_counts.values())) if row_counts else result.count()
        return [
            *(
                (listing_id, "saved", count, count)
                for listing_id, count in row_counts.items()
            ),
            *(
                (listing_id, "view_only", result_count, None)
                for listing_id in denied_ids
            ),
        ]

    tasks = [
        partial(export_group, group) for group in _group_equivalent_listings(exchange)
    ]
    schema = "listing_id string, served string, result_rows bigint, saved_rows bigint"
    results = create_local_dataframe(
        spark, chain.from_iterable(run_concurrently(spark, tasks)), schema
    )
    skip_reason = when(col("outcome") == "published", "no_subscriber").otherwise(
        "unpublished"
    )
    return decisions.join(results, "listing_id", "left").select(
        "listing_id",
        coalesce("served", skip_reason).alias("outcome"),
        "result_rows",
        "saved_rows",
    )


@job
def table_preview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview the open share's first 1,000 orders by order ID for a trusted partner."""
    return (
        Parties(spark, data_dir)
        .open_share(MERCHANT)
        .preview("merchant_orders", ["order_id"])
    )


@job
def open_share_wallet_spend(
    spark: SparkSession, data_dir: DataDir, *, salt: str, output_dir: str | None = None
) -> DataFrame:
    """Export each account's merchant spend and the portion paid by wallet to the provider.

    The provider reads the merchant's tables through an open share, so no join restrictions apply.
    """
    parties = Parties(spark, data_dir)
    share = parties.open_share(MERCHANT)
    wallet_orders = distinct_rows(parties["provider_transactions"], "order_id")
    price = col("total_price")
    spend_per_buyer = (
        valid_orders(share.table("merchant_orders"))
        .join(item_totals(share.table("merchant_order_items")), "order_id", "left")
        .join(wallet_orders.withColumn("paid", lit(True)), "order_id", "left")
        .groupBy("user_id")
        .agg(*_spend_columns(F.count("*"), price, when(col("paid"), price)))
    )
    spend_per_token = (
        tokenised_users(share.table("merchant_users"), salt)
        .join(spend_per_buyer, "user_id", "left")
        .groupBy(TOKEN)
        .agg(
            *_spend_columns(
                F.sum("order_count"), col("merchant_spend"), col("wallet_spend")
            )
        )
    )
    accounts = parties.accounts(salt).select(TOKEN, "provider_user_id", "account_tier")
    dataset = get_output_dataset(spark, output_dir) / PROVIDER
    return export(
        accounts.join(spend_per_token, TOKEN).drop(TOKEN), dataset, "wallet_spend"
    )


def _group_equivalent_listings(exchange: Exchange) -> list[list[Row]]:
    """Group listings that return the same result to the same party, omitting any with no `subscriber`.

    Listings in a group have the same tables or routine and the same policy, ignoring egress. Each
    open listing gets its own group: its table is read directly, so there is no computation to reuse.
    """
    policy_rules = col("policy").dropFields("allow_egress").alias("rules")
    open_listing_id = when(col("kind") == OPEN, col("listing_id")).alias("alone")
    group_key = to_json(
        struct("owner_org", "kind", "resource", "tables", policy_rules, open_listing_id)
    )
    subscriber = array_min("subscribers").alias("subscriber")
    listings = exchange.listings().select(
        "listing_id",
        "owner_org",
        "kind",
        "resource",
        subscriber,
        group_key.alias("terms"),
    )
    groups: dict[str, list[Row]] = {}
    for listing in listings.where(isnotnull("subscriber")).collect():
        groups.setdefault(listing.terms, []).append(listing)
    return list(groups.values())


def _to_safe_file_name(text: str) -> str:
    """Escape `text` as a collision-free file name with no path or glob special characters."""
    return re.sub(r"[^a-z0-9_]", lambda match: f"-{ord(match[0]):x}-", text)


def _spend_columns(
    order_count: Column, merchant_spend: Column, wallet_spend: Column
) -> list[Column]:
    return [
        zeroifnull(order_count).alias("order_count"),
        zeroifnull(money_sum(merchant_spend)).alias("merchant_spend"),
        zeroifnull(money_sum(wallet_spend)).alias("wallet_spend"),
    ]
