"""Tests that downstream jobs can read persisted outputs in a later session without the salt."""

import json
from dataclasses import asdict, replace

import pytest
from jointstats.plans.collaboration.listings import listing_governed_exports
from jointstats.plans.modelling.tier_model import load_model
from jointstats.plans.preparation.cohorts import cohort_build
from jointstats.plans.preparation.tokenising import email_token_backfill
from jointstats.sharing.exchange import LISTING_SCHEMA, VIEW, Exchange
from jointstats.sharing.policy import Policy
from jointstats.sources.dataset import Dataset
from jointstats.sources.tables import TableAddress, store
from tests.comparison import assert_rows

SALT = "a salt made up for the tests"


def counts(report_df):
    return {
        (row.analysis, row.group_value): row.result_count for row in report_df.collect()
    }


def test_only_listings_that_allow_egress_are_exported(spark, make_tables, tmp_path):
    defaults = {
        "share_kind": "protected",
        "owner_org": "provider",
        "subscribers": [None, "ann"],
    }
    payments_listing = {**defaults, "table_name": "provider_transactions"}
    data_dir = make_tables(
        merchant_users=[{"id": 1}],
        merchant_orders=[{"order_id": 1}],
        provider_transactions=[{"order_id": order_id} for order_id in (1, 1, 2)],
        share_listings=[
            {**payments_listing, "listing_id": "../Free*", "allow_egress": True},
            {**payments_listing, "listing_id": "closed"},
            {**payments_listing, "listing_id": "lonely", "subscribers": [None]},
            {**payments_listing, "listing_id": "foreign", "owner_org": "merchant"},
            {**defaults, "listing_id": "hasher", "routine_name": "hash_tvf"},
            {**defaults, "listing_id": "open", "share_kind": "open"},
        ],
    )
    assert_rows(
        listing_governed_exports(spark, data_dir, output_dir=tmp_path / "output"),
        [
            ("../Free*", "saved", 1, 1),
            ("closed", "view_only", 1, None),
            ("lonely", "no_subscriber", None, None),
            ("foreign", "unpublished", None, None),
            ("hasher", "view_only", 1, None),
            ("open", "saved", 3, 3),
        ],
    )
    assert len(list(tmp_path.glob("output/*/exports/*"))) == 2


def test_results_are_not_reused_across_policies_or_tables(
    spark, frame, make_tables, tmp_path
):
    data_dir = make_tables(
        merchant_users=[{"id": n, "email": str(n)} for n in range(3)],
        provider_users=[{"provider_user_id": n, "email": str(n)} for n in range(3)],
        merchant_orders=[{"order_id": 1}, {"order_id": 2}],
        provider_transactions=[{"order_id": 1}],
    )
    output = Dataset(spark, tmp_path / "output")
    accounts = TableAddress((output / "provider").folder.path, "provider_users_shared")
    archive = store(output / "provider", "archive", frame("order_id bigint", (2,)))
    order_policy = Policy(("order_id",), allow_egress=True)
    token_policy = Policy(("hashed_email",), 3, "hashed_email", allow_egress=True)
    views = {
        "lenient": ("provider_users", accounts, token_policy),
        "strict": ("provider_users", accounts, replace(token_policy, min_units=4)),
        "current": (
            "provider_transactions",
            TableAddress(data_dir, "provider_transactions"),
            order_policy,
        ),
        "archive": ("provider_transactions", archive, order_policy),
        "archive_too": ("provider_transactions", archive, order_policy),
    }
    listings = [
        (
            name,
            "provider",
            VIEW,
            table,
            {table: address._asdict()},
            asdict(policy),
            ["ann"],
        )
        for name, (table, address, policy) in views.items()
    ]
    Exchange(output / "exchange").publish(frame(LISTING_SCHEMA, *listings))
    listing_governed_exports(spark, data_dir, output_dir=output.folder.path)
    exports = output / "merchant" / "exports"
    assert {name: exports[f"listing_{name}"].collect() for name in views} == {
        "lenient": [(None, 3)],
        "strict": [],
        "current": [(1,)],
        "archive": [(2,)],
        "archive_too": [(2,)],
    }
