"""Test the joint reports on small tables whose expected results can be verified by hand."""

import pytest

from jointstats.plans.collaboration import templates
from jointstats.plans.governance.disclosure import dominance_risk
from jointstats.plans.preparation.tokenising import token_join_back
from tests.comparison import assert_rows


def customers(count, **column_factories):
    """Build matching users and Free-tier accounts with ids and emails from 0 to `count - 1`."""
    users = [
        {
            "id": n,
            "email": str(n),
            **{name: factory(n) for name, factory in column_factories.items()},
        }
        for n in range(count)
    ]
    accounts = [
        {"provider_user_id": n, "email": str(n), "account_tier": "Free"}
        for n in range(count)
    ]
    return {"merchant_users": users, "provider_users": accounts}


def test_token_shared_by_multiple_users_counts_once_per_request(spark, make_tables):
    tables = customers(110, age=lambda n: 30 if n else 70, country=lambda n: "A")
    tables["merchant_users"].append(
        {"id": 500, "email": "1", "age": 40, "country": None}
    )
    # The fourth filter simulates a SQL injection attempt.
    filters = [
        {},
        {"max_age": 40},
        {"country": "A"},
        {"country": "A' OR '1'='1"},
        {"requested_threshold": 109},
    ]
    requests = [
        {"request_id": n, "template_name": "by_tier", **f}
        for n, f in enumerate(filters)
    ]
    assert_rows(
        templates.query_template_batch(
            spark, make_tables(**tables, template_requests=requests)
        ),
        [
            (0, "released", "Free", 111),
            (1, "suppressed", None, None),
            (2, "released", "Free", 110),
            (3, "suppressed", None, None),
            (4, "refused", None, None),
        ],
    )


def test_differencing_risk_flags_only_subsets_of_slightly_larger_audiences(
    spark, make_tables
):
    age_ranges = [(0, 109), (0, 112), (1, 114), (0, 218), (0, 108)]
    requests = [
        {"request_id": n, "template_name": "by_tier", "min_age": low, "max_age": high}
        for n, (low, high) in enumerate(age_ranges)
    ]
    requests.append(
        {"request_id": 5, "template_name": "by_verification", "max_age": 110}
    )
    data_dir = make_tables(
        **customers(300, age=lambda n: n), template_requests=requests
    )
    assert_rows(
        templates.differencing_risk(spark, data_dir),
        [(0, 1, 110, 3), (0, 3, 110, 109), (1, 3, 113, 106), (2, 3, 114, 105)],
    )


def test_dominance_risk_flags_dominant_buyer_in_group_that_meets_threshold(
    spark, make_tables
):
    items = [
        {"id": n, "user_id": n, "sale_price": 1.0 if n else 891.0} for n in range(110)
    ]
    report_df = dominance_risk(
        spark, make_tables(**customers(110), merchant_order_items=items)
    )
    assert_rows(report_df, [(None, "Free", 110, 1000.0, 0.891, True)])


def test_token_join_back_duplicates_users_with_same_email(spark, make_tables):
    users = [{"id": n, "email": email} for n, email in enumerate(["a", "a", "", None])]
    joined_df = token_join_back(spark, make_tables(merchant_users=users))
    assert_rows(joined_df.select("id"), [(0,), (0,), (1,), (1,), (2,)])
